"""Keep or drop listed rows of a large table without shuffling it.

Joining documents with a list of ids moves all their texts. Here the ids alone move: they
are sorted into ranges and written to the shared folder, and each task looks up its own
rows. Where neighbouring rows have neighbouring ids, a task reads one range or two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaforge.llm.hash_table import columns_of, find, mapped, save_arrays, write_files
from metaforge.llm.storage import new_location


def rows_in(docs: DataFrame, ids: DataFrame, id_col: str, listed: bool = True) -> DataFrame:
    """Rows of ``docs`` whose integer ``id_col`` is in ``ids``, or is not if ``listed`` is false.

    ``ids`` has a column of the same name and may repeat its values. A NULL id is in no list.
    """
    folder = new_location(docs.sparkSession, "row-ids")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        if columns := columns_of(batches):
            keys = np.unique(columns[id_col])
            yield int(keys[0]), int(keys[-1]), save_arrays(folder, {"keys": keys})

    key = F.col(id_col).cast("long").alias(id_col)
    files = write_files(ids.select(key).dropna().repartitionByRange(id_col), write)

    def found(values: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tables: dict[str, np.ndarray] = {}
        for series in values:
            keys = series.fillna(-1).to_numpy(np.int64)
            hit = np.zeros(len(keys), bool)
            for first, last, file in files:
                inside = (keys >= first) & (keys <= last)
                if inside.any():
                    if file not in tables:
                        tables[file] = mapped(file)["keys"]
                    hit[inside] = find(tables[file], keys[inside])[1]
            yield pd.Series(hit & series.notna().to_numpy())

    # The type hints of a nested function are texts, which Spark cannot resolve.
    found.__annotations__ = {"values": Iterator[pd.Series], "return": Iterator[pd.Series]}
    is_listed = F.pandas_udf(found, "boolean")(F.col(id_col).cast("long"))
    return docs.filter(is_listed if listed else ~is_listed)
