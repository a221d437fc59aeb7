"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut into lines, and two random cuts between lines give a prefix, a middle and a
suffix. They are written with a marker before each, the middle last: a model that reads on
from there fills the gap. Lines are handled as Arrow lists for a whole batch: split, given
their number within the text, filtered by the part they belong to, and joined again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaforge.llm.textscan import text_batches


class Markers(NamedTuple):
    """What stands before each part; a text that contains one of them stays as it is."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


SEED = 7
PERCENT = 100
SUFFIX_FIRST_PERCENT = 50
_ADDED = ["output", "form", "n_units", "prefix_chars", "middle_chars"]


def _draws(key: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers that depend on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _parts(texts: pa.Array, cuts: list[np.ndarray]) -> tuple[np.ndarray, list[pa.Array]]:
    """Number of lines of each text, and its lines before, between and after two cuts.

    ``cuts`` are random numbers; the n + 1 places before, between and after n lines are
    equally likely.
    """
    lists = pc.split_pattern(texts, "\n")
    pieces, text = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    length = pc.list_value_length(lists).to_numpy().astype(np.int64)
    first = np.cumsum(length) - length
    number = np.arange(len(text)) - first[text]
    is_last = number == length[text] - 1
    lines = pc.if_else(pa.array(is_last), pieces, pc.binary_join_element_wise(
        pieces, pa.scalar("\n", pieces.type), pa.scalar("", pieces.type)))
    # What follows the last line break is a line only if there is anything.
    n_lines = length - (pc.binary_length(pieces).to_numpy()[first + length - 1] == 0)
    one, two = (cut % (n_lines + 1) for cut in cuts)
    role = ((number >= np.minimum(one, two)[text]).astype(np.int8)
            + (number >= np.maximum(one, two)[text]))
    parts = []
    for part in range(3):
        chosen = role == part
        ends = np.cumsum(np.bincount(text[chosen], minlength=len(texts)))
        lists = pa.LargeListArray.from_arrays(np.append(0, ends), lines.filter(pa.array(chosen)))
        parts.append(pc.binary_join(lists, pa.scalar("", pieces.type)))
    return n_lines, parts


def _check(markers: Markers) -> None:
    """Markers must be found again without doubt wherever texts and markers meet."""
    for one in markers:
        for other in markers:
            ends = range(1, min(len(one), len(other)) + (one != other))
            if not one or (one != other and one in other) or any(
                    one[-n:] == other[:n] for n in ends):
                raise ValueError(f"markers {one!r} and {other!r} may overlap")
    if len(set(markers)) < len(markers):
        raise ValueError("markers must differ")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   markers: Markers = Markers(), percent: int = PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT, seed: int = SEED) -> DataFrame:
    """``docs`` with ``output``, ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    ``percent`` of the texts are rearranged: as prefix, suffix, middle (``psm``), or in
    ``suffix_first_percent`` of the cases as suffix, prefix, middle (``spm``). All others are
    ``plain`` and stay as they are, among them empty texts and those that contain a marker. A
    missing text counts as empty. Each part may be empty. ``n_units`` is the number of lines.

    Cuts depend on the id and the seed, so repeated rows get the same cuts, as do rows without
    id that have equally many lines. Columns named like an added one are replaced. Texts of any
    length are handled whole, and an empty table stays empty.
    """
    _check(markers)
    docs = docs.drop(*_ADDED)
    schema = T.StructType([
        *docs.schema.fields, T.StructField("output", T.StringType()),
        T.StructField("form", T.StringType()), T.StructField("n_units", T.LongType()),
        T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType())])

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in text_batches(batches, 0):
            text, *draws = rows.columns[:5]
            text = pc.fill_null(text.cast(pa.large_string()), "")
            cut_one, cut_two, form, order = (draw.to_numpy() for draw in draws)
            n_lines, (prefix, middle, suffix) = _parts(text, [cut_one, cut_two])
            plain = pc.or_(pc.equal(pc.binary_length(text), 0), pa.array(form % 100 >= percent))
            for marker in markers:
                plain = pc.or_(plain, pc.match_substring(text, marker))
            suffix_first = pa.array(order % 100 < suffix_first_percent)
            before, behind = (pa.scalar(m, text.type) for m in markers[:2])
            pieces = [pc.if_else(suffix_first, behind, before), pc.if_else(suffix_first, suffix, prefix),
                      pc.if_else(suffix_first, before, behind), pc.if_else(suffix_first, prefix, suffix),
                      pa.scalar(markers.middle, text.type), middle]
            moved = pc.binary_join_element_wise(*pieces, pa.scalar("", text.type))
            none = pa.scalar(None, pa.int64())
            yield pa.RecordBatch.from_arrays([
                *rows.columns[5:], pc.if_else(plain, text, moved).cast(pa.string()),
                pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")), pa.array(n_lines),
                *[pc.if_else(plain, none, pc.utf8_length(part).cast(pa.int64()))
                  for part in (prefix, middle)],
            ], names=schema.names)

    return docs.select(F.col(text_col), *_draws(F.col(id_col), seed),
                       *[F.col(f"`{c}`") for c in docs.columns]).mapInArrow(rearrange, schema)


def restored(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that ``fill_in_middle`` has rearranged; for NULL or empty texts an empty one."""
    parts = F.split(output, "|".join(rf"\Q{marker}\E" for marker in markers), -1)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def infilling_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document rearranged: its form and parts, and hashes of the output and of the text rebuilt."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
