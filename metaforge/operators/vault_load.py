"""Run Data Vault load configurations: fill hubs, links and satellites from a stage table.

Rows are only ever added. Each load compares the stage rows with the stored table and
appends what is missing, so running it again, or after a stop, adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from metaforge.functions.columns import never_broadcast
from metaforge.operators.history import changes


def _columns(text: str) -> list[str]:
    """A column list of a configuration; a repeated column counts once."""
    return list(dict.fromkeys(text.split(",")))


def key_hash(columns: list[str]) -> Column:
    """The same 64 hex digits for the same values; lengths keep neighbouring values apart."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*[F.concat(F.length(t), F.lit(":"), t) for t in texts]), 256)


def _hashed(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.select(key_hash(keys).alias("hash_key"), *rows.columns)


class VaultLoader:
    """Loads one stage table into the vault tables below ``target``, one Parquet table each.

    ``hubs``, ``links`` and ``satellites`` are rows of the configuration tables. Their number
    does not grow with the data, so they are held in memory. ``loaded_at`` names the stage
    column with the time at which a row was loaded.
    """

    def __init__(self, target: str, hubs: list[Row], links: list[Row], satellites: list[Row],
                 loaded_at: str):
        self.target, self.loaded_at = target, loaded_at
        self.links, self.satellites = links, satellites
        self.keys = {h["HUB_ALIAS"]: _columns(h["BK_SOURCE_COLUMN_LIST"]) for h in hubs}
        self.hubs = {h["HUB_ALIAS"]: h["HUB_NAME"] for h in hubs}

    def tables(self) -> list[str]:
        return [*dict.fromkeys(self.hubs.values()), *[link["LINK_NAME"] for link in self.links],
                *[s["SAT_NAME"] for s in self.satellites]]

    def _stored(self, table: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        """The table's rows, without their hash; an empty table is made where there is none."""
        path = f"{self.target}/{table}"
        _hashed(rows, keys).limit(0).write.mode("ignore").parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def _append(self, table: str, rows: DataFrame, keys: list[str], *at: str) -> None:
        """Add the rows whose ``keys``, and time ``at``, the table does not hold.

        Rows are compared by the keys themselves, which are much shorter than their hash.
        """
        new = rows.join(self._stored(table, rows, keys).select(*keys, *at), [*keys, *at], "left_anti")
        _hashed(new, keys).write.mode("append").parquet(f"{self.target}/{table}")

    def _load_keys(self, table: str, stage: DataFrame, columns: list[str]) -> None:
        """One row for each combination of filled keys, with the time it was first loaded."""
        rows = (stage.dropna(subset=columns).groupBy(*columns)
                .agg(F.min(self.loaded_at).alias("load_date")))
        self._append(table, rows, columns)

    def _load_satellite(self, config: Row, stage: DataFrame) -> None:
        """One row for the first load of a key and for each that differs from the load before it.

        Of several loads of a key at one time the greatest counts, by the configuration's list
        of columns, NULL being lowest.
        """
        keys, values = (self.keys[config["REFERENCED_OBJECT_NAME"]],
                        _columns(config["DELTA_HASH_SRC_COLUMN_LIST"]))
        loads = (stage.dropna(subset=[*keys, self.loaded_at]).groupBy(*keys, self.loaded_at)
                 .agg(F.max(F.struct(*values)).alias("row"))
                 .select(*keys, "row.*", F.col(self.loaded_at).alias("load_date")))
        stored = self._stored(config["SAT_NAME"], loads, keys)
        # What is stored of these keys takes part in the comparison, but is not added again.
        at = [*keys, "load_date"]
        known = stored.join(never_broadcast(loads.select(keys).distinct()), keys, "left_semi")
        timeline = known.unionByName(loads.join(stored.select(at), at, "left_anti"))
        self._append(config["SAT_NAME"], changes(timeline, keys, "load_date", values), keys, "load_date")

    def load(self, stage: DataFrame) -> None:
        """Add a batch of stage rows. Batches must come in the order of their load times."""
        for alias, table in self.hubs.items():
            self._load_keys(table, stage, self.keys[alias])
        for link in self.links:
            ends = [link["REFERENCED_HUB_NAME_1"], link["REFERENCED_HUB_NAME_2"]]
            self._load_keys(link["LINK_NAME"], stage,
                            list(dict.fromkeys(c for end in ends for c in self.keys[end])))
        for satellite in self.satellites:
            self._load_satellite(satellite, stage)
