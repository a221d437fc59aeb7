"""Loading the Data Vault from the revenue fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from metaforge.operators.vault_load import VaultLoader
from metaforge.session import work_location
from metaforge.sources.tables import Tables

_STAGE = {"STAGE_SCHEMA": "ACCESS_LAYER", "STAGE_TABLE": "fact_nation_orders"}
HUB_LOADS = [Row(**_STAGE, HUB_NAME="H_ORDER", HUB_ALIAS="H_ORDER", BK_SOURCE_COLUMN_LIST="order_key"),
             Row(**_STAGE, HUB_NAME="H_NATION", HUB_ALIAS="H_NATION", BK_SOURCE_COLUMN_LIST="nation")]
LINK_LOADS = [Row(**_STAGE, LINK_NAME="L_ORDER_NATION_SOLD_IN", REFERENCED_HUB_NAME_1="H_ORDER",
                  REFERENCED_HUB_NAME_2="H_NATION")]
SATELLITE_LOADS = [Row(**_STAGE, SAT_NAME="H_ORDER_S_ORDER", REFERENCED_OBJECT_NAME="H_ORDER",
                       DELTA_HASH_SRC_COLUMN_LIST="revenue,orderdate")]


def load_orders_into(spark: SparkSession, orders: DataFrame, target: str) -> DataFrame:
    """Load rows of the revenue fact into the vault at ``target`` and return all its rows."""
    loader = VaultLoader(target, HUB_LOADS, LINK_LOADS, SATELLITE_LOADS, "loaded_at")
    loader.load(orders)
    tables = [spark.read.parquet(f"{target}/{name}").withColumn("table_name", F.lit(name))
              for name in loader.tables()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables).select(
        "table_name", "hash_key", "order_key", "nation", "orderdate", "revenue", "load_date")


def load_data_vault(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hubs of orders and nations, their link, and the history of each order's date and revenue."""
    return load_orders_into(spark, Tables(spark, base_dir).fact_nation_orders,
                            work_location(spark, "load_data_vault"))
