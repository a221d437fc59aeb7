"""Streaming jobs: live revenue, order upserts, chat flattening, column publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaforge.operators import assets as A
from metaforge.operators.answers import question_outcomes
from metaforge.operators.chat import flatten_messages, unique_messages
from metaforge.operators.semantic import latest_load_order
from metaforge.plans.publish import source_system_assets
from metaforge.schemas import ASSET_COLUMNS, INPUT_SCHEMAS
from metaforge.session import work_location
from metaforge.sources.sinks import write_and_read_back
from metaforge.sources.tables import Tables
from metaforge.streaming.versioned import VersionedTable

DAILY_SCHEMA = T.StructType([T.StructField("orderdate", T.DateType()),
                             T.StructField("nation", T.StringType()),
                             T.StructField("revenue", T.DecimalType(28, 2))])
FACT_SCHEMA = INPUT_SCHEMAS["fact_nation_orders"]


def stream_source(base_dir: str, name: str) -> str:
    """The stream path of one table of a folder (a pattern: file streams list what matches)."""
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# Revenue per day and nation ----------------------------------------------------------

def daily_revenue_updates(fact_stream: DataFrame) -> DataFrame:
    """Running revenue per order day and nation; no row is dropped for lateness.

    The state holds one sum per (day, nation), which grows with the calendar,
    not with the rows, so no watermark is needed to bound it.
    """
    return fact_stream.groupBy("orderdate", "nation").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"))


def keep_daily_revenue(fact_stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Run the stream to the end of its input; returns the target table's newest version."""
    spark = fact_stream.sparkSession
    table = VersionedTable(spark, target, DAILY_SCHEMA)

    def merge(updates: DataFrame, batch_id: int) -> None:
        prev = table.current(before=batch_id)
        keep = prev.join(updates, prev["orderdate"].eqNullSafe(updates["orderdate"]) &
                         prev["nation"].eqNullSafe(updates["nation"]), "left_anti")
        table.commit(keep.unionByName(updates), batch_id)

    _run(daily_revenue_updates(fact_stream).writeStream.outputMode("update")
         .foreachBatch(merge), checkpoint)
    return table.current()


def stream_daily_nation_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per order day and nation, kept up to date from the fact read as a stream."""
    out = work_location(spark, "stream_daily_nation_revenue")
    src = read_stream(spark, stream_source(base_dir, "fact_nation_orders"), "fact_nation_orders")
    return keep_daily_revenue(src, f"{out}/table", f"{out}/checkpoint")


# Latest load per order ---------------------------------------------------------------

def _latest_per_order(df: DataFrame) -> DataFrame:
    best = df.groupBy("order_key").agg(F.max(latest_load_order()).alias("b"))
    return best.select("order_key", "b.orderdate", "b.nation", "b.revenue", "b.loaded_at")


def upsert_fact_loads(fact_stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Merge micro-batches into a table with one row per order; the latest load wins.

    A batch writes only its own latest loads, to a folder that a replay of the batch
    writes again. Reading takes the latest of these. ``compact_fact_loads`` merges
    what has gathered, whenever reading becomes slow.
    """
    columns = [f.name for f in FACT_SCHEMA.fields]

    def merge(batch: DataFrame, batch_id: int) -> None:
        _latest_per_order(batch).select(columns).write.mode("overwrite").parquet(
            f"{target}/batch={batch_id}")

    _run(fact_stream.writeStream.foreachBatch(merge), checkpoint)
    return current_fact_loads(fact_stream.sparkSession, target)


def current_fact_loads(spark: SparkSession, target: str) -> DataFrame:
    """The latest load of each order in a table of ``upsert_fact_loads``."""
    return _latest_per_order(spark.read.schema(FACT_SCHEMA).parquet(target))


def compact_fact_loads(spark: SparkSession, target: str, compacted: str) -> DataFrame:
    """Write the present latest loads to ``compacted``, a new folder of the same layout."""
    current_fact_loads(spark, target).write.parquet(f"{compacted}/batch=-1")
    return current_fact_loads(spark, compacted)


def stream_fact_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order, merged from the fact read as a stream."""
    out = work_location(spark, "stream_fact_upsert")
    src = read_stream(spark, stream_source(base_dir, "fact_nation_orders"), "fact_nation_orders")
    return upsert_fact_loads(src, f"{out}/table", f"{out}/checkpoint")


# Chat messages -----------------------------------------------------------------------

def flatten_message_stream(messages: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Append the items of every first copy of a message to ``target`` (exactly once).

    Copies of a message are dropped across batches by the streaming
    de-duplication state, keyed by (conv_id, turn).
    """
    spark = messages.sparkSession
    unique = messages.dropDuplicates(["conv_id", "turn"])
    _run(flatten_messages(unique).writeStream.format("parquet").option("path", target)
         .outputMode("append"), checkpoint)
    return spark.read.parquet(target)


def stream_message_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chat log items, flattened from the chat log read as a stream."""
    out = work_location(spark, "stream_message_items")
    src = read_stream(spark, stream_source(base_dir, "chat_messages"), "chat_messages")
    return flatten_message_stream(src, f"{out}/items", f"{out}/checkpoint")


# Question outcomes -------------------------------------------------------------------

OUTCOME_SCHEMA = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("turn", T.LongType()),
    T.StructField("item_pos", T.IntegerType()), T.StructField("question", T.StringType()),
    T.StructField("outcome", T.StringType()), T.StructField("wait_seconds", T.DoubleType()),
    T.StructField("from_suggestion", T.BooleanType())])
#: Stored messages are spread over this many folders by conversation.
MESSAGE_FOLDERS = 32


def keep_question_outcomes(messages: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Keep the outcome of every user question while messages arrive in any order.

    Each batch stores its messages, then derives the questions of the conversations it
    touched anew from all their messages so far: a late answer, suggestion or repeated message
    thus corrects earlier rows. A replay of a batch writes its own folders again.
    """
    spark = messages.sparkSession
    stored_schema = T.StructType([*messages.schema.fields, T.StructField("batch", T.LongType()),
                                  T.StructField("folder", T.IntegerType())])
    spark.createDataFrame([], OUTCOME_SCHEMA).write.mode("overwrite").parquet(
        f"{target}/outcomes/batch=-1")

    def merge(batch: DataFrame, batch_id: int) -> None:
        folder = F.pmod(F.xxhash64("conv_id"), F.lit(MESSAGE_FOLDERS)).cast("int")
        batch.withColumn("folder", folder).write.mode("overwrite").partitionBy("folder").parquet(
            f"{target}/messages/batch={batch_id}")
        stored = spark.read.schema(stored_schema).parquet(f"{target}/messages")
        arrived = stored.filter(F.col("batch") == batch_id)
        folders = [r["folder"] for r in arrived.select("folder").distinct().collect()]
        touched = stored.filter(F.col("folder").isin(folders)).join(
            arrived.select("conv_id").distinct(), "conv_id", "left_semi")
        question_outcomes(unique_messages(touched)).write.mode("overwrite").parquet(
            f"{target}/outcomes/batch={batch_id}")

    _run(messages.writeStream.foreachBatch(merge), checkpoint)
    return current_question_outcomes(spark, target)


def current_question_outcomes(spark: SparkSession, target: str) -> DataFrame:
    """The newest row of each question in a table of ``keep_question_outcomes``."""
    rows = spark.read.schema(T.StructType([*OUTCOME_SCHEMA.fields, T.StructField("batch", T.LongType())])
                             ).parquet(f"{target}/outcomes")
    key = ["conv_id", "turn", "item_pos"]
    rest = [f.name for f in OUTCOME_SCHEMA.fields if f.name not in key]
    newest = rows.groupBy(*key).agg(F.max(F.struct("batch", *rest)).alias("newest"))
    return newest.select(*key, *[f"newest.{c}" for c in rest])


def stream_question_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each user question was answered, from the chat log read as a stream."""
    out = work_location(spark, "stream_question_outcomes")
    src = read_stream(spark, stream_source(base_dir, "chat_messages"), "chat_messages")
    return keep_question_outcomes(src, f"{out}/table", f"{out}/checkpoint")


# Publishing stage columns --------------------------------------------------------------

def publish_column_stream(t: Tables, columns: DataFrame, target: str,
                          checkpoint: str) -> DataFrame:
    """Turn streamed listing rows into incoming attribute assets, appended exactly once.

    Schemas, tables and the stored catalog are static; only the column listing
    streams. The merged catalog is the stored catalog merged with every
    incoming asset so far, which does not depend on how rows were batched.
    """
    spark = columns.sparkSession
    static_t = _StreamingColumns(t, columns)
    incoming = source_system_assets(static_t, t.catalog_assets, to_merge=True).attributes
    _run(A.as_assets(incoming).writeStream.format("parquet").option("path", target)
         .outputMode("append"), checkpoint)
    arrived = spark.read.schema(A.as_assets(incoming).schema).parquet(target)
    return A.upsert_assets(t.catalog_assets, arrived).select(ASSET_COLUMNS)


class _StreamingColumns(Tables):
    """The tables of a folder with the column listing replaced by a stream."""

    def __init__(self, t: Tables, columns: DataFrame):
        super().__init__(t.spark, t.base_dir)
        self._columns = columns

    def __getattr__(self, name: str) -> DataFrame:
        if name == "info_columns":
            return self._columns
        return super().__getattr__(name)


def stream_stage_column_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog with stage columns published as they arrive in the column listing."""
    out = work_location(spark, "stream_stage_column_publish")
    t = Tables(spark, base_dir)
    cols = read_stream(spark, stream_source(base_dir, "info_columns"), "info_columns")
    merged = publish_column_stream(t, cols, f"{out}/incoming", f"{out}/checkpoint")
    return write_and_read_back(merged, f"{out}/catalog")
