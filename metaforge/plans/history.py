"""Jobs over what earlier publishes recorded of each stage column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metaforge.operators.history import as_of_join, value_periods
from metaforge.operators.vault import stage_columns_of_scheme
from metaforge.sources.tables import SOURCE_SYSTEMS, Tables, scan_catalog_graph, scheme_id


def column_type_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each published column kept its data type, from publish to publish.

    Types that differ in case only are the same; they are given in upper case.
    """
    published = (Tables(spark, base_dir).published_columns
                 .select("attribute_id", "published_at", F.upper("data_type").alias("data_type"))
                 .dropDuplicates(["attribute_id", "published_at"]))
    return value_periods(published, ["attribute_id"], "published_at", ["data_type"])


def _step(since: str, known: Column, changed: Column) -> Column:
    return F.struct(F.col(since).alias("since"), known.alias("known"), changed.alias("changed"))


def _recorded_columns(periods: DataFrame, stage_columns: DataFrame) -> DataFrame:
    """Per stage schema and time of a change: columns known by then, and those with another type now.

    ``recorded_columns`` counts all columns of the schema that were ever published.
    """
    own = Window.partitionBy("attribute_id")
    differs = F.when(F.col("data_type") != F.max_by("data_type", "valid_from").over(own), 1).otherwise(0)
    is_first = F.when(F.col("valid_from") == F.min("valid_from").over(own), 1).otherwise(0)
    steps = (periods.select("attribute_id", "valid_from", "valid_to", differs.alias("differs"),
                            is_first.alias("is_first"))
             .select("attribute_id", F.explode(F.array(
                 _step("valid_from", F.col("is_first"), F.col("differs")),
                 _step("valid_to", F.lit(0), -F.col("differs")))).alias("step"))
             .select("attribute_id", "step.*").filter("since is not null and (known != 0 or changed != 0)"))
    per_time = (steps.join(stage_columns.select("attribute_id", "stage_schema"), "attribute_id")
                .groupBy("stage_schema", "since").agg(F.sum("known").alias("known"),
                                                      F.sum("changed").alias("changed")))
    upto = Window.partitionBy("stage_schema").orderBy("since")
    return per_time.select(
        "stage_schema", "since", F.sum("known").over(upto).alias("known_columns"),
        F.sum("changed").over(upto).alias("changed_columns"),
        F.sum("known").over(Window.partitionBy("stage_schema")).alias("recorded_columns"))


def outdated_config_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exports written before columns of their stage schema changed type or were first published.

    The columns of a schema are counted once per publish, so that an export is compared with
    one row of counts and not with every column.
    """
    t = Tables(spark, base_dir)
    columns = stage_columns_of_scheme(scan_catalog_graph(spark, base_dir),
                                      scheme_id(t.catalog_schemes, SOURCE_SYSTEMS))
    counts = _recorded_columns(column_type_periods(spark, base_dir), columns)
    exports = t.config_exports.select("batch_id", "target_table", "stage_schema", "exported_at")
    recorded = counts.groupBy("stage_schema").agg(F.max("recorded_columns").alias("ever"))
    known, changed, ever = (F.coalesce(c, F.lit(0)) for c in ("known_columns", "changed_columns", "ever"))
    return (as_of_join(exports, counts.drop("recorded_columns"), ["stage_schema"], "exported_at", "since")
            .join(recorded, "stage_schema", "left")
            .select("batch_id", "target_table", "stage_schema", "exported_at",
                    known.alias("known_columns"), changed.alias("changed_columns"),
                    (ever - known).alias("new_columns"),
                    ((changed > 0) | (ever > known)).alias("outdated")))
