"""The whole metadata cycle: publish source systems, publish business rules, derive configs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.plans.publish import outcomes_of, publish_business_rules, publish_source_systems
from metaforge.plans.vault import write_vault_config
from metaforge.session import work_location


def refresh_metadata_into(spark: SparkSession, base_dir: str, run_dir: str) -> DataFrame:
    """Run the three steps below ``run_dir``; each step reads what the previous one wrote.

    Every step overwrites its own output folder, so running again with the
    same ``run_dir`` after a stop at any point converges to the same result.
    Returns ``(step, outcome, items)``.
    """
    first = publish_source_systems(spark, base_dir, f"{run_dir}/source_systems")
    second = publish_business_rules(spark, base_dir, f"{run_dir}/business_rules", catalog=first)
    configs = write_vault_config(spark, base_dir, f"{run_dir}/vault_config", assets=second)

    def counted(step: str, df: DataFrame, col: str) -> DataFrame:
        return df.groupBy(F.col(col).alias("outcome")).agg(
            F.count(F.lit(1)).alias("items")).select(F.lit(step).alias("step"), "outcome",
                                                     "items")

    return (counted("source_systems", outcomes_of(spark, f"{run_dir}/source_systems"), "outcome")
            .unionByName(counted("business_rules",
                                 outcomes_of(spark, f"{run_dir}/business_rules"), "outcome"))
            .unionByName(counted("vault_config", configs, "table_name")))


def refresh_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole metadata cycle in a new run folder; one row per step and outcome."""
    return refresh_metadata_into(spark, base_dir, work_location(spark, "refresh_metadata"))
