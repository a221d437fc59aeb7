"""Jobs that write converge: running again in the same folder gives the same tables."""

from metaforge.plans.refresh import refresh_metadata_into
from metaforge.plans.vault import write_vault_config
from metaforge.schemas import CONFIG_TABLES


def snapshot(spark, folder):
    return {t: sorted(map(tuple, spark.read.parquet(f"{folder}/{t}").collect()), key=repr)
            for t in CONFIG_TABLES}


def test_vault_config_rerun_gives_same_tables(spark, sf0001, scratch):
    first = sorted(map(tuple, write_vault_config(spark, sf0001, scratch).collect()), key=repr)
    tables = snapshot(spark, scratch)
    second = sorted(map(tuple, write_vault_config(spark, sf0001, scratch).collect()), key=repr)
    assert first == second and snapshot(spark, scratch) == tables
    for t, cols in CONFIG_TABLES.items():
        assert spark.read.parquet(f"{scratch}/{t}").columns == cols


def test_refresh_cycle_restarts_to_the_same_result(spark, sf0001, scratch):
    one = sorted(map(tuple, refresh_metadata_into(spark, sf0001, scratch).collect()))
    catalog = sorted(map(tuple, spark.read.parquet(
        f"{scratch}/business_rules/catalog").collect()), key=repr)
    two = sorted(map(tuple, refresh_metadata_into(spark, sf0001, scratch).collect()))
    assert one == two
    assert sorted(map(tuple, spark.read.parquet(
        f"{scratch}/business_rules/catalog").collect()), key=repr) == catalog
    steps = {s for s, _, _ in one}
    assert steps == {"source_systems", "business_rules", "vault_config"}
