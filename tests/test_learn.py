"""Key-flag prediction (held-out accuracy) and mapping suggestions (brute force)."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from metaforge.operators import learn as L
from metaforge.plans.vault import derivation


def test_key_prediction_beats_majority_on_held_out_flags(spark, sf001):
    d = derivation(spark, sf001)
    stated = L.labelled_business_attributes(d.g, d.model_id).filter(
        F.col("identifying").isNotNull())
    held = F.abs(F.xxhash64("attribute_id")) % 5 == 0
    truth = {r["attribute_id"]: r["identifying"] for r in stated.filter(held).collect()}
    hidden = stated.withColumn("identifying",
                               F.when(held, F.lit(None).cast("boolean")).otherwise(
                                   F.col("identifying")))
    pred = {r["attribute_id"]: r["predicted_is_key"]
            for r in L.predict_business_keys(hidden).collect()}
    assert set(pred) == set(truth)
    accuracy = sum(pred[k] == v for k, v in truth.items()) / len(truth)
    majority = max(Counter(truth.values()).values()) / len(truth)
    assert accuracy > majority


def test_suggestions_match_brute_force(spark):
    # Mappings and stage columns made up for the test.
    mapped = spark.createDataFrame(
        [("CUSTOMER_ID", "a1"), ("customer id", "a1"), ("CUSTOMER_ID_2", "a2"),
         ("ORDER_NO", "a3"), ("ORDER_NO", "a3"), ("ORDER_NO", "a4"), ("ID", "a5"),
         ("ID", "a6"), ("ID", "a7"), ("ID", "a8"), ("ID", "a8")],
        "stage_column string, attribute_id string")
    attrs = spark.createDataFrame([(f"a{i}", f"Attr {i}", "Obj") for i in range(1, 9)],
                                  "attribute_id string, attribute_label string, "
                                  "object_label string")
    unmapped = spark.createDataFrame(
        [("s1", "S", "T", "Customer_Id"), ("s2", "S", "T", "ORDER_NO_7"), ("s3", "S", "T", "ID"),
         ("s4", "S", "T", "UNSEEN")],
        "stage_attribute_id string, stage_schema string, stage_table string, "
        "stage_column string")
    got = defaultdict(list)
    for r in L.suggest_column_mappings(unmapped, mapped, attrs).collect():
        got[r["stage_attribute_id"]].append((r["suggested_attribute_id"], r["support"]))

    def key(name):
        import re
        u = re.sub(r"[^0-9A-Za-z]+", "_", name.strip().upper())
        u = re.sub(r"_\d+$", "", u)
        return u.strip("_")

    counts = defaultdict(Counter)
    for col, att in mapped.collect():
        counts[key(col)][att] += 1
    for sid, col in [("s1", "Customer_Id"), ("s2", "ORDER_NO_7"), ("s3", "ID")]:
        assert sorted(got[sid]) == sorted(counts[key(col)].items())
    assert "s4" not in got


def test_columns_of_one_name_share_their_suggestions(spark):
    # Columns and mappings made up for the test: 30 tables and 20 attributes use the same name.
    mapped = spark.createDataFrame([("ID", f"a{i}") for i in range(20)], "stage_column string, attribute_id string")
    attrs = mapped.select("attribute_id", F.lit("Id").alias("attribute_label"), F.lit("O").alias("object_label"))
    unmapped = spark.createDataFrame(
        [(f"s{i}", "S", f"T{i}", "id") for i in range(30)] + [("other", "S", "T", "UNSEEN")],
        "stage_attribute_id string, stage_schema string, stage_table string, stage_column string")
    got = L.suggest_mappings_by_name(unmapped, mapped, attrs)
    assert got.count() == 30 + 20
    columns = got.filter("suggested_attribute_id is null").select("name_key", *unmapped.columns)
    whole = columns.join(got.filter("suggested_attribute_id is not null").drop(*unmapped.columns), "name_key")
    full = L.suggest_column_mappings(unmapped, mapped, attrs)
    assert sorted(map(tuple, whole.select(full.columns).collect())) == sorted(map(tuple, full.collect()))
