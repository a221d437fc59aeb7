"""Learning from the catalog: key-flag prediction and column-mapping suggestions.

Both learn from what curators already stated: attributes whose key flag is
set, and stage columns that lineage already maps to business attributes.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaforge.sources.tables import CatalogGraph
from metaforge.operators.vault import business_objects


def labelled_business_attributes(g: CatalogGraph, model_id: str | None) -> DataFrame:
    """Business attributes with the raw key flag (NULL when not stated) and their object."""
    objs = business_objects(g, model_id)
    return (g.attribute.select(F.col("id").alias("attribute_id"),
                               F.col("label").alias("attribute_label"),
                               F.col("parent_id").alias("object_id"), "identifying")
            .join(objs, "object_id"))


def _tokens(label: str) -> F.Column:
    """Lower-case word tokens of a label, with the whole label as one more token."""
    c = F.lower(F.trim(F.col(label)))
    words = F.filter(F.split(c, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.concat(words, F.array(F.concat(F.lit("label="), c)))


def key_flag_features(attrs: DataFrame) -> DataFrame:
    """Token features of each attribute: its own label's words and its object's words."""
    obj_words = F.transform(
        F.filter(F.split(F.lower(F.col("object_label")), r"[^\p{L}\p{N}]+"), lambda w: w != ""),
        lambda w: F.concat(F.lit("obj:"), w))
    return attrs.withColumn("tokens", F.concat(_tokens("attribute_label"), obj_words))


def predict_business_keys(attrs: DataFrame, num_features: int = 1 << 14,
                          reg_param: float = 0.01) -> DataFrame:
    """Train on attributes with a stated key flag; score those whose flag is NULL.

    A hashed bag of label tokens feeds a logistic regression (MLlib, trained
    distributed). Returns every unflagged attribute with ``key_probability``
    and ``predicted_is_key``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF

    feats = key_flag_features(attrs)
    train = feats.filter(F.col("identifying").isNotNull()).withColumn(
        "label", F.col("identifying").cast("double"))
    todo = feats.filter(F.col("identifying").isNull())
    pipe = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=50)])
    model = pipe.fit(train)
    scored = model.transform(todo)
    p = F.get(vector_to_array(F.col("probability")), 1)
    return scored.select("attribute_id", "attribute_label", "object_id", "object_label",
                         p.alias("key_probability"),
                         (p >= 0.5).alias("predicted_is_key"))


def column_name_key(c: str) -> F.Column:
    """A stage column name reduced for matching: upper case, separators unified, numeric suffix off."""
    u = F.upper(F.trim(F.col(c)))
    u = F.regexp_replace(u, r"[^\p{L}\p{N}]+", "_")
    u = F.regexp_replace(u, r"_\d+$", "")
    return F.regexp_replace(u, r"^_+|_+$", "")


def mapping_scores(mapped: DataFrame) -> DataFrame:
    """Per column name key and business attribute: how often it was mapped, and its share.

    ``mapped`` holds ``(stage_column, attribute_id)`` lineage rows.
    """
    keyed = mapped.select(column_name_key("stage_column").alias("name_key"), "attribute_id")
    counts = keyed.groupBy("name_key", "attribute_id").agg(F.count(F.lit(1)).alias("support"))
    totals = keyed.groupBy("name_key").agg(F.count(F.lit(1)).alias("total"))
    return counts.join(totals, "name_key").select(
        "name_key", "attribute_id", "support", (F.col("support") / F.col("total")).alias("confidence"))


def suggest_column_mappings(unmapped: DataFrame, mapped: DataFrame, attrs: DataFrame) -> DataFrame:
    """All business attributes that columns named like an unmapped stage column are mapped to.

    ``support`` and ``confidence`` tell good candidates from poor ones; readers take
    as many as they want to look at.
    """
    labels = attrs.select("attribute_id", "attribute_label", "object_label")
    return (unmapped.withColumn("name_key", column_name_key("stage_column"))
            .join(mapping_scores(mapped).join(labels, "attribute_id"), "name_key")
            .select("stage_attribute_id", "stage_schema", "stage_table", "stage_column",
                    F.col("attribute_id").alias("suggested_attribute_id"),
                    "attribute_label", "object_label", "support", "confidence"))


def suggest_mappings_by_name(unmapped: DataFrame, mapped: DataFrame, attrs: DataFrame) -> DataFrame:
    """The suggestions of all unmapped columns, stored once for all columns of one name.

    A name that many tables use is also mapped to many attributes, so that one row per column
    and attribute would grow with the square of the warehouse. Here every column that has
    suggestions gives one row without ``suggested_attribute_id``, and one column of each
    ``name_key`` gives a further row for each attribute suggested to all columns of that key.
    """
    columns = ["stage_attribute_id", "stage_schema", "stage_table", "stage_column"]
    keyed = unmapped.select(column_name_key("stage_column").alias("name_key"), *columns)
    examples = keyed.groupBy("name_key").agg(F.min(F.struct(*columns)).alias("example"))
    suggested = suggest_column_mappings(examples.select("example.*"), mapped, attrs).withColumn(
        "name_key", column_name_key("stage_column"))
    known = mapping_scores(mapped).join(attrs.select("attribute_id"), "attribute_id", "left_semi")
    members = keyed.join(known.select("name_key").distinct(), "name_key", "left_semi")
    return members.unionByName(suggested, allowMissingColumns=True)
