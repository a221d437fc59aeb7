"""Table scans with declared schemas, and the catalog graph views.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers always pass the declared schema, so Parquet column pruning and filter
pushdown apply and no file is sampled for inference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.functions.columns import never_broadcast
from metaforge.schemas import INPUT_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table of ``base_dir`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the input tables of one folder: ``Tables(spark, d).info_columns``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def scan_table(spark: SparkSession, source, schema=None) -> DataFrame:
    """Read a warehouse table from wherever it lives.

    ``source`` is a catalog table name (``db.table``), a path to a Parquet
    dataset (contains '/'), or a dict of JDBC options (``url``, ``dbtable`` or
    ``query``, credentials) for a warehouse reached over JDBC. ``schema``
    applies a declared schema to Parquet reads.
    """
    if isinstance(source, dict):
        return spark.read.format("jdbc").options(**source).load()
    if "/" in source:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(source)
    return spark.table(source)


def catalog_listings(spark: SparkSession, databases: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(info_tables, info_columns)`` listings of tables in Spark's own catalog.

    Spark has no information schema; the listing is catalog metadata read on
    the driver (names and schemas only, never rows). Positions are the 1-based
    field index of each table's schema.
    """
    from metaforge.schemas import INPUT_SCHEMAS

    tables, columns = [], []
    for db in databases:
        for t in spark.catalog.listTables(db):
            kind = "VIEW" if t.tableType in ("VIEW", "TEMPORARY") else "BASE TABLE"
            tables.append((db, t.name, kind, None, None))
            name = t.name if t.isTemporary else f"{db}.{t.name}"
            for i, f in enumerate(spark.table(name).schema.fields, start=1):
                columns.append((db, t.name, f.name, i, f.dataType.simpleString().upper(),
                                "YES" if f.nullable else "NO", None))
    return (spark.createDataFrame(tables, INPUT_SCHEMAS["info_tables"]),
            spark.createDataFrame(columns, INPUT_SCHEMAS["info_columns"]))


def scan_info_tables(info_tables: DataFrame) -> DataFrame:
    """The warehouse's table listing: ``(table_schema, table_name, table_type)``."""
    return info_tables.select("table_schema", "table_name", "table_type")


def scan_info_columns(info_columns: DataFrame) -> DataFrame:
    """The warehouse's column listing with 1-based ordinal positions."""
    return info_columns.select("table_schema", "table_name", "column_name",
                               F.col("ordinal_position").cast("int").alias("ordinal_position"))


def scheme_id(schemes: DataFrame, label: str) -> str | None:
    """Id of the catalog scheme with this label (the scheme table is a handful of rows).

    Raises when several schemes carry the label, since every path and model
    reference built from it would then be ambiguous.
    """
    rows = schemes.filter(F.col("label") == label).select("id").limit(2).collect()
    if len(rows) > 1:
        raise ValueError(f"more than one catalog scheme is labelled {label!r}")
    return rows[0]["id"] if rows else None


BUSINESS_MODEL = "Business Model"
SOURCE_SYSTEMS = "Source Systems"
REPORTING = "Reporting"


@dataclass(frozen=True)
class CatalogGraph:
    """The seven relational views of the data catalog.

    ``collection``, ``classifier`` and ``attribute`` are the three asset levels
    of the one asset table; business side and stage side live in the same
    views, so lineage queries self-join them.
    """

    scheme: DataFrame
    collection: DataFrame
    classifier: DataFrame
    attribute: DataFrame
    association: DataFrame
    transforms_to: DataFrame
    transforms_from: DataFrame

    def persisted(self) -> "CatalogGraph":
        """The same graph with every view kept in executor memory and disk.

        For jobs that read the views many times; blocks lost with an executor
        are recomputed from the scans. Call ``unpersist()`` when done.
        """
        from pyspark import StorageLevel

        return CatalogGraph(**{k: v.persist(StorageLevel.MEMORY_AND_DISK)
                               for k, v in self.__dict__.items()})

    def unpersist(self) -> None:
        for v in self.__dict__.values():
            v.unpersist()

    def views(self) -> dict[str, DataFrame]:
        return {"scheme": self.scheme, "collection": self.collection,
                "classifier": self.classifier, "attribute": self.attribute,
                "association": self.association, "transformsto": self.transforms_to,
                "transformsfrom": self.transforms_from}


def catalog_graph(schemes: DataFrame, assets: DataFrame, associations: DataFrame,
                  transforms_to: DataFrame, transforms_from: DataFrame) -> CatalogGraph:
    """Split the catalog export into its graph views (asset type matched exactly)."""
    kind = F.col("asset_type")
    return CatalogGraph(
        scheme=schemes.select("id"),
        collection=assets.filter(kind == "Collection").select("id", "label", "in_scheme"),
        classifier=assets.filter(kind == "UmlClass").select("id", "label", "in_collection"),
        attribute=never_broadcast(assets.filter(kind == "UmlAttribute").select(
            "id", "label", "parent_id", F.col("identifying").cast("boolean").alias("identifying"))),
        association=associations.select("id", "model_id", "_type", "name", "has_domain",
                                        "has_range"),
        transforms_to=transforms_to.select("resource_id", "transforms_to"),
        transforms_from=transforms_from.select("resource_id", "transforms_from"),
    )


def scan_catalog_graph(spark: SparkSession, base_dir: str,
                       assets: DataFrame | None = None) -> CatalogGraph:
    """Read the catalog graph of a table folder; ``assets`` overrides the asset table."""
    t = Tables(spark, base_dir)
    return catalog_graph(t.catalog_schemes, assets if assets is not None else t.catalog_assets,
                         t.catalog_associations, t.transforms_to, t.transforms_from)


def graph_view_counts(g: CatalogGraph) -> DataFrame:
    """Row count of every graph view, zero counts included, in one job."""
    parts = [df.select(F.lit(name).alias("view")) for name, df in g.views().items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counted = rows.groupBy("view").agg(F.count(F.lit(1)).alias("rows"))
    names = rows.sparkSession.createDataFrame([(n,) for n in g.views()], "view string")
    return names.join(counted, "view", "left").select(
        "view", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
