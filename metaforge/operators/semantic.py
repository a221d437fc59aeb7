"""Semantic model: dimensions and measures declared over a fact table.

The model gives each declared field an executable meaning: a field is an SQL
expression over the base table, cast to its declared type; a measure has a
default aggregation and synonyms. Requests name measures, dimensions, a time
grain and a filter and become one aggregate with a single shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaforge.functions.columns import trim_ws

_TYPES: dict[str, T.DataType] = {
    "date": T.DateType(), "varchar": T.StringType(), "string": T.StringType(),
    "number": T.DecimalType(18, 2), "integer": T.LongType(), "boolean": T.BooleanType(),
}


@dataclass(frozen=True)
class Field:
    name: str
    expr: str
    data_type: str
    description: str = ""
    unique: bool = False
    sample_values: tuple[str, ...] = ()
    synonyms: tuple[str, ...] = ()
    default_aggregation: str | None = None

    def column(self) -> Column:
        return F.expr(self.expr).cast(_TYPES[self.data_type]).alias(self.name)


@dataclass(frozen=True)
class LogicalTable:
    name: str
    base_table: str
    description: str = ""
    time_dimensions: tuple[Field, ...] = ()
    dimensions: tuple[Field, ...] = ()
    measures: tuple[Field, ...] = ()

    def fields(self) -> tuple[Field, ...]:
        return self.time_dimensions + self.dimensions + self.measures

    def field(self, name: str) -> Field:
        for f in self.fields():
            if f.name == name:
                return f
        raise KeyError(f"{self.name} declares no field {name!r}")

    def measure_for(self, term: str) -> Field:
        """The measure named ``term`` or having it as a synonym (case and outer blanks ignored)."""
        t = term.strip().lower()
        for m in self.measures:
            if t == m.name.lower() or t in (s.lower() for s in m.synonyms):
                return m
        raise KeyError(f"no measure of {self.name} is called {term!r}")


@dataclass(frozen=True)
class VerifiedQuery:
    name: str
    question: str
    sql: str


@dataclass(frozen=True)
class SemanticModel:
    name: str
    tables: tuple[LogicalTable, ...]
    verified_queries: tuple[VerifiedQuery, ...] = field(default=())

    def table(self, name: str) -> LogicalTable:
        for t in self.tables:
            if t.name == name:
                return t
        raise KeyError(name)


def _field(d: dict) -> Field:
    return Field(name=d["name"], expr=d.get("expr", d["name"]),
                 data_type=str(d.get("data_type", "varchar")).lower(),
                 description=d.get("description", "") or "", unique=bool(d.get("unique", False)),
                 sample_values=tuple(str(v) for v in d.get("sample_values", []) or []),
                 synonyms=tuple(d.get("synonyms", []) or []),
                 default_aggregation=d.get("default_aggregation"))


def load_semantic_model(text: str) -> SemanticModel:
    """A semantic model from its YAML text (name, tables, verified_queries).

    A table's ``base_table`` may be a mapping (database, schema, table); its
    ``table`` part names the Spark table or view the model reads.
    """
    import yaml

    doc = yaml.safe_load(text)
    tables = []
    for t in doc.get("tables", []):
        base = t.get("base_table", t["name"])
        if isinstance(base, dict):
            base = str(base.get("table", t["name"])).lower()
        tables.append(LogicalTable(
            name=t["name"], base_table=base, description=t.get("description", "") or "",
            time_dimensions=tuple(_field(f) for f in t.get("time_dimensions", []) or []),
            dimensions=tuple(_field(f) for f in t.get("dimensions", []) or []),
            measures=tuple(_field(f) for f in t.get("measures", []) or [])))
    verified = tuple(VerifiedQuery(v["name"], v["question"], str(v["sql"]).strip())
                     for v in doc.get("verified_queries", []) or [])
    return SemanticModel(doc.get("name", ""), tuple(tables), verified)


# The statement behind the model's one verified question: revenue by calendar
# year and nation over the access-layer fact.
YEARLY_REVENUE_SQL = ("SELECT year(orderdate) AS year, nation, SUM(revenue) AS revenue\n"
                      "FROM fact_nation_orders\nGROUP BY 1, 2\nORDER BY 1, 2;")

# The revenue model: daily order revenue per nation, as the analyst chat uses it.
REVENUE_MODEL = SemanticModel(
    name="revenue",
    tables=(LogicalTable(
        name="daily_nation_revenue",
        base_table="fact_nation_orders",
        description="What customers of each nation ordered, one row per order.",
        time_dimensions=(Field("orderdate", "orderdate", "date",
                               "Day on which the order was placed"),),
        dimensions=(Field("nation", "nation", "varchar", "Nation of the customer"),),
        measures=(Field("revenue", "revenue", "number",
                        "Value of the orders, credit notes taken off",
                        synonyms=("sales", "income"), default_aggregation="sum"),),
    ),),
    verified_queries=(VerifiedQuery("yearly revenue per nation", "yearly revenue per nation",
                                    YEARLY_REVENUE_SQL),),
)
REVENUE_TABLE = REVENUE_MODEL.table("daily_nation_revenue")

_AGGS = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max, "count": F.count,
         "count_distinct": F.count_distinct}


def semantic_view(base: DataFrame, table: LogicalTable = REVENUE_TABLE) -> DataFrame:
    """Each declared field under its name and type; undeclared columns are not returned."""
    return base.select([f.column() for f in table.fields()])


def _grain(col: str, grain: str | None) -> tuple[str, Column]:
    c = F.col(col)
    if grain is None:
        return col, c
    if grain == "year":
        return "year", F.year(c).cast("int").alias("year")
    if grain in ("month", "quarter", "week"):
        return grain, F.date_trunc(grain, c).cast("date").alias(grain)
    if grain == "day":
        return "day", c.cast("date").alias("day")
    raise ValueError(f"unknown time grain {grain!r}")


def semantic_aggregate(view: DataFrame, measures: list[str] | dict[str, str],
                       by: list[str] = (), time_dimension: str | None = None,
                       grain: str | None = None, where: Column | None = None,
                       table: LogicalTable = REVENUE_TABLE) -> DataFrame:
    """Apply each measure's default aggregation by dimensions and a time grain.

    ``measures`` is a list of measure names, or a mapping output name ->
    measure name. ``where`` filters the view rows before grouping.
    """
    named = dict(measures) if isinstance(measures, dict) else {m: m for m in measures}
    if where is not None:
        view = view.filter(where)
    keys = []
    if time_dimension is not None:
        keys.append(_grain(time_dimension, grain)[1])
    keys += [F.col(d) for d in by]
    aggs = []
    for out, m in named.items():
        f = table.field(m)
        aggs.append(_AGGS[f.default_aggregation or "sum"](F.col(f.name)).alias(out))
    return view.groupBy(*keys).agg(*aggs)


def semantic_synonyms(view: DataFrame, terms: list[str], by: list[str] = ("nation",),
                      time_dimension: str = "orderdate", grain: str = "year",
                      table: LogicalTable = REVENUE_TABLE) -> DataFrame:
    """A request naming measures by synonym; each term becomes a lower-case output column."""
    named = {t.strip().lower(): table.measure_for(t).name for t in terms}
    return semantic_aggregate(view, named, list(by), time_dimension, grain, table=table)


def profile_dimensions(view: DataFrame, table: LogicalTable = REVENUE_TABLE,
                       k: int = 4) -> DataFrame:
    """Per dimension: non-NULL rows, distinct values, uniqueness and the k smallest values.

    Values are profiled as text (dates as yyyy-MM-dd). The k smallest come
    from a window limit, which Spark applies before the shuffle as well, so no
    task holds all distinct values of a dimension.
    """
    dims = table.time_dimensions + table.dimensions
    stacked = None
    for d in dims:
        part = view.select(F.lit(d.name).alias("dimension"),
                           F.col(d.name).cast("string").alias("value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    values = (stacked.filter(F.col("value").isNotNull())
              .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n")))
    stats = values.groupBy("dimension").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
        (F.max("n") <= 1).alias("is_unique"))
    rn = F.row_number().over(Window.partitionBy("dimension").orderBy("value"))
    samples = (values.select("dimension", "value", rn.alias("rn")).filter(F.col("rn") <= k)
               .groupBy("dimension")
               .agg(F.array_sort(F.collect_list("value")).alias("sample_values")))
    names = view.sparkSession.createDataFrame([(d.name,) for d in dims], "dimension string")
    return (names.join(stats, "dimension", "left").join(samples, "dimension", "left")
            .select("dimension", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint")
                    .alias("distinct_values"),
                    F.coalesce("is_unique", F.lit(True)).alias("is_unique"),
                    F.coalesce("sample_values", F.array().cast("array<string>"))
                    .alias("sample_values")))


# Fact analytics -------------------------------------------------------------

def daily_nation_revenue(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Order revenue per order day and customer nation, each price rounded to cents first.

    Orders and customers meet in a shuffle join on the customer key.
    """
    o = orders.select(F.col("o_custkey").alias("c_custkey"),
                      F.to_date("o_orderdate").alias("orderdate"),
                      F.round(F.col("o_totalprice"), 2).cast("decimal(18,2)").alias("price"))
    c = customer.select("c_custkey", F.col("c_nationkey").alias("n_nationkey"))
    n = nation.select("n_nationkey", F.col("n_name").alias("nation"))
    return (o.join(c, "c_custkey").join(n, "n_nationkey")
            .groupBy("orderdate", "nation")
            .agg(F.sum("price").cast("decimal(28,2)").alias("revenue")))


def yearly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue by calendar year and nation as stored."""
    return (fact.groupBy(F.year("orderdate").cast("int").alias("year"), "nation")
            .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue")))


def yearly_revenue_per_nation(fact: DataFrame) -> DataFrame:
    """``yearly_revenue`` sorted by year and nation (NULL nation first)."""
    return yearly_revenue(fact).orderBy(F.col("year").asc_nulls_first(),
                                        F.col("nation").asc_nulls_first())


def revenue_rollup(fact: DataFrame) -> DataFrame:
    """Year-and-nation revenue with year subtotals and a grand total (one ROLLUP)."""
    g = (fact.rollup(F.year("orderdate").cast("int").alias("year"), "nation")
         .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
              F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "nation").when(F.col("_gid") == 1, "year")
             .otherwise("total"))
    return g.select(level.alias("level"), "year", "nation", "revenue")


def top_nations_by_revenue(yearly: DataFrame, k: int = 5) -> DataFrame:
    """The k nations with the highest revenue per year (ties broken by nation)."""
    w = Window.partitionBy("year").orderBy(F.col("revenue").desc(), F.col("nation").asc())
    return (yearly.filter(F.col("nation").isNotNull() & F.col("revenue").isNotNull())
            .select("year", F.row_number().over(w).alias("rank"), "nation", "revenue")
            .filter(F.col("rank") <= k))


def revenue_year_over_year(yearly: DataFrame) -> DataFrame:
    """Growth of each nation's revenue against the calendar year before (gaps not bridged)."""
    cur = yearly.filter(F.col("nation").isNotNull())
    prev = cur.select((F.col("year") + 1).alias("year"), "nation",
                      F.col("revenue").alias("prev_revenue"))
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")).cast("double") /
                    F.abs(F.col("prev_revenue")).cast("double"))
    return (cur.join(prev, ["year", "nation"], "left")
            .select("year", "nation", "revenue", "prev_revenue", growth.alias("growth")))


def revenue_share_per_nation_year(yearly: DataFrame) -> DataFrame:
    """Each nation's share of its year's total revenue."""
    total = F.sum("revenue").over(Window.partitionBy("year")).cast("decimal(38,2)")
    y = yearly.select("year", "nation", "revenue", total.alias("year_total"))
    share = F.when(F.col("year_total") != 0,
                   F.col("revenue").cast("double") / F.col("year_total").cast("double"))
    return y.select("year", "nation", "revenue", "year_total", share.alias("share"))


def approx_revenue_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of revenue per nation (rank error 1/accuracy)."""
    r = F.col("revenue").cast("double")
    q = F.percentile_approx(r, [0.5, 0.9], accuracy)
    return (fact.filter(F.col("revenue").isNotNull())
            .groupBy("nation")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("nation", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def latest_load_order() -> Column:
    """The ordering that decides which load of an order wins: loaded_at, revenue, nation.

    NULL sorts lowest in a struct comparison; the order date breaks any
    remaining tie so the choice is deterministic.
    """
    return F.struct("loaded_at", "revenue", "nation", "orderdate")


def dedupe_fact_loads(fact: DataFrame) -> DataFrame:
    """One row per order: its latest load.

    A max over a struct is an ordinary aggregate, so each task combines its
    rows per order before the shuffle (a hot order costs one row per task).
    """
    best = (fact.groupBy("order_key").agg(F.max(latest_load_order()).alias("b")))
    return best.select("order_key", "b.orderdate", "b.nation", "b.revenue", "b.loaded_at")


def match_key(c: str | Column) -> Column:
    """Normalised question text for verified-query matching: outer white space off, lower case."""
    return F.lower(trim_ws(c))
