"""Scans of catalog tables and listings, and loading a semantic model from YAML."""

from metaforge.operators.semantic import REVENUE_MODEL, load_semantic_model, semantic_view
from metaforge.sources.tables import catalog_listings, scan_table
from metaforge.schemas import INPUT_SCHEMAS

MODEL_YAML = """
name: revenue
tables:
  - name: daily_nation_revenue
    base_table: {database: DWH, schema: ACCESS_LAYER, table: FACT_NATION_ORDERS}
    time_dimensions:
      - {name: orderdate, expr: orderdate, data_type: date}
    dimensions:
      - {name: nation, expr: nation, data_type: varchar, sample_values: [A, B]}
    measures:
      - name: revenue
        expr: revenue
        data_type: number
        synonyms: ["sales", "income"]
        default_aggregation: sum
verified_queries:
  - name: "yearly revenue per nation"
    question: "yearly revenue per nation"
    sql: "SELECT year(orderdate) AS year FROM fact_nation_orders GROUP BY 1;"
"""


def test_model_from_yaml(spark, sf0001):
    m = load_semantic_model(MODEL_YAML)
    t = m.table("daily_nation_revenue")
    assert t.base_table == "fact_nation_orders"
    assert t.measure_for("Income").name == "revenue"
    assert m.verified_queries[0].question == REVENUE_MODEL.verified_queries[0].question
    fact = scan_table(spark, f"{sf0001}/fact_nation_orders.parquet",
                      INPUT_SCHEMAS["fact_nation_orders"])
    assert semantic_view(fact, t).schema == semantic_view(fact).schema


def test_listings_from_spark_catalog(spark):
    spark.createDataFrame([(1, "x")], "a int, b string").createOrReplaceTempView("vw_demo")
    tables, columns = catalog_listings(spark, ["default"])
    t = {(r["table_name"], r["table_type"]) for r in tables.collect()}
    assert ("vw_demo", "VIEW") in t
    cols = sorted((r["column_name"], r["ordinal_position"], r["data_type"])
                  for r in columns.filter("table_name = 'vw_demo'").collect())
    assert cols == [("a", 1, "INT"), ("b", 2, "STRING")]
    assert scan_table(spark, "vw_demo").count() == 1
