"""Chat log flattening, statement guard and question translation."""

import os

from pyspark.sql import functions as F

from metaforge.operators import chat as C
from metaforge.operators.text_to_sql import translate_questions
from metaforge.plans import chat as P
from metaforge.schemas import INPUT_SCHEMAS


def item(t, text=None, sugg=None, stmt=None):
    return (t, text, sugg, stmt)


def test_message_items_on_made_up_log(spark):
    # A chat log made up for the test: copies of a message, an empty suggestion
    # list, a chart item, NULL and empty content.
    msgs = [
        (1, 1, "user", None, [item("text", "hello")], None),
        (1, 1, "user", None, [item("text", "hello")], None),
        (1, 2, "analyst", "r1", [item("text", "here"), item("sql", stmt="SELECT 1"),
                                 item("suggestions", sugg=["a", None, "b"]),
                                 item("chart")], None),
        (1, 3, "analyst", "r2", [item("suggestions", sugg=[])], None),
        (2, 1, "user", None, None, None),
        (2, 2, "user", None, [], None),
        (2, 3, "analyst", "r3", [item("Text", "case matters")], None),
    ]
    df = spark.createDataFrame(msgs, INPUT_SCHEMAS["chat_messages"])
    got = sorted(tuple(r) for r in C.message_items(df).collect())
    assert got == sorted([
        (1, 1, "user", 1, "text", None, "hello"),
        (1, 2, "analyst", 1, "text", None, "here"),
        (1, 2, "analyst", 2, "sql", None, "SELECT 1"),
        (1, 2, "analyst", 3, "suggestion", 1, "a"),
        (1, 2, "analyst", 3, "suggestion", 2, None),
        (1, 2, "analyst", 3, "suggestion", 3, "b"),
        (1, 3, "analyst", 1, "suggestion", None, None),
    ], key=repr)
    counts = {r["conv_id"]: r for r in C.conversation_item_counts(df).collect()}
    assert (counts[1]["turns"], counts[1]["user_turns"], counts[1]["sql_items"],
            counts[1]["suggestion_items"], counts[1]["text_items"]) == (3, 1, 1, 2, 2)
    assert (counts[2]["turns"], counts[2]["text_items"]) == (3, 0)


def test_statement_guard(spark, sf0001):
    fact = spark.read.parquet(os.path.join(sf0001, "fact_nation_orders.parquet"))
    fact.createOrReplaceTempView("fact_nation_orders")
    n = fact.count()

    def run(statement):
        return C.run_statement(spark, statement)

    assert run("DROP TABLE fact_nation_orders;").status == "rejected"
    assert run("SELECT 1; DROP TABLE fact_nation_orders").status == "rejected"
    assert run("WITH x AS (SELECT 1) INSERT INTO fact_nation_orders SELECT * FROM x").status \
        == "rejected"
    assert run("CREATE TABLE t AS SELECT 1").status == "rejected"
    assert run("SELECT no_such_column FROM fact_nation_orders").status == "failed"
    ok = run("SELECT nation, SUM(revenue) FROM fact_nation_orders GROUP BY nation;")
    assert ok.status == "ok" and ok.result_columns == 2 and ok.result_rows > 0
    top = run("WITH y AS (SELECT nation FROM fact_nation_orders) SELECT * FROM y LIMIT 5")
    assert (top.status, top.result_rows) == ("ok", 5)
    assert spark.table("fact_nation_orders").count() == n


def test_commands_have_no_effect(spark, scratch):
    session = C.query_session(spark)
    numbers = spark.range(5).cache()
    assert numbers.count() == 5
    session.range(3).createOrReplaceTempView("t")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    database = session.catalog.currentDatabase()
    java = ["SELECT reflect('java.lang.System', 'setProperty', 'touched', 'yes')",
            "SELECT `Try_Reflect`('java.lang.System', 'setProperty', 'touched', 'yes')",
            "SELECT * FROM t WHERE java_method('java.lang.System', 'setProperty', 'touched', 'yes') = ''"]
    commands = ["CLEAR CACHE", "USE other", "RESET", "SHOW TABLES", "UNCACHE TABLE t", "DROP VIEW t;"]
    queries = ["SELECT 'reflect' AS word", "SELECT 1 AS reflect, 'CLEAR CACHE' AS java_method"]
    table = spark.createDataFrame([(s,) for s in java + commands + queries], "value string")
    got = {r["statement"]: r["status"] for r in C.run_sql(table, session, scratch + "/r").collect()}
    assert got == {s: "rejected" for s in java + commands} | {s: "ok" for s in queries}
    assert numbers.storageLevel.useMemory and "InMemory" in numbers.select(
        "id")._jdf.queryExecution().executedPlan().toString()
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert session.catalog.currentDatabase() == database and session.table("t").count() == 3
    assert spark._jvm.System.getProperty("touched") is None


def test_run_sql_reports_every_distinct_statement(spark, sf001):
    res = {r["statement"]: r for r in P.run_sql(spark, sf001).collect()}
    items = P.message_items(spark, sf001).filter("kind = 'sql' AND value IS NOT NULL")
    assert set(res) == {r[0] for r in items.select("value").distinct().collect()}
    for s, r in res.items():
        if s.strip().upper().startswith("DROP"):
            assert r["status"] == "rejected" and r["result_rows"] is None
        else:
            assert r["status"] == "ok"


def test_translated_questions_run(spark, sf001, scratch):
    out = P.natural_language_to_sql(spark, sf001)
    stmts = out.filter(F.col("sql").isNotNull()).select(F.col("sql").alias("value"))
    fact = spark.read.parquet(os.path.join(sf001, "fact_nation_orders.parquet"))
    fact.createOrReplaceTempView("fact_nation_orders")
    results = C.run_sql(stmts, spark, os.path.join(scratch, "reports")).collect()
    assert results and all(r["status"] == "ok" for r in results)


def test_translations_answer_the_question(spark, sf001):
    """Questions made up for the test, next to statements written by hand."""
    fact = spark.read.parquet(os.path.join(sf001, "fact_nation_orders.parquet"))
    fact.createOrReplaceTempView("fact_nation_orders")
    named = "upper(trim(nation))"
    cases = {
        "What was the revenue for Meridor in 2022?":
            f"SUM(revenue) FROM fact_nation_orders WHERE {named} = 'MERIDOR' AND year(orderdate) = 2022",
        "sales by quarter for Meridor, Fenwick Isles":
            f"date_trunc('quarter', orderdate)::date, {named}, SUM(revenue) FROM fact_nation_orders "
            f"WHERE {named} IN ('MERIDOR', 'FENWICK ISLES') GROUP BY 1, 2",
        "average revenue per year between 2019 and 2021":
            "year(orderdate), AVG(revenue) FROM fact_nation_orders "
            "WHERE year(orderdate) >= 2019 AND year(orderdate) <= 2021 GROUP BY 1",
        "average daily revenue": "AVG(r) FROM (SELECT SUM(revenue) r FROM fact_nation_orders GROUP BY orderdate)",
        "mean monthly sales per nation in 2021":
            f"n, AVG(r) FROM (SELECT {named} n, SUM(revenue) r FROM fact_nation_orders WHERE year(orderdate) "
            "= 2021 GROUP BY 1, month(orderdate)) GROUP BY 1",
        "revenue between 2021 and 2019": "SUM(revenue) FROM fact_nation_orders "
                                         "WHERE year(orderdate) IN (2019, 2020, 2021)",
        "income 2019-2021": "SUM(revenue) FROM fact_nation_orders "
                            "WHERE year(orderdate) IN (2019, 2020, 2021)",
        "Revenue since 2023": "SUM(revenue) FROM fact_nation_orders WHERE year(orderdate) > 2022",
        "top 2 nations by sales in 2021":
            f"{named}, SUM(revenue) r FROM fact_nation_orders WHERE year(orderdate) = 2021 "
            "GROUP BY 1 ORDER BY r DESC LIMIT 2",
        "top 1 nations by revenue per year":
            f"year(orderdate) y, max_by({named}, r), max(r) FROM (SELECT orderdate, nation, SUM(revenue) "
            f"OVER (PARTITION BY year(orderdate), {named}) r FROM fact_nation_orders) GROUP BY 1",
        "yearly revenue per nation": f"year(orderdate), {named}, SUM(revenue) "
                                     "FROM fact_nation_orders GROUP BY 1, 2",
        "how are you": None, "revenue for Atlantis": None, "revenue without Meridor": None,
        "umsatz pro jahr": None, "revenue by month and year": None, "top 3 nations": None,
    }
    questions = spark.createDataFrame([(1, i, 1, q) for i, q in enumerate(cases)],
                                      "conv_id long, turn long, item_pos int, value string")
    sql = {r["question"]: r["sql"] for r in translate_questions(
        questions, fact.select("nation")).collect()}
    for question, want in cases.items():
        if want is None:
            assert sql[question] is None, question
        else:
            def rows(statement):
                return sorted(map(str, map(tuple, spark.sql(statement).collect())))
            assert rows(sql[question]) == rows("SELECT " + want), question


def test_only_single_queries_are_accepted(spark):
    accepted = ["-- c\nSELECT 1", "/* c */ SELECT 1", "SELECT* FROM range(3)", "(select(1))", "VALUES (1);"]
    refused = ["SELECT 1 AS a) x, (SELECT 2 AS b", "DROP TABLE t", "SELECT 1; SELECT 2", "",
               "FROM range(1) INSERT INTO t SELECT *", "SET a = 1", "CACHE TABLE t",
               "CLEAR CACHE", "USE other", "RESET", "SHOW TABLES", "REFRESH t", "CALL p(a)"]
    assert [C.query_text(spark, s) is not None for s in accepted + refused] == \
        [True] * len(accepted) + [False] * len(refused)


def test_verified_matching_is_exact_after_trim_and_case(spark):
    # Questions made up for the test.
    msgs = [(1, i, "user", None, [item("text", q)], None) for i, q in enumerate(
        ["Yearly Revenue Per Nation  ", "yearly  revenue per nation",
         "yearly revenue per nation?", "\tYEARLY REVENUE PER NATION"], start=1)]
    df = spark.createDataFrame(msgs, INPUT_SCHEMAS["chat_messages"])
    got = {r["turn"]: r["verified_name"] for r in C.match_verified_queries(df).collect()}
    assert got == {1: "yearly revenue per nation", 2: None, 3: None,
                   4: "yearly revenue per nation"}


def test_questions_are_answered(spark, sf0001):
    answers = P.answer_questions(spark, sf0001)
    questions = P.natural_language_to_sql(spark, sf0001)
    keys = ["conv_id", "turn", "item_pos"]
    assert answers.select(keys).distinct().count() == questions.count()
    assert {r["status"] for r in answers.select("status").distinct().collect()} == {
        "answered", "not understood"}
    yearly = answers.filter("lower(question) = 'yearly revenue per nation'")
    fact = spark.read.parquet(os.path.join(sf0001, "fact_nation_orders.parquet"))
    assert yearly.select("answer").distinct().count() == fact.select(
        F.year("orderdate"), F.upper(F.trim("nation"))).distinct().count()
