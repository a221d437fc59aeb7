"""Analyst chat log: flatten messages, count and match questions, run statements.

A message holds an ordered list of content items (text, SQL statement or a
list of suggested follow-up questions). Repeated copies of a message (same
conversation and turn) count once.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaforge.functions.columns import squash_ws, trim_ws
from metaforge.operators.semantic import REVENUE_MODEL, SemanticModel, match_key

ITEM_COLUMNS = ["conv_id", "turn", "role", "item_pos", "kind", "sub_pos", "value"]
_PIECE = "struct<kind:string,sub_pos:int,value:string>"
_CONTENT = "array<struct<type:string,text:string,suggestions:array<string>,statement:string>>"


def unique_messages(messages: DataFrame) -> DataFrame:
    """One row per (conv_id, turn); copies of a message are identical."""
    return messages.dropDuplicates(["conv_id", "turn"])


def _pieces(item: Column) -> Column:
    """The output pieces of one content item as an array of (kind, sub_pos, value)."""
    def piece(kind: str, sub_pos: Column, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), sub_pos.cast("int").alias("sub_pos"),
                        value.cast("string").alias("value"))

    none = F.lit(None)
    sugg = item["suggestions"]
    listed = F.transform(sugg, lambda s, i: piece("suggestion", i + 1, s))
    return (F.when(item["type"] == "text", F.array(piece("text", none, item["text"])))
            .when(item["type"] == "sql", F.array(piece("sql", none, item["statement"])))
            .when(item["type"] == "suggestions",
                  F.when(F.coalesce(F.size(sugg), F.lit(0)) > 0, listed)
                  .otherwise(F.array(piece("suggestion", none, none))))
            .otherwise(F.array().cast(f"array<{_PIECE}>")))


def message_items(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per text, SQL statement or suggestion of each unique message."""
    return flatten_messages(unique_messages(messages), extra)


def flatten_messages(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Flatten messages as given (no de-duplication), one row per output piece."""
    items = messages.select("conv_id", "turn", "role", *extra,
                            F.posexplode("content").alias("_pos", "_item"))
    return (items.select("conv_id", "turn", "role", *extra,
                         (F.col("_pos") + 1).cast("int").alias("item_pos"),
                         F.explode(_pieces(F.col("_item"))).alias("_p"))
            .select("conv_id", "turn", "role", "item_pos", "_p.kind", "_p.sub_pos", "_p.value",
                    *extra))


def _count_items(kind: str, non_null_suggestions: bool = False) -> Column:
    c = F.coalesce(F.col("content"), F.array().cast(_CONTENT))
    if kind == "suggestions":
        lists = F.filter(c, lambda x: x["type"] == "suggestions")
        return F.aggregate(lists, F.lit(0),
                           lambda acc, x: acc + F.size(F.coalesce(
                               F.filter(x["suggestions"], lambda s: s.isNotNull()),
                               F.array().cast("array<string>"))))
    return F.size(F.filter(c, lambda x: x["type"] == kind))


def conversation_item_counts(messages: DataFrame) -> DataFrame:
    """Per conversation: turns, user turns, SQL, suggestion and text items, first and last send.

    Item counts are taken per message from its content array, so the job is a
    single aggregation without exploding the log.
    """
    m = unique_messages(messages)
    return (m.groupBy("conv_id")
            .agg(F.count(F.lit(1)).alias("turns"),
                 F.sum(F.when(F.col("role") == "user", 1).otherwise(0)).cast("bigint")
                 .alias("user_turns"),
                 F.sum(_count_items("sql")).cast("bigint").alias("sql_items"),
                 F.sum(_count_items("suggestions")).cast("bigint").alias("suggestion_items"),
                 F.sum(_count_items("text")).cast("bigint").alias("text_items"),
                 F.min("sent_at").alias("first_sent_at"),
                 F.max("sent_at").alias("last_sent_at")))


def question_frequency(messages: DataFrame) -> DataFrame:
    """How often each user question is asked, case and spacing ignored."""
    items = message_items(messages, extra=("sent_at",))
    q = F.lower(squash_ws("value"))
    return (items.filter((F.col("role") == "user") & (F.col("kind") == "text") &
                         F.col("value").isNotNull())
            .select("conv_id", "sent_at", q.alias("question"))
            .filter(F.col("question") != "")
            .groupBy("question")
            .agg(F.count(F.lit(1)).alias("asked"),
                 F.count_distinct("conv_id").alias("conversations"),
                 F.min("sent_at").alias("first_asked")))


def suggestion_frequency(messages: DataFrame) -> DataFrame:
    """Which follow-up questions the analyst suggests most often (outer space and case ignored)."""
    items = message_items(messages)
    s = F.lower(trim_ws("value"))
    return (items.filter((F.col("kind") == "suggestion") & F.col("value").isNotNull())
            .groupBy(s.alias("suggestion"))
            .agg(F.count(F.lit(1)).alias("offered"),
                 F.count_distinct("conv_id").alias("conversations")))


def verified_queries_frame(spark: SparkSession, model: SemanticModel = REVENUE_MODEL) -> DataFrame:
    """The model's verified queries as a frame keyed by normalised question."""
    rows = [(v.name, v.question, v.sql) for v in model.verified_queries]
    df = spark.createDataFrame(rows, "verified_name string, verified_question string, "
                                     "verified_sql string")
    return df.withColumn("_key", match_key("verified_question"))


def match_verified_queries(messages: DataFrame, model: SemanticModel = REVENUE_MODEL) -> DataFrame:
    """Each user question with the verified query whose question it equals (trim, lower case).

    The verified set comes from the model definition, so it is broadcast.
    """
    items = message_items(messages)
    qs = items.filter((F.col("role") == "user") & (F.col("kind") == "text"))
    verified = F.broadcast(verified_queries_frame(messages.sparkSession, model)
                           .select("_key", "verified_name", "verified_sql"))
    return (qs.withColumn("_key", match_key("value"))
            .join(verified, "_key", "left")
            .select("conv_id", "turn", "item_pos", F.col("value").alias("question"),
                    "verified_name", "verified_sql"))


def answer_verified_questions(matches: DataFrame, answers: DataFrame) -> DataFrame:
    """Every matched question with every row of its verified query's result.

    ``answers`` holds the results of the verified queries tagged with
    ``verified_name``. Adaptive execution broadcasts small answers and splits the
    questions of a popular query over several tasks otherwise.
    """
    hit = (matches.filter(F.col("verified_name").isNotNull())
           .select("conv_id", "turn", "item_pos", "verified_name"))
    return hit.join(answers, "verified_name").drop("verified_name")


# Statements ----------------------------------------------------------------

#: Functions that call arbitrary Java methods; a statement that calls one is refused.
_JAVA_CALLS = ("reflect", "try_reflect", "java_method")
STATEMENTS_AT_ONCE = 256


@dataclass(frozen=True)
class StatementResult:
    statement: str
    status: str
    result_rows: int | None
    result_columns: int | None


def query_session(spark: SparkSession) -> SparkSession:
    """A new session for statements of unknown origin.

    It sees none of the caller's views and settings, and has no functions that call Java.
    """
    session = spark.newSession()
    registry = session._jsparkSession.sessionState().functionRegistry()
    for name in _JAVA_CALLS:
        registry.dropFunction(spark._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier(name))
    return session


def query_text(spark: SparkSession, statement: str) -> str | None:
    """The statement as a read-only query text, or None when it is not one.

    One trailing ';' and outer white space are removed. Spark's parser must accept the rest
    twice: as it stands, and as the query of a common table expression, where its grammar
    allows no commands. A text that closes the expression's bracket does not stand alone.
    Nothing runs here.
    """
    from pyspark.errors import ParseException

    text = statement.strip()
    if text.endswith(";"):
        text = text[:-1].strip()
    parser = spark._jsparkSession.sessionState().sqlParser()
    try:
        parser.parsePlan(text)
        parser.parsePlan("WITH statement AS (\n" + text + "\n) SELECT 1")
    except ParseException:
        return None
    return text


def run_statement(spark: SparkSession, statement: str | None) -> StatementResult:
    """Run one statement query-only and report its result size.

    In a ``query_session``, a statement that calls Java is rejected like a command.
    """
    from pyspark.errors import PySparkException

    text = None if statement is None else query_text(spark, statement)
    if text is None:
        return StatementResult(statement, "rejected", None, None)
    try:
        df = spark.sql(text)
        return StatementResult(statement, "ok", df.count(), len(df.columns))
    except Exception as error:
        about = error.getMessageParameters() if isinstance(error, PySparkException) else None
        routine = (about or {}).get("routineName", "").replace("`", "").lower()
        status = "rejected" if routine.split(".")[-1] in _JAVA_CALLS else "failed"
        return StatementResult(statement, status, None, None)


RUN_SQL_SCHEMA = T.StructType([
    T.StructField("statement", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("result_rows", T.LongType()), T.StructField("result_columns", T.IntegerType())])


def run_sql(statements: DataFrame, session: SparkSession, location: str, parallelism: int = 4
            ) -> DataFrame:
    """Run each distinct statement in ``session``, which holds the tables it may read.

    Use a ``query_session`` for statements that are not known to be harmless.

    Spark's driver compiles the statements, so their texts pass through it, a bounded
    portion at a time; up to ``parallelism`` of them run together. The reports are
    written to ``location``, a new folder, portion by portion.
    """
    from concurrent.futures import ThreadPoolExecutor

    spark = statements.sparkSession
    texts = (r[0] for r in statements.select("value").distinct().toLocalIterator())
    spark.createDataFrame([], RUN_SQL_SCHEMA).write.parquet(location)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        while portion := list(islice(texts, STATEMENTS_AT_ONCE)):
            results = pool.map(lambda text: run_statement(session, text), portion)
            spark.createDataFrame(
                [(r.statement, r.status, r.result_rows, r.result_columns) for r in results],
                RUN_SQL_SCHEMA).coalesce(1).write.mode("append").parquet(location)
    return spark.read.schema(RUN_SQL_SCHEMA).parquet(location)


def statement_rows(statements: DataFrame, session: SparkSession, location: str,
                   parallelism: int = 4) -> DataFrame:
    """``(statement, answer)``: each result row of each distinct statement, as JSON.

    The rows go from the tables to ``location``, a new folder, without passing the driver.
    """
    from concurrent.futures import ThreadPoolExecutor

    schema = "statement string, answer string"
    texts = (r[0] for r in statements.filter("value is not null").select("value").distinct()
             .toLocalIterator())
    statements.sparkSession.createDataFrame([], schema).write.parquet(f"{location}/part=-1")

    def store(numbered: tuple[int, str]) -> None:
        number, text = numbered
        rows = session.sql(text)
        rows.select(F.lit(text).alias("statement"), F.to_json(F.struct(*rows.columns)).alias("answer")
                    ).write.parquet(f"{location}/part={number}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        numbered = enumerate(texts)
        while portion := list(islice(numbered, STATEMENTS_AT_ONCE)):
            list(pool.map(store, portion))
    return statements.sparkSession.read.schema(schema).parquet(location)


def chart_series(result: DataFrame) -> DataFrame:
    """``(x, series, value)``: the first column as axis, every numeric column as a series."""
    if not result.columns:
        raise ValueError("a result without columns cannot be charted")
    axis, rest = result.columns[0], result.schema.fields[1:]
    numeric = [f.name for f in rest if isinstance(f.dataType, T.NumericType)]
    if not numeric:
        raise ValueError("the result has no numeric column after the first to chart")
    casted = result.select(F.col(axis).cast("string").alias("x"),
                           *[F.col(c).cast("double").alias(c) for c in numeric])
    return casted.unpivot("x", numeric, "series", "value")
