"""Jobs over the analyst chat log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.operators import answers as A
from metaforge.operators import chat as C
from metaforge.operators import semantic as S
from metaforge.operators.text_to_sql import translate_questions
from metaforge.session import work_location
from metaforge.sources.sinks import write_and_read_back
from metaforge.sources.tables import Tables


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).chat_messages


def message_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per text, suggestion or SQL statement of the chat log."""
    return C.message_items(_messages(spark, base_dir))


def conversation_item_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per conversation: turns, questions, statements, suggestions and time span."""
    return C.conversation_item_counts(_messages(spark, base_dir))


def question_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each user question is asked."""
    return C.question_frequency(_messages(spark, base_dir))


def suggestion_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which follow-up questions are suggested most often."""
    return C.suggestion_frequency(_messages(spark, base_dir))


def match_verified_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """User questions with the verified query they match."""
    return C.match_verified_queries(_messages(spark, base_dir))


def verified_answers(spark: SparkSession, fact: DataFrame,
                     model: S.SemanticModel = S.REVENUE_MODEL) -> DataFrame:
    """The result of every verified query of ``model`` over ``fact``, tagged with its name."""
    out = None
    for v in model.verified_queries:
        text = C.query_text(spark, v.sql)
        res = spark.sql(text.replace(model.tables[0].base_table, "{fact}"), fact=fact).select(
            F.lit(v.name).alias("verified_name"), "*")
        out = res if out is None else out.unionByName(res)
    return out


def answer_verified_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every matched user question with the full result of its verified query."""
    t = Tables(spark, base_dir)
    matches = C.match_verified_queries(t.chat_messages)
    answers = write_and_read_back(verified_answers(spark, t.fact_nation_orders),
                                  work_location(spark, "verified_answers") + "/rows")
    return C.answer_verified_questions(matches, answers)


def run_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run every distinct analyst SQL statement query-only and report its result size."""
    t = Tables(spark, base_dir)
    stmts = C.message_items(t.chat_messages).filter(F.col("kind") == "sql")
    session = C.query_session(spark)
    Tables(session, base_dir).fact_nation_orders.createOrReplaceTempView("fact_nation_orders")
    return C.run_sql(stmts, session, work_location(spark, "run_sql"))


def propose_verified_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions without a verified query, with the working statement that answers them most often.

    Only the statements that answered such questions run, query-only.
    """
    messages = C.unique_messages(_messages(spark, base_dir))
    location = work_location(spark, "propose_verified_queries")
    answered = write_and_read_back(
        A.answering_statements(messages, C.verified_queries_frame(spark)), f"{location}/answered")
    session = C.query_session(spark)
    Tables(session, base_dir).fact_nation_orders.createOrReplaceTempView("fact_nation_orders")
    reports = C.run_sql(answered.select(F.col("sql").alias("value")), session, f"{location}/reports")
    return A.propose_verified_queries(answered, reports.filter("status = 'ok'"))


def chart_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The synonym request's result reshaped for charting."""
    v = S.semantic_view(Tables(spark, base_dir).fact_nation_orders)
    return C.chart_series(S.semantic_synonyms(v, ["Sales", "income"]))


def natural_language_to_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Translate every user question into SQL over the semantic model's base table."""
    t = Tables(spark, base_dir)
    questions = C.message_items(t.chat_messages).filter(
        (F.col("role") == "user") & (F.col("kind") == "text"))
    nations = S.semantic_view(t.fact_nation_orders).select("nation")
    return translate_questions(questions, nations)


def answer_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user question with the rows that answer it, or that it was not understood.

    Each distinct statement runs once, in a session of its own. ``answer`` is one row of
    the result as JSON; a result without rows leaves it NULL.
    """
    session = C.query_session(spark)
    Tables(session, base_dir).fact_nation_orders.createOrReplaceTempView("fact_nation_orders")
    location = work_location(spark, "answer_questions")
    questions = write_and_read_back(natural_language_to_sql(spark, base_dir), f"{location}/questions")
    answers = C.statement_rows(questions.select(F.col("sql").alias("value")), session,
                               f"{location}/answers")
    status = F.when(F.col("sql").isNull(), "not understood").otherwise("answered")
    return questions.join(answers, questions["sql"] == answers["statement"], "left").select(
        "conv_id", "turn", "item_pos", "question", status.alias("status"), "sql", "answer")
