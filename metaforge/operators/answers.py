"""How the analyst answered each question of the chat log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaforge.functions.columns import squash_ws
from metaforge.operators.chat import flatten_messages

#: Turns of one conversation that are put in order by one task.
TURNS_AT_ONCE = 10_000


def with_answers(messages: DataFrame, answer: Column) -> DataFrame:
    """User messages with ``answer``, an expression over the analyst's message that follows.

    The answer is the message with the next higher turn; if the user sent that one too, or it
    is missing, ``answer`` is NULL. Messages must be unique by conversation and turn. A long
    conversation is cut into blocks of turns; each block ends with the first message of the next.
    """
    sent = F.struct(F.when(F.col("role") == "analyst", answer).alias("answer"))
    rows = messages.select("*", F.floor(F.col("turn") / TURNS_AT_ONCE).alias("_block"),
                           sent.alias("_sent"))
    by_block = Window.partitionBy("conv_id").orderBy("_block")
    ends = (rows.groupBy("conv_id", "_block").agg(F.min_by("_sent", "turn").alias("_sent"))
            .withColumn("_sent", F.lead("_sent").over(by_block)).filter("_sent is not null"))
    in_block = Window.partitionBy("conv_id", "_block").orderBy(F.col("turn").asc_nulls_last())
    return (rows.unionByName(ends, allowMissingColumns=True)
            .withColumn("answer", F.lead("_sent").over(in_block)["answer"])
            .filter("role = 'user'").drop("_block", "_sent"))


def _utc_micros(time: Column) -> Column:
    """Microseconds of a time without zone, whatever the session's zone."""
    return F.unix_micros(F.concat(time.cast("string"), F.lit("Z")).cast("timestamp"))


def question_outcomes(messages: DataFrame) -> DataFrame:
    """One row per user question: kind of answer, waiting time and whether it was suggested.

    ``outcome`` is the most useful thing in the answer: ``sql``, ``suggestion``, ``text`` or
    ``none``. A question counts as suggested if the analyst offered its exact text earlier in
    the conversation. Messages must be unique by conversation and turn.
    """
    content = F.col("content")
    holds = {
        "sql": F.exists(content, lambda c: (c["type"] == "sql") & c["statement"].isNotNull()),
        "suggestion": F.exists(content, lambda c: (c["type"] == "suggestions") & F.exists(
            c["suggestions"], lambda s: s.isNotNull())),
        "text": F.exists(content, lambda c: (c["type"] == "text") & c["text"].isNotNull())}
    outcome = F.coalesce(*[F.when(found, kind) for kind, found in holds.items()], F.lit("none"))
    answer = F.struct(outcome.alias("outcome"), F.col("sent_at").alias("sent_at"))
    questions = flatten_messages(with_answers(messages, answer), ("sent_at", "answer")).filter(
        "kind = 'text'")
    offered = (flatten_messages(messages.filter("role = 'analyst'"))
               .filter("kind = 'suggestion' and value is not null")
               .groupBy("conv_id", "value").agg(F.min("turn").alias("offered")))
    wait = (_utc_micros(F.col("answer.sent_at")) - _utc_micros(F.col("sent_at"))) / 1e6
    return questions.join(offered, ["conv_id", "value"], "left").select(
        "conv_id", "turn", "item_pos", F.col("value").alias("question"),
        F.coalesce("answer.outcome", F.lit("none")).alias("outcome"), wait.alias("wait_seconds"),
        F.coalesce(F.col("offered") < F.col("turn"), F.lit(False)).alias("from_suggestion"))


def answering_statements(messages: DataFrame, verified_questions: DataFrame) -> DataFrame:
    """``(question, sql, conv_id)``: statements that answered questions without a verified query.

    Questions are compared without regard to case and spacing; each combination is listed once.
    ``verified_questions`` has the column ``verified_question``.
    """
    statements = F.transform(F.filter("content", lambda c: (c["type"] == "sql")
                                      & c["statement"].isNotNull()), lambda c: c["statement"])
    def normal(text: str) -> Column:
        return F.lower(squash_ws(text)).alias("question")

    asked = (flatten_messages(with_answers(messages, statements), ("answer",))
             .filter("kind = 'text'")
             .select("conv_id", normal("value"), F.explode("answer").alias("sql"))
             .filter("question != ''").distinct())
    return asked.join(verified_questions.select(normal("verified_question")), "question", "left_anti")


def propose_verified_queries(answered: DataFrame, working: DataFrame) -> DataFrame:
    """Per question the statement that answered it in most conversations.

    ``answered`` comes from ``answering_statements``; ``working`` lists the ``statement`` texts
    that run. Of equally frequent statements, the first in code-point order is proposed.
    """
    pairs = answered.join(working.select(F.col("statement").alias("sql")), "sql", "left_semi")
    per_statement = pairs.groupBy("question", "sql").agg(F.count(F.lit(1)).alias("conversations"))
    best = per_statement.groupBy("question").agg(
        F.min(F.struct((-F.col("conversations")).alias("rank"), "sql")).alias("best"),
        F.count(F.lit(1)).alias("statements"))
    answered_in = pairs.select("question", "conv_id").distinct().groupBy("question").agg(
        F.count(F.lit(1)).alias("answered"))
    return best.join(answered_in, "question").select(
        "question", "best.sql", (-F.col("best.rank")).alias("conversations"), "answered", "statements")
