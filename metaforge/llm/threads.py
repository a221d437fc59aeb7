"""Conversations put together from messages that quote each other.

Mails and forum posts carry what they answer as quoted lines, marked by ``>`` once per
level. A message's lines are parsed into levels; level 0 is its own text. Quoted text is
cut into sentences, which are normalised and hashed, so that neither wrapped lines nor
shortened quotes matter. Sentences, and runs of two and four of them, are matched with the
latest and the first earlier message that wrote them itself. A run counts more than all
shorter runs within it, so that common sentences are told apart by their neighbours. The
message with the most votes on the lowest level is the one that is answered. A message quoted as a whole comes before those that share
sentences with it, and of several with the same text, the one that itself quotes what is
quoted a level deeper. Messages linked by answers form a conversation, in which every answer comes
after what it answers and nothing is said twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaforge.llm.ranking import with_position
from metaforge.llm.storage import stored

#: Votes for runs of two and of four sentences; a single sentence has one.
PAIR, FOUR = 4, 16
#: Votes of a quote for a message with the same whole text, and the same text and quote.
WHOLE, WHOLE_WITH_QUOTE = 2 ** 20, 2 ** 40
MESSAGES_PER_BLOCK = 10_000
#: Lines with which mail programs introduce a quote.
INTRODUCTION = (r"^\s*(On .{5,200} wrote|Am .{5,200} schrieb.{0,100}|Le .{5,200} a écrit ?"
                r"|El .{5,200} escribió):\s*$")


def _lines(text: Column) -> Column:
    """Each line as its level of quotation and its content."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.struct(
        F.length(F.translate(F.regexp_extract(line, r"^((?:>[ \t]?)*)", 1), " \t", "")).alias("level"),
        F.regexp_replace(line, r"^(?:>[ \t]?)+", "").alias("content")))


def own_text(lines: Column) -> Column:
    """The lines that a message does not quote, without introductions of quotes."""
    own = F.filter(lines, lambda line: (line["level"] == 0) & ~line["content"].rlike(INTRODUCTION))
    return F.trim(F.array_join(F.transform(own, lambda line: line["content"]), "\n"))


def _plain(text: Column) -> Column:
    """Letters and digits in lower case, or all signs of a text that has none."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "")
    return F.when(plain != "", plain).otherwise(F.regexp_replace(text, r"\s+", ""))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is worked out once however often it is used."""
    return F.transform(F.array(value), lambda once: use(once))[0]


def _doubled(runs: Column, length: int) -> Column:
    """Hashes of runs of twice the length, from those of all runs of ``length`` sentences."""
    return F.zip_with(F.slice(runs, 1, F.greatest(F.size(runs) - length, F.lit(0))),
                      F.slice(runs, length + 1, F.size(runs)), lambda a, b: F.xxhash64(a, b))


def _passages(lines: Column) -> Column:
    """Hashes of what each level says, with their votes.

    These are sentences, runs of two and four sentences, the whole, and the whole with its quote.
    """
    said = F.filter(lines, lambda line: ~line["content"].rlike(INTRODUCTION))

    def content(level: Column) -> Column:
        return F.array_join(F.transform(F.filter(said, lambda line: line["level"] == level),
                                        lambda line: line["content"]), " ")

    def passages(hashes: Column, votes: int) -> Column:
        return F.transform(hashes, lambda hashed: F.struct(
            hashed.alias("passage"), F.lit(votes).cast("long").alias("votes")))

    def runs(text: Column) -> Column:
        sentences = F.filter(F.transform(F.split(text, r"(?<=[.!?])\s+"), _plain),
                             lambda sentence: sentence != "")
        return _let(F.transform(sentences, lambda s: F.xxhash64(s)), lambda single: _let(
            _doubled(single, 1), lambda pairs: F.array_distinct(F.concat(
                passages(single, 1), passages(pairs, PAIR), passages(_doubled(pairs, 2), FOUR)))))

    def of(text: Column, quote: Column) -> Column:
        return _let(_plain(text), lambda whole: F.when(whole != "", F.concat(
            runs(text), passages(F.array(F.xxhash64(whole, F.lit("whole"))), WHOLE),
            passages(F.array(F.xxhash64(whole, _plain(quote))), WHOLE_WITH_QUOTE))))

    levels = F.array_distinct(F.transform(lines, lambda line: line["level"]))
    return F.transform(levels, lambda level: F.struct(
        level.alias("level"),
        _let(content(level), lambda text: of(text, content(level + 1))).alias("passages")))


def _answers(messages: DataFrame) -> DataFrame:
    """For each message that quotes an earlier one: the message it answers."""
    passages = (messages.filter("box is not null and at is not null")
                .select("box", "at", F.inline(_passages(F.col("lines"))))
                .select("box", "at", "level", F.inline("passages")))
    said = (stored(passages, "passages")  # texts are parsed once
            .withColumn("part", F.floor(F.col("at") / MESSAGES_PER_BLOCK))
            .withColumn("wrote", F.when(F.col("level") == 0, F.col("at"))))
    # The writers before each quote: those of its own part of the box, then those of earlier
    # parts, so that no task holds all messages with a common sentence.
    inside = (Window.partitionBy("box", "passage", "part").orderBy("at", F.col("level") == 0)
              .rowsBetween(Window.unboundedPreceding, -1))
    before = (Window.partitionBy("box", "passage").orderBy("part")
              .rowsBetween(Window.unboundedPreceding, -1))
    parts = (said.groupBy("box", "passage", "part")
             .agg(F.min("wrote").alias("first"), F.max("wrote").alias("last"))
             .select("box", "passage", "part", F.min("first").over(before).alias("first_before"),
                     F.max("last").over(before).alias("last_before"))
             .filter("last_before is not null"))
    quotes = (said.withColumn("first", F.min("wrote").over(inside))
              .withColumn("last", F.max("wrote").over(inside)).filter("level > 0")
              .join(parts, ["box", "passage", "part"], "left"))
    votes = (quotes.select("box", "at", "level", "votes", F.explode(F.array_distinct(F.array(
        F.coalesce("first_before", "first"), F.coalesce("last", "last_before")))).alias("origin"))
        .filter("origin is not null")
        .groupBy("box", "at", "level", "origin").agg(F.sum("votes").alias("votes")))
    return votes.groupBy("box", "at").agg(
        F.max_by("origin", F.struct(-F.col("level"), "votes", "origin")).alias("answered"))


def _threads(answers: DataFrame) -> DataFrame:
    """Follow answers to the first message, twice as far in every round.

    Messages that have arrived there take no part in later rounds.
    """
    moving = stored(answers.select("box", "at", F.col("answered").alias("root"), F.lit(1).alias("depth"),
                                   F.lit(False).alias("arrived")), "answers")
    arrived = []
    while True:
        further = reduce(DataFrame.unionByName, [*arrived, moving]).select(
            "box", F.col("at").alias("root"), F.col("root").alias("next"),
            F.col("depth").alias("more"), F.col("arrived").alias("last"))
        step = stored(moving.join(further, ["box", "root"], "left").select(
            "box", "at", F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("last", F.lit(True)).alias("arrived")), "answers")
        arrived.append(step.filter("arrived"))
        moving = step.filter("not arrived")
        if moving.isEmpty():
            return reduce(DataFrame.unionByName, arrived).drop("arrived")


def build_conversations(messages: DataFrame, box_col: str = "conv_id", order_col: str = "turn",
                        text_col: str = "text") -> DataFrame:
    """``messages`` without quotes, with their place in a conversation.

    ``box_col`` names the mailbox or forum in which messages are linked, ``order_col``
    their order in time. Added are ``answered`` (the order of the message that is
    answered, else NULL), ``thread`` (that of the conversation's first message), ``depth``
    (answers in between) and ``position`` (from 0, in which answers follow what they
    answer). A NULL text is an empty message. Rows with the same box and order are copies
    of a message and get the same links. Messages without a box or order stand alone.
    Columns named like the new ones are replaced.
    """
    new = ["answered", "thread", "depth", "position"]
    messages = messages.drop(*new)
    lines = _lines(F.col(text_col))
    parsed = messages.select(F.col(box_col).alias("box"), F.col(order_col).alias("at"),
                             lines.alias("lines"))
    answers = stored(_answers(parsed), "answered")
    threads = _threads(answers)
    links = answers.join(threads, ["box", "at"]).select(
        "box", "at", "answered", F.col("root").alias("thread"), "depth")
    # Messages travel as one column, so that theirs cannot clash with the working columns.
    placed = (messages.withColumn(text_col, own_text(lines))
              .select(F.struct("*").alias("message"), F.col(box_col).alias("box"),
                      F.col(order_col).alias("at"), F.col(text_col).alias("own"))
              .join(links, ["box", "at"], "left")
              .withColumn("thread", F.coalesce("thread", "at"))
              .withColumn("depth", F.coalesce("depth", F.lit(0)))
              .withColumn("group", F.struct("box", "thread"))
              .withColumn("part", F.floor(F.col("at") / MESSAGES_PER_BLOCK)))
    return with_position(placed, "group", "part", [F.col("at"), F.col("own")], "position").select(
        "message.*", *new)
