"""Translate analyst questions into SQL over the semantic model's base table.

The translation is rule-based and runs as column expressions. Each rule takes the part
of the question that it understands: the nations, by an equi-join of the question's
word sequences with the nations of the fact; years, ranges of years and rankings by
patterns; the measure by its name or a synonym declared in the model. A question of
which anything but filler words is left, or that names no measure, gets no statement,
as a statement for half of a question would answer another one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaforge.functions.columns import squash_ws
from metaforge.operators.semantic import REVENUE_TABLE, LogicalTable

_YEAR = r"((?:19|20)\d\d)"
_RANGE = rf"\b(?:between {_YEAR} and|(?:from )?{_YEAR} (?:to|until|till)) {_YEAR}\b"
_SINCE = rf"\b(?:since|from) {_YEAR}\b"
_BEFORE = rf"\bbefore {_YEAR}\b"
_TOP = r"\btop (\d{1,4}) nations?\b"
_GRAINS = {"day": "daily|days?", "month": "monthly|months?", "quarter": "quarterly|quarters?",
           "year": "yearly|annual|annually|years?"}
_AVERAGE = r"\b(?:average|mean|avg)\b"
#: With an average, these ask for the mean of the periods' totals: "average daily revenue".
_TOTALS = r"\b(?:daily|monthly|quarterly|yearly|annual|annually)\b"
_FILLERS = ("a all and as by did each every for from give had have how i in is list made make me much "
            "nation of our overall per please show sum tell the to total us was we were what").split()


def _words(text: Column) -> Column:
    return F.filter(F.split(F.upper(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _named_nations(questions: DataFrame, nations: DataFrame) -> DataFrame:
    """For each question its nations, the longest ones first.

    Every sequence of words is looked up that is as long as some nation's name.
    """
    names = (nations.select(F.upper(F.trim("nation")).alias("nation"))
             .filter("nation is not null and nation != ''").distinct()
             .withColumn("gram", F.array_join(_words(F.col("nation")), " ")))
    lengths = sorted(r[0] for r in names.select(
        F.size(F.split("gram", " "))).distinct().collect()) or [1]
    words = questions.select("conv_id", "turn", "item_pos", _words(F.col("value")).alias("words"))
    starts = words.select("*", F.explode(F.lit(lengths)).alias("length")).select(
        "*", F.explode(F.when(F.size("words") >= F.col("length"), F.sequence(
            F.lit(1), F.size("words") - F.col("length") + 1))).alias("at"))
    grams = starts.select("conv_id", "turn", "item_pos", F.array_join(
        F.slice("words", F.col("at"), F.col("length")), " ").alias("gram")).distinct()
    return (grams.join(names, "gram").groupBy("conv_id", "turn", "item_pos").agg(F.sort_array(
        F.collect_list(F.struct(F.length("gram").alias("size"), "gram", "nation")), False)
        .alias("hits")))


def _without_nations(text: Column, hits: Column) -> Column:
    """Take the longest names out first; what a longer one covers is not there any more."""
    start = F.struct(text.alias("text"), F.array().cast("array<string>").alias("found"))

    def take(state: Column, hit: Column) -> Column:
        gram = F.concat(F.lit(" "), F.lower(hit["gram"]), F.lit(" "))
        there = F.contains(state["text"], gram)
        return F.struct(
            F.when(there, F.replace(state["text"], gram, F.lit("  "))).otherwise(state["text"])
            .alias("text"),
            F.when(there, F.array_append(state["found"], hit["nation"])).otherwise(state["found"])
            .alias("found"))

    return F.aggregate(F.coalesce(hits, F.array().cast("array<struct<size:int,gram:string,nation:string>>")),
                       start, take)


def _quoted(value: Column) -> Column:
    return F.concat(F.lit("'"), F.replace(value, F.lit("'"), F.lit("''")), F.lit("'"))


def translate_questions(questions: DataFrame, nation_values: DataFrame,
                        table: LogicalTable = REVENUE_TABLE) -> DataFrame:
    """``measure``, ``grain`` and ``sql`` for each question (``conv_id, turn, item_pos, value``).

    ``nation_values`` is the nation column of the base table; its distinct upper-cased,
    trimmed values are the names a question can filter on.
    """
    measures = {word.lower(): m for m in table.measures for word in (m.name, *m.synonyms)}
    measure_re = r"\b(" + "|".join(map(re.escape, sorted(measures, key=len, reverse=True))) + r")\b"
    day, nation = table.time_dimensions[0].expr, table.dimensions[0].expr

    plain = F.regexp_replace(F.lower(squash_ws("value")), r"(\d) ?[-–—] ?(\d)", "$1 to $2")
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    p = (questions.join(_named_nations(questions, nation_values), ["conv_id", "turn", "item_pos"], "left")
         .select("conv_id", "turn", "item_pos", F.col("value").alias("question"),
                 _without_nations(plain, F.col("hits")).alias("state"))
         .select("conv_id", "turn", "item_pos", "question", F.col("state.text").alias("rest"),
                 F.col("state.found").alias("nations")))

    def took(df: DataFrame, pattern: str, **found: Column) -> DataFrame:
        return df.withColumns(found).withColumn("rest", F.regexp_replace("rest", pattern, " "))

    def number(pattern: str, group: int) -> Column:
        return F.nullif(F.regexp_extract("rest", pattern, group), F.lit(""))

    p = took(p, _RANGE, one=F.coalesce(number(_RANGE, 1), number(_RANGE, 2)), two=number(_RANGE, 3))
    p = p.withColumns({"low": F.least("one", "two"), "high": F.greatest("one", "two")})
    p = took(p, _SINCE, since=number(_SINCE, 1))
    p = took(p, _BEFORE, before=number(_BEFORE, 1))
    p = took(p, _TOP, top=number(_TOP, 1))
    p = took(p, rf"\b{_YEAR}\b", years=F.regexp_extract_all("rest", F.lit(rf"\b{_YEAR}\b"), F.lit(1)))
    p = took(p, _AVERAGE, average=F.col("rest").rlike(_AVERAGE))
    p = p.withColumn("of_totals", F.col("average") & F.col("rest").rlike(_TOTALS))
    p = took(p, measure_re, word=number(measure_re, 1))
    grains = F.filter(F.array(*(F.when(F.col("rest").rlike(rf"\b({words})\b"), F.lit(grain))
                                for grain, words in _GRAINS.items())), lambda g: g.isNotNull())
    p = took(p, rf"\b({'|'.join(_GRAINS.values())})\b", grains=grains)
    p = took(p, r"\bnations\b", by_nation=F.col("rest").rlike(r"\b(per|by|each|every) nation\b|\bnations\b")
             | (F.size("nations") > 1))
    left = F.filter(F.split("rest", " "), lambda w: (w != "") & ~w.isin(_FILLERS))
    rules = F.size(F.filter(F.array("low", "since", "before"), lambda x: x.isNotNull())) + F.when(
        F.size("years") > 0, 1).otherwise(0)
    clear = ((F.size(left) == 0) & F.col("word").isNotNull() & (F.size("grains") <= 1) & (rules <= 1)
             & (F.col("top").isNull() | (F.size("nations") == 0) & ~F.col("of_totals")
                & F.coalesce(F.get("grains", F.lit(0)) == "year", F.lit(True))))

    names = F.create_map(*(F.lit(x) for word, m in measures.items() for x in (word, m.name)))
    usual = F.create_map(*(F.lit(x) for word, m in measures.items()
                           for x in (word, (m.default_aggregation or "sum").upper())))
    p = p.withColumns({
        "measure": names[F.col("word")], "grain": F.get("grains", F.lit(0)),
        "value": F.concat(F.when(
            F.col("average") & ~F.col("of_totals"), F.lit("AVG")).otherwise(usual[F.col("word")]),
                          F.lit("("), names[F.col("word")], F.lit(")"))})
    return p.select("conv_id", "turn", "item_pos", "question", "measure", "grain", F.when(
        clear, _statement(table.base_table, day, nation)).alias("sql"))


def _statement(base_table: str, day: str, nation: str) -> Column:
    year = f"year({day})"
    conditions = F.filter(F.array(
        F.when(F.size("nations") > 0, F.concat(F.lit(f"upper(trim({nation})) IN ("), F.array_join(
            F.transform("nations", _quoted), ", "), F.lit(")"))),
        F.concat(F.lit(f"{year} BETWEEN "), "low", F.lit(" AND "), "high"),
        F.concat(F.lit(f"{year} >= "), "since"), F.concat(F.lit(f"{year} < "), "before"),
        F.when(F.size("years") > 0, F.concat(F.lit(f"{year} IN ("), F.array_join("years", ", "),
                                             F.lit(")")))), lambda c: c.isNotNull())
    where = F.when(F.size(conditions) > 0, F.concat(F.lit(" WHERE "), F.array_join(conditions, " AND "))
                   ).otherwise(F.lit(""))
    grain = (F.when(F.col("grain") == "year", F.lit(f"{year} AS year"))
             .when(F.col("grain") == "day", F.lit(f"{day} AS day"))
             .when(F.col("grain").isNotNull(), F.concat(
                 F.lit("CAST(date_trunc('"), "grain", F.lit(f"', {day}) AS DATE) AS "), "grain")))
    keys = F.filter(F.array(grain, F.when(F.col("by_nation"), F.lit(f"upper(trim({nation})) AS nation"))),
                    lambda key: key.isNotNull())
    places = F.when(F.size(keys) == 2, "1, 2").when(F.size(keys) == 1, "1")
    value = F.concat("value", F.lit(" AS "), "measure")
    grouped = F.concat(
        F.lit("SELECT "), F.array_join(F.array_append(keys, value), ", "), F.lit(f" FROM {base_table}"),
        where, F.coalesce(F.concat(F.lit(" GROUP BY "), places, F.lit(" ORDER BY "), places), F.lit("")))
    mean = F.concat(F.lit("AVG("), "measure", F.lit(") AS "), "measure", F.lit(" FROM ("), grouped, F.lit(")"))
    grouped = F.when(~F.col("of_totals"), grouped).when(F.col("by_nation"), F.concat(
        F.lit("SELECT nation, "), mean, F.lit(" GROUP BY nation ORDER BY nation"))
                                                        ).otherwise(F.concat(F.lit("SELECT "), mean))
    # A ranking per year numbers the nations of each year by themselves.
    per_year = F.col("grain").isNotNull()
    ranked = F.concat(
        F.lit("SELECT * EXCEPT (place) FROM (SELECT "), F.when(per_year, f"{year} AS year, ").otherwise(""),
        F.lit(f"upper(trim({nation})) AS nation, "), value, F.lit(", row_number() OVER ("),
        F.when(per_year, f"PARTITION BY {year} ").otherwise(""), F.lit("ORDER BY "), "value",
        F.lit(f" DESC, upper(trim({nation}))) AS place FROM {base_table}"), where,
        F.when(per_year, f" GROUP BY {year}, ").otherwise(" GROUP BY "),
        F.lit(f"upper(trim({nation}))) WHERE place <= "), "top", F.lit(" ORDER BY "),
        F.when(per_year, "year, ").otherwise(""), F.lit("place"))
    return F.when(F.col("top").isNotNull(), ranked).otherwise(grouped)
