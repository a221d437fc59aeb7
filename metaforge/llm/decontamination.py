"""Benchmark decontamination that also finds questions with changed names and numbers.

Texts become templates: numbers, their units and capitalised words, which may be names,
are replaced by typed placeholders, all other words stay. Windows of eight template words
are hashed and joined with those of the benchmark, which has a second template with all
words in lower case, for documents without capitals. Where half of an item's windows stand in a document
in the item's own order, the words behind the placeholders are compared: a question with
other values uses each new value wherever the item uses the old one. If one value of the
item meets several in the document, the likeness is a coincidence of phrases.
Items without such windows, as they are short or mostly numbers and names, are found as
exact copies: all their plain words must stand in the document in a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.llm.expressions import with_value, words_of
from metaforge.llm.storage import stored

WINDOW_WORDS = 8
NUMBER, UNIT, NAME = "0", "1", "2"
#: Windows of an item with fewer words of its own say too little.
LEAST_LITERALS = 4
LEAST_SHARE = 0.5
#: A window is two longs and an id; so many of them are small enough for every task.
BROADCAST_WINDOWS = 1_000_000
UNITS = """
mm cm m km ms s h min kb mb gb tb mg g kg lb lbs oz ml cl l mph kmh kwh kw w v ha ft yd
inch inches foot feet yards? miles? acres? ounces? pounds? stones? tons? tonnes? pints? quarts? gallons?
(?:milli|centi|kilo)?met(?:er|re)s? (?:milli|kilo)?grams? (?:milli|centi)?lit(?:er|re)s?
(?:milli)?seconds? minutes? hours? days? weeks? months? years? decades? centur(?:y|ies)
percent cents? dollars? euros? pence penny rupees? yen yuan francs? pesos? degrees? watts? volts? (?:kilo)?bytes?
zoll fuß meilen? hektar pfund tonnen? (?:milli|zenti|kilo)?metern? (?:milli|kilo)?gramm (?:milli)?litern?
sekunden? minuten? stunden? tage?n? wochen? monate?n? jahre?n? prozent grad franken
pouces? pieds? milles? hectares? livres? (?:milli|centi|kilo)?mètres? (?:milli|kilo)?grammes? litres?
secondes? heures? jours? semaines? mois ans? années? degrés? centimes?
pulgadas? pies? millas? hectáreas? libras? toneladas? (?:milí|centí|kiló)?metros? (?:mili|kilo)?gramos? litros?
segundos? minutos? horas? días? semanas? mes(?:es)? años? grados? dólar(?:es)? céntimos? centavos?
""".split()
#: Words that units without a number follow, as in "how many miles".
BEFORE_UNITS = "many|per|in|viele|pro|combien de|par|cuántos|cuántas|por"


def _words(text: Column) -> Column:
    """The words of a text; a number with points or commas is one."""
    return words_of(F.regexp_replace(text, r"(\d)[.,:/]+(?=\d)", "$1"))


def _template(text: Column, names: bool = True) -> Column:
    """The same words in lower case, with typed placeholders; names stay without ``names``.

    As all numbers are replaced, digits are free to stand for placeholders. Only letters and
    digits are replaced, and case changes last, so each word has the place it has in ``_words``.
    """
    numbers = F.regexp_replace(text, r"\d+(?:[.,:/]+\d+)*", NUMBER)
    units = F.regexp_replace(
        numbers, rf"(?<before>{NUMBER}[\s-]{{0,3}}|\b(?:{BEFORE_UNITS})\s{{1,3}}(?=\p{{L}}{{3}}))"
        rf"(?iu:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f"${{before}}{UNIT}")
    marked = F.regexp_replace(units, r"\p{Lu}+\p{Ll}[\p{L}\p{N}]*", NAME) if names else units
    return F.transform(words_of(marked), F.lower)


def _windows(template: Column, length: int = WINDOW_WORDS, *kind: Column) -> Column:
    """Hashes of all windows; none for a shorter text. Each ``kind`` has hashes of its own."""
    return with_value(template, lambda words: F.when(
        F.size(words) >= length, F.transform(
            F.sequence(F.lit(1), F.size(words) - length + 1),
            lambda at: F.xxhash64(F.slice(words, at, length), *kind))))


def _plain_windows(words: Column, length: int) -> Column:
    """Hashes of all windows of plain words, whatever their case."""
    return _windows(F.transform(words, F.lower), length, F.lit("plain"))


def _item_windows(items: DataFrame) -> DataFrame:
    """Windows of the benchmark with enough words of their own, and how many an item has.

    An item without any has the windows of its plain words (``exact``), of ``length`` words.
    """
    def literals(at: Column) -> Column:
        return F.size(F.filter(F.slice("template", at + 1, WINDOW_WORDS),
                               lambda word: word >= ":"))

    exploded = (items.select("item_id", "cased", "template", F.posexplode(_windows(F.col("template")))
                             .alias("item_at", "window"))
                .filter(literals(F.col("item_at")) >= LEAST_LITERALS).drop("template")
                .withColumns({"exact": F.lit(False), "length": F.lit(WINDOW_WORDS)}))
    length = F.least(F.size("item_words"), F.lit(WINDOW_WORDS))
    plain = reduce(lambda other, n: F.when(length == n, _plain_windows(F.col("item_words"), n))
                   .otherwise(other), range(1, WINDOW_WORDS + 1), F.lit(None))
    exact = (items.filter("cased").join(exploded.filter("cased").select("item_id").distinct(),
                                        "item_id", "left_anti")
             .select("item_id", "cased", length.alias("length"), F.posexplode(plain).alias("item_at", "window"))
             .withColumn("exact", F.lit(True)))
    every = exploded.unionByName(exact)
    form = ["item_id", "cased", "exact"]
    return every.join(every.groupBy(form).agg(F.count("*").alias("item_windows")), form)


def _with_names(items: DataFrame) -> DataFrame:
    """Add ``names``: capitalised words of the item that the benchmark never has in lower case."""
    words = items.filter("cased").select("item_id", F.explode("item_words").alias("word")).distinct()
    usual = words.filter(F.col("word") == F.lower("word")).select("word").distinct()
    names = (words.filter(F.col("word") != F.lower("word")).withColumn("name", F.col("word"))
             .withColumn("word", F.lower("word")).join(usual, "word", "left_anti")
             .groupBy("item_id").agg(F.collect_set("name").alias("names")))
    return items.join(names, "item_id", "left")


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Benchmark items that documents contain: ``id_col``, ``item_id``, ``share``, ``changed``.

    ``benchmark`` has ``item_id`` and ``text``. ``share`` is the part of the item's windows
    found in order, ``changed`` tells whether values differ from the item's. Each document
    and item give one row at most. Items under eight words, or without enough words of
    their own, are found with their own values only. NULL contains nothing, and an item
    without words is in nothing. Documents with the same id are judged as one.
    """
    items = stored(benchmark.filter("item_id is not null and text is not null")
                   .select("item_id", _words(F.col("text")).alias("item_words"), F.explode(F.create_map(
                       F.lit(True), _template(F.col("text")),
                       F.lit(False), _template(F.col("text"), names=False))).alias("cased", "template"))
                   .dropDuplicates(), "benchmark-items")
    windows = stored(_item_windows(items), "benchmark-windows")
    small = windows.count() <= BROADCAST_WINDOWS
    lengths = [row["length"] for row in windows.filter("exact").select("length").distinct().collect()]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    hashes = _windows(_template(F.col("text")))
    if lengths:
        hashes = F.explode(F.concat(F.array(hashes), with_value(_words(F.col("text")), lambda words: F.array(
            *(_plain_windows(words, length) for length in lengths)))))
    found = (texts.select("id", hashes.alias("windows"))
             .select("id", F.posexplode("windows").alias("at", "window"))
             .join(F.broadcast(windows) if small else windows, "window"))
    places = stored(
        found.groupBy("id", "item_id", "cased", "exact", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg((F.countDistinct("item_at") / F.first("item_windows")).alias("share"))
        .filter(F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(LEAST_SHARE)),
        "benchmark-places")
    copies = places.filter("exact").select("id", "item_id", "share", F.lit(False).alias("changed"))
    places = places.filter("not exact")

    # Only documents with such places are read again for the words behind placeholders.
    words = (texts.join(places.select("id").distinct(), "id", "left_semi")
             .select("id", _words(F.col("text")).alias("words"), _template(F.col("text")).alias("kinds")))
    pairs = F.filter(
        F.transform(F.col("item_words"), lambda word, at: F.struct(
            word.alias("old"), F.get(F.col("template"), at).alias("kind"),
            F.get(F.col("kinds"), at + F.col("shift")).alias("new_kind"),
            F.get(F.col("words"), at + F.col("shift")).alias("new"))),
        lambda pair: (pair["kind"] < ":") & (pair["kind"] == pair["new_kind"]))
    slots = F.array_distinct(F.transform(pairs, lambda pair: F.struct(pair["old"], pair["new"])))
    # A usual word at the start of a sentence may be reworded in one place only.
    values = F.filter("slots", lambda slot: (slot["old"] == F.lower(slot["old"])) | F.coalesce(
        F.array_contains("names", slot["old"]), F.lit(False)))
    return (places.join(words, "id").join(_with_names(items), ["item_id", "cased"])
            .withColumn("slots", slots).withColumn("values", values)
            .filter(F.size("values") == F.size(F.array_distinct(F.transform(
                "values", lambda slot: slot["old"]))))
            .withColumn("changed", F.exists("slots", lambda slot: slot["old"] != slot["new"]))
            .select("id", "item_id", "share", "changed").unionByName(copies)
            .groupBy(F.col("id").alias(id_col), "item_id")
            .agg(F.max("share").alias("share"), F.min("changed").alias("changed")))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document and the benchmark items it contains."""
    return find_benchmark_items(spark.read.parquet(f"{base_dir}/documents.parquet"),
                                spark.read.parquet(f"{base_dir}/benchmark.parquet"))
