"""Split JSON array exports into one row per element, quarantining bad bodies.

Spark's parsers turn long numbers into doubles, and a variant forgets repeated keys. So
every string and number of a body is marked before it is parsed, numbers as strings: what
comes back has all digits, all keys in their order, and tells strings from other values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TEXTS = "__texts"
_MARK = "__mark"

# Standard JSON only: Spark's parser otherwise also accepts single-quoted
# strings and NaN/Infinity.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER = r"(-?[0-9][0-9.eE+-]*)"


def json_mark(text: Column) -> Column:
    """A mark for ``with_marks``: the text's own hash, which it cannot contain."""
    return F.xxhash64(text).cast("string")


def with_marks(text: Column, mark: Column) -> Column:
    """Valid JSON with ``mark`` and an s before each string, and each number as a string after an n."""
    slash, quote = F.concat(mark, F.lit("b")), F.concat(mark, F.lit("q"))
    # Without escaped quotes, every second part between quotes is the inside of a string.
    plain = F.replace(F.replace(text, F.lit(r"\\"), slash), F.lit(r'\"'), quote)
    number = F.concat(F.lit('"'), mark, F.lit('n$1"'))
    parts = F.transform(F.split(plain, '"', -1), lambda part, at: F.when(
        at % 2 == 1, F.concat(mark, F.lit("s"), part)).otherwise(
        F.regexp_replace(part, F.lit(_NUMBER), number)))
    return F.replace(F.replace(F.array_join(parts, '"'), quote, F.lit(r'\"')), slash, F.lit(r"\\"))


def is_marked(value: Column, mark: Column, kind: str) -> Column:
    return F.startswith(value, F.concat(mark, F.lit(kind)))


def without_marks(value: Column, mark: Column) -> Column:
    """A parsed value as it was: the text of a string, and the JSON text of anything else."""
    strings = F.replace(value, F.concat(F.lit('"'), mark, F.lit("s")), F.lit('"'))
    number = F.concat(F.lit('"'), mark, F.lit('n([^"]*)"'))
    return (F.when(F.startswith(value, mark), F.substr(value, F.length(mark) + 2))
            .otherwise(F.regexp_replace(strings, number, F.lit("$1"))))


def _parsed(df: DataFrame, body: str) -> DataFrame:
    b = F.col(body)
    # The parser stops after the first complete value and ignores what follows.
    # Wrapped as [body, ending], a single valid value parses to exactly two
    # elements; a second value or trailing text either breaks the wrapper or closes
    # it early. No body can contain its own hash, the ending.
    ending = json_mark(b)
    wrapped = F.from_json(F.concat(F.lit("["), b, F.lit(', "'), ending, F.lit('"]')),
                          "array<string>", _STRICT)
    one_value = F.coalesce((F.size(wrapped) == 2) & (F.element_at(wrapped, 2) == ending),
                           F.lit(False))
    reason = (F.when(b.isNull(), F.lit("null body"))
              .when(~one_value, F.lit("invalid JSON"))
              .when(~b.rlike(r"^\s*\["), F.lit("not an array")))
    df = df.withColumns({"quarantine_reason": reason, _MARK: ending})
    mark = F.col(_MARK)
    return df.withColumn(_TEXTS, F.when(F.col("quarantine_reason").isNull(), F.from_json(
        with_marks(b, mark), "array<string>")))


def parse_bodies(df: DataFrame, body: str = "body") -> DataFrame:
    """``df`` with the parsed elements and the quarantine reason of each body.

    Parse once and derive both the records (``records_of``) and the quarantine
    (``quarantine_of``) from the result, checkpointed if both are needed.
    """
    return _parsed(df, body)


def records_of(parsed: DataFrame, keep: tuple[str, ...] = ("batch_id", "target_table")
               ) -> DataFrame:
    """One row per element of each valid JSON-array body of a ``parse_bodies`` frame.

    Columns: ``keep`` columns, ``record_pos`` (1-based), ``record`` (the element
    as JSON text) and ``is_object``.
    """
    exploded = parsed.select(*keep, _MARK, F.posexplode(_TEXTS).alias("__at", "__text"))
    text, mark = F.col("__text"), F.col(_MARK)
    is_string = is_marked(text, mark, "s")
    quoted = F.to_json(F.array(without_marks(text, mark)))
    return exploded.select(
        *keep,
        (F.col("__at") + 1).cast("int").alias("record_pos"),
        F.when(text.isNull(), F.lit("null"))
        .when(is_string, F.substring(quoted, F.lit(2), F.length(quoted) - 2))
        .otherwise(without_marks(text, mark)).alias("record"),
        F.coalesce(F.startswith(text, F.lit("{")), F.lit(False)).alias("is_object"),
    )


def quarantine_of(parsed: DataFrame, keep: tuple[str, ...] = ("batch_id", "target_table")
                  ) -> DataFrame:
    """Rows of a ``parse_bodies`` frame whose body is NULL, invalid JSON or not an array."""
    return parsed.filter(F.col("quarantine_reason").isNotNull()).select(*keep,
                                                                      "quarantine_reason")


def split_json_records(df: DataFrame, body: str = "body",
                       keep: tuple[str, ...] = ("batch_id", "target_table")) -> DataFrame:
    """One row per element of each valid JSON-array body (see ``records_of``)."""
    return records_of(_parsed(df, body), keep)


def quarantined_bodies(df: DataFrame, body: str = "body",
                       keep: tuple[str, ...] = ("batch_id", "target_table")) -> DataFrame:
    """Rows whose body is NULL, not valid JSON, or not a JSON array, with the reason."""
    return quarantine_of(_parsed(df, body), keep)


def scan_json_records(df: DataFrame) -> DataFrame:
    """``(batch_id, target_table, record_pos, record)`` for every element of the exports."""
    return split_json_records(df).select("batch_id", "target_table", "record_pos", "record")
