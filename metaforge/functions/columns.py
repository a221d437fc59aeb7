"""Column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def never_broadcast(df: DataFrame) -> DataFrame:
    """``df`` for a join that sorts both sides, for rows that grow with the catalog or warehouse.

    Spark judges a table by its compressed files, which hold repeated names in a fiftieth of the
    memory, and would send millions of rows through the driver to every executor.
    """
    return df.hint("merge")


def escape_path_part(c: str | Column) -> Column:
    """Catalog path escaping: each '%' becomes '%25', then each '/' becomes '%2F'."""
    c = col_(c)
    return F.replace(F.replace(c, F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F"))


def path_hash_id(path: str | Column) -> Column:
    """Lowercase hex SHA-256 of the path's UTF-8 bytes: the id of a new asset."""
    return F.sha2(col_(path), 256)


def ordered_list(column: str, sep: str = ",") -> Column:
    """The group's values joined by ``sep`` in ascending code-point order, duplicates kept.

    NULL for a group without values (unlike ``array_join(collect_list())``).
    Usable as an aggregate and, with ``.over(window)``, as a window function.
    """
    return F.expr(f"listagg(`{column}`, '{sep}') WITHIN GROUP (ORDER BY `{column}`)")


def counted_list(column: str, count: str, sep: str = ",") -> Column:
    """Aggregate of ``(value, count)`` rows: each value ``count`` times, joined in code-point order.

    Gives the same text as ``ordered_list`` over the uncounted rows, but lets
    the rows be counted per value first, which Spark combines in each task
    before the shuffle.
    """
    repeated = F.array_repeat(F.col(column), F.col(count).cast("int"))
    return F.array_join(F.array_sort(F.flatten(F.collect_list(repeated))), sep)


def trim_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (Unicode white space, not only blanks)."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def squash_ws(c: str | Column) -> Column:
    """Trim white space and turn every inner run of white space into one blank."""
    return trim_ws(F.regexp_replace(col_(c), r"(?U)\s+", " "))


def null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)
