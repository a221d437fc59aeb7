"""References between tables are found from their values, as by comparing sets."""

from itertools import product

from metaforge.operators.references import column_values, key_references

INTEGERS = ("tinyint", "smallint", "int", "bigint")


def expected(tables):
    columns = {}
    for table, df in tables.items():
        data = df.collect()
        for name, kind in df.dtypes:
            if kind in (*INTEGERS, "string"):
                columns[table, name] = (kind == "string", [r[name] for r in data])
    keys = {c: set(v) for c, (_, v) in columns.items() if v and None not in v and len(set(v)) == len(v)}
    found = []
    for (column, (text, data)), (key, known) in product(columns.items(), keys.items()):
        values = set(data) - {None}
        if column[0] == key[0] or text != columns[key][0] or not values:
            continue
        if 100 * len(values & known) >= 95 * len(values):
            absent = values - known
            found.append((*column, *key, len(values), len(absent), sum(v in absent for v in data), len(known)))
    return sorted((*f, f[7] == min(g[7] for g in found if g[:2] == f[:2])) for f in found)


def test_nulls_widths_case_and_empty_tables(spark):
    tables = {
        "a": spark.createDataFrame([(i, str(i), f"K{i}") for i in range(40)], "id tinyint, `te.xt` string, code string"),
        "b": spark.createDataFrame([(i % 39, f"k{i}", None) for i in range(80)] + [(99, None, None), (99, "K1", None)],
                                   "ref bigint, code string, nothing int"),
        "c": spark.createDataFrame([], "id int"),
        "d": spark.createDataFrame([(1.5,)], "amount double"),
        "e": spark.createDataFrame([(None,), (1,)], "id int")}
    got = sorted(tuple(r) for r in key_references(tables, column_values(tables)).collect())
    assert got == expected(tables)
    assert ("b", "ref", "a", "id", 40, 1, 2, 40, True) in got  # 39 of 40 values, of another width
    assert not any(r[3] == "code" for r in got)  # case counts
