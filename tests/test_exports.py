"""JSON export splitting and record conformance, checked against plain-Python versions."""

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from metaforge.operators.conform import conform_columns, conform_records, export_key_profile
from metaforge.plans import exports as X
from metaforge.schemas import CONFIG_TABLES, HUB_LOAD_COLUMNS, INPUT_SCHEMAS
from metaforge.sources.json_records import quarantined_bodies, split_json_records


def pairs_hook(pairs):
    return ("obj", tuple(pairs))


def by_key(value):
    """The value with the keys of its object in order; repeated keys keep theirs."""
    if isinstance(value, tuple):
        return value[0], tuple(sorted(value[1], key=lambda pair: pair[0]))
    return value


def no_constants(name):
    raise ValueError(f"{name} is not standard JSON")


def decode(text):
    return json.loads(text, object_pairs_hook=pairs_hook, parse_constant=no_constants)


def brute_split(bodies):
    """(batch_id, record_pos) -> decoded element, for bodies that are JSON arrays."""
    out, bad = {}, {}
    for batch_id, body in bodies:
        if body is None:
            bad[batch_id] = "null body"
            continue
        try:
            v = decode(body)
        except ValueError:
            bad[batch_id] = "invalid JSON"
            continue
        if not isinstance(v, list):
            bad[batch_id] = "not an array"
            continue
        for i, el in enumerate(v, start=1):
            out[(batch_id, i)] = el
    return out, bad


# Bodies made up for the test: duplicate and case-variant keys, scalars, nesting,
# a truncated array, a bare object, trailing text and an empty array.
MADE_UP = [
    (1, '[{"a": "1", "A": "2", "a": 3}, 5, "x", null, true, [1, 2], {"b": null, "n": 1.5}]'),
    (2, '{"a": 1}'), (3, '[{"a": 1}'), (4, None), (5, "[]"), (6, '  [ {"k": "v"} ]  '),
    (7, '"just text"'), (8, '[1, "a"] trailing'), (9, '[{"Stage_Schema": "S", "x": {"y": 1}}]'),
    (10, "[1] [2]"), (11, "[1], [2]"), (12, "['a']"), (13, "[NaN]"), (14, "null"), (15, ""),
    (18, '["{note}", "[draft]", "5", "null", {"a": 1}]'),
    (19, '["{note}", "[draft]", "5", "null", {"a": 1, "a": 2}]'),
    (16, '[{"a": "x]"}] ]'), (17, ' \n[ "tab\\t", -0.5e3 ]\n'),
]


def frame(spark, rows):
    return spark.createDataFrame([(b, "HUB_LOAD", "S", None, body) for b, body in rows],
                                 INPUT_SCHEMAS["config_exports"])


def check_split(spark, ex_rows):
    df = frame(spark, ex_rows)
    got = {(r["batch_id"], r["record_pos"]): by_key(decode(r["record"]))
           for r in split_json_records(df).collect()}
    want, bad = brute_split(ex_rows)
    assert got == {place: by_key(value) for place, value in want.items()}
    q = {r["batch_id"]: r["quarantine_reason"] for r in quarantined_bodies(df).collect()}
    assert q == bad


def test_split_made_up_bodies(spark):
    check_split(spark, MADE_UP)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_real_exports(spark, data_root, folder):
    path = os.path.join(data_root, folder, "config_exports.parquet")
    if not os.path.exists(path):
        pytest.skip("no such folder")
    pdf = pd.read_parquet(path)
    check_split(spark, [(int(b), None if pd.isna(x) else x)
                        for b, x in zip(pdf.batch_id, pdf.body)])


def conform_brute(pairs, required, extras):
    values = {}
    for k, v in pairs:
        if v is None:
            text = None
        elif isinstance(v, str):
            text = v
        elif isinstance(v, tuple) and v and v[0] == "obj":
            text = "obj"
        else:
            text = json.dumps(v)
        values[k.upper()] = text
    return tuple(values.get(c) for c in list(required) + list(extras))


def test_conform_records_matches_python(spark, sf001):
    pdf = pd.read_parquet(os.path.join(sf001, "config_exports.parquet"))
    pdf = pdf[pdf.target_table == "HUB_LOAD"]
    elements, _ = brute_split([(int(b), None if pd.isna(x) else x)
                               for b, x in zip(pdf.batch_id, pdf.body)])
    objects = {k: v[1] for k, v in elements.items() if isinstance(v, tuple) and v[0] == "obj"}
    extras = sorted({k.upper() for pairs in objects.values() for k, _ in pairs}
                    - set(HUB_LOAD_COLUMNS))
    want = {k: conform_brute(p, HUB_LOAD_COLUMNS, extras) for k, p in objects.items()}
    got_df = X.conform_records(spark, sf001)
    assert got_df.columns == ["batch_id", "record_pos"] + HUB_LOAD_COLUMNS + extras
    got = {(r[0], r[1]): tuple(r[2:]) for r in got_df.collect()}
    assert got == want


def test_conforming_keeps_types_and_numbers(spark):
    """Strings that look like objects are none, and long numbers keep their digits."""
    body = '["{note}", "{\\"a\\": 1}", {"big": 12345678901234567890.5, "text": "007", "no": null}]'
    records = split_json_records(frame(spark, [(1, body)]))
    rows = conform_records(records.filter("is_object"), ["BIG", "TEXT", "NO"]).collect()
    assert [tuple(r) for r in rows] == [("12345678901234567890.5", "007", None)]


def test_numbers_keep_their_digits_beside_repeated_keys(spark):
    # Bodies made up for the test: long decimals, repeated keys, quotes and slashes in strings.
    bodies = [r'[{"a": 12345678901234567890.5, "b": 1, "B": 2.10, "b": "x: 3, \"4\" \\"}, -0.0, "5", 1E+400]',
              r' [[1, {"k": [0.12345678901234567890123456789]}], "\\\"", "-7,[8]", {"\"9": null, "": -1e5}, true]',
              "[\"\\u0031 \\\\\", \"{\", null, [], {}]"]
    df = spark.createDataFrame(list(enumerate(bodies)), "batch_id long, body string")
    rows = split_json_records(df, keep=("batch_id",)).orderBy("batch_id", "record_pos").collect()

    class Number(str):
        pass

    def parse(text):
        return json.loads(text, object_pairs_hook=tuple, parse_int=Number, parse_float=Number)

    want = [x for body in bodies for x in parse(body)]
    got = [parse(r["record"]) for r in rows]
    assert got == want and list(map(type, got)) == list(map(type, want))
    assert [r["is_object"] for r in rows] == [isinstance(x, tuple) for x in want]
    records = df.sparkSession.createDataFrame([(rows[0]["record"],)], "record string")
    assert tuple(conform_records(records, ["A", "B", "C"]).first()) == (
        "12345678901234567890.5", 'x: 3, "4" \\', None)


def test_conform_golden(spark):
    # Records made up for the test.
    rows = [(1, '[{"a": "1"}]'), (2, '[{"a": "1", "A": "2"}]'), (3, '[{"b": "1", "x": "9"}]'),
            (4, '[{"a": "1"}, 5]'), (5, "[]")]
    recs = split_json_records(frame(spark, rows)).filter(F.col("is_object"))
    out = conform_records(recs, ["A", "B"], keep=("batch_id",))
    assert out.columns == ["batch_id", "A", "B", "X"]
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, "1", None, None), (2, "2", None, None), (3, None, "1", "9"),
                   (4, "1", None, None)]
    empty = conform_records(recs.filter(F.lit(False)), ["A", "B"])
    assert empty.columns == ["A", "B"] and empty.count() == 0


def test_conforming_twice_changes_nothing(spark, sf001):
    once = X.conform_records(spark, sf001)
    twice = conform_columns(once, HUB_LOAD_COLUMNS, keep=("batch_id", "record_pos"))
    assert twice.columns == once.columns
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()),
                                                                    key=repr)


def test_key_profile_matches_python(spark, sf001):
    pdf = pd.read_parquet(os.path.join(sf001, "config_exports.parquet"))
    prof = {}
    for b, t, body in zip(pdf.batch_id, pdf.target_table, pdf.body):
        elements, _ = brute_split([(int(b), None if pd.isna(body) else body)])
        for (bid, pos), el in elements.items():
            if isinstance(el, tuple) and el[0] == "obj":
                for k, _ in el[1]:
                    e = prof.setdefault((t, k.upper()), [0, set(), set()])
                    e[0] += 1
                    e[1].add((bid, pos))
                    e[2].add(k)
    want = {k: (v[0], len(v[1]), tuple(sorted(v[2]))) for k, v in prof.items()}
    got = {(r["target_table"], r["key_upper"]): (r["occurrences"], r["records"],
                                                 tuple(r["spellings"]))
           for r in export_key_profile(split_json_records(
               spark.read.parquet(os.path.join(sf001, "config_exports.parquet")))).collect()}
    assert got == want


def test_load_config_exports(spark, sf001, scratch):
    summary = {r["table_name"]: r for r in X.load_exports_into(spark, sf001, scratch).collect()}
    assert set(summary) == set(CONFIG_TABLES)
    pdf = pd.read_parquet(os.path.join(sf001, "config_exports.parquet"))
    for table, required in CONFIG_TABLES.items():
        part = pdf[pdf.target_table == table]
        elements, bad = brute_split([(int(b), None if pd.isna(x) else x)
                                     for b, x in zip(part.batch_id, part.body)])
        objs = [v for v in elements.values() if isinstance(v, tuple) and v[0] == "obj"]
        written = spark.read.parquet(f"{scratch}/{table}")
        assert written.columns[:len(required)] == required
        assert summary[table]["records"] == len(objs) == written.count()
        assert summary[table]["bad_bodies"] == len(bad)
        assert summary[table]["dropped_elements"] == len(elements) - len(objs)
        assert list(summary[table]["extra_columns"]) == written.columns[len(required):]


def test_empty_table_keeps_schema(spark, scratch):
    folder = f"{scratch}/in"
    # Exports made up for the test: only hub loads, so two tables get no records.
    spark.createDataFrame([(1, "HUB_LOAD", "S", None, '[{"stage_schema": "S"}]')],
                          INPUT_SCHEMAS["config_exports"]).write.parquet(
        f"{folder}/config_exports.parquet")
    X.load_exports_into(spark, folder, f"{scratch}/out")
    link = spark.read.parquet(f"{scratch}/out/LINK_LOAD")
    assert link.count() == 0 and link.columns == CONFIG_TABLES["LINK_LOAD"]


def test_vault_config_diff_matches_python(spark, sf001):
    from metaforge.plans import vault as V

    keys = ["STAGE_SCHEMA", "STAGE_TABLE", "HUB_ALIAS", "BK_SOURCE_COLUMN_LIST"]
    derived = {tuple(r) for r in V.hub_loads(spark, sf001).select(keys).collect()}
    exported = {tuple(r) for r in X.conform_records(spark, sf001).select(keys).collect()}
    want = ({("added",) + t for t in derived - exported} |
            {("removed",) + t for t in exported - derived})
    got = [tuple(r) for r in V.vault_config_diff(spark, sf001).collect()]
    assert len(got) == len(set(got)) and set(got) == want
