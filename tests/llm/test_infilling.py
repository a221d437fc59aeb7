"""Rearranged texts against a plain version, and back to the texts they came from."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from metaforge.llm.infilling import Markers, fill_in_middle, restored
from tests.llm.conftest import pairs

LINE = re.compile(r"[^\n]*\n|[^\n]+")


def _plain(i, text):
    text = text or ""
    lines = LINE.findall(text)
    digest = hashlib.sha256(f"7:{'' if i == 2 ** 63 - 1 else i}".encode()).hexdigest()
    h1, h2, _, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    one, two = sorted(h % (len(lines) + 1) for h in (h1, h2))
    a, b, c = ("".join(part) for part in (lines[:one], lines[one:two], lines[two:]))
    if not text or any(marker in text for marker in ("<P>", "<S>", "<M>")):
        return i, text, "plain", len(lines), None, None
    if h4 % 100 < 50:
        return i, f"<S>{c}<P>{a}<M>{b}", "spm", len(lines), len(a), len(b)
    return i, f"<P>{a}<S>{c}<M>{b}", "psm", len(lines), len(a), len(b)


@pytest.fixture(scope="module")
def odd_lines(spark):
    """Line breaks in all places, and markers, whole and broken; made up for the test."""
    texts = ["\n", "\n\n", "a\n", "\na", "a\n\nb\n", "<\nP>\n<S\n>", "has <M> inside", "a<\n<\n<",
             "S>\nP>\nM>", "é\n한\n👩‍👧\n", "x\r\ny\r\n", "line\n" * 3000] * 4
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _check(table):
    got = fill_in_middle(table.withColumn("form", F.lit("replaced")))
    rows = got.select(F.coalesce("doc_id", F.lit(2 ** 63 - 1)), "output", "form", "n_units",
                      "prefix_chars", "middle_chars").collect()
    assert sorted(map(tuple, rows)) == sorted(_plain(i, text) for i, text in pairs(table))
    back = got.filter(restored(F.col("output"), F.col("form")) != F.coalesce("text", F.lit("")))
    assert back.isEmpty()


def test_rearranged_texts(texts):
    _check(texts)


def test_odd_lines(odd_lines):
    _check(odd_lines)


def test_other_markers_and_shares(odd_lines):
    markers = Markers("[pre]", "[suf]", "[mid]")
    got = fill_in_middle(odd_lines, markers=markers, percent=50, suffix_first_percent=100)
    assert {r["form"] for r in got.select("form").distinct().collect()} == {"plain", "spm"}
    assert got.filter(restored(F.col("output"), F.col("form"), markers) != F.col("text")).isEmpty()
    with pytest.raises(ValueError):
        fill_in_middle(odd_lines, markers=Markers("aba", "<S>", "<M>"))
    with pytest.raises(ValueError):
        fill_in_middle(odd_lines, markers=Markers("<P>", "<P>", "<M>"))
