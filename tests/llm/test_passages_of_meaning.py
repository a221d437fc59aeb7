"""Benchmark items, licences and quoted messages; all texts are made up for the tests."""

from __future__ import annotations

from metaforge.llm.decontamination import find_benchmark_items
from metaforge.llm.licences import find_licences
from metaforge.llm.threads import build_conversations

QUESTION = ("Tom Miller has 12 apples and gives 5 of the apples to Ann. "
            "How many apples does Tom Miller still have?")


def test_benchmark_items(spark):
    docs = spark.createDataFrame([
        (1, "First this. Eva Brown has 7.5 apples and gives 3 of the apples to Leo. "
            "How many apples does Eva Brown still have? Then that."),
        (2, "Eva Brown has 7 apples and gives 3 of the apples to Leo. "
            "How many apples does Max Gray still have?"),
        (3, QUESTION.upper()), (3, QUESTION.upper()), (4, None), (5, ""),
        (6, "Tom has apples, and Ann has none of the apples that he once had."),
        (None, QUESTION)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, QUESTION), (1, QUESTION), (2, "Why?"), (3, None)],
                                      "item_id long, text string")
    found = find_benchmark_items(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["changed"]) for r in found if r["doc_id"]} >= {(1, 1, True)}
    assert not {r["doc_id"] for r in found} & {2, 4, 5, 6}
    assert find_benchmark_items(docs.limit(0), benchmark).isEmpty()
    assert find_benchmark_items(docs, benchmark.limit(0)).isEmpty()


def test_known_passages_are_found(spark, sf001):
    """A document that holds an item word by word is found; others are left alone."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_items(docs, items).collect()}
    want = {(d["doc_id"], i["item_id"]) for i in items.collect() for d in docs.collect()
            if i["text"].lower() in (d["text"] or "").lower()}
    assert want and found == want


def test_licences(spark, documents):
    own = spark.createDataFrame([
        (-1, "Some text.\nReleased under the MIT License."), (-2, None), (-3, ""),
        (-4, "The committee released the report under the old licence of the harbour."),
        (-5, "This file is licensed under the Apache License, Version 2.0.\nLicensed under CC BY-NC 4.0."),
    ], "doc_id long, text string")
    found = find_licences(own.unionByName(documents.select("doc_id", "text")))
    assert {(r["doc_id"], r["family"]) for r in found.filter("doc_id < 0").collect()} == {
        (-1, "mit"), (-5, "apache"), (-5, "cc-by-nc")}


def test_usual_notices(spark, documents):
    """Notices that the model has not learned from, and sentences that only look like one."""
    notices = {
        "# it under the terms of the GNU General Public License as published by\n# anyone": {"gpl"},
        "GPLv3": {"gpl"}, "GPL-3.0-or-later": {"gpl"}, "SPDX-License-Identifier: LGPL-2.1": {"lgpl"},
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and "
        "associated documentation files": {"mit"},
        "You may choose between the MIT License or the Apache License, Version 2.0.": {"mit", "apache"},
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": {"bsd"},
        "The data are published under CC BY-SA 4.0.": {"cc-by-sa"}, "Photos: CC-BY 4.0 license": {"cc-by"},
        "She was granted permission to use the harbour, free of charge.": set(),
        "The Apache helicopter landed beside the public library.": set(),
        "The general public is welcome; a license is needed for the boat.": set()}
    own = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(notices)], "doc_id long, text string")
    found = find_licences(own.unionByName(documents.select("doc_id", "text"))).filter("doc_id < 0").collect()
    assert [{r["family"] for r in found if r["doc_id"] == -1 - i} for i in range(len(notices))] == \
        list(notices.values())
    assert find_licences(own.limit(0)).isEmpty()


def test_quoted_messages(spark):
    first = "Shall we meet on Monday? The old office is still free. Bring the plans along."
    second = "Monday suits me well. I have no key for the office."
    rows = [
        ("list", 1, first), ("list", 2, "On Monday, A. wrote:\n> Shall we meet on\n> Monday?\n" + second),
        ("list", 3, "An entirely new subject, for a change."),
        ("list", 4, "> > The old office is still free.\n> I have no key for the office.\nI bring mine."),
        ("list", 5, None), ("other", 6, "> " + first + "\nIs this from another list?"),
        (None, 7, "> " + second), ("list", 2, "On Monday, A. wrote:\n> Shall we meet on\n> Monday?\n" + second)]
    got = build_conversations(spark.createDataFrame(rows, "conv_id string, turn long, text string"))
    by_turn = {r["turn"]: r for r in got.collect()}
    assert got.count() == len(rows)
    links = {t: (r["answered"], r["thread"], r["depth"]) for t, r in by_turn.items()}
    assert links == {1: (None, 1, 0), 2: (1, 1, 1), 3: (None, 3, 0), 4: (2, 1, 2), 5: (None, 5, 0),
                     6: (None, 6, 0), 7: (None, 7, 0)}
    assert by_turn[2]["text"] == second and by_turn[4]["text"] == "I bring mine."
    assert by_turn[4]["position"] == 3 and by_turn[5]["text"] == ""
    assert build_conversations(got.limit(0)).isEmpty()
