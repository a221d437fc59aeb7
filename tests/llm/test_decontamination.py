"""Benchmark items in documents; all items and documents are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from metaforge.llm.decontamination import _template, _words, find_benchmark_items

TRAIN = ("a train leaves the old station at 9 and needs 40 minutes for the way to the harbour, "
         "while another train leaves the harbour at 9 and needs 50 minutes for the same way")


def _found(spark, items, docs):
    """(doc_id, item_id, changed) of all items found."""
    rows = find_benchmark_items(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return sorted((r["doc_id"], r["item_id"], r["changed"]) for r in rows.collect())


def test_copies_behind_addresses(spark):
    docs = [f"{before} {TRAIN}" for before in (
        "write", "info@mail7.example.com", "see example.com/2021/page", "İZMİR")]
    assert _found(spark, [TRAIN], docs) == [(i, 0, False) for i in range(4)]


def test_templates_keep_the_places_of_words(texts):
    sizes = texts.filter("text is not null").select(
        F.size(_words(F.col("text"))).alias("words"), F.size(_template(F.col("text"))).alias("kinds"))
    assert sizes.filter("words != kinds").isEmpty()


def test_items_without_windows_are_found_as_copies(spark):
    items = ["What is the capital of France?", "Paris", "2 3 5 7 11 13 17 19 23 29",
             "Anna, Maria, Tom, Peter, Paul, Mary, John, Jane, Alex", "?!"]
    docs = ["Quiz: what is the capital of France? It is Paris.", "What is the capital of Spain?",
            "primes are 2, 3, 5, 7, 11, 13, 17, 19, 23, 29 and 31", "2 3 5 7 11 13 17 19 23 31",
            "they are Anna, Maria, Tom, Peter, Paul, Mary, John, Jane, Alex and Kim", None, ""]
    want = [(0, 0, False), (0, 1, False), (2, 2, False), (4, 3, False)]
    assert _found(spark, items, docs) == want


def test_questions_with_other_values(spark):
    items = ["Maria has 12 apples. Tom has 5 apples. Maria gives 3 apples to Tom. How many apples has Tom?",
             "A car drives 60 kilometers in 1 hour. How many kilometers does it drive in 4 hours?",
             "Ein Zug fährt 60 Kilometer in einer Stunde und braucht 3 Stunden. Wie weit ist es von hier?"]
    docs = ["Aisha has 9 apples. Ben has 4 apples. Aisha gives 2 apples to Ben. How many apples has Ben?",
            "A car drives 40 miles in 2 hours. How many miles does it drive in 1 hour?",
            "Ein Zug fährt 80 Meilen in einer Stunde und braucht 1 Stunde. Wie weit ist es von hier?",
            items[0].lower(), items[0].upper(), items[0].replace(". ", ".\n"),
            "Aisha has 9 apples. Ben has 4 apples. Carla gives 2 apples to Dave. How many apples has Eve?"]
    assert _found(spark, items, docs) == [
        (0, 0, True), (1, 1, True), (2, 2, True), (3, 0, False), (4, 0, False), (5, 0, False)]
