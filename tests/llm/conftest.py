import pytest
from pyspark import cloudpickle

import metaforge


@pytest.fixture(scope="session", autouse=True)
def workers_without_the_package():
    """Python workers get library functions with their tasks, wherever the tests run from."""
    cloudpickle.register_pickle_by_value(metaforge)
    yield
    cloudpickle.unregister_pickle_by_value(metaforge)


@pytest.fixture(scope="session")
def documents(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet").select(
        "doc_id", "text", "lang", "source")


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Texts made up for the tests: NULL, empty, white space, ties, repetition, long texts."""
    numbers = " ".join(map(str, range(200)))
    texts = [None, "", " \n\t ", "one", "One two", "one TWO", numbers, numbers + " more",
             "before " + numbers, "a" * 400, "a" * 99, "x" * 30_000, "\x00" * 150 + "é" * 120,
             "é" * 99 + "end", "ab " * 200, "same line\nsame line\n\nsame line", "#*$% & | < >",
             "word word word", "İstanbul ΑΣ ﬁ 한국어 👩‍👧 12³ don't", "<|endoftext|> a<|startoftext|>b",
             " ".join(["long"] * 5000)]
    rows = [(i, text, None if i % 5 == 0 else "en", "web") for i, text in enumerate(texts)]
    rows.append((None, numbers, None, None))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


@pytest.fixture(params=["documents", "odd_rows", "empty"])
def texts(request, documents, odd_rows):
    """Each table on which an operator is compared with a plain version of itself."""
    return {"documents": documents, "odd_rows": odd_rows, "empty": documents.limit(0)}[request.param]


def pairs(df):
    """(id, text) of all rows; a missing id counts as greater than all others."""
    return [(2 ** 63 - 1 if r["doc_id"] is None else r["doc_id"], r["text"])
            for r in df.select("doc_id", "text").collect()]
