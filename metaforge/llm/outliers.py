"""Quality rules: documents whose statistics lie far from those of their kind.

Documents of one language and source resemble each other in word length, use of
symbols and repetition. For each such group a minimum-covariance-determinant
estimate gives the centre and spread of the bulk of its documents, on which junk has
no influence, and a document is rejected when its Mahalanobis distance from that
centre is beyond what the bulk explains.

The estimate starts from concentration steps inside chunks of a group, each small
enough for one task. The chunk with the smallest determinant starts concentration
steps over the whole group, which are plain aggregates, so a group of any size is
spread over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.llm.storage import stored
from metaforge.llm.text_statistics import with_text_statistics

FEATURES = ["f_length", "f_symbols", "f_lines", "f_repeats"]
#: Spread below which a difference does not matter, in units of the feature.
FLOORS = [1.0, 0.04, 0.08, 0.08]
BULK = 0.75
TAIL = 1e-11
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_GROUP_ROWS = 200
CHUNK_ROWS = 2000
STEPS = 3

_P = len(FEATURES)
_PAIRS = [(i, j) for i in range(_P) for j in range(i, _P)]


def chi_square_cdf(x: float, degrees: int) -> float:
    a, total = degrees / 2, 0.0
    term = math.exp(a * math.log(x / 2) - x / 2 - math.lgamma(a + 1)) if x > 0 else 0.0
    for k in range(1, int(x) + 100):
        total += term
        term *= x / 2 / (a + k)
    return min(1.0, total)


def chi_square_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_cdf(mid, degrees) < share else (low, mid)
    return high


#: The bulk's covariance is too small by this factor, as its rows are the nearest ones.
CONSISTENCY = BULK / chi_square_cdf(chi_square_quantile(BULK, _P), _P + 2)
LIMIT = chi_square_quantile(1 - TAIL, _P)
_FIT = "mean array<double>, inverse array<double>, log_det double"


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def _estimate(mean: np.ndarray, covariance: np.ndarray) -> tuple[list, list, float]:
    covariance = covariance * CONSISTENCY + np.diag(np.square(FLOORS))
    return (mean.tolist(), np.linalg.inv(covariance).ravel().tolist(),
            float(np.linalg.slogdet(covariance)[1]))


def _fit_chunk(rows: pd.DataFrame) -> pd.DataFrame:
    """Concentrate on the tightest bulk of one chunk, from its coordinate-wise medians."""
    x = rows[FEATURES].to_numpy()
    size = max(1, math.ceil(BULK * len(x)))
    mean, inverse = np.median(x, axis=0), np.diag(1 / np.square(FLOORS))
    for _ in range(20):
        off = x - mean
        near = x[np.argsort(np.einsum("ij,jk,ik->i", off, inverse, off), kind="stable")[:size]]
        fit = _estimate(near.mean(axis=0), np.cov(near.T, bias=True).reshape(_P, _P))
        if np.allclose(fit[0], mean, atol=1e-9):
            break
        mean, inverse = np.array(fit[0]), np.array(fit[1]).reshape(_P, _P)
    return pd.DataFrame({"kind": [rows["kind"].iloc[0]], "mean": [fit[0]], "inverse": [fit[1]],
                         "log_det": [fit[2]]})


def _from_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One estimate per group from its count, sums and sums of products."""
    for batch in batches:
        fits = []
        for row in batch.to_dict("records"):
            mean = np.array([row[f"s{i}"] for i in range(_P)]) / row["n"]
            cov = np.empty((_P, _P))
            for i, j in _PAIRS:
                cov[i, j] = cov[j, i] = row[f"s{i}_{j}"] / row["n"] - mean[i] * mean[j]
            fits.append((row["kind"], *_estimate(mean, cov)))
        yield pd.DataFrame(fits, columns=["kind", "mean", "inverse", "log_det"])


def _distance() -> Column:
    off = [F.col(name) - F.col("mean")[i] for i, name in enumerate(FEATURES)]
    terms = [off[i] * off[j] * F.col("inverse")[i * _P + j] * (1 if i == j else 2)
             for i, j in _PAIRS]
    return sum(terms[1:], terms[0])


def _with_features(stats: DataFrame, kinds: DataFrame) -> DataFrame:
    """Transformed statistics whose spread is alike for short and long texts."""
    words = F.greatest("n_words", F.lit(1))
    length = F.col("word_chars") / words - F.col("usual_length")

    def share(part: str, whole: str, prior: int) -> Column:
        return F.sqrt(F.col(part) / (F.col(whole) + prior))

    keyed = stats.withColumn("_source", _source_key()).withColumn("_lang", _lang_key())
    return (keyed.join(kinds, ["_source", "_lang"], "left")
            .withColumn("f_length", F.coalesce(
                length / F.sqrt(1 / words + F.lit(0.01)), F.lit(0.0)))
            .withColumn("f_symbols", share("n_symbols", "word_chars", 100))
            .withColumn("f_lines", share("n_dup_lines", "n_lines", 5))
            .withColumn("f_repeats", share("n_repeat_words", "n_words", 50))
            .drop("_source", "_lang", "usual_length"))


def _lang_key() -> Column:
    return F.coalesce(F.col("lang"), F.lit(""))


def _source_key() -> Column:
    return F.coalesce(F.col("source"), F.lit(""))


class Quality:
    """Estimates per kind of document, fitted on ``stats``, that judge any documents."""

    def __init__(self, stats: DataFrame):
        usable = (stats.filter(~base_failed())
                  .select("*", _source_key().alias("_source"), _lang_key().alias("_lang")))
        # Tables of one row per group are stored before a join: Spark then knows that they are
        # small, and does not gather the rows of a large group in one task.
        groups = stored(usable.groupBy("_source", "_lang").count(), "groups")
        # Small groups of a language are estimated together.
        kinds = groups.select(
            "_source", "_lang", F.concat_ws("\t", "_lang", F.when(
                F.col("count") >= MIN_GROUP_ROWS, F.col("_source"))).alias("kind"))
        per_word = F.round(F.col("word_chars") / F.col("n_words"), 2)
        usual = (usable.join(kinds, ["_source", "_lang"]).groupBy("kind")
                 .agg(F.median(per_word).alias("usual_length"), F.count("*").alias("kind_rows")))
        self.kinds = stored(kinds.join(usual, "kind"), "document-kinds")
        rows = stored(_with_features(stats.filter(~base_failed()), self.kinds)
                      .select("doc_id", "kind", "kind_rows", *FEATURES), "features")
        chunk = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("kind_rows") / CHUNK_ROWS))
        fits = (rows.withColumn("chunk", chunk).groupBy("kind", "chunk")
                .applyInPandas(_fit_chunk, f"kind string, {_FIT}")
                .groupBy("kind").agg(F.min_by(F.struct("mean", "inverse", "log_det"),
                                              F.struct("log_det", "mean")).alias("fit"))
                .select("kind", "fit.*"))
        for _ in range(STEPS):
            fits = self._concentrated(rows, stored(fits, "estimates"))
        self.fits = stored(fits, "estimates")

    @staticmethod
    def _concentrated(rows: DataFrame, fits: DataFrame) -> DataFrame:
        """Estimates from the bulk of each group that is nearest to the present ones."""
        far = rows.join(fits, "kind").select("kind", *FEATURES, F.round(
            F.log(_distance() + 1e-6), 2).alias("far"))
        # Rounded distances have few different values, so an exact quantile stays small.
        bulk = stored(far.groupBy("kind").agg(F.percentile("far", F.lit(BULK)).alias("reach")), "bulk")
        sums = [F.sum(name).alias(f"s{i}") for i, name in enumerate(FEATURES)]
        products = [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"s{i}_{j}")
                    for i, j in _PAIRS]
        return (far.join(bulk, "kind").filter("far <= reach").groupBy("kind")
                .agg(F.count("*").alias("n"), *sums, *products)
                .mapInPandas(_from_moments, f"kind string, {_FIT}"))

    def judged(self, stats: DataFrame) -> DataFrame:
        """``stats`` with ``base_failed``, ``distance`` and ``kept``."""
        return (_with_features(stats, self.kinds).join(self.fits, "kind", "left")
                .withColumn("base_failed", base_failed())
                .withColumn("distance", F.sqrt(_distance()))
                .withColumn("kept", ~F.col("base_failed")
                            & F.coalesce(F.col("distance") <= math.sqrt(LIMIT), F.lit(True)))
                .drop("kind", "kind_rows", "mean", "inverse", "log_det", *FEATURES))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document of ``docs`` (doc_id, text, lang, source).

    Documents failing the base rules (under 20 words, or over 30 % of the words in
    repeated passages) are rejected first and take no part in the estimates. NULL
    texts have no words and fail. NULL languages and sources count as empty ones.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    stats = stored(with_text_statistics(docs.select("doc_id", "lang", "source", "text"),
                                        keep_text=False), "text-statistics")
    return Quality(stats).judged(stats)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of the quality rules on every document."""
    judged = judge_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "distance")
