"""Grade texts with an ordinal cumulative-link regression on rated documents.

One vector of hashed-text weights gives each text a score, and ordered thresholds between the grades
turn it into probabilities: P(grade <= k) = sigmoid(threshold_k - score). The expected grade ranks
documents, and the probability of the upper grades selects them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import written

BUCKETS = 1 << 17
TOKEN = re.compile(r"[^\W_]+|[^\w\s]+")
# A bucket takes part when this many rated texts hold it.
LEAST_TEXTS = 5


def features(text: str) -> np.ndarray:
    """Distinct hash buckets of a text's words, runs of symbols, and signs of shouting or repetition."""
    tokens = TOKEN.findall(text)
    found = {crc32(token.lower().encode()) % BUCKETS for token in set(tokens)}
    repeats = sum(a == b for a, b in zip(tokens, tokens[1:], strict=False))
    capitals = sum(map(str.isupper, tokens))
    for name, count in (("repeats", repeats), ("capitals", capitals), ("few words", 10 if len(tokens) < 10 else 0)):
        if 5 * count > len(tokens):
            found.add(crc32(f"<{name}>".encode()) % BUCKETS)
    return np.fromiter(found, np.int32, len(found))


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, buckets: np.ndarray) -> float:
        return float(self.weights[buckets].sum())

    def at_most(self, score: np.ndarray) -> np.ndarray:
        """P(grade <= k) for every threshold k."""
        return _sigmoid(self.thresholds - np.asarray(score)[..., None])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(docs: DataFrame, ratings: DataFrame, n_grades: int, sample: int = 8000, steps: int = 300, l2: float = 1e-3) -> GradeModel:
    """Fit on at most ``sample`` rated texts, chosen by a hash of ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``, ``ratings`` has ``doc_id`` and ``grade`` (0 to ``n_grades`` -
    1). Nulls in text or grade do not count, nor do repeats of a text with its id. The sample is drawn
    from ids alone; then only its texts are fetched, and their hashed features come to Spark's driver.
    Without any rated text the model gives all grades the same probability.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("_mark")).filter("text IS NOT NULL")
    rated = docs.select("doc_id", "_mark").join(ratings.filter("grade IS NOT NULL").select("doc_id", "grade"), "doc_id").distinct()
    drawn = written(rated.orderBy(F.xxhash64("doc_id"), "doc_id", "_mark", "grade").limit(sample), "rated-sample")
    # The limit bounds what is broadcast.
    chosen = docs.join(F.broadcast(drawn), ["doc_id", "_mark"]).dropDuplicates(["doc_id", "_mark", "grade"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py()).tobytes() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["found", "grade"])

    rows = chosen.select("text", F.col("grade").cast("int")).mapInArrow(hashed, "found binary, grade int").collect()
    even = np.arange(1, n_grades) / n_grades
    thresholds = np.log(even / (1 - even))
    weights = np.zeros(BUCKETS)
    if not rows:
        return GradeModel(weights, thresholds)
    texts = [np.frombuffer(row.found, np.int32) for row in rows]
    grade = np.array([row.grade for row in rows])
    bucket = np.concatenate(texts)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    common = np.bincount(bucket, minlength=BUCKETS)[bucket] >= LEAST_TEXTS
    bucket, text = bucket[common], text[common]

    squares, squares_t = np.full(BUCKETS, 1e-8), np.full(n_grades - 1, 1e-8)
    upper_k, lower_k = np.minimum(grade, n_grades - 2), np.maximum(grade - 1, 0)
    for _ in range(steps):
        score = np.bincount(text, weights[bucket], minlength=len(texts))
        # P(grade) is the difference of two cumulative probabilities, 0 and 1 at the ends.
        upper = np.where(grade < n_grades - 1, _sigmoid(thresholds[upper_k] - score), 1.0)
        lower = np.where(grade > 0, _sigmoid(thresholds[lower_k] - score), 0.0)
        chance = np.maximum(upper - lower, 1e-9)
        up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = np.bincount(bucket, (up - down)[text], minlength=BUCKETS) / len(texts) + l2 * weights
        slope_t = np.bincount(lower_k, down * (grade > 0), minlength=n_grades - 1) - np.bincount(upper_k, up * (grade < n_grades - 1), minlength=n_grades - 1)
        slope_t /= len(texts)
        squares += slope**2
        squares_t += slope_t**2
        weights -= 0.1 * slope / np.sqrt(squares)
        thresholds = np.sort(thresholds - 0.1 * slope_t / np.sqrt(squares_t))
    return GradeModel(weights, thresholds)


def grade(docs: DataFrame, model: GradeModel, least: int, chance: float = 0.5) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``tail_probability`` of grade ``least`` or more, and ``kept``.

    ``kept`` is true where that probability is at least ``chance``. Every whole text is scored, a null
    as an empty one; repeated rows are scored each on their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here = GradeModel(*shared.value)
        for batch in batches:
            scores = np.array([here.score(features(text.as_py() or "")) for text in batch.column(1)])
            above = 1 - here.at_most(scores)
            tail = above[:, least - 1]
            columns = [batch.column(0), pa.array(above.sum(axis=1)), pa.array(tail), pa.array(tail >= chance)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "expected_grade", "tail_probability", "kept"])

    schema = "doc_id long, expected_grade double, tail_probability double, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(graded, schema)
