"""Severity of toxic text by cumulative-link ordinal regression.

A text's score is a weighted sum of the words it contains; ordered thresholds on
that one score separate the grades, so all grades share the weights.  The model
gives the probability of each grade and the expected severity.

A null or empty text has no words and gets the severity of a text without any sign.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.common import drawn

#: Most labelled documents of each grade that the model learns from.
TRAINING_ROWS = 3000
FEATURES = 1 << 18
#: Standard deviations by which a word's share of graded documents must differ from chance for it to get a
#: weight; other words would be learned by heart.
SIGNIFICANCE = 2.0
BEGINNINGS = (4, 5, 6)
_WORD = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> np.ndarray:
    """Hashed distinct words of a whole text, and their beginnings, which inflected words share."""
    import xxhash

    words = set(_WORD.findall((text or "").lower()))
    parts = words | {w[:n] + "-" for w in words for n in BEGINNINGS if len(w) > n}
    return np.unique(np.array([xxhash.xxh32_intdigest(w) % FEATURES for w in parts], np.int32))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """Probability that the grade is above each threshold, one row per score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))

    def score(self, words: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[w].sum() for w in words])


def fit(words: list[np.ndarray], grades: np.ndarray, rounds: int = 400, rate: float = 1.0, decay: float = 1e-5) -> OrdinalModel:
    """Maximum likelihood by adaptive gradient steps over all rows at once."""
    levels = int(grades.max(initial=1))
    owner, flat = np.repeat(np.arange(len(words)), list(map(len, words))), np.concatenate([*words, np.zeros(0, np.int32)])
    share = (grades > 0).mean() if len(grades) else 0.0
    n = np.bincount(flat, minlength=FEATURES)
    graded = np.bincount(flat[grades[owner] > 0], minlength=FEATURES)
    telling = (np.abs(graded - n * share) >= SIGNIFICANCE * np.sqrt(n * share * (1 - share) + 0.5))[flat]
    owner, flat = owner[telling], flat[telling]
    used, place = np.unique(flat, return_inverse=True)
    w, cuts = np.zeros(len(used)), np.linspace(0.5, 1.5, levels)
    seen_w, seen_cuts = np.full(len(used), 1e-8), np.full(levels, 1e-8)
    target = np.arange(levels)[None, :]
    for _ in range(rounds if words else 0):
        score = np.bincount(owner, w[place], len(words))
        cdf = 1 / (1 + np.exp(-np.clip(cuts[None, :] - score[:, None], -30, 30)))  # grade at or below each threshold
        full = np.concatenate([np.zeros((len(words), 1)), cdf, np.ones((len(words), 1))], axis=1)
        rows = np.arange(len(words))
        p = np.maximum(full[rows, grades + 1] - full[rows, grades], 1e-9)
        slope = full * (1 - full)
        by_score = (slope[rows, grades + 1] - slope[rows, grades]) / p / len(words)
        by_cut = ((target == grades[:, None]) * slope[:, 1:-1] - (target == grades[:, None] - 1) * slope[:, 1:-1]) / p[:, None]
        grad_w = np.bincount(place, by_score[owner], len(used)) + decay * w
        grad_cuts = -by_cut.mean(axis=0)
        seen_w += grad_w**2
        seen_cuts += grad_cuts**2
        w -= rate * grad_w / np.sqrt(seen_w)
        cuts = np.sort(cuts - rate * grad_cuts / np.sqrt(seen_cuts))
    weights = np.zeros(FEATURES)
    weights[used] = w
    return OrdinalModel(weights, cuts)


def train(graded: DataFrame, rows: int = TRAINING_ROWS) -> OrdinalModel:
    """Fit on up to ``rows`` documents of each ``grade`` (0, 1, 2, ...), drawn by a hash of their text."""
    sizes = {r["grade"]: r["count"] for r in graded.where("grade is not null").groupBy("grade").count().collect()}
    chosen = F.lit(False)
    for grade, n in sizes.items():
        chosen = chosen | ((F.col("grade") == grade) & drawn(rows / n, "text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [features(t.as_py()) for t in batch.column("text")]
            yield pa.record_batch([pa.array(words, pa.list_(pa.int32())), batch.column("grade")], ["words", "grade"])

    sample = (graded.where(chosen).select("text", F.col("grade").cast("int").alias("grade"))
              .mapInArrow(read, "words array<int>, grade int").toArrow())
    return fit([np.array(w, np.int32) for w in sample["words"].to_pylist()], sample["grade"].to_numpy().astype(np.int64))


def severity(docs: DataFrame, model: OrdinalModel, toxic_from: float = 0.3) -> DataFrame:
    """Per row: ``doc_id``, expected ``severity``, most likely ``grade`` and whether it is ``toxic``.

    A text is toxic if its probability of a grade above 0 is at least ``toxic_from``.
    """
    rows = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([rows.schema["doc_id"], T.StructField("severity", T.DoubleType()),
                           T.StructField("grade", T.IntegerType()), T.StructField("toxic", T.BooleanType())])

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            above = model.above(model.score([features(t.as_py()) for t in batch.column("text")]))
            full = np.concatenate([np.ones((len(batch), 1)), above, np.zeros((len(batch), 1))], axis=1)
            yield pa.record_batch([batch.column("doc_id"), pa.array(above.sum(axis=1)),
                                   pa.array((full[:, :-1] - full[:, 1:]).argmax(axis=1).astype(np.int32)),
                                   pa.array(above[:, 0] >= toxic_from)], schema.names)

    return rows.mapInArrow(grade, schema)
