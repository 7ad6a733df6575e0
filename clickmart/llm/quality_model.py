"""A quality classifier: logistic regression on hashed word n-grams.

Texts become sparse vectors of hashed words and word pairs.  Weights are
learned with follow-the-regularised-leader updates, which keep rare and
uninformative features at exactly zero.  Training rows are dealt to a shards
of bounded size that learn in parallel; their weights are averaged.
"""

from __future__ import annotations

import math
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.texts import keep_where, text_fields

# Runs of word characters and runs of punctuation are tokens of their own.
TOKEN = re.compile(r"\w+|[^\w\s]+")
SAME_WORD = 0x5BD1E995
# Puts typical shares of an n-gram near the constant feature's 1.
SCALE = 20.0
MEMO_WORDS = 300_000


@dataclass(frozen=True)
class Training:
    """``max_rows`` bounds the labelled rows used, picked by a hash of the id."""

    max_rows: int = 16_000
    shard_rows: int = 4_000
    buckets: int = 1 << 18
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.001
    seed: int = 7


class _Hashes(dict):
    def __missing__(self, token: str) -> int:
        value = self[token] = zlib.crc32(token.encode("utf-8", "surrogatepass"))
        return value


def ngrams(text: str, buckets: int, known: _Hashes) -> np.ndarray:
    """Bucket number of every word and word pair of the text, repeats included.

    A word repeated at once counts as one common pair whatever the word."""
    if len(known) > MEMO_WORDS:
        known.clear()
    words = np.array([known[t] for t in TOKEN.findall(text)], np.int64)
    pairs = (words[:-1] * 0x01000193 ^ words[1:]) * 0x85EBCA6B >> 13
    pairs[words[:-1] == words[1:]] = SAME_WORD
    return np.concatenate((words, pairs)) % buckets


def features(text: str, buckets: int, known: _Hashes) -> tuple[np.ndarray, np.ndarray]:
    """The sparse vector of a text: each bucket's share of its n-grams."""
    index, count = np.unique(ngrams(text, buckets, known), return_counts=True)
    return index, SCALE * count / max(1, count.sum())


def learn(texts: list[str], labels: list[int], how: Training) -> tuple[np.ndarray, float]:
    """Weights and bias after ``epochs`` passes of follow-the-regularised-leader."""
    z, n = np.zeros(how.buckets + 1), np.zeros(how.buckets + 1)

    def weights(at):
        big = np.abs(z[at]) > how.l1
        return np.where(big, (np.sign(z[at]) * how.l1 - z[at]) / ((how.beta + np.sqrt(n[at])) / how.alpha + how.l2), 0.0)

    known = _Hashes()
    rows = []
    for text in texts:
        index, value = features(text, how.buckets, known)
        rows.append((np.append(index, how.buckets), np.append(value, 1.0).astype(np.float32)))
    for _ in range(how.epochs):
        for (index, value), label in zip(rows, labels):
            w = weights(index)
            p = 1 / (1 + math.exp(-max(-35.0, min(35.0, float(w @ value)))))
            gradient = (p - label) * value
            square = n[index] + gradient * gradient
            z[index] += gradient - (np.sqrt(square) - np.sqrt(n[index])) / how.alpha * w
            n[index] = square
    w = weights(slice(None))
    return w[:-1], float(w[-1])


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: str, known: _Hashes) -> float:
        found = self.weights[ngrams(text, len(self.weights), known)]
        total = self.bias + SCALE * float(found.sum(dtype=np.float64)) / max(1, len(found))
        return 1 / (1 + math.exp(-max(-35.0, min(35.0, total))))


def train(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts of
    ``docs``.  Rows without id or label are left out; without any labelled row
    the model scores everything 0.5."""
    chosen = (
        labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
        .filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .dropDuplicates(["doc_id"])
        .withColumn("place", F.xxhash64("doc_id", F.lit(how.seed)))
        .orderBy("place")
        .limit(how.max_rows)
    )
    shards = max(1, -(-chosen.count() // how.shard_rows))
    # At most max_rows narrow rows, so they can go to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def fit(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.assign(text=shard["text"].fillna("")).sort_values(["place", "text"])
        w, bias = learn(shard["text"].tolist(), shard["quality"].tolist(), how)
        return pd.DataFrame({"bias": [bias], "weights": [w.astype("<f4").tobytes()]})

    shard = F.pmod(F.col("place"), F.lit(shards))
    parts = rows.groupBy(shard.alias("shard")).applyInPandas(fit, "bias DOUBLE, weights BINARY").collect()
    if not parts:
        return QualityModel(np.zeros(how.buckets, np.float32), 0.0)
    weights = np.mean([np.frombuffer(p["weights"], "<f4") for p in parts], axis=0)
    return QualityModel(weights.astype(np.float32), float(np.mean([p["bias"] for p in parts])))


def quality_scores(docs: DataFrame, model: QualityModel, text: str = "text", keep: tuple = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ``score`` (0 to 1, higher is better) and
    ``predicted`` (1 from 0.5).  A text without words gets the bias's score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute():
        known = _Hashes()

        def work(texts):
            scores = [shared.value.score(t, known) for t in texts]
            return [scores, [int(s >= 0.5) for s in scores]]

        return work

    return text_fields(docs, text, list(keep), "score DOUBLE, predicted INT", compute)


def good_documents(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the model predicts to be good, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def decide():
        known = _Hashes()
        return lambda texts: [shared.value.score(t, known) >= 0.5 for t in texts]

    return keep_where(docs, text, decide)
