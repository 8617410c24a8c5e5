"""Toxicity scores of documents, robust against disguised words.

Words are restored first (see ``deobfuscation``). A logistic model then scores the distinct words
of the whole text by themselves and by their first letters, which catches inflected forms.
"""

from __future__ import annotations

import functools
import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.llm.deobfuscation import KEPT_WORDS, Restorer, trigram_costs, trigram_counts
from epiflow.llm.storage import text_or_empty

THRESHOLD = 0.7
#: Labelled rows that the model is fitted on, at most, and features among which it chooses.
MAX_EXAMPLES, MAX_FEATURES = 20_000, 3_000
PREFIXES = (4, 5, 6)


@dataclass
class ToxicityModel:
    costs: np.ndarray
    weights: dict[str, float]
    bias: float


def features(word: str) -> list[str]:
    """A word and its beginnings; a beginning ends in an asterisk."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


class _Scorer(dict):
    """The summed weights of each word's features, kept per worker process."""

    def __init__(self, model: ToxicityModel) -> None:
        self.restorer, self.weights, self.bias = Restorer(model.costs), model.weights, model.bias

    def __missing__(self, word: str) -> float:
        if len(self) > KEPT_WORDS:
            self.clear()
        self[word] = weight = sum(self.weights.get(f, 0.0) for f in features(word))
        return weight

    def score(self, text: str) -> float:
        total = self.bias + sum(map(self.__getitem__, self.restorer.words(text)))
        return 1 / (1 + np.exp(-min(max(total, -50.0), 50.0)))


@functools.lru_cache(maxsize=1)
def _scorer(model: bytes) -> _Scorer:
    return _Scorer(pickle.loads(model))


def is_held_out(doc_id: Column) -> Column:
    """Rows kept out of all learning from labels: a third, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Learn from the labelled rows that are not held out.

    ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1; other values and null ids don't count).
    The letter model counts all documents. Features and weights come from at most ``max_examples``
    labelled rows, taken by a hash of the id, so that they can be sent to wherever the texts are.
    Without labels of both kinds, every score is the share of toxic labels.
    """
    spark = docs.sparkSession
    costs = trigram_costs(trigram_counts(docs))
    shared = spark.sparkContext.broadcast(costs)
    marked = labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    marked = marked.where(F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    marked = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    rows = rows.join(F.broadcast(marked), "doc_id").select("doc_id", "text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, seen = Restorer(shared.value), (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(1), batch.column(2).to_pylist()):
                found = {f for word in restorer.words(text.as_py()) for f in features(word)}
                seen[toxic].update(found | {""})
        names = list(seen[0] | seen[1])
        columns = [pa.array(names), pa.array([seen[1][f] for f in names], pa.int64()), pa.array([seen[0][f] for f in names], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["feature", "toxic", "clean"])

    totals = rows.select("toxic").groupBy("toxic").count().collect()
    n = {r["toxic"]: r["count"] for r in totals}
    if len(n) < 2:
        share = sum(k * v for k, v in n.items()) / max(1, sum(n.values()))
        return ToxicityModel(costs, {}, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    counted = rows.mapInArrow(count, "feature string, toxic long, clean long")
    counted = counted.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) + F.lit(float(np.log(n[0] / n[1])))
    telling = counted.where("toxic >= 2 and feature <> ''").select("feature", (odds * F.sqrt("toxic")).alias("gain"))
    telling = telling.where("gain > 2").orderBy(F.desc("gain"), "feature").limit(MAX_FEATURES)
    names = [r["feature"] for r in telling.collect()]
    place = {f: i for i, f in enumerate(names)}

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(shared.value)
        for batch in batches:
            found = [
                sorted({place[f] for word in restorer.words(t.as_py()) for f in features(word) if f in place})
                for t in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(found, pa.list_(pa.int32()))], ["toxic", "found"])

    examples = rows.mapInArrow(present, "toxic int, found array<int>").collect()
    weights, bias = _fit([r["found"] for r in examples], np.array([r["toxic"] for r in examples], float), len(names))
    return ToxicityModel(costs, {f: float(w) for f, w in zip(names, weights) if abs(w) > 1e-3}, bias)


def _fit(found: list[list[int]], toxic: np.ndarray, n_features: int, penalty: float = 0.02) -> tuple[np.ndarray, float]:
    """Logistic regression with few non-zero weights, by accelerated proximal gradient steps."""
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    column = np.array([c for f in found for c in f], int)
    balance = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum()))
    weights, ahead, bias, momentum = np.zeros(n_features), np.zeros(n_features), 0.0, 1.0
    most = np.bincount(row, minlength=len(found)).max(initial=0) + 1
    step = 4 / min(most, 50)
    for _ in range(400):
        z = bias + np.bincount(row, ahead[column], len(found))
        error = balance * (1 / (1 + np.exp(-np.clip(z, -50, 50))) - toxic)
        moved = ahead - step * np.bincount(column, error[row], n_features)
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty * 0.01, 0)
        bias -= step * error.sum()
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / following * (new - weights)
        weights, momentum = new, following
    return weights, float(bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher means toxic) and ``predicted`` (0 or 1) of every row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts get
    the score of a text without telling words.
    """
    packed = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(packed.value)
        for batch in batches:
            scores = np.array([scorer.score(t.as_py()) for t in batch.column(1)], float)
            columns = [batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Keep the documents that score below ``threshold``, with all their columns."""
    packed = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    @F.pandas_udf("boolean")
    def clean(texts):
        scorer = _scorer(packed.value)
        return texts.map(lambda t: scorer.score(t) < threshold)

    return docs.where(clean(text_or_empty()))
