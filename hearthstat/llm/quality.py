"""Text quality by logistic regression over hashed word n-grams.

Features are the words and word pairs of a text, and runs of one to three word
shapes: case, kind of first and last character, length, and whether the word
repeats the one before. Each n-gram is hashed to a weight; the score is the
logistic function of the weights' average. Weights are learned by
follow-the-regularised-leader updates, one document at a time, on a bounded
sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.llm import arrays, documents
from hearthstat.session import ship_package

WEIGHT_BITS = 18
_CODES = arrays.byte_codes(~arrays.WHITE)
# Kinds of bytes: lower case, upper case, digit, beyond ASCII, end of sentence, other signs.
_KIND = np.array([0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b >= 128
                  else 4 if b in b".,;:?" else 5 for b in range(256)], np.uint64)


def features(text: np.ndarray) -> np.ndarray:
    """Weight positions of all word and shape n-grams of UTF-8 bytes."""
    words, shapes = [], []
    for block in arrays.blocks(text, _CODES):
        start, end, coded = arrays.word_spans(block, _CODES)
        if len(start):
            kind = _KIND[block]
            words.append(arrays.span_hashes(start, end, coded))
            shapes.append(kind[start] + np.uint64(6) * kind[np.minimum(start + 1, end - 1)]
                          + np.uint64(36) * kind[end - 1] + np.uint64(216) * np.minimum(end - start, 15).astype(np.uint64))
    if not words:
        return np.empty(0, np.int64)
    word, shape = np.concatenate(words), np.concatenate(shapes)
    shape[1:] += np.uint64(1 << 12) * (word[1:] == word[:-1])
    shape = arrays.mix(shape + np.uint64(1))
    grams = [word, arrays.shingle_hashes(word, 2), *(arrays.shingle_hashes(shape, n) for n in (1, 2, 3))]
    return (np.concatenate(grams) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: np.ndarray) -> float:
        """Probability that the text is good; a text without words has only the bias, taken as no evidence for it."""
        found = features(text)
        if not len(found):
            return 0.0
        return float(1 / (1 + np.exp(-(self.weights[found].sum(dtype=np.float64) / len(found) + self.bias))))


def train(texts: list[bytes], labels: list[int], epochs: int = 4, alpha: float = 6.0, beta: float = 0.02,
          l1: float = 1e-5, l2: float = 1e-4, seed: int = 5) -> QualityModel:
    """FTRL-proximal updates over the texts in random order, ``epochs`` times."""
    size = 1 << WEIGHT_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last place is the bias
    rows = []
    for text in texts:
        found, times = np.unique(features(np.frombuffer(text, np.uint8)), return_counts=True)
        rows.append((np.append(found, size), np.append(times / max(times.sum(), 1), 0.05)))

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)).tolist():
            at, x = rows[i]
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - labels[i]) * x
            z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient ** 2
    final = weights(np.arange(size + 1))
    return QualityModel(final[:-1].astype(np.float32), float(final[-1]) * 0.05)


def fit(docs: DataFrame, labels: DataFrame, sample: int = 6000, longest: int = 1 << 15) -> QualityModel:
    """Train on at most ``sample`` documents that ``labels`` (doc_id, quality) marks 0 or 1, smallest id hashes first.

    Only texts of up to ``longest`` bytes are learned from, which bounds what the
    driver receives.
    """
    marked = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    ids = documents.bounded_sample(marked.select("doc_id"), sample)
    marked = ids.join(marked, "doc_id")
    rows = (docs.select("doc_id", "text").where(F.octet_length("text") <= longest).join(F.broadcast(marked), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "text").limit(sample).collect())
    return train([r.text.encode() for r in rows], [r.quality for r in rows])


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Quality of every document: (doc_id, score from 0 to 1). Null texts and texts without words score 0."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def apply(batches):
        for batch in batches:
            data, at = arrays.texts(batch["text"])
            scores = [shared.value.score(data[at[i]:at[i + 1]]) for i in range(len(at) - 1)]
            yield pa.record_batch([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {kind}, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, by a model that has seen labels of four fifths of them."""
    docs, labels = documents.read(spark, data_dir), documents.read(spark, data_dir, "labels")
    held_out = documents.remainder(F.col("doc_id"), 5) == 0
    found = scored(docs, fit(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
