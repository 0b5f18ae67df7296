"""Language identification from hashed subwords.

A text is the average of the embeddings of its 2- to 4-byte subwords; a linear
softmax over that average gives the languages. Embeddings and softmax are
trained together by stochastic gradient descent in numpy on a bounded sample of
labelled documents. A part of the sample is set aside to calibrate the model: a
temperature makes its probabilities honest, and the rejection threshold is the
confidence that all but ``reject`` of correctly labelled texts reach. A model of
a single language gives it to every text with a letter.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.llm import arrays, documents
from hearthstat.session import ship_package

UNKNOWN = "und"
SUBWORDS = (2, 3, 4)
BUCKET_BITS = 16
DIMENSIONS = 16

# Letters keep their own code (A-Z that of a-z); every other ASCII byte counts as a gap between words.
_LETTER = np.array([97 <= b <= 122 or 65 <= b <= 90 or b >= 128 for b in range(256)])
_CODES = (arrays.byte_codes(_LETTER, lower=True) >> np.uint64(32)).astype(np.uint32)


def buckets(text: np.ndarray) -> np.ndarray:
    """Hash buckets of all subwords of UTF-8 bytes."""
    coded = _CODES[text]
    found, h = [], coded
    for size in range(2, max(SUBWORDS) + 1):
        h = h[:-1] * np.uint32(0x9E3779B1) + coded[size - 1:]
        if size in SUBWORDS:
            found.append((h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BUCKET_BITS))
        if len(h) < 2:
            break
    return np.concatenate(found) if found else np.empty(0, np.uint32)


@dataclass
class LanguageModel:
    """``table`` holds each subword's share in every language's score: its embedding times the softmax weights."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def scores(self, text: np.ndarray) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for at in range(0, len(text), arrays.BLOCK):
            found = buckets(text[at:at + arrays.BLOCK + max(SUBWORDS) - 1])
            total += self.table[found].sum(axis=0, dtype=np.float64)
            n += len(found)
        return total / max(n, 1) + self.bias

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        e = np.exp((scores - scores.max(axis=-1, keepdims=True)) / self.temperature)
        return e / e.sum(axis=-1, keepdims=True)


def _reached(sure: np.ndarray, reject: float) -> float:
    """The probability that all but ``reject`` of texts like these reach.

    A small sample doesn't show so rare a case, so the quantile of a normal
    distribution of the log-odds is taken where it is lower than the sample's own.
    """
    odds = np.log(sure) - np.log(np.maximum(1 - sure, 1e-15))
    low = min(float(np.quantile(odds, reject)), NormalDist(odds.mean(), odds.std() + 1e-9).inv_cdf(reject))
    return float(1 / (1 + np.exp(-low)))


def train(texts: list[bytes], labels: list[str], epochs: int = 10, rate: float = 5.0, reject: float = 0.001,
          seed: int = 11) -> LanguageModel:
    """Fit and calibrate a model on labelled UTF-8 texts; every fifth text is kept for calibration."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    embeddings = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    softmax, bias = np.zeros((DIMENSIONS, max(len(languages), 1)), np.float32), np.zeros(max(len(languages), 1), np.float32)
    rows = []
    for text, label in zip(texts, labels):
        found, times = np.unique(buckets(np.frombuffer(text, np.uint8)), return_counts=True)
        rows.append((found, (times / max(times.sum(), 1)).astype(np.float32), languages.index(label)))
    kept = [i for i in range(len(rows)) if i % 5]
    steps, step = max(epochs * len(kept), 1), 0
    for _ in range(epochs):
        for i in rng.permutation(kept).astype(int).tolist():
            found, share, label = rows[i]
            if not len(found):
                continue
            pace, step = rate * (1 - step / steps), step + 1
            own = embeddings[found]
            text = share @ own
            e = np.exp((z := text @ softmax + bias) - z.max())
            wrong = e / e.sum()
            wrong[label] -= 1
            embeddings[found] = own - pace * np.outer(share, softmax @ wrong)
            softmax -= 0.1 * pace * np.outer(text, wrong)
            bias -= 0.01 * pace * wrong
    table = embeddings @ softmax
    seen = np.zeros(len(table), bool)
    seen[np.concatenate([rows[i][0] for i in kept] or [np.empty(0, int)]).astype(int)] = True
    table[~seen] = 0  # a subword never trained on speaks for no language
    model = LanguageModel(languages or [UNKNOWN], table, bias.astype(np.float64))
    held = [i for i in range(0, len(rows), 5)]
    if held:
        scores = np.array([model.scores(np.frombuffer(texts[i], np.uint8)) for i in held])
        truth = np.array([rows[i][2] for i in held])

        doubt = 1 / (len(truth) + 2)  # so many texts, even if all are right, cannot show more certainty than this leaves

        def loss(temperature):
            model.temperature = temperature
            each = np.log(model.probabilities(scores) + 1e-12)
            own = each[np.arange(len(truth)), truth]
            others = (each.sum(axis=1) - own) / max(len(languages) - 1, 1)
            return -((1 - doubt) * own + doubt * others).mean()

        model.temperature = min(np.geomspace(0.05, 20, 60), key=loss)
        sure = model.probabilities(scores)
        right = sure.argmax(axis=1) == truth
        model.threshold = _reached(sure.max(axis=1)[right], reject) if right.any() else 0.5
    return model


def fit(docs: DataFrame, sample: int = 3000, longest: int = 1 << 15) -> LanguageModel:
    """Train on at most ``sample`` documents with a ``lang``, those whose ids hash smallest.

    Only texts of up to ``longest`` bytes are learned from, which bounds what the
    driver receives.
    """
    labelled = docs.where(F.col("lang").isNotNull() & (F.octet_length("text") <= longest))
    ids = documents.bounded_sample(labelled.select("doc_id"), sample)
    rows = (labelled.join(F.broadcast(ids), "doc_id").select("doc_id", "lang", "text")
            .orderBy(F.xxhash64("doc_id"), "lang", "text").limit(sample).collect())
    return train([r.text.encode() for r in rows], [r.lang for r in rows])


def language_of(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """A function from a text column to its language: a struct of lang_pred, score and accepted.

    ``score`` is the calibrated probability of the predicted language.
    ``accepted`` is false where it stays below the model's threshold. Null texts
    and texts without a letter are ``und`` with score 0 and not accepted.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double, accepted: boolean>")
    def apply(text: pa.Array, letters: pa.Array) -> pa.Array:
        model = shared.value
        data, at = arrays.texts(text)
        names, scores = [], []
        for i, has_letters in enumerate(letters.to_pylist()):
            p = model.probabilities(model.scores(data[at[i]:at[i + 1]])) if has_letters else np.zeros(1)
            names.append(model.languages[int(p.argmax())] if has_letters else UNKNOWN)
            scores.append(float(p.max()))
        accepted = [s >= model.threshold and s > 0 for s in scores]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                           pa.array(accepted, pa.bool_())], ["lang_pred", "score", "accepted"])

    return lambda text: apply(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every document: (doc_id, lang_pred, score, accepted)."""
    found = language_of(docs.sparkSession, model)(F.col("text"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that has seen two thirds of them."""
    docs = documents.read(spark, data_dir)
    held_out = documents.remainder(F.col("doc_id"), 3) == 1
    found = identify(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
