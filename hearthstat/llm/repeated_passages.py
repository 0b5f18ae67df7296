"""Removal of passages that already stand elsewhere in the corpus.

A window is ``size`` consecutive words. Every word covered by a window whose
words also start earlier in the corpus is removed; the first occurrence stays.

1. *Sketch.* Each window is represented by its smallest shingle hash, so two
   equal windows share it. Tasks count the places of these shingles in
   count-min sketches, which are merged. Counts can only be too high.
2. *Group.* A second pass sends on only windows whose shingle was counted at
   least twice. Equal windows within a task's chunk are settled there, so
   a passage found in a third of all documents reaches the shuffle once per
   chunk. The rest are grouped by two hashes of all their words, 96 bits
   together, so that different windows are not taken for equal.
3. *Cut.* The places to remove return to their documents.

At a corpus far beyond the sketch's width more windows pass to step 2; the
result is the same and the shuffle grows, up to one row per window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthstat.llm import arrays, documents, sketch
from hearthstat.session import ship_package

SHINGLE = 5
CHUNK = 1 << 20  # windows settled together by a task before they are sent on
_OTHER = np.uint64(0x5851F42D4C957F2D)
_PLACE = 40  # a place is (number of the document in its chunk << 40 | first word), so one long orders a chunk's windows

CODES = arrays.byte_codes(~arrays.WHITE)


def _smallest(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest shingle hash of every window, and the shingle hashes themselves."""
    shingles = arrays.shingle_hashes(words, min(SHINGLE, size))
    return arrays.sliding(shingles, size - min(SHINGLE, size) + 1), shingles


def _chosen(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all shingle places that are the smallest of some window holding them."""
    low, shingles = _smallest(words, size)
    if not len(low):
        return shingles[:0]
    span = len(shingles) - len(low)
    edge = np.zeros(span, np.uint64)
    over = arrays.sliding(np.concatenate([edge, low, edge]), span + 1, np.maximum)
    return shingles[shingles == over]


def _second_hash(words: np.ndarray, size: int) -> np.ndarray:
    """A 32-bit hash of every window, from other hashes of its words than the first one's."""
    return (arrays.shingle_hashes(arrays.mix(words ^ _OTHER), size) >> np.uint64(32)).astype(np.uint32)


def _settle(ids: tuple, copies: tuple, starts: tuple[np.ndarray, ...], keys: tuple[np.ndarray, ...],
            checks: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    """First occurrences of a chunk's windows, to be grouped, and its later ones as settled runs of starts."""
    doc, copy = np.array(ids, np.int64), np.array(copies, np.int64)
    order = np.lexsort((copy, doc))
    doc, copy = doc[order], copy[order]
    new = np.ones(len(doc), bool)  # a row repeated whole is the same document
    new[1:] = (doc[1:] != doc[:-1]) | (copy[1:] != copy[:-1])
    number = np.empty(len(doc), np.int64)
    number[order] = np.cumsum(new) - 1
    doc, copy = doc[new], copy[new]

    key, check = np.concatenate(keys), np.concatenate(checks)
    place = np.concatenate([s + (n << _PLACE) for s, n in zip(starts, number.tolist())])
    order = np.lexsort((place, check, key))
    key, check, place = key[order], check[order], place[order]
    same = (key[1:] == key[:-1]) & (check[1:] == check[:-1])
    new = np.ones(len(key), bool)  # a row repeated whole holds the same places again
    new[1:] = ~same | (place[1:] != place[:-1])
    first = np.ones(len(key), bool)
    first[1:] = ~same
    again = np.sort(place[new & ~first])
    begins = np.ones(len(again), bool)
    begins[1:] = again[1:] != again[:-1] + 1
    starts = np.flatnonzero(begins)
    runs = np.diff(np.append(starts, len(again)))
    key, check, place = key[first], check[first], place[first]
    order = np.argsort(place)  # rows of one document side by side compress well in the shuffle
    place = np.concatenate([place[order], again[starts]])
    at, start = place >> _PLACE, place & ((1 << _PLACE) - 1)
    spread = arrays.mix((start ^ doc[at] ^ copy[at])[len(order):].view(np.uint64))
    return pa.record_batch([
        np.concatenate([np.zeros(len(order), np.int32), runs.astype(np.int32)]),
        np.concatenate([key[order], spread]).view(np.int64),
        np.concatenate([check[order], np.zeros(len(runs), np.uint32)]).view(np.int32), doc[at], copy[at], start.astype(np.int32),
    ], ["settled", "key", "check", "_id", "_copy", "first"])


def repeated_runs(docs: DataFrame, size: int = 20, bits: int = 27) -> DataFrame:
    """Runs of window starts to remove: (_id, _copy, first, count), for documents keyed by ``documents.keyed``."""
    spark = docs.sparkSession
    ship_package(spark)

    def chosen(batch):
        data, at = arrays.texts(batch["text"])
        for i in range(len(at) - 1):
            yield _chosen(arrays.word_hashes(data[at[i]:at[i + 1]], CODES), size)

    repeated = spark.sparkContext.broadcast(sketch.merged_bits(docs.select("text"), chosen, bits=bits))

    def windows(batches):
        held, count = [], 0
        for batch in batches:
            data, at = arrays.texts(batch["text"])
            ids, copies = batch["_id"].to_numpy(), batch["_copy"].to_numpy()
            for i in range(len(at) - 1):
                words = arrays.word_hashes(data[at[i]:at[i + 1]], CODES)
                starts = np.flatnonzero(sketch.passing(_smallest(words, size)[0], repeated.value))
                if len(starts):
                    held.append((ids[i], copies[i], starts, arrays.shingle_hashes(words, size)[starts],
                                 _second_hash(words, size)[starts]))
                    count += len(starts)
                if count >= CHUNK:
                    yield _settle(*zip(*held))
                    held, count = [], 0
        if held:
            yield _settle(*zip(*held))

    found = docs.select("_id", "_copy", "text").mapInArrow(
        windows, "settled int, key long, check int, _id long, _copy long, first int")
    earlier_first = Window.partitionBy("key", "check", "settled").orderBy("_id", "_copy", "first")
    later = found.withColumn("nth", F.rank().over(earlier_first)).where("settled > 0 or nth > 1")
    return later.select("_id", "_copy", "first", F.greatest("settled", F.lit(1)).alias("count"))


def remove_repeated_passages(docs: DataFrame, size: int = 20, bits: int = 27) -> DataFrame:
    """Documents without the passages that start earlier in the corpus.

    Earlier means a smaller doc_id, or an earlier start in the same document.
    Returns one row per input row: doc_id, n_words, n_removed and ``kept_text``
    (kept words joined by single spaces). Null and empty texts have no words.
    Rows repeated whole count as one document and get the same result; a null
    doc_id comes after all others.
    """
    ship_package(docs.sparkSession)
    docs = documents.keyed(docs)
    runs = (repeated_runs(docs, size, bits).groupBy("_id", "_copy")
            .agg(F.collect_list("first").alias("first"), F.collect_list("count").alias("count")))

    def cut(batches):
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, first, count in zip(batch["text"], batch["first"], batch["count"]):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                n_words.append(len(words))
                if first.is_valid:
                    first, count = first.values.to_numpy(), count.values.to_numpy()
                    n = len(words) + 1
                    change = np.bincount(first, minlength=n) - np.bincount(first + count + size - 1, minlength=n)
                    stays = np.cumsum(change)[:-1] == 0
                    words = [w for w, stay in zip(words, stays.tolist()) if stay]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch([batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                   pa.array(kept, pa.binary()).cast(pa.string())],
                                  ["doc_id", "n_words", "n_removed", "kept_text"])

    joined = docs.join(runs, ["_id", "_copy"], "left").select("doc_id", "text", "first", "count")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept_text string")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of the kept text of every document once repeated passages are gone."""
    cut = remove_repeated_passages(documents.read(spark, data_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256)
                      .alias("kept_sha256"))
