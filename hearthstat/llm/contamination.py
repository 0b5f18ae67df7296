"""Finding benchmark passages inside documents.

Each benchmark item is cut into windows of consecutive words (a short item is
one window). A document can hold a window only if it holds the window's rarest
shingle, so that one shingle is all that has to be joined:

1. Count the windows' shingles over all documents and keep, for each window,
   its rarest one as its prefix.
2. Scan the documents for prefix shingles. Each hit carries the few words
   around it.
3. Join hits to windows on the shingle, check that the window fits at that
   position within the document's length, and compare all words.

The scans test shingles against bits of a fixed size (``sketch``), whatever the
benchmark's size; what passes by chance fails the join. No side is broadcast by
this code.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthstat.llm import arrays, documents, sketch
from hearthstat.session import materialize, ship_package

SHINGLE = 5
HELD = 1 << 13  # windows or hits, each with its words, that a task holds before it sends them on
# Words are runs of ASCII letters, digits and all characters beyond ASCII.
WORD_BYTES = np.array([48 <= b <= 57 or 97 <= b <= 122 or 65 <= b <= 90 or b >= 128 for b in range(256)])
CODES = arrays.byte_codes(WORD_BYTES, lower=True)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def words_of(text: np.ndarray) -> list[str]:
    """Lower-cased (A-Z) words of UTF-8 bytes."""
    start, end, _ = arrays.word_spans(text, CODES)
    raw = _LOWER[text].tobytes()
    return [raw[a:b].decode("utf-8", "replace") for a, b in zip(start.tolist(), end.tolist())]


def _windows(items: DataFrame, size: int) -> DataFrame:
    """Windows of all items with their shingles: (item_id, words, shingles)."""
    def batch_of(rows):
        ids, words, hashes = zip(*rows)
        return pa.record_batch([pa.array(ids, pa.string()), pa.array(words, pa.list_(pa.string())),
                                pa.array(hashes, pa.list_(pa.int64()))], ["item_id", "words", "shingles"])

    def cut(batches):
        rows = []
        for batch in batches:
            data, at = arrays.texts(batch["text"])
            for i, item in enumerate(batch["item_id"].to_pylist()):
                text = data[at[i]:at[i + 1]]
                words, coded = words_of(text), arrays.word_hashes(text, CODES)
                for first in range(max(len(words) - size, 0) + 1 if words else 0):
                    part = coded[first:first + size]
                    rows.append((item, words[first:first + size],
                                 arrays.shingle_hashes(part, min(SHINGLE, len(part))).view(np.int64).tolist()))
                    if len(rows) == HELD:
                        yield batch_of(rows)
                        rows = []
        if rows:
            yield batch_of(rows)

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        cut, "item_id string, words array<string>, shingles array<long>")


def _hits(docs: DataFrame, bits, sizes: list[int], around: int) -> DataFrame:
    """Per document its word count and the places where a listed shingle may stand, with ``around`` words each side.

    A document with many such places takes several rows; ``opens`` marks its first.
    """
    def scan(batches):
        kind = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("lead", pa.int32()),
                                   ("near", pa.list_(pa.string()))]))

        def rows_of(batch, rows):
            row, opens, counts, hits = zip(*rows)
            keys = [batch[name].take(pa.array(row, pa.int32())) for name in ("doc_id", "_id", "_copy")]
            return pa.record_batch([*keys, pa.array(opens), pa.array(counts, pa.int64()), pa.array(hits, kind)],
                                   ["doc_id", "_id", "_copy", "opens", "n_words", "hits"])

        for batch in batches:
            data, at = arrays.texts(batch["text"])
            rows, held = [], 0
            for i in range(len(at) - 1):
                text = data[at[i]:at[i + 1]]
                coded = arrays.word_hashes(text, CODES)
                found, words, opens = [], None, True
                for size in sizes:
                    shingles = arrays.shingle_hashes(coded, size)
                    for p in np.flatnonzero(sketch.passing(shingles, bits.value)).tolist():
                        words = words if words is not None else words_of(text)
                        low = max(p - around, 0)
                        found.append({"shingle": int(shingles[p].view(np.int64)), "at": p, "lead": p - low,
                                      "near": words[low:p + size + around]})
                        held += 1
                        if held == HELD:
                            yield rows_of(batch, [*rows, (i, opens, len(coded), found)])
                            rows, held, found, opens = [], 0, [], False
                if opens or found:
                    rows.append((i, opens, len(coded), found))
            if rows:
                yield rows_of(batch, rows)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "_id", "_copy", "text").mapInArrow(
        scan, f"doc_id {doc_id}, _id long, _copy long, opens boolean, n_words long, "
              "hits array<struct<shingle: long, at: int, lead: int, near: array<string>>>")


def _counted(docs: DataFrame, bits, sizes: list[int]) -> DataFrame:
    """How often each listed shingle occurs in the documents: (shingle, n)."""
    def count(batches):
        for batch in batches:
            data, at = arrays.texts(batch["text"])
            found = [np.empty(0, np.uint64)]
            for i in range(len(at) - 1):
                coded = arrays.word_hashes(data[at[i]:at[i + 1]], CODES)
                for size in sizes:
                    shingles = arrays.shingle_hashes(coded, size)
                    found.append(shingles[sketch.passing(shingles, bits.value)])
            value, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.record_batch([value.view(np.int64), n.astype(np.int64)], ["shingle", "n"])

    return (docs.select("text").mapInArrow(count, "shingle long, n long")
            .groupBy("shingle").agg(F.sum("n").alias("n")))


def contamination(docs: DataFrame, items: DataFrame, size: int = 13, bits: int = 24) -> DataFrame:
    """How far each document consists of passages of ``items`` (item_id, text).

    Returns one row per document: doc_id, ``mark`` (its ``documents.text_mark``),
    n_words, n_hit (words inside any occurrence of an item's window of ``size``
    words, or of a whole shorter item) and ``items`` (sorted ids, as text, of the
    items with a window in the document). Null and empty texts have no words, and items without words have
    no window. Rows repeated whole get the same result; an item without an id
    counts towards n_hit only.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = documents.keyed(docs)
    cut = materialize(spark, _windows(items, size), "benchmark-windows")
    windows = materialize(spark, cut.groupBy("words").agg(F.first("shingles").alias("shingles")),
                          "benchmark-distinct")
    sizes = sorted({min(r[0], SHINGLE) for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct()
                    .collect()})

    def listed(frame, name):
        def hashes(batch):
            yield batch[name].to_numpy(zero_copy_only=False).view(np.uint64)
        return spark.sparkContext.broadcast(sketch.merged_bits(frame, hashes, bits=bits, least=1))

    placed = windows.select("words", F.posexplode("shingles").alias("offset", "shingle"))
    counts = _counted(docs, listed(placed.select("shingle"), "shingle"), sizes)
    rarest = (placed.join(counts, "shingle", "left").groupBy("words")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("r"))
              .where("r.n > 0").select("words", F.col("r.offset").alias("offset"), F.col("r.shingle").alias("shingle")))
    prefix = materialize(spark, rarest, "benchmark-prefixes")

    each = materialize(spark, _hits(docs, listed(prefix.select("shingle"), "shingle"), sizes, size), "benchmark-hits")
    first = F.col("at") - F.col("offset")
    length = F.size("words")
    found = (each.where(F.size("hits") > 0).select("_id", "_copy", "n_words", F.inline("hits")).join(prefix, "shingle")
             .where((first >= 0) & (first + length <= F.col("n_words")))
             .where(F.slice("near", F.col("lead") - F.col("offset") + 1, length) == F.col("words"))
             .select("_id", "_copy", "words", first.alias("first"), (first + length).alias("end")).distinct())
    found = materialize(spark, found, "benchmark-found")

    before = Window.partitionBy("_id", "_copy").orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    hit = (found.select("_id", "_copy", "first", "end").distinct()
           .withColumn("seen", F.coalesce(F.max("end").over(before), F.lit(0)))
           .groupBy("_id", "_copy").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("first", "seen")))
                                        .alias("n_hit")))
    named = (found.select("_id", "_copy", "words").distinct().join(cut.select("words", "item_id").distinct(), "words")
             .groupBy("_id", "_copy").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    return (each.where("opens").select("doc_id", "_id", "_copy", "n_words")
            .join(hit.join(named, ["_id", "_copy"]), ["_id", "_copy"], "left")
            .select("doc_id", F.col("_copy").alias("mark"), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def is_contaminated():
    """At least one word in twenty stands in a benchmark passage."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words, items and verdict of every document."""
    found = contamination(documents.read(spark, data_dir), documents.read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))
