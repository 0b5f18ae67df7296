"""Joining documents whose sets of word n-grams are nearly equal.

All n-grams of the corpus stand in one order, that of their 64-bit hashes. The
order is cut into fragments, so every document's set falls into segments, one
per fragment. Segments are what is compared:

1. *Candidates.* Sets that reach the wanted similarity differ in at most d
   n-grams, so at most d of their segments differ and all others are equal. With
   the rarest segments first, two such sets share one of their first d + 1. A set
   with more than d segments of its own has no partner and is dropped where its
   text is read; a count-min sketch of all segments tells which are its own.
2. *Overlap.* Each pair's common n-grams are counted in wide fragments, every
   fragment by itself, and summed per pair.
3. *Components.* Sets under a common segment are first compared with the one
   among them that shares most. Only those that this leaves in different
   components are then compared with each other, so a large group of near copies
   never gives all its pairs, and no component misses a link.

Before n-grams are counted, pairs must pass a test of fixed size: each n-gram flips
one bit of its set's mark, so two marks never differ in more bits than the sets do
in n-grams.

Equal sets are one set throughout, however many documents hold it.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.llm import arrays, documents, sketch
from hearthstat.llm.components import smallest_reachable
from hearthstat.session import materialize, ship_package

CODES = arrays.byte_codes(~arrays.WHITE, lower=True)
PARTS_BITS = 3  # overlaps are counted in 2 ** 3 wide fragments
# With 64 fragments or more, even the smallest sets that can have a partner practically never lie in a single one.
LEAST_FRAGMENTS = 64
MARK = 16  # longs of a mark


def ngram_set(text: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` words; a shorter text is one run."""
    words = arrays.word_hashes(text, CODES)
    found = np.sort(arrays.shingle_hashes(words, min(size, len(words)))) if len(words) else words
    new = np.ones(len(found), bool)
    np.not_equal(found[1:], found[:-1], out=new[1:])
    return found[new]


def allowed(n: int, percent: int) -> int:
    """Most n-grams in which a set of ``n`` can differ from one that is ``percent`` similar."""
    return n * (100 - percent) // percent


def segments(grams: np.ndarray, percent: int) -> list[np.ndarray]:
    """Keys of the set's non-empty segments, for each width of fragments at which it can meet a partner.

    Widths follow the size of the sets, in powers of two. A set close below the
    next power also meets larger ones there.
    """
    n = len(grams)
    if allowed(n, percent) < 1:
        return []
    level = n.bit_length()
    found = []
    for at in [level] + [level + 1] * (100 * n >= percent << level):
        cuts = np.uint64(max(3 << at >> 4, LEAST_FRAGMENTS))
        fragment = (grams >> np.uint64(32)) * cuts >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], fragment[1:] != fragment[:-1]]))
        found.append(arrays.mix(np.add.reduceat(grams, starts) ^ arrays.mix(fragment[starts] << np.uint64(8) | np.uint64(at))))
    return found


def _mark(grams: np.ndarray) -> np.ndarray:
    """The bits flipped by an odd number of n-grams."""
    return np.packbits(np.bincount((grams & np.uint64(64 * MARK - 1)).astype(np.int64), minlength=64 * MARK) & 1).view(np.int64)


def _digest(grams: np.ndarray) -> bytes:
    """128 bits that name a set."""
    both = np.array([grams.sum(dtype=np.uint64), arrays.mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)])
    return both.tobytes()


def _read(docs: DataFrame, size: int, percent: int, bits: int) -> DataFrame:
    """Every document's set (name and size); sets that may have a partner come with their segments and n-grams."""
    def keys(batch):
        data, at = arrays.texts(batch["text"])
        for i in range(len(at) - 1):
            yield from segments(ngram_set(data[at[i]:at[i + 1]], size), percent)

    shared = docs.sparkSession.sparkContext.broadcast(sketch.merged_bits(docs.select("text"), keys, bits=bits))
    shapes = {"mark": pa.list_(pa.int64()), "cuts": pa.list_(pa.struct([("open", pa.int32()), ("keys", pa.list_(pa.int64()))])),
              "parts": pa.list_(pa.list_(pa.int64()))}

    def scan(batches):
        seen = set()
        for batch in batches:
            data, at = arrays.texts(batch["text"])
            names, sizes, marks, cuts, parts = [], [], [], [], []
            for i in range(len(at) - 1):
                grams = ngram_set(data[at[i]:at[i + 1]], size)
                names.append(_digest(grams))
                sizes.append(len(grams))
                listed = []
                if names[-1] not in seen:
                    seen.add(names[-1])
                    for each in segments(grams, percent):
                        common = each[sketch.passing(each, shared.value)]
                        left = allowed(len(grams), percent) + 1 - (len(each) - len(common))
                        if left > 0 and len(common):
                            listed.append({"open": left, "keys": common.view(np.int64)})
                marks.append(_mark(grams) if listed else None)
                cuts.append(listed or None)
                edges = np.arange(1, 1 << PARTS_BITS, dtype=np.uint64) << np.uint64(64 - PARTS_BITS)
                parts.append([p.view(np.int64) for p in np.split(grams, np.searchsorted(grams, edges))] if listed else None)
            yield pa.record_batch([batch["doc_id"], pa.array(names, pa.binary()), pa.array(sizes, pa.int64()),
                                   pa.array(marks, shapes["mark"]), pa.array(cuts, shapes["cuts"]), pa.array(parts, shapes["parts"])],
                                  ["doc_id", "set", "n", "mark", "cuts", "parts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, set binary, n long, mark array<long>, cuts array<struct<open: int, keys: array<long>>>, "
              "parts array<array<long>>")


def _rarest(sets: DataFrame) -> DataFrame:
    """Each set under those of its rarest segments that it must share with a partner: (key, set, shares)."""
    listed = materialize(sets.sparkSession, sets.select("set", F.posexplode("cuts").alias("cut", "c"))
                         .select("set", "cut", "c.open", F.explode("c.keys").alias("key")), "segments")
    counts = listed.groupBy("key").agg(F.count("*").alias("holders"))
    order = F.array_sort(F.collect_list(F.struct("holders", "key")))
    first = (listed.join(counts, "key").groupBy("set", "cut", "open").agg(order.alias("all"))
             .withColumn("needed", F.filter(F.slice("all", F.lit(1), F.col("open")), lambda k: k["holders"] > 1)))
    return first.select(F.explode("needed.key").alias("key"), "set", F.size("needed").alias("shares"))


def _similar(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b, n_a, n_b) whose sets are at least ``percent`` similar: (a, b)."""
    one = parts.select(F.col("set").alias("a"), "part", F.col("grams").alias("of_a"))
    other = parts.select(F.col("set").alias("b"), "part", F.col("grams").alias("of_b"))
    partial = (pairs.join(one, "a").join(other, ["b", "part"])
               .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("of_a", "of_b")).alias("common")))
    total = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
    return total.where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def _may_link(one: Column, other: Column, percent: int) -> Column:
    """Whether sizes and marks allow two sets (structs with ``set``, ``n`` and ``mark``) to be ``percent`` similar."""
    bits = reduce(lambda a, b: a + b, [F.bit_count(one["mark"][i].bitwiseXOR(other["mark"][i])) for i in range(MARK)])
    return ((100 * F.least(one["n"], other["n"]) >= percent * F.greatest(one["n"], other["n"]))
            & ((100 + percent) * bits <= (100 - percent) * (one["n"] + other["n"])))


def _pair(one: str, other: str) -> list[Column]:
    low, high = F.least(one, other), F.greatest(one, other)  # structs compare by ``set``, their first field
    return [low["set"].alias("a"), high["set"].alias("b"), low["n"].alias("n_a"), high["n"].alias("n_b")]


def _components(sets: DataFrame, percent: int) -> DataFrame:
    """(set, root) for all sets that have a partner: components of the links between them."""
    spark = sets.sparkSession
    parts = materialize(spark, sets.select("set", F.posexplode("parts").alias("part", "grams")).where(F.size("grams") > 0), "parts")
    described = sets.select("set", F.struct("set", "n", "mark").alias("own"))
    under = materialize(spark, _rarest(sets).join(described, "set").select("key", "shares", "own"), "rarest-segments")
    centres = under.groupBy("key").agg(F.max(F.struct("shares", "own"))["own"].alias("centre"))
    star = (under.join(centres, "key").where((F.col("own.set") != F.col("centre.set")) & _may_link(F.col("own"), F.col("centre"), percent))
            .select(*_pair("own", "centre")).distinct())
    links = materialize(spark, _similar(star, parts, percent), "links-to-centres")

    # What is still apart under a common segment. Of two components, at least one isn't the centre's.
    roots = smallest_reachable(links)
    placed = materialize(spark, under.join(roots, F.col("own.set") == F.col("node"), "left").select(
        "key", "shares", "own", F.coalesce("root", "own.set").alias("root")), "placed-sets")
    main = placed.groupBy("key").agg(F.max(F.struct("shares", "own", "root"))["root"].alias("main"), F.min("root").alias("low"),
                                     F.max("root").alias("high")).where("low != high").select("key", "main")
    split = materialize(spark, placed.join(main, "key"), "split-segments")
    other = split.select("key", F.col("own").alias("other"), F.col("root").alias("other_root"))
    apart = (split.where("root != main").join(other, "key")
             .where((F.col("root") != F.col("other_root")) & _may_link(F.col("own"), F.col("other"), percent))
             .select(*_pair("own", "other")).distinct())
    return smallest_reachable(links.union(_similar(apart, parts, percent))).withColumnRenamed("node", "set")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, bits: int = 27) -> DataFrame:
    """Size of every document's n-gram set and its component: (doc_id, n_shingles, component_id).

    A-Z count as a-z. Documents link when their sets have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the smallest doc_id reachable over
    links. Null and empty texts, and texts of blanks, have no n-grams and link
    with nothing, not even each other; a text shorter than ``size`` words is one
    n-gram. A null doc_id names a component only if it has no other; repeated
    rows give repeated results.
    """
    spark = docs.sparkSession
    ship_package(spark)
    each = materialize(spark, _read(docs, size, percent, bits), "ngram-sets")
    sets = each.where("cuts is not null").dropDuplicates(["set"]).select("set", "n", "mark", "cuts", "parts")
    roots = _components(sets, percent)
    firsts = each.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("first")).join(roots, "set", "left")
    names = firsts.where("root is not null").groupBy("root").agg(F.min("first").alias("name"))
    # Written first, so that both sides of the last join are plain shuffles and Spark can split a large group of copies.
    named = materialize(spark, firsts.join(names, "root", "left").select("set", F.coalesce("name", "first").alias("component_id")),
                        "component-names")
    return each.select("doc_id", "set", F.col("n").alias("n_shingles")).join(named, "set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least nine tenths of their three-word runs."""
    return similar_documents(documents.read(spark, data_dir), size=3, percent=90)
