"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is 64 majority votes over the hashes of a text's word shingles.
Fingerprints that differ in few bits are linked, and linked documents form a
component.

Candidates come from a ring of m equal segments. If two fingerprints differ in
at most d bits, some segment starts a chain around the ring whose first l
segments together differ in at most l * d / m bits, for every l (the pigeonhole
principle applied to every prefix). For d = 2 at most two segments differ at
all, so distinct fingerprints meet under what is left when two segments are
blanked, are pruned by the chain condition, and only then compared in full.

The first ring has four segments. Where many fingerprints meet under one key (a
large group of near copies), their pairs would grow with the square of the
group, so they go on to a ring of twice as many segments, whose keys hold more
bits. Under the last ring's keys only eight bits are free: no more than 256
distinct fingerprints can ever meet there.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.llm import documents
from hearthstat.llm.components import smallest_reachable
from hearthstat.session import materialize, ship_package

RINGS = (4, 8, 16)  # numbers of segments, each for what crowds under the keys of the one before
CROWD = 128  # fingerprints under one key that are still compared there
_BLOCK = 1 << 16  # hashes whose bits are counted at once


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """SimHash of a UTF-8 text; A-Z count as a-z, a text without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    join, digest = b" ".join, xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(join(run), seed) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[at:at + _BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every document."""
    def apply(batches):
        for batch in batches:
            prints = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(np.array(prints, np.uint64).view(np.int64))],
                                  ["doc_id", "fingerprint"])

    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {kind}, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) * (value >> 63)


def _keys(segments: int) -> Column:
    """The fingerprint with every two of its segments blanked, as (blanked, key)."""
    width = 64 // segments
    ones = (1 << width) - 1
    masks = [ones << width * i | ones << width * j for i, j in combinations(range(segments), 2)]
    return F.transform(F.array(*[F.lit(_signed(m)) for m in masks]), lambda m: F.struct(
        m.alias("blanked"), F.col("fingerprint").bitwiseAND(F.bitwise_not(m)).alias("key")))


def _chain(difference: Column, segments: int, bits: int) -> Column:
    """Some chain around the ring stays within its share of ``bits`` at every length."""
    width = 64 // segments
    ones = (1 << width) - 1
    longest = {n * bits // segments: n for n in range(1, segments)}  # of all chains with one budget, the longest decides

    def apart(start: int, length: int) -> Column:
        chain = sum(ones << width * ((start + k) % segments) for k in range(length))
        return F.bit_count(difference.bitwiseAND(F.lit(_signed(chain))))

    return reduce(lambda a, b: a | b, [reduce(lambda a, b: a & b, [apart(i, n) <= most for most, n in longest.items()])
                                       for i in range(segments)])


def links(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Every link (a, b) between fingerprints within ``bits`` (at most 2) of each other.

    ``prints`` holds distinct values in ``fingerprint``.
    """
    if not 0 <= bits <= 2:
        raise ValueError("with two segments blanked, fingerprints are certain to meet only up to two differing bits")
    found = []
    for segments in RINGS:
        listed = materialize(prints.sparkSession, prints.select("fingerprint", F.inline(_keys(segments))), "segment-keys")
        shared = listed.groupBy("blanked", "key").agg(F.count("*").alias("n")).where("n > 1")
        listed = listed.join(shared, ["blanked", "key"])
        few = listed if segments == RINGS[-1] else listed.where(F.col("n") <= CROWD)
        other = few.select("blanked", "key", F.col("fingerprint").alias("b"))
        difference = F.col("fingerprint").bitwiseXOR(F.col("b"))
        found.append(few.join(other, ["blanked", "key"]).where(F.col("fingerprint") < F.col("b"))
                     .where(_chain(difference, segments, bits)).where(F.bit_count(difference) <= bits)
                     .select(F.col("fingerprint").alias("a"), "b"))
        if segments != RINGS[-1]:
            prints = materialize(prints.sparkSession, listed.where(F.col("n") > CROWD).select("fingerprint").distinct(),
                                 "crowded-prints")
            if prints.isEmpty():
                break
    return reduce(DataFrame.union, found).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """Fingerprint and component of every document: (doc_id, fingerprint, component_id).

    Documents link when their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the smallest doc_id reachable over links. Null and
    empty texts, and texts of blanks, have fingerprint 0 and link like any
    other. A null doc_id is never a component's id unless the component has no
    other; repeated rows give repeated results.
    """
    spark = docs.sparkSession
    each = materialize(spark, with_fingerprints(docs, shingle), "fingerprints")
    prints = materialize(spark, each.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-prints")
    joined = smallest_reachable(links(prints, bits)).withColumnRenamed("node", "fingerprint")
    # Components of several fingerprints, named by their smallest doc_id.
    members = prints.join(joined, "fingerprint")
    names = members.groupBy("root").agg(F.min("first").alias("component_id"))
    named = (prints.join(members.select("fingerprint", "root").join(names, "root"), "fingerprint", "left")
             .select("fingerprint", F.coalesce("component_id", "first").alias("component_id")))
    # Written first, so that both sides of the last join are plain shuffles and Spark can split a large group of copies.
    named = materialize(spark, named, "component-names")
    return each.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(documents.read(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
