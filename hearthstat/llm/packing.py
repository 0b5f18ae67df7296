"""Packing documents into training sequences of a fixed number of tokens.

Only a document's tokens beyond full sequences need a partner, and how well they
can be packed depends only on how many pieces of each length there are. So the
plan is made from one count per length, at any corpus size: for each length, the
longest first, single lengths, pairs and triples that exactly fill the rest of a
sequence are looked up in an index of sums and used as often as the counts allow;
lengths without an exact complement go to the fullest sequence that takes them.
Every piece then finds its own place from its rank among pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthstat.llm import documents, tokenizers
from hearthstat.session import materialize, ship_package

END = 2  # token that ends every document
_RANK = 40  # a length and a rank share one long: length << 40 | rank

Sequence = tuple[int, ...]


def _exact(left: np.ndarray, gap: int, parts: int) -> Iterator[Sequence]:
    """All choices of ``parts`` available lengths that sum to ``gap``, made as they are asked for; even pairs come first."""
    there = left[:gap + 1] > 0
    if parts == 1:
        yield from [(gap,)] if left[gap] else []
    elif parts == 2:
        yield from ((int(a), gap - int(a)) for a in np.flatnonzero(there & there[::-1]) if 2 * a >= gap)
    else:
        sums = np.convolve(there, there)[:gap + 1] > 0
        for a in np.flatnonzero(there & sums[::-1]).tolist():
            yield from ((a, *pair) for pair in _exact(left, gap - a, 2))


def plan(counts: np.ndarray) -> list[tuple[Sequence, int]]:
    """Sequences (piece lengths, how many such sequences) for ``counts[length]`` pieces of every length.

    The last index of ``counts`` is the capacity. Where pieces are few, exact
    triples can use up short pieces that would serve better alone, so
    complements of up to one, two and three pieces are each planned and the
    shortest plan is taken.
    """
    return min((_complemented(counts, parts) for parts in (3, 2, 1)), key=lambda made: sum(n for _, n in made))


def _complemented(counts: np.ndarray, most: int) -> list[tuple[Sequence, int]]:
    """A plan that fills sequences exactly with up to ``most`` more pieces, then packs the rest by best fit."""
    left, full = counts.astype(np.int64).copy(), len(counts) - 1
    left[0] = 0
    made: list[tuple[Sequence, int]] = [((full,), int(left[full]))] if left[full] else []
    left[full] = 0
    rest: list[tuple[int, int]] = []
    for length in range(full - 1, 0, -1):
        while left[length]:
            for found in (f for parts in range(1, most + 1)
                          for f in _exact(left, full - length, parts)):
                sequence = (length, *found)
                times = min(int(left[x]) // n for x, n in Counter(sequence).items())
                if times:
                    made.append((sequence, times))
                    for x in sequence:
                        left[x] -= times
                    break
            else:
                rest.append((length, int(left[length])))
                left[length] = 0
    return made + _best_fit(rest, full)


def _best_fit(lengths: list[tuple[int, int]], full: int) -> list[tuple[Sequence, int]]:
    """Best-fit packing of (length, count) in descending order of length; equal sequences are handled together."""
    open_: dict[int, list[tuple[Sequence, int]]] = {}
    for length, count in lengths:
        while count:
            gap = min((g for g, held in open_.items() if g >= length and held), default=None)
            if gap is None:
                each = min(full // length, count)
                open_.setdefault(full - each * length, []).append(((length,) * each, count // each))
                count %= each
                continue
            held, times = open_[gap].pop()
            used = min(times, count)
            if times > used:
                open_[gap].append((held, times - used))
            open_.setdefault(gap - length, []).append(((*held, length), used))
            count -= used
    return [s for held in open_.values() for s in held]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens, the first piece taking what doesn't fill one.

    ``part`` and ``nth`` number the pieces of equal length within each task.
    """
    def cut(batches):
        encode, seen, part = tokenizers.encoder(tokenizer), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(encode(text or ""), END).astype("<u4")
                start, stop = 0, len(ids) % capacity or capacity
                piece = 0
                while start < len(ids):
                    own, length = ids[start:stop], stop - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(own), part, seen[length],
                                 *([own.tolist()] if with_ids else [])))
                    seen[length] += 1
                    piece, start, stop = piece + 1, stop, stop + capacity
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    ship_package(docs.sparkSession)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"] + ["ids"] * with_ids
    kind = docs.schema["doc_id"].dataType.simpleString()
    doc_id = pa.from_numpy_dtype({"bigint": "int64", "int": "int32"}[kind]) if kind != "string" else pa.string()
    types = [doc_id, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()] + [pa.list_(pa.int64())] * with_ids
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long"
             + ", ids array<long>" * with_ids)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, with_ids: bool = False) -> DataFrame:
    """Place every document, ended by token 2, in sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start (tokens of the document
    before it), length, ids_crc32, sequence_id, offset, and with ``with_ids``
    the token ids. Only documents longer than a sequence are cut. Null and
    empty texts are the end token alone; repeated rows are packed each.
    """
    spark = docs.sparkSession
    pieces = materialize(spark, token_pieces(docs, tokenizer, capacity, with_ids), "pieces")
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = by_part.select("part", "length", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # one row per length, at most ``capacity``
        counts[length] = n

    keys, sequences, offsets = [0], [0], [0]
    used, base = np.zeros(capacity + 1, np.int64), 0
    for lengths, times in plan(counts):
        offset = 0
        for length in lengths:
            keys.append(length << _RANK | int(used[length]))
            sequences.append(base)
            offsets.append(offset)
            used[length] += times
            offset += length
        base += times
    order = np.argsort(keys, kind="stable")
    slots = spark.sparkContext.broadcast(tuple(np.array(x, np.int64)[order] for x in (keys, sequences, offsets)))

    def place(batches):
        keys, sequences, offsets = slots.value
        for batch in batches:
            own = (batch["length"].to_numpy() << _RANK) + batch["before"].to_numpy() + batch["nth"].to_numpy()
            slot = np.searchsorted(keys, own, side="right") - 1
            kept = [n for n in batch.schema.names if n not in ("part", "nth", "before")]
            yield pa.record_batch([*(batch[n] for n in kept), pa.array(sequences[slot] + own - keys[slot]),
                                   pa.array(offsets[slot])], [*kept, "sequence_id", "offset"])

    ranked = pieces.join(by_part.drop("n"), ["part", "length"]).select(*pieces.columns, "before")
    shape = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema if f.name not in ("part", "nth"))
    return ranked.mapInArrow(place, f"{shape}, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every document in sequences of 1024 tokens."""
    return pack(documents.read(spark, data_dir), tokenizer or tokenizers.default_path())
