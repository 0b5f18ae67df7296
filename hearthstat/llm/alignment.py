"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, a
group ends; two tokens are linked if they share a byte. The result counts, for
every pair of ids, how often it is linked in the whole corpus, and tells each
document how common its own links are.

Most links join an id with the id that stands for the same bytes in the other
vocabulary. These twins are looked up once for all ids, so such links are counted
by one id alone, in an array as long as the vocabulary. Only the other pairs are
shuffled and counted as pairs.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.llm import documents, tokenizers
from hearthstat.session import materialize, ship_package

CHUNK = 1 << 22  # bytes aligned at once; a longer text is taken by itself
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


@lru_cache(maxsize=2)
def twins(a: str, b: str) -> np.ndarray:
    """For every id of ``a`` the id of ``b`` with the same bytes, or -1."""
    same = {piece: i for i, piece in reversed(list(enumerate(tokenizers.token_bytes(b)))) if piece}
    return np.array([same.get(piece, -1) for piece in tokenizers.token_bytes(a)], np.int64)


@lru_cache(maxsize=2)
def _written(a: str, b: str) -> np.ndarray:
    """Every id as text with what follows it: for ids of ``a``, then of ``b``, inside a group and at its end."""
    sizes = len(tokenizers.token_bytes(a)), len(tokenizers.token_bytes(b))
    return np.array([b"%d%s" % (i, end) for size, ends in zip(sizes, ([b",", b"|"], [b",", b";"]))
                     for i in range(size) for end in ends], object)


def _marked(ends: np.ndarray, size: int) -> np.ndarray:
    marks = np.zeros(size + 1, bool)
    marks[ends] = True
    return marks


class Aligner:
    """Aligns texts, several at a time, in arrays over all their bytes."""

    def __init__(self, a: str, b: str):
        self.encoders = tokenizers.encoder(a, special=False), tokenizers.encoder(b)
        self.pieces = tokenizers.token_bytes(a), tokenizers.token_bytes(b)
        self.lengths = [np.array([len(p) for p in pieces], np.int64) for pieces in self.pieces]
        self.twins, self.written = twins(a, b), _written(a, b)

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both, or none if they don't give back the text."""
        if text:
            spaced = " " + text
            ids = self.encoders[0](spaced), self.encoders[1](text)
            if all(b"".join(map(p.__getitem__, i.tolist())) == spaced.encode() for p, i in zip(self.pieces, ids)):
                return ids
        return np.empty(0, np.uint32), np.empty(0, np.uint32)

    def align(self, texts: list[str | None]) -> tuple[dict[str, np.ndarray], list[str], dict[str, np.ndarray]]:
        """Counts and group digests of each text, and its distinct links (``doc``, ``a``, ``b``, how often)."""
        ids = [self.tokens(t) for t in texts]
        a, b = (np.concatenate([i[side] for i in ids]).astype(np.int64) for side in (0, 1))
        end_a, end_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        upto_a, upto_b = (np.cumsum([len(i[side]) for i in ids]) for side in (0, 1))
        size = int(end_a[-1]) if len(a) else 0
        doc_end = np.concatenate([[0], end_a])[upto_a]
        in_a, in_b = _marked(end_a, size), _marked(end_b, size)
        shared = in_a & in_b

        # Every stretch between two ends of either kind is one link, and lies in one token of each.
        ends = np.flatnonzero(in_a | in_b)
        ends = ends[ends > 0]
        link_a = a[(np.cumsum(in_a) - in_a)[ends]]
        link_b = b[(np.cumsum(in_b) - in_b)[ends]]
        doc = np.searchsorted(doc_end, ends)
        wide = len(self.pieces[1])
        packed, times = np.unique((doc * len(self.pieces[0]) + link_a) * wide + link_b, return_counts=True)
        rest = packed // wide
        links = {"doc": rest // len(self.pieces[0]), "a": rest % len(self.pieces[0]), "b": packed % wide, "n": times}

        group_ends = np.flatnonzero(shared)
        group_ends = group_ends[group_ends > 0]
        per_doc = lambda upto: np.diff(upto, prepend=0)
        counts = {"n_a": per_doc(upto_a), "n_b": per_doc(upto_b),
                  "n_groups": per_doc(np.searchsorted(group_ends, doc_end, "right")),
                  "n_links": per_doc(np.searchsorted(ends, doc_end, "right"))}
        return counts, self._digests(a, b, end_a, end_b, shared, upto_a + upto_b), links

    def _digests(self, a, b, end_a, end_b, shared, upto) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        last_a, last_b = shared[end_a], shared[end_b]
        # A token of a group comes after all earlier groups and, if it is b's, after the group's tokens of a.
        through_a, through_b = np.flatnonzero(last_a) + 1, np.concatenate([[0], np.flatnonzero(last_b) + 1])
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + through_b[np.cumsum(last_a) - last_a]] = 2 * a + last_a
        order[np.arange(len(b)) + through_a[np.cumsum(last_b) - last_b]] = 2 * (b + len(self.pieces[0])) + last_b
        found, start = [], 0
        for stop in upto.tolist():
            text = b"".join(self.written[order[start:stop]].tolist())
            found.append(hashlib.sha256(text[:-1]).hexdigest() if text else "")
            start = stop
        return found


def _lists(doc: np.ndarray, rows: int, **fields: np.ndarray) -> pa.Array:
    """One list of structs per document."""
    offsets = np.searchsorted(doc, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
        [pa.array(v.astype(np.int32)) for v in fields.values()], list(fields)))


def _aligned(docs: DataFrame, a: str, b: str) -> DataFrame:
    """Per document its counts, its links between twins (``same``) and all others (``odd``)."""
    def chunks(batch):
        texts, held, size = [], 0, 0
        for n, text in enumerate(batch["text"]):
            size += len(text.as_buffer()) if text.is_valid else 0
            texts.append(text.as_py())
            if size >= CHUNK or n == batch.num_rows - 1:
                yield batch["doc_id"].slice(held, len(texts)), texts
                texts, held, size = [], n + 1, 0

    def apply(batches):
        aligner, row = Aligner(a, b), TaskContext.get().partitionId() << 33
        for batch in batches:
            for ids, texts in chunks(batch):
                counts, digests, k = aligner.align(texts)
                same = aligner.twins[k["a"]] == k["b"]
                odd = ~same
                yield pa.record_batch(
                    [ids, pa.array(np.arange(row, row + len(texts))), *[pa.array(counts[c].astype(np.int64)) for c in COUNTS],
                     pa.array(digests), _lists(k["doc"][same], len(texts), a=k["a"][same], n=k["n"][same]),
                     _lists(k["doc"][odd], len(texts), a=k["a"][odd], b=k["b"][odd], n=k["n"][odd])],
                    ["doc_id", "row", *COUNTS, "groups_sha256", "same", "odd"])
                row += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(apply, (
        f"doc_id {kind}, row long, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string, "
        "same array<struct<a: int, n: int>>, odd array<struct<a: int, b: int, n: int>>"))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fields ``a`` and ``n`` of a column of lists, and the offsets of its rows."""
    offsets = column.offsets.to_numpy()
    inner = column.flatten()
    return inner.field("a").to_numpy(), inner.field("n").to_numpy().astype(np.int64), offsets - offsets[0]


def _twin_counts(each: DataFrame, size: int) -> np.ndarray:
    """How often every id of the first vocabulary is linked with its twin; the driver receives one number an id."""
    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            ids, n, _ = _flat(batch["same"])
            np.add.at(total, ids, n)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["a", "n"])

    out = np.zeros(size, np.int64)
    for a, n in each.select("same").mapInArrow(count, "a long, n long").groupBy("a").agg(F.sum("n")).collect():
        out[a] = n
    return out


def aligned_documents(docs: DataFrame, a: str, b: str) -> DataFrame:
    """Tokens, groups and links of every document under tokenizers ``a`` and ``b``, and how common its links are.

    ``a`` is a byte-level ``.json`` file and reads each text with a space before it,
    ``b`` a ``.model`` file that adds that space itself. Returns doc_id, n_a, n_b
    (tokens), n_groups, n_links, n_best (links whose pair is, in the whole corpus,
    the most frequent one of its id of ``b``; ties count), count_sum (corpus-wide
    counts, summed over the links) and groups_sha256 (digest of the groups' ids).
    Null and empty texts, and texts that either tokenizer doesn't give back byte for
    byte, have no tokens: all numbers are 0 and the digest is an empty string.
    Repeated rows count, and are returned, as often as they occur.
    """
    spark = docs.sparkSession
    ship_package(spark)
    each = materialize(spark, _aligned(docs, a, b), "aligned-documents")
    twin = twins(a, b)
    frequent = _twin_counts(each, len(twin))

    odd = each.select("row", F.inline("odd"))
    pairs = materialize(spark, odd.groupBy("a", "b").agg(F.sum("n").alias("total")), "pair-counts")
    best = np.zeros(len(tokenizers.token_bytes(b)), np.int64)
    np.maximum.at(best, twin[twin >= 0], frequent[twin >= 0])
    for piece, total in pairs.groupBy("b").agg(F.max("total")).collect():  # one number an id
        best[piece] = max(best[piece], total)
    tops = spark.createDataFrame(pa.table({"b": np.arange(len(best), dtype=np.int32), "top": best}))
    pairs = pairs.join(tops, "b").withColumn("is_best", (F.col("total") == F.col("top")).cast("long")).drop("top")
    shuffled = odd.join(pairs, ["a", "b"]).groupBy("row").agg(
        F.sum(F.col("n") * F.col("is_best")).alias("odd_best"), F.sum(F.col("n") * F.col("total")).alias("odd_sum"))

    known = spark.sparkContext.broadcast((frequent, frequent == best[twin]))

    def look_up(batches):
        counts, is_best = known.value
        for batch in batches:
            ids, n, offsets = _flat(batch["same"])
            sums = [np.diff(np.concatenate([[0], np.cumsum(v)])[offsets]) for v in (n * is_best[ids], n * counts[ids])]
            yield pa.record_batch([batch[c] for c in kept] + [pa.array(s) for s in sums], [*kept, "same_best", "same_sum"])

    kept = ["doc_id", "row", *COUNTS, "groups_sha256"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in each.select(*kept).schema)
    regular = each.select(*kept, "same").mapInArrow(look_up, f"{schema}, same_best long, same_sum long")
    whole = lambda name: (F.col(f"same_{name}") + F.coalesce(f"odd_{name}", F.lit(0))).cast("long")
    return regular.join(shuffled, "row", "left").select(
        "doc_id", *COUNTS, whole("best").alias("n_best"), whole("sum").alias("count_sum"), "groups_sha256")


def tokenizer_alignment(spark: SparkSession, data_dir: str, a: str | None = None, b: str | None = None) -> DataFrame:
    """Alignment of every document between a byte-level and a piece tokenizer."""
    return aligned_documents(documents.read(spark, data_dir), a or tokenizers.default_path(),
                             b or tokenizers.default_path("piece_bpe_32k.model"))
