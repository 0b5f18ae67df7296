"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves. In every group (such as a source) they stand in order, and each
16 neighbours become one node, level by level, until one node is left: the
group's subroot. The groups' subroots are combined in the same way into the root.

Nodes are stored by content: a record holds the digests below a digest. The place
of a leaf is written in digits to base 16, first those that lead from the root
to its group, then those of its rank there. To prove leaves, requests go down
from the root along their digits and collect the digests that they pass by;
read backwards, these fold the leaf's digest up to the root again. Requests that
agree so far go down together, so no node is looked up more than once.

Ranks come from a range sort and counts per partition; no group is gathered in one task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.session import materialize

WIDTH = 64  # characters of a digest
DIGITS = "0123456789ABCDEF"
STEP = "array<struct<digit: int, others: string>>"


class Manifest(NamedTuple):
    leaves: DataFrame  # ``row`` (the input row), ``address`` (its digits) and ``subroot``
    records: DataFrame  # ``digest`` and ``children``, the digests it was made of, joined
    root: str | None


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, ``:`` and its text, or ``-`` if null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(F.concat(*[field(v) for v in values]))


def _ranked(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, digest, ...) with their ``rank`` in their tree and its number of nodes, ``n``."""
    spark = nodes.sparkSession
    order = ["tree", "place", "digest"]
    # The id numbers the rows of a partition in order, above bits that number the partition.
    placed = materialize(spark, nodes.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), "placed-nodes")
    by_tree = Window.partitionBy("tree")
    earlier = by_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows")).select(
        F.col("tree").alias("_tree"), F.col("part").alias("_part"), (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first"))
        .alias("shift"), F.sum("rows").over(by_tree).alias("n"))
    return (placed.join(blocks, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("part") == F.col("_part")))
            .withColumn("rank", F.col("at") + F.col("shift")).drop("_tree", "_part", "part", "at", "shift"))


def _address(rank: Column, n: Column) -> Column:
    """Digits of a rank among ``n``: as many as there are levels above it."""
    return F.when(n > 1, F.lpad(F.hex(rank), F.length(F.hex(n - 1)), F.lit("0"))).otherwise("")


def _grow(ranked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records (digest, children) of all nodes above the ranked ones, and the top (tree, digest) of every tree."""
    spark = ranked.sparkSession
    nodes = ranked.select("tree", "rank", "n", "digest")
    tops = nodes.where("n = 1").select("tree", "digest")
    records = spark.createDataFrame([], "digest string, children string")
    levels = ranked.agg(F.max(F.length(_address(F.col("rank"), F.col("n"))))).first()[0] or 0
    for _ in range(levels):
        run = F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda c: c["digest"])
        above = (nodes.where("n > 1").groupBy("tree", F.shiftright("rank", 4).alias("_rank"), F.ceil(F.col("n") / 16).alias("_n"))
                 .agg(F.array_join(run, "").alias("children")))
        nodes = materialize(spark, above.select("tree", F.col("_rank").alias("rank"), F.col("_n").alias("n"), "children",
                                                digest(F.col("children")).alias("digest")), "manifest-nodes")
        tops = tops.union(nodes.where("n = 1").select("tree", "digest"))
        records = records.union(nodes.select("digest", "children"))
    return records, tops


def build(leaves: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> Manifest:
    """The manifest of ``leaves``, which hold each row's digest in ``leaf``.

    Groups stand in order (null first), as do rows within them by ``order`` (null
    first); equal places are ordered by digest, so repeated rows are leaves of
    their own, side by side. A lone leaf is its group's subroot, and a lone subroot
    is the root. An empty table has no root.
    """
    spark = leaves.sparkSession
    rows = materialize(spark, leaves.select(F.struct("*").alias("row")), "leaves")
    ranked = materialize(spark, _ranked(rows.select(F.col(f"row.`{group}`").alias("tree"), F.col(f"row.`{order}`").alias("place"),
                                                    F.col(f"row.`{leaf}`").alias("digest"), "row")), "ranked-leaves")
    records, subroots = _grow(ranked)
    groups = materialize(spark, _ranked(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), "digest")), "ranked-groups")
    above, top = _grow(groups)
    root = top.first()
    named = groups.select(F.col("place").alias("_tree"), F.col("digest").alias("subroot"),
                          _address(F.col("rank"), F.col("n")).alias("way"))
    placed = ranked.join(named, F.col("tree").eqNullSafe(F.col("_tree"))).select(
        "row", F.concat("way", _address(F.col("rank"), F.col("n"))).alias("address"), "subroot")
    # Equal runs of leaves give equal digests; one record stands for all.
    stored = materialize(spark, records.union(above).dropDuplicates(["digest"]), "manifest-records")
    return Manifest(materialize(spark, placed, "manifest-leaves"), stored, root and root["digest"])


def _pass(path: Column, children: Column, digit: Column) -> Column:
    """The path with one more step: the chosen digit and the digests beside it."""
    others = F.concat(F.substr(children, F.lit(1), digit * WIDTH), F.substr(children, (digit + 1) * WIDTH + 1))
    return F.concat(path, F.array(F.struct(digit.alias("digit"), others.alias("others"))))


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """``requests`` (rows of the manifest's leaves, with their ``address``) with their ``path`` from leaf to root."""
    spark = requests.sparkSession
    length = F.length("address")
    asked = F.struct((F.instr(F.lit(DIGITS), F.right("address", F.lit(1))) - 1).alias("digit"), F.struct("*").alias("request"))
    parents = materialize(spark, requests.where(length > 0).groupBy(F.substr("address", F.lit(1), length - 1).alias("at"))
                          .agg(F.collect_list(asked).alias("asked")), "requests")
    depth = parents.agg(F.max(F.length("at"))).first()[0] or 0
    front = spark.createDataFrame([("", manifest.root, [])], f"at string, digest string, path {STEP}")
    reached = front
    for level in range(depth):
        turns = parents.where(F.length("at") > level).select(
            F.substring("at", 1, level).alias("at"), F.substring("at", level + 1, 1).alias("turn")).distinct()
        digit = F.instr(F.lit(DIGITS), F.col("turn")) - 1
        front = materialize(spark, front.join(turns, "at").join(manifest.records, "digest").select(
            F.concat("at", "turn").alias("at"), F.substr("children", digit * WIDTH + 1, F.lit(WIDTH)).alias("digest"),
            _pass(F.col("path"), F.col("children"), digit).alias("path")), "descent")
        reached = reached.union(front)
    found = (reached.join(parents, "at").join(manifest.records, "digest").select("path", "children", F.explode("asked").alias("a"))
             .select("a.request.*", F.reverse(_pass(F.col("path"), F.col("children"), F.col("a.digit"))).alias("path")))
    return found.union(requests.where(length == 0).select("*", F.array().cast(STEP).alias("path")))


def siblings(path: Column) -> Column:
    """All digests of a path, joined: with the leaf's own, they are enough to find the root."""
    return F.array_join(F.transform(path, lambda s: s["others"]), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda own, s: digest(F.concat(
        F.substr(s["others"], F.lit(1), s["digit"] * WIDTH), own, F.substr(s["others"], s["digit"] * WIDTH + 1))))


def audited(leaves: DataFrame) -> DataFrame:
    """Place and proof of every row, and whether what was read later still leads to the root.

    ``leaves`` holds doc_id, source, ``leaf`` (the row's digest) and ``reread`` (the
    digest of the row as a copy holds it; null: as before). Returns doc_id, leaf,
    subroot, root, proof_sha256 (digest of the digests beside the row's way to the
    root), folded_root (what follows from the later reading) and verified.
    """
    made = build(leaves)
    found = prove(made, made.leaves).select(
        "row.doc_id", "row.leaf", "subroot", F.lit(made.root).alias("root"), digest(siblings(F.col("path"))).alias("proof_sha256"),
        folded(F.coalesce("row.reread", "row.leaf"), F.col("path")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
