"""The dataset manifest against trees built in plain Python. All rows are made up for the test."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from hearthstat.llm import manifest


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(digests):
    """The top of a tree and each leaf's path: (position, others) per level."""
    paths, at, nodes = [[] for _ in digests], list(range(len(digests))), digests
    while len(nodes) > 1:
        for i, p in enumerate(paths):
            run = nodes[at[i] // 16 * 16:at[i] // 16 * 16 + 16]
            p.append((at[i] % 16, "".join(run[:at[i] % 16] + run[at[i] % 16 + 1:])))
            at[i] //= 16
        nodes = [h("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {}
    for g in names:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        tops[g] = tree([leaf_of(r) for r in groups[g]])
    root, upper = tree([tops[g][0] for g in names])
    out = []
    for g, above in zip(names, upper):
        for r, path in zip(groups[g], tops[g][1]):
            own = leaf_of(r)
            if zlib.crc32(str(r[0]).encode()) % 5 == 0 and r[4]:
                own = leaf_of((*r[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in r[4])))
            for digit, others in path + above:
                own = h(others[:64 * digit] + own + others[64 * digit:])
            out.append((r[0], leaf_of(r), tops[g][0], root, h("".join(o for _, o in path + above)), own, own == root))
    return out


@pytest.mark.parametrize("sizes", [[1], [1, 1], [16, 17, 1], [300, 2, 1, 40, 16] + [1] * 14 + [5]])
def test_equals_plain_trees(spark, sizes):
    rnd = random.Random(len(sizes))
    names = [None, "", "é", "z", "A", "~"] + [f"s{i}" for i in range(30)]
    rows = [(rnd.randrange(10**6), names[g], rnd.choice([None, "en"]), rnd.choice([None, 5]),
             rnd.choice([None, "", "small é", "Some Capitals É"])) for g, n in enumerate(sizes) for _ in range(n)]
    rnd.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    first = [F.col(c) for c in docs.columns[:4]]
    lowered = manifest.row_digest(*first, F.translate("text", "SCÉ", "scÉ"))
    leaves = docs.select("doc_id", "source", manifest.row_digest(*first, F.col("text")).alias("leaf"), F.lit("an extra column").alias("rank"),
                         F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, lowered).alias("reread"))
    got = [tuple(r) for r in manifest.audited(leaves).collect()]
    assert sorted(got) == sorted(expected(rows))


def test_some_leaves_and_repeated_rows(spark):
    rows = [(i // 2, "one", leaf_of([i // 2])) for i in range(70)] + [(None, None, leaf_of([None]))]
    made = manifest.build(spark.createDataFrame(rows, "doc_id long, source string, leaf string"))
    asked = manifest.prove(made, made.leaves.where("row.doc_id in (3, 34) or row.doc_id is null"))
    got = asked.select(manifest.folded(F.col("row.leaf"), F.col("path"))).collect()
    assert [r[0] for r in got] == [made.root] * 5


def test_empty_table(spark):
    made = manifest.build(spark.createDataFrame([], "doc_id long, source string, leaf string"))
    assert made.root is None and manifest.prove(made, made.leaves).count() == 0
