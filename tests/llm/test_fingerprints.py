"""SimHash fingerprints and their components against direct computation. All texts are made up for the test."""

import random

import pytest
import xxhash

from hearthstat.llm import fingerprints
from hearthstat.llm.components import smallest_reachable


def simhash(text):
    words = [w for w in (text or "").lower().split() if w]
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] if len(words) > 2 else [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, bits=2):
    """Smallest reachable index of every fingerprint, by comparing all with all."""
    root = list(range(len(prints)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return [top(i) for i in range(len(prints))]


def test_documents(spark):
    rnd = random.Random(5)
    base = [[f"w{rnd.randrange(900)}" for _ in range(rnd.randint(1, 200))] for _ in range(25)]
    texts = ["", None, " \n", "Ab", "ab"]
    for words in base:
        texts.append(" ".join(words))
        for _ in range(4):
            changed = list(words)
            changed[rnd.randrange(len(words))] = "changed"
            texts.append("\t".join(changed).upper())
    rows = [(t, "clash", i) for i, t in enumerate(texts)]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprints.near_duplicates(
        spark.createDataFrame(rows, "text string, fingerprint string, doc_id long")).collect()}
    want = [simhash(t) for t in texts]
    assert [got[i][0] % 2**64 for i in range(len(texts))] == want
    assert [got[i][1] for i in range(len(texts))] == components(want)
    empty = spark.createDataFrame([], "text string, doc_id long")
    assert fingerprints.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("bits", [1, 2])
def test_crowded_segments(spark, bits):
    # Hundreds of fingerprints around one centre share segments; others are spread out.
    rnd = random.Random(bits)
    prints = {rnd.getrandbits(64) for _ in range(50)}
    centre = rnd.getrandbits(64)
    while len(prints) < 700:
        value = centre
        for _ in range(rnd.randint(0, 4)):
            value ^= 1 << rnd.randrange(64)
        prints.add(value)
    signed = sorted(p - (1 << 64) * (p >> 63) for p in prints)
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    got = {r.node: r.root for r in smallest_reachable(fingerprints.links(df, bits)).collect()}
    want = components([p % 2**64 for p in signed], bits)
    assert [got.get(p, p) for p in signed] == [signed[i] for i in want]


def test_long_chain_and_star(spark):
    chain = [(i + 1, i) for i in range(100, 160)]
    star = [(1, i) for i in range(2, 90)]
    got = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 90)}
