"""Components of similar documents against comparing all pairs. All texts are made up for the test."""

import random

import numpy as np
import pytest

from hearthstat.llm import arrays, similarity_join


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def brute_force(texts, size, percent):
    sets = [shingles(t, size) for t in texts]
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return {i: (len(s), top(i)) for i, s in enumerate(sets)}


def variants(rnd, words, count, most):
    """Copies of a text with up to ``most`` words changed, added or taken out."""
    for _ in range(count):
        changed = list(words)
        for _ in range(rnd.randint(0, most)):
            at = rnd.randrange(len(changed))
            changed[at:at + 1] = rnd.choice([[], [f"n{rnd.randrange(10**6)}"], [changed[at], f"n{rnd.randrange(10**6)}"]])
        yield " ".join(changed)


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_components_equal_all_pairs(spark, size, percent):
    rnd = random.Random(size)
    texts = ["", None, " \n\t", "one", "ONE", "one two", "a b c", "A b\tc"]
    for length, most in [(11, 1), (12, 1), (14, 2), (20, 2), (31, 2), (33, 2), (64, 3), (120, 8), (250, 15), (1000, 30)]:
        for _ in range(3):
            texts += variants(rnd, [f"w{rnd.randrange(400)}" for _ in range(length)], 8, most)
    texts += variants(rnd, [f"w{rnd.randrange(5000)}" for _ in range(150)], 150, 9)  # a large group around one text
    frame = [f"t{i}" for i in range(60)]  # a form that many documents fill in differently
    texts += [" ".join(frame + [f"v{rnd.randrange(10**6)}" for _ in range(rnd.randint(1, 30))]) for _ in range(80)]
    rnd.shuffle(texts)
    rows = [(t, "clash", 7, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "text string, set string, n int, doc_id long")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_documents(docs, size, percent, bits=20).collect()}
    assert got == brute_force(texts, size, percent)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similarity_join.similar_documents(empty, bits=20).count() == 0
    rows = [(None, "x y z"), (4, "x y z"), (4, "x y z"), (4, None), (None, None), (None, "only here")]
    got = similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90, bits=20).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(None, 1, 4), (4, 1, 4), (4, 1, 4), (4, 0, 4), (None, 0, None), (None, 1, None)], key=str)


def test_similar_sets_share_segments():
    # A difference of d n-grams touches d segments at most, so all others are found in both sets.
    rnd = np.random.default_rng(3)
    for n in [10, 17, 31, 32, 63, 64, 100, 127, 128, 500]:
        grams = np.unique(rnd.integers(0, 1 << 64, n, dtype=np.uint64))
        most = similarity_join.allowed(n, 90)
        smaller = np.delete(grams, rnd.choice(n, n - -(-90 * n // 100), replace=False))
        one, other = similarity_join.segments(grams, 90), similarity_join.segments(smaller, 90)
        assert not other or any(len(np.intersect1d(a, b)) >= max(len(a), len(b)) - most > 0 for a in one for b in other)
