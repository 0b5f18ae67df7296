"""Repeated passages against a brute-force pass over the same words. All texts are made up for the test."""

import random

import numpy as np

from hearthstat.llm.repeated_passages import _settle, remove_repeated_passages

SCHEMA = "text string, kept string, doc_id long, n_words int"


def brute(rows, size):
    """Kept words by (doc_id, text): every word under a window that was seen before goes."""
    seen, out = set(), {}
    for doc_id, text in sorted({(r[2], r[0]) for r in rows if r[2] is not None}):
        words = (text or "").split(" ") if text else []
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def rows_for(seed):
    rnd = random.Random(seed)
    shared = [[rnd.choice("abcdefghij") * 3 + str(rnd.randrange(50)) for _ in range(rnd.randint(18, 60))]
              for _ in range(4)]
    rows = []
    for doc_id in range(60):
        words = []
        for _ in range(rnd.randint(0, 5)):
            words += rnd.choice(shared) if rnd.random() < 0.5 else [f"w{rnd.randrange(10**6)}" for _ in range(30)]
        rows.append((" ".join(words), "clash", doc_id, 1))
    return rows


def test_equals_brute_force(spark):
    rows = rows_for(3) + [("x " * 50 + "y", "", 60, 0), (None, None, 61, None), ("", "", 62, 0)]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text)
           for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), bits=22).collect()}
    assert got == brute(rows, 20)
    assert sum(v[1] for v in got.values()) > 100


def test_odd_rows(spark):
    text = " ".join(f"t{i}" for i in range(40))
    long_text = " ".join(f"v{i}" for i in range(400_000))
    rows = [(text, "", 5, 0), (text, "", 5, 0), (text, "", None, 0), (long_text, "", 1, 0)]
    got = sorted(((r.doc_id or 99, r.n_removed) for r in
                  remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), bits=22).collect()))
    # The repeated row is one document and stays; the row without an id comes last and goes.
    assert got == [(1, 0), (5, 0), (5, 0), (99, 40)]
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA), bits=22).count() == 0


def test_one_equal_hash_is_not_enough():
    starts, keys = np.array([0, 50, 90]), np.array([7, 7, 7], np.uint64)
    found = _settle((1,), (0,), (starts,), (keys,), (np.array([3, 4, 3], np.uint32),)).to_pylist()
    assert [(r["first"], r["settled"]) for r in found] == [(0, 0), (50, 0), (90, 1)]
