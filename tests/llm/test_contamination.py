"""Benchmark passages in documents against a direct search. All texts are made up for the test."""

import random
import re

from hearthstat.llm.contamination import contamination

SIZE = 13


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def direct(text, items):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        for i in range(max(len(w) - SIZE, 0) + 1 if w else 0):
            window = w[i:i + SIZE]
            for p in range(len(doc) - len(window) + 1):
                if doc[p:p + len(window)] == window:
                    hit.update(range(p, p + len(window)))
                    if item_id is not None:
                        found.add(str(item_id))
    return len(doc), len(hit), sorted(found)


def test_equals_direct_search(spark):
    rnd = random.Random(7)
    vocabulary = ["été", "Ab", "ab", "x1", "10", "the", "of", "c", "Zoë"] + [f"k{i}" for i in range(60)]
    draw = lambda n: [rnd.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(draw(rnd.choice([3, 8, 13, 14, 40])))) for i in range(12)]
    items += [(3, items[0][1]), (20, "k1 " * 16), (21, ""), (22, None), (23, "once"), (None, " ".join(draw(20)))]
    docs = []
    for doc_id in range(60):
        text = []
        for _ in range(rnd.randint(0, 4)):
            text += draw(rnd.randint(0, 60))
            part = (rnd.choice(items)[1] or "").split(" ")
            text += part[rnd.randint(0, 3):][:rnd.randint(5, 60)]
        docs.append((doc_id, rnd.choice([" ", ", ", "\n-"]).join(text).upper() if doc_id % 2 else " ".join(text), "clash"))
    docs += [(60, None, ""), (61, "", ""), (62, "k1 " * 30, ""), (63, "!!", "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, words string").repartition(4)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(frame, bench, bits=21).collect()}
    assert got == {d: direct(t, items) for d, t, _ in docs}
    assert sum(bool(v[1]) for v in got.values()) > 20


def test_empty_tables(spark):
    frame = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in contamination(frame, none, bits=21).collect()) == [
        (0, 1, 0), (1, 2, 0), (1, 2, 0)]
    assert contamination(frame.limit(0), none, bits=21).count() == 0


def test_long_text_of_one_passage(spark):
    # More hits than a task holds at once: the document still has one row, and all of its words are hit.
    docs = spark.createDataFrame([(1, "again " * 20_000 + "end"), (2, "end")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "again " * 9_000), (8, "other words")], "item_id long, text string")
    got = sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in contamination(docs, bench, bits=21).collect())
    assert got == [(1, 20_001, 20_000, ["7"]), (2, 1, 0, [])]
