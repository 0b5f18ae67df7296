"""Packing: every token has one place, sequences are gapless, and few are needed. All texts are made up for the test."""

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from hearthstat.llm import packing, tokenizers


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(3)
    for scale in (1, 3, 400):
        counts = rng.poisson(scale, 1025) * (rng.random(1025) < 0.7)
        counts[0] = 0
        used = np.zeros(1025, int)
        made = packing.plan(counts)
        for lengths, times in made:
            assert sum(lengths) <= 1024 and times > 0
            for length in lengths:
                used[length] += times
        assert (used == counts).all()
        least = -(-int(counts @ np.arange(1025)) // 1024)
        assert sum(times for _, times in made) <= 1.03 * least


def test_plan_tries_every_triple():
    # Eight short pieces fill the longest one's sequence only with a middle piece taken twice, and each is there once.
    middle = [200 + i for i in (0, 1, 3, 4, 9, 10, 12, 13)]
    short = [428 - 2 * m for m in middle]
    counts = np.zeros(4097, int)
    counts[[4096 - 428, 100, 150, 178, 4096 - sum(middle + short), *middle, *short]] = 1
    assert sum(times for _, times in packing.plan(counts)) == 2


def test_pack(spark):
    rnd = random.Random(1)
    words = ["the", "réponse", "42", "abc", "\n", "neighbourhood"]
    rows = [(i, " ".join(rnd.choices(words, k=int(rnd.expovariate(1 / 300)) % 900)), 1) for i in range(400)]
    rows += [(400, None, 1), (401, "", 1), (3, rows[3][1], 1), (None, "no id", 1), (402, "a " * 5000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(6)
    path = tokenizers.default_path()
    got = packing.pack(docs, path, with_ids=True).collect()
    library = Tokenizer.from_file(path)
    want = sorted([*library.encode(t or "", add_special_tokens=False).ids, 2] for _, t, _ in rows)
    docs_back, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert r.length == len(r.ids) <= 1024 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
        sequences[r.sequence_id].append((r.offset, r.length))
        docs_back[r.doc_id].append((r.piece, r.start, r.ids))
    whole = [[t for _, _, ids in sorted(v) for t in ids] for k, v in docs_back.items() if k != 3]
    assert sorted([*whole, *[ids for _, _, ids in docs_back[3]]]) == want
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.02 * sum(map(len, want)) / 1024 + 1
    assert packing.pack(docs.limit(0), path).count() == 0
