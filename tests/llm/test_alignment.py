"""Alignment of two tokenizers against a direct count over all pairs of tokens. All texts are made up for the test."""

import hashlib
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hearthstat.llm import alignment, tokenizers


def spans(ids, pieces):
    at, out = 0, []
    for i in ids:
        out.append((at, at + len(pieces[i]), i))
        at += len(pieces[i])
    return out


def brute_force(texts):
    path_a, path_b = tokenizers.default_path(), tokenizers.default_path("piece_bpe_32k.model")
    one, other = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    one.encode_special_tokens = True
    bytes_a, bytes_b = tokenizers.token_bytes(path_a), tokenizers.token_bytes(path_b)
    links, rows, count = [], [], Counter()
    for text in texts:
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = other.encode(text) if text else []
        whole = (" " + text).encode() if text else b""
        if b"".join(bytes_a[i] for i in a) != whole or b"".join(bytes_b[i] for i in b) != whole:
            a = b = []
        a, b = spans(a, bytes_a), spans(b, bytes_b)
        links.append([(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]])
        count.update(links[-1])
        cuts = sorted({x[1] for x in a} & {y[1] for y in b})
        groups = ["|".join(",".join(str(t[2]) for t in side if low < t[1] <= high) for side in (a, b))
                  for low, high in zip([0, *cuts], cuts)]
        rows.append([len(a), len(b), len(cuts), len(links[-1]), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""])
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return {i: (*r[:4], sum(count[k] == best[k[1]] for k in found), sum(count[k] for k in found), r[4])
            for i, (r, found) in enumerate(zip(rows, links))}


def test_equals_all_pairs(spark, monkeypatch):
    rnd = random.Random(8)
    parts = ["the", "housing", "Marktbericht", "été", "  ", "\n", "1234567", "naïve", "日本語", "🙂", "aaaaaa", "<|endoftext|>",
             "</s>", "http://x.y/?q=1", "İ", "\t", "unbelievably", "é"]
    texts = [None, "", " ", "a", "▁", "a▁b", "\x00", "\r\n", "the the the"]
    texts += [rnd.choice(["", " "]).join(rnd.choice(parts) for _ in range(rnd.randint(1, 60))) for _ in range(60)]
    texts += texts[:20]
    monkeypatch.setattr(alignment, "CHUNK", 500)
    rows = [(t, 1, "clash", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "text string, row int, same string, doc_id long")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.aligned_documents(
        docs, tokenizers.default_path(), tokenizers.default_path("piece_bpe_32k.model")).collect()}
    assert got == brute_force(texts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.aligned_documents(docs, tokenizers.default_path(), tokenizers.default_path("piece_bpe_32k.model")).count() == 0
