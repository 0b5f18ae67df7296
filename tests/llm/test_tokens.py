"""Token ids and counts against the tokenizer libraries. All texts are made up for the test."""

import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from hearthstat.llm import token_counts, tokenizers

ODD = ["", " ", "a  b\n\n c   ", "l'été  ok’s 'S'll", "１２３ ٣٤ \U0001f600", "x<|endoftext|> y", "x\r\n\r\n\x00\x85y\t\t", "ab1" * 3000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_library(name):
    path = tokenizers.default_path(name)
    library, own = Tokenizer.from_file(path), tokenizers.encoder(path)
    rnd = random.Random(4)
    parts = ["a", "Bc", " ", "  ", "\n", "'s", "é", "１", "中", "-", "<|endoftext|>", "​", "9", " ", "ß", "　", "²"]
    for text in ODD + ["".join(rnd.choices(parts, k=rnd.randint(1, 15))) for _ in range(3000)]:
        assert own(text).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("run", [" ", "\n", "x"])
def test_run_of_two_million(run):
    path = tokenizers.default_path()
    library = Tokenizer.from_file(path)
    text = "start" + run * 2_000_000 + "<|endoftext|>"
    assert tokenizers.encoder(path)(text).tolist() == library.encode(text, add_special_tokens=False).ids
    library.encode_special_tokens = True
    assert tokenizers.encoder(path, special=False)(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_sentencepiece_ids():
    path = tokenizers.default_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert all(tokenizers.encoder(path)(t).tolist() == library.encode(t) for t in ODD)


def test_counts_and_cache(spark, tmp_path):
    path, cache = tokenizers.default_path(), str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    rows = [(i, t, 7) for i, t in enumerate(ODD)] + [(1, " ", 7), (None, "ab", 7), (90, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    want = sorted((i or -1, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows)
    for _ in range(2):
        got = token_counts.count_tokens(docs, path, cache)
        assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in got.collect()) == want
    assert spark.read.parquet(cache).count() == len({t or "" for _, t, _ in rows})  # each text was encoded once
    assert token_counts.count_tokens(docs.limit(0), path, os.path.join(cache, "new")).count() == 0
