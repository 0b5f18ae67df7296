"""Different texts under one id, with hashes that agree in their last 23 bits. All texts are made up for the test."""

import corpus_pipeline
import xxhash
from hearthstat.llm import documents
from hearthstat.llm.contamination import contamination
from hearthstat.llm.repeated_passages import remove_repeated_passages
from pyspark.sql import functions as F

PASSAGE = " ".join(f"p{i}" for i in range(30))


def alike(one, other):
    """A text that starts with ``one`` and a text that starts with ``other`` whose hashes end alike."""
    end = lambda text: xxhash.xxh64_intdigest(text, 42) & ((1 << 23) - 1)
    ends = {end(f"{one} a{i}"): f"{one} a{i}" for i in range(20_000)}
    return next((ends[end(t)], t) for t in (f"{other} b{i}" for i in range(20_000)) if end(t) in ends)


def table(spark, *rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    last = F.xxhash64("text").bitwiseAND(F.lit((1 << 23) - 1))
    assert docs.where("doc_id is null").select(last).distinct().count() == 1
    return docs


def test_passages(spark):
    long, short = alike(" ".join(f"x{i}" for i in range(50)) + " " + PASSAGE, "short")
    docs = table(spark, (1, PASSAGE), (None, long), (None, short))
    got = {r.n_words: r.n_removed for r in remove_repeated_passages(docs, bits=22).collect()}
    assert got == {30: 0, 81: 30, 2: 0}


def test_contamination_and_dropped_rows(spark):
    hit, clean = alike(PASSAGE, "clean")
    docs = table(spark, (None, hit), (None, clean))
    bench = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    found = contamination(docs, bench, bits=21)
    assert {r.n_words: r.n_hit for r in found.collect()} == {31: 30, 2: 0}
    dropped = docs.where(F.col("text") == hit).select("doc_id", documents.text_mark(F.col("text")).alias("mark"))
    assert [r.text for r in corpus_pipeline._drop(docs, dropped).collect()] == [clean]
