"""The rule ledger against direct measurement. All texts are made up for the test."""

import random
import re

from hearthstat.llm import quality_rules as rules


def measure(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_measures(spark):
    rnd = random.Random(3)
    parts = ["a", "b", "é", "word", "A#", "<|>", "\U0001f600", "\x85", "  "]
    texts = ["".join(rnd.choice(parts) + rnd.choice([" ", "\n", "\t", "\n\n", "\r\n"]) for _ in range(rnd.randint(0, 90)))
             for _ in range(300)] + [None, "", " \n ", "x " * 3000, " lead", "a b c a b c a b"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "a", ""), (0, texts[0], "")]
    got = rules.ledger(spark.createDataFrame(rows, "doc_id long, text string, words string")).collect()
    assert len(got) == len(rows)
    for r in got:
        text = "a" if r.doc_id is None else texts[r.doc_id]
        want = measure(text) if text != "x " * 3000 else (3000, 3000, 0, 0, 3000)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert (r.failed & rules.mask("base-1") != 0) == (want[0] < 50 or 100 * want[4] > 50 * want[0])


def test_repeats_in_long_texts(spark):
    unique = " ".join(f"u{i}" for i in range(30_000))
    texts = [unique, f"a b c d {unique} a b c d", f"{unique} u5 u6 u7 x"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.n_repeat_words) for r in rules.ledger(frame).collect()) == [(0, 0), (1, 8), (2, 6)]


def test_policies_and_ablation(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    rows = [(1, prose), (2, "short"), (3, prose.replace(" ", "## ")), (4, prose.upper()), (5, "SHORT")]
    entries = rules.ledger(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in entries.where(rules.passes("prose-1")).collect()) == [1]
    assert sorted(r.doc_id for r in entries.where(rules.passes("base-1")).collect()) == [1, 3, 4]
    got = {r.rule: (r.n_failed, r.n_only) for r in rules.ablation(entries, "prose-1").collect()}
    assert got == {"few_words": (2, 1), "repeated_words": (0, 0), "symbols": (1, 1), "repeated_lines": (0, 0),
                   "capitals": (2, 1), "word_length": (0, 0)}


def test_ablation_of_all_policies(spark, sf001):
    got = {(r.policy, r.rule): (r.n_failed, r.n_only) for r in rules.rule_ablation(spark, sf001).collect()}
    failed = [r.failed for r in rules.ledger(spark.read.parquet(f"{sf001}/documents.parquet")).select("failed").collect()]
    want = {}
    for policy, names in rules.POLICIES.items():
        bits = {n: rules.mask((n,)) for n in names}
        for n, bit in bits.items():
            others = sum(bits.values()) - bit
            want[policy, n] = (sum(f & bit > 0 for f in failed), sum(f & bit > 0 and not f & others for f in failed))
        removed = sum(f & sum(bits.values()) > 0 for f in failed)
        want[policy, "any"] = (removed, removed)
    assert got == want
