"""Quality rules as a ledger of failure bits.

Every document is measured once and every rule evaluated once. The ledger keeps
the measurements and one bit per failed rule. A policy is a named, versioned
choice of rules, so applying another policy, or asking what a rule alone
removes, works on the bits and never reads the texts again.

Everything is a Spark SQL expression over one row; there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.llm import documents
from hearthstat.llm.columns import let
from hearthstat.session import materialize

_SHORT = 10_000  # windows that are told apart safely by the high part of their hashes
BLANK = r"[\x20\x09-\x0D]+"

# Rules by name, in the order of their bits. New rules go to the end, so stored ledgers stay readable.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "symbols": lambda: 5 * F.col("n_symbols") > F.col("n_words"),
    "repeated_lines": lambda: 2 * F.col("n_dup_lines") > F.col("n_lines"),
    "capitals": lambda: 2 * F.col("n_capitals") > F.col("word_chars"),
    "word_length": lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words")),
}
BASE = ("few_words", "repeated_words")
POLICIES = {"base-1": BASE, "prose-1": tuple(RULES)}


def _characters(text: Column, wanted: str) -> Column:
    return F.char_length(F.regexp_replace(text, f"[^{wanted}]+", ""))


def _repeat_words(words: Column, size: int = 3) -> Column:
    """Words inside windows of ``size`` words that occur twice or more.

    Windows are hashed and sorted, so equal ones meet and long texts take little
    more than linear time. Up to ``_SHORT`` windows, the low part of each hash is
    replaced by the window's place, which lets plain longs be sorted. In longer
    texts the part that is left could put another window between equal ones, so
    whole hashes are sorted there. Equality is always judged on whole hashes.
    """
    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(F.sort_array(places), start, lambda a, p: F.struct(
            (p + size).alias("end"), (a["n"] + size - F.greatest(a["end"] - p, F.lit(0))).alias("n")))["n"]

    def repeats(h: Column) -> Column:
        n = F.size(h)
        half = lambda x: F.shiftright(x, 1)
        marked = F.transform(h, lambda x, i: half(x) - F.pmod(half(x), n) + i)
        whole = F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.cast("long").alias("place")))
        places = (F.when(n <= _SHORT, F.transform(F.sort_array(marked), lambda x: F.pmod(x, n)))
                  .otherwise(F.transform(F.sort_array(whole), lambda x: x["place"])))

        def repeated(order: Column) -> Column:
            hash_at = lambda place: F.get(h, place.cast("int"))
            same = lambda x, i: F.coalesce(hash_at(x) == hash_at(F.get(order, i)), F.lit(False))
            return covered(F.filter(order, lambda x, i: same(x, i + 1) | same(x, i - 1)))

        return F.when(F.size(F.array_distinct(h)) == n, 0).otherwise(let(places, repeated))

    def windows(w: Column) -> Column:
        return let(F.transform(F.slice(w, 1, F.greatest(F.size(w) - size + 1, F.lit(0))),
                                lambda _, i: F.xxhash64(*[F.get(w, i + k) for k in range(size)])), repeats)

    return let(words, windows)


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements and failure bits of every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_lines, n_capitals and ``failed`` (bit k for the k-th rule of ``RULES``).
    Null and empty texts measure 0 and fail ``few_words``. Repeated rows get
    repeated results.
    """
    text = F.coalesce("text", F.lit(""))
    measured = docs.select("doc_id", text.alias("text"), F.array_remove(F.split(text, BLANK), "").alias("words"),
                           F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    measured = measured.select("doc_id", *[c.cast("long").alias(n) for n, c in {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": _characters(F.col("text"), "#*$%&|<>"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeat_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": _characters(F.col("text"), "A-Z"),
    }.items()])
    bits = [F.when(rule(), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def mask(policy: str | tuple[str, ...]) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in (POLICIES[policy] if isinstance(policy, str) else policy))


def passes(policy: str | tuple[str, ...]) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: (rule, n_failed, n_only), ``n_only`` counting documents no other rule removes."""
    chosen = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    seen = entries.groupBy(chosen.alias("failed")).agg(F.count("*").alias("n"))  # a row per combination of failures
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy]])
    hit = F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n"))
    only = F.when(F.col("failed") == F.col("bit"), F.col("n"))
    return (seen.select("failed", "n", F.inline(rules)).groupBy("rule")
            .agg(F.coalesce(F.sum(hit), F.lit(0)).alias("n_failed"), F.coalesce(F.sum(only), F.lit(0)).alias("n_only")))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger of every document with the verdicts of the base rules and of the policy for prose."""
    entries = ledger(documents.read(spark, data_dir))
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          (~passes("base-1")).alias("base_failed"), passes("prose-1").alias("kept"), "failed")


def rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many documents each rule of every policy removes, and how many it alone removes; ``any`` is the whole policy."""
    entries = materialize(spark, ledger(documents.read(spark, data_dir)).select("failed"), "failed-rules")

    def table(policy: str) -> DataFrame:
        whole = F.count_if(~passes(policy))
        rows = entries.agg(F.lit("any").alias("rule"), whole.alias("n_failed"), whole.alias("n_only"))
        return ablation(entries, policy).union(rows).select(F.lit(policy).alias("policy"), "rule", "n_failed", "n_only")

    return reduce(DataFrame.union, map(table, POLICIES))
