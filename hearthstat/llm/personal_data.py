"""Personal data in texts: found by patterns, confirmed by checksums, weighed by context.

A regular expression proposes spans of each kind. Validators drop those that
can't be real: number ranges, digit counts, the Luhn checksum of card numbers and
the mod-97 checksum of bank accounts. Words close before a span raise its score.
Emails, addresses, cards and phone numbers that pass validation always stay;
bank accounts and secrets must also reach ``LEAST_SCORE``.

Everything is a Spark SQL expression over one row; there is no shuffle. Patterns
are written so that each character is tried from few starting points: runs are
matched possessively and only from their beginning.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.llm import documents
from hearthstat.llm.columns import let

LEAST_SCORE = 0.6
NEAR = 40  # characters before a span, on its line, that are searched for context words


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.ascii(F.substr(digits, -i, F.lit(1))) - 48
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def _card(span: Column) -> Column:
    return let(_digits(span), lambda d: F.when(F.char_length(d).between(13, 19), _luhn(d)).otherwise(False))


def _address(span: Column) -> Column:
    """Every part is at most 255; leading zeros don't count."""
    return F.forall(F.split(span, r"\."), lambda p: let(F.regexp_replace(p, "^0+(?=.)", ""), lambda n: F.when(
        F.char_length(n) <= 3, n.try_cast("int") <= 255).otherwise(False)))


def _account(span: Column) -> Column:
    """Mod-97: with the first four characters moved to the end and A-Z read as 10-35, the remainder is 1."""
    def check(moved: Column) -> Column:
        def add(rest: Column, i: Column) -> Column:
            code = F.ascii(F.substr(moved, i, F.lit(1)))
            return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

        return F.aggregate(F.sequence(F.lit(1), F.char_length(moved)), F.lit(0), add) == 1

    plain = F.replace(span, F.lit(" "), F.lit(""))
    return let(F.concat(F.substring(plain, 5, 60), F.substring(plain, 1, 4)), check)


@dataclass(frozen=True)
class Kind:
    """``hint`` is a cheap pattern that every text with such a span matches."""

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column]
    context: str
    score: float
    always: bool = True


_LOCAL = "[A-Za-z0-9._%+-]"
KINDS = (
    # A match begins where its run of characters begins, or where the previous match has cut that run.
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda s: F.lit(True), "mail|contact|write", 0.9),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _address, r"\bip\b|address|host|server", 0.7),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _card, "card|visa|credit|pay", 0.8),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", lambda s: F.char_length(_digits(s)).between(9, 15),
         "phone|call|tel|mobile|fax", 0.8),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         "[A-Z]{2}[0-9]{2}", _account, "iban|account|bank", 0.8, always=False),
    Kind("secret", r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{16,}+", "[0-9]",
         lambda s: F.lit(True), "password|passwd|secret|token|key|credential", 0.3, always=False),
)
BASE = tuple(k.name for k in KINDS if k.always)
SPAN = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"


def _running_total(steps: Column, block: int = 256) -> Column:
    """Cumulative sums of an array, built in blocks that are joined once at the end, so no long array is copied per item.

    ``steps`` must be a variable: it is read once a block.
    """
    def extend(items: Column, start: Column) -> Column:
        return F.aggregate(items, start, lambda a, x: F.struct(
            (a["total"] + x).alias("total"), F.concat(a["out"], F.array(a["total"] + x)).alias("out")))

    none = F.array().cast("array<bigint>")
    first = F.struct(F.lit(0).cast("bigint").alias("total"), F.array().cast("array<array<bigint>>").alias("out"))
    return F.flatten(F.aggregate(F.sequence(F.lit(1), F.size(steps), F.lit(block)), first, lambda a, at: let(
        extend(F.slice(steps, at, block), F.struct(a["total"].alias("total"), none.alias("out"))),
        lambda b: F.struct(b["total"].alias("total"), F.concat(a["out"], F.array(b["out"])).alias("out"))))["out"])


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, from the matches and the text between them."""
    def placed(found: Column, between: Column) -> Column:
        lengths = F.transform(found, lambda m, i: (F.char_length(m) + F.char_length(F.get(between, i))).cast("bigint"))

        def described(ends: Column) -> Column:
            def one(m: Column, i: Column) -> Column:
                before = F.lower(F.substring_index(F.right(F.get(between, i), F.lit(NEAR)), "\n", -1))
                score = F.lit(kind.score) + F.when(before.rlike(kind.context), 0.4 * (1 - F.lit(kind.score)) if kind.always
                                                   else F.lit(0.4)).otherwise(0.0)
                if kind.name == "secret":  # access keys of this form say themselves what they are
                    score = score + F.when(m.rlike("^AKIA[0-9A-Z]{16}$"), 0.4).otherwise(0.0)
                return F.struct(F.lit(kind.name).alias("kind"), (F.get(ends, i) - F.char_length(m)).alias("start"),
                                F.get(ends, i).alias("end"), F.least(score, F.lit(1.0)).alias("score"), kind.valid(m).alias("valid"))

            return F.filter(F.transform(found, one),
                            lambda s: s["valid"] & (F.lit(kind.always) | (s["score"] >= LEAST_SCORE)))

        return F.transform(let(let(lengths, lambda steps: _running_total(steps)), described), lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score")))

    none = F.array().cast(SPAN)
    return F.when(text.rlike(kind.hint), let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, let(F.split(text, kind.pattern, -1), lambda between: placed(found, between)))
        .otherwise(none))).otherwise(none)


def spans(text: Column) -> Column:
    """All confirmed spans of a text: kind, start and end (characters, end exclusive) and score, by kind, then start."""
    text = F.coalesce(text, F.lit(""))
    return F.when(text.rlike("[0-9@]"), F.concat(*[_spans(text, kind) for kind in KINDS])).otherwise(F.array().cast(SPAN))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every document. Null texts count as empty; repeated rows get repeated results."""
    return docs.select("doc_id", spans(F.col("text")).alias("spans"))


def redacted(text: Column) -> Column:
    """The text with each stretch of personal data replaced by its kind, such as ``<EMAIL>``. Null stays null.

    No span crosses a line break, so each line is rewritten by itself.
    """
    def rewrite(line: Column) -> Column:
        def cut(found: Column) -> Column:
            start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
            kept = lambda a, s: F.concat(a["out"], F.substr(line, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int")),
                                         F.lit("<"), F.upper(s["kind"]), F.lit(">"))
            done = F.aggregate(F.array_sort(F.transform(found, lambda s: F.struct(
                s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))), start, lambda a, s: F.struct(
                F.greatest(a["at"], s["end"]).alias("at"), F.when(s["start"] >= a["at"], kept(a, s)).otherwise(a["out"]).alias("out")))
            return let(done, lambda d: F.concat(d["out"], F.substr(line, (d["at"] + 1).cast("int"))))

        return F.when(line.rlike("[0-9@]"), let(spans(line), lambda found: F.when(F.size(found) > 0, cut(found))
                                                 .otherwise(line))).otherwise(line)

    return F.when(text.rlike("[0-9@]"), F.array_join(F.transform(F.split(text, "\n", -1), rewrite), "\n")).otherwise(text)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    def joined(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(name: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    found = find_personal_data(documents.read(spark, data_dir))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *[count(name) for name in BASE],
                        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
