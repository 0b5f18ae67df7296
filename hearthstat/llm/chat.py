"""Conversations as marked-up training text that reads back exactly.

Each turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``. Every rendered turn is
parsed again at once; where the parser doesn't recover the source, because the
content holds control strings or looks escaped, that content is escaped until it
does. Turns are rendered where they lie; only finished text is shuffled.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.session import ship_package

START, STOP, BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"
# A control string begins with "<|". Escaping puts a backslash between the two, or one more where some stand already.
_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(STOP) + r"\n", re.S)


def escape(content: str) -> str:
    return _OPENING.sub(r"<\\\1|", content)


def unescape(content: str) -> str:
    return _ESCAPED.sub(r"<\1|", content)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text; ValueError if it isn't one."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn or "<|" in turn[1].replace(BREAK, "\n") or START in turn[2] or STOP in turn[2]:
            raise ValueError(f"no turn begins at character {at}")
        turns.append((unescape(turn[1].replace(BREAK, "\n")), unescape(turn[2])))
        at = turn.end()
    return turns


def render(role: str, text: str) -> str:
    """One formatted turn that parses back to ``role`` and ``text``."""
    safe_role, safe_text = escape(role).replace("\n", BREAK), escape(text)
    # As it is if it reads back so, else with more of it escaped until it does.
    for shown_role, shown_text in ((role, text), (role, safe_text), (safe_role, text), (safe_role, safe_text)):
        formatted = f"{START}{shown_role}\n{shown_text}{STOP}\n"
        try:
            if parse(formatted) == [(role, text)]:
                return formatted
        except ValueError:
            pass
    raise AssertionError("escaped content reads back")


def format_turns(conversations: DataFrame) -> DataFrame:
    """Every turn as formatted text: (conv_id, turn, role, text, formatted, loss_start, loss_end).

    A conversation's text is its ``formatted`` values in order of turn, role and
    text. The model learns from characters ``loss_start`` to ``loss_end`` of an
    assistant's turn; both are null for other roles. Null roles and texts count
    as empty; repeated rows are repeated turns and null turns come first.
    """
    def apply(batches):
        for batch in batches:
            formatted, first, last = [], [], []
            for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist()):
                formatted.append(render(role, text))
                learns = role == "assistant"
                first.append(formatted[-1].index("\n") + 1 if learns else None)
                last.append(len(formatted[-1]) - len(STOP) - 1 if learns else None)
            yield pa.record_batch([*batch.columns, pa.array(formatted, pa.string()), pa.array(first, pa.int64()),
                                   pa.array(last, pa.int64())],
                                  [*batch.schema.names, "formatted", "loss_start", "loss_end"])

    ship_package(conversations.sparkSession)
    turns = conversations.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    shape = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in turns.schema)
    return turns.mapInArrow(apply, f"{shape}, formatted string, loss_start long, loss_end long")


class _Digest:
    """What is read back from one conversation's formatted turns, kept as running digests."""

    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, formatted: str, first: int | None, last: int | None) -> None:
        for role, text in parse(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        if first is not None:
            learned = unescape(formatted[first:last])
            self.loss.update(learned.encode())
            self.loss_chars += len(learned)
        self.chars += len(formatted)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of every conversation as parsed from its formatted turns.

    Returns conv_id, n_turns, turns_sha256, loss_chars, loss_sha256 and
    formatted_chars. Turns stream through in order, so a conversation of any
    length takes the memory of one batch.
    """
    def apply(batches):
        current, digest, done = None, None, []

        def flush():
            rows = [(c, d.n_turns, d.turns.hexdigest(), d.loss_chars, d.loss.hexdigest(), d.chars) for c, d in done]
            done.clear()
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            types[0] = batch["conv_id"].type
            for conv_id, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, digest))
                    current, digest = conv_id, _Digest()
                digest.add(*turn)
            if done:
                yield flush()
        if digest is not None:
            done.append((current, digest))
            yield flush()

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    kind = formatted.schema["conv_id"].dataType.simpleString()
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        apply, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
