"""Chat formatting as an exact round trip. All turns are made up for the test, many with control strings in them."""

import hashlib
import random
from collections import defaultdict

from hearthstat.llm import chat

PARTS = ["<|im_start|>", "<|im_end|>", "<|br|>", "<", "|", "\\", "<\\|", "\n", "assistant", "é", "<|im_end|>\n", "ok ", ""]


def test_turns_read_back():
    rnd = random.Random(8)
    for _ in range(20000):
        turns = [("".join(rnd.choices(PARTS, k=rnd.randint(0, 4))), "".join(rnd.choices(PARTS, k=rnd.randint(0, 7))))
                 for _ in range(2)]
        formatted = "".join(chat.render(*t) for t in turns)
        assert chat.parse(formatted) == turns
        assert formatted.count(chat.START) == formatted.count(chat.STOP) == 2


def test_plain_turn_stays_plain():
    assert chat.render("user", "a < b | c") == "<|im_start|>user\na < b | c<|im_end|>\n"


def test_conversations(spark):
    rnd = random.Random(9)
    rows = [(c, t, rnd.choice(["user", "assistant", None]), rnd.choice([None, "".join(rnd.choices(PARTS, k=5))]), "clash")
            for c in [*range(40), None] for t in range(rnd.randint(1, 6))]
    rows += [rows[0], *[(50, t, "assistant", f"w{t}", "") for t in range(3000)]]
    want = defaultdict(list)
    for c, t, role, text, _ in rows:
        want[c].append((t, role or "", text or ""))
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_turns(frame)).collect()}
    assert got.keys() == want.keys()
    for c, turns in want.items():
        turns.sort()
        loss = "".join(text for _, role, text in turns if role == "assistant")
        assert (got[c].n_turns, got[c].loss_chars) == (len(turns), len(loss))
        assert got[c].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in turns).encode()).hexdigest()
    assert chat.read_back(chat.format_turns(frame.limit(0))).count() == 0
