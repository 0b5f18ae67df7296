"""Held-out accuracy of the language and quality models on made-up texts, and their answers for odd rows."""

import random

import numpy as np

from hearthstat.llm import language, quality

SYLLABLES = {"aa": "ka lo mi tu re".split(), "bb": "schn ücht ber ung eit".split(), "cc": "eau oui çon ère ois".split()}


def text_in(name, rnd, n=None):
    return " ".join("".join(rnd.choice(SYLLABLES[name]) for _ in range(rnd.randint(1, 4)))
                    for _ in range(n or rnd.randint(3, 120)))


def test_languages(spark):
    rnd = random.Random(1)
    names = [rnd.choice(list(SYLLABLES)) for _ in range(900)]
    rows = [(i, text_in(n, rnd), n if i < 600 else None, "clash") for i, n in enumerate(names)]
    rows += [(900, None, None, ""), (901, "", None, ""), (902, "12 !?", None, ""), (None, "ka lo", None, ""),
             (903, "Ξένη γλώσσα που δεν έχει δει", None, ""), (904, text_in("bb", rnd, 200_000), None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(3)
    got = {r.doc_id: r for r in language.identify(docs, language.fit(docs)).collect()}
    right = sum(got[i].lang_pred == names[i] for i in range(600, 900))
    assert right >= 297
    assert sum(got[i].accepted for i in range(600, 900)) >= 297
    for odd in (900, 901, 902):
        assert (got[odd].lang_pred, got[odd].score, got[odd].accepted) == ("und", 0.0, False)
    assert not got[903].accepted
    assert got[904].lang_pred == "bb" and len(got) == len(rows)
    assert language.identify(docs.limit(0), language.fit(docs.limit(0))).count() == 0


def test_third_language_is_rejected():
    rnd = random.Random(3)
    names = [rnd.choice(["aa", "bb"]) for _ in range(400)]
    texts = [text_in(n, rnd, 80) for n in names]
    model = language.train([t.encode() for t in texts], names)
    accepted = lambda text: model.probabilities(model.scores(np.frombuffer(text.encode(), np.uint8))).max() >= model.threshold
    assert all(map(accepted, texts))
    assert sum(accepted(text_in(n, rnd, 80)) for n in names) >= 396
    assert not any(accepted(text_in("cc", rnd, 80)) for _ in range(100))


def test_quality(spark):
    rnd = random.Random(2)
    spoil = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", "### "), lambda t: (t.split()[0] + " ") * 50]
    marks = [int(rnd.random() < 0.7) for _ in range(900)]
    texts = [text_in("aa", rnd) if good else rnd.choice(spoil)(text_in("aa", rnd, 30)) for good in marks]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, " "), (None, "ka lo mi")], "doc_id long, text string")
    labels = spark.createDataFrame([*enumerate(marks[:500]), (None, 1), (1, marks[1]), (899, None)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.scored(docs, quality.fit(docs, labels)).collect()}
    assert sum((got[i] >= 0.3) == bool(marks[i]) for i in range(500, 900)) >= 392
    assert got[900] == got[901] == 0 and all(0 <= s <= 1 for s in got.values()) and len(got) == 903
    assert quality.scored(docs.limit(0), quality.fit(docs, labels.limit(0))).count() == 0
