"""The corpus pipeline's stages on made-up documents, each planted for one stage."""

import random

import corpus_pipeline
from hearthstat.llm.fingerprints import fingerprint

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def test_stages(spark, tmp_path):
    rnd = random.Random(4)
    syllables = {"aa": "ka lo mi tu re".split(), "bb": "schn ber ung eit tz".split()}
    prose = lambda lang: " ".join("".join(rnd.choices(syllables[lang], k=rnd.randint(1, 4))) for _ in range(80))
    rows = [[i, prose(lang), lang] for i, lang in enumerate(rnd.choices(["aa", "bb"], k=200))]
    item = prose("aa")
    rows += [[200, "12 34 !!", None], [201, None, None], [202, rows[3][1], None], [203, rows[3][1] + " ", "aa"],
             [204, rows[5][1] + " " + item, "aa"], [205, rows[9][1].replace(" ", " ka.lo@mi.tu ", 1), "aa"], [7, rows[7][1], "aa"],
             # An id given to three texts: its own, a copy of another document's and one from the benchmark.
             [11, rows[5][1], "aa"], [11, rows[6][1] + " " + item, "aa"]]
    assert fingerprint(rows[9][1].encode(), 3) != fingerprint(rows[205][1].encode(), 3)
    docs = spark.createDataFrame([(*r, "s", len(r[1] or ""), "clash") for r in rows], COLUMNS)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    left, dropped = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, left, str(tmp_path))
        assert after.schema.names == docs.schema.names
        before_ids, after_ids = (sorted(r.doc_id for r in x.select("doc_id").collect()) for x in (left, after))
        dropped[name] = set(before_ids) - set(after_ids)
        left = after
    assert dropped == {"language": {200, 201}, "near_duplicates": {202, 203}, "contamination": {204}, "personal_data": set()}
    assert sorted(r.doc_id for r in left.select("doc_id").collect()) == [*range(200), 205]
    text = {r.doc_id: r.text for r in left.collect()}
    assert "<EMAIL>" in text[205] and "@" not in text[205]
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == 201
