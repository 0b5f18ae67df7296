"""Approximate aggregates against exact brute force, and a stream resumed after a stop."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb

from pyspark.sql import functions as F

from hearthstat.operators.boosting import BoosterParams
from hearthstat.plans.assessments import build_approx_distinct, build_approx_quantiles
from hearthstat.plans.features import DAILY_FEATURES, build_daily_indicator_features, complete_rows
from hearthstat.plans.housing import build_extracted_stats, build_history_merge
from hearthstat.plans.models import MODEL_SCHEMA, build_pressure_scores, fit_full_models
from hearthstat.sources.tables import SCHEMAS, read_table
from hearthstat.sources.tickers import clean_closes
from hearthstat.streaming.closes import CLOSE_SCHEMA, current_closes, maintain_closes
from hearthstat.streaming.common import compact, read_batches, write_batch
from hearthstat.streaming.pages import extract_new_pages, merged_housing, processed_documents
from hearthstat.streaming.scores import PANEL_SCHEMA, current_scores, score_arriving_days


def test_approx_distinct_parcels_within_bounds(spark, sf001):
    got = {(r.market, r.roll_year): (r.rows, r.parcels)
           for r in build_approx_distinct(read_table(spark, sf001, "parcel_assessments")).collect()}
    exact = duckdb.sql(f"""SELECT market, roll_year, count(*), count(DISTINCT parcel_id)
        FROM '{os.path.join(sf001, "parcel_assessments.parquet")}' GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for market, year, rows, parcels in exact:
        g_rows, g_parcels = got[(market, year)]
        assert g_rows == rows
        if parcels < 100:
            assert g_parcels == parcels
        else:
            assert abs(g_parcels - parcels) <= 0.05 * parcels


def test_approx_quantiles_rank_error(spark, sf001):
    path = os.path.join(sf001, "parcel_assessments.parquet")
    values = {}
    for market, year, v in duckdb.sql(f"""SELECT DISTINCT * FROM '{path}'
            WHERE assessment_class = 'RE' AND re_assessed_value > 50000""").select(
            "market, roll_year, re_assessed_value").fetchall():
        values.setdefault((market, year), []).append(v)
    got = build_approx_quantiles(read_table(spark, sf001, "parcel_assessments")).collect()
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[(r.market, r.roll_year)])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_compacted_batches_read_the_same(spark):
    folder = tempfile.mkdtemp(prefix="batches-") + "/rows"
    schema = CLOSE_SCHEMA
    rows = [[("T", dt.date(2020, 1, 1 + i), float(i))] for i in range(6)]
    for i, part in enumerate(rows):
        write_batch(spark.createDataFrame(part, schema), folder, i)
        compact(spark, folder, schema, least=2)
    assert len(os.listdir(f"{folder}-compacted")) == 3
    assert sorted((r.close, r.batch_id) for r in read_batches(spark, folder, schema).collect()) == [(float(i), i) for i in range(6)]


def test_close_stream_resumes_and_matches_batch(spark):
    base = tempfile.mkdtemp(prefix="closes-stream-")
    t = dt.datetime
    # Made-up fetches: a restatement and a late row arrive in the second landing.
    first = [("T", dt.date(2020, 1, 1), 10.0, t(2020, 1, 2)), ("T", dt.date(2020, 1, 2), None, t(2020, 1, 3)),
             ("U", dt.date(2020, 1, 1), 5.0, t(2020, 1, 2))]
    second = [("T", dt.date(2020, 1, 1), 12.0, t(2020, 2, 1)), ("T", dt.date(2019, 12, 31), 9.0, t(2020, 2, 1)),
              ("U", dt.date(2020, 1, 1), None, t(2020, 3, 1))]
    schema = SCHEMAS["ticker_closes"]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{base}/landing/part-0")
    maintain_closes(spark, f"{base}/landing", f"{base}/table", f"{base}/ck")
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{base}/landing/part-1")
    maintain_closes(spark, f"{base}/landing", f"{base}/table", f"{base}/ck")
    got = {(r.ticker, r.trade_date): r.close for r in current_closes(spark, f"{base}/table").collect()}
    want = {(r.ticker, r.trade_date): r.close
            for r in clean_closes(spark.createDataFrame(first + second, schema)).collect()}
    assert got == want
    assert got[("T", dt.date(2020, 1, 1))] == 12.0 and got[("U", dt.date(2020, 1, 1))] == 5.0


CITY_PAGE = ("CITY OF ASHFORD DETACHED MONTHLY\nTotal Sales 10 12\nNew Listings 20 22\nInventory 5 6\nDays on Market 30 31\n"
             "Benchmark Price $700,000 $710,000\nMedian Price $690,000 $695,000\nAverage Price $701,000 $705,000")
DISTRICT_PAGE = ("DETACHED\nCity Centre 10 12 80% 30 2.5 $650,000 1.0% 0.1%\nTOTAL CITY 10 12 80% 30 2.5 $600,000 1.0% 0.1%")


def test_document_stream_equals_batch(spark):
    """Made-up pages: a document split over two files, and a later fetch that lacks the district page."""
    base = tempfile.mkdtemp(prefix="pages-stream-")
    page = lambda doc, no, text, day: (doc, "Ashford", dt.date(2025, 1, 1), "u", no, text, 20_000, "%PDF-", dt.datetime(2025, 2, day))
    files = [[page(1, 1, "cover", 1)], [page(1, 2, DISTRICT_PAGE, 1), page(1, 1, "cover", 1)], [page(2, 3, CITY_PAGE, 9)]]
    schema = SCHEMAS["stats_pages"]
    history = spark.createDataFrame([], SCHEMAS["housing_stats"])
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/landing/part-{i}")
        extract_new_pages(spark, f"{base}/landing", f"{base}/state", f"{base}/ck")
    got = merged_housing(spark, history, f"{base}/state").collect()
    pages = spark.createDataFrame([p for f in files for p in f], schema).distinct()
    assert sorted(got) == sorted(build_history_merge(history, build_extracted_stats(pages)).collect())
    assert {(r.district, r.benchmark_price) for r in got} == {("City Centre", 650_000.0), ("City", 600_000.0)}
    assert sorted(processed_documents(spark, f"{base}/state").collect()) == [(1, True), (2, True)]


def test_score_stream_equals_batch(spark):
    """Made-up measures: oil arrives before the rates of the same days, and one day arrives late."""
    base = tempfile.mkdtemp(prefix="scores-stream-")
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)
    rows = [("M", day(i), *[50.0 + (i * (k + 3)) % 17 for k in range(6)]) for i in range(260)]
    schema = PANEL_SCHEMA
    panel = spark.createDataFrame(rows, schema)
    feats = build_daily_indicator_features(panel).withColumn("y", F.col("oil_7d") - F.col("bond_30d"))
    fitted = spark.createDataFrame(fit_full_models(complete_rows(feats, DAILY_FEATURES, "y"), "daily", DAILY_FEATURES, "y",
                                                   BoosterParams(n_trees=5)).collect(), MODEL_SCHEMA)
    late = rows.pop(40)
    files = [rows[:150], [(*r[:3], *[None] * 5) for r in rows[150:200]], [(*r[:2], None, *r[3:]) for r in rows[150:200]],
             rows[200:], [late]]
    for i, part in enumerate(files):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{base}/landing/part-{i}")
        score_arriving_days(spark, f"{base}/landing", fitted, f"{base}/state", f"{base}/ck")
    got = {r.date: r.housing_pressure_score for r in current_scores(spark, f"{base}/state").collect()}
    want = {r.date: r.housing_pressure_score for r in build_pressure_scores(feats, panel, fitted).collect()}
    assert got.keys() == want.keys() and all(abs(got[d] - want[d]) < 1e-9 for d in want)
    last = [r.date for r in spark.read.parquet(f"{base}/state/scores/batch_id=4").collect()]
    assert min(last) == day(40) and max(last) == day(129)  # the late day and the 89 rows after it
