"""Tables maintained from streams against the same rows taken at once. All parcels and articles are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from hearthstat.sources.tables import SCHEMAS
from hearthstat.streaming import parcels, stories


def land(spark, rows, schema, folder, files, first=0):
    for i in range(files):
        spark.createDataFrame(rows[i::files] if files > 1 else rows, schema).coalesce(1).write.parquet(f"{folder}/part-{first + i:03d}")


def parcel_rows(rnd, n):
    """Rows of few parcels, restated often: other values, classes, markets and names."""
    rows = []
    for i in range(n):
        rows.append((rnd.randrange(25), rnd.choice([2020, 2021]), rnd.choice("AB"), rnd.choice([None, "C1"]), rnd.choice([None, "Hill", "HILL"]),
                     rnd.choice(["RE", "RE", "RE", "NR"]), rnd.choice([None, 50000.0, 60000.25, 100000.0, 300000.5]), "street",
                     dt.datetime(2022, 1, 1) + dt.timedelta(hours=i)))
    rnd.shuffle(rows)
    return rows + rows[:10]


def summaries(rows, key):
    latest = {}
    for r in sorted(rows, key=lambda r: r[8]):
        latest[r[0], r[1]] = r
    groups = defaultdict(list)
    for r in latest.values():
        if r[5] == "RE" and (r[6] or 0) > 50000:
            groups[tuple(r[i] for i in key)].append(r[6])
    return {k: (sum(v), len(v), float(round(sum(v) / len(v)))) for k, v in groups.items()}


def test_parcel_summaries(spark, tmp_path):
    rows = parcel_rows(random.Random(3), 240)
    base = str(tmp_path)
    run = lambda: parcels.maintain_parcel_summaries(spark, f"{base}/landing", f"{base}/table", f"{base}/checkpoint", max_files_per_batch=2)
    land(spark, rows[:120], SCHEMAS["parcel_assessments"], f"{base}/landing", 3)
    run()
    land(spark, rows[120:], SCHEMAS["parcel_assessments"], f"{base}/landing", 3, first=3)
    run()
    for name, key in {"communities": (2, 1, 3, 4), "markets": (2, 1)}.items():
        got = {tuple(r)[:-3]: tuple(r)[-3:] for r in parcels.current_summary(spark, f"{base}/table", name).collect()}
        assert got == summaries(rows, key)

    # A late row of one parcel leaves the stored groups of other places as they are.
    before = spark.read.parquet(f"{base}/table/markets").count()
    late = [(999, 2020, "A", "C1", "Hill", "RE", 90000.0, "street", dt.datetime(2023, 1, 1))]
    land(spark, late, SCHEMAS["parcel_assessments"], f"{base}/landing", 1, first=6)
    run()
    assert spark.read.parquet(f"{base}/table/markets").count() == before + 1


def feed(items):
    listed = "".join(f"<item><title>{t}</title><link>{link}</link><description>d</description><pubDate>{pub:%a, %d %b %Y %H:%M:%S}</pubDate></item>"
                     if pub else f"<item><title>{t}</title><link>{link}</link><description>d</description><pubDate>soon</pubDate></item>"
                     for t, link, pub in items)
    return f'<?xml version="1.0"?><rss version="2.0"><channel>{listed}</channel></rss>'


def brute_force_runs(fetches):
    items = defaultdict(list)
    for source, at, listed in fetches:
        for title, link, pub in listed:
            pub = pub or at
            if pub >= at - dt.timedelta(14):
                items[title].append((pub, link, source))
    runs = set()
    for title, found in items.items():
        found.sort()
        groups = [[found[0]]]
        for item in found[1:]:
            if item[0] - groups[-1][-1][0] > dt.timedelta(14):
                groups.append([])
            groups[-1].append(item)
        runs |= {(title, g[0][0], g[-1][0], len({i[1] for i in g}), len({i[2] for i in g})) for g in groups}
    return runs


@pytest.mark.parametrize("per_batch", [1, 3])
def test_story_runs(spark, tmp_path, per_batch):
    rnd = random.Random(11)
    fetches = []
    for i in range(40):
        at = dt.datetime(2025, 1, 1) + dt.timedelta(days=5 * i, hours=6)
        listed = [(rnd.choice("PQRSTU") + " story", f"http://x/{rnd.randrange(30)}",
                   rnd.choice([None, *[at - dt.timedelta(days=rnd.randrange(20), hours=rnd.randrange(3)) for _ in range(6)]])) for _ in range(3)]
        fetches.append((rnd.choice(["one", "two", "three"]), at, listed))
    rows = [(i, source, "u", at, 200, feed(listed)) for i, (source, at, listed) in enumerate(fetches)]
    rules = spark.createDataFrame([("three", "story")], "source string, keyword string")
    base = str(tmp_path)
    for half in (rows[:20], rows[20:]):
        for r in range(0, 20, 5):
            land(spark, half[r:r + 5], SCHEMAS["feed_payloads"], f"{base}/landing", 1, first=half[r][0])
        stories.follow_stories(spark, f"{base}/landing", rules, f"{base}/table", f"{base}/checkpoint", max_files_per_batch=per_batch)
    assert {tuple(r) for r in stories.story_runs(spark, f"{base}/table").collect()} == brute_force_runs(fetches)
    # Runs that can't grow any more are no longer read.
    oldest = min(r.last_pub for r in stories.open_runs(spark, f"{base}/table").collect())
    assert oldest >= fetches[-1][1] - dt.timedelta(28)
