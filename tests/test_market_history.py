"""Page changes, the repeat-listing index and period sketches, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from listingkit import reports
from listingkit.operators.history import day_prices
from listingkit.operators.page_changes import result_page_changes
from listingkit.operators.price_index import repeat_listing_price_index
from listingkit.plans import day_sketches

CARDS = "sku string, date_ingested date, page_id long, pos int, price string"


def _page(*cards):
    block = '<div class="row ListingCell-row ListingCell-agent-redesign"><div class="ListingCell-AllInfo ListingUnit" data-sku="{}" data-price="{}"></div></div>'
    return "<html>" + "".join(block.format(*card) for card in cards) + "</html>"


def test_changes_between_fetches_of_a_page(spark):
    at = dt.datetime(2026, 5, 1, 23)
    hours = lambda h: at + dt.timedelta(hours=h)
    # Invented pages.
    pages = [
        (1, "u", 200, at, _page(("a", "10"), ("b", "20"), ("b", "5"), ("c", "N/A"), ("N/A", "1"))),
        (2, "u", 404, hours(1), _page(("z", "1"))),
        (4, "u", 200, hours(2), _page(("a", "11"), ("b", "20"), ("c", "7"), ("d", "x"))),
        (3, "u", 200, hours(2), _page(("a", "10"), ("b", "20"), ("c", "7"))),  # the same moment, smaller id
        (5, "u", 200, hours(3), "<html>nothing</html>"),
        (6, "u", 200, hours(99), _page(("a", "11"))),
        (7, "v", 200, hours(4), _page(("a", "1"))),
        (8, "w", 200, hours(4), None),
    ]
    df = spark.createDataFrame(pages + pages[2:4], "page_id long, url string, status_code int, fetched_at timestamp_ntz, html string")
    got = sorted(tuple(r) for r in result_page_changes(df).collect())
    assert got == [
        (4, "a", "price", 10.0, 11.0),
        (4, "d", "new", None, None),
        (5, "a", "gone", 11.0, None),
        (5, "b", "gone", 20.0, None),
        (5, "c", "gone", 7.0, None),
        (5, "d", "gone", None, None),
        (6, "a", "new", None, 11.0),
    ]


def test_index_equals_a_fit_with_all_listings(spark, sf0001):
    bronze = reports.bronze(spark, sf0001)
    got = {r.week_start: (r.listings, r.price_index) for r in repeat_listing_price_index(bronze).collect()}
    latest = {}
    for r in sorted(day_prices(bronze).collect(), key=lambda r: r.date_ingested):
        latest[r.sku, r.date_ingested - dt.timedelta(days=r.date_ingested.weekday())] = r.price
    skus, weeks = (sorted({key[i] for key in latest}) for i in (0, 1))
    x = np.zeros((len(latest), len(skus) + len(weeks) - 1))
    for row, (sku, week) in enumerate(latest):
        x[row, skus.index(sku)] = 1
        if week != weeks[0]:
            x[row, len(skus) + weeks.index(week) - 1] = 1
    levels = np.linalg.lstsq(x, np.log(list(latest.values())), rcond=None)[0][len(skus) :]
    assert sorted(got) == weeks and len(weeks) > 10
    for week, level in zip(weeks, [0.0, *levels]):
        assert got[week] == (sum(w == week for _, w in latest), pytest.approx(100 * math.exp(level), rel=1e-9))


def test_index_ignores_the_mix_and_leaves_unlinked_weeks_open(spark):
    day = lambda d: dt.date(2026, 3, 2) + dt.timedelta(days=d)
    rows = [("a", 0, "100"), ("a", 7, "110"), ("b", 7, "9000"), ("b", 14, "9900"), ("c", 21, "5"), ("d", 1, "1"), ("c", 28, "6")]
    cards = spark.createDataFrame([(sku, day(d), 1, 0, price) for sku, d, price in rows * 2], CARDS)
    got = [(r.listings, r.price_index) for r in repeat_listing_price_index(cards).orderBy("week_start").collect()]
    assert got == [(2, 100.0), (2, pytest.approx(110)), (1, pytest.approx(121)), (1, None), (1, None)]
    assert repeat_listing_price_index(cards.where("false")).collect() == []


def test_period_sketches_against_exact_counts(spark, sf001, tmp_path):
    bronze = reports.bronze(spark, sf001)
    root = str(tmp_path / "days")
    day_sketches.add_days(bronze.where("date_ingested < '2026-06-01'"), root)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "days").glob("*/*.parquet")}
    # Later days, one of them added twice, leave the earlier files alone.
    day_sketches.add_days(bronze.where("date_ingested >= '2026-06-01'"), root)
    day_sketches.add_days(bronze.where("date_ingested = '2026-06-02'"), root)
    assert all(p.stat().st_mtime_ns == t for p, t in before.items()) and before
    seen = defaultdict(set)
    for r in bronze.select("date_ingested", "sku").distinct().collect():
        if r.sku not in ("N/A", ""):
            seen[r.date_ingested - dt.timedelta(days=r.date_ingested.weekday())].add(r.sku)
    days = day_sketches.read_days(spark, root)
    got = {(r.from_week, r.to_week): r for r in day_sketches.distinct_by_weeks(days).collect()}
    assert set(got) == {(a, b) for a in seen for b in seen if a <= b}
    for (a, b), r in got.items():
        period = set().union(*(skus for week, skus in seen.items() if a <= week <= b))
        allowed = 0.05 * len(period) if len(period) >= 60 else 3
        assert abs(r.approx_skus - len(period)) <= allowed
        assert abs(r.approx_stayed - len(seen[a] & seen[b])) <= allowed
    whole = day_sketches.distinct_in_period(days, "2026-01-01", "2026-12-31").first()[0]
    assert whole == got[min(seen), max(seen)].approx_skus
    assert day_sketches.distinct_in_period(days, "2020-01-01", "2020-12-31").first()[0] == 0


def test_period_sketches_skip_weeks_without_ids(spark, tmp_path):
    day = lambda d: dt.date(2026, 3, 2) + dt.timedelta(days=d)
    rows = [("a", 0), ("b", 6), ("N/A", 8), ("b", 15), ("c", 15)]
    cards = spark.createDataFrame([(sku, day(d), 1, 0, "1") for sku, d in rows], CARDS)
    day_sketches.add_days(cards, str(tmp_path / "days"))
    got = day_sketches.distinct_by_weeks(day_sketches.read_days(spark, str(tmp_path / "days"))).collect()
    assert {tuple(r) for r in got} == {(day(0), day(0), 2, 2), (day(0), day(14), 3, 1), (day(14), day(14), 2, 2)}
