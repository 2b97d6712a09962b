"""Weekly reports and the yield of searches against plain Python. All listings and prices are made up."""

import datetime as dt
import random
from collections import defaultdict
from statistics import median

import pytest

from tests.pages import UTC
from vitrine.plans import market as M
from vitrine.plans import weekly as W

WEEK = dt.timedelta(days=7)
MONDAY = dt.datetime(2026, 3, 2, tzinfo=UTC)


def week_of(at):
    return MONDAY + (at - MONDAY) // WEEK * WEEK


@pytest.fixture(scope="module")
def made():
    """Sightings, versions and detail fetches; some fall exactly on a Monday's first instant."""
    r = random.Random(14)
    moments = [MONDAY + dt.timedelta(hours=12 * i) for i in range(80)]
    seen, history, fetches = [("", MONDAY), ("", moments[-1])], [], [("", MONDAY), ("gone", MONDAY)]
    for uid in map(str, range(40)):
        times = sorted(r.sample(moments[:70], r.randint(1, 6)))
        seen += [(uid, at) for at in times]
        for no, at in enumerate(times[: r.randint(0, 6)], 1):
            history.append((uid, no, at, r.choice([None, 0.0, 100.0, 250.0, 400.0]), r.choice(["SP", "RJ", "", None]), r.choice(["A", None])))
        fetches += [(uid, at) for at in r.sample(moments, r.choice([0, 1, 2]))]
    return seen, history, fetches, {str(i): r.choice(["rent", "sale", None]) for i in range(30)}


def frames(spark, made):
    seen, history, fetches, deals = made
    return (
        spark.createDataFrame(seen, "uid string, seen_at timestamp"),
        spark.createDataFrame(history, "uid string, version_no int, scraped_date timestamp, price double, uf string, municipality string"),
        spark.createDataFrame(fetches, "uid string, fetched_at timestamp"),
        spark.createDataFrame(list(deals.items()), "uid string, deal string"),
    )


def active_weeks(seen):
    """(uid, week, first week, last week) of every listing."""
    times = defaultdict(list)
    for uid, at in seen:
        if uid:
            times[uid].append(at)
    for uid, found in times.items():
        first, last = week_of(min(found)), week_of(max(found))
        for i in range((last - first) // WEEK + 1):
            yield uid, first + i * WEEK, first, last


def test_market_flow(spark, made):
    seen, history, _, deals = made
    groups = defaultdict(list)
    weeks = list(active_weeks(seen))
    final = max(last for *_, last in weeks)
    for uid, week, first, last in weeks:
        mine = [v for v in history if v[0] == uid]
        place = mine[-1][4:] if mine else (None, None)
        price = next((v[3] for v in reversed(mine) if v[2] <= week + WEEK), None)
        groups[week.date(), *place, deals.get(uid)].append((price, first == week, last == week, week == final))
    expected = set()
    for key, rows in groups.items():
        prices = [p for p, *_ in rows if p]
        gone = None if rows[0][3] else sum(x[2] for x in rows)
        expected.add((*key, len(rows), sum(x[1] for x in rows), gone, median(prices) if prices else None))
    seen_df, history_df, _, deals_df = frames(spark, made)
    assert {tuple(x) for x in W.market_flow(seen_df, history_df, deals_df).collect()} == expected


def test_stale_details(spark, made):
    seen, history, fetches, _ = made
    groups = defaultdict(list)
    for uid, week, _, _ in active_weeks(seen):
        mine = [v for v in history if v[0] == uid and v[2] < week + WEEK]
        state = next((v[4] for v in reversed(mine) if v[4]), None)
        latest = max((at for code, at in fetches if code == uid and at < week + WEEK), default=None)
        groups[week.date(), state].append((latest is not None, bool(latest and mine and latest < mine[-1][2])))
    expected = {(*k, len(x), sum(a for a, _ in x), sum(b for _, b in x), sum(b for _, b in x) / len(x)) for k, x in groups.items()}
    seen_df, history_df, fetches_df, _ = frames(spark, made)
    assert {tuple(x) for x in W.stale_details(seen_df, history_df, fetches_df).collect()} == expected


def test_search_of_a_url(spark):
    urls = {
        "http://a/x?o=2": "http://a/x", "http://a/x?o=2&q=1": "http://a/x?q=1", "http://a/x?q=1&o=3&o&oo=4#o=1": "http://a/x?q=1&oo=4#o=1",
        "http://a/o=1": "http://a/o=1", "http://a/x?O=1": "http://a/x?O=1", "": "", None: None,
    }
    found = spark.createDataFrame([(u,) for u in urls], "url string").select("url", M.search_of(M.F.col("url"))).collect()
    assert {a: b for a, b in found} == urls


def test_yield_by_search(spark):
    pages = [("s?o=1", True), ("s?o=2", False), ("t", True), ("empty", False)]
    enc = [("s?o=1", "1"), ("s?o=1", "1"), ("s?o=1", "2"), ("t", "2"), ("t", "3"), ("t", "")]
    new = [("s?o=1", "1", 1), ("s?o=1", "2", 4), ("t", "3", 1), ("t", "3", 2), ("t", "", 1)]
    found = M.yield_by_search(
        spark.createDataFrame(pages, "request_url string, has_payload boolean"), spark.createDataFrame(enc, "request_url string, uid string"),
        spark.createDataFrame(new, "request_url string, uid string, version_no int"),
    )
    assert {tuple(x) for x in found.collect()} == {("s", 2, 1, 2, 1, 1, 1, 1.0), ("t", 1, 1, 2, 1, 1, 1, 2.0), ("empty", 1, 0, 0, 0, 0, 0, 0.0)}
