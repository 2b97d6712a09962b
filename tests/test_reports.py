"""Reports over made-up version histories, fetches and crawl runs."""

import datetime as dt

from tests.pages import UTC, catalog_html, detail_html, page, pages_df
from vitrine.plans import analytics as A
from vitrine.plans import common as C
from vitrine.plans import version_jobs
from vitrine.sources.schemas import REQUEST_SCHEMA, START_LIST_SCHEMA

HISTORY = "uid string, version_no int, scraped_date timestamp, price double, uf string, watched_state_fingerprint string"


def history(spark):
    def at(month, day):
        return dt.datetime(2026, month, day, tzinfo=UTC)

    return spark.createDataFrame([
        ("a", 1, at(1, 5), 100.0, "SP", "a1"), ("a", 2, at(3, 1), 90.0, "", "a2"), ("a", 3, at(3, 9), 80.0, "RJ", "a3"),
        ("b", 1, at(2, 1), 50.0, None, "b1"), ("b", 2, at(2, 2), 60.0, None, "b2"),
    ], HISTORY)


def test_cut_rate_counts_listings_in_every_month_they_are_known(spark):
    rows = A.cut_rates(history(spark), dt.date(2026, 3, 1)).collect()
    assert {(r["month"].month, r["uf"], r["listings"], r["cut_listings"], r["cut_rate"]) for r in rows} == {
        (1, "SP", 1, 0, 0.0), (2, "SP", 1, 0, 0.0), (2, None, 1, 0, 0.0), (3, "RJ", 1, 1, 1.0), (3, None, 1, 0, 0.0),
    }


def test_queue_waits(spark):
    day = dt.datetime(2026, 1, 6, tzinfo=UTC)
    fetches = [("r1", day, "a1"), ("r1", day + dt.timedelta(hours=2), "a1"), ("r1", day, "a2"), ("r1", day, None), ("r2", day, "?")]
    fetches = spark.createDataFrame(fetches, "run_id string, fetched_at timestamp, watched_state_fingerprint string")
    rows = {tuple(r) for r in A.queue_waits(history(spark), fetches).collect()}
    assert rows == {("r1", 3, 1, 25.0, 26.0), ("r2", 1, 1, None, None)}


def test_open_requests_of_a_stopped_run(spark, sf_small):
    search = {"props": {"pageProps": {"totalOfAds": 90, "pageSize": 50, "pageIndex": 1, "ads": [{"listId": 1}]}}}
    pages = [
        page(1, catalog_html(search), url="http://c/"),
        page(2, None, spider="ad", status=403, url="http://a/1"), page(3, None, spider="ad", status=404, url="http://a/1"),
        page(3, None, spider="ad", status=404, url="http://a/1"),
        page(4, detail_html({"ad": {"listId": 2}}), spider="ad", url="http://a/2"),
    ]
    requests = [("r1", "http://a/1", "f2"), ("r1", "http://a/1", "f1"), ("r1", "http://a/2", "f3"), ("r2", "http://a/2", None)]
    t = C.tables(spark, sf_small).replace(
        pages=pages_df(spark, pages), requests=spark.createDataFrame(requests, REQUEST_SCHEMA),
        start_lists=spark.createDataFrame([("r1", "catalog", "http://c/, http://d/ ,")], START_LIST_SCHEMA),
    )
    cols = ["run_id", "spider", "request_url", "attempts", "last_status", "watched_state_fingerprint"]
    assert {tuple(r) for r in version_jobs.open_requests(t).select(*cols).collect()} == {
        ("r1", "catalog", "http://c/?o=2", 0, None, None), ("r1", "catalog", "http://d/", 0, None, None),
        ("r1", "ad", "http://a/1", 2, 404, "f1"), ("r2", "ad", "http://a/2", 0, None, None),
    }
