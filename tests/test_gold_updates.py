"""Daily updates of the gold tables against full builds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.pages import UTC, catalog_html, page, pages_df
from vitrine.plans import common as C
from vitrine.plans import gold_updates as G
from vitrine.plans import lake_jobs as L


def full(spark, t):
    """Both tables built from everything at once, coordinates rounded."""
    new = C.new_versions(t, with_status=False)
    facts = L.fact_rows(t, L.silver_catalog_rows(new), L.silver_ads_rows(L.tagged_details(t)))
    return facts.collect(), rounded(L.dim_location_rows(t, C.encounters(t), C.detail_rows(t)))


def rounded(places):
    return places.withColumns({c: F.round(c, 6) for c in ("lat", "lng")}).collect()


def test_updates_equal_full_builds_after_a_stop(spark, sf_small, monkeypatch):
    t = C.tables(spark, sf_small)
    days = sorted(r[0] for r in t.pages.select(C.utc_date("fetched_at")).distinct().collect())
    gold, real = G.GoldTables(spark, C.work_dir(spark, "test_gold")), G.sinks.write_at_once

    def stopped(df, aside, folder, name):
        if name == f"day_done={days[1]}":
            raise KeyboardInterrupt
        real(df, aside, folder, name)

    monkeypatch.setattr(G.sinks, "write_at_once", stopped)
    with pytest.raises(KeyboardInterrupt):
        G.update(gold, t)
    monkeypatch.undo()
    early = t.replace(pages=t.pages.filter(C.utc_date("fetched_at") <= F.lit(days[0])))
    facts, places = full(spark, early)
    assert set(gold.facts().collect()) == set(facts) and set(rounded(gold.places())) == set(places)

    G.update(gold, t)
    G.update(gold, t)
    facts, places = full(spark, t)
    assert set(gold.facts().collect()) == set(facts) and set(rounded(gold.places())) == set(places)
    report = gold.report().orderBy("day").collect()
    assert [r["day"] for r in report] == sorted(days * 2)
    for name, rows in (("fact_listing_versions", facts), ("dim_location", places)):
        totals = [r for r in report if r["table_name"] == name]
        assert totals[-1]["rows_total"] == len(rows)
        assert all(b["rows_total"] - a["rows_total"] == b["added"] for a, b in zip(totals, totals[1:]))


def test_many_days_are_merged_in_one_pass(spark, sf_small):
    """One made-up listing is seen on each of twelve days, and asks for another price from every other day on."""
    rows = [
        page(i, catalog_html({"props": {"pageProps": {"ads": [{"listId": "made-up", "price": f"R$ {i // 2 + 1}"}]}}}),
             fetched_at=dt.datetime(2026, 5, 1 + i, 9, tzinfo=UTC)) for i in range(12)
    ]
    t = C.tables(spark, sf_small)
    t = t.replace(catalog_data=t.catalog_data.limit(0), ad_data=t.ad_data.limit(0))
    gold, jobs = G.GoldTables(spark, C.work_dir(spark, "test_gold")), []
    for n in (2, 12):
        spark.sparkContext.setJobGroup(f"gold-{n}", "")
        G.update(gold, t.replace(pages=pages_df(spark, rows[:n])))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"gold-{n}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    facts = gold.report().filter("table_name = 'fact_listing_versions'").orderBy("day").collect()
    assert [(r["rows_total"], r["added"], r["changed"]) for r in facts] == [(i // 2 + 1, 1 - i % 2, 0) for i in range(12)]
    assert jobs[1] < 2 * jobs[0], jobs
