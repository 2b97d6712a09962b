"""Rules of extraction, graphs and the lake on small made-up rows."""

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from tests.pages import catalog_html, detail_html, page, pages_df
from vitrine.operators import extract as X
from vitrine.operators.graph import connected_components, follow_links
from vitrine.plans import common as C
from vitrine.plans import lake_jobs, version_jobs


def catalog(*ads):
    return {"props": {"pageProps": {"totalOfAds": len(ads), "pageSize": 50, "pageIndex": 1, "ads": list(ads)}}}


@pytest.mark.parametrize("falsy", [0, False, "", [], {}, None])
def test_falsy_values_fall_through_whatever_their_type(spark, falsy):
    ad = {"subject": falsy, "title": "T", "friendlyUrl": falsy, "url": "U", "location": falsy, "categoryName": falsy, "category": "C", "listId": 1}
    rows = X.catalog_encounters(pages_df(spark, [page(1, catalog_html(catalog(ad, {"title": falsy})))])).collect()
    assert [(r["title"], r["url"], r["location"], r["category_name"]) for r in rows] == [("T", "U", "", "C")]
    detail = {"ad": {"subject": falsy, "description": falsy, "body": "B", "canonicalUrl": falsy, "location": {"address": falsy}}}
    row = X.detail_rows(pages_df(spark, [page(1, detail_html(detail), spider="ad", url="http://a/1")])).first()
    assert (row["title"], row["description"], row["url"], row["street_address"]) == ("", "B", "http://a/1", "")


def test_payload_must_be_one_json_value(spark):
    import json

    good = json.dumps(catalog({"listId": 1}))
    texts = [good, f" {good}\n", f"{good} trailing", f"{good},{good}", f"{good}]", f"{good}}}", "[]"]
    found = X.catalog_pages(pages_df(spark, [page(i, catalog_html(t)) for i, t in enumerate(texts)])).orderBy("page_id").collect()
    assert [(r["has_payload"], r["reason"]) for r in found] == [
        (True, None), (True, None), *[(False, "malformed")] * 4, (False, "wrong_shape"),
    ]


def test_single_quoted_data_attribute(spark):
    html = """<script id='initial-data' data-json='{&quot;ad&quot;: {"listId": 7}}'></script>"""
    assert X.detail_rows(pages_df(spark, [page(1, html, spider="ad")])).first()["code"] == "7"


def test_components_of_a_long_chain_and_a_cycle(spark):
    chain = [(i, i + 1) for i in range(300)]
    nodes = spark.range(0, 305).withColumnRenamed("id", "node")
    labels = dict(connected_components(spark, nodes, spark.createDataFrame([*chain, (302, 303)], "src long, dst long")).collect())
    assert labels == {i: 0 if i <= 300 else 302 if i in (302, 303) else i for i in range(305)}
    links = spark.createDataFrame([*chain, (301, 302), (302, 301)], "src long, dst long")
    ends = {r["node"]: (r["end"], r["steps"]) for r in follow_links(spark, nodes, links).collect()}
    assert ends == {i: (300, 300 - i) if i <= 300 else (i, 0) for i in range(305)} | {301: (302, 1), 302: (301, 1)}
    # A chain into a loop ends at the last node before one comes again.
    loop = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (4, 5), (5, 3), (9, 9)], "src long, dst long")
    ends = {r["node"]: (r["end"], r["steps"]) for r in follow_links(spark, loop.selectExpr("src as node"), loop).collect()}
    assert ends == {1: (5, 4), 2: (5, 3), 3: (5, 2), 4: (3, 2), 5: (4, 2), 9: (9, 0)}


def test_stored_fingerprints_with_numbers_and_without_pricing(spark):
    def row(i, pricing, old, badge=0):
        return i, "5", pricing, old, badge

    rows = [row(1, '{"price": 9, "old_price": 12}', "12"), row(2, '{"price": 9, "old_price": "12"}', "12"), row(3, "[]", None), row(4, None, None), row(5, '{"price": 9, "old_price": 12}', "13")]
    found = version_jobs.recomputed_fingerprint(spark.createDataFrame(rows, "id int, uid string, pricing string, old_price string, price_reduction_badge int"))
    texts = {
        1: '{"uid": "5", "watched": {"old_price": 12, "price_reduction_badge": 0, "pricing": {"old_price": 12, "price": 9}}}',
        2: '{"uid": "5", "watched": {"old_price": "12", "price_reduction_badge": 0, "pricing": {"old_price": "12", "price": 9}}}',
        5: '{"uid": "5", "watched": {"old_price": "13", "price_reduction_badge": 0, "pricing": {"old_price": 12, "price": 9}}}',
    }
    assert {r["id"]: r["recomputed"] for r in found.collect()} == {i: i in texts and hashlib.sha256(texts[i].encode()).hexdigest() or None for i in range(1, 6)}


@pytest.mark.parametrize("label, key", [(0, "n"), (False, "n"), ([], "n"), ({}, "n"), ("", "n"), (None, "n"), ("0", "0"), (7, "7")])
def test_falsy_labels_give_way_to_names(spark, label, key):
    named = [{"name": "re_complex_features", "label": label, "value": "a,b"}, {"name": "n", "label": label, "value": "v"}]
    html = catalog_html(catalog({"listId": 1, "properties": named}))
    row = X.catalog_encounters(pages_df(spark, [page(1, html)])).first()
    assert row["characteristics"] == {"re_complex_features" if key == "n" else key: ["a", "b"]}
    assert row["details"] == ({} if key == "n" else {key: "v"})


def test_range_rebuild_clears_days_that_lost_their_rows(spark):
    def rows(*days):
        return spark.createDataFrame([(d, dt.date(2026, 5, d)) for d in days], "version_no int, dt date")

    path = C.work_dir(spark, "test_range")
    lake_jobs.write_silver_catalog(rows(1, 2, 3, 4), path)
    lake_jobs.write_silver_catalog(rows(2, 4), path, start="2026-05-02")
    assert sorted(r["version_no"] for r in spark.read.parquet(path).collect()) == [1, 2, 4]


def test_export_counts_every_state_once(spark, sf_small):
    t = C.tables(spark, sf_small)
    root = C.work_dir(spark, "test_export")
    paths = lake_jobs.build_lake(spark, t, f"{root}/lake")
    folder = lake_jobs.export_query(spark, paths, lake_jobs.DEFAULT_EXPORT_SQL, f"{root}/out")
    total = spark.read.option("header", True).csv(folder).agg(F.sum("states"), F.sum("versions")).first()
    facts = spark.read.parquet(paths["fact_listing_versions"]).agg(F.count("*"), F.sum("times_entered")).first()
    assert tuple(map(int, total)) == tuple(facts)


def test_runs_start_from_seeds_or_queue_never_both(spark, sf_small, tmp_path):
    from vitrine.sources.schemas import START_LIST_SCHEMA

    for name in ("catalog_data", "ad_data"):
        os.symlink(f"{sf_small}/{name}.parquet", tmp_path / f"{name}.parquet")
    lists = [("r1", "ad", " http://a/1 ,,http://a/2, http://a/1"), ("r2", "ad", " , "), ("r2", "catalog", "http://c/")]
    spark.createDataFrame(lists, START_LIST_SCHEMA).write.parquet(f"{tmp_path}/start_lists.parquet")
    found = version_jobs.detail_crawl_start(spark, str(tmp_path))
    assert {(r["request_url"], r["source"]) for r in found.filter("run_id = 'r1'").collect()} == {("http://a/1", "urls"), ("http://a/2", "urls")}
    queue = version_jobs.detail_worklist(spark, str(tmp_path)).count()
    rest = found.filter("run_id = 'r2'")
    assert queue == rest.count() == rest.filter("source = 'database'").count() > 0
