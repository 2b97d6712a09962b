"""The lake on small made-up pages: raw lines hold all that silver and gold need."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.pages import UTC, catalog_html, detail_html, page, pages_df
from vitrine.operators import versions as VS
from vitrine.plans import common as C
from vitrine.plans import lake_jobs as L
from vitrine.sources.schemas import REQUEST_SCHEMA

DAY = dt.datetime(2026, 7, 1, 10, 30, 5, 123456, tzinfo=UTC)


def ad(uid, price, **more):
    features = {"name": "re_features", "label": "Features", "value": "Pool, Garden,Pool"}
    size = {"name": "size", "label": "Size", "value": "65m²"}
    place = {"uf": "SP", "municipality": "Santos", "neighbourhood": "Gonzaga"}
    return {"listId": uid, "title": f"Flat é {uid}", "price": price, "properties": [features, size], "locationDetails": place} | more


def search_page(page_id, day, *ads):
    payload = {"props": {"pageProps": {"totalOfAds": 2, "pageSize": 50, "pageIndex": 1, "ads": list(ads)}}}
    return page(page_id, catalog_html(payload), fetched_at=DAY + dt.timedelta(days=day))


@pytest.fixture(scope="module")
def crawl(spark, sf_small):
    detail = {"ad": {"listId": 7, "body": "Two rooms", "priceValue": "R$ 900", "location": {"mapLati": "-23.9", "mapLong": "-46.3"}}}
    repeated = search_page(1, 0, ad(7, "R$ 1.000"), {"title": "no id"})
    pages = [
        repeated, repeated, search_page(2, 1, ad(7, "R$ 900")), search_page(3, 2, ad(7, "R$ 1.000"), ad(8, None)),
        page(4, detail_html(detail), spider="ad", url="http://a/7", fetched_at=DAY),
        page(5, None, spider="ad", url="http://a/9", status=404, region_slug=None),
    ]
    t = C.tables(spark, sf_small)
    t = t.replace(pages=pages_df(spark, pages), requests=spark.createDataFrame([], REQUEST_SCHEMA))
    first = C.encounters(t).filter("page_id = 1 AND uid = '7'").first()["watched_state_fingerprint"]
    row = {"run_id": "r1", "request_url": "http://a/7", "watched_state_fingerprint": first}
    return t.replace(requests=spark.createDataFrame([tuple(row.get(f.name) for f in REQUEST_SCHEMA.fields)], REQUEST_SCHEMA))


def same(a, b):
    return sorted(map(repr, a.select(*b.columns).collect())) == sorted(map(repr, b.collect()))


def test_raw_lines_read_back_unchanged_and_once(spark, crawl):
    root = C.work_dir(spark, "test_raw")
    L.land_all_raw(spark, crawl, root)
    L.land_all_raw(spark, crawl, root)
    assert same(L.raw_encounters(spark, root), C.encounters(crawl))
    assert same(L.raw_details(spark, root), L.tagged_details(crawl).drop("matched"))
    folders = {(r["spider"], str(r["dt"]), r["region"]) for r in L.read_raw(spark, root).collect()}
    assert ("ad", "2026-03-02", "unknown") in folders and ("catalog", "2026-07-03", "sp-capital") in folders


def test_copies_are_removed_from_whole_lines(spark, crawl):
    """Each line is one value while copies are looked for, and not a column for each of its parts."""
    root = C.work_dir(spark, "test_whole_lines")
    L.land_all_raw(spark, crawl, root)
    for lines in (L.page_catalog_lines(crawl), L.raw_encounters(spark, root), L.raw_details(spark, root)):
        plan = lines._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate" in plan and "first(title" not in plan


def test_silver_and_gold_from_raw_alone(spark, crawl):
    root = C.work_dir(spark, "test_from_raw")
    L.land_all_raw(spark, crawl, f"{root}/raw")
    for _ in range(2):
        L.rebuild_silver(spark, root)
        silver = spark.read.parquet(f"{root}/silver_catalog_events")
        assert sorted((r["uid"], r["version_no"], str(r["dt"]), r["price"]) for r in silver.collect()) == [
            ("7", 1, "2026-07-01", 1000), ("7", 2, "2026-07-02", 900), ("7", 3, "2026-07-03", 1000), ("8", 1, "2026-07-03", None),
        ]
        L.land_all_raw(spark, crawl, f"{root}/raw")
    states = L.listing_states(silver, spark.read.parquet(f"{root}/silver_ads"))
    got = {(r["uid"], r["price"]): r for r in states.collect()}
    assert {k: r["times_entered"] for k, r in got.items()} == {("7", 1000): 2, ("7", 900): 1, ("8", None): 1}
    twice = got[("7", 1000)]
    assert (twice["size_m2"], twice["features"], twice["municipality"]) == (65, 2, "Santos")
    assert (twice["detail_page_id"], twice["description_chars"], twice["lat"]) == (4, 9, -23.9)
    assert got[("7", 900)]["detail_page_id"] is None
    assert twice["last_start"] - twice["first_start"] == dt.timedelta(days=2)


def test_facts_and_locations_join_stored_and_new_rows(spark, crawl):
    none = crawl.replace(catalog_data=crawl.catalog_data.limit(0), ad_data=crawl.ad_data.limit(0))
    silver = L.silver_catalog_rows(VS.detect_changes(C.encounters(none)))
    facts = L.fact_rows(none, silver, L.silver_ads_rows(L.tagged_details(none))).collect()
    assert {(r["uid"], r["price"], r["times_entered"], r["has_detail"]) for r in facts} == {
        ("7", 1000, 2, True), ("7", 900, 1, False), ("8", None, 1, False),
    }
    places = L.dim_location_rows(none, C.encounters(none), C.detail_rows(none)).collect()
    assert {(r["uf"], r["municipality"], r["listings"], r["lat"]) for r in places} == {("SP", "Santos", 2, None), (None, None, 1, -23.9)}


def test_export_names_the_place_of_every_listing(spark, sf_small):
    """Listings that no new page shows are where their stored rows say."""
    rows = L.export_results(spark, sf_small).collect()
    t = C.tables(spark, sf_small)
    placed = t.catalog_data.filter("uid != '' and municipality is not null").select("municipality").distinct().collect()
    assert {r["municipality"] for r in placed} <= {r["municipality"] for r in rows}
    assert None not in {r["municipality"] for r in rows}


def test_silver_reads_only_what_it_needs_from_raw(spark, crawl):
    root = C.work_dir(spark, "test_raw_columns")
    L.land_all_raw(spark, crawl, f"{root}/raw")
    enc, details = L.rebuild_silver(spark, root)
    assert "details_json" not in enc.columns + details.columns and "badges_json" not in enc.columns


def test_partial_rebuild_takes_encounters_that_are_parsed_already(spark, crawl):
    """The pages are not read again, and the rebuilt days equal those of the full build."""
    path = C.work_dir(spark, "test_partial")
    enc = C.written_encounters(crawl)
    L.write_silver_catalog(L.silver_catalog_rows(C.new_versions(crawl, with_status=False, enc=enc)), path)
    full = C.materialize(spark, L.read_silver_catalog(spark, path), "full_build")
    without_pages = crawl.replace(pages=pages_df(spark, []))
    L.rebuild_from(spark, without_pages, path, (DAY + dt.timedelta(days=1)).date().isoformat(), enc)
    assert full.count() == 4 and same(L.read_silver_catalog(spark, path), full)
