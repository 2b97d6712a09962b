"""Uploads that stop half-way, and the difference of two builds. All rows are made up."""

import datetime as dt
from collections import Counter

import pytest

from tests.pages import UTC
from vitrine.plans import common as C
from vitrine.plans import lake_jobs, upload_jobs
from vitrine.sources.schemas import AD_DATA_SCHEMA, CATALOG_DATA_SCHEMA


def stored(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def version(i, **more):
    at = dt.datetime(2026, 1, 1 + i % 3, 23, 59, 59, 123456, tzinfo=UTC)
    return {"id": i, "code": str(i % 5), "title": 'a "b"\n\\ é', "scraped_date": at, "uploaded_to_cloud": 0, "watched_state_fingerprint": f"f{i}", **more}


@pytest.mark.parametrize("stop", [None, "land", "record"])
def test_each_row_is_uploaded_once(spark, monkeypatch, stop):
    uploads = upload_jobs.RawUploads(spark, C.work_dir(spark, "test_upload"))
    versions = [version(i) for i in range(7)] + [version(7, uploaded_to_cloud=1), version(8, id=None), version(9, id=None)]
    details = [version(1, lat=-23.5, code=""), version(2, uploaded_to_cloud=None)]
    tables = {"catalog": stored(spark, CATALOG_DATA_SCHEMA, versions), "ad": stored(spark, AD_DATA_SCHEMA, details)}
    if stop:
        real = getattr(upload_jobs.RawUploads, stop)

        def stopped(self, rows, key):
            if stop == "land":  # some of the lines are written
                real(self, rows.limit(3), key)
            raise KeyboardInterrupt

        monkeypatch.setattr(upload_jobs.RawUploads, stop, stopped)
        with pytest.raises(KeyboardInterrupt):
            uploads.upload(tables)
        monkeypatch.undo()
        assert uploads.lines().count() == 0
    assert uploads.upload(tables) and not uploads.upload(tables)
    for spider, table in tables.items():
        assert Counter(uploads.rows(spider).collect()) == Counter(table.filter("coalesce(uploaded_to_cloud, 0) = 0").collect())

    landed = {f.path: f.modificationTime for f in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(uploads.lines_path).drop("content").collect()}
    tables["catalog"] = stored(spark, CATALOG_DATA_SCHEMA, [*versions, version(20)])
    assert uploads.upload(tables) and uploads.rows("catalog").count() == 10
    now = {f.path: f.modificationTime for f in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(uploads.lines_path).drop("content").collect()}
    assert landed.items() <= now.items() and len(now) == len(landed) + 1
    report = {(x["spider"], str(x["dt"])): (x["rows"], x["listings"], x["states"]) for x in upload_jobs.upload_report(uploads).collect()}
    assert report["ad", "2026-01-02"] == (1, 0, 1) and sum(n for n, *_ in report.values()) == 12


def test_difference_of_builds_counts_repeats(spark):
    def build(*rows):
        return spark.createDataFrame(rows, "a string, b int")

    found = lake_jobs.build_difference(build(("x", 1), ("x", 1), (None, 2), ("y", 3)), build(("x", 1), (None, 2), ("z", None)), ["a", "b"])
    assert {tuple(r) for r in found.collect()} == {("x", 1, 2, 1), ("y", 3, 1, 0), ("z", None, 0, 1)}


def test_withdrawn_run(spark, sf_small):
    found = lake_jobs.withdraw_run(spark, sf_small).collect()
    t = C.tables(spark, sf_small)
    run = lake_jobs.largest_run(t.pages.filter("spider = 'catalog'"))
    sizes = [
        C.new_versions(t.replace(pages=pages), with_status=False).filter("uid != ''").count()
        for pages in (t.pages, t.pages.filter(f"run_id != '{run}'"))
    ]
    assert found and sum(x["rows_after"] - x["rows_before"] for x in found) == sizes[1] - sizes[0]
