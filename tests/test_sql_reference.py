"""Jobs over the stored tables against their reference SQL, run by DuckDB on the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pytest

from vitrine.plans import version_jobs as VJ

TABLES = ["catalog_data", "ad_data", "start_lists", "fetch_requests", "page_snapshots"]

CASES = {
    "latest_versions": (VJ.latest_versions, VJ.LATEST_VERSIONS_SQL),
    "number_versions": (VJ.number_versions, VJ.NUMBER_VERSIONS_SQL),
    "mark_scraped": (VJ.mark_scraped, VJ.MARK_SCRAPED_SQL),
    "pending_details": (VJ.pending_details, VJ.PENDING_DETAILS_SQL),
    "join_versions_details": (VJ.join_versions_details, VJ.JOIN_VERSIONS_DETAILS_SQL),
    "detail_worklist": (VJ.detail_worklist, VJ.DETAIL_WORKLIST_SQL),
    "start_list_requests": (VJ.start_list_requests, VJ.START_LIST_REQUESTS_SQL),
    "type_columns": (VJ.type_columns, VJ.TYPE_COLUMNS_SQL),
    "version_refetch_candidates": (VJ.version_refetch_candidates, VJ.VERSION_REFETCH_CANDIDATES_SQL),
    "validate_catalog_fingerprints": (VJ.validate_catalog_fingerprints, VJ.VALIDATE_CATALOG_FINGERPRINTS_SQL),
}


def normalise(value):
    """Compare timestamps as naive UTC, decimals by value and doubles to 9 significant digits."""
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    return value


def rows(records):
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


def duckdb_rows(folder: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(f"SELECT {', '.join(columns)} FROM ({sql})")
    return rows(rel.fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_reference_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    if not os.path.exists(os.path.join(path, "catalog_data.parquet")):
        pytest.skip(f"no stored tables in {folder}")
    job, sql = CASES[name]
    df = job(spark, path)
    got = rows(df.collect())
    want = duckdb_rows(path, sql, df.columns)
    assert len(got) == len(want)
    assert got == want
