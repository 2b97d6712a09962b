"""Sub-plans shared by the jobs: distinct pages, listing encounters, detail rows, new versions
and the full version history. Each is a lazy DataFrame; nothing is collected.

Redelivered pages repeat a page_id exactly, so they are removed *after* the HTML has been parsed
and dropped: the deduplicating shuffle only moves compact rows, never page bodies.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import values as V
from vitrine.functions.urls import with_query_param
from vitrine.operators import extract as X
from vitrine.operators import versions as VS
from vitrine.sources.schemas import PRICING_DDL
from vitrine.sources.tables import Tables

PAGE_COLS = ["page_id", "run_id", "spider", "request_url", "url", "status", "fetched_at", "region_slug"]

# Compact encounter columns carried through shuffles.
ENCOUNTER_COLS = [
    "page_id", "pos", "run_id", "fetched_at", "region_slug", "page_url", "request_url", "uid", "code",
    "title", "url", "date", "location", "neighbourhood", "municipality", "uf", "ddd", "price_json",
    "old_price_json", "real_estate_type", "condominio", "iptu", "size", "rooms", "bathrooms",
    "garage_spaces", "category_name", "professional_ad", "is_featured", "fixed_on_top",
    "price_reduction_badge", "has_real_estate_highlight", "watched_state_fingerprint",
    "characteristics_json", "details_json", "badges_json", "page_index_int", "page_size_int",
]

DETAIL_COLS = [
    "page_id", "run_id", "request_url", "page_url", "status", "fetched_at", "region_slug", "has_payload",
    "title", "description", "code", "date", "url", "breadcrumb", "price_json", "price_label_json",
    "old_price_json", "pricing", "real_estate_type", "condominio", "size", "rooms", "bathrooms",
    "garage_spaces", "street_address", "full_location", "neighbourhood", "neighbourhood_id",
    "municipality", "municipality_id", "uf", "zipcode", "ddd", "zone", "zone_id", "region", "lat", "lng",
    "price_value_json", "characteristics_json", "details_json",
]


def tables(spark: SparkSession, sf_dir: str) -> Tables:
    return Tables(spark, sf_dir)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for this run's outputs under the cluster's shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; it names the shared folder for job outputs")
    return f"{base.rstrip('/')}/vitrine/{name}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once to the shared checkpoint folder and read it back.

    Used where a result feeds several branches of a plan: each branch then scans the written
    files instead of recomputing (and re-parsing pages for) the whole lineage, and a lost
    executor only costs the tasks of the stage it was running.
    """
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def distinct_pages(t: Tables) -> DataFrame:
    """Page metadata, one row per page_id, with the body's length in characters and bytes."""
    p = t.pages
    return p.select(
        *PAGE_COLS, F.length("html").alias("html_chars"), F.octet_length("html").alias("html_bytes"),
        F.col("html").isNull().alias("no_html"),
    ).dropDuplicates(["page_id"])


def page_fact_columns() -> list[Column]:
    """What `catalog_page_facts` says of a parsed search-result page."""
    p = F.col("payload")
    ads = F.coalesce(p["ads"], F.array())
    identified = F.filter(ads, lambda a: (F.coalesce(a["listId"], F.lit("")) != "") | (X.listing_title(a) != ""))
    ints_ok = V.is_json_integer(p["totalOfAds"]) & V.is_json_integer(p["pageSize"]) & V.is_json_integer(p["pageIndex"])
    total = F.try_variant_get(p["totalOfAds"], "$", "long")
    size = F.try_variant_get(p["pageSize"], "$", "long")
    index = F.try_variant_get(p["pageIndex"], "$", "long")
    pages_n = F.when(ints_ok & (size != 0), F.floor((total + size - 1) / size).cast("long"))
    due = F.col("has_payload") & pages_n.isNotNull() & (index < pages_n)
    return [
        *map(F.col, [*PAGE_COLS, "html_chars", "html_bytes", "has_payload", "reason"]),
        V.variant_json(p["totalOfAds"]).alias("total_of_ads"),
        V.variant_json(p["pageSize"]).alias("page_size"),
        V.variant_json(p["pageIndex"]).alias("page_index"),
        F.when(F.col("has_payload"), F.size(ads)).cast("int").alias("ad_count"),
        F.when(F.col("has_payload"), F.size(identified)).cast("long").alias("encounters"),
        F.when(F.col("has_payload"), F.size(ads) - F.size(identified)).cast("long").alias("dropped"),
        F.when(V.is_json_integer(p["pageIndex"]), index).alias("page_index_int"),
        F.when(V.is_json_integer(p["pageSize"]), size).alias("page_size_int"),
        pages_n.alias("pages"),
        F.when(due, with_query_param(F.col("url"), "o", (index + 1).cast("string"))).alias("next_url"),
        F.when(due, (index + 1).cast("int")).alias("next_index"),
    ]


def catalog_page_facts(t: Tables) -> DataFrame:
    """Search-result pages, one row per page_id: payload state, paging numbers (JSON text and
    integers when they are JSON integers), ad counts and the next-page URL when one is due."""
    cat = X.catalog_pages(t.pages.filter(F.col("spider") == "catalog"))
    return cat.select(*page_fact_columns()).dropDuplicates(["page_id"])


def facts_and_encounters(t: Tables) -> tuple[DataFrame, DataFrame]:
    """`catalog_page_facts` and `encounters` of the same pages, which are parsed once for both: every listing
    is written with its page's facts beside the first, and a page without listings as one row."""
    cat = X.catalog_pages(t.pages.filter(F.col("spider") == "catalog")).withColumn("facts", F.struct(*page_fact_columns()))
    listed = cat.select(*X.LISTING_PAGE_COLS, "facts", F.posexplode_outer(F.col("payload")["ads"]).alias("pos", "ad"))
    listed = listed.withColumn("facts", F.when(F.coalesce("pos", F.lit(0)) == 0, F.col("facts")))
    rows = with_json_texts(X.project_catalog(X.with_identity(listed))).select(*ENCOUNTER_COLS, "facts")
    written = materialize(t.spark, rows, "catalog_listings")
    facts = written.filter(F.col("facts").isNotNull()).select("facts.*").dropDuplicates(["page_id"])
    kept = X.drop_unidentified(written.filter(F.col("pos").isNotNull())).select(*ENCOUNTER_COLS)
    return facts, X.distinct_encounters(kept)


def all_listings(t: Tables) -> DataFrame:
    """Every ads[] element of every payload page (dropped ones included), one per (page_id, pos)."""
    cat = X.catalog_pages(t.pages.filter(F.col("spider") == "catalog"))
    return X.with_identity(X.explode_listings(cat))


def encounters_full(t: Tables, tz: str = X.DEFAULT_TZ) -> DataFrame:
    """Kept encounters with every projected column (maps and properties included), not deduplicated.
    The nested values are also given as JSON text (`*_json`) for compact shuffles and storage."""
    return with_json_texts(X.catalog_encounters(t.pages, tz))


def with_json_texts(encounters: DataFrame) -> DataFrame:
    return encounters.select(
        "*",
        F.to_json("characteristics").alias("characteristics_json"),
        F.to_json("details").alias("details_json"),
        F.to_json("badges").alias("badges_json"),
    )


def encounters(t: Tables, tz: str = X.DEFAULT_TZ) -> DataFrame:
    """Kept encounters, compact columns, each (page_id, pos) once."""
    return X.distinct_encounters(encounters_full(t, tz).select(*ENCOUNTER_COLS))


def written_encounters(t: Tables) -> DataFrame:
    """`encounters`, written once and read back: change detection reads them twice, and pages
    should be parsed once."""
    return materialize(t.spark, encounters(t), "encounters")


def detail_rows(t: Tables) -> DataFrame:
    """Detail rows, compact columns, one per detail page_id (failed fetches included)."""
    d = X.detail_rows(t.pages).withColumns(
        {"characteristics_json": F.to_json("characteristics"), "details_json": F.to_json("details")}
    )
    return d.select(*DETAIL_COLS).dropDuplicates(["page_id"])


def marked_catalog(t: Tables) -> DataFrame:
    """Stored versions with their current scrape status."""
    return VS.mark_scraped(t.catalog_data, t.ad_data)


def new_versions(t: Tables, with_status: bool = True, enc: DataFrame | None = None) -> DataFrame:
    """Encounters that start a new version after the stored ones (catalog ingestion).

    Columns: the encounter columns plus version_no, url_is_scraped, url_scraped_date,
    prev_fingerprint and scraped_date (= fetched_at).
    """
    enc = enc if enc is not None else written_encounters(t)
    stored = marked_catalog(t) if with_status else t.catalog_data
    return VS.detect_changes(enc, VS.stored_state(stored)).withColumn("scraped_date", F.col("fetched_at"))


def stored_price(pricing: str = "pricing") -> tuple:
    """(price, old_price) JSON texts out of a stored `pricing` JSON text."""
    parsed = F.from_json(F.col(pricing), PRICING_DDL)
    return V.variant_json(parsed["price"]), V.variant_json(parsed["old_price"])


HISTORY_COLS = [
    "uid", "version_no", "scraped_date", "watched_state_fingerprint", "price", "old_price_value",
    "municipality", "neighbourhood", "uf", "size", "title", "url", "source", "id", "page_id", "pos",
]


def version_history(t: Tables, new: DataFrame | None = None) -> DataFrame:
    """Stored versions followed by the new ones, uid '' left out; typed price per version.

    version_no numbers stored rows by (scraped_date, id), then new rows continue the count.
    """
    cat = t.catalog_data.filter(F.col("uid") != "")
    numbered = VS.number_versions(cat)
    price_j, old_j = stored_price()
    stored = numbered.select(
        "uid", "version_no", "scraped_date", "watched_state_fingerprint",
        V.money_from_json(price_j).alias("price"),
        V.money_from_json(old_j).alias("old_price_value"),
        "municipality", "neighbourhood", "uf", "size", "title", "url",
        F.lit("stored").alias("source"), "id",
        F.lit(None).cast("long").alias("page_id"), F.lit(None).cast("int").alias("pos"),
    )
    new = new if new is not None else new_versions(t, with_status=False)
    fresh = new.filter(F.col("uid") != "").select(
        "uid", "version_no", "scraped_date", "watched_state_fingerprint",
        V.money_from_json("price_json").alias("price"),
        V.money_from_json("old_price_json").alias("old_price_value"),
        "municipality", "neighbourhood", "uf", "size", "title", "url",
        F.lit("new").alias("source"), F.lit(None).cast("long").alias("id"), "page_id", "pos",
    )
    return stored.unionByName(fresh)


def utc_date(ts: str):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def detail_rows_with_bytes(t: Tables) -> DataFrame:
    """Detail rows with the page's body size, one per page_id."""
    d = X.detail_rows(t.pages).withColumns(
        {"characteristics_json": F.to_json("characteristics"), "details_json": F.to_json("details")}
    )
    return d.select(*DETAIL_COLS, "spider", "html_bytes", "html_chars").dropDuplicates(["page_id"])


def page_payload_flags(t: Tables) -> DataFrame:
    """Every distinct page with `no_payload` (catalog: no usable pageProps; detail: no ad object)."""
    cat = catalog_page_facts(t).select(*PAGE_COLS, (~F.col("has_payload")).alias("no_payload"))
    det = detail_rows_with_bytes(t).select(
        "page_id", "run_id", F.lit("ad").alias("spider"), "request_url", F.col("page_url").alias("url"), "status",
        "fetched_at", "region_slug", (~F.col("has_payload")).alias("no_payload"),
    )
    other = distinct_pages(t).filter(~F.col("spider").isin("catalog", "ad")).select(
        *PAGE_COLS, F.lit(False).alias("no_payload")
    )
    return cat.unionByName(det).unionByName(other)
