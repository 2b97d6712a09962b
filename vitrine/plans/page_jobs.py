"""Jobs over fetched pages: validation, quarantine, payload extraction and the per-field projections.

Each public function takes (spark, data folder) and returns a DataFrame; jobs that save output
write it under a fresh folder of the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import values as V
from vitrine.operators import extract as X
from vitrine.plans import common as C
from vitrine.sources import sinks
from vitrine.sources.tables import page_is_usable, unusable_reason


def scan_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Usable pages (known spider, status 2xx / 403 / 404, a body), one per page_id.

    Unusable pages are written to a quarantine folder with their reason, and page_ids delivered
    more than once are written to a report beside it.
    """
    t = C.tables(spark, sf_dir)
    pages = t.pages.select(
        *C.PAGE_COLS, F.length("html").cast("int").alias("html_chars"), page_is_usable().alias("usable"),
        unusable_reason().alias("reason"),
    )
    out = C.work_dir(spark, "scan_pages")
    sinks.write_parquet(pages.filter(~F.col("usable")).select("page_id", "reason").dropDuplicates(["page_id"]),
                        f"{out}/quarantine")
    repeats = pages.groupBy("page_id").agg(F.count(F.lit(1)).alias("deliveries")).filter("deliveries > 1")
    sinks.write_parquet(repeats, f"{out}/repeated_page_ids")
    return (
        pages.filter("usable")
        .select("page_id", "spider", "status", "fetched_at", "html_chars")
        .dropDuplicates(["page_id"])
    )


def quarantine_rows(t) -> DataFrame:
    facts = C.catalog_page_facts(t)
    return facts.filter(~F.col("has_payload")).select(
        "page_id", "url", "status", F.col("html_chars").cast("int").alias("html_chars"), "reason"
    )


def quarantine_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search-result pages with no usable payload, with URL, status, length and reason.

    Every such page is saved (partitioned by status); the saved rows are returned.
    """
    rows = quarantine_rows(C.tables(spark, sf_dir))
    path = C.work_dir(spark, "quarantine")
    sinks.write_parquet(rows, path, partition_by=["status"])
    return sinks.read_parquet(spark, path).select("page_id", "url", F.col("status").cast("int"), "html_chars", "reason")


def extract_catalog_payload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payload state, paging numbers (JSON text) and ad count of each search-result page."""
    f = C.catalog_page_facts(C.tables(spark, sf_dir))
    return f.select(
        "page_id", "has_payload", "total_of_ads", "page_size", "page_index",
        F.when(F.col("has_payload"), F.coalesce("ad_count", F.lit(0))).cast("int").alias("ad_count"),
    )


def extract_detail_payload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payload state, listing code and description length of each detail page."""
    d = C.detail_rows(C.tables(spark, sf_dir))
    return d.select("page_id", "has_payload", "code", F.length("description").cast("int").alias("description_chars"))


def explode_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per ads[] element of each payload page, in page order."""
    lst = C.all_listings(C.tables(spark, sf_dir))
    return lst.select("page_id", F.col("pos").cast("int"), "uid").dropDuplicates(["page_id", "pos"])


def drop_unidentified(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ads[] elements dropped for having neither a listing id nor a title."""
    lst = X.unidentified(C.all_listings(C.tables(spark, sf_dir)))
    return lst.select("page_id", F.col("pos").cast("int")).dropDuplicates(["page_id", "pos"])


def _enc(spark, sf_dir) -> DataFrame:
    return C.encounters_full(C.tables(spark, sf_dir))


def _one_per_encounter(df: DataFrame, *cols) -> DataFrame:
    return df.select("page_id", F.col("pos").cast("int"), *cols).dropDuplicates(["page_id", "pos"])


def project_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identity, text columns and flags of each kept encounter."""
    return _one_per_encounter(
        _enc(spark, sf_dir), "uid", "title", "url", "location", "category_name", *[n for n, _ in X.FLAGS]
    )


def promote_properties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The seven promoted catalog properties as columns, the last duplicate winning."""
    return _one_per_encounter(_enc(spark, sf_dir), *X.CATALOG_PROMOTED)


def build_characteristics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feature map of each kept encounter from its re_features / re_complex_features properties."""
    e = _enc(spark, sf_dir).select("page_id", F.col("pos").cast("int"), "characteristics")
    return sinks.dedup_by(e, ["page_id", "pos"])


def build_residual_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """label -> value map of every labelled, non-promoted property of each kept encounter."""
    e = _enc(spark, sf_dir).select("page_id", F.col("pos").cast("int"), "details")
    return sinks.dedup_by(e, ["page_id", "pos"])


def build_pricing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price and old price of each kept encounter as JSON text, falsy values omitted."""
    return _one_per_encounter(
        _enc(spark, sf_dir), F.col("price_json").alias("price_json"), F.col("old_price_json").alias("old_price_json")
    )


def build_badges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set display badges of each kept encounter, in fixed order."""
    e = _enc(spark, sf_dir).select("page_id", F.col("pos").cast("int"), "badges")
    return sinks.dedup_by(e, ["page_id", "pos"])


def normalize_listing_time(spark: SparkSession, sf_dir: str, tz: str = X.DEFAULT_TZ) -> DataFrame:
    """Listing time of each kept encounter: epoch seconds as local ISO text, other text as it is."""
    return _one_per_encounter(C.encounters_full(C.tables(spark, sf_dir), tz), "date")


def fingerprint_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Watched-state fingerprint of each kept encounter."""
    return _one_per_encounter(_enc(spark, sf_dir), "uid", "watched_state_fingerprint")


def flatten_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Location fields of encounters (pos set) and of detail pages with a payload (pos null)."""
    t = C.tables(spark, sf_dir)
    cat = C.encounters(t).select(
        F.lit("catalog").alias("spider"), "page_id", F.col("pos").cast("int"), "neighbourhood", "municipality", "uf",
        F.lit(None).cast("string").alias("full_location"),
    )
    det = C.detail_rows(t).filter("has_payload").select(
        F.lit("ad").alias("spider"), "page_id", F.lit(None).cast("int").alias("pos"), "neighbourhood",
        "municipality", "uf", "full_location",
    )
    return cat.unionByName(det)


def build_breadcrumb(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Breadcrumb path of each detail page ('' without payload)."""
    return C.detail_rows(C.tables(spark, sf_dir)).select("page_id", "breadcrumb")


def project_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exactly one detail row per detail page, near-empty for failed pages."""
    return C.detail_rows(C.tables(spark, sf_dir)).select(
        "page_id", "title", "description", "code", "date", "url", "street_address", "municipality",
        "municipality_id", "uf", "zipcode", "zone", "zone_id", "region", "lat", "lng",
    )


def apply_defaults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Processing time, upload flag and scrape status filled on new catalog and detail rows."""
    t = C.tables(spark, sf_dir)
    cat = C.encounters(t).select(
        F.lit("catalog").alias("spider"), "page_id", F.col("pos").cast("int"),
        F.col("fetched_at").alias("scraped_date"), F.lit(0).alias("uploaded_to_cloud"),
        F.lit(0).alias("url_is_scraped"),
    )
    det = C.detail_rows(t).select(
        F.lit("ad").alias("spider"), "page_id", F.lit(None).cast("int").alias("pos"),
        F.col("fetched_at").alias("scraped_date"), F.lit(0).alias("uploaded_to_cloud"),
        F.lit(None).cast("int").alias("url_is_scraped"),
    )
    return cat.unionByName(det)


def next_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """URL of the next search-result page of each payload page, when one is due."""
    f = C.catalog_page_facts(C.tables(spark, sf_dir))
    return f.filter(F.col("next_url").isNotNull()).select(
        "page_id", "next_url", "next_index", F.col("pages").cast("int").alias("pages")
    )


def run_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per run, spider and status: pages, body bytes, payload-less pages, kept and dropped ads."""
    t = C.tables(spark, sf_dir)
    cat = C.catalog_page_facts(t).select(
        "page_id", "run_id", "spider", "status", "html_bytes", (~F.col("has_payload")).alias("no_payload"),
        F.coalesce("encounters", F.lit(0)).alias("encounters"), F.coalesce("dropped", F.lit(0)).alias("dropped"),
    )
    det = C.detail_rows_with_bytes(t).select(
        "page_id", "run_id", "spider", "status", "html_bytes", (~F.col("has_payload")).alias("no_payload"),
        F.lit(0).cast("long").alias("encounters"), F.lit(0).cast("long").alias("dropped"),
    )
    other = C.distinct_pages(t).filter(~F.col("spider").isin("catalog", "ad")).select(
        "page_id", "run_id", "spider", "status", "html_bytes", F.lit(False).alias("no_payload"),
        F.lit(0).cast("long").alias("encounters"), F.lit(0).cast("long").alias("dropped"),
    )
    rows = cat.unionByName(det).unionByName(other)
    return rows.groupBy("run_id", "spider", "status").agg(
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum("html_bytes"), F.lit(0)).cast("long").alias("html_bytes"),
        F.count_if("no_payload").alias("no_payload"),
        F.sum("encounters").cast("long").alias("encounters"),
        F.sum("dropped").cast("long").alias("dropped"),
    )


def block_rate_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily share of blocked (403), missing (404) and payload-less pages per spider and region."""
    rows = C.page_payload_flags(C.tables(spark, sf_dir))
    return (
        rows.groupBy(C.utc_date("fetched_at").alias("day"), "spider", "region_slug")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.count_if(F.col("status") == 403).alias("blocked"),
            F.count_if(F.col("status") == 404).alias("missing"),
            F.count_if("no_payload").alias("no_payload"),
        )
        .withColumn("blocked_rate", F.col("blocked") / F.col("pages"))
    )


def property_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile of the property entries sent: per (spider, name, label) how often, in how many ads,
    how often repeated within one ad and how often without a value."""
    t = C.tables(spark, sf_dir)
    cat = sinks.dedup_by(C.encounters_full(t).select("page_id", "pos", "properties"), ["page_id", "pos"])
    cat = cat.select(F.lit("catalog").alias("spider"), "page_id", "pos", "properties")
    det = X.detail_pages(t.pages.filter(F.col("spider") == "ad")).filter("has_payload")
    det = sinks.dedup_by(det.select("page_id", F.col("ad")["properties"].alias("properties")), ["page_id"])
    det = det.select(F.lit("ad").alias("spider"), "page_id", F.lit(-1).alias("pos"), "properties")
    ad_key = ["spider", "page_id", "pos"]
    el = cat.unionByName(det).select(*ad_key, F.explode("properties").alias("p")).select(
        *ad_key, F.col("p.name").alias("name"), V.variant_text("p.label").alias("label"),
        F.col("p.value").isNull().alias("null_value"),
    )
    # Per ad and (name, label); a name is repeated in an ad when it occurs there more than once.
    per_ad = el.groupBy(*ad_key, "name", "label").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if("null_value").alias("null_values")
    )
    name_n = F.sum("entries").over(Window.partitionBy(*ad_key, "name"))
    per_ad = per_ad.withColumn("rep", F.col("name").isNotNull() & (name_n > 1))
    return per_ad.groupBy("spider", "name", "label").agg(
        F.sum("entries").cast("long").alias("entries"),
        F.count(F.lit(1)).alias("ads"),
        F.count_if("rep").alias("repeated_in_ad"),
        F.sum("null_values").cast("long").alias("null_values"),
    )
