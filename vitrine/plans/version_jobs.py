"""Jobs over listing versions: change detection, numbering, scrape status, keyed lookups,
work lists and the checks and typings of the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import values as V
from vitrine.functions.fingerprint import fingerprint
from vitrine.functions.urls import split_start_urls
from vitrine.operators import versions as VS
from vitrine.operators.sequence import ordered_neighbours, time_bucket
from vitrine.plans import common as C
from vitrine.sources import sinks
from vitrine.sources.schemas import BADGES_TYPE, CHARACTERISTICS_TYPE, DETAILS_TYPE
from vitrine.sources.tables import Tables

FP = "watched_state_fingerprint"


def detect_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encounters that start a new price state of their listing (no stored state used)."""
    kept = VS.detect_changes(C.written_encounters(C.tables(spark, sf_dir)))
    return kept.select("uid", "page_id", F.col("pos").cast("int"), FP, "fetched_at")


def municipality_price_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per municipality: listings, price versions, distinct price states and price cuts seen.

    Versions come from change detection over the fetched pages; a cut is a version whose typed
    price is below the same listing's previous version (which may lie in another municipality).
    """
    enc = C.written_encounters(C.tables(spark, sf_dir)).filter(F.col("uid") != "")
    kept = VS.detect_changes(enc).withColumn("price", V.money_from_json("price_json"))
    seq = ordered_neighbours(
        kept.select("uid", "page_id", "pos", "fetched_at", "municipality", FP, "price"),
        ["uid"], VS.ENCOUNTER_ORDER, ["price"], time_bucket("fetched_at", "day"),
    )
    cut = F.col("price").isNotNull() & F.col("prev_price").isNotNull() & (F.col("price") < F.col("prev_price"))
    # Distinct counts by successive aggregation (state, then listing, then municipality): each
    # level shuffles partial aggregates, where two countDistincts would expand every row first.
    per_state = seq.groupBy("municipality", "uid", FP).agg(
        F.count(F.lit(1)).alias("versions"), F.count_if(cut).alias("price_cuts")
    )
    per_listing = per_state.groupBy("municipality", "uid").agg(
        F.sum("versions").alias("versions"), F.count(F.lit(1)).alias("states"), F.sum("price_cuts").alias("price_cuts")
    )
    return per_listing.groupBy("municipality").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("versions").cast("bigint").alias("versions"),
        F.sum("states").cast("bigint").alias("states"),
        F.sum("price_cuts").cast("bigint").alias("price_cuts"),
    )


def latest_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Newest stored row of each uid, with its row count."""
    return VS.latest_versions(C.tables(spark, sf_dir).catalog_data)


def number_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank of each stored row within its uid by (scraped_date, id), and whether it is the latest."""
    out = VS.number_versions(C.tables(spark, sf_dir).catalog_data)
    return out.select("id", "uid", "version_no", "is_latest")


def mark_scraped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current scrape flag and time of every stored version, from the stored detail fetches."""
    return C.marked_catalog(C.tables(spark, sf_dir)).select("id", "code", "url_is_scraped", "url_scraped_date")


def catalog_ingest_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.new_versions(C.tables(spark, sf_dir))


def inherit_scrape_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """New versions with the current scrape status of their listing's highest-id stored row."""
    return catalog_ingest_rows(spark, sf_dir).select("uid", "version_no", "url_is_scraped", "url_scraped_date")


def join_versions_details(spark: SparkSession, sf_dir: str, on: str = "fingerprint") -> DataFrame:
    """Each stored version with the detail fetched for its exact price state (or code), if any."""
    t = C.tables(spark, sf_dir)
    out = VS.join_versions_details(t.catalog_data, t.ad_data, on)
    return out.select("id", "uid", FP, "detail_id", "detail_scraped_date", "detail_title")


def pending_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored versions whose listing page has not yet been fetched."""
    m = VS.pending_details(C.marked_catalog(C.tables(spark, sf_dir)))
    return m.select("id", "url", FP, "scraped_date")


def detail_worklist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Request list for the next detail crawl: one request per pending URL (oldest version).

    The list is written for the fetcher; pending versions with an empty URL are written to a
    separate report instead of being requested.
    """
    marked = C.marked_catalog(C.tables(spark, sf_dir))
    out = C.work_dir(spark, "detail_worklist")
    work = VS.detail_worklist(marked)
    sinks.write_parquet(work, f"{out}/requests")
    empty = VS.pending_details(marked).filter(F.col("url") == "").select("id", "uid", FP, "scraped_date")
    sinks.write_parquet(empty, f"{out}/empty_urls")
    return sinks.read_parquet(spark, f"{out}/requests")


def attach_fingerprint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each detail page with the fingerprint of the request that fetched it."""
    t = C.tables(spark, sf_dir)
    pages = C.distinct_pages(t).filter(F.col("spider") == "ad").select("page_id", "run_id", "request_url")
    return VS.attach_fingerprint(pages, t.requests).select("page_id", FP, "matched")


def start_list_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Request lists per run from the start-URL lists, split as each spider reads them."""
    s = C.tables(spark, sf_dir).start_lists
    items = s.select(
        "run_id", "spider",
        F.explode(
            F.when(F.col("spider") == "ad", split_start_urls("start_urls", trim=True)).otherwise(
                split_start_urls("start_urls", trim=False)
            )
        ).alias("e"),
    )
    return items.groupBy("run_id", "spider", F.col("e.request_url").alias("request_url")).agg(
        F.min("e.item_no").cast("int").alias("item_no")
    )


def open_requests(t: Tables) -> DataFrame:
    """Every URL that a crawl run was due to fetch and has no usable page for: its start URLs, the
    next pages its search pages point to, its logged requests, and whatever it tried to fetch.

    Due URLs and fetches are rows of one table, grouped by URL once."""
    key = ["run_id", "spider", "request_url"]
    page = ["page_id", "status", "fetched_at"]
    search = C.materialize(t.spark, C.catalog_page_facts(t).select(*key, *page, "has_payload", "next_url"), "search_pages")
    starts = t.start_lists.filter(F.col("spider").isin("catalog", "ad")).select(
        "run_id", "spider", F.explode(split_start_urls("start_urls", trim=True)["request_url"]).alias("request_url")
    )
    due = [
        starts,
        search.select("run_id", "spider", F.col("next_url").alias("request_url")),
        t.requests.select("run_id", F.lit("ad").alias("spider"), "request_url", FP),
        search.select(*key, *page, F.col("has_payload").alias("usable")),
        C.detail_rows(t).select("run_id", F.lit("ad").alias("spider"), "request_url", *page, (F.col("code") != "").alias("usable")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), due).filter(F.col("request_url").isNotNull())
    urls = rows.groupBy(*key).agg(
        F.count("page_id").alias("attempts"),
        F.max_by("status", F.struct("fetched_at", "page_id")).alias("last_status"),
        F.min(FP).alias(FP),
        F.coalesce(F.bool_or("usable"), F.lit(False)).alias("usable"),
    )
    return urls.filter(~F.col("usable")).drop("usable")


def crawl_resume_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each crawl run still has to fetch, written for the fetcher by run and spider."""
    path = C.work_dir(spark, "crawl_resume_plan")
    plan = open_requests(C.tables(spark, sf_dir))
    sinks.write_parquet(plan, path, partition_by=["run_id", "spider"])
    return sinks.read_parquet(spark, path, plan.schema)


def detail_crawl_start(spark: SparkSession, sf_dir: str, run_ids: list[str] | None = None) -> DataFrame:
    """Detail requests with which the runs `run_ids` start: a run's seed URLs when its start lists
    hold any, otherwise the whole queue of pending listings, never both. The default runs are the
    first and the last in the start lists. The list is written for the fetcher and read back."""
    lists = C.tables(spark, sf_dir).start_lists
    if run_ids is None:
        run_ids = sorted({r for r in lists.agg(F.min("run_id"), F.max("run_id")).first() if r is not None})
    seeds = start_list_requests(spark, sf_dir).filter(
        (F.col("spider") == "ad") & F.col("run_id").isin(run_ids) & (F.col("request_url") != "")
    )
    # At most one row for each of the given runs.
    seeded = {r["run_id"] for r in seeds.select("run_id").distinct().collect()}
    waiting = F.array(*[F.lit(r) for r in run_ids if r not in seeded]).cast("array<string>")
    queue = VS.detail_worklist(C.marked_catalog(C.tables(spark, sf_dir)))
    requests = seeds.select("run_id", "request_url", F.lit(None).cast("string").alias(FP), F.lit("urls").alias("source")).unionByName(
        queue.select(F.explode(waiting).alias("run_id"), "request_url", FP, F.lit("database").alias("source"))
    )
    out = C.work_dir(spark, "detail_crawl_start")
    sinks.write_parquet(requests, f"{out}/requests")
    return sinks.read_parquet(spark, f"{out}/requests")


def listing_current_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current state of every listing: latest fingerprint and price, version count, last sighting
    and scrape status."""
    t = C.tables(spark, sf_dir)
    # The encounters feed both the change detection and the last sighting: parse pages once.
    enc = C.materialize(spark, C.encounters(t), "encounters")
    new = C.new_versions(t, enc=enc)
    stored = C.marked_catalog(t).filter(F.col("uid") != "")
    price_j, _ = C.stored_price()
    s_rows = stored.select(
        "uid", FP, V.money_from_json(price_j).alias("price"), "scraped_date",
        F.struct("scraped_date", F.col("id").alias("a"), F.lit(0).alias("b")).alias("o"), "url_is_scraped",
    )
    n_rows = new.filter(F.col("uid") != "").select(
        "uid", FP, V.money_from_json("price_json").alias("price"), "scraped_date",
        F.struct("scraped_date", F.col("page_id").alias("a"), F.col("pos").cast("long").alias("b")).alias("o"),
        "url_is_scraped",
    )
    versions = s_rows.unionByName(n_rows).groupBy("uid").agg(
        F.max_by(F.struct(FP, "price", "url_is_scraped"), "o").alias("l"),
        F.count(F.lit(1)).alias("versions"),
        F.max("scraped_date").alias("last_stored"),
    )
    seen = enc.filter(F.col("uid") != "").groupBy("uid").agg(F.max("fetched_at").alias("last_fetch"))
    return versions.join(seen, "uid", "left").select(
        "uid",
        F.col(f"l.{FP}").alias("latest_fingerprint"),
        F.col("l.price").alias("price"),
        "versions",
        F.coalesce("last_fetch", "last_stored").alias("last_seen"),
        F.coalesce(F.col("l.url_is_scraped"), F.lit(0)).cast("int").alias("is_scraped"),
    )


def type_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed money, area, counts and listing time of every stored version."""
    c = C.tables(spark, sf_dir).catalog_data
    price_j, old_j = C.stored_price()
    return c.select(
        "id",
        V.money_from_json(price_j).alias("price"),
        F.coalesce(V.money_from_json(old_j), V.money_from_text("old_price")).alias("old_price"),
        V.money_from_text("condominio").alias("condominio"),
        V.money_from_text("iptu").alias("iptu"),
        V.leading_int("size").alias("size_m2"),
        V.int_text("rooms").alias("rooms"),
        V.int_text("bathrooms").alias("bathrooms"),
        V.int_text("garage_spaces").alias("garage_spaces"),
        F.try_to_timestamp(F.col("date"), F.lit("yyyy-MM-dd'T'HH:mm:ss")).cast("timestamp_ntz").alias("listed_at"),
    )


def recomputed_fingerprint(catalog: DataFrame) -> DataFrame:
    """Each stored version with its fingerprint recomputed from its stored watched fields: the
    entries of the stored `pricing` JSON with their JSON types, `old_price` and `price_reduction_badge`.
    The column `old_price` is text; it stands for a number when `pricing` holds that number, else for a
    JSON string. Without a JSON object as pricing there is no fingerprint."""
    price_j, old_j = C.stored_price()
    outer_old = F.when((F.col("old_price") == old_j) & old_j.rlike("^-?[0-9]"), old_j).when(F.col("old_price").isNotNull(), V.json_string("old_price"))
    is_object = F.schema_of_variant(F.try_parse_json("pricing")).startswith("OBJECT")
    found = fingerprint("uid", price_j, old_j, F.coalesce("price_reduction_badge", F.lit(0)), outer_old)
    return catalog.withColumn("recomputed", F.when(is_object, found))


def fingerprint_checks(catalog: DataFrame) -> DataFrame:
    """Per stored row: recomputed fingerprint, whether it matches the stored one, and whether the
    same uid's preceding row by (scraped_date, id) has the same stored fingerprint (a version
    that should not have been stored). The previous-row lookup is split by day so that the
    shared '' uid of id-less listings does not land in one task."""
    checked = recomputed_fingerprint(catalog).select(
        "id", "uid", "scraped_date", FP, "recomputed", F.coalesce(F.col("recomputed") == F.col(FP), F.lit(False)).alias("matches")
    )
    seq = ordered_neighbours(checked, ["uid"], VS.STORED_ORDER, [FP], time_bucket("scraped_date", "day"), "prev_")
    return seq.select(
        "id", "uid", FP, "recomputed", "matches",
        F.coalesce(F.col(f"prev_{FP}") == F.col(FP), F.lit(False)).alias("repeats_previous"),
    )


def validate_catalog_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute every stored fingerprint; rows that fail (mismatch or unchanged repeat) are also
    written to their own report."""
    checks = fingerprint_checks(C.tables(spark, sf_dir).catalog_data)
    out = C.work_dir(spark, "validate_catalog_fingerprints")
    sinks.write_parquet(checks, f"{out}/checks")
    done = sinks.read_parquet(spark, f"{out}/checks")
    sinks.write_parquet(done.filter(~F.col("matches") | F.col("repeats_previous")), f"{out}/failures")
    return done.select("id", "recomputed", "matches", "repeats_previous")


NESTED_COLUMNS = {
    "catalog_data": [("pricing", "object"), ("characteristics", CHARACTERISTICS_TYPE), ("details", DETAILS_TYPE),
                     ("badges", BADGES_TYPE)],
    "ad_data": [("pricing", "object"), ("characteristics", CHARACTERISTICS_TYPE), ("details", DETAILS_TYPE)],
}


def _typed(text, kind: str):
    """Stored JSON text as the typed value the jobs use; `pricing` keeps each value's JSON type."""
    if kind == "object":
        return F.from_json(text, "map<string, variant>")
    return F.from_json(text, kind)


def _entries(text):
    """Top-level keys or elements of a JSON text; null for null."""
    v = F.try_parse_json(text)
    sch = F.schema_of_variant(v)
    return (
        F.when(sch.startswith("OBJECT"), F.size(F.from_json(text, "map<string, string>")))
        .when(sch.startswith("ARRAY"), F.size(F.from_json(text, "array<string>")))
    ).cast("int")


def serialize_nested(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse every nested JSON column of the stored tables into its typed form, write it back as
    JSON text and check that the text parses to the same value (key order and white space may
    differ; non-ASCII stays unescaped). One row per stored row and column."""
    t = C.tables(spark, sf_dir)
    parts = []
    for table_name, df in (("catalog_data", t.catalog_data), ("ad_data", t.ad_data)):
        checks = []
        for column, kind in NESTED_COLUMNS[table_name]:
            text = F.col(column)
            rewritten = F.to_json(_typed(text, kind))
            same = F.to_json(F.try_parse_json(text)) == F.to_json(F.try_parse_json(rewritten))
            checks.append(
                F.struct(
                    F.lit(column).alias("column_name"),
                    _entries(text).alias("entries"),
                    F.when(text.isNull(), rewritten.isNull()).otherwise(F.coalesce(same, F.lit(False)))
                    .alias("round_trip_equal"),
                )
            )
        # One scan per table; each stored row yields one row per nested column.
        parts.append(
            df.select(F.lit(table_name).alias("table_name"), "id", F.explode(F.array(*checks)).alias("c")).select(
                "table_name", "id", "c.column_name", "c.entries", "c.round_trip_equal"
            )
        )
    return parts[0].unionByName(parts[1])


def version_refetch_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listings whose newest stored version has no successful detail fetch for its own price
    state. A price change never triggers a new detail fetch, so these are the listings whose
    detail page is out of date. Per such uid (not ''): the newest version's id, fingerprint and
    typed price, the typed price of the uid's newest version that does have a fetch
    (`fetched_price`, null when none) and the change between them in percent."""
    t = C.tables(spark, sf_dir)
    price_j, _ = C.stored_price()
    versions = t.catalog_data.filter(F.col("uid") != "").select(
        "uid", "id", "scraped_date", FP, V.money_from_json(price_j).alias("price")
    )
    fetched = (
        t.ad_data.filter((F.col("code") != "") & F.col(FP).isNotNull()).select(FP).distinct()
        .withColumn("_fetched", F.lit(True))
    )
    tagged = versions.join(fetched, FP, "left").withColumn("_fetched", F.coalesce("_fetched", F.lit(False)))
    order = F.struct(*VS.STORED_ORDER)
    per_uid = tagged.groupBy("uid").agg(
        F.max_by(F.struct("id", FP, "price", "_fetched"), order).alias("_n"),
        F.max_by(F.col("price"), F.when(F.col("_fetched"), order)).alias("fetched_price"),
    )
    stale = per_uid.filter(~F.col("_n._fetched"))
    return stale.select(
        "uid", F.col("_n.id").alias("id"), F.col(f"_n.{FP}").alias(FP), F.col("_n.price").alias("price"),
        "fetched_price",
        (F.lit(100.0) * (F.col("_n.price").cast("double") / F.col("fetched_price").cast("double") - 1)).alias(
            "change_pct"
        ),
    )


# Reference SQL (DuckDB dialect) for the jobs above over the stored tables, registered as views
# named after them. The test suite checks each job against its statement.

LATEST_VERSIONS_SQL = """
SELECT uid, id, watched_state_fingerprint, scraped_date, versions
FROM (
  SELECT uid, id, watched_state_fingerprint, scraped_date,
         count(*) OVER (PARTITION BY uid) AS versions,
         row_number() OVER (PARTITION BY uid ORDER BY scraped_date DESC, id DESC) AS rn
  FROM catalog_data
) WHERE rn = 1
"""

NUMBER_VERSIONS_SQL = """
SELECT id, uid, CAST(row_number() OVER w AS INTEGER) AS version_no,
       row_number() OVER w = count(*) OVER (PARTITION BY uid) AS is_latest
FROM catalog_data
WINDOW w AS (PARTITION BY uid ORDER BY scraped_date, id)
"""

MARK_SCRAPED_SQL = """
WITH first_seen AS (
  SELECT code, min(scraped_date) AS first_seen FROM catalog_data WHERE code <> '' GROUP BY code
), last_fetch AS (
  SELECT code, max(scraped_date) AS f FROM ad_data WHERE code <> '' GROUP BY code
), counting AS (
  SELECT s.code, CASE WHEN l.f >= s.first_seen THEN l.f END AS f
  FROM first_seen s LEFT JOIN last_fetch l ON s.code = l.code
)
SELECT c.id, c.code,
       CAST(CASE WHEN c.code = '' THEN c.url_is_scraped
                 WHEN c.url_is_scraped = 1 OR k.f IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS url_is_scraped,
       CASE WHEN c.code = '' THEN c.url_scraped_date ELSE greatest(c.url_scraped_date, k.f) END AS url_scraped_date
FROM catalog_data c LEFT JOIN counting k ON c.code = k.code
"""

PENDING_DETAILS_SQL = f"""
WITH m AS ({MARK_SCRAPED_SQL})
SELECT c.id, c.url, c.watched_state_fingerprint, c.scraped_date
FROM catalog_data c JOIN m ON c.id = m.id
WHERE m.url_is_scraped = 0
"""

JOIN_VERSIONS_DETAILS_SQL = """
WITH best AS (
  SELECT watched_state_fingerprint, id AS detail_id, scraped_date AS detail_scraped_date, title AS detail_title
  FROM (
    SELECT *, row_number() OVER (PARTITION BY watched_state_fingerprint ORDER BY scraped_date DESC, id DESC) AS rn
    FROM ad_data WHERE code <> '' AND watched_state_fingerprint IS NOT NULL
  ) WHERE rn = 1
)
SELECT c.id, c.uid, c.watched_state_fingerprint, b.detail_id, b.detail_scraped_date, b.detail_title
FROM catalog_data c LEFT JOIN best b ON c.watched_state_fingerprint = b.watched_state_fingerprint
"""

DETAIL_WORKLIST_SQL = f"""
WITH m AS ({MARK_SCRAPED_SQL}),
pending AS (
  SELECT c.* FROM catalog_data c JOIN m ON c.id = m.id WHERE m.url_is_scraped = 0 AND c.url <> ''
)
SELECT url AS request_url, watched_state_fingerprint, id AS source_id
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY scraped_date, id) AS rn FROM pending)
WHERE rn = 1
"""

START_LIST_REQUESTS_SQL = r"""
WITH items AS (
  SELECT run_id, spider,
         unnest(string_split(start_urls, ',')) AS item,
         unnest(generate_series(0, len(string_split(start_urls, ',')) - 1)) AS item_no
  FROM start_lists
), cleaned AS (
  SELECT run_id, spider, item_no,
         CASE WHEN spider = 'ad' THEN regexp_replace(item, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')
              ELSE item END AS request_url
  FROM items
)
SELECT run_id, spider, request_url, CAST(min(item_no) AS INTEGER) AS item_no
FROM cleaned
WHERE spider <> 'ad' OR request_url <> ''
GROUP BY run_id, spider, request_url
"""

_MONEY_TEXT = r"""TRY_CAST(replace(replace(NULLIF(regexp_extract({x}, '[0-9][0-9.]*(,[0-9]+)?', 0), ''), '.', ''), ',', '.')
                 AS DECIMAL(14,2))"""
_MONEY_JSON = (
    "CASE WHEN json_type(pricing, '$.{k}') = 'VARCHAR' THEN "
    + _MONEY_TEXT.format(x="json_extract_string(pricing, '$.{k}')")
    + " WHEN json_type(pricing, '$.{k}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "THEN TRY_CAST(json_extract_string(pricing, '$.{k}') AS DECIMAL(14,2)) END"
)
_STRIPPED = r"regexp_replace({x}, '^[\s\p{{Z}}\x{{85}}]+|[\s\p{{Z}}\x{{85}}]+$', '', 'g')"
_INT_TEXT = (
    "CASE WHEN regexp_matches(" + _STRIPPED + ", '^-?[0-9]+$') THEN TRY_CAST(" + _STRIPPED + " AS INTEGER) END"
)

TYPE_COLUMNS_SQL = f"""
SELECT id,
       {_MONEY_JSON.format(k="price")} AS price,
       coalesce({_MONEY_JSON.format(k="old_price")}, {_MONEY_TEXT.format(x="old_price")}) AS old_price,
       {_MONEY_TEXT.format(x="condominio")} AS condominio,
       {_MONEY_TEXT.format(x="iptu")} AS iptu,
       TRY_CAST(NULLIF(regexp_extract({_STRIPPED.format(x="size")}, '^([0-9]+)', 1), '') AS INTEGER) AS size_m2,
       {_INT_TEXT.format(x="rooms")} AS rooms,
       {_INT_TEXT.format(x="bathrooms")} AS bathrooms,
       {_INT_TEXT.format(x="garage_spaces")} AS garage_spaces,
       try_strptime(date, '%Y-%m-%dT%H:%M:%S') AS listed_at
FROM catalog_data
"""

VERSION_REFETCH_CANDIDATES_SQL = f"""
WITH fetched AS (
  SELECT DISTINCT watched_state_fingerprint FROM ad_data
  WHERE code <> '' AND watched_state_fingerprint IS NOT NULL
), v AS (
  SELECT c.uid, c.id, c.scraped_date, c.watched_state_fingerprint,
         {_MONEY_JSON.format(k="price")} AS price,
         f.watched_state_fingerprint IS NOT NULL AS is_fetched
  FROM catalog_data c LEFT JOIN fetched f ON c.watched_state_fingerprint = f.watched_state_fingerprint
  WHERE c.uid <> ''
), newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY scraped_date DESC, id DESC) AS rn FROM v
  ) WHERE rn = 1 AND NOT is_fetched
), newest_fetched AS (
  SELECT uid, price AS fetched_price FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY scraped_date DESC, id DESC) AS rn
    FROM v WHERE is_fetched
  ) WHERE rn = 1
)
SELECT n.uid, n.id, n.watched_state_fingerprint, n.price, f.fetched_price,
       100.0 * (CAST(n.price AS DOUBLE) / CAST(f.fetched_price AS DOUBLE) - 1) AS change_pct
FROM newest n LEFT JOIN newest_fetched f ON n.uid = f.uid
"""

VALIDATE_CATALOG_FINGERPRINTS_SQL = """
WITH r AS (
  SELECT id, uid, scraped_date, watched_state_fingerprint,
         CASE WHEN json_type(pricing) = 'OBJECT' THEN sha256(
           '{"uid": ' || CAST(to_json(uid) AS VARCHAR)
           || ', "watched": {"old_price": ' || coalesce(
                CASE WHEN json_type(pricing, '$.old_price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                      AND CAST(json_extract(pricing, '$.old_price') AS VARCHAR) = old_price
                     THEN old_price ELSE CAST(to_json(old_price) AS VARCHAR) END, 'null')
           || ', "price_reduction_badge": ' || CAST(coalesce(price_reduction_badge, 0) AS VARCHAR)
           || ', "pricing": {'
           || concat_ws(', ',
                CASE WHEN json_extract(pricing, '$.old_price') IS NOT NULL
                     THEN '"old_price": ' || CAST(json_extract(pricing, '$.old_price') AS VARCHAR) END,
                CASE WHEN json_extract(pricing, '$.price') IS NOT NULL
                     THEN '"price": ' || CAST(json_extract(pricing, '$.price') AS VARCHAR) END)
           || '}}}') END AS recomputed
  FROM catalog_data
)
SELECT id, recomputed, coalesce(recomputed = watched_state_fingerprint, false) AS matches,
       coalesce(lag(watched_state_fingerprint) OVER (PARTITION BY uid ORDER BY scraped_date, id)
                = watched_state_fingerprint, false) AS repeats_previous
FROM r
"""
