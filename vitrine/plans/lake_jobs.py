"""The lake: raw landing (gzip JSON lines by spider / day / region), typed silver tables and the
gold fact and dimension, with full and date-range rebuilds and CSV exports of analyst SQL.

Raw keeps every encounter before change detection and every detail page, with all the values that
the pages yield. Silver is built from raw, gold from silver, each replacing its earlier build, so
that the pages themselves are needed only once and rebuilding twice changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import values as V
from vitrine.operators import versions as VS
from vitrine.plans import common as C
from vitrine.sources import sinks
from vitrine.sources.schemas import CHARACTERISTICS_TYPE
from vitrine.sources.tables import Tables

FP = "watched_state_fingerprint"
RAW_SCHEMA = "value string, spider string, dt date, region string"
RAW_LINE_SCHEMA = "page_id bigint, pos int, uid string, code string, watched_state_fingerprint string"
RAW_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# Types of the values in raw lines that are not text.
RAW_TYPES = {
    "page_id": "bigint", "pos": "int", "fetched_at": "timestamp", "status": "int", "has_payload": "boolean",
    "professional_ad": "int", "is_featured": "int", "fixed_on_top": "int", "price_reduction_badge": "int",
    "has_real_estate_highlight": "int", "page_index_int": "bigint", "page_size_int": "bigint",
    "neighbourhood_id": "bigint", "municipality_id": "bigint", "zone_id": "bigint", "lat": "double", "lng": "double",
}


# ------------------------------------------------------------------------------------ raw


def raw_lines(rows: DataFrame, spider: str, columns: list[str], keys: tuple[str, ...] = ()) -> DataFrame:
    """One JSON line per row with its folder: spider, UTC day of the fetch and the crawl's region. The columns
    that tell rows apart (`keys`) are kept beside it."""
    return rows.select(
        *keys, F.lit(spider).alias("spider"), C.utc_date("fetched_at").alias("dt"),
        F.coalesce("region_slug", F.lit("unknown")).alias("region"),
        F.to_json(F.struct(*columns), RAW_TIMES).alias("value"),
    )


def raw_catalog_lines(enc: DataFrame) -> DataFrame:
    """One raw JSON line per kept encounter (before change detection)."""
    return raw_lines(enc, "catalog", C.ENCOUNTER_COLS)


def raw_detail_lines(rows: DataFrame) -> DataFrame:
    """One raw JSON line per detail page (failed fetches included); `region` inside the line is
    the detail's own region field, the folder's `region` is the crawl's region slug."""
    return raw_lines(rows, "ad", [*C.DETAIL_COLS, FP])


def land_raw(lines: DataFrame, root: str) -> None:
    """Append raw lines as gzip text under spider=/dt=/region=; existing files are never touched."""
    folders = ["spider", "dt", "region"]
    (
        lines.select("value", *folders)
        .hint("rebalance", *folders)
        .write.mode("append")
        .partitionBy(*folders)
        .option("compression", "gzip")
        .text(root)
    )


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines with partition values taken from the folder names (no suffix filter)."""
    return spark.read.schema(RAW_SCHEMA).option("basePath", root).text(root)


def _parsed_lines(spark: SparkSession, root: str, spider: str, columns: list[str], keys: list[str]) -> DataFrame:
    schema = ", ".join(f"{c} {RAW_TYPES.get(c, 'string')}" for c in columns)
    lines = read_raw(spark, root).filter(F.col("spider") == spider)
    parsed = lines.select(F.from_json("value", schema, RAW_TIMES).alias("line"))
    # Each line stays one value until copies are gone: sorting and comparing many columns costs more.
    return parsed.select(*[F.col(f"line.{k}").alias(k) for k in keys], "line").dropDuplicates(keys).select("line.*")


# What the silver and gold tables take from the raw lines.
SILVER_ENCOUNTER_COLS = [
    "page_id", "pos", "run_id", "fetched_at", "uid", "title", "neighbourhood", "municipality", "uf", "price_json", "old_price_json",
    "size", "rooms", "category_name", "characteristics_json", FP,
]
SILVER_DETAIL_COLS = [
    "page_id", "fetched_at", "has_payload", "code", "description", "price_value_json", "size", "neighbourhood", "neighbourhood_id",
    "municipality", "municipality_id", "uf", "zone", "region", "lat", "lng", FP,
]


def raw_encounters(spark: SparkSession, root: str, columns: list[str] = C.ENCOUNTER_COLS) -> DataFrame:
    """The landed encounters as they were parsed; those landed more than once count once."""
    return _parsed_lines(spark, root, "catalog", columns, ["page_id", "pos"])


def raw_details(spark: SparkSession, root: str, columns: list[str] = [*C.DETAIL_COLS, FP]) -> DataFrame:
    """The landed detail rows with their request's fingerprint, one per page."""
    return _parsed_lines(spark, root, "ad", columns, ["page_id"])


def tagged_details(t: Tables) -> DataFrame:
    """Detail rows with the fingerprint of the request that fetched them."""
    return VS.attach_fingerprint(C.detail_rows(t), t.requests)


def page_catalog_lines(t: Tables) -> DataFrame:
    """The raw lines of all encounters of the pages, each (page_id, pos) once. Copies are removed from the
    finished lines, which are one column to sort instead of forty."""
    return raw_lines(C.encounters_full(t), "catalog", C.ENCOUNTER_COLS, ("page_id", "pos")).dropDuplicates(["page_id", "pos"])


def land_all_raw(spark: SparkSession, t: Tables, root: str) -> None:
    land_raw(page_catalog_lines(t), root)
    land_raw(raw_detail_lines(tagged_details(t)), root)


def raw_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land every encounter and detail row as raw gzip JSON lines; count lines per partition
    read back from the files."""
    root = C.work_dir(spark, "raw")
    land_all_raw(spark, C.tables(spark, sf_dir), root)
    return read_raw(spark, root).groupBy("spider", "dt", "region").agg(F.count(F.lit(1)).alias("rows"))


def scan_raw(
    spark: SparkSession, sf_dir: str, spider: str = "catalog", start: str = "2026-04-01",
    end: str = "2026-04-30", region: str = "sp-capital",
) -> DataFrame:
    """Landed raw lines of one spider, date range and region; partitions outside are not read."""
    root = C.work_dir(spark, "raw")
    land_all_raw(spark, C.tables(spark, sf_dir), root)
    raw = read_raw(spark, root).filter(
        (F.col("spider") == spider)
        & F.col("dt").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        & (F.col("region") == region)
    )
    line = F.from_json("value", RAW_LINE_SCHEMA)
    return raw.select(
        line["page_id"].alias("page_id"), line["pos"].alias("pos"),
        F.coalesce(line["uid"], line["code"]).alias("uid"), "dt", F.col("region").alias("region_slug"),
    )


# --------------------------------------------------------------------------------- silver

SILVER_CATALOG_COLS = [
    "uid", "version_no", "dt", "page_id", "pos", FP, "price", "old_price", "municipality", "title",
]


# Named when the table is read, since a build without rows leaves no file to take it from.
SILVER_CATALOG_SCHEMA = (
    f"uid string, version_no int, dt date, page_id bigint, pos int, {FP} string, price decimal(14,2), "
    "old_price decimal(14,2), municipality string, title string, scraped_date timestamp"
)


def silver_catalog_rows(new: DataFrame) -> DataFrame:
    """Typed rows of the new versions of identified listings."""
    features = F.flatten(F.map_values(F.from_json("characteristics_json", CHARACTERISTICS_TYPE)))
    return new.filter(F.col("uid") != "").select(
        "uid", "version_no", C.utc_date("fetched_at").alias("dt"), "page_id", F.col("pos").cast("int"), FP,
        V.money_from_json("price_json").alias("price"),
        V.money_from_json("old_price_json").alias("old_price"),
        "municipality", "title", F.col("fetched_at").alias("scraped_date"), "uf",
        V.leading_int("size").alias("size_m2"), V.int_text("rooms").alias("rooms"), "category_name",
        F.size(F.array_distinct(F.array_compact(features))).alias("features"),
    )


def write_silver_catalog(rows: DataFrame, path: str, start: str | None = None) -> None:
    """Full overwrite by default; with `start`, replace only the dt partitions from `start` on."""
    if start is None:
        sinks.write_parquet(rows, path, mode="overwrite", partition_by=["dt"])
        return
    rows = rows.filter(F.col("dt") >= F.lit(start).cast("date"))
    stored = rows.sparkSession.read.parquet(path).filter(F.col("dt") >= F.lit(start).cast("date"))
    emptied = stored.select("dt").distinct().join(rows.select("dt").distinct(), "dt", "left_anti").collect()
    sinks.overwrite_partitions(rows, path, ["dt"])
    # Days of the range that have no rows any more keep a folder, with an empty file.
    for day in emptied:
        sinks.write_parquet(rows.drop("dt").limit(0), f"{path}/dt={day['dt']}", mode="overwrite")


def read_silver_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SILVER_CATALOG_SCHEMA).parquet(path).select(*SILVER_CATALOG_COLS, "scraped_date")


def silver_catalog_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed, deduplicated catalog versions, partitioned by day; id-less listings left out."""
    path = C.work_dir(spark, "silver_catalog_events")
    write_silver_catalog(silver_catalog_rows(C.new_versions(C.tables(spark, sf_dir), with_status=False)), path)
    return read_silver_catalog(spark, path).select(*SILVER_CATALOG_COLS)


def silver_ads_rows(details: DataFrame) -> DataFrame:
    """Latest successful detail fetch per (code, fingerprint), typed."""
    best = details.filter(F.col("code") != "").groupBy("code", FP).agg(
        F.max_by(
            F.struct("page_id", "fetched_at", "price_value_json", "size", "municipality_id", "lat", "lng",
                     F.length("description").alias("description_chars")),
            F.struct("fetched_at", "page_id"),
        ).alias("b")
    )
    return best.select(
        "code", FP, F.col("b.page_id").alias("page_id"), C.utc_date("b.fetched_at").alias("dt"),
        V.money_from_json("b.price_value_json").alias("price"),
        V.leading_int("b.size").alias("size_m2"),
        F.col("b.municipality_id").alias("municipality_id"), F.col("b.lat").alias("lat"), F.col("b.lng").alias("lng"),
        F.col("b.fetched_at").alias("scraped_date"), F.col("b.description_chars").alias("description_chars"),
    )


SILVER_ADS_COLS = ["code", FP, "page_id", "dt", "price", "size_m2", "municipality_id", "lat", "lng"]


def silver_ads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest successful detail fetch per listing code and fingerprint, partitioned by day."""
    path = C.work_dir(spark, "silver_ads")
    details = tagged_details(C.tables(spark, sf_dir))
    sinks.write_parquet(silver_ads_rows(details), path, mode="overwrite", partition_by=["dt"])
    return spark.read.parquet(path).select(*SILVER_ADS_COLS)


# ----------------------------------------------------------------------------------- gold


def fact_rows(t: Tables, silver: DataFrame, silver_ads_df: DataFrame) -> DataFrame:
    """One row per (uid, fingerprint) over stored and silver versions."""
    price_j, _ = C.stored_price()
    stored = t.catalog_data.filter(F.col("uid") != "").select(
        "uid", FP, "scraped_date", V.money_from_json(price_j).alias("price"),
        F.struct("scraped_date", F.lit(0).alias("k"), F.col("id").alias("a"), F.lit(0).alias("b")).alias("o"),
    )
    fresh = silver.select(
        "uid", FP, "scraped_date", "price",
        F.struct("scraped_date", F.lit(1).alias("k"), F.col("page_id").alias("a"), F.col("pos").cast("long").alias("b")).alias("o"),
    )
    facts = stored.unionByName(fresh).groupBy("uid", FP).agg(
        F.min("scraped_date").alias("first_start"), F.max("scraped_date").alias("last_start"),
        F.count(F.lit(1)).alias("times_entered"), F.min_by("price", "o").alias("price"),
    )
    detailed = (
        t.ad_data.filter((F.col("code") != "") & F.col(FP).isNotNull()).select(FP)
        .unionByName(silver_ads_df.filter(F.col(FP).isNotNull()).select(FP))
        .distinct()
        .withColumn("has_detail", F.lit(True))
    )
    return facts.join(detailed, FP, "left").select(
        "uid", FP, "first_start", "last_start", "times_entered", "price",
        F.coalesce("has_detail", F.lit(False)).alias("has_detail"),
    )


def fact_listing_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold fact: one row per listing and price state with first / last start and times entered."""
    t = C.tables(spark, sf_dir)
    path = C.work_dir(spark, "gold")
    new = C.new_versions(t, with_status=False)
    sinks.write_parquet(silver_catalog_rows(new), f"{path}/silver_catalog_events", partition_by=["dt"])
    sinks.write_parquet(silver_ads_rows(tagged_details(t)), f"{path}/silver_ads", partition_by=["dt"])
    facts = fact_rows(t, spark.read.parquet(f"{path}/silver_catalog_events"), spark.read.parquet(f"{path}/silver_ads"))
    sinks.write_parquet(facts, f"{path}/fact_listing_versions")
    return spark.read.parquet(f"{path}/fact_listing_versions")


def _blank_null(c: str):
    return F.when(F.col(c) != "", F.col(c))


def dim_location_rows(t: Tables, enc: DataFrame, details: DataFrame) -> DataFrame:
    """One row per (uf, municipality, neighbourhood) seen in stored rows, encounters or details,
    enriched from detail rows."""
    fetched = details.filter("has_payload")

    def loc(df: DataFrame, who: str) -> DataFrame:
        return df.select(
            _blank_null("uf").alias("uf"), _blank_null("municipality").alias("municipality"),
            _blank_null("neighbourhood").alias("neighbourhood"), F.col(who).alias("who"),
        )

    places = (
        loc(t.catalog_data, "uid")
        .unionByName(loc(enc, "uid"))
        .unionByName(loc(t.ad_data, "code"))
        .unionByName(loc(fetched, "code"))
    )
    key = ["uf", "municipality", "neighbourhood"]
    listings = places.groupBy(*key).agg(
        F.count_distinct(F.when(F.col("who") != "", F.col("who"))).alias("listings")
    )
    det_cols = ["municipality_id", "neighbourhood_id", "zone", "region", "lat", "lng", "scraped_date"]
    places = t.ad_data.select(*key, *det_cols).unionByName(
        fetched.select(*key, *det_cols[:-1], F.col("fetched_at").alias("scraped_date"))
    ).select(
        _blank_null("uf").alias("uf"), _blank_null("municipality").alias("municipality"),
        _blank_null("neighbourhood").alias("neighbourhood"), *det_cols,
    )
    def latest(c: str):
        return F.max_by(c, F.when(F.col(c).isNotNull(), F.col("scraped_date")))

    both = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    enrich = places.groupBy(*key).agg(
        latest("municipality_id").alias("municipality_id"),
        latest("neighbourhood_id").alias("neighbourhood_id"),
        latest("zone").alias("zone"),
        latest("region").alias("region"),
        F.avg(F.when(both, F.col("lat"))).alias("lat"),
        F.avg(F.when(both, F.col("lng"))).alias("lng"),
    )
    joined = listings.join(enrich, [listings[k].eqNullSafe(enrich[k]) for k in key], "left")
    return joined.select(
        F.sha2(F.to_json(F.struct(*[listings[k] for k in key])), 256).alias("location_key"),
        *[listings[k] for k in key], "listings", "municipality_id", "neighbourhood_id", "zone", "region",
        "lat", "lng",
    )


def dim_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold location dimension per state, municipality and neighbourhood."""
    path = C.work_dir(spark, "dim_location")
    t = C.tables(spark, sf_dir)
    details = C.materialize(spark, C.detail_rows(t), "detail_rows")
    sinks.write_parquet(dim_location_rows(t, C.encounters(t), details), path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------------------- rebuilds


def rebuild_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build silver catalog versions twice into the same folder; per dt partition, rows and
    distinct listings read back after the second build."""
    t = C.tables(spark, sf_dir)
    path = C.work_dir(spark, "silver_rebuild")
    rows = silver_catalog_rows(C.new_versions(t, with_status=False))
    write_silver_catalog(rows, path)
    write_silver_catalog(rows, path)
    return spark.read.parquet(path).groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("uid").alias("listings")
    )


def partial_seed(t: Tables, silver_before: DataFrame) -> DataFrame:
    """State as of a range's start: per uid, the fingerprint and version count of its newest
    silver version before the range, else of its stored versions."""
    lasts = silver_before.groupBy("uid").agg(
        F.max_by(F.col(FP), F.col("version_no")).alias("s_fp"), F.max("version_no").alias("s_n")
    )
    stored = VS.stored_state(t.catalog_data)
    seed = stored.join(lasts, "uid", "full")
    return seed.select(
        "uid",
        F.coalesce("s_fp", "stored_fingerprint").alias("stored_fingerprint"),
        F.lit(0).alias("stored_is_scraped"),
        F.lit(None).cast("timestamp").alias("stored_scraped_date"),
        F.coalesce("s_n", "stored_versions", F.lit(0)).alias("stored_versions"),
    )


def rebuild_from(spark: SparkSession, t: Tables, path: str, start: str, parsed: DataFrame | None = None) -> None:
    """Rebuild the silver partitions from `start` on, seeded by the partitions before it. `parsed` holds
    the written encounters of the pages when they have been parsed before."""
    before = read_silver_catalog(spark, path).filter(F.col("dt") < F.lit(start).cast("date"))
    seed = partial_seed(t, before)
    first = int(dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc).timestamp())
    recent = F.col("fetched_at") >= F.timestamp_seconds(F.lit(first))
    # Filtered on the pages themselves when they are still to be parsed, so that older ones are left out.
    enc = C.written_encounters(t.replace(pages=t.pages.filter(recent))) if parsed is None else parsed.filter(recent)
    rows = silver_catalog_rows(VS.detect_changes(enc, seed))
    # The seed is read from the folder being rewritten, so it is materialised first.
    staged = f"{path}__staged_{uuid.uuid4().hex[:8]}"
    sinks.write_parquet(rows, staged, partition_by=["dt"])
    write_silver_catalog(spark.read.parquet(staged), path, start=start)


def partial_rebuild(spark: SparkSession, sf_dir: str, start: str = "2026-05-01") -> DataFrame:
    """Silver catalog versions from `start` on, rebuilt alone and seeded by the earlier state;
    earlier partitions are left untouched."""
    t = C.tables(spark, sf_dir)
    path = C.work_dir(spark, "silver_partial")
    enc = C.written_encounters(t)
    write_silver_catalog(silver_catalog_rows(C.new_versions(t, with_status=False, enc=enc)), path)
    rebuild_from(spark, t, path, start, enc)
    out = read_silver_catalog(spark, path).filter(F.col("dt") >= F.lit(start).cast("date"))
    return out.select("uid", "version_no", "dt", FP, "price")


CONTENT = ["uid", "dt", FP, "municipality", "title", "price"]


def build_difference(before: DataFrame, after: DataFrame, content: list[str]) -> DataFrame:
    """Every content that two builds of a table hold a different number of times, null equal to null,
    with both numbers. Each build is counted first, so that only counts meet."""
    def counted(build: DataFrame, name: str) -> DataFrame:
        other = "rows_after" if name == "rows_before" else "rows_before"
        return build.groupBy(*content).agg(F.count(F.lit(1)).alias(name)).withColumn(other, F.lit(0).cast("long"))

    both = counted(before, "rows_before").unionByName(counted(after, "rows_after"))
    totals = both.groupBy(*content).agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"))
    return totals.filter(F.col("rows_before") != F.col("rows_after"))


def largest_run(enc: DataFrame) -> str | None:
    """The run with the most catalog pages; of several, the one whose id comes first as text."""
    runs = enc.groupBy("run_id").agg(F.count_distinct("page_id").alias("pages")).orderBy(F.desc("pages"), "run_id").first()
    return runs and runs["run_id"]


def withdraw_run(spark: SparkSession, sf_dir: str, run_id: str | None = None) -> DataFrame:
    """Rebuild the silver versions without one crawl run, by default the largest, and return every row that
    this adds, removes or repeats differently. Pages are parsed once; the landed raw lines stay as they are."""
    t = C.tables(spark, sf_dir)
    root = C.work_dir(spark, "withdraw_run")
    run_id = run_id or largest_run(t.pages.filter(F.col("spider") == "catalog"))
    land_raw(page_catalog_lines(t), f"{root}/raw")
    enc = C.materialize(spark, raw_encounters(spark, f"{root}/raw", SILVER_ENCOUNTER_COLS), "raw_encounters")
    seed, path = VS.stored_state(t.catalog_data), f"{root}/silver_catalog_events"
    write_silver_catalog(silver_catalog_rows(VS.detect_changes(enc, seed)), path)
    before = C.materialize(spark, read_silver_catalog(spark, path), "silver_before")
    kept = enc.filter(~F.col("run_id").eqNullSafe(F.lit(run_id)))
    write_silver_catalog(silver_catalog_rows(VS.detect_changes(kept, seed)), path)
    return build_difference(before, read_silver_catalog(spark, path), CONTENT)


def rebuild_silver(spark: SparkSession, root: str, seed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Replace the silver tables under `root` by a build from its raw lines alone, compared with the
    stored versions of `seed` when given. Returns the encounters and detail rows that it read."""
    enc = C.materialize(spark, raw_encounters(spark, f"{root}/raw", SILVER_ENCOUNTER_COLS), "raw_encounters")
    details = C.materialize(spark, raw_details(spark, f"{root}/raw", SILVER_DETAIL_COLS), "raw_details")
    write_silver_catalog(silver_catalog_rows(VS.detect_changes(enc, seed)), f"{root}/silver_catalog_events")
    sinks.write_parquet(silver_ads_rows(details), f"{root}/silver_ads", mode="overwrite", partition_by=["dt"])
    return enc, details


def build_lake(spark: SparkSession, t: Tables, root: str) -> dict[str, str]:
    """Land the pages of `t` under `root`, then rebuild silver from raw and gold from silver and the
    stored tables; returns table name -> path."""
    names = ["silver_catalog_events", "silver_ads", "fact_listing_versions", "dim_location"]
    paths = {name: f"{root}/{name}" for name in names}
    land_all_raw(spark, t, f"{root}/raw")
    enc, details = rebuild_silver(spark, root, VS.stored_state(t.catalog_data))
    facts = fact_rows(t, spark.read.parquet(paths["silver_catalog_events"]), spark.read.parquet(paths["silver_ads"]))
    sinks.write_parquet(facts, paths["fact_listing_versions"], mode="overwrite")
    sinks.write_parquet(dim_location_rows(t, enc, details), paths["dim_location"], mode="overwrite")
    return paths


def listing_states(silver: DataFrame, ads: DataFrame) -> DataFrame:
    """One row per listing and price state: how often and when it was entered, what the listing said
    when it was first, and the detail page fetched for exactly that state."""
    said = ["price", "size_m2", "rooms", "category_name", "municipality", "features"]
    states = silver.groupBy("uid", FP).agg(
        F.count(F.lit(1)).alias("times_entered"), F.min("scraped_date").alias("first_start"),
        F.max("scraped_date").alias("last_start"),
        F.min_by(F.struct(*said), F.struct("scraped_date", "page_id", "pos")).alias("first"),
    )
    pages = ads.select(F.col("code").alias("uid"), FP, F.col("page_id").alias("detail_page_id"), "description_chars", "lat", "lng")
    return states.join(pages, ["uid", FP], "left").select(
        "uid", FP, "times_entered", "first_start", "last_start", *[F.col(f"first.{c}").alias(c) for c in said],
        "detail_page_id", "description_chars", "lat", "lng",
    )


def lake_from_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listing states from the fetched pages alone: complete raw records are landed, silver is built
    from raw and gold from silver. Landing the same pages again changes no result."""
    root = C.work_dir(spark, "lake_from_raw")
    land_all_raw(spark, C.tables(spark, sf_dir), f"{root}/raw")
    rebuild_silver(spark, root)
    silver, ads = spark.read.parquet(f"{root}/silver_catalog_events"), spark.read.parquet(f"{root}/silver_ads")
    sinks.write_parquet(listing_states(silver, ads), f"{root}/listing_states", mode="overwrite")
    return spark.read.parquet(f"{root}/listing_states")


def lake_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily full rebuild of silver and gold; returns row counts per table read back."""
    root = C.work_dir(spark, "lake")
    paths = build_lake(spark, C.tables(spark, sf_dir), root)
    counts = None
    for name, path in paths.items():
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


DEFAULT_EXPORT_SQL = """
SELECT p.uf, p.municipality, count(*) AS states, sum(f.times_entered) AS versions,
       avg(f.price) AS mean_first_price
FROM fact_listing_versions f
LEFT JOIN listing_places p ON p.uid = f.uid
GROUP BY p.uf, p.municipality
"""


def listing_places(stored: DataFrame, silver: DataFrame) -> DataFrame:
    """Where each listing is, by its newest version that names a municipality: pages or stored rows."""
    place = ["uf", "municipality"]
    rows = silver.select("uid", *place, F.struct(F.lit(1).alias("k"), F.col("version_no").cast("long").alias("n")).alias("at")).unionByName(
        stored.select("uid", *place, F.struct(F.lit(0).alias("k"), F.col("id").alias("n")).alias("at"))
    )
    named = F.when(F.coalesce("municipality", F.lit("")) != "", F.col("at"))
    return rows.filter(F.col("uid") != "").groupBy("uid").agg(F.max_by(F.struct(*place), named).alias("p")).select("uid", "p.*")


def export_query(spark: SparkSession, paths: dict[str, str], sql: str, out_root: str) -> str:
    """Run `sql` over the lake tables (as temporary views) and write CSV with a header into a
    fresh folder per execution; returns that folder."""
    for name, path in paths.items():
        spark.read.parquet(path).createOrReplaceTempView(name)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    folder = f"{out_root}/{stamp}-{uuid.uuid4().hex[:8]}"
    sinks.write_csv(spark.sql(sql), folder)
    return folder


def export_results(spark: SparkSession, sf_dir: str, sql: str = DEFAULT_EXPORT_SQL) -> DataFrame:
    """Run an analyst's SQL over freshly built lake tables and export it as CSV; returns the
    exported rows read back."""
    root = C.work_dir(spark, "export")
    t = C.tables(spark, sf_dir)
    paths = build_lake(spark, t, f"{root}/lake")
    paths["listing_places"] = f"{root}/lake/listing_places"
    silver = spark.read.schema(f"{SILVER_CATALOG_SCHEMA}, uf string").parquet(paths["silver_catalog_events"])
    sinks.write_parquet(listing_places(t.catalog_data, silver), paths["listing_places"])
    folder = export_query(spark, paths, sql, f"{root}/exports")
    return spark.read.option("header", True).csv(folder)
