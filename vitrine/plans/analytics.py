"""Analyst queries over the version history, the encounters and the detail fetches.

The version history is stored versions followed by the versions the fetched pages add. Version
numbers of a listing are dense (1..n), so "previous" and "next" versions are equi-joins on
(uid, version_no - 1 / + 1) rather than windows over a whole listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions import values as V
from vitrine.operators import extract as X
from vitrine.operators import versions as VS
from vitrine.operators.graph import connected_components, follow_links
from vitrine.operators.similarity import shingle_sets, similar_pairs
from vitrine.operators.stats import exact_quantiles, forward_fill
from vitrine.operators.sequence import ordered_neighbours, time_bucket
from vitrine.plans import common as C
from vitrine.sources.schemas import CHARACTERISTICS_TYPE, PRICING_DDL
from vitrine.sources.tables import Tables

FP = "watched_state_fingerprint"


# ------------------------------------------------------------------------ price history


def history(t: Tables) -> DataFrame:
    """The version history, written once and read back: the price reports join it with itself,
    and each copy would otherwise parse the pages and detect changes again."""
    return C.materialize(t.spark, C.version_history(t), "version_history")


def with_previous(h: DataFrame) -> DataFrame:
    """Each version with the previous version's price and the next version's scraped_date."""
    prev = h.select("uid", (F.col("version_no") + 1).alias("version_no"), F.col("price").alias("prev_price"),
                    F.lit(True).alias("has_prev"))
    nxt = h.select("uid", (F.col("version_no") - 1).alias("version_no"), F.col("scraped_date").alias("next_start"))
    return h.join(prev, ["uid", "version_no"], "left").join(nxt, ["uid", "version_no"], "left")


def cuts(h: DataFrame) -> DataFrame:
    """Versions whose typed price is below the immediately preceding version's (both known)."""
    v = with_previous(h)
    c = v.filter(F.col("price").isNotNull() & F.col("prev_price").isNotNull() & (F.col("price") < F.col("prev_price")))
    return c.select(
        "uid", F.col("version_no").cast("int").alias("version_no"), F.col("scraped_date").alias("cut_at"),
        F.col("prev_price").alias("old_price"), F.col("price").alias("new_price"),
        (F.lit(100.0) * (F.col("prev_price") - F.col("price")) / F.col("prev_price")).cast("double").alias("cut_pct"),
    )


def price_cut_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every price decrease in each listing's version history, with the cut in percent."""
    return cuts(history(C.tables(spark, sf_dir)))


def listing_price_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each version as a validity interval [its start, next version's start)."""
    v = with_previous(history(C.tables(spark, sf_dir)))
    return v.select(
        "uid", F.col("version_no").cast("int").alias("version_no"), F.col("scraped_date").alias("valid_from"),
        F.col("next_start").alias("valid_to"), "price", FP, F.col("next_start").isNull().alias("is_current"),
    )


def price_as_of_rows(h: DataFrame, instant) -> DataFrame:
    in_force = h.filter(F.col("scraped_date") <= instant)
    return in_force.groupBy("uid").agg(
        F.max_by(F.struct("version_no", "scraped_date", "price", FP, "municipality"), "version_no").alias("v")
    ).select(
        "uid", F.col("v.version_no").cast("int").alias("version_no"), F.col("v.scraped_date").alias("since"),
        F.col("v.price").alias("price"), F.col(f"v.{FP}").alias(FP), F.col("v.municipality").alias("municipality"),
    )


def price_as_of(spark: SparkSession, sf_dir: str, instant: str = "2026-05-15 00:00:00") -> DataFrame:
    """Each listing's price at `instant` (UTC), from the version in force then."""
    return price_as_of_rows(history(C.tables(spark, sf_dir)), utc_instant(instant)).drop("municipality")


def _ymdhms(text: str):
    d, tm = text.split(" ")
    y, mo, da = (int(x) for x in d.split("-"))
    h, mi, s = (int(x) for x in tm.split(":"))
    return y, mo, da, h, mi, s


def utc_instant(text: str):
    """A 'yyyy-MM-dd HH:mm:ss' UTC wall time as a timestamp literal, whatever the session zone."""
    y, mo, da, h, mi, s = _ymdhms(text)
    return F.make_timestamp(F.lit(y), F.lit(mo), F.lit(da), F.lit(h), F.lit(mi), F.lit(s), F.lit("UTC"))


def days_between(a: str, b: str):
    return (F.unix_micros(F.col(b)) - F.unix_micros(F.col(a))) / F.lit(86_400_000_000.0)


def days_to_first_cut(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For listings that ever cut their price: time from first version to first cut."""
    h = history(C.tables(spark, sf_dir))
    c = cuts(h).groupBy("uid").agg(
        F.min_by("cut_at", "version_no").alias("first_cut_at"), F.count(F.lit(1)).alias("cuts")
    )
    first = h.filter(F.col("version_no") == 1).select("uid", F.col("scraped_date").alias("first_version_at"))
    return c.join(first, "uid", "left").select(
        "uid", "first_version_at", "first_cut_at", days_between("first_version_at", "first_cut_at").alias("days"),
        "cuts",
    )


def cut_rates(h: DataFrame, last_month) -> DataFrame:
    """Per month and state: listings known by the month's end and those that cut their price in it.

    A listing has at most one row per month, which is repeated over the months until its next one."""
    month = F.trunc(C.utc_date("scraped_date"), "month")
    placed = F.when(F.col("uf") != "", F.struct("version_no", "uf"))
    per_month = h.groupBy("uid", month.alias("start")).agg(F.max(placed).alias("placed"))
    w = Window.partitionBy("uid").orderBy("start")
    until = F.coalesce(F.add_months(F.lead("start").over(w), -1), F.lit(last_month))
    known = per_month.select("uid", "start", F.max("placed").over(w)["uf"].alias("uf"), until.alias("until"))
    known = known.select("uid", "uf", F.explode(F.sequence("start", "until", F.expr("interval 1 month"))).alias("month"))
    cut = cuts(h).select("uid", F.trunc(C.utc_date("cut_at"), "month").alias("month"), F.lit(1).alias("cut")).distinct()
    return known.join(cut, ["uid", "month"], "left").groupBy("month", "uf").agg(
        F.count(F.lit(1)).alias("listings"), F.count("cut").alias("cut_listings")
    ).withColumn("cut_rate", F.col("cut_listings") / F.col("listings"))


def region_price_cut_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per state and month, the share of listings that cut their price at least once."""
    h = history(C.tables(spark, sf_dir))
    return cut_rates(h, h.agg(F.max(F.trunc(C.utc_date("scraped_date"), "month"))).first()[0])


def queue_waits(h: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per run, how long price states waited from their first version to the fetch of their detail
    page, in hours. `fetches` has one row per fetched page with its request's fingerprint."""
    queued = h.groupBy(FP).agg(F.min("scraped_date").alias("queued_at"))
    hours = (F.unix_micros("fetched_at") - F.unix_micros("queued_at")) / F.lit(3_600_000_000.0)
    waits = fetches.filter(F.col(FP).isNotNull()).join(queued, FP, "left").select("run_id", F.when(hours >= 0, hours).alias("hours"))
    runs = waits.groupBy(F.col("run_id").alias("run")).agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if(F.col("hours").isNull()).alias("unmatched"), F.max("hours").alias("max_hours")
    )
    medians = exact_quantiles(waits, ["run_id"], "hours", {"median_hours": 0.5})
    return runs.join(medians, F.col("run").eqNullSafe(F.col("run_id")), "left").select(
        F.col("run").alias("run_id"), "fetches", "unmatched", "median_hours", "max_hours"
    )


def detail_queue_wait(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long price states wait before their detail page is fetched, per crawl run."""
    t = C.tables(spark, sf_dir)
    pages = C.distinct_pages(t).filter(F.col("spider") == "ad")
    return queue_waits(history(t), VS.attach_fingerprint(pages, t.requests))


# ------------------------------------------------------------------------- deal and m²


def deal_by_code(t: Tables) -> DataFrame:
    """Per code: price label of its latest successful detail fetch (stored or fetched page)."""
    stored = t.ad_data.filter(F.col("code") != "").select(
        "code", "scraped_date",
        V.variant_text(F.from_json("pricing", PRICING_DDL)["price_label"]).alias("deal"),
    )
    pages = C.detail_rows(t).filter(F.col("has_payload") & (F.col("code") != "")).select(
        "code", F.col("fetched_at").alias("scraped_date"), V.json_to_text("price_label_json").alias("deal")
    )
    return stored.unionByName(pages).groupBy("code").agg(F.max_by("deal", "scraped_date").alias("deal"))


def current_priced(t: Tables) -> DataFrame:
    """Per uid, its current version with typed price, size in m², location and deal."""
    h = history(t)
    cur = h.groupBy("uid").agg(
        F.max_by(F.struct("price", "size", "municipality", "neighbourhood", "uf"), "version_no").alias("c")
    ).select(
        "uid", F.col("c.price").alias("price"), V.leading_int("c.size").alias("size_m2"),
        F.col("c.municipality").alias("municipality"), F.col("c.neighbourhood").alias("neighbourhood"),
        F.col("c.uf").alias("uf"),
    )
    deals = deal_by_code(t).withColumnRenamed("code", "uid")
    return cur.join(deals, "uid", "left")


def per_m2_rows(t: Tables) -> DataFrame:
    rows = current_priced(t).filter((F.col("price") > 0) & (F.col("size_m2") > 0))
    return rows.withColumn("value", (F.col("price") / F.col("size_m2")).cast("double"))


def price_per_m2_by_neighbourhood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact quartiles of asking price per m² by municipality, neighbourhood and deal."""
    rows = per_m2_rows(C.tables(spark, sf_dir))
    q = exact_quantiles(rows, ["municipality", "neighbourhood", "deal"], "value", {"p25": 0.25, "median": 0.5, "p75": 0.75})
    return q.select("municipality", "neighbourhood", "deal", F.col("n").alias("listings"), "p25", "median", "p75")


def price_outliers(spark: SparkSession, sf_dir: str, min_listings: int = 8, k: float = 3.0) -> DataFrame:
    """Current listings whose price per m² lies outside [q1 - k·IQR, q3 + k·IQR] of their
    municipality and deal (groups of at least `min_listings`)."""
    rows = per_m2_rows(C.tables(spark, sf_dir))
    q = exact_quantiles(rows, ["municipality", "deal"], "value", {"q1": 0.25, "q3": 0.75}).filter(
        F.col("n") >= min_listings
    )
    q = q.select(
        F.col("municipality").alias("_m"), F.col("deal").alias("_d"),
        (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower"),
        (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper"),
    )
    j = rows.join(q, rows["municipality"].eqNullSafe(q["_m"]) & rows["deal"].eqNullSafe(q["_d"]), "inner")
    return j.filter((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).select(
        "uid", "municipality", "deal", F.col("value").alias("price_per_m2"), "lower", "upper"
    )


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of current asking prices per municipality and deal
    (each an actual price of the group, rank error under 1% of the group)."""
    rows = per_m2_rows(C.tables(spark, sf_dir))
    return rows.groupBy("municipality", "deal").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9], 10_000).alias("q"),
    ).select("municipality", "deal", "listings", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90"))


MONTH_FIRST = "2025-11-01"
MONTH_LAST = "2026-06-01"


def monthly_price_index(spark: SparkSession, sf_dir: str, first: str = MONTH_FIRST, last: str = MONTH_LAST) -> DataFrame:
    """Month-end median asking price per municipality and deal, with the change on the month before.

    A version is in force at a month's end when it started at or before the first instant of the
    next month and the next version started after it; each version is expanded only over the
    months it covers (no join against a calendar)."""
    t = C.tables(spark, sf_dir)
    v = with_previous(history(t)).filter((F.col("price") > 0))
    first_d, last_d = F.lit(first).cast("date"), F.lit(last).cast("date")
    start_m = F.greatest(F.add_months(F.trunc(C.utc_date("scraped_date"), "month"), -1), first_d)
    end_m = F.least(F.coalesce(F.trunc(C.utc_date("next_start"), "month"), last_d), last_d)
    months = v.filter(start_m <= end_m).select(
        "uid", "price", "municipality", "scraped_date", "next_start",
        F.explode(F.sequence(start_m, end_m, F.expr("interval 1 month"))).alias("month"),
    )
    boundary = F.make_timestamp(
        F.year(F.add_months("month", 1)), F.month(F.add_months("month", 1)), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
    in_force = months.filter((F.col("scraped_date") <= boundary) & (F.col("next_start").isNull() | (F.col("next_start") > boundary)))
    deals = deal_by_code(t).withColumnRenamed("code", "uid")
    rows = in_force.join(deals, "uid", "left").withColumn("price_d", F.col("price").cast("double"))
    q = exact_quantiles(rows, ["month", "municipality", "deal"], "price_d", {"median_price": 0.5})
    q = q.select("month", "municipality", "deal", F.col("n").alias("listings"), "median_price")
    prev = q.select(
        F.add_months("month", 1).alias("_pm"), F.col("municipality").alias("_pmun"), F.col("deal").alias("_pd"),
        F.col("median_price").alias("_prev"),
    )
    j = q.join(
        prev, (q["month"] == prev["_pm"]) & q["municipality"].eqNullSafe(prev["_pmun"]) & q["deal"].eqNullSafe(prev["_pd"]),
        "left",
    )
    return j.select(
        "month", "municipality", "deal", "listings", "median_price",
        (F.lit(100.0) * (F.col("median_price") / F.col("_prev") - 1)).alias("change_pct"),
    )


def catalog_detail_price_mismatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detail pages whose shown price differs from the price of the version that requested them."""
    t = C.tables(spark, sf_dir)
    pages = VS.attach_fingerprint(C.detail_rows(t), t.requests).filter(
        F.col("has_payload") & (F.col("code") != "") & F.col(FP).isNotNull()
    )
    states = history(t).groupBy(FP).agg(F.min("price").alias("version_price"), F.lit(True).alias("_v"))
    j = pages.join(states, FP, "inner").withColumn("detail_price", V.money_from_json("price_value_json"))
    return j.filter(~F.col("version_price").eqNullSafe(F.col("detail_price"))).select(
        "page_id", "code", FP, "version_price", "detail_price"
    )


# --------------------------------------------------------------------------- encounters


def listing_lifetime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long each listing was seen, how often, and whether its detail page was last found removed."""
    t = C.tables(spark, sf_dir)
    enc = C.encounters(t).filter(F.col("uid") != "")
    cat = t.catalog_data.filter(F.col("uid") != "")
    seen = enc.select("uid", F.col("fetched_at").alias("ts"), F.lit(1).alias("e")).unionByName(
        cat.select("uid", F.col("scraped_date").alias("ts"), F.lit(0).alias("e"))
    )
    life = seen.groupBy("uid").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), F.sum("e").cast("long").alias("encounters")
    )
    urls = enc.select("uid", "url").unionByName(cat.select("uid", "url")).filter(F.col("url") != "").distinct()
    detail = C.distinct_pages(t).filter(F.col("spider") == "ad").select(
        F.col("request_url").alias("url"), "fetched_at", "page_id", "status"
    )
    last = urls.join(detail, "url", "inner").groupBy("uid").agg(
        F.max_by("status", F.struct("fetched_at", "page_id")).alias("_last_status")
    )
    return life.join(last, "uid", "left").select(
        "uid", "first_seen", "last_seen", "encounters", days_between("first_seen", "last_seen").alias("days_seen"),
        F.coalesce(F.col("_last_status") == 404, F.lit(False)).alias("removed"),
    )


def location_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listings whose encounters show more than one (uf, municipality, neighbourhood)."""
    enc = C.encounters(C.tables(spark, sf_dir)).filter(F.col("uid") != "")
    g = enc.groupBy("uid").agg(
        F.count_distinct(F.struct("uf", "municipality", "neighbourhood")).alias("locations"),
        F.count(F.lit(1)).alias("encounters"),
    )
    return g.filter(F.col("locations") >= 2)


def featured_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search-page space taken by featured, fixed-on-top and professional listings per region and day."""
    enc = C.encounters(C.tables(spark, sf_dir)).withColumn("day", C.utc_date("fetched_at"))
    keys = ["day", "region_slug"]
    per_uid = enc.groupBy(*keys, "uid").agg(F.count(F.lit(1)).alias("n"))
    top = per_uid.groupBy(*keys).agg(F.min_by("uid", F.struct(-F.col("n"), F.col("uid"))).alias("top_listing"),
                                     F.max("n").alias("_top_n"))
    totals = enc.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_if(F.col("fixed_on_top") == 1).alias("fixed_on_top"),
        F.count_if(F.col("is_featured") == 1).alias("featured"),
        F.count_if(F.col("professional_ad") == 1).alias("professional"),
    )
    j = totals.join(top, [totals[k].eqNullSafe(top[k]) for k in keys], "inner")
    return j.select(
        totals["day"], totals["region_slug"], "encounters", "fixed_on_top", "featured", "professional", "top_listing",
        (F.col("_top_n") / F.col("encounters")).alias("top_share"),
    )


def search_rank_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Best, median and worst absolute search position of each listing over its encounters."""
    enc = C.encounters(C.tables(spark, sf_dir)).filter(
        (F.col("uid") != "") & F.col("page_index_int").isNotNull() & F.col("page_size_int").isNotNull()
    )
    ranked = enc.withColumn(
        "rank", ((F.col("page_index_int") - 1) * F.col("page_size_int") + F.col("pos") + 1).cast("int")
    )
    agg = ranked.groupBy("uid").agg(
        F.count(F.lit(1)).alias("appearances"), F.min("rank").alias("best_rank"), F.max("rank").alias("worst_rank")
    )
    med = exact_quantiles(ranked, ["uid"], "rank", {"median_rank": 0.5}).select("uid", "median_rank")
    return agg.join(med, "uid", "inner").select("uid", "appearances", "best_rank", "median_rank", "worst_rank")


def latest_catalog_rows(t: Tables) -> DataFrame:
    """Per uid (not ''): its latest encounter, else its highest-id stored row; with location,
    title, size and feature map (JSON text)."""
    cols = ["title", "uf", "municipality", "neighbourhood", "size", "characteristics_json"]
    enc = C.encounters(t).filter(F.col("uid") != "")
    e = enc.groupBy("uid").agg(F.max_by(F.struct(*cols), F.struct(*VS.ENCOUNTER_ORDER)).alias("r"))
    cat = t.catalog_data.filter(F.col("uid") != "").withColumn("characteristics_json", F.col("characteristics"))
    s = cat.groupBy("uid").agg(F.max_by(F.struct(*cols), F.col("id")).alias("r"))
    s = s.join(e.select("uid"), "uid", "left_anti")
    return e.unionByName(s).select("uid", *[F.col(f"r.{c}").alias(c) for c in cols])


def feature_tag_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many current listings of each municipality advertise each feature tag."""
    rows = latest_catalog_rows(C.tables(spark, sf_dir))
    feats = F.from_json("characteristics_json", CHARACTERISTICS_TYPE)
    tags = rows.select("uid", "municipality", F.explode(F.flatten(F.map_values(feats))).alias("tag"))
    tags = tags.select("uid", "municipality", V.strip("tag").alias("tag")).filter(F.col("tag").isNotNull()).distinct()
    return tags.groupBy("municipality", "tag").agg(F.count(F.lit(1)).alias("listings"))


@F.pandas_udf(T.StringType())
def normalise_title(titles):
    """Lower case, accents removed (NFKD without combining marks), white space collapsed."""
    import unicodedata

    def one(s):
        if s is None:
            return None
        decomposed = unicodedata.normalize("NFKD", s.lower())
        bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
        return " ".join(bare.split())

    return titles.map(one)


REPOST_KEY = ["title_norm", "uf", "municipality", "neighbourhood", "size"]


def repost_keys(t: Tables) -> DataFrame:
    """Per uid (not ''): the normalised title, place and size of its latest catalog row, when all
    are known and the title is not empty."""
    rows = latest_catalog_rows(t).withColumn("title_norm", normalise_title("title"))
    return rows.filter(
        F.col("title_norm").isNotNull() & (F.col("title_norm") != "")
        & F.col("uf").isNotNull() & F.col("municipality").isNotNull()
        & F.col("neighbourhood").isNotNull() & F.col("size").isNotNull()
    ).select("uid", *REPOST_KEY)


def relisted_pairs(t: Tables) -> DataFrame:
    """Every pair of uids with the same re-post key (the report lists pairs by definition)."""
    key = REPOST_KEY
    rows = repost_keys(t)
    a = rows.select(F.col("uid").alias("uid_a"), *key)
    b = rows.select(F.col("uid").alias("uid_b"), *key)
    return a.join(b, key, "inner").filter(F.col("uid_a") < F.col("uid_b")).select("uid_a", "uid_b", "title_norm", "municipality")


def relisted_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of listing ids that look like the same property re-posted (same normalised title,
    place and size)."""
    return relisted_pairs(C.tables(spark, sf_dir))


def listing_identity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listing ids grouped by shared catalog URLs and re-post pairs, followed to a fixed point."""
    t = C.tables(spark, sf_dir)
    enc = C.encounters(t).filter(F.col("uid") != "")
    nodes = enc.select("uid").unionByName(t.catalog_data.filter(F.col("uid") != "").select("uid")).distinct()
    by_url = enc.select("uid", "url").unionByName(t.catalog_data.filter(F.col("uid") != "").select("uid", "url"))
    by_url = by_url.filter(F.col("url") != "").distinct()
    # Each URL group is linked as a star around its smallest uid: same components, linear edges.
    hub = by_url.groupBy("url").agg(F.min("uid").alias("hub"))
    url_edges = by_url.join(hub, "url").filter(F.col("uid") != F.col("hub")).select(F.col("uid").alias("src"), F.col("hub").alias("dst"))
    # Re-post groups are linked the same way, so a large group adds edges linearly, not pairwise.
    reposts = repost_keys(t)
    repost_hub = reposts.groupBy(*REPOST_KEY).agg(F.min("uid").alias("hub"))
    pair_edges = reposts.join(repost_hub, REPOST_KEY).filter(F.col("uid") != F.col("hub")).select(
        F.col("uid").alias("src"), F.col("hub").alias("dst")
    )
    labels = connected_components(spark, nodes.withColumnRenamed("uid", "node"), url_edges.unionByName(pair_edges))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").filter(F.col("cluster_size") >= 2).select(
        F.col("node").alias("uid"), F.col("label").alias("cluster_id"), "cluster_size"
    )


# -------------------------------------------------------------------------------- pages


def paging_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search-result chains whose next page was due but never fetched in the same run."""
    t = C.tables(spark, sf_dir)
    nxt = C.catalog_page_facts(t).filter(F.col("next_url").isNotNull()).select("run_id", "page_id", "next_url")
    pages = C.distinct_pages(t)
    fetched = pages.select("run_id", F.col("request_url").alias("next_url")).unionByName(
        pages.select("run_id", F.col("url").alias("next_url"))
    ).distinct()
    gaps = nxt.join(fetched, ["run_id", "next_url"], "left_anti")
    return gaps.groupBy("run_id", "next_url").agg(F.min("page_id").alias("page_id")).select("run_id", "page_id", "next_url")


def pagination_chain_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each run's search-result chains followed from first page to last, with how they ended."""
    t = C.tables(spark, sf_dir)
    facts = C.catalog_page_facts(t).select("page_id", "run_id", "request_url", "fetched_at", "has_payload", "next_url")
    p = facts.filter(F.col("next_url").isNotNull()).select(
        F.col("page_id").alias("src"), "run_id", F.col("next_url").alias("request_url"), F.col("fetched_at").alias("_pt")
    )
    q = facts.select(F.col("page_id").alias("dst"), "run_id", "request_url", "fetched_at")
    links = (
        p.join(q, ["run_id", "request_url"], "inner")
        .filter((F.col("fetched_at") >= F.col("_pt")) & (F.col("dst") != F.col("src")))
        .groupBy("src").agg(F.min_by("dst", F.struct("fetched_at", "dst")).alias("dst"))
    )
    ends = follow_links(spark, facts.select(F.col("page_id").alias("node")), links)
    starts = facts.join(links.select(F.col("dst").alias("page_id")).distinct(), "page_id", "left_anti")
    last = facts.select(F.col("page_id").alias("last_page_id"), F.col("has_payload").alias("_lp"),
                        F.col("next_url").isNotNull().alias("_ln"))
    out = starts.join(ends, starts["page_id"] == ends["node"]).join(last, F.col("end") == F.col("last_page_id"))
    return out.select(
        "run_id", F.col("page_id").alias("start_page_id"), (F.col("steps") + 1).cast("int").alias("pages"),
        "last_page_id",
        F.when(F.col("_ln"), F.lit("not_fetched")).when(F.col("_lp"), F.lit("last_page")).otherwise(F.lit("no_payload")).alias("ended_by"),
    )


def failed_detail_retries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detail URLs that keep failing: failed fetches, since when, and whether one ever succeeded."""
    t = C.tables(spark, sf_dir)
    stored = t.ad_data.select("url", F.col("scraped_date").alias("ts"), (F.col("code") == "").alias("failed"))
    pages = C.detail_rows(t).select(F.col("request_url").alias("url"), F.col("fetched_at").alias("ts"),
                                     (F.col("code") == "").alias("failed"))
    f = stored.unionByName(pages).groupBy("url").agg(
        F.count_if("failed").alias("failures"),
        F.min(F.when(F.col("failed"), F.col("ts"))).alias("first_failure"),
        F.max(F.when(F.col("failed"), F.col("ts"))).alias("last_failure"),
        F.bool_or(~F.col("failed")).alias("succeeded"),
    )
    return f.filter(F.col("failures") > 0)


def detail_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per municipality, the share of listings whose detail page was fetched successfully."""
    t = C.tables(spark, sf_dir)
    new = C.new_versions(t, with_status=False).filter(F.col("uid") != "")
    # One row per listing, used by both branches below: written once instead of detecting
    # changes twice.
    n_loc = C.materialize(
        spark, new.groupBy("uid").agg(F.max_by("municipality", "version_no").alias("municipality")), "new_locations"
    )
    s_loc = t.catalog_data.filter(F.col("uid") != "").groupBy("uid").agg(
        F.max_by("municipality", F.struct(*VS.STORED_ORDER)).alias("municipality")
    )
    listings = n_loc.unionByName(s_loc.join(n_loc.select("uid"), "uid", "left_anti"))
    codes = t.ad_data.filter(F.col("code") != "").select("code").unionByName(
        C.detail_rows(t).filter(F.col("has_payload") & (F.col("code") != "")).select("code")
    ).distinct().select(F.col("code").alias("uid"), F.lit(True).alias("covered"))
    j = listings.join(codes, "uid", "left")
    return j.groupBy("municipality").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(F.coalesce("covered", F.lit(False))).alias("covered")
    ).withColumn("coverage", F.col("covered") / F.col("listings"))


def pending_backlog_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size and age of the detail backlog at the end of the stored history, by state."""
    t = C.tables(spark, sf_dir)
    # One scalar (microseconds since the epoch) comes back to the driver, not rows.
    newest = t.catalog_data.agg(F.max(F.unix_micros("scraped_date"))).first()[0]
    age = (F.lit(newest).cast("long") - F.unix_micros("scraped_date")) / F.lit(86_400_000_000.0)
    pending = VS.pending_details(C.marked_catalog(t)).withColumn("age", age)
    agg = pending.groupBy("uf").agg(
        F.count(F.lit(1)).alias("pending_rows"),
        F.count_distinct(F.when(F.col("url") != "", F.col("url"))).alias("pending_urls"),
        F.max("age").alias("oldest_days"),
    )
    med = exact_quantiles(pending, ["uf"], "age", {"median_days": 0.5}).select("uf", "median_days")
    return agg.join(med, agg["uf"].eqNullSafe(med["uf"]), "left").select(
        agg["uf"], "pending_rows", "pending_urls", "oldest_days", "median_days"
    )


def crawl_sessions(spark: SparkSession, sf_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each spider's fetch activity split into sessions at idle gaps longer than `gap_minutes`."""
    pages = C.distinct_pages(C.tables(spark, sf_dir)).select("page_id", "spider", "run_id", "status", "fetched_at")
    order = ["fetched_at", "page_id"]
    seq = ordered_neighbours(pages, ["spider"], order, ["fetched_at"], time_bucket("fetched_at", "hour"))
    gap = F.unix_micros("fetched_at") - F.unix_micros("prev_fetched_at")
    starts = seq.withColumn(
        "_start", F.when(~F.col("has_prev") | (gap > gap_minutes * 60_000_000), F.col("fetched_at"))
    )
    filled = forward_fill(starts, ["spider"], order, "_start", time_bucket("fetched_at", "hour"), "session_start")
    return filled.groupBy("spider", "session_start").agg(
        F.max("fetched_at").alias("session_end"), F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("status") == 403).alias("blocked"), F.count_distinct("run_id").alias("runs"),
    )


def approx_distinct_listings_daily(spark: SparkSession, sf_dir: str, lg_k: int = 16) -> DataFrame:
    """Approximate distinct listings per day and region from mergeable HLL sketches (exact for
    small counts); encounters exact."""
    enc = C.encounters(C.tables(spark, sf_dir)).filter(F.col("uid") != "")
    return enc.groupBy(C.utc_date("fetched_at").alias("day"), "region_slug").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("uid", lg_k)).alias("listings"),
        F.count(F.lit(1)).alias("encounters"),
    )


# ------------------------------------------------------------------------ descriptions


def latest_descriptions(t: Tables) -> DataFrame:
    """Per code: description of its latest successful detail fetch, lower-cased, spaces collapsed."""
    stored = t.ad_data.filter(F.col("code") != "").select("code", "scraped_date", "description")
    pages = C.detail_rows(t).filter(F.col("has_payload") & (F.col("code") != "")).select(
        "code", F.col("fetched_at").alias("scraped_date"), "description"
    )
    d = stored.unionByName(pages).groupBy("code").agg(F.max_by("description", "scraped_date").alias("d"))
    return d.select("code", V.strip(F.regexp_replace(F.lower("d"), r"(?U)\s+", " ")).alias("text"))


def near_duplicate_descriptions(
    spark: SparkSession, sf_dir: str, shingle: int = 5, threshold: float = 0.7
) -> DataFrame:
    """Pairs of listings whose latest descriptions are nearly the same: exact Jaccard similarity
    of their word 5-shingle sets, every pair at or above `threshold` (see `similarity`)."""
    docs = latest_descriptions(C.tables(spark, sf_dir))
    sets = C.materialize(spark, shingle_sets(docs, "code", "text", shingle), "description_shingles")
    pairs = similar_pairs(sets, threshold)
    return pairs.select(F.col("key_a").alias("code_a"), F.col("key_b").alias("code_b"), "similarity")
