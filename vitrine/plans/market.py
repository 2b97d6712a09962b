"""Market reports over search pages: how long listings stay on top, how large the market is at every
level of place, how often each price was shown before the seller changed it, and what each search brings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import values as V
from vitrine.operators import extract as X
from vitrine.operators import versions as VS
from vitrine.operators.sequence import ordered_neighbours, time_bucket
from vitrine.operators.stats import exact_quantiles, forward_fill
from vitrine.plans import common as C
from vitrine.plans.analytics import deal_by_code
from vitrine.sources.tables import Tables

BAND = 10


# ------------------------------------------------------------------------------- first pages


def first_pages(t: Tables) -> DataFrame:
    """Each search's first result page as often as it was fetched, with the listing ids it shows in order.

    Other pages are dropped after an explosion of one element. A filter before it would move below the
    parsing, and parse every page again for itself."""
    pages = X.catalog_pages(t.pages.filter(F.col("spider") == "catalog"))
    uids = F.transform(F.coalesce(F.col("payload")["ads"], F.array()), lambda ad: F.coalesce(ad["listId"], F.lit("")))
    first = F.when(F.col("has_payload") & (F.col("page_index_int") == 1), F.array(F.struct(uids.alias("uids"))))
    shown = pages.select("page_id", "request_url", "fetched_at", F.explode_outer(first).alias("first")).filter(F.col("first").isNotNull())
    return shown.select("page_id", "request_url", "fetched_at", "first.uids").dropDuplicates(["page_id"])


def stays(pages: DataFrame) -> DataFrame:
    """Each unbroken stay of a listing on the pages of one search: `request_url`, `uid`, `position` where
    it began, `began` and `ended` (the first page without it; null while it is still on).

    A stay's pages have consecutive numbers. Its first and its last page are found apart from each
    other; the n-th first page of a listing belongs to its n-th last page.
    """
    order, hour = ["fetched_at", "page_id"], time_bucket("fetched_at", "hour")
    numbered = ordered_neighbours(pages, ["request_url"], order, ["page_id"], hour).select("request_url", "fetched_at", "uids", F.col("seq_no").alias("page"))
    numbered = C.materialize(pages.sparkSession, numbered, "first_pages")
    shown = numbered.select("request_url", "page", "fetched_at", F.posexplode("uids").alias("pos", "uid")).filter(F.col("uid") != "")
    shown = shown.groupBy("request_url", "uid", "page", "fetched_at").agg((F.min("pos") + 1).alias("position"))
    shown = C.materialize(pages.sparkSession, shown, "first_page_listings")
    key = ["request_url", "uid", "page"]

    def ends(step: int) -> DataFrame:
        """Sightings without one on the page before (-1) or after (1), numbered for each listing."""
        beside = shown.select("request_url", "uid", (F.col("page") - step).alias("page"))
        edge = shown.join(beside, key, "left_anti")
        return ordered_neighbours(edge, ["request_url", "uid"], ["page"], ["page"], hour)

    began = ends(-1).select("request_url", "uid", "seq_no", "position", F.col("fetched_at").alias("began"))
    last = ends(1).select("request_url", "uid", "seq_no", (F.col("page") + 1).alias("page"))
    after = numbered.select("request_url", "page", F.col("fetched_at").alias("ended"))
    return began.join(last, ["request_url", "uid", "seq_no"]).join(after, ["request_url", "page"], "left").select(
        "request_url", "uid", "position", "began", "ended"
    )


def dwell_by_band(found: DataFrame) -> DataFrame:
    """Number and length of stays by the band of positions where they began."""
    hours = (F.unix_micros("ended") - F.unix_micros("began")) / F.lit(3_600_000_000.0)
    band = (F.floor((F.col("position") - 1) / BAND) * BAND + 1).cast("int")
    rows = found.select(band.alias("band_start"), hours.alias("hours"))
    counts = rows.groupBy("band_start").agg(
        F.count("hours").alias("ended"), F.count_if(F.col("hours").isNull()).alias("still_on"), F.avg("hours").alias("mean_hours")
    )
    medians = exact_quantiles(rows, ["band_start"], "hours", {"median_hours": 0.5}).select("band_start", "median_hours")
    return counts.join(medians, "band_start", "left").select("band_start", "ended", "still_on", "median_hours", "mean_hours")


def listing_dwell_by_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long listings stay on the first page of a search, by the position where they entered it."""
    # Written once, as numbering the pages reads them twice.
    found = stays(C.materialize(spark, first_pages(C.tables(spark, sf_dir)), "parsed_first_pages"))
    return dwell_by_band(C.materialize(spark, found, "stays"))


# ------------------------------------------------------------------------------ market totals

PLACE = ["uf", "municipality", "neighbourhood"]
LEVELS = {"country": 0, "state": 1, "municipality": 2, "neighbourhood": 3}


def totals_by_place(enc: DataFrame, deals: DataFrame) -> DataFrame:
    """Listings and their median price for the country and every state, municipality and neighbourhood,
    by deal. A listing shown at several places counts once in each, and once in the levels above, with
    the price it showed there last. `deals` has one `deal` for each `uid`."""
    price = V.money_from_json("price_json")
    seen = enc.filter(F.col("uid") != "").select(
        "uid", *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in PLACE], price.alias("price"), F.struct(*VS.ENCOUNTER_ORDER).alias("at")
    )
    last = F.max_by("price", "at").alias("price")
    # One row for each listing and exact place, so that the levels are made from few rows.
    seen = seen.groupBy("uid", *PLACE).agg(last, F.max("at").alias("at")).join(deals, "uid", "left")
    sets = [["uid", "deal", *PLACE[:n]] for n in LEVELS.values()]
    level = F.element_at(F.create_map(*[F.lit(x) for name, n in LEVELS.items() for x in (2 ** (3 - n) - 1, name)]), F.grouping_id().cast("int"))
    rows = seen.groupingSets(sets, "uid", "deal", *PLACE).agg(level.alias("level"), last)
    rows = C.materialize(enc.sparkSession, rows, "listings_by_level")
    keys = ["level", *PLACE, "deal"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("listings"))
    medians = exact_quantiles(rows.filter(F.col("price") != 0), keys, "price", {"median_price": 0.5})
    medians = medians.select(*[F.col(k).alias(f"_{k}") for k in keys], "median_price")
    return counts.join(medians, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left").select(*keys, "listings", "median_price")


def market_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Market size and median asking price at every level of place, in one report."""
    t = C.tables(spark, sf_dir)
    return totals_by_place(C.encounters(t), deal_by_code(t).withColumnRenamed("code", "uid"))


# ---------------------------------------------------------------------------- price exposure


def in_force(enc: DataFrame, versions: DataFrame, stored: DataFrame) -> DataFrame:
    """Each encounter with the `version_no` in force: that of its listing's latest version at or before
    it. `versions` has the versions that pages started (`page_id`, `pos`, `version_no`), `stored` each
    uid's number of earlier ones (`stored_versions`). A listing's encounters are spread by the hour."""
    starts = versions.select("page_id", "pos", F.col("version_no").alias("_started"))
    marked = enc.join(starts, ["page_id", "pos"], "left")
    filled = forward_fill(marked, ["uid"], VS.ENCOUNTER_ORDER, "_started", time_bucket("fetched_at", "hour"), "_page_version")
    before = stored.select("uid", "stored_versions")
    return filled.join(before, "uid", "left").select(*enc.columns, F.coalesce("_page_version", "stored_versions").cast("int").alias("version_no"))


def exposure(enc: DataFrame, history: DataFrame) -> DataFrame:
    """Per version, how often it was shown (`enc` comes from `in_force`), and what the next one's price did."""
    shown = enc.groupBy("uid", "version_no").agg(
        F.count(F.lit(1)).alias("encounters"), F.count_if(F.coalesce(F.col("page_index_int") == 1, F.lit(False))).alias("first_page"),
        F.count_distinct(C.utc_date("fetched_at")).alias("days_shown"),
    )
    prices = history.select("uid", F.col("version_no").cast("int").alias("version_no"), "price")
    following = prices.select("uid", (F.col("version_no") - 1).alias("version_no"), F.col("price").alias("next_price"), F.lit(True).alias("moved"))
    move = (
        F.when(F.col("moved").isNull(), F.lit(None).cast("string")).when(F.col("next_price") < F.col("price"), "cut")
        .when(F.col("next_price") > F.col("price"), "raise").otherwise("other")
    )
    return shown.join(prices, ["uid", "version_no"], "left").join(following, ["uid", "version_no"], "left").select(
        "uid", "version_no", "price", "encounters", "first_page", "days_shown", move.alias("next_move")
    )


def price_state_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often search pages showed each listing at each of its prices, and what the seller did next."""
    t = C.tables(spark, sf_dir)
    enc = C.written_encounters(t)
    new = C.materialize(spark, C.new_versions(t, with_status=False, enc=enc), "new_versions")
    named = enc.filter(F.col("uid") != "").select("uid", *VS.ENCOUNTER_ORDER, "page_index_int")
    history = C.materialize(spark, C.version_history(t, new), "version_history")
    return exposure(in_force(named, new, VS.stored_state(t.catalog_data)), history)


# ------------------------------------------------------------------------------ search yield


def search_of(url: Column) -> Column:
    """The search that a result page belongs to: its URL without the page number, the parameter `o`."""
    parts = r"^([^?#]*)(?:\?([^#]*))?([\s\S]*)$"
    kept = F.array_join(F.filter(F.split(F.regexp_extract(url, parts, 2), "&"), lambda p: ~p.rlike("^o(=|$)")), "&")
    return F.concat(F.regexp_extract(url, parts, 1), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""), F.regexp_extract(url, parts, 3))


def yield_by_search(pages: DataFrame, enc: DataFrame, new: DataFrame) -> DataFrame:
    """What each search brought. `pages` has each result page once (`request_url`, `has_payload`), `enc` the
    listings they show, `new` the versions they started. All counts meet in one aggregation by search."""
    search = search_of(F.col("request_url")).alias("search")
    shown = enc.filter(F.col("uid") != "").select(search, "uid").distinct()
    # A listing of one search only; the least search of one is that one.
    alone = shown.groupBy("uid").agg(F.min("search").alias("search"), F.count(F.lit(1)).alias("n")).filter("n = 1")
    versions = new.filter(F.col("uid") != "")
    first = F.col("version_no") == 1
    one = F.lit(1).cast("long")
    parts = [
        pages.select(search, one.alias("pages"), F.col("has_payload").cast("long").alias("usable")),
        shown.select("search", one.alias("listings")),
        alone.select("search", one.alias("only_here")),
        versions.select(search, first.cast("long").alias("new_listings"), (~first).cast("long").alias("changes")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    names = ["pages", "usable", "listings", "only_here", "new_listings", "changes"]
    totals = rows.groupBy("search").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in names])
    return totals.withColumn("yield_per_page", (F.col("new_listings") + F.col("changes")) / F.col("pages"))


def search_yield(spark: SparkSession, sf_dir: str) -> DataFrame:
    """New listings, price changes and otherwise unseen listings that each search brings per fetched page."""
    t = C.tables(spark, sf_dir)
    enc = C.written_encounters(t)
    return yield_by_search(C.catalog_page_facts(t), enc, C.new_versions(t, with_status=False, enc=enc))
