"""Weekly reports over the listings on the market: flow and prices, and how up to date their details are.

Weeks start on Monday, 00:00 UTC. A listing is on the market from the week it was first seen to the week
it was last seen. What was known of it by the end of each week is carried on from one row for each of its
weeks, so that a listing with very many versions is spread over tasks before its weeks come together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.stats import exact_quantiles
from vitrine.plans import common as C
from vitrine.plans.analytics import deal_by_code
from vitrine.plans.ingest_jobs import utc_monday
from vitrine.sources.tables import Tables


def seen_weeks(sightings: DataFrame) -> DataFrame:
    """Every week of each listing on the market (`uid`, `week`), with its `first_week` and `last_week`.
    `sightings` has `uid` and `seen_at`."""
    spans = sightings.filter(F.col("uid") != "").groupBy("uid").agg(F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"))
    spans = spans.select("uid", utc_monday("first_seen").alias("first_week"), utc_monday("last_seen").alias("last_week"))
    return spans.select("*", F.explode(F.sequence("first_week", "last_week", F.expr("interval 7 days"))).alias("week"))


def known_by_week(weeks: DataFrame, events: list[DataFrame], latest: list[str]) -> DataFrame:
    """`weeks` with the greatest value of each column in `latest` among the listing's events of that week
    and all before it. Events have `uid`, `week` and some of these columns."""
    own = [c for c in weeks.columns if c not in ("uid", "week")]
    rows = weeks.withColumn("on_market", F.lit(True))
    for event in events:
        rows = rows.unionByName(event, allowMissingColumns=True)
    by_week = rows.groupBy("uid", "week").agg(*[F.max(c).alias(c) for c in ["on_market", *own, *latest]])
    so_far = Window.partitionBy("uid").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    filled = by_week.select("uid", "week", "on_market", *own, *[F.max(c).over(so_far).alias(c) for c in latest])
    return filled.filter("on_market").drop("on_market")


def market_flow(sightings: DataFrame, history: DataFrame, deals: DataFrame) -> DataFrame:
    """Listings on the market by week, place and deal: how many, those that came and left, and the median
    of their prices in force as the week ends. `history` has the versions, `deals` a `deal` for each `uid`.

    Nobody is known to have left in the last week of all, so that `left_market` is null there."""
    spark = sightings.sparkSession
    # A version that starts as a week ends is in force at that instant.
    in_time = history.withColumn("_before", F.timestamp_micros(F.unix_micros("scraped_date") - 1))
    prices = in_time.select("uid", utc_monday("_before").alias("week"), F.struct("version_no", "price").alias("version"))
    places = history.groupBy("uid").agg(F.max_by(F.struct("uf", "municipality"), "version_no").alias("place")).select("uid", "place.*")
    rows = known_by_week(seen_weeks(sightings), [prices], ["version"])
    rows = rows.join(places, "uid", "left").join(deals, "uid", "left").withColumn("price", F.col("version")["price"])
    rows = C.materialize(spark, rows.drop("version"), "listings_by_week")
    keys = ["week", "uf", "municipality", "deal"]
    last = rows.agg(F.max("last_week")).first()[0]
    counts = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("first_week") == F.col("week")).alias("entered"),
        F.count_if(F.col("last_week") == F.col("week")).alias("_left"),
    ).withColumn("left_market", F.when(F.col("week") < F.lit(last), F.col("_left")))
    medians = exact_quantiles(rows.filter(F.col("price") > 0), keys, "price", {"median_price": 0.5})
    medians = medians.select(*[F.col(k).alias(f"_{k}") for k in keys], "median_price")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return counts.join(medians, same, "left").select(*keys, "active", "entered", "left_market", "median_price")


def stale_details(sightings: DataFrame, history: DataFrame, fetches: DataFrame) -> DataFrame:
    """By week and state, how many listings on the market had a detail fetch, and for how many the latest one
    is older than their newest price state. `fetches` has `uid` and `fetched_at`."""
    placed = F.when(F.col("uf") != "", F.struct("version_no", "uf"))
    versions = history.select(
        "uid", utc_monday("scraped_date").alias("week"), F.struct("version_no", "scraped_date").alias("newest"), placed.alias("placed")
    )
    fetched = fetches.select("uid", utc_monday("fetched_at").alias("week"), "fetched_at")
    rows = known_by_week(seen_weeks(sightings), [versions, fetched], ["newest", "placed", "fetched_at"])
    stale = F.coalesce(F.col("fetched_at") < F.col("newest")["scraped_date"], F.lit(False))
    return rows.groupBy("week", F.col("placed")["uf"].alias("uf")).agg(
        F.count(F.lit(1)).alias("listings"), F.count("fetched_at").alias("fetched"), F.count_if(stale).alias("stale")
    ).withColumn("stale_share", F.col("stale") / F.col("listings"))


def _seen_and_versions(t: Tables) -> tuple[DataFrame, DataFrame]:
    """When each listing was seen, on pages or in the stored versions, and the version history."""
    enc = C.written_encounters(t)
    seen = enc.select("uid", F.col("fetched_at").alias("seen_at")).unionByName(t.catalog_data.select("uid", F.col("scraped_date").alias("seen_at")))
    return seen, C.materialize(t.spark, C.version_history(t, C.new_versions(t, with_status=False, enc=enc)), "version_history")


def weekly_market_flow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekly market report by place and deal: listings, new ones, those that left, and the median price."""
    t = C.tables(spark, sf_dir)
    return market_flow(*_seen_and_versions(t), deal_by_code(t).withColumnRenamed("code", "uid"))


def stale_detail_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """By week and state, the share of listings whose detail page was fetched before their newest price."""
    t = C.tables(spark, sf_dir)
    pages = C.detail_rows(t).filter("has_payload").select(F.col("code").alias("uid"), "fetched_at")
    stored = t.ad_data.select(F.col("code").alias("uid"), F.col("scraped_date").alias("fetched_at"))
    return stale_details(*_seen_and_versions(t), stored.unionByName(pages))
