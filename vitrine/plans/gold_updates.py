"""Daily updates of the gold tables.

Both tables are kept as partial aggregates that merge with those of new days: an update reads the pages of
the days that are not done and the gold tables before them, but no earlier page or silver row. All new days
are merged in one pass, whose time does not grow with their number. Each row of a table tells from which day
(`since`) to which (`until`) it holds, so that the table is there as it was after each day.

Every pass writes to a folder of its own. A day is done when its report, which names that folder, is moved
into place, so that a stopped update goes on with the first day that is not done.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import values as V
from vitrine.operators import versions as VS
from vitrine.plans import common as C
from vitrine.sources import sinks
from vitrine.sources.tables import Tables

FP = "watched_state_fingerprint"
PLACE = ["uf", "municipality", "neighbourhood"]
LATEST = ["municipality_id", "neighbourhood_id", "zone", "region"]
FACT_KEY = ["uid", FP]
FACT_VALUES = ["first_start", "last_start", "times_entered", "price", "has_detail"]
PLACE_VALUES = ["listings", *LATEST]
COUNTS = ["rows_total", "added", "changed"]
#: Sorts before every day.
START = "0000-start"


# ---------------------------------------------------------------------------- partial aggregates


def fact_part(versions: DataFrame) -> DataFrame:
    """Price states of some versions (`uid`, fingerprint, `since`, `at`, `price`) by day: their first and last start."""
    return versions.groupBy(*FACT_KEY, "since").agg(
        F.min(F.struct("at", "price")).alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("times_entered")
    )


def merged_facts(parts: DataFrame, detailed: DataFrame) -> DataFrame:
    """The fact table from partial aggregates, which stay in the columns `first` and `last`. `detailed` has
    the fingerprints whose detail page was fetched, and since when."""
    known = detailed.select(FP, F.col("since").alias("_fetched"))
    born = parts.groupBy(*FACT_KEY).agg(F.min("since").alias("_born"))
    told = born.join(known, FP).select(*FACT_KEY, F.greatest("_born", "_fetched").alias("since"), F.lit(True).alias("has_detail"))
    sums = {"first": F.min, "last": F.max, "times_entered": F.sum, "has_detail": F.max}
    rows = running(parts.unionByName(told, allowMissingColumns=True), FACT_KEY, sums).select(
        *FACT_KEY, "since", F.col("first.at.time").alias("first_start"), F.col("last.time").alias("last_start"), "times_entered",
        F.col("first.price").alias("price"), F.coalesce("has_detail", F.lit(False)).alias("has_detail"), "first", "last",
    )
    return with_changes(rows, FACT_KEY, FACT_VALUES)


def named_places(rows: DataFrame) -> DataFrame:
    return rows.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in PLACE})


def place_part(seen: DataFrame, details: DataFrame) -> DataFrame:
    """Places of some rows (`seen`) by day with what detail rows tell: each value's latest, and mean coordinates."""
    both = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    told = [F.max(F.when(F.col(c).isNotNull(), F.struct("scraped_date", F.col(c).alias("value")))).alias(f"latest_{c}") for c in LATEST]
    rows = named_places(details).unionByName(named_places(seen).select(*PLACE, "since"), allowMissingColumns=True)
    sums = [F.sum(F.when(both, F.col(c))).alias(f"sum_{c}") for c in ("lat", "lng")]
    return rows.groupBy(*PLACE, "since").agg(*told, *sums, F.count_if(both).alias("located"), F.lit(0).cast("long").alias("listings"))


def merged_places(parts: DataFrame, new_members: DataFrame) -> DataFrame:
    """The location dimension from partial aggregates. `new_members` are listings not seen there before."""
    counts = new_members.groupBy(*PLACE, "since").agg(F.count(F.lit(1)).alias("listings"))
    sums = {f"latest_{c}": F.max for c in LATEST} | {c: F.sum for c in ("sum_lat", "sum_lng", "located", "listings")}
    rows = running(parts.unionByName(counts, allowMissingColumns=True), PLACE, sums).select(
        F.sha2(F.to_json(F.struct(*PLACE)), 256).alias("location_key"), *PLACE, "since", "listings",
        *[F.col(f"latest_{c}.value").alias(c) for c in LATEST], *[F.try_divide(f"sum_{c}", "located").alias(c) for c in ("lat", "lng")],
        *[f"latest_{c}" for c in LATEST], "sum_lat", "sum_lng", "located",
    )
    return with_changes(rows, PLACE, PLACE_VALUES)


def running(parts: DataFrame, key: list[str], sums: dict[str, Callable]) -> DataFrame:
    """One row for each key and day with a part: the aggregates of all its parts up to that day."""
    by_day = parts.groupBy(*key, "since").agg(*[merge(c).alias(c) for c, merge in sums.items()])
    so_far = Window.partitionBy(*key).orderBy("since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_day.select(*key, "since", *[merge(c).over(so_far).alias(c) for c, merge in sums.items()])


def with_changes(rows: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Adds the day `until` which a row holds, and whether its key is new (`added`) or its values differ from
    those of the row before (`changed`)."""
    days = Window.partitionBy(*key).orderBy("since")
    now, before = F.struct(*values), F.lag(F.struct(*values)).over(days)
    return rows.withColumns({
        "until": F.lead("since").over(days), "added": before.isNull(), "changed": before.isNotNull() & (before != now),
    })


# --------------------------------------------------------------------------------------- days


class GoldTables:
    """The gold tables under `root`, with a folder for the state that each pass leaves."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.reports = spark, root, f"{root}/days_done"

    def done(self) -> dict[str, str]:
        """The folder of each day that is done, in order: one small row a day."""
        if not sinks.exists(self.spark, self.reports):
            return {}
        rows = self.spark.read.schema("folder string, day_done string").option("basePath", self.reports).parquet(self.reports)
        return {r["day_done"]: r["folder"] for r in rows.distinct().orderBy("day_done").collect()}

    def state(self, name: str) -> DataFrame:
        """A table as it was after the last day that is done. What a stopped pass wrote for later days is left out."""
        day, folder = [*self.done().items()][-1]
        rows = self.spark.read.parquet(f"{folder}/{name}").filter(F.col("since") <= day)
        return rows.filter(F.col("until").isNull() | (F.col("until") > day)) if "until" in rows.columns else rows

    def facts(self) -> DataFrame:
        return self.state("fact_listing_versions").select(*FACT_KEY, *FACT_VALUES)

    def places(self) -> DataFrame:
        return self.state("dim_location").select("location_key", *PLACE, *PLACE_VALUES, "lat", "lng")

    def add(self, days: list[str], versions: DataFrame, members: DataFrame, details: DataFrame, detailed: DataFrame) -> None:
        """Merge some days, in order, after all that are done: their new versions, the places where listings
        were seen (`who`), their detail rows and the fingerprints that they were fetched for. Each row has its
        day in `since`."""
        folder, first = f"{self.root}/passes/{days[0]}-{uuid.uuid4().hex}", days[0]
        detailed = detailed.select(FP, "since")
        own = named_places(members).filter(F.col("who") != "").select(*PLACE, "who", "since")
        facts, places = fact_part(versions), place_part(members, details)
        if self.done():
            detailed, own = detailed.unionByName(self.state("detailed")), own.unionByName(self.state("members"))
            facts = facts.unionByName(self.state("fact_listing_versions").select(*facts.columns, "has_detail"), allowMissingColumns=True)
            places = places.unionByName(self.state("dim_location").select(*places.columns))
        read = self.spark.read.parquet
        detailed.groupBy(FP).agg(F.min("since").alias("since")).write.parquet(f"{folder}/detailed")
        own.groupBy(*PLACE, "who").agg(F.min("since").alias("since")).write.parquet(f"{folder}/members")
        merged_facts(facts, read(f"{folder}/detailed")).write.parquet(f"{folder}/fact_listing_versions")
        merged_places(places, read(f"{folder}/members").filter(F.col("since") >= first)).write.parquet(f"{folder}/dim_location")
        counts = {name: day_counts(read(f"{folder}/{name}"), days) for name in ("fact_listing_versions", "dim_location")}
        for i, day in enumerate(days):
            rows = [F.struct(*[F.lit(v).alias(c) for c, v in ({"table_name": name, "folder": folder} | c[i]).items()]) for name, c in counts.items()]
            report = self.spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))
            report = report.withColumns({c: F.col(c).cast("long") for c in COUNTS})
            sinks.write_at_once(report, f"{folder}/reports/{day}", self.reports, f"day_done={day}")

    def report(self) -> DataFrame:
        """Per day and table: its rows, those whose key is new, and earlier ones that have changed."""
        schema = "table_name string, rows_total bigint, added bigint, changed bigint, day_done string"
        rows = self.spark.read.schema(schema).option("basePath", self.reports).parquet(self.reports).filter(F.col("day_done") != START)
        return rows.select(F.col("day_done").cast("date").alias("day"), "table_name", *COUNTS)


def day_counts(table: DataFrame, days: list[str]) -> list[dict[str, int]]:
    """Numbers of rows, new keys and changed rows of a table after each day: one row a day is collected."""
    day = F.when(F.col("since") >= days[0], F.col("since"))
    sums = table.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n"), F.count_if("added").alias("added"), F.count_if("changed").alias("changed"))
    found = {r["day"]: r for r in sums.collect()}
    total, out = found[None]["n"] if None in found else 0, []
    for day in days:
        added, changed = (found[day]["added"], found[day]["changed"]) if day in found else (0, 0)
        total += added
        out.append({"rows_total": total, "added": added, "changed": changed})
    return out


DETAIL_VALUES = [*PLACE, *LATEST, "lat", "lng", "scraped_date"]


def start_from_stored(gold: GoldTables, t: Tables) -> None:
    """The gold tables before any page, from the stored versions and detail fetches."""
    price, _ = C.stored_price()
    at = F.struct(F.col("scraped_date").alias("time"), F.lit(0).alias("kind"), F.col("id").alias("a"), F.lit(0).alias("b"))
    catalog_data, ad_data = (x.withColumn("since", F.lit(START)) for x in (t.catalog_data, t.ad_data))
    versions = catalog_data.filter(F.col("uid") != "").select("uid", FP, "since", at.alias("at"), V.money_from_json(price).alias("price"))
    members = catalog_data.select(*PLACE, F.col("uid").alias("who"), "since").unionByName(ad_data.select(*PLACE, F.col("code").alias("who"), "since"))
    detailed = ad_data.filter((F.col("code") != "") & F.col(FP).isNotNull())
    gold.add([START], versions, members, ad_data.select(*DETAIL_VALUES, "since"), detailed)


def parsed_pages(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The encounters and detail rows of all pages in `t` with their day (`since`), written once: several
    steps read them, and pages should be parsed once."""
    enc = C.encounters(t).select("uid", *PLACE, FP, "price_json", *VS.ENCOUNTER_ORDER)
    details = VS.attach_fingerprint(C.detail_rows(t), t.requests).filter("has_payload")
    details = details.select("code", FP, "fetched_at", *DETAIL_VALUES[:-1])
    enc, details = (x.withColumn("since", C.utc_date("fetched_at").cast("string")) for x in (enc, details))
    return C.materialize(t.spark, enc, "daily_encounters"), C.materialize(t.spark, details, "daily_details")


def add_days(gold: GoldTables, enc: DataFrame, details: DataFrame, days: list[str]) -> None:
    """Merge the encounters and detail rows of some days; they must follow all days that are done."""
    seed = gold.state("fact_listing_versions").groupBy("uid").agg(
        F.max_by(FP, "last").alias("stored_fingerprint"), F.lit(0).alias("stored_is_scraped"),
        F.lit(None).cast("timestamp").alias("stored_scraped_date"), F.sum("times_entered").alias("stored_versions"),
    )
    at = F.struct(F.col("fetched_at").alias("time"), F.lit(1).alias("kind"), F.col("page_id").alias("a"), F.col("pos").alias("b"))
    versions = VS.detect_changes(enc.filter(F.col("uid") != ""), seed).select(
        "uid", FP, "since", at.alias("at"), V.money_from_json("price_json").alias("price")
    )
    members = enc.select(*PLACE, F.col("uid").alias("who"), "since").unionByName(details.select(*PLACE, F.col("code").alias("who"), "since"))
    detailed = details.filter((F.col("code") != "") & F.col(FP).isNotNull())
    gold.add(days, versions, members, details.withColumn("scraped_date", F.col("fetched_at")).select(*DETAIL_VALUES, "since"), detailed)


def update(gold: GoldTables, t: Tables) -> None:
    """Add every day with pages that is not done, in order. A day before the last one done is never added."""
    if not gold.done():
        start_from_stored(gold, t)
    last = max(gold.done())
    if last != START:
        end = dt.datetime.fromisoformat(last).replace(tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
        t = t.replace(pages=t.pages.filter(F.col("fetched_at") >= F.timestamp_seconds(F.lit(int(end.timestamp())))))
    days = [str(r["day"]) for r in t.pages.select(C.utc_date("fetched_at").alias("day")).distinct().orderBy("day").collect()]
    if days:
        add_days(gold, *parsed_pages(t), days)


def gold_daily_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bring both gold tables up to date day by day; returns how much each day changed."""
    gold = GoldTables(spark, C.work_dir(spark, "gold_daily"))
    update(gold, C.tables(spark, sf_dir))
    return gold.report()
