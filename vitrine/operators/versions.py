"""Listing versions: change detection, numbering, scrape status and the keyed lookups between
catalog versions, detail fetches and fetch requests.

The stored tables are append-only. The current scrape status of a version is therefore computed
on read (`mark_scraped`) from the stored detail fetches, instead of being updated in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.sequence import ordered_neighbours, time_bucket

ENCOUNTER_ORDER = ["fetched_at", "page_id", "pos"]
STORED_ORDER = ["scraped_date", "id"]
FP = "watched_state_fingerprint"


def latest_versions(catalog: DataFrame) -> DataFrame:
    """Newest stored row of each uid by (scraped_date, id), with the uid's row count.

    A hash aggregate with map-side partial aggregation, so a uid with many rows costs nothing extra.
    """
    newest = F.max_by(F.struct("id", FP, "scraped_date"), F.struct(*STORED_ORDER))
    return catalog.groupBy("uid").agg(newest.alias("_n"), F.count(F.lit(1)).alias("versions")).select(
        "uid", "_n.id", f"_n.{FP}", "_n.scraped_date", "versions"
    )


def number_versions(catalog: DataFrame, split_unit: str = "day") -> DataFrame:
    """1-based version_no of each stored row within its uid by (scraped_date, id); is_latest."""
    out = ordered_neighbours(catalog, ["uid"], STORED_ORDER, ["id"], time_bucket("scraped_date", split_unit), "_p_")
    return out.withColumn("version_no", F.col("seq_no")).withColumn(
        "is_latest", F.col("seq_no") == F.col("seq_total")
    ).drop("_p_id", "has_prev", "seq_no", "seq_total")


def code_scrape_times(catalog: DataFrame, details: DataFrame) -> DataFrame:
    """Per non-empty code: the least catalog scraped_date and the latest detail fetch that counts,
    i.e. one made at or after the code's first catalog row (`fetched_until`, null when none)."""
    first = catalog.filter(F.col("code") != "").groupBy("code").agg(F.min("scraped_date").alias("first_seen"))
    last = details.filter(F.col("code") != "").groupBy("code").agg(F.max("scraped_date").alias("last_fetch"))
    return first.join(last, "code", "left").select(
        "code",
        "first_seen",
        F.when(F.col("last_fetch") >= F.col("first_seen"), F.col("last_fetch")).alias("fetched_until"),
    )


def mark_scraped(catalog: DataFrame, details: DataFrame) -> DataFrame:
    """Every stored catalog row with its current url_is_scraped / url_scraped_date.

    A detail fetch with a non-empty code marks all catalog rows of that code, when it was made at
    or after the code's first catalog row. Rows with code '' keep their stored values (they can
    never be marked); they bypass the join so that their shared key cannot skew it.
    """
    times = code_scrape_times(catalog, details).select("code", "fetched_until")
    coded = catalog.filter(F.col("code") != "").join(times, "code", "left")
    coded = coded.withColumn(
        "url_is_scraped",
        F.when((F.col("url_is_scraped") == 1) | F.col("fetched_until").isNotNull(), F.lit(1)).otherwise(F.lit(0)),
    ).withColumn("url_scraped_date", F.greatest("url_scraped_date", "fetched_until")).drop("fetched_until")
    blank = catalog.filter(F.col("code") == "")
    return coded.unionByName(blank)


def stored_state(marked_catalog: DataFrame) -> DataFrame:
    """Per uid: fingerprint and current scrape status of its newest stored row, and its row count.

    Newest is the greatest (scraped_date, id); stored ids follow time, so this is the highest id."""
    top = F.max_by(F.struct(FP, "url_is_scraped", "url_scraped_date"), F.struct(*STORED_ORDER))
    return marked_catalog.groupBy("uid").agg(top.alias("_t"), F.count(F.lit(1)).alias("stored_versions")).select(
        "uid",
        F.col(f"_t.{FP}").alias("stored_fingerprint"),
        F.col("_t.url_is_scraped").alias("stored_is_scraped"),
        F.col("_t.url_scraped_date").alias("stored_scraped_date"),
        "stored_versions",
    )


def detect_changes(
    encounters: DataFrame,
    seed: DataFrame | None = None,
    order: list[str] | None = None,
    split=None,
) -> DataFrame:
    """Keep an encounter when it is its uid's first or its fingerprint differs from the one just
    before it (consecutive comparison: A, A, B, B, A keeps A, B, A), and number the kept ones.

    `encounters` must already count each (page_id, pos) once. With `seed` (from `stored_state`),
    a uid's first encounter is compared with its stored fingerprint, numbers go on after its stored
    rows, and its stored scrape status is inherited (0 / null without one). Adds `prev_fingerprint`,
    `version_no`, `url_is_scraped` and `url_scraped_date`.

    Encounters are compared within time buckets, so that a hot listing is spread over many tasks.
    What a bucket begins and ends with, and its number of changes, is one row; only these rows meet
    per listing. The encounters are read twice: give a written table when they are costly to make.
    """
    order = order or ENCOUNTER_ORDER
    split = split if split is not None else time_bucket("fetched_at", "hour")
    inner = Window.partitionBy("uid", "_split").orderBy(*order)
    bucketed = encounters.withColumn("_split", split).withColumn("_prev", F.lag(FP).over(inner))
    bucketed = bucketed.withColumn("_change", F.when(F.col("_prev") != F.col(FP), 1).otherwise(0))

    when = F.struct(*order)
    buckets = bucketed.groupBy("uid", "_split").agg(
        F.min_by(FP, when).alias("_first"), F.max_by(FP, when).alias("_last"), F.sum("_change").alias("_changes")
    )
    if seed is None:
        buckets = buckets.select(
            "*", F.lit(None).cast("string").alias("stored_fingerprint"), F.lit(0).alias("stored_is_scraped"),
            F.lit(None).cast("timestamp").alias("stored_scraped_date"), F.lit(0).alias("stored_versions"),
        )
    else:
        buckets = buckets.join(seed, "uid", "left")
    outer = Window.partitionBy("uid").orderBy("_split")
    buckets = buckets.withColumn("_before", F.coalesce(F.lag("_last").over(outer), "stored_fingerprint"))
    buckets = buckets.withColumn("_opens", F.when(F.col("_before") == F.col("_first"), 0).otherwise(1))
    earlier = F.sum(F.col("_opens") + F.col("_changes")).over(outer.rowsBetween(Window.unboundedPreceding, -1))
    buckets = buckets.select(
        F.col("uid").alias("_uid"), F.col("_split").alias("_bucket"), "_before", "_opens",
        (F.coalesce("stored_versions", F.lit(0)) + F.coalesce(earlier, F.lit(0)) + F.col("_opens")).alias("_offset"),
        F.coalesce("stored_is_scraped", F.lit(0)).alias("url_is_scraped"),
        F.col("stored_scraped_date").alias("url_scraped_date"),
    )

    changes = F.sum("_change").over(inner.rowsBetween(Window.unboundedPreceding, 0))
    candidates = bucketed.withColumn("_rank", changes).filter(F.col("_prev").isNull() | (F.col("_change") == 1))
    same_bucket = F.col("uid").eqNullSafe(F.col("_uid")) & F.col("_split").eqNullSafe(F.col("_bucket"))
    kept = candidates.join(buckets, same_bucket).filter((F.col("_change") == 1) | (F.col("_opens") == 1))
    return kept.select(
        *encounters.columns,
        F.coalesce("_prev", "_before").alias("prev_fingerprint"),
        (F.col("_offset") + F.col("_rank")).cast("int").alias("version_no"),
        "url_is_scraped", "url_scraped_date",
    )


def attach_fingerprint(detail_pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Tag each detail page with the fingerprint of the request that fetched it (matched on
    run_id and request_url); the smallest one when logged requests disagree; `matched`."""
    req = requests.groupBy("run_id", "request_url").agg(
        F.min(FP).alias("_req_fp"), F.lit(True).alias("matched")
    )
    return (
        detail_pages.join(req, ["run_id", "request_url"], "left")
        .withColumn(FP, F.col("_req_fp"))
        .withColumn("matched", F.coalesce(F.col("matched"), F.lit(False)))
        .drop("_req_fp")
    )


def best_detail(details: DataFrame, on: str = "fingerprint", cols: list[str] | None = None) -> DataFrame:
    """One successful detail row per fingerprint (or per code): greatest (scraped_date, id)."""
    cols = cols or ["id", "scraped_date", "title"]
    key = FP if on == "fingerprint" else "code"
    ok = details.filter((F.col("code") != "") & F.col(key).isNotNull())
    return ok.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(*STORED_ORDER)).alias("_d")).select(
        key, *[F.col(f"_d.{c}").alias(f"detail_{c}") for c in cols]
    )


def join_versions_details(catalog: DataFrame, details: DataFrame, on: str = "fingerprint") -> DataFrame:
    """Each stored version with the detail fetched for its exact price state (or code), if any."""
    key = FP if on == "fingerprint" else "code"
    return catalog.join(best_detail(details, on), key, "left")


def pending_details(marked_catalog: DataFrame) -> DataFrame:
    """Stored versions whose listing page has not been fetched (current status 0)."""
    return marked_catalog.filter(F.col("url_is_scraped") == 0)


def detail_worklist(marked_catalog: DataFrame) -> DataFrame:
    """One request per distinct non-empty pending URL, carrying the oldest pending version."""
    oldest = F.min_by(F.struct(FP, "id"), F.struct(*STORED_ORDER))
    return (
        pending_details(marked_catalog)
        .filter(F.col("url") != "")
        .groupBy("url")
        .agg(oldest.alias("_o"))
        .select(F.col("url").alias("request_url"), F.col(f"_o.{FP}").alias(FP), F.col("_o.id").alias("source_id"))
    )
