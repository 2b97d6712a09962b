"""Detail pages as a Structured Streaming job: store every arriving detail page once, tagged with
the fingerprint of the request that fetched it, and derive the listings' scrape status from the
stored rows.

Pages are parsed where they are read (a narrow step), so only the compact detail row reaches the
deduplicating shuffle. The request log and the stored catalog codes are static sides of
stream-static joins. The Parquet file sink keeps a log in its folder, so its output is
exactly-once across restarts; the page_ids already seen are state in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators import extract as X
from vitrine.operators import versions as VS
from vitrine.plans.common import materialize
from vitrine.sources.schemas import AD_DATA_SCHEMA
from vitrine.streaming.pages import _trigger

FP = "watched_state_fingerprint"

# Detail row columns carried to the sink: the stored detail table's columns plus the page id and
# whether the row marks a stored listing.
SINK_EXTRA = ["page_id", "marks_listing"]


def detail_stream_rows(
    pages: DataFrame, requests: DataFrame, catalog_data: DataFrame, id_base: int = 0
) -> DataFrame:
    """Stored detail rows of a page stream, one per page_id over the whole stream. A streamed row's
    id is `id_base + page_id`; pass the stored table's greatest id to keep ids unique."""
    rows = X.detail_rows(pages.filter(F.col("spider") == "ad")).withColumns(
        {"characteristics_json": F.to_json("characteristics"), "details_json": F.to_json("details")}
    )
    compact = rows.select(
        "page_id", "run_id", "request_url", "fetched_at", "title", "description", "code", "date", "url",
        "breadcrumb", "pricing", "characteristics_json", "details_json", "real_estate_type", "condominio",
        "size", "rooms", "bathrooms", "garage_spaces", "street_address", "full_location", "neighbourhood",
        "neighbourhood_id", "municipality", "municipality_id", "uf", "zipcode", "ddd", "zone", "zone_id",
        "region", "lat", "lng",
    ).dropDuplicates(["page_id"])
    tagged = VS.attach_fingerprint(compact, requests)
    codes = catalog_data.filter(F.col("code") != "").select("code").distinct().withColumn("_known", F.lit(True))
    marked = tagged.join(codes, "code", "left").withColumn(
        "marks_listing", (F.col("code") != "") & F.coalesce(F.col("_known"), F.lit(False))
    )
    return marked.select(
        *[F.col(c) for c in SINK_EXTRA],
        *[_stored(c, id_base) for c in AD_DATA_SCHEMA.fieldNames()],
    )


def _stored(name: str, id_base: int):
    """A stored detail column out of a streamed detail row."""
    renames = {
        "id": (F.lit(id_base) + F.col("page_id")).cast("long"),
        "characteristics": F.col("characteristics_json"),
        "details": F.col("details_json"),
        "scraped_date": F.col("fetched_at"),
        "uploaded_to_cloud": F.lit(0),
    }
    return renames.get(name, F.col(name)).alias(name)


def start_details(
    pages: DataFrame,
    requests: DataFrame,
    catalog_data: DataFrame,
    out_dir: str,
    checkpoint: str,
    id_base: int = 0,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append each arriving detail page's stored row to `out_dir` (Parquet file sink). Of the static
    tables, what the stream needs is written once, as every micro-batch reads it."""
    spark = pages.sparkSession
    requests = materialize(spark, requests.groupBy("run_id", "request_url").agg(F.min(FP).alias(FP)), "requests")
    catalog_data = materialize(spark, catalog_data.select("code").distinct(), "stored_codes")
    writer = (
        detail_stream_rows(pages, requests, catalog_data, id_base).writeStream.format("parquet").outputMode("append")
        .option("path", out_dir).option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def read_details(spark: SparkSession, out_dir: str) -> DataFrame:
    """The streamed detail rows (the file sink's log makes the read exactly-once)."""
    return spark.read.parquet(out_dir)


def scrape_status(catalog_data: DataFrame, stored_details: DataFrame, streamed: DataFrame) -> DataFrame:
    """Current scrape status of every stored catalog version, from the stored and the streamed
    detail rows together."""
    details = stored_details.select("code", "scraped_date").unionByName(streamed.select("code", "scraped_date"))
    return VS.mark_scraped(catalog_data, details)
