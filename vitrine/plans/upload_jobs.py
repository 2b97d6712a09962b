"""Uploading stored rows to the lake's raw layer, each row once.

An upload takes two steps. First the rows are landed as gzip JSON lines under
`spider=/dt=/region=/upload=<key>`; then their keys are recorded under `uploads/upload=<key>`. Lines count
only once they are recorded, and only recorded rows count as uploaded. A job stopped between or within
the steps therefore leaves lines that no reader takes; the next upload lands these rows again under a
key of its own. Landed files are never changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.plans import common as C
from vitrine.plans.lake_jobs import RAW_TIMES
from vitrine.sources import sinks
from vitrine.sources.schemas import AD_DATA_SCHEMA, CATALOG_DATA_SCHEMA

FOLDERS = ["spider", "dt", "region", "upload"]
LINE_SCHEMA = "value string, spider string, dt date, region string, upload string"
RECORD_SCHEMA = "spider string, row_key string, upload string"
SCHEMAS = {"catalog": CATALOG_DATA_SCHEMA, "ad": AD_DATA_SCHEMA}


def line(schema: StructType) -> Column:
    """A stored row as one JSON text with all of its columns, nulls included."""
    return F.to_json(F.struct(*schema.names), {**RAW_TIMES, "ignoreNullFields": "false"})


def row_key(value: str = "value") -> Column:
    """What tells stored rows apart: their id, or their whole content when they have none."""
    return F.coalesce(F.col("id").cast("string"), F.sha2(value, 256))


class RawUploads:
    """The uploads under one lake folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.lines_path, self.records_path = spark, f"{root}/raw", f"{root}/uploads"

    def records(self) -> DataFrame:
        """Keys of all uploaded rows. A record folder appears as a whole, when its write is committed."""
        if not sinks.exists(self.spark, self.records_path):
            return self.spark.createDataFrame([], RECORD_SCHEMA)
        return self.spark.read.schema(RECORD_SCHEMA).option("basePath", self.records_path).parquet(self.records_path)

    def waiting(self, stored: DataFrame, spider: str) -> DataFrame:
        """Stored rows that are not uploaded yet, as raw lines with their keys."""
        rows = stored.filter(F.coalesce("uploaded_to_cloud", F.lit(0)) == 0).select(
            "id", F.lit(spider).alias("spider"), C.utc_date("scraped_date").alias("dt"), F.lit("unknown").alias("region"),
            line(SCHEMAS[spider]).alias("value"),
        )
        done = self.records().filter(F.col("spider") == spider).select("row_key").distinct()
        return rows.withColumn("row_key", row_key()).drop("id").join(done, "row_key", "left_anti")

    def land(self, rows: DataFrame, key: str) -> None:
        """First step: write the lines, which don't count yet."""
        lines = rows.select("value", "spider", "dt", "region", F.lit(key).alias("upload"))
        lines.hint("rebalance", "spider", "dt").write.mode("append").partitionBy(*FOLDERS).option("compression", "gzip").text(self.lines_path)

    def record(self, rows: DataFrame, key: str) -> None:
        """Second step: from now on the rows landed as `key` are uploaded. The records are written aside
        and moved into place at once, so that no part of them is ever seen alone."""
        sinks.write_at_once(rows.select("spider", "row_key"), f"{self.lines_path}/_recording-{key}", self.records_path, f"upload={key}")

    def upload(self, tables: dict[str, DataFrame]) -> bool:
        """Upload what is waiting in the stored tables, given by spider. Returns whether there was anything."""
        rows = None
        for spider, stored in tables.items():
            waiting = self.waiting(stored, spider)
            rows = waiting if rows is None else rows.unionByName(waiting)
        key = uuid.uuid4().hex
        # Written once, so that both steps take the same rows.
        rows = C.materialize(self.spark, rows, "upload")
        if rows.isEmpty():
            return False
        self.land(rows, key)
        self.record(rows, key)
        return True

    def lines(self) -> DataFrame:
        """All landed lines that count."""
        if not sinks.exists(self.spark, self.records_path):
            return self.spark.createDataFrame([], LINE_SCHEMA)
        landed = self.spark.read.schema(LINE_SCHEMA).option("basePath", self.lines_path).text(self.lines_path)
        return landed.join(self.records().select("upload").distinct(), "upload", "left_semi")

    def rows(self, spider: str) -> DataFrame:
        """The uploaded rows of one stored table, as they were stored."""
        parsed = F.from_json("value", SCHEMAS[spider], RAW_TIMES).alias("row")
        return self.lines().filter(F.col("spider") == spider).select(parsed).select("row.*")


def upload_report(uploads: RawUploads) -> DataFrame:
    """Rows, listings and price states landed per spider and day, read back from the landed lines."""
    said = F.from_json("value", "code string, watched_state_fingerprint string").alias("row")
    return uploads.lines().select("spider", "dt", said).groupBy("spider", "dt").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.when(F.col("row.code") != "", F.col("row.code"))).alias("listings"),
        F.count_distinct("row.watched_state_fingerprint").alias("states"),
    )


def store_upload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upload the stored versions and detail fetches that are not in the raw layer yet."""
    t = C.tables(spark, sf_dir)
    uploads = RawUploads(spark, C.work_dir(spark, "upload"))
    uploads.upload({"catalog": t.catalog_data, "ad": t.ad_data})
    return upload_report(uploads)
