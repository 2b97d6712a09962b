"""Readers for the fetched pages, the crawl logs and the stored tables, always with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.schemas import (
    AD_DATA_SCHEMA,
    CATALOG_DATA_SCHEMA,
    PAGE_SCHEMA,
    REQUEST_SCHEMA,
    START_LIST_SCHEMA,
)

USABLE_STATUSES = (403, 404)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Fetched pages (one row per delivery; a redelivered page repeats its row)."""
    return spark.read.schema(PAGE_SCHEMA).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REQUEST_SCHEMA).parquet(path)


def read_start_lists(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(START_LIST_SCHEMA).parquet(path)


def read_catalog_data(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATALOG_DATA_SCHEMA).parquet(path)


def read_ad_data(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(AD_DATA_SCHEMA).parquet(path)


class Tables:
    """The five input tables of one data folder, read lazily with their schemas.

    Any table can be replaced by a DataFrame (`replace`), for example a batch of pages or a
    version store that has grown since the folder was written.
    """

    _READERS = {
        "pages": (read_pages, "page_snapshots"),
        "requests": (read_requests, "fetch_requests"),
        "start_lists": (read_start_lists, "start_lists"),
        "catalog_data": (read_catalog_data, "catalog_data"),
        "ad_data": (read_ad_data, "ad_data"),
    }

    def __init__(self, spark: SparkSession, base: str, **overrides: DataFrame):
        self.spark = spark
        self.base = base
        self._overrides = overrides

    def replace(self, **overrides: DataFrame) -> "Tables":
        return Tables(self.spark, self.base, **{**self._overrides, **overrides})

    def _get(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        reader, file = self._READERS[name]
        return reader(self.spark, table_path(self.base, file))

    @property
    def pages(self) -> DataFrame:
        return self._get("pages")

    @property
    def requests(self) -> DataFrame:
        return self._get("requests")

    @property
    def start_lists(self) -> DataFrame:
        return self._get("start_lists")

    @property
    def catalog_data(self) -> DataFrame:
        return self._get("catalog_data")

    @property
    def ad_data(self) -> DataFrame:
        return self._get("ad_data")


def usable(pages: DataFrame) -> DataFrame:
    """Pages the parsers accept: a known spider, status 2xx, 403 or 404, and a body."""
    return pages.filter(page_is_usable())


def page_is_usable():
    status = F.col("status")
    return (
        F.col("spider").isin("catalog", "ad")
        & (status.between(200, 299) | status.isin(*USABLE_STATUSES))
        & F.col("html").isNotNull()
    )


def unusable_reason():
    """Why a page cannot be parsed, null when it can."""
    status = F.col("status")
    return (
        F.when(~F.coalesce(F.col("spider").isin("catalog", "ad"), F.lit(False)), F.lit("unknown_spider"))
        .when(
            ~F.coalesce(status.between(200, 299) | status.isin(*USABLE_STATUSES), F.lit(False)),
            F.lit("unhandled_status"),
        )
        .when(F.col("html").isNull(), F.lit("no_html"))
    )
