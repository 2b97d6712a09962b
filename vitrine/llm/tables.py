"""Reading the tables that the text jobs work on, and the samples and folders they share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh folder under `spark.checkpoint.dir`, which all machines share, and read
    it back: later steps reuse the files, and a lost executor never makes them compute it again."""
    spark = df.sparkSession
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; it names the shared folder for intermediate results")
    path = f"{base.rstrip('/')}/text/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def residue(key: str | Column, modulus: int) -> Column:
    """crc32 of the key's text modulo `modulus`: a split of rows into parts that never changes."""
    column = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(column.cast("string")) % modulus, F.lit(0))


def sample_by_label(df: DataFrame, key: str, label: Column, per_label: int) -> DataFrame:
    """About `per_label` rows of each label (all, if there are fewer), chosen by a hash of `key`, with
    the label as column `label` and the number of rows that each stands for as `times`. One small count comes to the driver; the rows are then
    filtered where they are read."""
    labelled = df.withColumn("label", label).filter(F.col("label").isNotNull())
    counts = labelled.groupBy("label").count().orderBy(F.desc("count"), "label").collect()
    if not counts:
        return labelled.withColumn("times", F.lit(1.0)).limit(0)
    rate = F.create_map(*[F.lit(x) for row in counts for x in (row["label"], min(1.0, per_label / row["count"]))])
    place = F.pmod(F.xxhash64(key), F.lit(1_000_003)) / F.lit(1_000_003.0)
    return labelled.withColumn("times", 1 / F.try_element_at(rate, F.col("label"))).filter(place < 1 / F.col("times"))
