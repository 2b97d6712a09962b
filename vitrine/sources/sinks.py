"""Writers and readers for job outputs: Parquet tables, gzip JSON lines, CSV exports.

Writes are whole-job commits (Spark's output committer), never per row. Appends never touch
existing files; overwrites replace only what the job names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write a Parquet table. Rows of one partition folder are brought together first, large folders
    in several tasks, so that not every task adds a small file to every folder."""
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in `df` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def exists(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def write_at_once(df: DataFrame, aside: str, folder: str, name: str) -> None:
    """Write a table as `folder/name` so that it is there as a whole or not at all: it is written to the
    new folder `aside`, on the same file system, and then moved."""
    df.write.parquet(aside)
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    system = path(aside).getFileSystem(spark._jsc.hadoopConfiguration())
    system.mkdirs(path(folder))
    if system.exists(path(folder, name)) or not system.rename(path(aside), path(folder, name)):
        raise OSError(f"{folder}/{name} could not be put in place")


def dedup_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for inputs whose repeated keys are exact copies."""
    return df.dropDuplicates(keys)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").option("header", True).csv(path)
