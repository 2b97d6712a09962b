"""Ordered per-key sequences that stay parallel when one key holds a large share of the rows.

A plain `Window.partitionBy(key)` sends every row of a key to one task. One listing pinned to the
top of the search results appears on a large share of all pages, so the previous-row lookup is
done in two levels instead:

1. rows are windowed per (key, split), where `split` is a coarse bucket of the leading order
   column (for example the hour of `fetched_at`), so a hot key is spread over many tasks;
2. one summary row per (key, split) - its last carried values and its row count - is windowed
   per key; that table has one row per key and bucket, however hot the key is;
3. the summaries are joined back on (key, split), which both sides are already partitioned by.

The result is the same as a single window per key, as long as `split` never decreases when the
order columns increase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: str | Column, unit: str = "hour") -> Column:
    """A split column for `ordered_neighbours`: the timestamp truncated to `unit`."""
    return F.date_trunc(unit, F.col(ts) if isinstance(ts, str) else ts)


def ordered_neighbours(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    split: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add, for every row, the `carry` columns of the row just before it among rows with the same
    `keys` ordered by `order` (`prefix + name`, null for the first row), `has_prev`, `seq_no`,
    the 1-based position of the row in its key's sequence, and `seq_total`, the key's row count.

    `order` must identify rows within a key uniquely; `split` must be monotone in `order`.
    """
    inner = Window.partitionBy(*keys, "_split").orderBy(*order)
    carried = F.struct(*[F.col(c) for c in carry])
    staged = (
        df.withColumn("_split", split)
        .withColumn("_rn", F.row_number().over(inner))
        .withColumn("_prev", F.lag(carried).over(inner))
    )
    outer = Window.partitionBy(*keys).orderBy("_split")
    summaries = (
        staged.groupBy(*keys, "_split")
        .agg(
            F.max_by(carried, F.struct(*[F.col(c) for c in order])).alias("_last"),
            F.count(F.lit(1)).alias("_n"),
        )
        .select(
            *keys,
            "_split",
            F.lag("_last").over(outer).alias("_before"),
            F.coalesce(
                F.sum("_n").over(outer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias("_offset"),
            F.sum("_n").over(Window.partitionBy(*keys)).alias("_total"),
        )
    )
    # Null-safe on the keys, so that rows whose key is null keep their group like in a window.
    summaries = summaries.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "_split", "_before", "_offset", "_total")
    cond = [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys] + [staged["_split"].eqNullSafe(summaries["_split"])]
    joined = staged.join(summaries, cond, "inner").drop(summaries["_split"])
    prev = F.when(F.col("_rn") == 1, F.col("_before")).otherwise(F.col("_prev"))
    out = joined.withColumn("_p", prev)
    out = out.select(
        *[c for c in df.columns],
        *[F.col("_p")[c].alias(prefix + c) for c in carry],
        F.col("_p").isNotNull().alias("has_prev"),
        (F.col("_offset") + F.col("_rn")).cast("int").alias("seq_no"),
        F.col("_total").alias("seq_total"),
    )
    return out
