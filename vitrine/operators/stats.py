"""Exact quantiles and forward fills that stay parallel when one group holds most of the rows.

Exact quantiles with linear interpolation between order statistics (the `percentile` definition)
are computed from a histogram: rows are first counted per (group, value) with map-side partial
aggregation. Values are then taken in ranges of nearly equal magnitude. Counts per range tell which
ranges hold the wanted positions, and only the values of these are put in order, each range apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec


def exact_quantiles(df: DataFrame, keys: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    """Per group of `keys`: `n` (non-null values) and one column per name in `qs` holding the
    exact quantile of `value` (linear interpolation, like `percentile`). Null keys form groups."""
    hist = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    # 256 ranges for each doubling of the value; never decreasing in it.
    magnitude = F.signum(value) * F.floor(F.log2(1 + F.abs(value)) * 256)
    hist = hist.withColumn("_range", magnitude.cast("long"))

    def covers(i: Column) -> Column:
        # The row holding the i-th (0-based) smallest value.
        return (F.col("_before") <= i) & (i < F.col("_before") + F.col("_c"))

    def counts_before(w: WindowSpec) -> Column:
        return F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    ranges = hist.groupBy(*keys, "_range").agg(F.sum("_c").alias("_c"))
    ranges = ranges.select(
        "*", counts_before(Window.partitionBy(*keys).orderBy("_range")).alias("_before"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"),
    )
    wanted = F.lit(False)
    for q in qs.values():
        pos = F.lit(q) * (F.col("_n") - 1)
        wanted = wanted | covers(F.floor(pos)) | covers(F.ceil(pos))
    ranges = ranges.filter(wanted).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_range").alias("_r"),
        F.col("_before").alias("_below"), "_n",
    )
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)] + [F.col("_range") == F.col("_r")]
    within = Window.partitionBy(*keys, "_range").orderBy(value)
    hist = hist.join(ranges, same).select(
        *keys, value, "_c", "_n", (F.col("_below") + counts_before(within)).alias("_before")
    )
    cols = []
    for name, q in qs.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        hist = hist.withColumn(f"_lo_{name}", F.when(covers(lo), F.col(value)))
        hist = hist.withColumn(f"_hi_{name}", F.when(covers(hi), F.col(value)))
        hist = hist.withColumn(f"_w_{name}", pos - lo)
        cols.append(name)
    aggs = [F.max("_n").alias("n")]
    for name in cols:
        aggs += [
            F.max(f"_lo_{name}").alias(f"_lo_{name}"),
            F.max(f"_hi_{name}").alias(f"_hi_{name}"),
            F.max(f"_w_{name}").alias(f"_w_{name}"),
        ]
    out = hist.groupBy(*keys).agg(*aggs)
    return out.select(
        *keys,
        "n",
        *[
            (
                F.col(f"_lo_{n}").cast("double")
                + F.col(f"_w_{n}") * (F.col(f"_hi_{n}").cast("double") - F.col(f"_lo_{n}").cast("double"))
            ).alias(n)
            for n in cols
        ],
    )


def forward_fill(df: DataFrame, keys: list[str], order: list[str], value: str, split: Column, name: str) -> DataFrame:
    """`name` = the last non-null `value` at or before each row among rows with the same keys
    ordered by `order`, computed per (keys, split) bucket and carried across buckets through a
    one-row-per-bucket summary (so a hot key is not sent to one task). `split` must be monotone
    in `order`."""
    inner = Window.partitionBy(*keys, "_split").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    staged = df.withColumn("_split", split).withColumn("_within", F.last(value, ignorenulls=True).over(inner))
    summary = staged.groupBy(*keys, "_split").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_last")
    )
    outer = Window.partitionBy(*keys).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_split", F.last("_last", ignorenulls=True).over(outer).alias("_carry"))
    return (
        staged.join(summary, [*keys, "_split"], "inner")
        .withColumn(name, F.coalesce("_within", "_carry"))
        .drop("_split", "_within", "_carry")
    )
