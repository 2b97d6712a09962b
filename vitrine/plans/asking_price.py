"""What listings like this one ask: a regression of the logarithm of the price on what a listing tells.

Listings are dealt into folds by a hash of their id. Each fold is estimated by a model that was trained on
the others, so that no estimate knows the listing's own price, and the error is that on listings not seen
in training. The model for later listings is trained on all of them and saved.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import values as V
from vitrine.operators import versions as VS
from vitrine.plans import common as C
from vitrine.plans.analytics import deal_by_code
from vitrine.sources.tables import Tables

FOLDS = 5
#: Text values of a listing that count as categories.
TOLD = ["real_estate_type", "category_name", "rooms", "bathrooms", "garage_spaces", "uf", "municipality", "neighbourhood"]
CATEGORIES = ["deal", "deal_type", "deal_uf", "deal_place", "deal_rooms", *TOLD[:6]]
NUMBERS = ["log_size", "size_known"]
#: Different categories share this many weights by hash, however many there are.
WEIGHTS = 1024


def listings(t: Tables, enc: DataFrame) -> DataFrame:
    """Every listing's price and what its latest encounter (or stored row, when no page shows it) tells."""
    new = C.new_versions(t, with_status=False, enc=enc)
    history = C.version_history(t, new)
    current = history.groupBy("uid").agg(F.max_by(F.struct("price", "size"), "version_no").alias("c")).select("uid", "c.*").filter("price > 0")
    seen = enc.select("uid", *TOLD, F.struct(F.lit(1).alias("k"), *VS.ENCOUNTER_ORDER).alias("at"))
    stored = t.catalog_data.select(
        "uid", *TOLD,
        F.struct(F.lit(0).alias("k"), F.col("scraped_date").alias("fetched_at"), F.col("id").alias("page_id"), F.lit(0).alias("pos")).alias("at"),
    )
    told = seen.unionByName(stored).filter(F.col("uid") != "").groupBy("uid").agg(F.max_by(F.struct(*TOLD), "at").alias("told"))
    deals = deal_by_code(t).withColumnRenamed("code", "uid")
    return current.join(told.select("uid", "told.*"), "uid", "left").join(deals, "uid", "left")


def features(rows: DataFrame) -> DataFrame:
    """Columns that the model reads. A value that is missing is a category of its own."""
    size = V.leading_int("size")
    known = F.coalesce(size > 0, F.lit(False))
    told = {c: F.coalesce(c, F.lit("?")) for c in ["deal", *TOLD]}
    kind = told["deal"]
    return rows.select(
        "uid", "price", F.log(F.col("price").cast("double")).alias("log_price"), *[c.alias(name) for name, c in told.items()],
        F.concat_ws("|", kind, told["real_estate_type"]).alias("deal_type"), F.concat_ws("|", kind, told["uf"]).alias("deal_uf"),
        F.concat_ws("|", kind, told["uf"], told["municipality"]).alias("deal_place"), F.concat_ws("|", kind, told["rooms"]).alias("deal_rooms"),
        F.when(known, F.log(F.least(size, F.lit(100_000)).cast("double"))).otherwise(0.0).alias("log_size"), known.cast("double").alias("size_known"),
    )


def pipeline() -> Pipeline:
    hashed = FeatureHasher(inputCols=[*CATEGORIES, *NUMBERS], outputCol="features", numFeatures=WEIGHTS)
    return Pipeline(stages=[hashed, LinearRegression(labelCol="log_price", predictionCol="log_estimate", regParam=0.1, solver="normal")])


def estimate(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """`rows` (from `features`) with an estimate, kept between a hundredth and a trillion so that it is
    always a positive number."""
    bounded = F.greatest(F.lit(-4.6), F.least(F.lit(27.6), F.col("log_estimate")))
    return model.transform(rows).withColumn("estimate", F.exp(bounded)).drop("features", "log_estimate")


def held_out_estimates(rows: DataFrame) -> DataFrame:
    """An estimate for each of `rows` by a model that was trained on listings of the other folds. With
    no listings elsewhere to learn from, the estimate is 1."""
    rows = rows.withColumn("fold", F.pmod(F.xxhash64("uid"), F.lit(FOLDS)).cast("int"))
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
    out = rows.filter("false").withColumn("estimate", F.lit(1.0))
    for fold, size in sizes.items():
        own = rows.filter(F.col("fold") == fold)
        if size == sum(sizes.values()):
            out = out.unionByName(own.withColumn("estimate", F.lit(1.0)))
        else:
            out = out.unionByName(estimate(pipeline().fit(rows.filter(F.col("fold") != fold)), own))
    return out


def errors(estimated: DataFrame) -> DataFrame:
    """Root mean square of ln(estimate / price), of the model and of the geometric mean price of each deal."""
    means = estimated.groupBy(F.col("deal").alias("_deal")).agg(F.avg("log_price").alias("mean"))
    return estimated.join(means, F.col("deal") == F.col("_deal")).agg(
        F.count(F.lit(1)).alias("listings"), F.sqrt(F.avg((F.log("estimate") - F.col("log_price")) ** 2)).alias("error"),
        F.sqrt(F.avg((F.col("mean") - F.col("log_price")) ** 2)).alias("error_of_means"),
    )


def train_and_estimate(rows: DataFrame, folder: str) -> DataFrame:
    """Estimates for `rows` (from `features`). Writes under `folder`: `estimates`, `errors` and, when there
    are listings, `model`, trained on all of them."""
    spark = rows.sparkSession
    held_out_estimates(rows).write.parquet(f"{folder}/estimates")
    done = spark.read.parquet(f"{folder}/estimates")
    errors(done).write.parquet(f"{folder}/errors")
    if not rows.isEmpty():
        pipeline().fit(rows).write().save(f"{folder}/model")
    return done


def asking_price_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each current listing's price lies from what listings like it ask."""
    t = C.tables(spark, sf_dir)
    rows = C.materialize(spark, features(listings(t, C.written_encounters(t))), "listing_features")
    done = train_and_estimate(rows, C.work_dir(spark, "asking_price"))
    deviation = F.lit(100.0) * (F.col("price").cast("double") - F.col("estimate")) / F.col("estimate")
    return done.select("uid", "price", "estimate", deviation.alias("deviation_pct"))
