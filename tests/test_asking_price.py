"""The asking-price model on made-up listings whose prices follow a rule."""

import math
import random

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from vitrine.plans import asking_price as A
from vitrine.plans import common as C

COLUMNS = "uid string, price long, size string, deal string, " + ", ".join(f"{c} string" for c in A.TOLD)


def listing(r, i):
    size, kind, deal = r.randint(20, 300), r.choice(["house", "flat"]), r.choice(["rent", "sale"])
    price = size * (2 if kind == "house" else 1) * (5 if deal == "rent" else 900) * math.exp(r.gauss(0, 0.1))
    return (str(i), round(price), f"{size}m²", deal, kind, None, "3", None, "1", r.choice(["SP", "RJ"]), "A", None)


def test_held_out_estimates_and_saved_model(spark):
    r = random.Random(12)
    rows = [listing(r, i) for i in range(1500)] + [("odd", 100, None, None, *[None] * 8), ("rare", 100, "99999999m²", "swap", "castle", *["?"] * 7)]
    given = A.features(spark.createDataFrame(rows, COLUMNS)).cache()
    folder = C.work_dir(spark, "test_asking_price")
    done = {x["uid"]: x["estimate"] for x in A.train_and_estimate(given, folder).collect()}
    assert len(done) == len(rows) and min(done.values()) > 0 and all(map(math.isfinite, done.values()))
    ordinary = spark.read.parquet(f"{folder}/estimates").filter("uid not in ('odd', 'rare')")
    error = A.errors(ordinary).first()
    assert error["error"] < 0.5 * error["error_of_means"] and error["listings"] == 1500
    assert spark.read.parquet(f"{folder}/errors").first()["listings"] == len(rows)

    # Its own price has no part in a listing's estimate, but has one in those of other folds.
    changed = given.withColumn("log_price", F.when(F.col("uid") == "7", 40.0).otherwise(F.col("log_price")))
    again = {x["uid"]: x["estimate"] for x in A.held_out_estimates(changed).collect()}
    assert math.isclose(again["7"], done["7"], rel_tol=1e-6)
    assert sum(not math.isclose(again[u], done[u], rel_tol=1e-6) for u in done) > 1000

    later = A.estimate(PipelineModel.load(f"{folder}/model"), A.features(spark.createDataFrame([listing(r, "new")], COLUMNS))).first()
    assert abs(math.log(later["estimate"]) - later["log_price"]) < 1


def test_few_listings(spark):
    one = A.features(spark.createDataFrame([listing(random.Random(1), 1)], COLUMNS))
    assert [x["estimate"] for x in A.held_out_estimates(one).collect()] == [1.0]
    assert A.train_and_estimate(one.limit(0), C.work_dir(spark, "test_no_listings")).count() == 0
