"""Listing versions as a Structured Streaming job, with per-listing state kept across restarts.

Each listing's encounters are compared in arrival order, by (page_id, pos) within a micro-batch,
with the last fingerprint the job saw for that listing; the first encounter of a listing is
compared with its newest stored version instead. A page that arrives after later ones counts when
it arrives; only repeated deliveries of a (page_id, pos) are left out. The state per listing is one
small row (last fingerprint, version count, last version's price, scrape status), that of the
deliveries one key per encounter. Neither expires, so a listing that is quiet for months is not
taken for a new one when it returns.

Every micro-batch writes its new versions and its price-cut alerts to their own
`batch_id=N` folders, overwriting them, so a batch replayed after a failure writes the same rows
and a restart from the checkpoint neither loses nor repeats any.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vitrine.functions import values as V
from vitrine.operators import extract as X
from vitrine.operators import versions as VS
from vitrine.plans.common import materialize
from vitrine.sources.schemas import PRICING_DDL
from vitrine.streaming.pages import _trigger

FP = "watched_state_fingerprint"

VERSION_SCHEMA = (
    "uid string, version_no int, page_id bigint, pos int, watched_state_fingerprint string, "
    "scraped_date timestamp, url_is_scraped int, url_scraped_date timestamp, "
    "price decimal(14,2), prev_price decimal(14,2)"
)
STATE_SCHEMA = "fingerprint string, version_no int, price decimal(14,2), is_scraped int, scraped_date timestamp"


def listing_seed(catalog_data: DataFrame, ad_data: DataFrame) -> DataFrame:
    """Per stored uid: fingerprint, typed price and current scrape status of its newest stored row
    (greatest (scraped_date, id)), and its number of stored rows."""
    marked = VS.mark_scraped(catalog_data, ad_data)
    price = V.money_from_json(V.variant_json(F.from_json("pricing", PRICING_DDL)["price"]))
    newest = F.max_by(
        F.struct(F.col(FP), price.alias("price"), "url_is_scraped", "url_scraped_date"),
        F.struct(*VS.STORED_ORDER),
    )
    return marked.groupBy("uid").agg(newest.alias("_n"), F.count(F.lit(1)).alias("seed_versions")).select(
        "uid",
        F.col(f"_n.{FP}").alias("seed_fingerprint"),
        F.col("_n.price").alias("seed_price"),
        F.col("_n.url_is_scraped").alias("seed_is_scraped"),
        F.col("_n.url_scraped_date").alias("seed_scraped_date"),
        F.col("seed_versions").cast("int"),
    )


def catalog_encounter_stream(pages: DataFrame) -> DataFrame:
    """Compact kept encounters of a page stream: uid, page_id, pos, fetched_at, fingerprint and
    typed price. Parsing is narrow, so page bodies never reach a shuffle or the state store."""
    enc = X.catalog_encounters(pages)
    return enc.select(
        "uid", "page_id", F.col("pos").cast("int").alias("pos"), "fetched_at", FP,
        V.money_from_json("price_json").alias("price"),
    )


def _none_if_missing(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def advance_listing(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Move one listing's state over the encounters of one micro-batch and emit its new versions.

    A listing's rows may come in several chunks and in any order: they are joined and sorted by
    (page_id, pos).
    """
    df = pd.concat(list(chunks), ignore_index=True)
    if state.exists:
        fp, version_no, last_price, is_scraped, scraped_date = state.get
    else:
        first = df.iloc[0]
        fp = _none_if_missing(first["seed_fingerprint"])
        version_no = int(_none_if_missing(first["seed_versions"]) or 0)
        last_price = _none_if_missing(first["seed_price"])
        is_scraped = int(_none_if_missing(first["seed_is_scraped"]) or 0)
        scraped_date = _none_if_missing(first["seed_scraped_date"])
    df = df.sort_values(["page_id", "pos"], kind="stable")
    fps = df[FP].tolist()
    previous = [fp, *fps[:-1]]
    keep = [p is None or p != f for p, f in zip(previous, fps)]
    kept = df[keep]
    prices = kept["price"].map(_none_if_missing).tolist()
    prev_prices = [last_price, *prices[:-1]]
    if not kept.empty:
        out = pd.DataFrame(
            {
                "uid": key[0],
                "version_no": range(version_no + 1, version_no + 1 + len(kept)),
                "page_id": kept["page_id"].to_numpy(),
                "pos": kept["pos"].to_numpy(),
                FP: kept[FP].to_numpy(),
                "scraped_date": kept["fetched_at"].to_numpy(),
                "url_is_scraped": is_scraped,
                "url_scraped_date": scraped_date,
                "price": prices,
                "prev_price": prev_prices,
            }
        )
        version_no += len(kept)
        last_price = prices[-1]
        yield out
    state.update((fps[-1], version_no, last_price, is_scraped, scraped_date))


def catalog_versions(encounters: DataFrame, seed: DataFrame) -> DataFrame:
    """New versions of a stream of compact encounters (see `catalog_encounter_stream`), seeded
    by `listing_seed`. The seed is a stream-static join; it is read only for a listing's first
    rows, after which its state takes over."""
    joined = encounters.dropDuplicates(["page_id", "pos"]).join(seed, "uid", "left")
    return joined.groupBy("uid").applyInPandasWithState(
        advance_listing, VERSION_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def price_cuts(versions: DataFrame) -> DataFrame:
    """Versions whose typed price is below the listing's previous version's, both known."""
    return versions.filter(
        F.col("price").isNotNull() & F.col("prev_price").isNotNull() & (F.col("price") < F.col("prev_price"))
    ).select("uid", "version_no", "page_id", F.col("prev_price").alias("old_price"), F.col("price").alias("new_price"))


def start_catalog_versions(
    pages: DataFrame,
    seed: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Run the versions stream; each micro-batch writes `out_dir/versions/batch_id=N` and
    `out_dir/alerts/batch_id=N`. The seed is written once, as every micro-batch reads it."""
    seed = materialize(pages.sparkSession, seed, "listing_seed")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(f"{out_dir}/versions/batch_id={batch_id}")
            price_cuts(batch).write.mode("overwrite").parquet(f"{out_dir}/alerts/batch_id={batch_id}")
        finally:
            batch.unpersist()

    versions = catalog_versions(catalog_encounter_stream(pages.filter(F.col("spider") == "catalog")), seed)
    writer = versions.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir}/versions"
    return spark.read.schema(f"{VERSION_SCHEMA}, batch_id bigint").option("basePath", path).parquet(path)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir}/alerts"
    return spark.read.schema(
        "uid string, version_no int, page_id bigint, old_price decimal(14,2), new_price decimal(14,2), batch_id bigint"
    ).option("basePath", path).parquet(path)
