"""From raw documents to training tokens: five stages, each reading what the one before it kept.

    run(spark, folder)

`folder` holds `documents` and, for learning and comparison, `labels` and `benchmark`, as Parquet.
Every stage's output is written as Parquet under `spark.checkpoint.dir` and read again by the next,
so that a stage that fails can lose no more than its own work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import bpe, decontaminate, language_id, near_duplicates, quality
from vitrine.llm.tables import read, written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely well written and not toxic than anything less. The grades are
    learned from all documents with labels, whether or not they are among `docs`."""
    grader = quality.train(read(spark, folder, "documents"), quality.label_grades(read(spark, folder, "labels")))
    return quality.grade_documents(docs, grader).filter(quality.good()).select(COLUMNS)


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose words are mostly of one known language. Those without letters, and mixtures in
    which no language has half of the words, go."""
    found = language_id.predict(docs, language_id.train(docs))
    return found.filter((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= 0.5)).select(COLUMNS)


def numbered(docs: DataFrame) -> DataFrame:
    """`docs` with a number of its own for each row, `row`, written so that it stays the same: ids may
    be null or repeated. Ids that occur once are doubled, which keeps their order; other rows get odd
    numbers of no particular order, above those of ordinary ids."""
    doc_id = F.col("doc_id").cast("long")
    repeated = written(docs.groupBy(doc_id.alias("again")).count().filter("count > 1").select("again"), "repeated-ids")
    own = F.when(F.col("again").isNull() & doc_id.between(-(1 << 62), (1 << 62) - 1), 2 * doc_id)
    other = F.lit((1 << 62) + 1) + 2 * F.monotonically_increasing_id()
    rows = docs.select(*COLUMNS).join(repeated, doc_id == F.col("again"), "left")
    return written(rows.select(*COLUMNS, F.coalesce(own, other).alias("row")), "numbered")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the least id among those whose id is their
    own, if there are any."""
    rows = numbered(docs)
    kept = near_duplicates.near_duplicate_groups(rows, key="row").filter("kept")
    return rows.join(kept.select("row"), "row", "left_semi").select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item, not even an edited one."""
    rows = numbered(docs)
    leaks = decontaminate.find_leaks(rows, read(spark, folder, "benchmark"), key="row")
    return rows.join(leaks.select("row"), "row", "left_anti").select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with their number and digests."""
    return bpe.encode_documents(docs, bpe.byte_level_definition())


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_language),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; returns the last one's output."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
