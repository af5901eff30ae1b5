"""Cleans a corpus of documents for language-model training, stage by stage.

Low-quality documents go first, then all but one of each group of near copies, then documents that hold
benchmark passages. Personal data in what is left is masked, and the texts are encoded. Each stage's
result is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatprep.llm import decontamination, encoding, near_duplicates, personal_data, quality
from chatprep.sources.tables import materialize, table_path

MIN_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents whose quality score, learned from ``labels``, is below ``MIN_QUALITY``."""
    labels = spark.read.parquet(table_path(table_dir, "labels"))
    labelled = spark.read.parquet(table_path(table_dir, "documents"))
    model = quality.fit_quality(spark, labelled, labels)
    return quality.score_quality(spark, docs, model).filter(F.col("score") >= MIN_QUALITY).select(*docs.columns)


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows with numbers of their own (``row, own``), and their texts with the numbers as ``doc_id``.

    Ids may be null or repeated, so decisions on single rows go by these numbers. They are written, as
    Spark may number the rows anew whenever it computes them.
    """
    rows = materialize(spark, docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("own")), "numbered")
    return rows, rows.select(F.col("row").alias("doc_id"), F.col("own.text").alias("text"))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    return rows.join(dropped.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("own.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, identical rows included.

    Null and empty texts are copies of nothing and stay; ids may be null or repeated.
    """
    rows, texts = _numbered(spark, docs)
    return _without(rows, near_duplicates.near_duplicates(spark, texts).filter("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that contain passages of ``benchmark``; ids may be null or repeated."""
    rows, texts = _numbered(spark, docs)
    return _without(rows, decontamination.find_leaks(spark, texts, spark.read.parquet(table_path(table_dir, "benchmark"))))


def mask_personal_data(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and recount ``n_chars``."""
    masked = personal_data.mask_personal_data(spark, docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def encode_texts(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Add each text's token ids and their number."""
    return encoding.encode_texts(spark, docs, encoding.read_vocabulary()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("keep good quality", keep_good_quality),
    ("keep one of near copies", keep_one_of_near_copies),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mask personal data", mask_personal_data),
    ("encode texts", encode_texts),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(table_path(table_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, table_dir), name.replace(" ", "-"))
    return docs
