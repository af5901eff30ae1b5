"""The operators applied to a folder of tables (``documents``, ``labels``, ``pages``, ``benchmark``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatprep.llm import decontamination, encoding, html_extraction, language_model, near_duplicates, personal_data, piece_encoding, quality, toxicity
from chatprep.llm.labelled import held_out
from chatprep.sources.tables import table_path


def _table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, name))


def near_duplicate_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's group of near copies and whether it is the one to keep."""
    return near_duplicates.near_duplicates(spark, _table(spark, table_dir, "documents"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's personal data: counts of the fixed kinds, their digest and all spans."""
    found = personal_data.find_personal_data(spark, _table(spark, table_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "context")
    return found.select("doc_id", *[count(kind) for kind in personal_data.KINDS], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def _decided(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels of documents that are not held out."""
    docs = _table(spark, table_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, table_dir, "labels"))
    return _decided(toxicity.score_toxicity(spark, docs, model), 0.5)


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels of documents that are not held out."""
    docs = _table(spark, table_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(spark, docs, _table(spark, table_dir, "labels"))
    return _decided(quality.score_quality(spark, docs, model), 0.3)


def benchmark_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, whole or reordered, with the share that they cover."""
    return decontamination.find_leaks(spark, _table(spark, table_dir, "documents"), _table(spark, table_dir, "benchmark"))


def encoded_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs, vocabulary = _table(spark, table_dir, "documents").select("doc_id", "text"), encoding.read_vocabulary()
    coded = encoding.encode_texts(spark, docs, vocabulary).select("doc_id", "ids")
    return encoding.decode_ids(spark, coded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_encoded_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    docs, model = _table(spark, table_dir, "documents").select("doc_id", "text"), piece_encoding.read_model()
    coded = piece_encoding.encode_pieces(spark, docs, model).select("doc_id", "ids")
    return piece_encoding.decode_pieces(spark, coded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The main text of every web page."""
    text = html_extraction.extract_main_text(spark, _table(spark, table_dir, "pages").select("page_id", "url", "html"))
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def language_model_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's score under the word-pair counts of all documents."""
    return language_model.score_documents(spark, _table(spark, table_dir, "documents"))
