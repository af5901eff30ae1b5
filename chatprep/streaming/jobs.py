"""Streaming jobs over a growing folder of Parquet files.

Every job reads its source with ``readStream`` (schema taken from the existing files), keeps its
progress in a checkpoint folder, and runs until the available input is processed
(``availableNow``); started again with the same checkpoint it continues where it stopped.

* Append-only results use the file sink, whose commit log makes a replayed batch write nothing twice.
* Where later rows can replace earlier ones (first occurrences, latest log versions), each micro-batch is
  added to a table that shows one row for each key; a replayed batch changes nothing there. Curves, best
  checkpoints and stops are computed from its current rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatprep.functions.chat import extract_reply_last
from chatprep.functions.text import clean, word_count
from chatprep.operators import logs as L
from chatprep.plans.sqltext import clean as _sql_clean, words as _sql_words
from chatprep.plans.exports import sft_splits_from_tables
from chatprep.plans.chat import system_prompt
from chatprep.plans.generation import default_chat_spec, encoding_spec, fit_standin_model, generate_replies
from chatprep.session import fresh_dir
from chatprep.sources.batches import BatchTable
from chatprep.sources.tables import is_file, path_exists, read_table, table_path


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its result tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def read_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files at ``source``: a folder, a pattern of folders, or a
    single file, which is read as its folder filtered to that file name."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_file(spark, source):
        folder, name = source.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def run_until_done(writer) -> None:
    """Start the query, process everything available, and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- reply extraction: append-only --------------------------------------------------------------

def reply_extraction(spark: SparkSession, source: str, paths: StreamPaths, max_files: int | None = None) -> DataFrame:
    """Cut replies out of decoded outputs as they arrive and append them to a reply table."""
    outputs = read_stream(spark, source, max_files)
    replies = outputs.select("output_id", "request_id", "model_tag",
                             extract_reply_last("decoded_text").alias("reply"))
    run_until_done(replies.writeStream.format("parquet").option("path", paths.table("replies"))
                   .option("checkpointLocation", paths.checkpoint).outputMode("append"))
    return spark.read.schema(replies.schema).parquet(paths.table("replies"))


# --- first occurrences of cleaned pairs ---------------------------------------------------------

def qa_clean_ingest(spark: SparkSession, source: str, paths: StreamPaths, max_files: int | None = None) -> DataFrame:
    """Keep, per exact raw question, the cleaned row with the smallest row_id, however late it comes.

    Returns ``row_id, question, answer, q_words, a_words`` and ``batch``, the micro-batch that brought the row.
    """
    table = BatchTable(paths.table("first_pairs"), ["raw_question"], "row_id")

    def merge(batch: DataFrame, batch_id: int) -> None:
        complete = batch.filter(F.col("question").isNotNull() & F.col("answer").isNotNull())
        table.add(complete.select(F.col("question").alias("raw_question"), "row_id", "answer", F.lit(batch_id).cast("bigint").alias("batch")))

    run_until_done(read_stream(spark, source, max_files).writeStream.foreachBatch(merge)
                   .option("checkpointLocation", paths.checkpoint))
    firsts = table.rows(spark)
    if firsts is None:
        return spark.createDataFrame([], "row_id bigint, question string, answer string, q_words bigint, a_words bigint, batch bigint")
    cleaned = firsts.select("row_id", clean("raw_question").alias("question"), clean("answer").alias("answer"), "batch")
    return cleaned.select("row_id", "question", "answer", word_count("question").alias("q_words"), word_count("answer").alias("a_words"), "batch")


# --- training logs ------------------------------------------------------------------------------

def _log_records(paths: StreamPaths) -> BatchTable:
    return BatchTable(paths.table("records"), L.KEY, "logged_at", "max")


def _ingest_logs(spark: SparkSession, source: str, paths: StreamPaths, max_files: int | None, kinds: list[str], then=None) -> DataFrame:
    """Add arriving records of the given kinds; returns the latest version of each, late ones included."""
    table = _log_records(paths)

    def merge(batch: DataFrame, batch_id: int) -> None:
        records = L.with_kind(batch).filter(F.col("kind").isin(kinds))
        table.add(records)
        if then:
            then(table.rows(spark).join(records.select("run_id").distinct(), "run_id", "left_semi"))

    run_until_done(read_stream(spark, source, max_files).writeStream.foreachBatch(merge)
                   .option("checkpointLocation", paths.checkpoint))
    current = table.rows(spark)
    return L.with_kind(spark.read.parquet(source).limit(0)) if current is None else current


def train_curves(spark: SparkSession, source: str, paths: StreamPaths, max_files: int | None = None) -> DataFrame:
    """Keep every run's curves current: latest version per (run, step, kind), late records included."""
    return L.train_vs_eval(_ingest_logs(spark, source, paths, max_files, ["train", "eval"]))


def best_checkpoints(spark: SparkSession, source: str, paths: StreamPaths, max_files: int | None = None) -> DataFrame:
    """Track each run's best checkpoint; a newer version of an evaluation replaces the old one."""
    return L.best_checkpoint(L.eval_curve(_ingest_logs(spark, source, paths, max_files, ["eval"])))


def early_stop_alerts(spark: SparkSession, source: str, runs: DataFrame, paths: StreamPaths,
                      max_files: int | None = None) -> DataFrame:
    """Runs whose evaluations have gone ``patience`` steps without a new best: ``run_id, patience, stop_step``.

    With each micro-batch, the runs that it touches are walked anew, and those that stop for the first time
    are added to the table ``alerts_log`` (by an anti-join with it, so a replayed batch adds nothing).
    """
    patience = runs.select("run_id", F.col("early_stopping_patience").cast("int").alias("patience")).filter("patience IS NOT NULL")

    def stops(records: DataFrame) -> DataFrame:
        found = L.early_stop(L.eval_curve(records).join(patience, "run_id"), F.col("patience")).filter("stop_step IS NOT NULL")
        return found.join(patience, "run_id").select("run_id", "patience", "stop_step")

    def alert(records: DataFrame) -> None:
        log, fresh = paths.table("alerts_log"), stops(records)
        if path_exists(spark, log):
            fresh = fresh.join(spark.read.parquet(log).select("run_id"), "run_id", "left_anti")
        fresh.write.mode("append").parquet(log)

    return stops(_ingest_logs(spark, source, paths, max_files, ["eval"], alert))


# --- reply generation: append-only ---------------------------------------------------------------

def reply_generation(spark: SparkSession, source: str, prompts: DataFrame, make_model, spec, paths: StreamPaths,
                     max_files: int | None = None) -> DataFrame:
    """Generate replies for requests as they arrive (the prompt table is a static side of the join)
    and append them to a reply table; the file sink's log keeps a replayed batch from writing twice."""
    replies = generate_replies(read_stream(spark, source, max_files), prompts, make_model, spec)
    run_until_done(replies.writeStream.format("parquet").option("path", paths.table("replies"))
                   .option("checkpointLocation", paths.checkpoint).outputMode("append"))
    return spark.read.schema(replies.schema).parquet(paths.table("replies"))


# --- queries -----------------------------------------------------------------------------------


def stream_reply_extraction(spark: SparkSession, table_dir: str) -> DataFrame:
    return reply_extraction(spark, table_path(table_dir, "decoded_outputs"), StreamPaths(fresh_dir(spark, "replies")))


def stream_qa_clean_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    return qa_clean_ingest(spark, table_path(table_dir, "qa_raw"), StreamPaths(fresh_dir(spark, "qa-ingest"))).drop("batch")


def stream_train_curves(spark: SparkSession, table_dir: str) -> DataFrame:
    return train_curves(spark, table_path(table_dir, "train_logs"), StreamPaths(fresh_dir(spark, "curves")))


def stream_best_checkpoint(spark: SparkSession, table_dir: str) -> DataFrame:
    return best_checkpoints(spark, table_path(table_dir, "train_logs"), StreamPaths(fresh_dir(spark, "best")))


def stream_early_stop_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    return early_stop_alerts(spark, table_path(table_dir, "train_logs"), read_table(spark, table_dir, "train_runs"),
                             StreamPaths(fresh_dir(spark, "alerts")))


def stream_reply_generation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Replies generated for streamed requests with the stand-in model fitted on the prepared pairs."""
    model = fit_standin_model(spark, sft_splits_from_tables(spark, table_dir), encoding_spec(), system_prompt(spark, table_dir, 2))
    return reply_generation(spark, table_path(table_dir, "gen_requests"), read_table(spark, table_dir, "system_prompts"),
                            model, default_chat_spec(), StreamPaths(fresh_dir(spark, "generation")))


# --- reference SQL (final results once the whole input has arrived) -------------------------------

STREAM_QA_CLEAN_INGEST_SQL = f"""
WITH d AS (SELECT row_id, question, answer FROM qa_raw WHERE question IS NOT NULL AND answer IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY question ORDER BY row_id) = 1),
  c AS (SELECT row_id, {_sql_clean('question')} AS question, {_sql_clean('answer')} AS answer FROM d)
SELECT row_id, question, answer, {_sql_words('question')} AS q_words, {_sql_words('answer')} AS a_words FROM c
"""
