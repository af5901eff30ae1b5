"""Streaming jobs: the final result equals the batch query, also when the stream is stopped midway and
restarted from its checkpoint with more files."""

import os

import pytest
from pyspark.sql import functions as F

from chatprep.plans import chat, logs
from chatprep.session import fresh_dir
from chatprep.streaming import jobs as S
from tests.conftest import rows_of


def split_into_files(spark, src, n, order_col):
    """Copy a table into ``n`` Parquet files (in ``order_col`` ranges) under two folders: the first
    half of the files, then the rest, to feed a stream in two runs."""
    base = fresh_dir(spark, "stream-src")
    df = spark.read.parquet(src).repartitionByRange(n, order_col)
    tmp = f"{base}/all"
    df.write.parquet(tmp)
    files = sorted(f for f in os.listdir(tmp) if f.startswith("part-"))
    live = f"{base}/live"
    os.makedirs(live)
    return tmp, files, live


def feed(tmp, files, live, upto):
    for f in files[:upto]:
        dst = os.path.join(live, f)
        if not os.path.exists(dst):
            os.link(os.path.join(tmp, f), dst)


def run_twice(spark, src, order_col, job):
    tmp, files, live = split_into_files(spark, src, 6, order_col)
    paths = S.StreamPaths(fresh_dir(spark, "stream-run"))
    feed(tmp, files, live, len(files) // 2)
    job(live, paths)
    feed(tmp, files, live, len(files))
    return job(live, paths)


def test_reply_extraction(spark, sf_small):
    got = run_twice(spark, f"{sf_small}/decoded_outputs.parquet", "sampled_at",
                    lambda src, p: S.reply_extraction(spark, src, p, 1))
    assert rows_of(got) == rows_of(chat.extract_reply_last_query(spark, sf_small))


def test_late_files_and_a_replayed_batch(spark, sf_small):
    """The newest records come first, and the second run takes every file again, as if its progress were lost."""
    tmp, files, live = split_into_files(spark, f"{sf_small}/train_logs.parquet", 4, F.desc("logged_at"))
    paths = S.StreamPaths(fresh_dir(spark, "stream-run"))
    feed(tmp, files, live, 2)
    S.train_curves(spark, live, paths, 1)
    feed(tmp, files, live, 4)
    replay = S.StreamPaths(paths.root)
    os.rename(paths.checkpoint, f"{paths.root}/_lost")
    assert rows_of(S.train_curves(spark, live, replay, 1)) == rows_of(logs.train_vs_eval_curve(spark, sf_small))


def test_train_curves(spark, sf_small):
    got = run_twice(spark, f"{sf_small}/train_logs.parquet", "logged_at",
                    lambda src, p: S.train_curves(spark, src, p, 1))
    assert rows_of(got) == rows_of(logs.train_vs_eval_curve(spark, sf_small))


def test_best_checkpoint(spark, sf_small):
    got = run_twice(spark, f"{sf_small}/train_logs.parquet", "logged_at",
                    lambda src, p: S.best_checkpoints(spark, src, p, 2))
    assert rows_of(got) == rows_of(logs.best_checkpoint_step(spark, sf_small))


def test_early_stop_alerts(spark, sf_small):
    runs = spark.read.parquet(f"{sf_small}/train_runs.parquet")
    seen = []

    def job(src, p):
        seen.append(p)
        return S.early_stop_alerts(spark, src, runs, p, 2)

    got = run_twice(spark, f"{sf_small}/train_logs.parquet", "logged_at", job)
    alerts = [r.run_id for r in spark.read.parquet(seen[-1].table("alerts_log")).collect()]
    assert len(alerts) == len(set(alerts))
    want = (logs.run_summary(spark, sf_small).filter(F.col("stop_step").isNotNull())
            .join(runs.select("run_id", F.col("early_stopping_patience").alias("patience")), "run_id")
            .select("run_id", "patience", "stop_step"))
    assert rows_of(got) == rows_of(want)


def test_qa_clean_ingest(spark, sf_small):
    from chatprep.functions.text import clean, word_count
    from chatprep.operators.rows import dedup_first

    got = run_twice(spark, f"{sf_small}/qa_raw.parquet", "row_id", lambda src, p: S.qa_clean_ingest(spark, src, p, 1))
    raw = spark.read.parquet(f"{sf_small}/qa_raw.parquet").na.drop(subset=["question", "answer"])
    want = dedup_first(raw, "question", "row_id").select(
        "row_id", clean("question").alias("question"), clean("answer").alias("answer"))
    want = want.select("*", word_count("question").alias("q_words"), word_count("answer").alias("a_words"))
    assert rows_of(got.drop("batch")) == rows_of(want)


def test_single_file_queries(spark, sf_tiny):
    assert rows_of(S.stream_reply_extraction(spark, sf_tiny)) == rows_of(chat.extract_reply_last_query(spark, sf_tiny))
    assert rows_of(S.stream_train_curves(spark, sf_tiny)) == rows_of(logs.train_vs_eval_curve(spark, sf_tiny))
