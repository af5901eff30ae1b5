import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatprep.operators import logs as L
from chatprep.operators.splits import expected_sizes, split_three, split_two
from chatprep.plans import logs, splits
from tests.conftest import _norm, assert_same, duck, rows_of


@pytest.mark.parametrize("query, sql", [
    (logs.train_log_latest, logs.TRAIN_LOG_LATEST_SQL),
    (logs.train_loss_curve, logs.TRAIN_LOSS_CURVE_SQL),
    (logs.eval_loss_curve, logs.EVAL_LOSS_CURVE_SQL),
    (logs.train_vs_eval_curve, logs.TRAIN_VS_EVAL_CURVE_SQL),
    (logs.training_metrics_report, logs.TRAINING_METRICS_REPORT_SQL),
    (logs.best_checkpoint_step, logs.BEST_CHECKPOINT_STEP_SQL),
    (logs.early_stop_step, logs.EARLY_STOP_STEP_SQL),
    (logs.run_summary, logs.RUN_SUMMARY_SQL),
    (logs.overfit_gap, logs.OVERFIT_GAP_SQL),
    (logs.settings_comparison, logs.SETTINGS_COMPARISON_SQL),
    (splits.split_train_val, splits.SPLIT_TRAIN_VAL_SQL),
    (splits.split_train_val_test, splits.SPLIT_TRAIN_VAL_TEST_SQL),
])
def test_matches_sql(spark, sf_small, query, sql):
    assert_same(query(spark, sf_small), duck(sf_small), sql)


def evals_df(spark, rows):
    return spark.createDataFrame(rows, "run_id bigint, step bigint, eval_loss double")


def test_best_and_stop_example(spark):
    df = evals_df(spark, [(1, 50, 2.0), (1, 100, 1.5), (1, 150, 1.5), (1, 200, 1.6), (1, 250, 1.7),
                          (2, 10, 1.0), (2, 20, 0.9), (3, 10, float("nan"))])
    best = {r.run_id: (r.best_step, r.best_eval_loss) for r in L.best_checkpoint(df).collect()}
    assert best[1] == (100, 1.5) and best[2] == (20, 0.9) and best[3] == (None, None)
    stop = {r.run_id: r.stop_step for r in L.early_stop(df, 3).collect()}
    assert stop == {1: 250, 2: None, 3: None}


def brute_stop(losses, p):
    best, since = None, 0
    for step, x in losses:
        improved = not math.isnan(x) and (best is None or x < best)
        if improved:
            best, since = x, 0
        else:
            since += 1
        if since >= p:
            return step
    return None


def test_stop_against_brute_force(spark, sf_small):
    evals = L.eval_curve(L.latest_records(spark.read.parquet(f"{sf_small}/train_logs.parquet")))
    by_run = {}
    for r in evals.collect():
        by_run.setdefault(r.run_id, []).append((r.step, r.eval_loss))
    got = {r.run_id: r.stop_step for r in L.early_stop(evals, 2).collect()}
    assert got == {k: brute_stop(sorted(v), 2) for k, v in by_run.items()}


def test_gaps_against_brute_force(spark):
    nan, records = float("nan"), []
    for run in range(30):
        rng = random.Random(run)
        for step in rng.sample(range(60), 40):
            kind = rng.choice(["train", "train", "eval", "both"])
            loss, eval_loss = rng.choice([1.0, 2.5, nan, rng.random()]), rng.choice([3.0, rng.random(), nan])
            records += [(run, step, loss, None)] if kind != "eval" else []
            records += [(run, step, rng.choice([None, 9.0]), eval_loss)] if kind != "train" else []
    latest = L.with_kind(spark.createDataFrame(records, "run_id long, step long, loss double, eval_loss double"))
    want = []
    for run, step, _, eval_loss in records:
        if eval_loss is not None:
            since = max((s for r, s, _, e in records if r == run and e is not None and s < step), default=-1)
            losses = [x for r, s, x, e in records if r == run and e is None and since < s <= step and not math.isnan(x)]
            mean = sum(losses) / len(losses) if losses else None
            want.append((run, step, eval_loss, len(losses), mean, None if mean is None else eval_loss - mean))
    assert rows_of(L.loss_gaps(latest)) == sorted((tuple(_norm(x) for x in row) for row in want), key=repr)


def test_settings_with_nulls_and_ties(spark):
    runs = spark.createDataFrame([(1, "m", None, 1), (2, "m", None, 1), (3, "m", None, 2), (4, "m", None, None), (5, "m", "d", 1), (6, "m", None, 3), (7, "m", None, 4)],
                                 "run_id long, model string, tag string, epochs int")
    best = spark.createDataFrame([(1, 0.5), (2, 0.5), (3, 0.5), (4, 0.4), (5, 0.9), (6, None)], "run_id long, best_eval_loss double")
    got = {(r.tag, r.epochs): tuple(r)[3:] for r in L.compare_settings(runs, best, ["model", "tag", "epochs"], ["model", "tag"]).collect()}
    assert got == {(None, 1): (2, 2, 0.5, 1, 0.5, 2), (None, 2): (1, 1, 0.5, 3, 0.5, 2), (None, None): (1, 1, 0.4, 4, 0.4, 1),
                   ("d", 1): (1, 1, 0.9, 5, 0.9, 1), (None, 3): (1, 0, None, None, None, None), (None, 4): (1, 0, None, None, None, None)}


@pytest.mark.parametrize("n, sizes", [(10, (7, 2, 1)), (100, (74, 16, 10)), (1000, (749, 151, 100))])
def test_three_way_sizes(spark, n, sizes):
    df = spark.range(n).withColumnRenamed("id", "row_id")
    got = {r.split: r["count"] for r in split_three(df, "row_id").groupBy("split").count().collect()}
    assert (got.get("train", 0), got.get("val", 0), got.get("test", 0)) == sizes


def test_split_stable_under_repartition(spark):
    df = spark.range(5000).withColumnRenamed("id", "row_id")
    a = {r.row_id: r.split for r in split_two(df, "row_id").collect()}
    b = {r.row_id: r.split for r in split_two(df.repartition(13).orderBy(F.rand(7)), "row_id").collect()}
    assert a == b and sum(v == "val" for v in a.values()) == expected_sizes(5000, [0.2])[0] == 1000


@pytest.mark.parametrize("copies", [1, 700, 1000])
def test_cuts_among_copies_of_a_row(spark, copies):
    rows = spark.createDataFrame([(f"own {max(i, copies)}",) for i in range(1000)], "text string")
    found = [split_three(df, "text", seed=seed).groupBy("text", "split").count() for seed in (1, 2) for df in (rows.repartition(5), rows.repartition(16))]
    for df in found:
        got = {r.split: r["n"] for r in df.groupBy("split").agg(F.sum("count").alias("n")).collect()}
        assert got == {"train": 749, "val": 151, "test": 100}
    assert rows_of(found[0]) == rows_of(found[1]) and rows_of(found[2]) == rows_of(found[3])


def test_split_evaluates_its_input_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    split_three(spark.range(500).mapInArrow(count, "id long"), "id").collect()
    assert seen.value == 500


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=1, max_value=400), st.integers(min_value=0, max_value=10_000))
def test_split_sizes_property(spark, n, seed):
    df = spark.range(n).withColumnRenamed("id", "row_id")
    got = {r.split: r["count"] for r in split_three(df, "row_id", seed=seed).groupBy("split").count().collect()}
    t, v = expected_sizes(n, [0.1, 0.1667])
    assert (got.get("test", 0), got.get("val", 0), got.get("train", 0)) == (t, v, n - t - v)
