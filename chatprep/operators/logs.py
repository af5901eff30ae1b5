"""Training-log analysis over the trainer's log records of many runs, keyed by ``run_id``.

A record is an evaluation record when ``eval_loss`` is set (even if ``loss`` is too), a training
record when only ``loss`` is set, and a summary otherwise. After a restart from a checkpoint a step
is logged again; per (run, step, kind) only the record with the latest ``logged_at`` counts, and rows
equal in (run, step, logged_at) are the same record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["run_id", "step", "kind"]
RECORD_COLS = ["epoch", "loss", "eval_loss", "learning_rate", "grad_norm", "logged_at"]


def kind() -> Column:
    return (F.when(F.col("eval_loss").isNotNull(), F.lit("eval"))
            .when(F.col("loss").isNotNull(), F.lit("train"))
            .otherwise(F.lit("summary")))


def with_kind(logs: DataFrame) -> DataFrame:
    return logs.withColumn("kind", kind())


def latest_records(logs: DataFrame, cols=RECORD_COLS) -> DataFrame:
    """One row per (run_id, step, kind): the record with the latest ``logged_at``.

    ``max_by`` is a partial aggregate, so re-sent copies and old versions are reduced map-side.
    Copies share ``logged_at`` and are identical, so which copy wins does not matter.
    """
    cols = list(cols)
    rec = F.struct(*[F.col(c) for c in cols])
    return (with_kind(logs).groupBy(*KEY)
            .agg(F.max_by(rec, F.col("logged_at")).alias("_r"))
            .select(*KEY, *[F.col(f"_r.{c}").alias(c) for c in cols]))


def train_curve(latest: DataFrame) -> DataFrame:
    return latest.filter(F.col("kind") == "train").select("run_id", "step", "loss")


def eval_curve(latest: DataFrame) -> DataFrame:
    return latest.filter(F.col("kind") == "eval").select("run_id", "step", "eval_loss")


def train_vs_eval(latest: DataFrame) -> DataFrame:
    """Both curves on one step axis: one row per (run, step) with a counted train or eval record.

    A conditional aggregate on (run, step) instead of a full outer join: one shuffle, no null keys.
    """
    curves = latest.filter(F.col("kind").isin("train", "eval"))
    return curves.groupBy("run_id", "step").agg(
        # at most one counted record of each kind per (run, step), so max picks it (NaN included)
        F.max(F.when(F.col("kind") == "train", F.col("loss"))).alias("loss"),
        F.max(F.when(F.col("kind") == "eval", F.col("eval_loss"))).alias("eval_loss"),
    )


def curve_rows(latest: DataFrame) -> DataFrame:
    """The report's long form: ``run_id, curve ('train' | 'eval'), step, value``."""
    return (latest.filter(F.col("kind").isin("train", "eval"))
            .select("run_id", F.col("kind").alias("curve"), "step",
                    F.when(F.col("kind") == "train", F.col("loss")).otherwise(F.col("eval_loss")).alias("value")))


def best_checkpoint(evals: DataFrame) -> DataFrame:
    """Per run with an evaluation: step with the lowest ``eval_loss`` (earliest on ties) and that loss.

    NaN is never best; a run whose evaluations are all NaN gets nulls.
    """
    cand = F.when(~F.isnan("eval_loss"), F.struct(F.col("eval_loss").alias("l"), F.col("step").alias("s")))
    return (evals.groupBy("run_id").agg(F.min(cand).alias("_b"))
            .select("run_id", F.col("_b.s").alias("best_step"), F.col("_b.l").alias("best_eval_loss")))


def patience_counters(evals: DataFrame) -> DataFrame:
    """Add ``improved`` and ``since_best`` to evaluation records, walking each run by step.

    An evaluation improves when it is not NaN and is strictly below every earlier non-NaN one (the
    first such evaluation always improves). ``since_best`` is 0 on an improvement and otherwise counts
    the evaluations since the last one (or since the start). Running aggregates over one (run, step)
    ordering compute both, so the rows are shuffled and sorted once.
    """
    by_step = Window.partitionBy("run_id").orderBy("step")
    earlier = by_step.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_step.rowsBetween(Window.unboundedPreceding, 0)
    x = F.col("eval_loss")
    prev_best = F.min(F.when(~F.isnan(x), x)).over(earlier)
    out = evals.withColumn("improved", (~F.isnan(x)) & (prev_best.isNull() | (x < prev_best)))
    out = out.withColumn("_n", F.row_number().over(by_step))
    last = F.max(F.when(F.col("improved"), F.col("_n"))).over(upto)
    return out.withColumn("since_best", (F.col("_n") - F.coalesce(last, F.lit(0))).cast("int")).drop("_n")


def early_stop(evals: DataFrame, patience=3) -> DataFrame:
    """Per run: the first step at which ``since_best`` reaches ``patience`` (null if never).

    ``patience`` is a number or a column of the evaluations (a per-run setting).
    """
    p = patience if isinstance(patience, Column) else F.lit(int(patience))
    counted = patience_counters(evals).withColumn("_p", p)
    return counted.groupBy("run_id").agg(
        F.min(F.when(F.col("since_best") >= F.col("_p"), F.col("step"))).alias("stop_step"))


def loss_gaps(latest: DataFrame) -> DataFrame:
    """Each evaluation beside the training loss logged since the one before it.

    ``run_id, step, eval_loss, n_train, train_loss, gap``: a training record belongs to the first evaluation
    at its own step or later, and to none if there is no such one. ``train_loss`` is the mean of those losses
    that are not NaN (null without any), ``gap`` is how far the evaluation lies above it. One window walks
    each run backwards, so the evaluation that ends an interval is a running minimum.
    """
    x, is_eval = F.col("loss"), F.col("kind") == "eval"
    backwards = Window.partitionBy("run_id").orderBy(F.desc("step"), "kind").rowsBetween(Window.unboundedPreceding, 0)
    counted = latest.filter(F.col("kind").isin("eval", "train")).withColumn("_until", F.min(F.when(is_eval, F.col("step"))).over(backwards))
    losses = F.when(~is_eval & ~F.isnan(x), x)
    gaps = counted.filter(F.col("_until").isNotNull()).groupBy("run_id", F.col("_until").alias("step")).agg(
        F.max(F.when(is_eval, F.col("eval_loss"))).alias("eval_loss"), F.count(losses).alias("n_train"), F.avg(losses).alias("train_loss"))
    return gaps.withColumn("gap", F.col("eval_loss") - F.col("train_loss"))


def compare_settings(runs: DataFrame, best: DataFrame, settings: Sequence[str], within: Sequence[str]) -> DataFrame:
    """One row for each combination of ``settings``, null being a value of its own: how many runs used it,
    the lowest and mean ``best_eval_loss`` (see :func:`best_checkpoint`) that they reached, and its place
    among the combinations with the same ``within``. Equal ones share a place; without a scored run there
    is none."""
    score = F.col("best_eval_loss")
    combined = runs.join(best.select("run_id", "best_eval_loss"), "run_id", "left").groupBy(*settings).agg(
        F.count(F.lit(1)).alias("n_runs"), F.count(score).alias("n_scored"),
        F.min(F.when(score.isNotNull(), F.struct("best_eval_loss", "run_id"))).alias("_best"), F.avg(score).alias("mean_eval_loss"))
    # One row for each combination of settings is left, so a group of them is small.
    order = Window.partitionBy(*within).orderBy(F.col("_best.best_eval_loss").asc_nulls_last())
    place = F.when(F.col("_best").isNotNull(), F.rank().over(order)).cast("long")
    return combined.select(*settings, "n_runs", "n_scored", "_best.best_eval_loss", F.col("_best.run_id").alias("best_run_id"),
                           "mean_eval_loss", place.alias("place"))
