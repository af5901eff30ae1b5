"""Trainer log analysis per run: current records, curves, best checkpoint, early stop, run summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatprep.operators import logs as L
from chatprep.session import fresh_dir
from chatprep.sources.files import write_json
from chatprep.sources.tables import read_table


def _latest(spark, table_dir):
    return L.latest_records(read_table(spark, table_dir, "train_logs"))


def train_log_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """One current record per (run, step, kind), with its kind."""
    return _latest(spark, table_dir).select("run_id", "step", "kind", *L.RECORD_COLS)


def train_loss_curve(spark: SparkSession, table_dir: str) -> DataFrame:
    return L.train_curve(_latest(spark, table_dir))


def eval_loss_curve(spark: SparkSession, table_dir: str) -> DataFrame:
    return L.eval_curve(_latest(spark, table_dir))


def train_vs_eval_curve(spark: SparkSession, table_dir: str) -> DataFrame:
    return L.train_vs_eval(_latest(spark, table_dir))


def best_checkpoint_step(spark: SparkSession, table_dir: str) -> DataFrame:
    return L.best_checkpoint(L.eval_curve(_latest(spark, table_dir)))


def early_stop_step(spark: SparkSession, table_dir: str, patience: int = 3) -> DataFrame:
    return L.early_stop(L.eval_curve(_latest(spark, table_dir)), patience)


def summarize_runs(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per run: settings joined with counted points, last step and loss, best checkpoint and
    the early-stop step under the run's own patience (null without early stopping).

    The latest record versions are computed once (one shuffle by run, step and kind). One window pass
    per run, ordered by step, walks the evaluations among all current records, and a single aggregate
    on the same partitioning produces every per-run figure: two shuffles of the logs in all.
    """
    latest = L.latest_records(logs, ["loss", "eval_loss", "logged_at"])
    patience = runs.select("run_id", F.col("early_stopping_patience").alias("_p"))
    is_eval = F.col("kind") == "eval"
    x = F.col("eval_loss")
    w = Window.partitionBy("run_id").orderBy("step", "kind")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    prev_best = F.min(F.when(is_eval & ~F.isnan(x), x)).over(earlier)
    walked = (latest.withColumn("_improved", is_eval & ~F.isnan(x) & (prev_best.isNull() | (x < prev_best)))
              .withColumn("_n", F.sum(is_eval.cast("int")).over(upto)))
    walked = walked.withColumn("_since", F.when(is_eval, F.col("_n") - F.coalesce(
        F.max(F.when(F.col("_improved"), F.col("_n"))).over(upto), F.lit(0))))
    per_run = walked.join(patience, "run_id", "left").groupBy("run_id").agg(
        F.count_if(F.col("kind") == "train").alias("n_train"),
        F.count_if(is_eval).alias("n_eval"),
        F.max("step").alias("last_step"),
        F.max(F.when(F.col("kind") == "train", F.struct("step", "loss"))).alias("_last"),
        F.min(F.when(is_eval & ~F.isnan(x), F.struct(x.alias("l"), F.col("step").alias("s")))).alias("_b"),
        F.min(F.when(F.col("_since") >= F.col("_p"), F.col("step"))).alias("stop_step"),
    )
    return (runs.select("run_id", "base_model", "status").join(per_run, "run_id", "left")
            .select("run_id", "base_model", "status",
                    F.coalesce(F.col("n_train"), F.lit(0)).cast("bigint").alias("n_train"),
                    F.coalesce(F.col("n_eval"), F.lit(0)).cast("bigint").alias("n_eval"),
                    "last_step", F.col("_last.loss").alias("last_loss"), F.col("_b.s").alias("best_step"),
                    F.col("_b.l").alias("best_eval_loss"), "stop_step"))


def run_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return summarize_runs(read_table(spark, table_dir, "train_runs"), read_table(spark, table_dir, "train_logs"))


def training_report(logs: DataFrame, out_dir: str) -> DataFrame:
    """Write the train curve, the eval curve and both on one step axis as three JSON folders under
    ``out_dir``, and return the long ``run_id, curve, step, value`` rows."""
    latest = L.latest_records(logs)
    write_json(L.train_curve(latest), f"{out_dir}/train_curve")
    write_json(L.eval_curve(latest), f"{out_dir}/eval_curve")
    write_json(L.train_vs_eval(latest), f"{out_dir}/train_vs_eval")
    return L.curve_rows(latest)


def training_metrics_report(spark: SparkSession, table_dir: str) -> DataFrame:
    return training_report(read_table(spark, table_dir, "train_logs"), fresh_dir(spark, "training-report"))


SETTINGS = ["base_model", "dataset_tag", "learning_rate", "num_epochs", "packing", "max_seq_length"]


def overfit_gap(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each validation loss against the training loss since the evaluation before it: a gap that widens
    shows where a run begins to overfit."""
    return L.loss_gaps(_latest(spark, table_dir))


def settings_comparison(spark: SparkSession, table_dir: str) -> DataFrame:
    """Training settings by the validation loss that their runs reached, to choose those of the next run."""
    return L.compare_settings(read_table(spark, table_dir, "train_runs"), best_checkpoint_step(spark, table_dir), SETTINGS, SETTINGS[:2])


# --- reference SQL -------------------------------------------------------------------------------

_LATEST = """
  k AS (SELECT *, CASE WHEN eval_loss IS NOT NULL THEN 'eval' WHEN loss IS NOT NULL THEN 'train'
                       ELSE 'summary' END AS kind FROM train_logs),
  l AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY run_id, step, kind ORDER BY logged_at DESC) = 1)"""

_STOP = """
  e AS (SELECT run_id, step, eval_loss FROM l WHERE kind = 'eval'),
  r AS (SELECT *, min(CASE WHEN NOT isnan(eval_loss) THEN eval_loss END) OVER (PARTITION BY run_id ORDER BY step
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM e),
  i AS (SELECT *, (NOT isnan(eval_loss) AND (prev IS NULL OR eval_loss < prev)) AS improved FROM r),
  g AS (SELECT *, sum(CAST(improved AS INTEGER)) OVER (PARTITION BY run_id ORDER BY step ROWS UNBOUNDED PRECEDING) AS streak
        FROM i),
  c AS (SELECT *, row_number() OVER (PARTITION BY run_id, streak ORDER BY step)
                  - CASE WHEN streak > 0 THEN 1 ELSE 0 END AS since FROM g)"""

_BEST = """
  b AS (SELECT run_id, arg_min(step, (eval_loss, step)) FILTER (WHERE NOT isnan(eval_loss)) AS best_step,
               min(eval_loss) FILTER (WHERE NOT isnan(eval_loss)) AS best_eval_loss FROM l WHERE kind = 'eval'
        GROUP BY run_id)"""

TRAIN_LOG_LATEST_SQL = f"""WITH {_LATEST}
SELECT run_id, step, kind, epoch, loss, eval_loss, learning_rate, grad_norm, logged_at FROM l"""

TRAIN_LOSS_CURVE_SQL = f"WITH {_LATEST} SELECT run_id, step, loss FROM l WHERE kind = 'train'"
EVAL_LOSS_CURVE_SQL = f"WITH {_LATEST} SELECT run_id, step, eval_loss FROM l WHERE kind = 'eval'"

TRAIN_VS_EVAL_CURVE_SQL = f"""WITH {_LATEST}
SELECT run_id, step, max(loss) FILTER (WHERE kind = 'train') AS loss, max(eval_loss) FILTER (WHERE kind = 'eval') AS eval_loss
FROM l WHERE kind IN ('train', 'eval') GROUP BY run_id, step"""

TRAINING_METRICS_REPORT_SQL = f"""WITH {_LATEST}
SELECT run_id, kind AS curve, step, CASE WHEN kind = 'train' THEN loss ELSE eval_loss END AS value
FROM l WHERE kind IN ('train', 'eval')"""

BEST_CHECKPOINT_STEP_SQL = f"""WITH {_LATEST}, {_BEST}
SELECT run_id, best_step, best_eval_loss FROM b"""

EARLY_STOP_STEP_SQL = f"""WITH {_LATEST}, {_STOP}
SELECT run_id, min(step) FILTER (WHERE since >= 3) AS stop_step FROM c GROUP BY run_id"""

RUN_SUMMARY_SQL = f"""WITH {_LATEST}, {_BEST},
  e AS (SELECT l.run_id, step, eval_loss, early_stopping_patience AS p FROM l JOIN train_runs USING (run_id)
        WHERE kind = 'eval' AND early_stopping_patience IS NOT NULL),
  r AS (SELECT *, min(CASE WHEN NOT isnan(eval_loss) THEN eval_loss END) OVER (PARTITION BY run_id ORDER BY step
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM e),
  i AS (SELECT *, (NOT isnan(eval_loss) AND (prev IS NULL OR eval_loss < prev)) AS improved FROM r),
  g AS (SELECT *, sum(CAST(improved AS INTEGER)) OVER (PARTITION BY run_id ORDER BY step ROWS UNBOUNDED PRECEDING) AS streak
        FROM i),
  c AS (SELECT *, row_number() OVER (PARTITION BY run_id, streak ORDER BY step)
                  - CASE WHEN streak > 0 THEN 1 ELSE 0 END AS since FROM g),
  s AS (SELECT run_id, min(step) FILTER (WHERE since >= p) AS stop_step FROM c GROUP BY run_id),
  a AS (SELECT run_id, count(*) FILTER (WHERE kind = 'train') AS n_train, count(*) FILTER (WHERE kind = 'eval') AS n_eval,
               max(step) AS last_step, arg_max(loss, step) FILTER (WHERE kind = 'train') AS last_loss FROM l GROUP BY run_id)
SELECT t.run_id, t.base_model, t.status, coalesce(n_train, 0) AS n_train, coalesce(n_eval, 0) AS n_eval, last_step,
       last_loss, best_step, best_eval_loss, stop_step
FROM train_runs t LEFT JOIN a USING (run_id) LEFT JOIN b USING (run_id) LEFT JOIN s USING (run_id)"""

OVERFIT_GAP_SQL = f"""WITH {_LATEST},
  e AS (SELECT run_id, step, eval_loss, lag(step) OVER (PARTITION BY run_id ORDER BY step) AS since FROM l WHERE kind = 'eval'),
  t AS (SELECT run_id, step, loss FROM l WHERE kind = 'train' AND NOT isnan(loss)),
  g AS (SELECT e.run_id, e.step, e.eval_loss, count(t.loss) AS n_train, avg(t.loss) AS train_loss
        FROM e LEFT JOIN t ON t.run_id = e.run_id AND t.step <= e.step AND (e.since IS NULL OR t.step > e.since) GROUP BY ALL)
SELECT *, eval_loss - train_loss AS gap FROM g"""

SETTINGS_COMPARISON_SQL = f"""WITH {_LATEST}, {_BEST},
  c AS (SELECT {', '.join(SETTINGS)}, count(*) AS n_runs, count(best_eval_loss) AS n_scored, min(best_eval_loss) AS best_eval_loss,
               arg_min(run_id, (best_eval_loss, run_id)) FILTER (WHERE best_eval_loss IS NOT NULL) AS best_run_id,
               avg(best_eval_loss) AS mean_eval_loss FROM train_runs LEFT JOIN b USING (run_id) GROUP BY ALL)
SELECT *, CASE WHEN best_eval_loss IS NOT NULL THEN 1 + (
         SELECT count(*) FROM c o WHERE o.base_model = c.base_model AND o.dataset_tag IS NOT DISTINCT FROM c.dataset_tag
         AND o.best_eval_loss < c.best_eval_loss) END AS place FROM c"""

STREAM_EARLY_STOP_ALERTS_SQL = f"""
SELECT run_id, CAST(p AS INTEGER) AS patience, stop_step FROM (
  SELECT s.run_id, t.early_stopping_patience AS p, s.stop_step
  FROM ({RUN_SUMMARY_SQL}) s JOIN train_runs t USING (run_id)) WHERE stop_step IS NOT NULL
"""
