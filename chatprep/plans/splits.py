"""Reproducible train/val(/test) splits of the pair table, exact in size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatprep.operators.splits import split_three, split_two
from chatprep.sources.tables import read_table


def split_train_val(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every pair with 'train' or 'val'; exactly ceil(0.2 n) are 'val' (seed 42)."""
    return split_two(read_table(spark, table_dir, "qa_raw").select("row_id"), "row_id", 0.2, 42)


def split_train_val_test(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every pair with 'train', 'val' or 'test': ceil(0.1 n) test, then ceil(0.1667 rest) val (seed 42)."""
    return split_three(read_table(spark, table_dir, "qa_raw").select("row_id"), "row_id", 0.1, 0.1667, 42)


def _ranked(table: str, seed: int = 42) -> str:
    return (f"SELECT row_id, row_number() OVER (ORDER BY md5('{seed}:' || CAST(row_id AS VARCHAR)), row_id) - 1 AS rk, "
            f"count(*) OVER () AS n FROM {table}")


SPLIT_TRAIN_VAL_SQL = f"""
SELECT row_id, CASE WHEN rk < ceil(0.2 * n) THEN 'val' ELSE 'train' END AS split FROM ({_ranked('qa_raw')})
"""

SPLIT_TRAIN_VAL_TEST_SQL = f"""
WITH r AS ({_ranked('qa_raw')}), c AS (SELECT *, ceil(0.1 * n) AS t FROM r)
SELECT row_id, CASE WHEN rk < t THEN 'test' WHEN rk < t + ceil(0.1667 * (n - t)) THEN 'val' ELSE 'train' END AS split
FROM c
"""
