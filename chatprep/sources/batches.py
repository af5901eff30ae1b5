"""Tables that grow batch by batch and show one row for each key.

Each batch is reduced to one row a key and added as plain Parquet files; a reader picks each key's row
among all batches. The rule, the smallest or largest value of an order column, gives the same row whatever
the order of the batches, and adding one again changes nothing. So a batch that is replayed after a stop
does no harm, and nothing is ever rewritten. Write the current rows to a new table when old ones pile up.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatprep.sources.tables import path_exists


def reduce_by_key(df: DataFrame, keys: Sequence[str], order_col: str, keep: str = "min") -> DataFrame:
    """One row per key: the row with the smallest (``keep='min'``) or largest ``order_col``.

    A partial aggregate: each map task reduces its own rows before the shuffle, so a hot key costs one
    row per task. Rows tied on ``order_col`` must be copies of each other.
    """
    pick = F.min_by if keep == "min" else F.max_by
    return df.groupBy(*keys).agg(pick(F.struct(*df.columns), F.col(order_col)).alias("_w")).select("_w.*")


@dataclass(frozen=True)
class BatchTable:
    """The batches under ``path`` and the rule that picks each key's row."""

    path: str
    keys: Sequence[str]
    order_col: str
    keep: str = "min"

    def add(self, batch: DataFrame) -> None:
        reduce_by_key(batch, self.keys, self.order_col, self.keep).write.mode("append").parquet(self.path)

    def rows(self, spark: SparkSession) -> DataFrame | None:
        """The current row of each key; None before the first batch."""
        if not path_exists(spark, self.path):
            return None
        return reduce_by_key(spark.read.parquet(self.path), self.keys, self.order_col, self.keep)
