"""Outputs that a later run replaces as a whole.

Each run of a job writes to a folder of its own under the output path. Only when all its files are complete
is the folder entered in the small table ``complete`` beside it, and readers use the folder entered last.
So a run that stops midway changes nothing for them, its rerun starts afresh, and nothing is deleted.
Delete folders of old runs by your own retention rule.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from chatprep.sources.tables import path_exists

_RUNS = "number long, folder string"


def latest_run(spark: SparkSession, path: str) -> str | None:
    """The folder of the latest complete run under ``path``, or None."""
    if not path_exists(spark, f"{path}/complete"):
        return None
    found = spark.read.schema(_RUNS).parquet(f"{path}/complete").agg(F.max_by("folder", "number")).first()[0]
    return found and f"{path}/{found}"


def write_run(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder under ``path``, then make it the latest run. Returns the folder."""
    folder, number = f"run-{uuid.uuid4().hex[:12]}", 1
    write(f"{path}/{folder}")
    if latest_run(spark, path):
        number += spark.read.schema(_RUNS).parquet(f"{path}/complete").agg(F.max("number")).first()[0]
    spark.createDataFrame([(number, folder)], _RUNS).coalesce(1).write.mode("append").parquet(f"{path}/complete")
    return f"{path}/{folder}"
