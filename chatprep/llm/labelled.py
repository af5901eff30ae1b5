"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: every fifth, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_labels(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows ``doc_id, label`` (0 or 1) of documents that are not held out.

    Rows are taken in the order of a hash of the id, so every source and label has its share. Null ids
    and labels are left out. The result is small enough to be sent to every task.
    """
    return (labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna().filter(~held_out(F.col("doc_id")))
            .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
