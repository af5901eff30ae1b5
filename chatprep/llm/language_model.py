"""Stupid-backoff scores of documents under the corpus's own n-gram counts, computed with joins.

Word pairs and words of all documents are counted. Each word is then scored by how often it follows the
word before it, ``count(pair) / count(previous word)``, or, where the pair occurs nowhere else, by its
own frequency times ``BACKOFF``. The occurrence being scored is left out of all counts; otherwise every
pair would count as known.

Counts are tables keyed by 64-bit hashes. Exploded pairs are joined with the counts of those that occur
more than once; a pair that occurs once is scored where it is counted. The logarithms are summed for
each document. The hash space is worked through in ``slices``, one after the
other, so that only one slice of the pairs lies in shuffle files at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatprep.llm.columns import slices_by_bytes
from chatprep.llm.words import hash_words, mix
from chatprep.session import ship_package
from chatprep.sources.tables import materialize

BACKOFF = 0.4
SLICES = 3
_START = np.uint64(1)  # stands before a text's first word


def _with_starts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's hash, the one before it, and the number of its text."""
    words, offsets = hash_words(texts)
    before = np.roll(words, 1)
    counts = np.diff(offsets)
    before[offsets[:-1][counts > 0]] = _START
    return words, before, np.repeat(np.arange(len(texts)), counts)


def _longs(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(values.astype(np.uint64).view(np.int64)) for name, values in columns.items()})


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, before, _ = _with_starts(batch.column("text"))
        word, n = np.unique(np.append(words, before[before == _START]), return_counts=True)
        yield _longs(word=word, n=n)


def _pairs(place: int, slices: int, counting: bool):
    """Pairs of one slice with their documents; for counting, equal ones are put together and keep their words."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text"):
                words, before, text = _with_starts(part.column("text"))
                pair = mix(before * np.uint64(3) + mix(words))
                mine = np.flatnonzero(pair % np.uint64(slices) == place)
                if counting:
                    mine = mine[np.argsort(pair[mine])]
                    first = np.flatnonzero(np.append(True, np.diff(pair[mine]) != 0)[:len(mine)])
                    n = np.diff(np.append(first, len(mine)))
                    mine = mine[first]
                    out = _longs(pair=pair[mine], before=before[mine], word=words[mine], n=n)
                else:
                    out = _longs(pair=pair[mine])
                yield out.append_column("doc_id", part.column("doc_id").take(pa.array(text[mine])))
    return explode


def score_documents(spark: SparkSession, docs: DataFrame, slices: int = SLICES) -> DataFrame:
    """``doc_id, n_words, log_score`` (sum of natural logarithms) and ``mean_log_score`` of each document.

    Words are lower-cased and split at white space. A word that occurs nowhere else counts as if it did
    half a time. Null, empty and blank texts have no words, a sum of 0 and a null mean. Rows that share
    a ``doc_id``, null ids among them, are scored together as one document. Other columns are not read.
    """
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    words = materialize(spark, docs.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")), "word-counts")
    total = words.agg(F.sum("n")).first()[0] or 1

    def summed(scored: DataFrame) -> DataFrame:
        return scored.groupBy("doc_id").agg(F.count("*").alias("n_words"), F.sum("score").alias("log_score"))

    sums = docs.select("doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(0.0).alias("log_score"))
    for place in range(slices):
        counts = docs.mapInArrow(_pairs(place, slices, True), "pair long, before long, word long, n long, doc_id long").groupBy("pair").agg(
            F.sum("n").alias("n"), *[F.max(c).alias(c) for c in ("before", "word", "doc_id")])
        # A pair that occurs once has one document, which the count already names; it backs off to its word.
        known = F.col("n") > 1
        counts = counts.select("pair", "n", F.when(known, F.col("before")).otherwise(F.col("word")).alias("word"), F.when(~known, F.col("doc_id")).alias("doc_id"))
        others = F.col("n_word") - 1
        score = F.when(known, F.log((F.col("n") - 1) / others)).otherwise(F.log(F.lit(BACKOFF) * F.greatest(others, F.lit(0.5)) / total))
        counts = materialize(spark, counts.join(words.withColumnRenamed("n", "n_word"), "word").select(
            F.when(known, F.col("pair")).alias("pair"), "doc_id", score.alias("score")), "pair-scores")
        occurrences = docs.mapInArrow(_pairs(place, slices, False), "pair long, doc_id long")
        seen = occurrences.join(counts.filter("pair IS NOT NULL").select("pair", "score").hint("shuffle_hash"), "pair")
        sums = sums.union(materialize(spark, summed(seen).union(summed(counts.filter("pair IS NULL"))), "scores"))
    return sums.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score")).withColumn(
        "mean_log_score", F.try_divide("log_score", "n_words"))
