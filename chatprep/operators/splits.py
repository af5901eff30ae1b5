"""Reproducible splits with exact sizes.

Rows are ordered by ``md5("<seed>:<id>")``: a pseudo-random order fixed by the seed and the ids,
independent of partitioning, file order and cluster size. The first ones form the first held-out split,
the next ones the second, and the rest is 'train'.

Only the row at each cut has to be found. Counts by the hash's first digits tell the range that holds it,
counts inside that range tell a narrower one, until its hash is known. Where copies of one row share that
hash, they are counted by the block in which they were written. All other rows are then labelled by
comparing them with the cuts. The input is evaluated once, and neither sorted nor shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from chatprep.sources.tables import materialize

DIGITS = (4, 8, 32)  # of the hash, known after each count; a range has 65,536 narrower ones at most
_BLOCK_BITS = 33  # monotonically_increasing_id holds the partition above these bits


def split_hash(id_col: Column, seed: int) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), id_col.cast("string")))


def expected_sizes(n: int, fractions: Sequence[float]) -> list[int]:
    """Sizes of successive held-out splits: each takes ceil(fraction * rows still left)."""
    out, left = [], n
    for f in fractions:
        k = math.ceil(float(f) * left)
        out.append(k)
        left -= k
    return out


def _range_at(counts: Iterable[Row], rank: int) -> tuple:
    """The range that holds the row with ``rank`` rows before it, how many are before it inside, and its size."""
    for start, n in sorted(map(tuple, counts)):
        if rank < n:
            return start, rank, n
        rank -= n
    raise ValueError("there are fewer rows than that")


def _row_at(rows: DataFrame, counts: list[Row], rank: int) -> tuple[str, int]:
    """Hash and number of the row with ``rank`` rows before it; ``counts`` are those by the first digits."""
    start, rank, n = _range_at(counts, rank)
    for digits in DIGITS[1:]:
        inside = rows.filter(F.col("_hash").startswith(start)).groupBy(F.substring("_hash", 1, digits)).count()
        start, rank, n = _range_at(inside.collect(), rank)
    if n == 1:
        return start, 0
    copies = rows.filter(F.col("_hash") == start).withColumn("_block", F.shiftright("_row", _BLOCK_BITS))
    block, rank, _ = _range_at(copies.groupBy("_block").count().collect(), rank)
    return start, copies.filter(F.col("_block") == block).orderBy("_row").offset(rank).first()["_row"]


def exact_split(df: DataFrame, id_cols, fractions: Sequence[float], names: Sequence[str], seed: int = 42,
                split_col: str = "split", rest: str = "train") -> DataFrame:
    """Assign ``split_col``: ``names[i]`` gets exactly ``ceil(fractions[i] * rows left)`` rows, in order.

    ``id_cols`` identify a row (a unique id, or all content columns when there is no id; equal rows
    are then interchangeable, so the result does not depend on which of them is picked). The rows are
    written once, so the result can be read several times.
    """
    id_cols = [id_cols] if isinstance(id_cols, str) else list(id_cols)
    key = F.col(id_cols[0]) if len(id_cols) == 1 else F.to_json(F.struct(*[F.col(c) for c in id_cols]))
    rows = materialize(df.sparkSession, df.withColumns({"_hash": split_hash(key, seed), "_row": F.monotonically_increasing_id()}), "splits")

    counts = rows.groupBy(F.substring("_hash", 1, DIGITS[0])).count().collect()
    total, before, cuts = sum(n for _, n in counts), 0, []
    for size in expected_sizes(total, fractions):
        before += size
        cuts.append(_row_at(rows, counts, before) if before < total else None)
    label = F.lit(rest)
    for name, cut in reversed(list(zip(names, cuts))):
        if cut is None:
            label = F.lit(name)
        else:
            label = F.when((F.col("_hash") < cut[0]) | ((F.col("_hash") == cut[0]) & (F.col("_row") < cut[1])), name).otherwise(label)
    return rows.withColumn(split_col, label).drop("_hash", "_row")


def split_two(df: DataFrame, id_col, val_fraction: float = 0.2, seed: int = 42, split_col: str = "split") -> DataFrame:
    """Train/val with exactly ``ceil(val_fraction * n)`` validation rows."""
    return exact_split(df, id_col, [val_fraction], ["val"], seed, split_col)


def split_three(df: DataFrame, id_col, test: float = 0.1, val: float = 0.1667, seed: int = 42,
                split_col: str = "split") -> DataFrame:
    """Test first (``ceil(test * n)``), then val (``ceil(val * rest)``), the others train: about 75/15/10."""
    return exact_split(df, id_col, [test, val], ["test", "val"], seed, split_col)


def split_new(df: DataFrame, earlier: DataFrame, key: str, id_col: str, val_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Keep the split of every row whose ``key`` is in ``earlier`` (``key, split``, one row a key), and split
    the others two ways, with exactly ``ceil(val_fraction * m)`` of those m rows in 'val'.

    Adds ``split`` and ``is_new``. No key ever changes its split, however many rows come or go.
    """
    rows = materialize(df.sparkSession, df.join(earlier.select(key, "split"), key, "left"), "known-splits")
    new = split_two(rows.filter("split IS NULL").drop("split"), id_col, val_fraction, seed)
    return rows.filter("split IS NOT NULL").withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
