"""Row selection: completeness, keep-first de-duplication, duplicate review, length filters, top rows.

"First" always means the smallest value of an explicit, unique order column (a row id), because
Spark does not keep file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _as_list(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (default: every column); empty strings stay."""
    return df.na.drop("any", subset=list(cols) if cols is not None else None)


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] | None = None) -> DataFrame:
    """Keep the named columns, or remove helper columns."""
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop) if drop else out


def first_ids(df: DataFrame, keys, order_col: str) -> DataFrame:
    """One row per distinct key (null keys form one group): the key and its smallest ``order_col``.

    A hash aggregate with map-side partial aggregation, so a hot key is reduced to one row per map
    task before the shuffle instead of sending all its rows to one task.
    """
    keys = _as_list(keys)
    return df.groupBy(*keys).agg(F.min(order_col).alias(order_col))


def dedup_first(df: DataFrame, keys, order_col: str) -> DataFrame:
    """Keep the first row (smallest ``order_col``) of every exact key; null keys count as one key.

    The winners are found by :func:`first_ids` and then selected with a semi-join on the unique
    ``order_col``, which partitions evenly however skewed the key is. Rows are returned unchanged.
    """
    winners = first_ids(df, keys, order_col).select(order_col)
    return df.join(winners, on=order_col, how="left_semi")


def key_counts(df: DataFrame, keys, name: str = "copies") -> DataFrame:
    """Row count per exact key (null keys one group), with partial aggregation."""
    return df.groupBy(*_as_list(keys)).agg(F.count(F.lit(1)).alias(name))


def duplicate_rows(df: DataFrame, keys, name: str = "copies") -> DataFrame:
    """Every row whose key is shared by at least two rows, first included, with the group size.

    Group sizes are a partially aggregated count with one row per key, joined back to the rows. The
    join may be split where a key is hot (adaptive skew join), as each part needs only that key's one
    count. Null keys are one group (null-safe matching).
    """
    keys = _as_list(keys)
    renamed = {k: f"_key{i}" for i, k in enumerate(keys)}
    counts = (key_counts(df, keys, name).filter(F.col(name) > 1)
              .select(*[F.col(k).alias(v) for k, v in renamed.items()], name))
    matched = df.join(counts, [F.col(k).eqNullSafe(F.col(v)) for k, v in renamed.items()])
    return matched.select(*df.columns, name)


def keep_longer_than(df: DataFrame, col: str, n: float = 3) -> DataFrame:
    """Rows whose ``col`` is strictly above ``n``."""
    return df.filter(F.col(col) > n)


def shorter_than(df: DataFrame, col: str, n: float = 3) -> DataFrame:
    """Rows whose ``col`` is strictly below ``n`` (not the complement of :func:`keep_longer_than`)."""
    return df.filter(F.col(col) < n)


def head(df: DataFrame, order_col: str, n: int = 5, position: str | None = "position") -> DataFrame:
    """The first ``n`` rows by ``order_col`` (a top-k, planned as TakeOrderedAndProject)."""
    top = df.orderBy(F.col(order_col)).limit(n)
    if position is None:
        return top
    # n is a small fixed number, so numbering the already-limited rows is a bounded window.
    return top.select(
        (F.row_number().over(Window.orderBy(F.col(order_col))) - 1).cast("int").alias(position), *df.columns
    )


def longest_row(df: DataFrame, col: str, order_col: str) -> DataFrame:
    """The whole row with the largest ``col``; the smallest ``order_col`` wins a tie."""
    return df.orderBy(F.col(col).desc_nulls_last(), F.col(order_col)).limit(1)


def row_at(df: DataFrame, i: int, order_col: str) -> DataFrame:
    """The row at zero-based position ``i`` in ``order_col`` order; none if there are fewer rows."""
    return df.orderBy(F.col(order_col)).offset(i).limit(1)
