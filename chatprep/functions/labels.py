"""Reply-only training labels.

A position keeps its id when it lies after the end of an assistant header and before the start of the
next user header (or the end); headers, system and user text and padding get ``ignore`` (-100).
Labels are computed with numpy over the ids of many rows at once, in time linear in their number.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from chatprep.session import ship_package

IGNORE_INDEX = -100
ROWS_AT_ONCE = 500


def _match_at(ids: Column, i: Column, marker: Sequence[int]) -> Column:
    """True when ``marker`` starts at zero-based position ``i`` of ``ids``."""
    cond = F.lit(True)
    for k, m in enumerate(marker):
        cond = cond & F.coalesce(F.get(ids, i + k) == F.lit(int(m)), F.lit(False))
    return cond


def marker_starts(ids: Column, marker: Sequence[int]) -> Column:
    """Zero-based start positions of every occurrence of ``marker`` in ``ids``."""
    positions = F.sequence(F.lit(0), F.size(ids) - 1)
    return F.when(F.size(ids) == 0, F.array().cast("array<int>")).otherwise(
        F.filter(positions, lambda i: _match_at(ids, i, marker)))


def _starts(ids: np.ndarray, offsets: np.ndarray, marker: Sequence[int]) -> np.ndarray:
    """Places in ``ids`` where ``marker`` starts and ends within one row."""
    at = np.flatnonzero(ids[:max(len(ids) - len(marker) + 1, 0)] == marker[0])
    for k, m in enumerate(marker):
        at = at[ids[at + k] == m]
    return at[at + len(marker) <= offsets[np.searchsorted(offsets, at, "right")]]


def _offsets(lengths: pa.Array) -> np.ndarray:
    return np.cumsum(np.append(0, pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False)))


def _labels(rows: pa.Array, lengths: pa.Array | None, user: Sequence[int], assistant: Sequence[int], pad_id: int | None,
            ignore: int) -> pa.Array:
    values = rows.flatten()
    row_offsets = _offsets(pc.list_value_length(rows))
    offsets = row_offsets if lengths is None else _offsets(lengths.flatten())
    ids = pc.fill_null(values.cast(pa.int64()), -1).to_numpy(zero_copy_only=False)
    replies = np.setdiff1d(_starts(ids, offsets, assistant) + len(assistant), offsets)  # a header at a row's end opens nothing
    replies = np.setdiff1d(replies, ends := _starts(ids, offsets, user))
    # Each place where a reply can begin or end holds until the next one.
    cuts = np.unique(np.concatenate([offsets, replies, ends]))
    inside = np.repeat(np.isin(cuts[:-1], replies), np.diff(cuts))
    if pad_id is not None:
        inside &= ids != pad_id
    labels = pc.if_else(pa.array(inside), values, pa.scalar(ignore, values.type))
    return pa.ListArray.from_arrays(pa.array(row_offsets.astype(np.int32)), labels, mask=rows.is_null())


def response_labels(ids: Column, user_marker: Sequence[int], assistant_marker: Sequence[int],
                    pad_id: int | None = None, ignore: int = IGNORE_INDEX, lengths: Column | None = None) -> Column:
    """Labels equal to ``ids`` inside assistant replies and ``ignore`` elsewhere; null ids give null.

    Where ``ids`` joins several examples, ``lengths`` is the array of their lengths; each is labelled on its own.
    """
    ship_package(SparkSession.getActiveSession())
    lengths_missing = lengths is None

    @F.arrow_udf(ArrayType(IntegerType()))
    def label(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            rows, joined = (batch, None) if lengths_missing else batch
            for at in range(0, len(rows), ROWS_AT_ONCE):
                part = None if joined is None else joined.slice(at, ROWS_AT_ONCE)
                yield _labels(rows.slice(at, ROWS_AT_ONCE), part, user_marker, assistant_marker, pad_id, ignore)

    return label(ids) if lengths_missing else label(ids, lengths)


def count_labelled(labels: Column, ignore: int = IGNORE_INDEX) -> Column:
    """Number of positions that carry a label."""
    return F.size(F.filter(labels, lambda x: x != F.lit(ignore))).cast("int")


def contains_marker(ids: Column, marker: Sequence[int]) -> Column:
    return F.size(marker_starts(ids, marker)) > 0
