"""Schemas and slices of tables that gain a column in a Python task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

SLICE_BYTES = 4 << 20


def schema_with(df: DataFrame, name: str, kind: DataType) -> StructType:
    return StructType([*df.schema.fields, StructField(name, kind)])


def slices_by_bytes(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the column holds at most ``size`` bytes in each part, or a single row."""
    start, length = 0, batch.num_rows
    while start < batch.num_rows:
        part = batch.slice(start, length)
        if part.num_rows > 1 and part.column(column).nbytes > size:
            length = part.num_rows // 2
            continue
        yield part
        start += part.num_rows
