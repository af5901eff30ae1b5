"""Turning date and time columns into text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def stringify_types(df: DataFrame, types=TIME_TYPES) -> DataFrame:
    """Cast only the columns of the given types to text, keeping order and all other types.

    Timestamps become 'YYYY-MM-DD HH:MM:SS' with '.' and the fraction (trailing zeros removed) only
    when it is not zero, in the session time zone (set it to UTC); dates become 'YYYY-MM-DD'.
    """
    return df.select(*[
        F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, tuple(types)) else F.col(f.name)
        for f in df.schema.fields
    ])


def stringify(df: DataFrame, exclude=("row_id",)) -> DataFrame:
    """Cast every column but ``exclude`` to text; nulls stay null."""
    return df.select(*[
        F.col(c) if c in exclude else F.col(c).cast("string").alias(c) for c in df.columns
    ])
