"""CSV and JSON Lines sinks and sources.

Spark writes a folder of part files; every reader here reads such a folder back as one table.

* CSV: header, quoting wherever LF, CR, commas or quotes occur, no whitespace trimming, empty string
  written as ``""`` and null as an empty field. Spark has no byte-order-mark option, so the mark is
  written as the first character of the first header name and removed again on reading. Spark's
  reader turns a quoted empty field into null, so it is read as a sentinel and mapped back to ''.
* JSON Lines: one object per row, nulls written as ``null`` (not left out), non-ASCII unescaped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatprep.functions.chat import to_messages

BOM = "﻿"

_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# Stands for a quoted empty field while reading; it cannot be confused with a null (an unquoted empty
# field) and is mapped back to the empty string.
_EMPTY = "\u0000\u0001empty\u0001\u0000"

_CSV_READ = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": _EMPTY,
    "nullValue": "",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def require_path(path: str | None, what: str) -> str:
    """Fail early, before any data is read, when a path setting is unset or empty."""
    if path is None or not str(path).strip():
        raise ValueError(f"{what} path is unset or empty")
    return str(path)


def write_csv(df: DataFrame, path: str, bom: bool = True) -> None:
    """Write a headered, fully quoted UTF-8 CSV folder; with ``bom`` every part starts with U+FEFF."""
    require_path(path, "CSV output")
    out = df
    if bom:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    out.write.options(**_CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, paths, schema=None) -> DataFrame:
    """Read headered CSV file(s) or folder(s) as one table, every value as text unless ``schema``.

    Quoted multi-line values are kept. A leading byte-order mark is removed from the first column name.
    Texts such as ``NA`` or ``None`` stay texts; only an empty unquoted field is null.
    """
    reader = spark.read.options(**_CSV_READ)
    if schema is not None:
        # A given schema names the columns; the header line is then only skipped.
        df = reader.schema(schema).option("enforceSchema", "true").csv(paths)
    else:
        df = reader.csv(paths)
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return df.select(*[
        (F.when(F.col(c) == _EMPTY, F.lit("")).otherwise(F.col(c)) if fields[c] == "string" else F.col(c))
        .alias(c.lstrip(BOM)) for c in df.columns
    ])


def write_json(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """JSON Lines folder; nulls written as null."""
    require_path(path, "JSON output")
    writer = df.write.option("ignoreNullFields", "false").option("encoding", "UTF-8")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_messages_jsonl(df: DataFrame, path: str, system: str, question: str = "question",
                         answer: str = "answer") -> None:
    """One ``{"messages": [system, user, assistant]}`` object per row."""
    write_json(df.select(to_messages(system, F.col(question), F.col(answer)).alias("messages")), path)


def write_prompt_response_jsonl(df: DataFrame, path: str, question: str = "question", answer: str = "answer",) -> None:
    """One ``{"prompt", "response"}`` object per row, both plain strings."""
    write_json(df.select(F.col(question).cast("string").alias("prompt"),
                         F.col(answer).cast("string").alias("response")), path)


def write_splits(df: DataFrame, path: str, split_col: str = "split") -> None:
    """Save a split table as JSON, one folder per split value (``<path>/split=<value>/``)."""
    write_json(df, path, partition_by=[split_col])


def read_all_splits(spark: SparkSession, path: str, schema, split_col: str = "split",
                    fmt: str = "json") -> DataFrame:
    """Load every split folder of a dataset as one table, with the folder's split as a column.

    ``schema`` describes the rows (without the split column), so no inference pass is made.
    """
    return (spark.read.format(fmt).schema(schema).option("basePath", path).load(path)
            .withColumn(split_col, F.col(split_col).cast("string")))
