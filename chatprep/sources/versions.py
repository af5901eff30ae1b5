"""Versioned output folders.

A job never deletes or appends to an output it was given. Each run writes a new version folder
``<base>/v=<sequence>-<tag>`` and readers take the latest committed one (a version is committed
once Spark has written its ``_SUCCESS`` marker). A rerun after a stop therefore replaces the outputs,
and a half-written version is never read. Paths go through Hadoop's FileSystem API, so the same code
works on local disk, HDFS or object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def version_name(sequence: int | None = None) -> str:
    seq = int(time.time() * 1000) if sequence is None else int(sequence)
    return f"{PREFIX}{seq:020d}-{uuid.uuid4().hex[:8]}"


def new_version(base: str, sequence: int | None = None) -> str:
    """Path of a fresh version folder under ``base`` (not created yet)."""
    return f"{base.rstrip('/')}/{version_name(sequence)}"


def committed_versions(spark: SparkSession, base: str, marker: str = "_SUCCESS") -> list[str]:
    """Committed version folders of ``base`` (those holding ``marker``), oldest first."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), marker)):
            out.append(name)
    return [f"{base.rstrip('/')}/{n}" for n in sorted(out)]


def latest_version(spark: SparkSession, base: str) -> str | None:
    versions = committed_versions(spark, base)
    return versions[-1] if versions else None


def version_sequence(path: str) -> int:
    return int(path.rstrip("/").rsplit("/", 1)[-1][len(PREFIX):].split("-", 1)[0])


def resolve(spark: SparkSession, path: str) -> str:
    """The latest committed version under ``path``, or ``path`` itself when it has no versions."""
    return latest_version(spark, path) or path
