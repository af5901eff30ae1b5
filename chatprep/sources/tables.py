"""Reading named Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatprep.session import fresh_dir


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def _file_system(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder, in any storage that Spark reaches."""
    files, found = _file_system(spark, path)
    return bool(files.exists(found))


def is_file(spark: SparkSession, path: str) -> bool:
    files, found = _file_system(spark, path)
    return bool(files.exists(found)) and bool(files.getFileStatus(found).isFile())


def read_table(spark: SparkSession, table_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Load the whole table ``<table_dir>/<name>.parquet`` (a file or a folder of part files)."""
    return read_parquet(spark, table_path(table_dir, name), partitions)


def read_parquet(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Load a whole Parquet table, keeping its schema.

    ``partitions`` deals the rows out anew; it pays only for CPU-heavy work on a table in few files.
    """
    df = spark.read.parquet(path)
    return df.repartition(partitions) if partitions else df


# Frees a query's shuffle files when it ends instead of when the driver happens to collect its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back: a lineage cut that
    several outputs can share and that survives the loss of executors, unlike a cache. Texts and ids take
    the least room with zstd. Shuffle files
    of the write are freed at once."""
    path = fresh_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
