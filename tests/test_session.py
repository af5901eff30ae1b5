from chatprep.session import checkpoint_root, fresh_dir
from chatprep.sources.tables import read_table
from chatprep.sources.versions import committed_versions, latest_version, new_version


def test_checkpoint_root_is_the_configured_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root)


def test_tables_are_dealt_anew_only_on_request(spark, sf_small):
    assert read_table(spark, sf_small, "qa_raw").rdd.getNumPartitions() == 1
    assert read_table(spark, sf_small, "qa_raw", partitions=5).rdd.getNumPartitions() == 5


def test_versions_pick_latest_committed(spark):
    base = fresh_dir(spark, "versions")
    assert latest_version(spark, base) is None
    first = new_version(base, 1)
    spark.range(3).write.parquet(first)
    second = new_version(base, 2)
    spark.range(5).write.parquet(second)
    assert committed_versions(spark, base) == [first, second]
    assert spark.read.parquet(latest_version(spark, base)).count() == 5
