import subprocess
import sys
import tempfile

import pytest


def test_prepare_cli(sf_tiny):
    out = tempfile.mkdtemp(prefix="cli-out-")
    ck = tempfile.mkdtemp(prefix="cli-ck-")
    code = subprocess.run([sys.executable, "-c", (
        "import sys; from pyspark.sql import SparkSession;"
        f"SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false')"
        f".config('spark.checkpoint.dir', '{ck}').getOrCreate();"
        "from chatprep.jobs import main;"
        f"sys.exit(main(['prepare', '--input', '{sf_tiny}/qa_raw.parquet', '--output', '{out}/prepared']))")],
        capture_output=True, timeout=600).returncode
    assert code == 0
    import glob

    assert glob.glob(f"{out}/prepared/_SUCCESS")


def test_cli_rejects_empty_path():
    from chatprep.jobs import main

    with pytest.raises(ValueError):
        main(["prepare", "--input", "", "--output", "x"])


def test_training_data_and_evaluation_commands(spark, sf_tiny):
    from chatprep.plans.exports import export_qa_csv

    out = tempfile.mkdtemp(prefix="cli-sft-")
    export_qa_csv(spark, f"{sf_tiny}/qa_raw.parquet", f"{out}/csv")
    jobs = [["sft-dataset", "--csv", f"{out}/csv", "--splits", f"{out}/splits", "--output", f"{out}/packed", "--system", "S", "--responses-only"],
            ["evaluate", "--splits", f"{out}/splits", "--scorer", "tests.test_generation:EchoModel", "--output", f"{out}/loss"]]
    for job in jobs:
        done = subprocess.run([sys.executable, "-m", "chatprep.jobs", "--master", "local[2]", *job], capture_output=True, timeout=600, text=True)
        assert done.returncode == 0, done.stderr[-2000:]
    assert spark.read.parquet(f"{out}/packed").columns == ["split", "input_ids", "labels", "example_lengths", "n_tokens"]
    held_out = spark.read.json(f"{out}/splits").filter("split = 'test'").count()
    assert spark.read.json(f"{out}/loss").first().n_examples == held_out > 0
