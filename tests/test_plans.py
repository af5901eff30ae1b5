"""Physical-plan checks: the preparation jobs stay in the JVM, de-duplication uses no window, and
projections reach the Parquet scan."""

from chatprep.operators.rows import dedup_first
from chatprep.plans import chat, qa


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_preparation_has_no_python(spark, sf_small):
    for df in (qa.qa_prepare(spark, sf_small), qa.qa_prepare_exploratory(spark, sf_small)):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_dedup_is_an_aggregate_not_a_window(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/qa_raw.parquet")
    text = plan_text(dedup_first(raw, "question", "row_id"))
    assert "Window" not in text and "HashAggregate" in text


def test_projection_pushed_to_scan(spark, sf_small):
    text = plan_text(chat.extract_reply_last_query(spark, sf_small))
    assert "ReadSchema: struct<output_id:bigint,request_id:bigint,model_tag:string,decoded_text:string>" in text
