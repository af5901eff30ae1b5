"""Stages of the cleaning pipeline on rows with repeated and null ids. All texts are made up."""

import corpus_pipeline
from tests.llm.test_documents import docs, prose


def test_stages_decide_on_rows(spark, tmp_path):
    passage = prose(1, 40)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    copied, clean, leaked = prose(2, 80), prose(3, 80), prose(4, 20) + " " + passage
    frame = docs(spark, [(1, copied), (1, copied), (None, copied), (1, clean), (None, leaked), (None, None), (2, leaked), (2, "")])

    kept = corpus_pipeline.keep_one_of_near_copies(spark, frame, str(tmp_path))
    assert kept.columns == frame.columns
    assert sorted(str(r.text) for r in kept.collect()) == sorted([copied, clean, leaked, "None", ""])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, frame, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in kept) == sorted(
        [("1", copied), ("1", copied), ("None", copied), ("1", clean), ("None", "None"), ("2", "")])
