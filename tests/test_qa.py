import pytest
from pyspark.sql import functions as F

from chatprep.plans import qa
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("query, sql", [
    (qa.qa_prepare, qa.QA_PREPARE_SQL),
    (qa.qa_prepare_exploratory, qa.QA_PREPARE_EXPLORATORY_SQL),
    (qa.iqr_clip_lengths, qa.IQR_CLIP_LENGTHS_SQL),
    (qa.short_answers_listing, qa.SHORT_ANSWERS_LISTING_SQL),
    (qa.dedup_first_question, qa.DEDUP_FIRST_QUESTION_SQL),
    (qa.drop_incomplete_rows, qa.DROP_INCOMPLETE_ROWS_SQL),
    (qa.cleaning_stage_counts, qa.CLEANING_STAGE_COUNTS_SQL),
    (qa.qa_row_disposition, qa.QA_ROW_DISPOSITION_SQL),
    (qa.source_disposition_summary, qa.SOURCE_DISPOSITION_SUMMARY_SQL),
    (qa.topic_label_variants, qa.TOPIC_LABEL_VARIANTS_SQL),
    (qa.late_ingest_rows, qa.LATE_INGEST_ROWS_SQL),
    (qa.cleaning_leftovers, qa.CLEANING_LEFTOVERS_SQL),
])
def test_matches_sql(spark, sf_small, query, sql):
    assert_same(query(spark, sf_small), duck(sf_small), sql)


def edge_rows(spark):
    rows = [
        (1, "What is flu?", "A viral infection of the airways."),
        (2, "What is flu?", "A second answer to the same question."),
        (3, "<b>What is flu?</b>", "Same question once tags are gone."),
        (4, None, "An answer with no question at all."),
        (5, "Dose?", None),
        (6, "Dose?", "Take one\ntablet each day."),
        (7, "Three?", "one two three"),
        (8, "Four?", "one two three four"),
        (9, "Range?", "Keep it < 5 and > 3 at all times"),
        (10, "Break?", "left<br>right and two more"),
        (11, "Đau đầu?", " Nên nghỉ ngơi nhiều hơn　"),
        (12, "Empty?", "<p></p>"),
        (13, "Long?", "w " * 100),
    ]
    return spark.createDataFrame(rows, "row_id bigint, question string, answer string")


def test_prepare_edge_rows(spark):
    out = {r.row_id: r for r in qa.prepare_qa(edge_rows(spark)).collect()}
    assert sorted(out) == [1, 3, 6, 8, 9, 10, 11, 13]
    assert out[9].answer == "Keep it  3 at all times"
    assert out[10].answer == "leftright and two more"
    assert out[11].answer == "Nên nghỉ ngơi nhiều hơn"
    assert out[13].a_len == 9.0 and out[13].answer.count("w") == 100
    assert out[6].a_len == 5.0


def test_disposition_covers_input(spark):
    disp = {r.row_id: r.reason for r in qa.row_disposition(edge_rows(spark)).collect()}
    assert disp[2] == "duplicate_question" and disp[4] == "null_field" and disp[5] == "null_field"
    assert disp[7] == "short_answer" and disp[12] == "short_answer"
    kept = sorted(k for k, v in disp.items() if v == "kept")
    assert kept == [1, 3, 6, 8, 9, 10, 11, 13]


def test_quarantine_written(spark, sf_tiny):
    from chatprep.session import fresh_dir

    q = fresh_dir(spark, "quarantine-test")
    disp = qa.disposition_job(spark, f"{sf_tiny}/qa_raw.parquet", q).collect()
    dropped = spark.read.parquet(q).collect()
    assert sorted(r.row_id for r in dropped) == sorted(r.row_id for r in disp if r.reason != "kept")
    assert len(disp) == spark.read.parquet(f"{sf_tiny}/qa_raw.parquet").count()
    assert {"question", "answer", "crawled_at", "reason"} <= set(dropped[0].asDict())


def test_duplicate_rows_with_a_hot_key(spark):
    from chatprep.operators.rows import duplicate_rows

    rows = [(i, "hot" if i % 3 == 0 else (None if i % 7 == 0 else f"q{i % 50}")) for i in range(3000)]
    df = spark.createDataFrame(rows, "row_id long, question string").repartition(6)
    got = {r.row_id: r.copies for r in duplicate_rows(df, "question").collect()}
    from collections import Counter

    c = Counter(q for _, q in rows)
    assert got == {i: c[q] for i, q in rows if c[q] > 1}


def test_late_rows_across_blocks(spark):
    import random

    rng = random.Random(5)
    rows = [(i, rng.randint(0, 10_000)) for i in range(2000)]
    df = spark.createDataFrame(rows, "row_id long, t long").withColumnRenamed("t", "crawled_at")
    got = {r.row_id: r.newest_earlier for r in qa.late_rows(df).collect()}
    want, best = {}, None
    for i, t in rows:
        if best is not None and t < best:
            want[i] = best
        best = t if best is None else max(best, t)
    assert got == want
