import math
import random

import pytest
from pyspark.sql import functions as F

from chatprep.operators import profile as P
from chatprep.plans import profile as pr
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("query, sql", [
    (pr.iqr_fences, pr.IQR_FENCES_SQL),
    (pr.length_describe, pr.LENGTH_DESCRIBE_SQL),
    (pr.log_value_describe, pr.LOG_VALUE_DESCRIBE_SQL),
    (pr.length_histogram, pr.LENGTH_HISTOGRAM_SQL),
    (pr.length_density, pr.LENGTH_DENSITY_SQL),
    (pr.length_box_summary, pr.LENGTH_BOX_SUMMARY_SQL),
    (pr.longest_rows, pr.LONGEST_ROWS_SQL),
    (pr.first_rows, pr.FIRST_ROWS_SQL),
    (pr.table_shape, pr.TABLE_SHAPE_SQL),
    (pr.null_counts, pr.NULL_COUNTS_SQL),
    (pr.duplicate_question_groups, pr.DUPLICATE_QUESTION_GROUPS_SQL),
    (pr.keep_long_answers, pr.KEEP_LONG_ANSWERS_SQL),
    (pr.word_counts, pr.WORD_COUNTS_SQL),
    (pr.iqr_clip_transfer, pr.IQR_CLIP_TRANSFER_SQL),
    (pr.strip_html_tags, pr.STRIP_HTML_TAGS_SQL),
    (pr.line_feeds_to_space, pr.LINE_FEEDS_TO_SPACE_SQL),
    (pr.trim_unicode_space, pr.TRIM_UNICODE_SPACE_SQL),
    (pr.clean_text_columns, pr.CLEAN_TEXT_COLUMNS_SQL),
    (pr.qa_load_strings, pr.QA_LOAD_STRINGS_SQL),
    (pr.stringify_time_columns, pr.STRINGIFY_TIME_COLUMNS_SQL),
])
def test_matches_sql(spark, sf_small, query, sql):
    assert_same(query(spark, sf_small), duck(sf_small), sql, digits=5)


@pytest.mark.parametrize("few, sketch", [(10_000, 2000), (20, 50), (1, 8)])
def test_selected_quantiles_are_exact(spark, monkeypatch, few, sketch):
    monkeypatch.setattr(P, "FEW_VALUES", few)
    monkeypatch.setattr(P, "SKETCH", sketch)
    rng = random.Random(few)
    rows = [(rng.random(), math.exp(rng.gauss(0, 40)), float(rng.choice([1, 1, 1, 2, 7])), 5.0, None, rng.gauss(0, 1) if i % 3 else None) for i in range(800)]
    df = spark.createDataFrame(rows, "even double, skewed double, repeated double, constant double, none double, sparse double").repartition(7)
    probs = [0.0, 0.25, 0.5, 0.77, 1.0]
    want = df.agg(*[F.percentile(c, F.array(*map(F.lit, probs))) for c in df.columns]).first()
    got = P.select_quantiles(df, df.columns, probs)
    for c, values in zip(df.columns, want):
        assert got[c] == (pytest.approx(values, rel=1e-12) if values else [None] * len(probs))


def test_density_shuffles_one_array_a_task(spark):
    values = [random.Random(i).gauss(3, 2) for i in range(800)]
    df = spark.createDataFrame([(v, 1.0) for v in values], "x double, constant double").repartition(6)
    got = {r.point: (r.x, r.density) for r in P.density(df, ["x", "constant"], points=50).collect()}
    mean = sum(values) / len(values)
    h = math.sqrt(sum((v - mean) ** 2 for v in values) / (len(values) - 1)) * len(values) ** -0.2
    assert len(got) == 50
    for x, found in got.values():
        assert found == pytest.approx(sum(math.exp(-((x - v) / h) ** 2 / 2) for v in values) / len(values) / h / math.sqrt(2 * math.pi))


def test_column_profile(spark, sf_small):
    got = pr.column_profile(spark, sf_small).orderBy("position").collect()
    assert [r.column_name for r in got] == ["row_id", "question", "answer", "source", "topic", "lang", "crawled_at"]
    assert got[0].data_type == "bigint" and got[1].data_type == "string" and got[6].data_type == "timestamp"
    assert got[0].non_null == 1000


def test_approx_fences_within_rank_error(spark, sf_small):
    con = duck(sf_small)
    exact = {r.measure: r for r in pr.iqr_fences(spark, sf_small).collect()}
    approx = {r.measure: r for r in pr.iqr_fences_approx(spark, sf_small).collect()}
    for m in ("q_len", "a_len"):
        vals = sorted(v for (v,) in con.execute(f"""
            SELECT coalesce(len(regexp_extract_all({'question' if m == 'q_len' else 'answer'},
                   '[^\\x09-\\x0D\\x1C-\\x20\\x85\\xA0\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+')), 1)
            FROM qa_raw QUALIFY row_number() OVER (PARTITION BY question ORDER BY row_id) = 1""").fetchall())
        n = len(vals)
        for p, got in ((0.25, approx[m].q1), (0.75, approx[m].q3)):
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - p * (n - 1)) for r in ranks) <= 0.01 * n
        a = approx[m]
        assert math.isclose(a.lower, a.q1 - 1.5 * (a.q3 - a.q1))
        assert exact[m].q1 is not None


def test_distinct_estimate(spark, sf_small):
    con = duck(sf_small)
    n, d = con.execute("SELECT count(question), count(DISTINCT question) FROM qa_raw").fetchall()[0]
    r = pr.question_distinct_approx(spark, sf_small).collect()[0]
    assert r.n_rows == n and abs(r.distinct_questions - d) <= 0.05 * d


def test_time_text(spark, sf_small):
    con = duck(sf_small)
    got = {r.request_id: r.requested_at for r in pr.stringify_time_columns(spark, sf_small).collect()}
    for rid, ts in con.execute("SELECT request_id, requested_at FROM gen_requests").fetchall():
        text = ts.strftime("%Y-%m-%d %H:%M:%S")
        if ts.microsecond:
            text += "." + f"{ts.microsecond:06d}".rstrip("0")
        assert got[rid] == text
    df = pr.qa_load_strings(spark, sf_small)
    assert dict(df.dtypes)["crawled_at"] == "string" and dict(df.dtypes)["row_id"] == "bigint"
