"""Profiling the raw question/answer table: every statistic an analyst would inspect, as tables.

"Measured rows" are the first row per exact raw question (null questions one group) with raw word
counts ``q_len`` and ``a_len``, a null text counting one word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatprep.functions.text import clean_text, replace_newlines, strip_space, strip_tags, word_count
from chatprep.functions.timefmt import stringify, stringify_types
from chatprep.operators import profile as P
from chatprep.operators.profile import IqrClipper, clamp
from chatprep.operators.rows import duplicate_rows, head, keep_longer_than, longest_row
from chatprep.plans.qa import LENGTHS, clip_raw, measure_raw
from chatprep.plans.sqltext import clamp as sql_clamp, lf, strip, untag, words
from chatprep.sources.tables import read_table


def _raw(spark, table_dir):
    return read_table(spark, table_dir, "qa_raw")


def iqr_fences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact box-plot fences of the measured lengths."""
    return P.iqr_bounds(measure_raw(_raw(spark, table_dir)), LENGTHS)


def iqr_fences_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """Box-plot fences from approximate quartiles (values from the data, rank error ~ n/10,000)."""
    return P.iqr_bounds(measure_raw(_raw(spark, table_dir)), LENGTHS, approx=True)


def length_describe(spark: SparkSession, table_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of the measured lengths."""
    return P.describe(measure_raw(_raw(spark, table_dir)), LENGTHS)


def length_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """Thirty equal-width bins of each measured length."""
    return P.histogram(measure_raw(_raw(spark, table_dir), written=True, texts=False), LENGTHS, 30)


def length_density(spark: SparkSession, table_dir: str) -> DataFrame:
    """Gaussian kernel density of each measured length on 200 points."""
    return P.density(measure_raw(_raw(spark, table_dir), written=True, texts=False), LENGTHS, 200, 30)


def box_long(measured: DataFrame) -> DataFrame:
    """Measured lengths as (stage, measure, v): 'raw' and 'clipped' into the raw fences."""
    clipper = IqrClipper(LENGTHS).fit(measured)
    b = clipper.bound_columns()
    both = measured.select(*[
        F.col(c).cast("double").alias(f"raw__{c}") for c in LENGTHS
    ], *[clamp(F.col(c), b[f"{c}__lower"], b[f"{c}__upper"]).alias(f"clipped__{c}") for c in LENGTHS])
    return both.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.lit(c).alias("measure"), F.col(f"{s}__{c}").alias("v"))
        for s in ("raw", "clipped") for c in LENGTHS])))


def length_box_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quartiles, whisker ends and outliers of the lengths before and after clipping."""
    return P.box_summary(box_long(measure_raw(_raw(spark, table_dir), written=True, texts=False)),
                         ["stage", "measure"]).select(
        "stage", "measure", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def longest_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The row with the longest question and the row with the longest answer (smallest id on ties)."""
    m = measure_raw(_raw(spark, table_dir), written=True)
    cols = ["row_id", "question", "answer", "q_len", "a_len"]
    return (longest_row(m, "q_len", "row_id").select(F.lit("q_len").alias("measure"), *cols)
            .unionByName(longest_row(m, "a_len", "row_id").select(F.lit("a_len").alias("measure"), *cols)))


def first_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The first five raw rows in row-id order, with their position."""
    return head(_raw(spark, table_dir), "row_id", 5)


def table_shape(spark: SparkSession, table_dir: str) -> DataFrame:
    return P.shape(_raw(spark, table_dir))


def column_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    return P.column_profile(_raw(spark, table_dir))


def null_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Nulls and missing values per column of the pair table and the trainer log."""
    return (P.null_counts(_raw(spark, table_dir), "qa_raw")
            .unionByName(P.null_counts(read_table(spark, table_dir, "train_logs"), "train_logs")))


LOG_VALUES = ["loss", "eval_loss", "learning_rate", "grad_norm"]


def log_value_describe(spark: SparkSession, table_dir: str) -> DataFrame:
    """Summary statistics of the trainer log's numbers, NaN left out, to see which losses and gradient norms
    are out of the ordinary. Their values hardly repeat, so the quartiles are found by selection."""
    logs = read_table(spark, table_dir, "train_logs")
    return P.describe(logs.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) for c in LOG_VALUES]), LOG_VALUES, continuous=True)


def duplicate_question_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every row whose exact raw question is shared, with the group size."""
    return duplicate_rows(_raw(spark, table_dir).select("row_id", "question", "answer"), "question")


def keep_long_answers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows whose raw answer has more than three words."""
    counted = _raw(spark, table_dir).select("row_id", "answer", word_count("answer").alias("a_words"))
    return keep_longer_than(counted, "a_words", 3)


def word_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return _raw(spark, table_dir).select("row_id", word_count("question").alias("q_words"),
                                         word_count("answer").alias("a_words"))


def question_distinct_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows with a question, estimated distinct questions (HyperLogLog++, ~1% error), repeat share."""
    return P.distinct_estimate(_raw(spark, table_dir), "question", 0.01)


def iqr_clip_transfer(spark: SparkSession, table_dir: str, cutoff: str = "2025-01-01") -> DataFrame:
    """Answer-length fences fitted on pairs crawled before ``cutoff``, applied to the later ones."""
    raw = _raw(spark, table_dir).filter(F.col("answer").isNotNull())
    counted = raw.select("row_id", "crawled_at", word_count("answer").alias("a_words"))
    before = F.col("crawled_at") < F.lit(cutoff).cast("timestamp_ntz")
    clipper = IqrClipper(["a_words"]).fit(counted.filter(before))
    return clipper.transform(counted.filter(~before), {"a_words": "a_len"}).select("row_id", "a_words", "a_len")


def qa_load_strings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The raw table with every column but the row id as text."""
    return stringify(_raw(spark, table_dir), exclude=("row_id",))


def stringify_time_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Generation requests with only their date/time columns turned into text."""
    return stringify_types(read_table(spark, table_dir, "gen_requests"))


def strip_html_tags(spark: SparkSession, table_dir: str) -> DataFrame:
    return _raw(spark, table_dir).select("row_id", strip_tags("question").alias("question"),
                                         strip_tags("answer").alias("answer"))


def line_feeds_to_space(spark: SparkSession, table_dir: str) -> DataFrame:
    return _raw(spark, table_dir).select("row_id", replace_newlines("question").alias("question"),
                                         replace_newlines("answer").alias("answer"))


def trim_unicode_space(spark: SparkSession, table_dir: str) -> DataFrame:
    return _raw(spark, table_dir).select("row_id", strip_space("question").alias("question"),
                                         strip_space("answer").alias("answer"))


def clean_text_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tags deleted, line feeds to spaces and ends trimmed in every text column."""
    return clean_text(_raw(spark, table_dir), ["question", "answer", "source", "topic", "lang"])


# --- reference SQL -------------------------------------------------------------------------------

_MEASURED = f"""m AS (SELECT row_id, question, answer, coalesce({words('question')}, 1) AS q_len,
        coalesce({words('answer')}, 1) AS a_len FROM qa_raw
        QUALIFY row_number() OVER (PARTITION BY question ORDER BY row_id) = 1)"""

_LONG = f"""{_MEASURED},
  l AS (SELECT 'q_len' AS measure, CAST(q_len AS DOUBLE) AS v FROM m
        UNION ALL SELECT 'a_len', CAST(a_len AS DOUBLE) FROM m)"""

IQR_FENCES_SQL = f"""
WITH {_LONG},
  q AS (SELECT measure, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM l GROUP BY measure)
SELECT measure, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
"""

LENGTH_DESCRIBE_SQL = f"""
WITH {_LONG}
SELECT measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l GROUP BY measure
"""

LENGTH_HISTOGRAM_SQL = f"""
WITH {_LONG},
  s0 AS (SELECT measure, min(v) AS lo0, max(v) AS hi0 FROM l GROUP BY measure),
  s AS (SELECT measure, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
               CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM s0),
  w AS (SELECT measure, lo, (hi - lo) / 30 AS w FROM s),
  b AS (SELECT l.measure, least(29, CAST(floor((v - lo) / w) AS INTEGER)) AS bin FROM l JOIN w USING (measure)),
  g AS (SELECT measure, lo, w, CAST(range AS INTEGER) AS bin FROM w, range(30))
SELECT g.measure, g.bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper,
       (SELECT count(*) FROM b WHERE b.measure = g.measure AND b.bin = g.bin) AS count
FROM g
"""

LENGTH_DENSITY_SQL = f"""
WITH {_LONG},
  s AS (SELECT measure, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM l GROUP BY measure
        HAVING count(*) >= 2 AND stddev_samp(v) > 0),
  p AS (SELECT measure, n, lo, hi, sd * pow(n, -0.2) AS h, CAST(range AS INTEGER) AS point,
               lo + range * (hi - lo) / 199 AS x FROM s, range(200)),
  d AS (SELECT p.measure, point, x, n, lo, hi, h,
               sum(exp(-pow(x - v, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
        FROM p JOIN l USING (measure) GROUP BY p.measure, point, x, n, lo, hi, h)
SELECT measure, point, x, density, density * n * (hi - lo) / 30 AS scaled FROM d
"""

LENGTH_BOX_SUMMARY_SQL = f"""
WITH {_LONG},
  f AS (SELECT measure, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM l GROUP BY measure),
  st AS (SELECT 'raw' AS stage, measure, v FROM l
         UNION ALL SELECT 'clipped', l.measure, {sql_clamp('v', 'q1 - 1.5 * (q3 - q1)', 'q3 + 1.5 * (q3 - q1)')}
         FROM l JOIN f USING (measure)),
  q AS (SELECT stage, measure, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
               quantile_cont(v, 0.75) AS q3 FROM st GROUP BY ALL),
  k AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT k.stage, k.measure, q1, median, q3, min(v) FILTER (WHERE v >= lo) AS whisker_low,
       max(v) FILTER (WHERE v <= hi) AS whisker_high, count(*) FILTER (WHERE v < lo OR v > hi) AS n_outliers
FROM st JOIN k USING (stage, measure) GROUP BY k.stage, k.measure, q1, median, q3
"""

LONGEST_ROWS_SQL = f"""
WITH {_MEASURED}
SELECT * FROM (SELECT 'q_len' AS measure, row_id, question, answer, q_len, a_len FROM m
               ORDER BY q_len DESC, row_id LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'a_len', row_id, question, answer, q_len, a_len FROM m ORDER BY a_len DESC, row_id LIMIT 1)
"""

FIRST_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_id) - 1 AS INTEGER) AS position, *
FROM (SELECT * FROM qa_raw ORDER BY row_id LIMIT 5)
"""

TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, 7 AS n_columns FROM qa_raw"

COLUMN_PROFILE_SQL = """
SELECT 1 AS position, 'row_id' AS column_name, 'bigint' AS data_type, count(row_id) AS non_null FROM qa_raw
UNION ALL SELECT 2, 'question', 'string', count(question) FROM qa_raw
UNION ALL SELECT 3, 'answer', 'string', count(answer) FROM qa_raw
UNION ALL SELECT 4, 'source', 'string', count(source) FROM qa_raw
UNION ALL SELECT 5, 'topic', 'string', count(topic) FROM qa_raw
UNION ALL SELECT 6, 'lang', 'string', count(lang) FROM qa_raw
UNION ALL SELECT 7, 'crawled_at', 'timestamp', count(crawled_at) FROM qa_raw
"""


def _nulls(table: str, cols: list[str], floats: tuple[str, ...] = ()) -> str:
    parts = []
    for c in cols:
        missing = f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c}))" if c in floats else \
            f"count(*) FILTER (WHERE {c} IS NULL)"
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                     f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, {missing} AS missing FROM {table}")
    return "\nUNION ALL ".join(parts)


NULL_COUNTS_SQL = (
    _nulls("qa_raw", ["row_id", "question", "answer", "source", "topic", "lang", "crawled_at"])
    + "\nUNION ALL "
    + _nulls("train_logs", ["run_id", "step", "epoch", "loss", "eval_loss", "learning_rate", "grad_norm", "logged_at"],
             ("epoch", "loss", "eval_loss", "learning_rate", "grad_norm"))
)

DUPLICATE_QUESTION_GROUPS_SQL = """
SELECT row_id, question, answer, copies FROM
  (SELECT row_id, question, answer, count(*) OVER (PARTITION BY question) AS copies FROM qa_raw)
WHERE copies > 1
"""

KEEP_LONG_ANSWERS_SQL = f"""
SELECT row_id, answer, {words('answer')} AS a_words FROM qa_raw WHERE {words('answer')} > 3
"""

WORD_COUNTS_SQL = f"SELECT row_id, {words('question')} AS q_words, {words('answer')} AS a_words FROM qa_raw"

IQR_CLIP_TRANSFER_SQL = f"""
WITH w AS (SELECT row_id, crawled_at, {words('answer')} AS a_words FROM qa_raw WHERE answer IS NOT NULL),
  f AS (SELECT quantile_cont(a_words, 0.25) AS q1, quantile_cont(a_words, 0.75) AS q3 FROM w
        WHERE crawled_at < TIMESTAMP '2025-01-01')
SELECT row_id, a_words, {sql_clamp('a_words', 'q1 - 1.5 * (q3 - q1)', 'q3 + 1.5 * (q3 - q1)')} AS a_len
FROM w, f WHERE crawled_at >= TIMESTAMP '2025-01-01'
"""

STRIP_HTML_TAGS_SQL = f"SELECT row_id, {untag('question')} AS question, {untag('answer')} AS answer FROM qa_raw"
LINE_FEEDS_TO_SPACE_SQL = f"SELECT row_id, {lf('question')} AS question, {lf('answer')} AS answer FROM qa_raw"
TRIM_UNICODE_SPACE_SQL = f"SELECT row_id, {strip('question')} AS question, {strip('answer')} AS answer FROM qa_raw"


def _c(x):
    return strip(lf(untag(x)))


CLEAN_TEXT_COLUMNS_SQL = f"""
SELECT row_id, {_c('question')} AS question, {_c('answer')} AS answer, {_c('source')} AS source,
       {_c('topic')} AS topic, {_c('lang')} AS lang, crawled_at FROM qa_raw
"""


def _ts_text(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL ELSE strftime({c}, '%Y-%m-%d %H:%M:%S') || "
            f"CASE WHEN microsecond({c}) % 1000000 <> 0 THEN '.' || "
            f"rtrim(lpad(CAST(microsecond({c}) % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END END")


QA_LOAD_STRINGS_SQL = f"""
SELECT row_id, question, answer, source, topic, lang, {_ts_text('crawled_at')} AS crawled_at FROM qa_raw
"""

STRINGIFY_TIME_COLUMNS_SQL = f"""
SELECT request_id, prompt_id, user_input, max_new_tokens, temperature, top_p,
       {_ts_text('requested_at')} AS requested_at FROM gen_requests
"""


LOG_VALUE_DESCRIBE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS measure, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS p25, "
    f"quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max FROM (SELECT {c} AS x FROM train_logs WHERE NOT isnan({c}))"
    for c in LOG_VALUES)
