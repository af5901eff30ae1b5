"""Preparing the question/answer table for training.

* :func:`prepare_qa` - the preparation order: drop incomplete rows, keep the first row per
  exact question, clean texts (tags, line feeds, ends), count words, clamp lengths into box-plot
  fences fitted on the de-duplicated rows, keep answers over three words.
* :func:`prepare_qa_exploratory` - the exploratory order: de-duplicate (nulls kept, one
  group), measure raw lengths (a null counts one word), clamp, keep answers over three words, then
  strip answer tags and delete line feeds.
* :func:`row_disposition` - why each raw row is kept or dropped by :func:`prepare_qa`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatprep.functions.text import WS_CLASS, clean, replace_newlines, strip_space, strip_tags, word_count
from chatprep.operators.packing import prefix_before
from chatprep.operators.profile import IqrClipper
from chatprep.operators.rows import dedup_first, drop_incomplete, first_ids
from chatprep.plans.sqltext import WS as WS_CLASS_SQL, clamp, clean as sql_clean, lf, strip, untag, words
from chatprep.session import fresh_dir
from chatprep.sources.tables import materialize, read_parquet, read_table, table_path

LENGTHS = ["q_len", "a_len"]


def measure_clean(df: DataFrame, question: str = "question", answer: str = "answer") -> DataFrame:
    """Clean both texts and add their word counts ``q_len`` and ``a_len``."""
    cleaned = df.withColumns({question: clean(question), answer: clean(answer)})
    return cleaned.withColumns({"q_len": word_count(question), "a_len": word_count(answer)})


def prepare_qa(df: DataFrame, id_col: str = "row_id", question: str = "question", answer: str = "answer",
               min_answer_words: float = 3, whisker: float = 1.5, carry: Sequence[str] = ()) -> DataFrame:
    """Pairs fit for training: ``id, question, answer, q_len, a_len`` (lengths clamped, as double), and
    the columns named in ``carry`` unchanged."""
    base = df.select(id_col, question, answer, *carry)
    deduped = dedup_first(drop_incomplete(base, [question, answer]), question, id_col)
    # Written once: the fences and the filter both read the cleaned, measured rows, and the text
    # cleaning is the expensive part of the job.
    measured = materialize(df.sparkSession, measure_clean(deduped, question, answer), "qa-measured")
    clipped = IqrClipper(LENGTHS, whisker).fit_transform(measured)
    return clipped.filter(F.col("a_len") > min_answer_words)


def measure_raw(df: DataFrame, id_col: str = "row_id", question: str = "question",
                answer: str = "answer", written: bool = False, texts: bool = True) -> DataFrame:
    """First row per exact raw question (null questions one group) with raw word counts; a null
    text counts as one word, as ``len(str(None).split())`` does.

    With ``written`` the rows are materialized once, for jobs that read them more than once (fit
    fences, then clamp and filter); without ``texts`` only the id and the two lengths are kept.
    """
    deduped = dedup_first(df.select(id_col, question, answer), question, id_col)
    measured = deduped.withColumns({
        "q_len": F.coalesce(word_count(question), F.lit(1).cast("bigint")),
        "a_len": F.coalesce(word_count(answer), F.lit(1).cast("bigint")),
    })
    if not texts:
        measured = measured.select(id_col, *LENGTHS)
    return materialize(df.sparkSession, measured, "qa-measured-raw") if written else measured


def clip_raw(measured: DataFrame, whisker: float = 1.5) -> DataFrame:
    return IqrClipper(LENGTHS, whisker).fit_transform(measured)


def prepare_qa_exploratory(df: DataFrame, id_col: str = "row_id", question: str = "question",
                           answer: str = "answer", min_answer_words: float = 3) -> DataFrame:
    """The exploratory cleaning order; lengths are measured before cleaning and not again."""
    kept = clip_raw(measure_raw(df, id_col, question, answer, written=True)).filter(F.col("a_len") > min_answer_words)
    return kept.select(
        id_col,
        strip_space(replace_newlines(question, "")).alias(question),
        strip_space(replace_newlines(strip_tags(answer), "")).alias(answer),
        "q_len", "a_len",
    )


def row_disposition(df: DataFrame, id_col: str = "row_id", question: str = "question", answer: str = "answer",
                    min_answer_words: float = 3) -> DataFrame:
    """Every input row with ``reason``: 'null_field', 'duplicate_question', 'short_answer' or 'kept'.

    The rows marked 'kept' are exactly those of :func:`prepare_qa`.
    """
    complete = drop_incomplete(df.select(id_col, question, answer), [question, answer])
    firsts = first_ids(complete, question, id_col).select(id_col)
    deduped = complete.join(firsts, id_col, "left_semi")
    measured = materialize(df.sparkSession, measure_clean(deduped, question, answer).select(id_col, *LENGTHS),
                           "qa-measured-lengths")
    clipped = IqrClipper(LENGTHS).fit_transform(measured)
    flags = clipped.select(id_col, (F.col("a_len") > min_answer_words).alias("_kept"))
    reason = (F.when(F.col(question).isNull() | F.col(answer).isNull(), F.lit("null_field"))
              .when(F.col("_kept").isNull(), F.lit("duplicate_question"))
              .when(~F.col("_kept"), F.lit("short_answer"))
              .otherwise(F.lit("kept")))
    return df.join(flags, id_col, "left").withColumn("reason", reason).drop("_kept")


STAGES = [(1, "loaded"), (2, "complete"), (3, "deduplicated"), (4, "kept")]


def stage_counts(disposition: DataFrame) -> DataFrame:
    """Row counts after each preparation stage, from one pass over the disposition."""
    r = F.col("reason")
    counts = disposition.agg(
        F.count(F.lit(1)).alias("s1"),
        F.count_if(r != "null_field").alias("s2"),
        F.count_if(r.isin("short_answer", "kept")).alias("s3"),
        F.count_if(r == "kept").alias("s4"),
    )
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(i).cast("int").alias("stage_order"), F.lit(name).alias("stage"),
                 F.col(f"s{i}").cast("bigint").alias("n_rows")) for i, name in STAGES])))


# --- queries -----------------------------------------------------------------------------------


def qa_prepare(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairs fit for training, cleaned, measured and length-filtered (the preparation job)."""
    return prepare_qa(read_table(spark, table_dir, "qa_raw"))


def qa_prepare_exploratory(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairs cleaned in the exploratory order."""
    return prepare_qa_exploratory(read_table(spark, table_dir, "qa_raw"))


def cleaning_stage_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows loaded, complete, de-duplicated and kept by the preparation job."""
    return stage_counts(row_disposition(read_table(spark, table_dir, "qa_raw")))


def disposition_job(spark: SparkSession, input_path: str, quarantine_path: str) -> DataFrame:
    """Account for every raw row and write the dropped ones, all columns plus ``reason``, to the new
    quarantine table. Returns ``row_id, reason`` for every row."""
    # The measured lengths inside row_disposition are written once, so both uses below are cheap.
    disposition = row_disposition(read_parquet(spark, input_path))
    disposition.filter(F.col("reason") != "kept").write.parquet(quarantine_path)
    return disposition.select("row_id", "reason")


def qa_row_disposition(spark: SparkSession, table_dir: str) -> DataFrame:
    """Why each raw row is kept or dropped; dropped rows go to a quarantine table."""
    return disposition_job(spark, table_path(table_dir, "qa_raw"), fresh_dir(spark, "qa-quarantine"))


def iqr_clip_lengths(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw word counts of the first row per question, clamped into their box-plot fences."""
    return clip_raw(measure_raw(read_table(spark, table_dir, "qa_raw"), written=True, texts=False))


def short_answers_listing(spark: SparkSession, table_dir: str) -> DataFrame:
    """Answers whose clamped raw length is below three words, for inspection."""
    clipped = clip_raw(measure_raw(read_table(spark, table_dir, "qa_raw"), written=True))
    return clipped.filter(F.col("a_len") < 3).select("row_id", "question", "answer", "a_len")


def dedup_first_question(spark: SparkSession, table_dir: str) -> DataFrame:
    """The first row (smallest row_id) of every distinct raw question, unchanged."""
    return dedup_first(read_table(spark, table_dir, "qa_raw"), "question", "row_id")


def drop_incomplete_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw rows without a null in any column."""
    return drop_incomplete(read_table(spark, table_dir, "qa_raw"))


# --- reference SQL -------------------------------------------------------------------------------

_DEDUP = "SELECT * FROM qa_raw QUALIFY row_number() OVER (PARTITION BY question ORDER BY row_id) = 1"

_RAW_MEASURED = f"""
  m AS (SELECT row_id, question, answer, coalesce({words('question')}, 1) AS q_len,
               coalesce({words('answer')}, 1) AS a_len FROM ({_DEDUP})),
  f AS (SELECT quantile_cont(q_len, 0.25) AS q1, quantile_cont(q_len, 0.75) AS q3,
               quantile_cont(a_len, 0.25) AS a1, quantile_cont(a_len, 0.75) AS a3 FROM m),
  c AS (SELECT row_id, question, answer,
               {clamp('q_len', 'q1 - 1.5 * (q3 - q1)', 'q3 + 1.5 * (q3 - q1)')} AS q_len,
               {clamp('a_len', 'a1 - 1.5 * (a3 - a1)', 'a3 + 1.5 * (a3 - a1)')} AS a_len FROM m, f)"""

QA_PREPARE_SQL = f"""
WITH d AS (SELECT row_id, question, answer FROM qa_raw WHERE question IS NOT NULL AND answer IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY question ORDER BY row_id) = 1),
  m AS (SELECT row_id, {sql_clean('question')} AS question, {sql_clean('answer')} AS answer FROM d),
  w AS (SELECT *, {words('question')} AS q_len, {words('answer')} AS a_len FROM m),
  f AS (SELECT quantile_cont(q_len, 0.25) AS q1, quantile_cont(q_len, 0.75) AS q3,
               quantile_cont(a_len, 0.25) AS a1, quantile_cont(a_len, 0.75) AS a3 FROM w),
  c AS (SELECT row_id, question, answer,
               {clamp('q_len', 'q1 - 1.5 * (q3 - q1)', 'q3 + 1.5 * (q3 - q1)')} AS q_len,
               {clamp('a_len', 'a1 - 1.5 * (a3 - a1)', 'a3 + 1.5 * (a3 - a1)')} AS a_len FROM w, f)
SELECT * FROM c WHERE a_len > 3
"""

QA_PREPARE_EXPLORATORY_SQL = f"""
WITH {_RAW_MEASURED}
SELECT row_id, {strip(lf('question', ''))} AS question, {strip(lf(untag('answer'), ''))} AS answer, q_len, a_len
FROM c WHERE a_len > 3
"""

IQR_CLIP_LENGTHS_SQL = f"WITH {_RAW_MEASURED} SELECT row_id, q_len, a_len FROM c"

SHORT_ANSWERS_LISTING_SQL = f"WITH {_RAW_MEASURED} SELECT row_id, question, answer, a_len FROM c WHERE a_len < 3"

DEDUP_FIRST_QUESTION_SQL = _DEDUP

DROP_INCOMPLETE_ROWS_SQL = """
SELECT * FROM qa_raw WHERE row_id IS NOT NULL AND question IS NOT NULL AND answer IS NOT NULL
  AND source IS NOT NULL AND topic IS NOT NULL AND lang IS NOT NULL AND crawled_at IS NOT NULL
"""

CLEANING_STAGE_COUNTS_SQL = f"""
WITH p AS ({QA_PREPARE_SQL})
SELECT 1 AS stage_order, 'loaded' AS stage, (SELECT count(*) FROM qa_raw) AS n_rows
UNION ALL SELECT 2, 'complete', (SELECT count(*) FROM qa_raw WHERE question IS NOT NULL AND answer IS NOT NULL)
UNION ALL SELECT 3, 'deduplicated', (SELECT count(DISTINCT question) FROM qa_raw WHERE answer IS NOT NULL)
UNION ALL SELECT 4, 'kept', (SELECT count(*) FROM p)
"""

QA_ROW_DISPOSITION_SQL = f"""
WITH p AS ({QA_PREPARE_SQL}),
  f AS (SELECT row_id FROM qa_raw WHERE question IS NOT NULL AND answer IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY question ORDER BY row_id) = 1)
SELECT row_id, CASE WHEN question IS NULL OR answer IS NULL THEN 'null_field'
                    WHEN row_id NOT IN (SELECT row_id FROM f) THEN 'duplicate_question'
                    WHEN row_id NOT IN (SELECT row_id FROM p) THEN 'short_answer' ELSE 'kept' END AS reason
FROM qa_raw
"""


# --- per-source and per-label reports -----------------------------------------------------------


def source_summary(disposition: DataFrame, source: str = "source") -> DataFrame:
    """Per source (null sources one group): rows and how many are kept or dropped for each reason."""
    r = F.col("reason")
    return disposition.groupBy(source).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(r == "kept").alias("kept"),
        F.count_if(r == "null_field").alias("null_field"),
        F.count_if(r == "duplicate_question").alias("duplicate_question"),
        F.count_if(r == "short_answer").alias("short_answer"),
    ).withColumn("kept_share", F.col("kept") / F.col("n_rows"))


def source_disposition_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which scraping sources yield pairs fit for training, and why their other rows are dropped."""
    return source_summary(row_disposition(read_table(spark, table_dir, "qa_raw")))


def label_variants(df: DataFrame, col: str) -> DataFrame:
    """Labels that are equal after case folding, trimming and collapsing inner whitespace, but are
    spelled in more than one way: ``normalized, <col>, n_rows, n_variants``."""
    norm = F.lower(F.regexp_replace(strip_space(col), f"[{WS_CLASS}]+", " "))
    counted = (df.filter(F.col(col).isNotNull()).groupBy(norm.alias("normalized"), F.col(col))
               .agg(F.count(F.lit(1)).alias("n_rows")))
    variants = counted.groupBy("normalized").agg(F.count(F.lit(1)).alias("n_variants")).filter(
        F.col("n_variants") > 1)
    return counted.join(variants, "normalized").select("normalized", col, "n_rows", "n_variants")


def topic_label_variants(spark: SparkSession, table_dir: str) -> DataFrame:
    """Topic labels that differ only in case or spacing, with their row counts."""
    return label_variants(read_table(spark, table_dir, "qa_raw"), "topic")


SOURCE_DISPOSITION_SUMMARY_SQL = f"""
WITH d AS ({QA_ROW_DISPOSITION_SQL}), j AS (SELECT q.source, d.reason FROM qa_raw q JOIN d USING (row_id))
SELECT source, count(*) AS n_rows, count(*) FILTER (WHERE reason = 'kept') AS kept,
       count(*) FILTER (WHERE reason = 'null_field') AS null_field,
       count(*) FILTER (WHERE reason = 'duplicate_question') AS duplicate_question,
       count(*) FILTER (WHERE reason = 'short_answer') AS short_answer,
       count(*) FILTER (WHERE reason = 'kept') / count(*) AS kept_share
FROM j GROUP BY source
"""

TOPIC_LABEL_VARIANTS_SQL = f"""
WITH c AS (SELECT lower(regexp_replace({strip('topic')}, '[{WS_CLASS_SQL}]+', ' ', 'g')) AS normalized, topic,
                  count(*) AS n_rows FROM qa_raw WHERE topic IS NOT NULL GROUP BY ALL),
  v AS (SELECT normalized, count(*) AS n_variants FROM c GROUP BY normalized HAVING count(*) > 1)
SELECT normalized, topic, n_rows, n_variants FROM c JOIN v USING (normalized)
"""


def late_rows(df: DataFrame, id_col: str = "row_id", time_col: str = "crawled_at") -> DataFrame:
    """Rows ingested late: their ``time_col`` is older than that of some row with a smaller id.
    Returns ``id, time, newest_earlier`` (the latest time among rows ingested before)."""
    rows = df.select(id_col, time_col, F.lit(0).alias("_all"))
    walked = prefix_before(rows, "_all", id_col, time_col, "newest_earlier", "max")
    return walked.filter(F.col(time_col) < F.col("newest_earlier")).select(id_col, time_col, "newest_earlier")


def late_ingest_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairs crawled before some pair that was ingested earlier, which incremental merges must expect."""
    return late_rows(read_table(spark, table_dir, "qa_raw"))


LATE_INGEST_ROWS_SQL = """
SELECT row_id, crawled_at, newest_earlier FROM (
  SELECT row_id, crawled_at,
         max(crawled_at) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_earlier
  FROM qa_raw) WHERE crawled_at < newest_earlier
"""


# Markup and characters the preparation cleaning leaves in place, one pattern per kind.
LEFTOVER_PATTERNS = {
    "html_entity": r"&(#[0-9]+|#x[0-9a-fA-F]+|[a-zA-Z]+);",
    "angle_bracket": r"[<>]",
    "carriage_return": r"\r",
    "zero_width": r"[\x{200B}-\x{200D}\x{FEFF}]",
    "combining_mark": r"[\x{0300}-\x{036F}]",
}


def leftovers(prepared: DataFrame, cols=("question", "answer")) -> DataFrame:
    """Per text column and kind: how many prepared rows still contain that markup or character."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        for kind, pattern in LEFTOVER_PATTERNS.items():
            aggs.append(F.count_if(F.col(c).rlike(pattern)).alias(f"{c}__{kind}"))
    counts = prepared.agg(*aggs)
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("kind"),
                 F.col(f"{c}__{kind}").cast("bigint").alias("n_rows"), F.col("_n").cast("bigint").alias("n_prepared"))
        for c in cols for kind in LEFTOVER_PATTERNS])))


def cleaning_leftovers(spark: SparkSession, table_dir: str) -> DataFrame:
    """What the preparation cleaning leaves in the texts it keeps: entities, stray angle brackets, CR,
    zero-width characters and decomposed accents, counted per column."""
    return leftovers(qa_prepare(spark, table_dir))


def _leftover_sql() -> str:
    parts = []
    for c in ("question", "answer"):
        for kind, pattern in LEFTOVER_PATTERNS.items():
            parts.append(f"SELECT '{c}' AS column_name, '{kind}' AS kind, "
                         f"count(*) FILTER (WHERE regexp_matches({c}, '{pattern}')) AS n_rows, count(*) AS n_prepared FROM p")
    return "\nUNION ALL ".join(parts)


CLEANING_LEFTOVERS_SQL = f"""
WITH p AS ({QA_PREPARE_SQL})
{_leftover_sql()}
"""
