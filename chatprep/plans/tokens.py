"""Token-level queries over tokenized chat examples and raw answers.

Tokenized examples use this id layout: ids below 50000 are ordinary tokens; 50000 begins the text,
50003 ends a turn, 50004 pads; a turn header is 50001, role, 50002 with role 50010 (system), 50011
(user) or 50012 (assistant).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatprep.functions.labels import contains_marker, count_labelled, response_labels
from chatprep.operators.packing import pack_best_fit, pack_concat
from chatprep.operators.tokens import TokenizerSpec, detokenize, fast_plain_tokenizer, plain_tokenizer, tokenize, truncation_report
from chatprep.sources.tables import read_table

# Ids of the tokenized-example layout (see the module docstring).
BEGIN_ID = 50000
HEADER_START_ID = 50001
HEADER_END_ID = 50002
TURN_END_ID = 50003
PAD_ID = 50004
SYSTEM_ROLE_ID, USER_ROLE_ID, ASSISTANT_ROLE_ID = 50010, 50011, 50012
USER_HEADER = (HEADER_START_ID, USER_ROLE_ID, HEADER_END_ID)
ASSISTANT_HEADER = (HEADER_START_ID, ASSISTANT_ROLE_ID, HEADER_END_ID)
FIRST_SPECIAL_ID = 50000
MAX_LEN = 1024


def _examples(spark, table_dir):
    return read_table(spark, table_dir, "token_examples")


def label_examples(df: DataFrame, max_len: int | None = None) -> DataFrame:
    """Add reply-only ``labels`` and ``n_label_tokens``; ids are first cut to ``max_len`` if given."""
    ids = F.col("input_ids")
    if max_len is not None:
        df = df.withColumn("input_ids", F.slice(ids, 1, max_len))
    labels = response_labels(F.col("input_ids"), USER_HEADER, ASSISTANT_HEADER, PAD_ID)
    return df.withColumn("labels", labels).withColumn(
        "n_label_tokens", F.when(F.col("labels").isNotNull(), count_labelled(F.col("labels"))))


def tokenize_answers(spark: SparkSession, table_dir: str, spec: TokenizerSpec | None = None) -> DataFrame:
    """Every raw answer as token ids (cut at 1,024) with mask, full length and truncation flag."""
    qa = read_table(spark, table_dir, "qa_raw").select("row_id", "answer")
    out = tokenize(qa, "answer", spec or fast_plain_tokenizer(), MAX_LEN)
    return out.select("row_id", "input_ids", "attention_mask", "n_tokens", "truncated")


def detokenize_ids(spark: SparkSession, table_dir: str, spec: TokenizerSpec | None = None) -> DataFrame:
    """Example ids decoded back to text, special ids (50000 and above) skipped."""
    ex = _examples(spark, table_dir).select("example_id", "input_ids")
    return detokenize(ex, "input_ids", spec or plain_tokenizer(), FIRST_SPECIAL_ID).select("example_id", "text")


def truncation_report_query(spark: SparkSession, table_dir: str) -> DataFrame:
    return truncation_report(_examples(spark, table_dir), "input_ids", "split", MAX_LEN)


def mask_response_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """Labels that keep only assistant reply ids (the reply's end-of-turn included), -100 elsewhere."""
    return label_examples(_examples(spark, table_dir)).select("example_id", "split", "labels", "n_label_tokens")


def unlabeled_examples(spark: SparkSession, table_dir: str) -> DataFrame:
    """Examples left without any label after the 1,024 cut and reply-only masking."""
    ex = label_examples(_examples(spark, table_dir).filter(F.col("input_ids").isNotNull()), MAX_LEN)
    return ex.filter(F.col("n_label_tokens") == 0).select(
        "example_id", "split", F.size("input_ids").cast("int").alias("n_ids"),
        contains_marker(F.col("input_ids"), ASSISTANT_HEADER).alias("has_assistant_header"))


def pack_best_fit_query(spark: SparkSession, table_dir: str) -> DataFrame:
    return pack_best_fit(_examples(spark, table_dir), MAX_LEN).select("split", "example_ids", "input_ids", "n_tokens")


def pack_concat_query(spark: SparkSession, table_dir: str) -> DataFrame:
    return pack_concat(_examples(spark, table_dir), MAX_LEN)


def pack_masked_best_fit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cut, label reply tokens, then pack ids and labels together (best fit decreasing)."""
    ex = _examples(spark, table_dir).filter(F.col("input_ids").isNotNull() & (F.size("input_ids") > 0))
    labelled = label_examples(ex, MAX_LEN)
    return pack_best_fit(labelled, MAX_LEN, labels_col="labels").select(
        "split", "example_ids", "input_ids", "labels", "n_tokens")


# --- reference SQL -------------------------------------------------------------------------------

TRUNCATION_REPORT_SQL = """
SELECT split, count(*) AS n_examples, count(*) FILTER (WHERE len(input_ids) > 1024) AS n_over,
       CAST(sum(len(input_ids)) AS BIGINT) AS total_ids, CAST(sum(greatest(len(input_ids) - 1024, 0)) AS BIGINT) AS ids_lost,
       CAST(max(len(input_ids)) AS INTEGER) AS max_len
FROM token_examples WHERE input_ids IS NOT NULL GROUP BY split
"""

PACK_CONCAT_SQL = """
WITH t AS (SELECT split, example_id, unnest(input_ids) AS id, generate_subscripts(input_ids, 1) AS pos
           FROM token_examples WHERE input_ids IS NOT NULL),
  o AS (SELECT split, id, row_number() OVER (PARTITION BY split ORDER BY example_id, pos) - 1 AS g FROM t)
SELECT split, CAST(g // 1024 AS INTEGER) AS pack_index, list(id ORDER BY g) AS input_ids,
       CAST(count(*) AS INTEGER) AS n_tokens
FROM o GROUP BY split, g // 1024
"""


def packing_summary(examples: DataFrame, packs: DataFrame, max_len: int = MAX_LEN) -> DataFrame:
    """Per split: examples, packs, tokens kept after the cut, the fill of packed sequences and of one
    padded sequence per example, and how many sequences packing saves."""
    ex = (examples.filter(F.col("input_ids").isNotNull() & (F.size("input_ids") > 0))
          .groupBy("split").agg(F.count(F.lit(1)).alias("n_examples"),
                                F.sum(F.least(F.size("input_ids"), F.lit(max_len))).alias("n_tokens")))
    pk = packs.groupBy("split").agg(F.count(F.lit(1)).alias("n_packs"))
    return ex.join(pk, "split").select(
        "split", F.col("n_examples").cast("bigint"), F.col("n_packs").cast("bigint"), F.col("n_tokens").cast("bigint"),
        (F.col("n_tokens") / (F.col("n_packs") * max_len)).alias("pack_fill"),
        (F.col("n_tokens") / (F.col("n_examples") * max_len)).alias("padded_fill"),
        (F.col("n_examples") - F.col("n_packs")).cast("bigint").alias("sequences_saved"))


def packing_efficiency(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much best-fit packing at 1,024 ids saves over padding every example to its own sequence."""
    ex = _examples(spark, table_dir)
    return packing_summary(ex, pack_best_fit(ex, MAX_LEN), MAX_LEN)
