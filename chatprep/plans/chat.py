"""Chat formatting of pairs and requests, and cutting replies out of decoded model outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatprep.functions.chat import (extract_reply_last, extract_reply_second, marker_count, render_chat,
                                     to_messages)
from chatprep.operators.rows import row_at
from chatprep.plans.sqltext import strip
from chatprep.sources.tables import read_table

DEFAULT_MAX_NEW_TOKENS = 512
DEFAULT_TEMPERATURE = 0.7
DEFAULT_TOP_P = 0.9


def system_prompt(spark: SparkSession, table_dir: str, prompt_id: int) -> str | None:
    """The content of one system instruction, looked up by its unique id (a single value)."""
    rows = (read_table(spark, table_dir, "system_prompts").filter(F.col("prompt_id") == prompt_id)
            .select("content").limit(1).collect())
    return rows[0]["content"] if rows else None


def render_pairs(df: DataFrame, system: str | None, question: str = "question", answer: str = "answer") -> DataFrame:
    """Add ``text``: the pair rendered with the system instruction first."""
    return df.withColumn("text", render_chat([("system", F.lit(system)), ("user", F.col(question)),
                                              ("assistant", F.col(answer))]))


def with_system_content(requests: DataFrame, prompts: DataFrame) -> DataFrame:
    """Attach each request's system content ('' when it names no prompt) by a join on prompt_id.

    The instruction table is a small dimension; the planner broadcasts it when its size allows.
    """
    p = prompts.select(F.col("prompt_id").alias("_pid"), F.col("content").alias("_system"))
    joined = requests.join(p, requests["prompt_id"] == p["_pid"], "left").drop("_pid")
    return joined.withColumn("_system", F.when(F.col("prompt_id").isNull(), F.lit("")).otherwise(F.col("_system")))


def render_requests(requests: DataFrame, prompts: DataFrame) -> DataFrame:
    """Add ``prompt``: system and user turns plus an open assistant header."""
    return with_system_content(requests, prompts).withColumn(
        "prompt", render_chat([("system", F.col("_system")), ("user", F.col("user_input"))],
                              generation_prompt=True)).drop("_system")


def effective_settings(requests: DataFrame) -> DataFrame:
    """Sampling settings with the defaults (512 new tokens, temperature 0.7, top-p 0.9) where null."""
    return requests.withColumns({
        "max_new_tokens": F.coalesce(F.col("max_new_tokens"), F.lit(DEFAULT_MAX_NEW_TOKENS)).cast("int"),
        "temperature": F.coalesce(F.col("temperature"), F.lit(DEFAULT_TEMPERATURE)).cast("double"),
        "top_p": F.coalesce(F.col("top_p"), F.lit(DEFAULT_TOP_P)).cast("double"),
    })


def latest_outputs(outputs: DataFrame) -> DataFrame:
    """Per (request, model) the output with the latest ``sampled_at``, ties to the larger output_id."""
    rec = F.struct("sampled_at", "output_id", "decoded_text", "n_new_tokens")
    return (outputs.groupBy("request_id", "model_tag").agg(F.max(rec).alias("_o"))
            .select("request_id", "model_tag", "_o.output_id", "_o.decoded_text", "_o.n_new_tokens"))


# --- queries -----------------------------------------------------------------------------------


def build_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every pair as [system (instruction 1), user, assistant] messages, verbatim."""
    system = system_prompt(spark, table_dir, 1)
    qa = read_table(spark, table_dir, "qa_raw")
    return qa.select("row_id", to_messages(F.lit(system), F.col("question"), F.col("answer")).alias("messages"))


def render_chat_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every pair as one training text, instruction 2 as the system turn."""
    system = system_prompt(spark, table_dir, 2)
    return render_pairs(read_table(spark, table_dir, "qa_raw"), system).select("row_id", "text")


def rendered_row_at(spark: SparkSession, table_dir: str, position: int = 3) -> DataFrame:
    """The rendered text of the complete pair at a fixed position in row-id order."""
    system = system_prompt(spark, table_dir, 2)
    qa = read_table(spark, table_dir, "qa_raw").select("row_id", "question", "answer").na.drop(
        subset=["question", "answer"])
    return render_pairs(row_at(qa, position, "row_id"), system).select("row_id", "text")


def render_generation_prompt(spark: SparkSession, table_dir: str) -> DataFrame:
    reqs = read_table(spark, table_dir, "gen_requests")
    return render_requests(reqs, read_table(spark, table_dir, "system_prompts")).select("request_id", "prompt")


def generation_requests_prepared(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each request's rendered prompt and effective sampling settings."""
    reqs = effective_settings(read_table(spark, table_dir, "gen_requests"))
    return render_requests(reqs, read_table(spark, table_dir, "system_prompts")).select(
        "request_id", "prompt", "max_new_tokens", "temperature", "top_p")


def extract_reply_last_query(spark: SparkSession, table_dir: str) -> DataFrame:
    out = read_table(spark, table_dir, "decoded_outputs")
    return out.select("output_id", "request_id", "model_tag", extract_reply_last("decoded_text").alias("reply"))


def extract_reply_second_query(spark: SparkSession, table_dir: str) -> DataFrame:
    out = read_table(spark, table_dir, "decoded_outputs")
    return out.select("output_id", extract_reply_second("decoded_text").alias("reply"))


def ambiguous_reply_markers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Outputs where the marker occurs twice or more, with both cuts side by side."""
    out = read_table(spark, table_dir, "decoded_outputs").withColumn("markers", marker_count("decoded_text"))
    return out.filter(F.col("markers") >= 2).select(
        "output_id", "model_tag", "markers", extract_reply_last("decoded_text").alias("reply_last"),
        extract_reply_second("decoded_text").alias("reply_second"))


def before_after_replies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per request with outputs: the latest base-model reply beside the latest tuned-model reply."""
    latest = latest_outputs(read_table(spark, table_dir, "decoded_outputs"))
    replies = latest.groupBy("request_id").agg(
        F.max(F.when(F.col("model_tag") == "base", F.struct(extract_reply_last("decoded_text").alias("r"))))
        .alias("_b"),
        F.max(F.when(F.col("model_tag") == "tuned", F.struct(extract_reply_last("decoded_text").alias("r"))))
        .alias("_t"))
    reqs = read_table(spark, table_dir, "gen_requests").select("request_id", "user_input")
    return replies.join(reqs, "request_id", "left").select(
        "request_id", "user_input", F.col("_b.r").alias("base_reply"), F.col("_t.r").alias("tuned_reply"))


# --- reference SQL -------------------------------------------------------------------------------


def _turn(role: str, content: str) -> str:
    return f"'<|start_header_id|>{role}<|end_header_id|>' || chr(10) || chr(10) || {strip(content)} || '<|eot_id|>'"


RENDER_CHAT_TEXT_SQL = f"""
SELECT row_id, '<|begin_of_text|>' || {_turn('system', 's.content')} || {_turn('user', 'question')}
       || {_turn('assistant', 'answer')} AS text
FROM qa_raw, (SELECT content FROM system_prompts WHERE prompt_id = 2) s
"""

RENDERED_ROW_AT_SQL = f"""
SELECT row_id, text FROM ({RENDER_CHAT_TEXT_SQL}) r
WHERE row_id = (SELECT row_id FROM qa_raw WHERE question IS NOT NULL AND answer IS NOT NULL
                ORDER BY row_id LIMIT 1 OFFSET 3)
"""

_SYSTEM_CONTENT = "CASE WHEN r.prompt_id IS NULL THEN '' ELSE s.content END"
_PROMPT = (f"'<|begin_of_text|>' || {_turn('system', _SYSTEM_CONTENT)}"
           f" || {_turn('user', 'user_input')} || '<|start_header_id|>assistant<|end_header_id|>' || chr(10) || chr(10)")

RENDER_GENERATION_PROMPT_SQL = f"""
SELECT request_id, {_PROMPT} AS prompt
FROM gen_requests r LEFT JOIN system_prompts s ON r.prompt_id = s.prompt_id
"""

GENERATION_REQUESTS_PREPARED_SQL = f"""
SELECT request_id, {_PROMPT} AS prompt, CAST(coalesce(max_new_tokens, 512) AS INTEGER) AS max_new_tokens,
       coalesce(temperature, 0.7) AS temperature, coalesce(top_p, 0.9) AS top_p
FROM gen_requests r LEFT JOIN system_prompts s ON r.prompt_id = s.prompt_id
"""


def _last(x: str) -> str:
    return strip(f"string_split({x}, 'assistant')[-1]")


EXTRACT_REPLY_LAST_SQL = f"SELECT output_id, request_id, model_tag, {_last('decoded_text')} AS reply FROM decoded_outputs"

EXTRACT_REPLY_SECOND_SQL = """
SELECT output_id, CASE WHEN len(string_split(decoded_text, 'assistant')) >= 2
                       THEN string_split(decoded_text, 'assistant')[2] END AS reply
FROM decoded_outputs
"""

AMBIGUOUS_REPLY_MARKERS_SQL = f"""
SELECT output_id, model_tag, CAST(len(string_split(decoded_text, 'assistant')) - 1 AS INTEGER) AS markers,
       {_last('decoded_text')} AS reply_last, string_split(decoded_text, 'assistant')[2] AS reply_second
FROM decoded_outputs WHERE len(string_split(decoded_text, 'assistant')) >= 3
"""

BEFORE_AFTER_REPLIES_SQL = f"""
WITH l AS (SELECT * FROM decoded_outputs
           QUALIFY row_number() OVER (PARTITION BY request_id, model_tag ORDER BY sampled_at DESC, output_id DESC) = 1)
SELECT o.request_id, r.user_input,
       (SELECT {_last('decoded_text')} FROM l WHERE l.request_id = o.request_id AND model_tag = 'base') AS base_reply,
       (SELECT {_last('decoded_text')} FROM l WHERE l.request_id = o.request_id AND model_tag = 'tuned') AS tuned_reply
FROM (SELECT DISTINCT request_id FROM decoded_outputs) o LEFT JOIN gen_requests r USING (request_id)
"""
