"""Replies of batch generations: recovered whole, checked for completeness, and compared by instruction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatprep.functions.chat import decoded_prompt, extract_reply_last, whole_reply
from chatprep.functions.text import word_count
from chatprep.plans.chat import DEFAULT_MAX_NEW_TOKENS, latest_outputs, with_system_content
from chatprep.plans.sqltext import strip, words
from chatprep.sources.tables import read_table


def add_whole_replies(outputs: DataFrame, requests: DataFrame, prompts: DataFrame) -> DataFrame:
    """Add ``reply`` and ``had_prompt``, whether the decoded text began with the prompt that the model was given.

    An output whose request is unknown is all reply; a null text gives nulls.
    """
    given = with_system_content(requests, prompts).select("request_id", decoded_prompt(F.col("_system"), F.col("user_input")).alias("_prompt"))
    text, prompt = F.col("decoded_text"), F.col("_prompt")
    return outputs.join(given, "request_id", "left").withColumns({
        "reply": F.coalesce(whole_reply(text, prompt), whole_reply(text, F.lit(""))),
        "had_prompt": F.when(text.isNotNull(), F.coalesce(F.startswith(text, prompt), F.lit(False)))}).drop("_prompt")


def shortcoming(reply: str, text: str = "decoded_text") -> Column:
    """Why an output is no complete reply: 'failed', 'empty' or 'limit' (cut off); null if it is one."""
    limit = F.coalesce("max_new_tokens", F.lit(DEFAULT_MAX_NEW_TOKENS))
    return (F.when(F.col(text).isNull(), "failed").when(F.col(reply) == "", "empty")
            .when(F.col("n_new_tokens") >= limit, "limit"))


def incomplete_replies(requests: DataFrame, outputs: DataFrame, model_tag: str) -> DataFrame:
    """Requests with an input for which the latest output of ``model_tag`` is missing or no complete reply:
    ``request_id, reason, output_id``."""
    latest = latest_outputs(outputs.filter(F.col("model_tag") == model_tag)).withColumn("reply", extract_reply_last("decoded_text"))
    joined = requests.filter("user_input IS NOT NULL").select("request_id", "max_new_tokens").join(latest, "request_id", "left")
    reason = F.when(F.col("output_id").isNull(), "missing").otherwise(shortcoming("reply"))
    return joined.select("request_id", reason.alias("reason"), "output_id").filter("reason IS NOT NULL")


def compare_instructions(requests: DataFrame, outputs: DataFrame, prompts: DataFrame) -> DataFrame:
    """For each system instruction and model: how many of the latest outputs are complete, cut off, empty or
    failed, and the mean number of words of the complete ones."""
    replies = add_whole_replies(latest_outputs(outputs), requests, prompts)
    joined = replies.join(requests.select("request_id", "prompt_id", "max_new_tokens"), "request_id").withColumn("state", F.coalesce(shortcoming("reply"), F.lit("complete")))
    return joined.groupBy("prompt_id", "model_tag").agg(
        F.count("*").alias("n_outputs"), *[F.count_if(F.col("state") == state).alias(f"n_{state}") for state in ("failed", "empty", "limit", "complete")],
        F.avg(F.when(F.col("state") == "complete", word_count("reply"))).alias("mean_words"))


# --- queries -----------------------------------------------------------------------------------


def _tables(spark: SparkSession, table_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, table_dir, name) for name in names]


def whole_replies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every output's reply, found by taking off the prompt, so that the word 'assistant' cuts nothing."""
    found = add_whole_replies(*_tables(spark, table_dir, "decoded_outputs", "gen_requests", "system_prompts"))
    return found.select("output_id", "request_id", "model_tag", "reply", "had_prompt")


def regeneration_queue(spark: SparkSession, table_dir: str) -> DataFrame:
    """Requests that the fine-tuned model has yet to answer in full, and why."""
    return incomplete_replies(*_tables(spark, table_dir, "gen_requests", "decoded_outputs"), "tuned")


def system_prompt_comparison(spark: SparkSession, table_dir: str) -> DataFrame:
    """System instructions by the replies that they get from each model, to choose one for use."""
    return compare_instructions(*_tables(spark, table_dir, "gen_requests", "decoded_outputs", "system_prompts"))


# --- reference SQL -------------------------------------------------------------------------------

WHOLE_REPLIES_SQL = f"""
WITH p AS (SELECT request_id, 'system' || chr(10) || chr(10) || coalesce({strip('content')}, '') || 'user' || chr(10) || chr(10)
                  || coalesce({strip('user_input')}, '') || 'assistant' || chr(10) || chr(10) AS prompt
           FROM gen_requests LEFT JOIN system_prompts USING (prompt_id)),
  o AS (SELECT d.*, p.prompt, CASE WHEN decoded_text IS NOT NULL THEN coalesce(starts_with(decoded_text, prompt), false) END AS had_prompt
        FROM decoded_outputs d LEFT JOIN p USING (request_id))
SELECT output_id, request_id, model_tag,
       CASE WHEN had_prompt THEN {strip('substring(decoded_text, length(prompt) + 1)')} ELSE {strip('decoded_text')} END AS reply, had_prompt FROM o
"""

_LATEST_OUTPUTS = """SELECT * FROM decoded_outputs
    QUALIFY row_number() OVER (PARTITION BY request_id, model_tag ORDER BY sampled_at DESC, output_id DESC) = 1"""

REGENERATION_QUEUE_SQL = f"""
WITH o AS (SELECT *, {strip("string_split(decoded_text, 'assistant')[-1]")} AS reply FROM ({_LATEST_OUTPUTS}) WHERE model_tag = 'tuned')
SELECT * FROM (
  SELECT r.request_id, CASE WHEN output_id IS NULL THEN 'missing' WHEN decoded_text IS NULL THEN 'failed' WHEN reply = '' THEN 'empty'
                            WHEN n_new_tokens >= coalesce(max_new_tokens, 512) THEN 'limit' END AS reason, output_id
  FROM gen_requests r LEFT JOIN o USING (request_id) WHERE user_input IS NOT NULL) WHERE reason IS NOT NULL
"""

SYSTEM_PROMPT_COMPARISON_SQL = f"""
WITH w AS ({WHOLE_REPLIES_SQL}),
  o AS (SELECT prompt_id, d.model_tag, reply, CASE WHEN decoded_text IS NULL THEN 'failed' WHEN reply = '' THEN 'empty'
               WHEN n_new_tokens >= coalesce(max_new_tokens, 512) THEN 'limit' ELSE 'complete' END AS state
        FROM ({_LATEST_OUTPUTS}) d JOIN w USING (output_id) JOIN gen_requests r ON r.request_id = d.request_id)
SELECT prompt_id, model_tag, count(*) AS n_outputs, count(*) FILTER (WHERE state = 'failed') AS n_failed,
       count(*) FILTER (WHERE state = 'empty') AS n_empty, count(*) FILTER (WHERE state = 'limit') AS n_limit,
       count(*) FILTER (WHERE state = 'complete') AS n_complete, avg({words('reply')}) FILTER (WHERE state = 'complete') AS mean_words
FROM o GROUP BY prompt_id, model_tag
"""
