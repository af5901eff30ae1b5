"""Reply generation and held-out evaluation jobs.

The fine-tuned model itself is outside the engine; these jobs take a model factory. When none is
given they fit the stand-in :class:`~chatprep.operators.generation.ContextModel` on the training split of
the prepared pairs (rendered as chat text and tokenized with the chat tokenizer), so the whole job -
render, tokenize, sample or score, decode, cut - runs over the given tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatprep.functions.chat import DEFAULT_TEMPLATE, render_chat
from chatprep.operators.generation import batch_generate, bigram_loss, evaluate_loss, fit_context_model
from chatprep.operators.tokens import TokenizerSpec, chat_tokenizer, encode_locally, fast_chat_tokenizer, tokenize, tokenize_segments
from chatprep.plans.chat import effective_settings, render_requests, system_prompt
from chatprep.plans.exports import chat_segments, sft_splits_from_tables
from chatprep.sources.files import read_csv, require_path
from chatprep.sources.tables import materialize, read_table

MAX_LEN = 1024


def default_chat_spec() -> TokenizerSpec:
    return chat_tokenizer(DEFAULT_TEMPLATE.specials)


def encoding_spec() -> TokenizerSpec:
    """Gives the same ids as :func:`default_chat_spec`, but several times faster; it is not for decoding."""
    return fast_chat_tokenizer(DEFAULT_TEMPLATE.specials)


def fit_standin_model(spark: SparkSession, splits: DataFrame, spec: TokenizerSpec, system: str | None) -> Callable:
    """Stand-in sampler fitted on the 'train' split. Headers are encoded as segments of their own, so
    that the ids before a reply are those that a prompt ends with."""
    chat = chat_segments(F.lit(system), F.col("question"), F.col("answer"))
    train = splits.filter(F.col("split") == "train").select(F.slice(tokenize_segments(chat, spec), 1, MAX_LEN).alias("input_ids"))
    # Written, as counting reads the ids more than once.
    return fit_context_model(spark, materialize(spark, train, "train-tokens"), "input_ids", tuple(encode_locally(spec, DEFAULT_TEMPLATE.turn_end)))


def heldout_eval(splits: DataFrame, make_scorer: Callable, spec: TokenizerSpec, split: str = "test") -> DataFrame:
    """Mean loss over the held-out split's rendered texts, tokenized and cut at 1,024."""
    held = tokenize(splits.filter(F.col("split") == split), "text", spec, MAX_LEN)
    return evaluate_loss(held.filter(F.col("input_ids").isNotNull()), make_scorer)


def pair_tokens(pairs: DataFrame, spec: TokenizerSpec, system: str | None) -> DataFrame:
    """Each pair as chat text, tokenized and cut at 1,024: ``input_ids``."""
    text = render_chat([("system", F.lit(system)), ("user", F.col("question")), ("assistant", F.col("answer"))])
    return tokenize(pairs.select(text.alias("text")), "text", spec, MAX_LEN).select("input_ids")


def score_file(spark: SparkSession, csv_path: str, make_scorer: Callable, spec: TokenizerSpec, system: str | None) -> DataFrame:
    """Mean loss of a model over a CSV file of pairs that was kept apart from training: ``n_examples, n_scored, mean_loss``.

    The file has the columns ``question`` and ``answer``. Every row counts, repeated and empty ones included.
    Each id but an example's first is scored, those of the system and user turns too.
    """
    pairs = read_csv(spark, require_path(csv_path, "held-out CSV"))
    return evaluate_loss(pair_tokens(pairs, spec, system), make_scorer).select(
        "n_examples", F.col("n_tokens").alias("n_scored"), F.col("eval_loss").alias("mean_loss"))


def heldout_eval_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Render the held-out pairs as chat text, tokenize at 1,024 and report the mean token loss of the
    bigram stand-in fitted on the training split, scored exactly with joins over the pair counts."""
    splits = sft_splits_from_tables(spark, table_dir)
    tokens = materialize(spark, tokenize(splits, "text", encoding_spec(), MAX_LEN).select("split", "input_ids"), "heldout-tokens")
    vocab = default_chat_spec().load().get_vocab_size(with_added_tokens=True)
    return bigram_loss(tokens.filter(F.col("split") == "train"), tokens.filter(F.col("split") == "test"), vocab)


def generate_replies(requests: DataFrame, prompts: DataFrame, make_model: Callable, spec: TokenizerSpec,
                     seed: int = 0) -> DataFrame:
    """Build each request's prompt, sample a reply, decode it and cut it after the assistant marker."""
    ready = render_requests(effective_settings(requests), prompts)
    return batch_generate(ready, make_model, spec, "request_id", "prompt", seed).select(
        "request_id", "decoded_text", "n_new_tokens", "reply")


def reply_generation_job(spark: SparkSession, table_dir: str) -> DataFrame:
    model = fit_standin_model(spark, sft_splits_from_tables(spark, table_dir), encoding_spec(), system_prompt(spark, table_dir, 2))
    return generate_replies(read_table(spark, table_dir, "gen_requests"),
                            read_table(spark, table_dir, "system_prompts"), model, default_chat_spec())
