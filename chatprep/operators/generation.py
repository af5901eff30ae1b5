"""Batch generation and held-out loss with a caller-supplied model.

The engine contains no neural model. :func:`batch_generate` and :func:`evaluate_loss` take a factory
that builds a model object on the executor (once per task); the model must offer

* ``generate(prompt_ids, max_new_tokens, temperature, top_p, rng) -> list[int]`` (new ids only), and
* ``nll(ids) -> (sum of negative log-likelihoods, number of predicted tokens)``; every id but the first is predicted.

:class:`ContextModel` is a small stand-in that can generate: next-token counts by the previous token's
context class, fitted with Spark on all adjacent pairs. Its size is bounded by the vocabulary, so it
can be shipped to the executors. :func:`bigram_loss` scores held-out text under full bigram counts with
joins, without any model on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatprep.functions.chat import extract_reply_last
from chatprep.functions.text import strip_space
from chatprep.operators.tokens import TokenizerSpec, _load_tokenizer
from chatprep.session import ship_package


def token_pairs(df: DataFrame, ids_col: str = "input_ids") -> DataFrame:
    """Every adjacent ``(prev, next)`` id pair of every sequence, one row per occurrence."""
    ids = F.col(ids_col)
    n = F.size(ids)
    return (df.filter(ids.isNotNull() & (n >= 2))
            .select(F.explode(F.arrays_zip(F.slice(ids, 1, n - 1).alias("prev"), F.slice(ids, 2, n - 1).alias("next")))
                    .alias("p"))
            .select(F.col("p.prev").alias("prev"), F.col("p.next").alias("next")))


def pair_counts(df: DataFrame, ids_col: str = "input_ids") -> DataFrame:
    """``prev, next, count`` over all sequences (a partial aggregate)."""
    return token_pairs(df, ids_col).groupBy("prev", "next").agg(F.count(F.lit(1)).alias("count"))


def bigram_loss(train: DataFrame, heldout: DataFrame, vocab_size: int, ids_col: str = "input_ids") -> DataFrame:
    """Exact mean token loss of ``heldout`` under the add-one-smoothed bigram model of ``train``.

    Held-out pairs are counted first (a partial aggregate), then joined with the full pair counts and
    the per-token totals of the training side: no model is collected and no successor is dropped.
    Returns ``n_examples, n_tokens, eval_loss, perplexity``.
    """
    counts = pair_counts(train, ids_col)
    totals = counts.groupBy("prev").agg(F.sum("count").alias("total"))
    held = pair_counts(heldout, ids_col).withColumnRenamed("count", "m")
    scored = (held.join(counts, ["prev", "next"], "left").join(totals, "prev", "left")
              .select("m", (-F.log((F.coalesce(F.col("count"), F.lit(0)) + 1.0)
                                   / (F.coalesce(F.col("total"), F.lit(0)) + float(vocab_size)))).alias("nll")))
    sums = scored.agg(F.sum("m").alias("n_tokens"), F.sum(F.col("m") * F.col("nll")).alias("_nll"))
    examples = heldout.filter(F.col(ids_col).isNotNull()).agg(F.count(F.lit(1))).scalar()
    return (sums.select(examples.alias("n_examples"), F.col("n_tokens").cast("bigint"),
                        (F.col("_nll") / F.col("n_tokens")).alias("eval_loss"))
            .withColumn("perplexity", F.exp("eval_loss")))


CONTEXTS = 16
KEPT_CHANCES = 200  # tables of chances that a sampler keeps; each has up to one number for each id of the vocabulary
ROWS_AT_ONCE = 500


def context_counts(df: DataFrame, ids_col: str = "input_ids", contexts: int = CONTEXTS) -> DataFrame:
    """``context, next, count`` over every adjacent pair, where a token's context is its id modulo
    ``contexts``: at most ``contexts`` rows for each id of the vocabulary, whatever the corpus size."""
    return token_pairs(df, ids_col).groupBy((F.col("prev") % contexts).cast("int").alias("context"), "next").agg(
        F.count(F.lit(1)).alias("count"))


class ContextModel:
    """Sampler over next-token counts by context; an unknown context falls back to all counts."""

    def __init__(self, table: pd.DataFrame, contexts: int = CONTEXTS, stop_ids: tuple[int, ...] = ()):
        self.contexts, self.stop_ids = contexts, set(stop_ids)
        groups = {int(context): group for context, group in table.groupby("context")}
        groups[-1] = table.groupby("next", as_index=False)["count"].sum()
        self._sorted = {}
        for context, group in groups.items():
            group = group.sort_values(["count", "next"], ascending=[False, True])
            self._sorted[context] = group["next"].to_numpy(np.int64), group["count"].to_numpy(float)
        self._chances: dict[tuple[int, float, float], np.ndarray] = {}

    def _cumulative(self, context: int, temperature: float, top_p: float) -> np.ndarray:
        """Running chances of the most frequent tokens that together reach ``top_p``."""
        key = context, temperature, top_p
        if key not in self._chances:
            if len(self._chances) >= KEPT_CHANCES:
                self._chances.clear()
            logits = np.log(self._sorted[context][1]) / max(temperature, 1e-6)
            running = np.cumsum(np.exp(logits - logits.max()))
            kept = running[:int(np.searchsorted(running, top_p * running[-1])) + 1]
            self._chances[key] = kept / kept[-1]
        return self._chances[key]

    def generate(self, prompt_ids, max_new_tokens: int, temperature: float, top_p: float, rng) -> list[int]:
        out: list[int] = []
        token = int(prompt_ids[-1]) if len(prompt_ids) else -1
        while len(out) < max_new_tokens and len(self._sorted[-1][0]):
            context = token % self.contexts if token >= 0 else -1
            context = context if context in self._sorted else -1
            running = self._cumulative(context, float(temperature), float(top_p))
            token = int(self._sorted[context][0][min(np.searchsorted(running, rng.random(), "right"), len(running) - 1)])
            out.append(token)
            if token in self.stop_ids:
                break
        return out


class TokenFrequencies:
    """Scores every id by its add-one-smoothed frequency, whatever stands before it."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray, vocab_size: int):
        seen = np.zeros(vocab_size)
        seen[ids] = counts
        self._losses = np.log(seen.sum() + vocab_size) - np.log(seen + 1)

    def nll(self, ids) -> tuple[float, int]:
        return float(self._losses[np.asarray(ids[1:], np.int64)].sum()), max(len(ids) - 1, 0)


def fit_token_frequencies(spark: SparkSession, df: DataFrame, vocab_size: int, ids_col: str = "input_ids") -> Callable[[], TokenFrequencies]:
    """Count all ids with Spark and return a factory for executors; the counts have one row for each id of the vocabulary."""
    counts = df.select(F.explode(ids_col).alias("id")).groupBy("id").count().toPandas()
    shared = spark.sparkContext.broadcast((counts["id"].to_numpy(np.int64), counts["count"].to_numpy(np.int64)))

    def make() -> TokenFrequencies:
        return TokenFrequencies(*shared.value, vocab_size)

    return make


def fit_context_model(spark: SparkSession, df: DataFrame, ids_col: str, stop_ids: tuple[int, ...] = ()) -> Callable[[], ContextModel]:
    """Count every pair with Spark and return a factory that rebuilds the sampler on executors.

    The collected table is bounded by the vocabulary size times ``CONTEXTS``.
    """
    shared = spark.sparkContext.broadcast(context_counts(df, ids_col).toPandas())

    def make() -> ContextModel:
        return ContextModel(shared.value, CONTEXTS, stop_ids)

    return make


def batch_generate(df: DataFrame, make_model: Callable, spec: TokenizerSpec, key_col: str = "request_id",
                   prompt_col: str = "prompt", seed: int = 0, marker: str = "assistant", new_only: bool = False) -> DataFrame:
    """Generate a reply for every prompt: tokenize, sample new ids, decode the whole sequence without
    special tokens and cut the reply after the last ``marker``.

    With ``new_only`` just the new ids are decoded, and all of their text is the reply: one that contains
    the marker stays whole.

    Needs ``max_new_tokens``, ``temperature`` and ``top_p`` columns. Each row's sampler is seeded by
    ``(seed, key)``, so replies do not depend on partitioning or batch size. Returns ``key, decoded_text,
    n_new_tokens, reply``; a null prompt gives nulls.
    """
    ship_package(df.sparkSession)
    cols = [key_col, prompt_col, "max_new_tokens", "temperature", "top_p"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = make_model()
        tok = _load_tokenizer(spec)
        for pdf in (batch[at:at + ROWS_AT_ONCE] for batch in batches for at in range(0, len(batch), ROWS_AT_ONCE)):
            texts, counts = [], []
            for key, prompt, m, t, p in pdf[cols].itertuples(index=False):
                if prompt is None:
                    texts.append(None)
                    counts.append(None)
                    continue
                ids = tok.encode(prompt, add_special_tokens=False).ids
                rng = np.random.default_rng([int(seed) & 0xFFFFFFFF, int(key) & 0xFFFFFFFFFFFFFFFF])
                new = model.generate(ids, int(m), float(t), float(p), rng)
                texts.append(tok.decode(new if new_only else ids + new, skip_special_tokens=True))
                counts.append(len(new))
            yield pd.DataFrame({key_col: pdf[key_col], "decoded_text": texts,
                                "n_new_tokens": pd.array(counts, dtype="Int32")})

    key_type = df.schema[key_col].dataType.simpleString()
    out = df.select(*cols).mapInPandas(run, f"{key_col} {key_type}, decoded_text string, n_new_tokens int")
    return out.withColumn("reply", strip_space("decoded_text") if new_only else extract_reply_last("decoded_text", marker))


def evaluate_loss(df: DataFrame, make_scorer: Callable, ids_col: str = "input_ids") -> DataFrame:
    """Mean token loss of a held-out table: ``sum(nll) / sum(tokens)`` over all examples, which does not
    depend on batching. Returns ``n_examples, n_tokens, eval_loss, perplexity``; without any predicted
    token, the last two are null."""

    ship_package(df.sparkSession)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = make_scorer()
        for pdf in batches:
            pairs = [model.nll(list(x)) if x is not None else (0.0, 0) for x in pdf[ids_col]]
            yield pd.DataFrame({"nll_sum": [a for a, _ in pairs], "n_tokens": [b for _, b in pairs]})

    per_row = df.select(ids_col).mapInPandas(score, "nll_sum double, n_tokens long")
    return (per_row.agg(F.count(F.lit(1)).alias("n_examples"), F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_tokens"),
                        F.sum("nll_sum").alias("_nll"))
            .select("n_examples", "n_tokens", F.try_divide("_nll", "n_tokens").alias("eval_loss"))
            .withColumn("perplexity", F.exp("eval_loss")))
