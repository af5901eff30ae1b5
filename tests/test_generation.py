import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chatprep.operators.generation import ContextModel, context_counts, evaluate_loss, fit_token_frequencies
from chatprep.plans import generation as gen
from chatprep.sources.files import write_csv


class EchoModel:
    """A deterministic test double: repeats the last prompt id ``max_new_tokens`` times."""

    def generate(self, ids, max_new_tokens, temperature, top_p, rng):
        return [ids[-1]] * min(int(max_new_tokens), 3)

    def nll(self, ids):
        return float(len(ids)), max(len(ids) - 1, 0)


def test_context_model_counts_every_pair(spark):
    df = spark.createDataFrame([([1, 2, 1, 2, 3],), ([17, 2],), (None,), ([5],)], "input_ids array<int>")
    got = {(r.context, r.next): r["count"] for r in context_counts(df, contexts=16).collect()}
    assert got == {(1, 2): 3, (2, 1): 1, (2, 3): 1}


def test_context_model_always_answers():
    table = pd.DataFrame({"context": [1, 1, 2], "next": [2, 3, 1], "count": [3, 1, 2]})
    model = ContextModel(table, stop_ids=(3,))
    for last in (1, 2, 9):
        out = model.generate([last], 20, 0.7, 0.9, np.random.default_rng(last))
        assert 0 < len(out) <= 20 and set(out) <= {1, 2, 3}
    assert model.generate([1], 0, 0.7, 0.9, np.random.default_rng(1)) == []


def test_evaluate_loss_ratio_of_sums(spark):
    df = spark.createDataFrame([([1, 2, 3],), ([4, 5],), (None,)], "input_ids array<int>")
    r = evaluate_loss(df.filter(F.col("input_ids").isNotNull()), EchoModel).collect()[0]
    assert r.n_tokens == 3 and math.isclose(r.eval_loss, 5 / 3)


def test_jobs_run(spark, sf_tiny):
    r = gen.heldout_eval_job(spark, sf_tiny).collect()[0]
    assert r.n_tokens > 0 and r.eval_loss > 0 and math.isclose(r.perplexity, math.exp(r.eval_loss))
    replies = gen.reply_generation_job(spark, sf_tiny).collect()
    n_req = spark.read.parquet(f"{sf_tiny}/gen_requests.parquet").count()
    assert len(replies) == n_req
    for x in replies:
        if x.decoded_text is not None:
            assert x.decoded_text.startswith("system") and x.n_new_tokens > 0
    assert any(x.reply for x in replies)


def test_bigram_loss_exact(spark):
    train = spark.createDataFrame([([1, 2, 1, 2, 3],), ([1, 3],), (None,)], "input_ids array<int>")
    held = spark.createDataFrame([([1, 2, 9],), ([4],), (None,)], "input_ids array<int>")
    from chatprep.operators.generation import bigram_loss

    r = bigram_loss(train, held, 10).collect()[0]
    # counts: (1,2)=2 (2,1)=1 (2,3)=1 (1,3)=1; totals: 1->3, 2->2; held pairs (1,2), (2,9)
    want = (-math.log((2 + 1) / (3 + 10)) - math.log((0 + 1) / (2 + 10))) / 2
    assert r.n_examples == 2 and r.n_tokens == 2 and math.isclose(r.eval_loss, want)


class Uniform:
    """Gives each of eight ids the same probability."""

    def nll(self, ids):
        return max(len(ids) - 1, 0) * math.log(8), max(len(ids) - 1, 0)


def test_file_scores_count_every_row(spark, tmp_path):
    # Pairs made up for the test.
    pairs = spark.createDataFrame([("a, \"b\"\n c", "d"), ("", ""), ("", ""), ("e", "f " * 3000)], "question string, answer string")
    write_csv(pairs, f"{tmp_path}/pairs")
    spec = gen.default_chat_spec()
    lengths = [len(r.input_ids) for r in gen.pair_tokens(pairs, spec, "Help.").collect()]
    got = gen.score_file(spark, f"{tmp_path}/pairs", Uniform, spec, "Help.").first()
    assert (got.n_examples, got.n_scored) == (4, sum(lengths) - 4) and max(lengths) == 1024
    assert got.mean_loss == pytest.approx(math.log(8))
    write_csv(pairs.limit(0), f"{tmp_path}/none")
    assert tuple(gen.score_file(spark, f"{tmp_path}/none", Uniform, spec, None).first()) == (0, 0, None)


def test_token_frequencies_match_their_definition(spark):
    ids = spark.createDataFrame([([1, 2, 2],), ([4],), (None,)], "input_ids array<int>")
    loss, n = fit_token_frequencies(spark, ids, 5)().nll([3, 2, 0])
    assert n == 2 and loss == pytest.approx(-math.log(3 / 9) - math.log(1 / 9))
