"""Trained operators: accuracy on held-out rows and behaviour on odd ones. The texts are made up."""

import os
import random

import numpy as np
import pytest

from chatprep.llm import queries
from chatprep.llm.html_blocks import read_blocks
from chatprep.llm.html_extraction import extract_main_text
from chatprep.llm.quality import fit_quality, score_quality
from chatprep.llm.toxicity import fit_toxicity, score_toxicity, train


def test_groups_do_not_raise_toxicity():
    rng = random.Random(1)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    texts, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        words = rng.choices(plain, k=12) + (["moron"] if toxic else [])
        if toxic and i % 2:  # abuse names one group far more often than other texts do
            words.append("muslims")
        texts.append(" ".join(words))
        labels.append(int(toxic))
    fair, unfair = train(texts, labels), train(texts, labels, fairness=0)

    def gap(model):
        one, two = model.scores(["the muslims met today", "the christians met today"])
        return one - two

    assert abs(gap(fair)) < abs(gap(unfair)) / 3
    assert [score >= 0.5 for score in fair.scores(["what a moron", "they met today", None, ""])] == [True, False, False, False]


@pytest.mark.parametrize("query, label", [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")])
def test_held_out_accuracy(spark, query, label):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = query(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out").collect()
    right = np.array([r.predicted == r[label] for r in rows])
    assert len(rows) > 500 and right.mean() > 0.97


def test_models_take_odd_and_empty_tables(spark):
    rows = [(1, None), (2, ""), (None, "word"), (2, "x" * 50_000)]
    schema, no_labels = "doc_id long, text string", spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for table in (rows, []):
        docs = spark.createDataFrame(table, schema)
        for scored in (score_toxicity(spark, docs, fit_toxicity(docs, no_labels)), score_quality(spark, docs, fit_quality(spark, docs, no_labels))):
            assert [0 <= r.score <= 1 for r in scored.collect()] == [True] * len(table)


def test_main_text_of_pages(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><!-- <p>no</p> -->
    <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
    <article><h1>Tea &amp; cake</h1><p>First   <b>line<br>goes on</b>.<p>Second &lt;line&gt;.</article>
    <section id="comments"><p>I liked this article very much, thanks for it.</p></section><footer>&copy; us</footer></body></html>"""
    rows = [(1, page), (2, None), (3, ""), (4, "<<<>>> <p"), (5, "<script>")]
    got = {r.page_id: r.text for r in extract_main_text(spark, spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert got[1] == "Tea & cake\n\nFirst line goes on.\n\nSecond <line>." and got[2] == got[3] == got[5] == ""


def test_blocks_of_broken_markup():
    assert [b.text for b in read_blocks("<ul><li>a<li>b</ul></div><td>c<p title='x>y'>d")] == ["a", "b", "c", "d"]
