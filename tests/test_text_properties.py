"""Text expressions agree with Python's str.split/str.strip and re.sub(r'<.*?>', '', s)."""

import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatprep.functions.text import WS_CHARS, clean, replace_newlines, strip_space, strip_tags, word_count

ALPHABET = list(WS_CHARS) + ["<", ">", "a", "b", "Đ", "ạ", "​", "﻿", "x", "/", "&", "p", "😀"]
texts = st.lists(st.text(alphabet=st.sampled_from(ALPHABET), max_size=30), min_size=1, max_size=200)


@settings(max_examples=4, deadline=None)
@given(texts)
def test_text_functions_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)] + [(len(values), None)], "i int, s string")
    got = df.select("i", word_count("s").alias("w"), strip_space("s").alias("t"), strip_tags("s").alias("g"),
                    replace_newlines("s").alias("n"), clean("s").alias("c")).orderBy("i").collect()
    for r, v in zip(got, values):
        assert r.w == len(v.split())
        assert r.t == v.strip()
        assert r.g == re.sub(r"<.*?>", "", v)
        assert r.n == v.replace("\n", " ")
        assert r.c == re.sub(r"<.*?>", "", v).replace("\n", " ").strip()
    assert got[-1].w is None and got[-1].t is None and got[-1].c is None


def test_whitespace_set_is_pythons():
    assert set(WS_CHARS) == {chr(c) for c in range(0x110000) if chr(c).isspace()}


def test_counting_words_takes_about_as_long_as_cleaning(spark):
    text = F.concat(F.col("id").cast("string"), F.lit(" đường huyết của em cao quá" * 30))  # made up for this test
    df = spark.range(40_000).select(text.alias("s"))

    def seconds(value):
        began = time.monotonic()
        df.agg(F.sum(value)).collect()
        return time.monotonic() - began

    cleaning, counting = (min(seconds(value) for _ in range(2)) for value in (F.length(clean("s")), word_count("s")))
    assert counting < 6 * cleaning
    assert df.agg(F.min(word_count("s"))).first()[0] == 181
