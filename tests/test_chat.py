import pytest
from pyspark.sql import functions as F

from chatprep.functions.chat import extract_reply_last, extract_reply_second, marker_count
from chatprep.plans import chat
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("query, sql", [
    (chat.render_chat_text, chat.RENDER_CHAT_TEXT_SQL),
    (chat.rendered_row_at, chat.RENDERED_ROW_AT_SQL),
    (chat.render_generation_prompt, chat.RENDER_GENERATION_PROMPT_SQL),
    (chat.generation_requests_prepared, chat.GENERATION_REQUESTS_PREPARED_SQL),
    (chat.extract_reply_last_query, chat.EXTRACT_REPLY_LAST_SQL),
    (chat.extract_reply_second_query, chat.EXTRACT_REPLY_SECOND_SQL),
    (chat.ambiguous_reply_markers, chat.AMBIGUOUS_REPLY_MARKERS_SQL),
    (chat.before_after_replies, chat.BEFORE_AFTER_REPLIES_SQL),
])
def test_matches_sql(spark, sf_small, query, sql):
    assert_same(query(spark, sf_small), duck(sf_small), sql)


def test_reply_cuts(spark):
    df = spark.createDataFrame([("sys assistant hi physician assistant ok",), ("plain",), ("ends assistant",),
                                (None,)], "t string")
    got = df.select(extract_reply_last("t").alias("l"), extract_reply_second("t").alias("s"),
                    marker_count("t").alias("n")).collect()
    assert (got[0].l, got[0].s, got[0].n) == ("ok", " hi physician ", 2)
    assert (got[1].l, got[1].s, got[1].n) == ("plain", None, 0)
    assert (got[2].l, got[2].s) == ("", "")
    assert got[3].l is None and got[3].s is None


def test_build_messages(spark, sf_small):
    con = duck(sf_small)
    sys1 = con.execute("SELECT content FROM system_prompts WHERE prompt_id = 1").fetchall()[0][0]
    raw = {r[0]: r[1:] for r in con.execute("SELECT row_id, question, answer FROM qa_raw").fetchall()}
    rows = chat.build_messages(spark, sf_small).collect()
    assert len(rows) == len(raw)
    for r in rows:
        m = r.messages
        assert [x.role for x in m] == ["system", "user", "assistant"]
        assert (m[0].content, m[1].content, m[2].content) == (sys1, *raw[r.row_id])
