"""Replies recovered from decoded outputs. The prompts and replies written here are made up."""

import pytest

from chatprep.plans import replies
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("query, sql", [
    (replies.whole_replies, replies.WHOLE_REPLIES_SQL),
    (replies.regeneration_queue, replies.REGENERATION_QUEUE_SQL),
    (replies.system_prompt_comparison, replies.SYSTEM_PROMPT_COMPARISON_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, sf_small, query, sql, folder):
    table_dir = sf_small.replace("sf0.01", folder)
    assert_same(query(spark, table_dir), duck(table_dir), sql)


def test_only_the_prompt_is_taken_off(spark):
    prompts = spark.createDataFrame([(1, " Be an assistant. "), (2, "")], "prompt_id long, content string")
    requests = spark.createDataFrame([(1, 1, "Is an assistant\n\nhere? "), (2, None, None), (3, 9, "Hi")], "request_id long, prompt_id long, user_input string")
    first = "system\n\nBe an assistant.user\n\nIs an assistant\n\nhere?assistant\n\n"
    texts = [(1, first + " The assistant said: assistant\n\nyes "), (1, first.upper() + "no"), (1, first), (2, "system\n\nuser\n\nassistant\n\nok"),
             (3, "system\n\nuser\n\nHiassistant\n\nhello"), (3, "  assistant alone "), (4, first + "x"), (1, None), (1, "")]
    outputs = spark.createDataFrame([(i, *text) for i, text in enumerate(texts)], "output_id long, request_id long, decoded_text string")
    got = {r.output_id: (r.reply, r.had_prompt) for r in replies.add_whole_replies(outputs, requests, prompts).collect()}
    assert got == {0: ("The assistant said: assistant\n\nyes", True), 1: (first.upper() + "no", False), 2: ("", True), 3: ("ok", True), 4: ("hello", True),
                   5: ("assistant alone", False), 6: (first + "x", False), 7: (None, None), 8: ("", False)}
