"""Tables that grow by batches: neither their order nor a replay changes the rows."""

import pytest

from chatprep.session import fresh_dir
from chatprep.sources.batches import BatchTable
from tests.conftest import rows_of

SCHEMA = "row_id bigint, question string, answer string"
BATCHES = [
    [(5, "q1", "late but not first"), (7, "Q1", "case differs"), (9, "q2", "x")],
    [(2, "q1", "first"), (8, "q2", "smaller id for q2"), (3, " q1", "leading space")],
    [(11, "q3", "new"), (2, "q1", "first")],
]


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0], [1, 0, 0, 2, 1]])
def test_any_order_and_replay(spark, order):
    table = BatchTable(fresh_dir(spark, "batches"), ["question"], "row_id")
    assert table.rows(spark) is None
    for i in order:
        table.add(spark.createDataFrame(BATCHES[i], SCHEMA))
    assert rows_of(table.rows(spark)) == sorted([(2, "q1", "first"), (7, "Q1", "case differs"), (8, "q2", "smaller id for q2"),
                                                 (3, " q1", "leading space"), (11, "q3", "new")], key=repr)


def test_latest_wins(spark):
    table = BatchTable(fresh_dir(spark, "batches-max"), ["k"], "ts", "max")
    table.add(spark.createDataFrame([(1, 10, "a"), (2, 5, "b")], "k int, ts int, v string"))
    table.add(spark.createDataFrame([(1, 7, "old"), (2, 6, "new")], "k int, ts int, v string"))
    assert rows_of(table.rows(spark)) == [(1, 10, "a"), (2, 6, "new")]
