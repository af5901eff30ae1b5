import glob
import json
import math
import os
from collections import Counter

import pytest
from chatprep.plans import exports as ex
from chatprep.session import fresh_dir
from chatprep.sources.files import read_csv
from chatprep.sources.runs import latest_run
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("query, sql", [
    (ex.csv_roundtrip_qa, ex.CSV_ROUNDTRIP_QA_SQL),
    (ex.splits_union_read, ex.SPLITS_UNION_READ_SQL),
    (ex.qa_export_job, ex.QA_EXPORT_JOB_SQL),
    (ex.qa_exploratory_export_job, ex.QA_EXPLORATORY_EXPORT_JOB_SQL),
])
def test_matches_sql(spark, sf_small, query, sql):
    assert_same(query(spark, sf_small), duck(sf_small), sql)


def read_jsonl(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out += [json.loads(line) for line in fh if line.strip()]
    return out


def export(spark, rows, out, **kwargs):
    """Export made-up ``(row_id, question, answer, source)`` rows."""
    path = fresh_dir(spark, "raw")
    spark.createDataFrame(rows, "row_id long, question string, answer string, source string").write.parquet(path)
    return ex.export_qa(spark, path, out, "Sys ạ", **kwargs).collect()


def made_up_rows(numbers, source="a", shift=0):
    return [(i + shift, f"question {i}", f"<b>answer</b> of some words {i}", source) for i in numbers]


def check_outputs(spark, out, rows):
    """All files of the latest run hold exactly ``rows``."""
    run = latest_run(spark, out)
    assert sorted((r.question, r.answer) for r in read_csv(spark, f"{run}/csv").collect()) == sorted((r.question, r.answer) for r in rows)
    assert open(sorted(glob.glob(f"{run}/csv/part-*"))[0], "rb").read(3) == b"\xef\xbb\xbf"
    for split in ("train", "val"):
        found = read_jsonl(f"{run}/{split}")
        assert sorted((m["messages"][1]["content"], m["messages"][2]["content"]) for m in found) == sorted(
            (r.question, r.answer) for r in rows if r.split == split)
        assert all([x["role"] for x in m["messages"]] == ["system", "user", "assistant"] and m["messages"][0]["content"] == "Sys ạ" for m in found)


def test_export_files(spark, sf_tiny):
    out = fresh_dir(spark, "export-test")
    rows = ex.export_qa(spark, f"{sf_tiny}/qa_raw.parquet", out, "Sys ạ").collect()
    check_outputs(spark, out, rows)
    assert sum(r.split == "val" for r in rows) == math.ceil(0.2 * len(rows)) and all(r.is_new for r in rows)
    raw = open(sorted(glob.glob(f"{latest_run(spark, out)}/train/part-*"))[0], encoding="utf-8").read()
    assert "\\u1ea1" not in raw


def test_stopped_export_leaves_the_run_before_it(spark, monkeypatch):
    def stop(*args):
        raise RuntimeError("stopped")

    out, rows = fresh_dir(spark, "export-stopped"), made_up_rows(range(30))
    for earlier in (None, rows[:20]):
        before = export(spark, earlier, out) if earlier else []
        with monkeypatch.context() as broken:
            broken.setattr(ex, "write_messages_jsonl", stop)  # the CSV is complete by then
            with pytest.raises(RuntimeError):
                export(spark, rows, out)
        if earlier:
            check_outputs(spark, out, before)
        else:
            assert latest_run(spark, out) is None
        check_outputs(spark, out, export(spark, rows, out))


def test_questions_keep_their_split(spark):
    out = fresh_dir(spark, "export-refresh")
    first = {r.question: r for r in export(spark, made_up_rows(range(100), shift=1000), out)}
    # 41 new questions; ten old ones are now answered by an earlier row, ten have gone.
    rows = made_up_rows(range(10, 141), shift=1000) + [(i, f"question {i}", f"an earlier answer to it {i}", "a") for i in range(10, 20)]
    second = {r.question: r for r in export(spark, rows, out)}
    assert len(second) == 131
    for question, r in second.items():
        assert r.is_new == (question not in first) and (r.is_new or r.split == first[question].split)
    assert {second[f"question {i}"].row_id for i in range(10, 20)} == set(range(10, 20))
    assert sum(r.is_new and r.split == "val" for r in second.values()) == math.ceil(0.2 * 41)
    check_outputs(spark, out, second.values())
    third = {r.question: r for r in export(spark, made_up_rows(range(141), shift=1000), out)}  # all are back
    assert not any(r.is_new for r in third.values()) and all(r.split == (first.get(q) or second[q]).split for q, r in third.items())


def test_withdrawn_source(spark):
    out = fresh_dir(spark, "export-withdrawn")
    # Site b alone answers questions 40 to 49; site a has later answers to its other ones.
    rows = made_up_rows(range(40), shift=100) + made_up_rows(range(30, 50), "b") + [(900, "question 70", "an answer of some words", None)]
    first = {r.question: r for r in export(spark, rows, out)}
    path = fresh_dir(spark, "raw")
    spark.createDataFrame([*rows, (901, "question 80", "an answer of some words", "a")], "row_id long, question string, answer string, source string").write.parquet(path)
    got = ex.withdraw_source(spark, path, out, "b", "Sys ạ").collect()
    assert Counter(r.change for r in got) == {"kept": 31, "replaced": 10, "removed": 10, "added": 1}
    by_row = {r.row_id: r for r in first.values()}
    for r in got:
        assert (r.question is None) == (r.split is None) == (r.change == "removed")
        assert r.change == "added" or by_row[r.old_row_id].split == (r.split or by_row[r.old_row_id].split)
    check_outputs(spark, out, [r for r in got if r.new_row_id is not None])
    with pytest.raises(ValueError):
        ex.withdraw_source(spark, path, fresh_dir(spark, "nothing"), "b", "S")


def test_export_fails_before_reading(spark):
    for paths in (("/nonexistent/input.parquet", ""), ("", "x")):
        with pytest.raises(ValueError):
            ex.export_qa(spark, *paths, "S")


def test_csv_only_export_matches_full_export(spark, sf_tiny):
    out = fresh_dir(spark, "csv-only")
    ex.export_qa_csv(spark, f"{sf_tiny}/qa_raw.parquet", f"{out}/csv")
    full = ex.export_qa(spark, f"{sf_tiny}/qa_raw.parquet", f"{out}/full", "S")
    a = sorted((r.question, r.answer) for r in read_csv(spark, f"{out}/csv").collect())
    assert a == sorted((r.question, r.answer) for r in full.collect())


def cut_packs(packs, *arrays):
    """The examples of all packs: their split, then each array's part."""
    for p in packs:
        at = 0
        for n in p.example_lengths:
            yield p.split, *(tuple(p[name][at:at + n]) for name in arrays)
            at += n


def test_written_rows_take_little_room(spark):
    from chatprep.sources.tables import materialize

    rows = materialize(spark, spark.createDataFrame([(1, "a")], "id long, text string"), "compressed")
    assert [tuple(r) for r in rows.collect()] == [(1, "a")]
    assert all(name.endswith(".zstd.parquet") for name in rows.inputFiles())
