import json

from chatprep.plans.report import qa_profile_report


def test_report_sections(spark, sf_small):
    rows = qa_profile_report(spark, sf_small).collect()
    sections = {r.section for r in rows}
    assert sections == {"shape", "head", "columns", "nulls", "duplicates", "describe", "longest", "histogram", "density", "box",
                        "stage_counts"}
    shape = json.loads(next(r.value for r in rows if r.section == "shape"))
    assert shape == {"n_rows": 1000, "n_columns": 7}
    hist = [json.loads(r.value) for r in rows if r.section == "histogram"]
    counts = json.loads(next(r.value for r in rows if r.section == "stage_counts"))
    assert sum(h["count"] for h in hist if h["measure"] == "a_len") == counts["deduplicated"]
    density = [json.loads(r.value) for r in rows if r.section == "density"]
    assert sorted(d["point"] for d in density if d["measure"] == "a_len") == list(range(200))
    dup = json.loads(next(r.value for r in rows if r.section == "duplicates"))
    assert 1000 - dup["rows_dropped_by_dedup"] == counts["deduplicated"]
