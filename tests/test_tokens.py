import random
import time
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatprep.functions.labels import response_labels
from chatprep.operators.packing import pack_best_fit, plan_packs
from chatprep.plans import tokens as tk
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("query, sql", [
    (tk.truncation_report_query, tk.TRUNCATION_REPORT_SQL),
    (tk.pack_concat_query, tk.PACK_CONCAT_SQL),
])
def test_matches_sql(spark, sf_small, query, sql):
    assert_same(query(spark, sf_small), duck(sf_small), sql)


def brute_labels(ids):
    out, inside = [], False
    for i, x in enumerate(ids):
        if tuple(ids[i:i + 3]) == tk.USER_HEADER:
            inside = False
        out.append(x if inside and x != tk.PAD_ID else -100)
        if i >= 2 and tuple(ids[i - 2:i + 1]) == tk.ASSISTANT_HEADER:
            inside = True
    return out


def test_labels_against_brute_force(spark, sf_small):
    raw = {r.example_id: r.input_ids for r in spark.read.parquet(f"{sf_small}/token_examples.parquet").collect()}
    for r in tk.mask_response_labels(spark, sf_small).collect():
        ids = raw[r.example_id]
        if ids is None:
            assert r.labels is None and r.n_label_tokens is None
            continue
        want = brute_labels(list(ids))
        assert list(r.labels) == want
        assert r.n_label_tokens == sum(x != -100 for x in want)


def test_label_example(spark):
    df = spark.createDataFrame([(1, "train", [50001, 50011, 50002, 7, 50003, 50001, 50012, 50002, 8, 50004, 50003,
                                              50001, 50011, 50002, 9])], "example_id long, split string, input_ids array<int>")
    r = tk.label_examples(df).collect()[0]
    assert list(r.labels) == [-100] * 8 + [8, -100, 50003] + [-100] * 4


def test_unlabeled(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/token_examples.parquet").collect()
    want = {r.example_id for r in raw if r.input_ids is not None
            and all(x == -100 for x in brute_labels(list(r.input_ids)[:1024]))}
    got = {r.example_id for r in tk.unlabeled_examples(spark, sf_small).collect()}
    assert got == want


def best_fit_loads(lengths, capacity):
    """Loads of the packs when examples, longest first, join the fullest pack that they fit in."""
    loads = []
    for n in sorted(lengths, reverse=True):
        fitting = [i for i, load in enumerate(loads) if load + n <= capacity]
        if fitting:
            loads[max(fitting, key=loads.__getitem__)] += n
        else:
            loads.append(n)
    return sorted(loads)


def test_packs_planned_from_counts_equal_one_by_one_packing():
    rng = random.Random(3)
    for capacity in (1, 10, 100, 1024):
        for _ in range(40):
            lengths = [rng.randint(1, rng.choice([capacity, capacity // 9 + 1])) for _ in range(rng.randint(1, 300))]
            loads, placed = Counter(), Counter()
            for length, start, stop, per_pack, first in plan_packs(Counter(lengths), capacity):
                assert start == placed[length] and (stop - start) % per_pack == 0
                placed[length] = stop
                for rank in range(start, stop):
                    loads[first + (rank - start) // per_pack] += length
            assert placed == Counter(lengths) and sorted(loads.values()) == best_fit_loads(lengths, capacity)


def test_packing_work_does_not_grow_with_the_number_of_examples():
    counts = {n: 10**9 + n * 7919 for n in range(1, 1025)}
    assert len(plan_packs(counts, 1024)) < 50_000


def test_pack_queries(spark, sf_small):
    raw = {r.example_id: r for r in spark.read.parquet(f"{sf_small}/token_examples.parquet").collect()}
    for query in (tk.pack_best_fit_query, tk.pack_masked_best_fit):
        packs = query(spark, sf_small).collect()
        seen = []
        for p in packs:
            assert p.n_tokens == len(p.input_ids) <= 1024
            flat = [t for e in p.example_ids for t in list(raw[e].input_ids)[:1024]]
            assert list(p.input_ids) == flat
            assert {raw[e].split for e in p.example_ids} == {p.split}
            seen += list(p.example_ids)
            if "labels" in p:
                assert list(p.labels) == [x for e in p.example_ids for x in brute_labels(list(raw[e].input_ids)[:1024])]
        kept = [k for k, r in raw.items() if r.input_ids]
        assert sorted(seen) == sorted(kept)
        for s in {p.split for p in packs}:
            loads = [p.n_tokens for p in packs if p.split == s]
            assert all(a + b > 1024 for i, a in enumerate(loads) for b in loads[i + 1:])


def test_packing_copies_and_odd_rows(spark):
    rows = [(i, "train", [i] * (1 + (i * 37) % 700)) for i in range(200)] + [(7, "train", [7, 7])] * 300
    rows += [(None, None, [1] * 1500), (8, None, [2]), (9, "val", []), (9, "val", None)]
    df = spark.createDataFrame(rows, "example_id long, split string, input_ids array<int>")
    packs = pack_best_fit(df, 1024, lengths=True).collect()
    assert Counter(e for p in packs for e in p.example_ids) == Counter(e for e, _, ids in rows if ids)
    for split in ("train", None):
        lengths = [min(len(ids), 1024) for _, s, ids in rows if s == split and ids]
        assert sorted(p.n_tokens for p in packs if p.split == split) == best_fit_loads(lengths, 1024)
    for p in packs:
        if p.split:
            assert list(p.input_ids) == [e for e, n in zip(p.example_ids, p.example_lengths) for _ in range(n)]
    assert pack_best_fit(df.limit(0)).count() == 0


def test_packing_efficiency(spark, sf_small):
    rows = {r.split: r for r in tk.packing_efficiency(spark, sf_small).collect()}
    raw = spark.read.parquet(f"{sf_small}/token_examples.parquet").collect()
    for split, r in rows.items():
        lens = [min(len(x.input_ids), 1024) for x in raw if x.split == split and x.input_ids]
        bins = best_fit_loads(lens, 1024)
        assert (r.n_examples, r.n_packs, r.n_tokens) == (len(lens), len(bins), sum(lens))
        assert r.pack_fill >= r.padded_fill and r.sequences_saved == len(lens) - len(bins)


def test_pack_concat_across_blocks(spark):
    import random

    from chatprep.operators.packing import pack_concat

    rng = random.Random(11)
    rows = [(i * 7 + rng.randint(0, 6), rng.choice(["train", "val"]), [rng.randint(0, 99) for _ in range(rng.randint(0, 300))])
            for i in range(400)] + [(10_000, "train", None)]
    df = spark.createDataFrame(rows, "example_id long, split string, input_ids array<int>")
    got = {(r.split, r.pack_index): list(r.input_ids) for r in pack_concat(df, 100).collect()}
    want = {}
    for split in ("train", "val"):
        flat = [t for _, s, ids in sorted(rows) if s == split and ids is not None for t in ids]
        for k in range(0, len(flat), 100):
            want[(split, k // 100)] = flat[k:k + 100]
    assert got == want


def test_labels_of_long_examples_take_linear_time(spark):
    turn = [*tk.USER_HEADER, 1, *tk.ASSISTANT_HEADER, 2, tk.TURN_END_ID]
    rows = [(1, "train", turn * 4000), (2, "train", [*tk.USER_HEADER, *tk.ASSISTANT_HEADER]), (3, "val", [2, None, *tk.ASSISTANT_HEADER, None, 2])]
    df = spark.createDataFrame(rows, "example_id long, split string, input_ids array<int>")
    began = time.monotonic()
    got = {r.example_id: r for r in tk.label_examples(df).collect()}
    assert time.monotonic() - began < 60
    for i, _, ids in rows:
        assert list(got[i].labels) == brute_labels(ids)


def test_joined_examples_are_labelled_on_their_own(spark):
    opened, going_on = [*tk.USER_HEADER, 1, *tk.ASSISTANT_HEADER, 2], [3, *tk.ASSISTANT_HEADER]
    rows = [(1, [opened, going_on, [4]]), (2, [going_on, [], opened]), (3, [opened]), (4, None)]
    df = spark.createDataFrame(rows, "i int, examples array<array<int>>").coalesce(1)
    labels = response_labels(F.flatten("examples"), tk.USER_HEADER, tk.ASSISTANT_HEADER, tk.PAD_ID, lengths=F.transform("examples", F.size))
    got = {r.i: r.labels for r in df.select("i", labels.alias("labels")).collect()}
    assert got == {i: examples and [x for e in examples for x in brute_labels(e)] for i, examples in rows}
