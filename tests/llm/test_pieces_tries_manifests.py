"""Piece encoding, prefix tries and manifests against brute force. All texts and chat turns are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from chatprep.llm.merkle import check_against_manifest, row_digest
from chatprep.llm.piece_encoding import LONG_WORD, decode_pieces, encode_pieces, merge_by_score, read_model
from chatprep.llm.prefix_trie import COLUMNS, numbered_turns, prefix_trie


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_agenda_takes_the_best_pair_first():
    scores = {"ab": -1.0, "bc": -2.0, "abc": -3.0, "cd": -0.5, "aa": -1.0}
    assert merge_by_score("abcd", scores) == ["ab", "cd"]
    assert merge_by_score("abc", scores) == ["abc"]
    assert merge_by_score("aaa", scores) == ["aa", "a"]
    assert merge_by_score("", scores) == []


def test_pieces_match_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    model, rng = read_model(), random.Random(3)
    library = SentencePieceProcessor(model_proto=model)
    parts = [" ", "  ", "▁", "a", "the", "ing", "\n", "\t", "é", "漢", "𝄞", "́", "2024", "<s>", "<0x41>", "\x00", "привет", "};", "The "]
    texts = [None, "", " ", "   ", "one", "one", "x" * 5 * LONG_WORD, "word " * 20_000, *("".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(500))]
    frame = spark.createDataFrame([(i, text, "k", [1]) for i, text in enumerate(texts)], "doc_id long, text string, decoded string, ids array<int>")
    out = decode_pieces(spark, encode_pieces(spark, frame, model), model).collect()
    assert len(out) == len(texts)
    for r in out:
        assert r.ids == library.encode(r.text or "") and r.decoded == library.decode(r.ids)
    assert encode_pieces(spark, frame.limit(0), model).count() == 0


def test_any_ids_are_decoded_as_the_library_does(spark):
    from sentencepiece import SentencePieceProcessor

    model = read_model()
    library = SentencePieceProcessor(model_proto=model)
    rows = [(None,), ([],), ([0, 264],), ([264, 0],), ([198, 264],), ([1, 264, 2],)]
    for r in decode_pieces(spark, spark.createDataFrame(rows, "ids array<int>"), model).collect():
        assert r.decoded == library.decode(r.ids or [])


def brute_trie(conversations):
    """For each prefix: members, children, leaves and saved words of its subtree, and who ends there."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    found = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if len(q) == len(p) + 1)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        found.add((min(convs), len(prefix), parent, len(convs), len(children), len(leaves), saved, sha(ends)))
    return found


def test_trie_matches_brute_force(spark):
    rng, conversations = random.Random(8), {}
    for conv in range(0, 15_000, 250):
        start = list(conversations[rng.choice(list(conversations))]) if conversations and rng.random() < 0.8 else []
        turns = start[:rng.randint(0, len(start))]
        conversations[conv] = turns + [(rng.choice("ua"), rng.choice(["hi there", "", "so", "a b c"])) for _ in range(rng.choice([0, 1, 2, COLUMNS, 2 * COLUMNS]))]
    conversations[-3] = []
    rows = [(conv, place, role or None, text or None, 1) for conv, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = numbered_turns(spark.createDataFrame([*rows, (None, 1, "u", "no conversation", 1)], "conv_id long, turn long, role string, text string, place int"))
    empty = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long").select(
        "conv_id", F.lit(0).cast("long").alias("place"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"))
    got = prefix_trie(spark, turns.union(empty)).collect()
    assert {tuple(r) for r in got} == brute_trie(conversations) and len(got) == len({(r.conv_id, r.depth) for r in got})
    assert prefix_trie(spark, turns.limit(0)).count() == 0


def test_turns_without_a_number_come_first(spark):
    rows = [(1, 2, "u", "last"), (1, None, "u", "first"), (1, 0, "u", "same"), (1, 0, "u", "same")]
    got = numbered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    digest = {text: hashlib.md5(f"1:u{text}".encode()).digest() for text in ("first", "same", "last")}
    assert [bytes(r.turn.digest) for r in sorted(got, key=lambda r: r.place)] == [digest[t] for t in ("first", "same", "same", "last")]


def brute_tree(digests, fanout):
    """The top digest, and for each leaf the siblings on its way up: those to its left and to its right."""
    paths, groups = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(at, min(at + fanout, len(digests))) for at in range(0, len(digests), fanout)]
        for run in runs:
            for node in run:
                for leaf in groups[node]:
                    paths[leaf].append(([digests[i] for i in run if i < node], [digests[i] for i in run if i > node]))
        groups = [[leaf for node in run for leaf in groups[node]] for run in runs]
        digests = [sha(*(digests[i] for i in run)) for run in runs]
    return digests[0], paths


@pytest.mark.parametrize("fanout", [2, 5])
def test_manifest_matches_brute_force(spark, fanout):
    sizes = {None: 1, "de": 3, "en": 1400, "é": 17, "": 2}
    rows = [(i * 10 + len(lang or "x"), lang, sha(f"{lang}{i}"), sha(f"{lang}{i}", "changed" if i % 7 == 0 else "")) for lang, n in sizes.items() for i in range(n)]
    rows = [(i, lang, leaf, leaf if sha(leaf) < "8" else now, "x") for i, lang, leaf, now in rows]
    got = {(r.doc_id, r.leaf): r for r in check_against_manifest(spark, spark.createDataFrame(rows, "doc_id long, lang string, leaf string, received string, place string"), fanout).collect()}
    languages = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = [sorted(r for r in rows if r[1] == lang) if lang is not None else [r for r in rows if r[1] is None] for lang in languages]
    trees = [brute_tree([r[2] for r in group], fanout) for group in groups]
    root, upper = brute_tree([top for top, _ in trees], fanout)
    assert len(got) == len(rows)
    for group, (top, paths), above in zip(groups, trees, upper):
        for (doc_id, _, leaf, received, _), path in zip(group, paths):
            folded = received
            for left, right in path + above:
                folded = sha(*left, folded, *right)
            r = got[doc_id, leaf]
            assert (r.subroot, r.root, r.folded_root, r.verified) == (top, root, folded, folded == root) and r.verified == (leaf == received)
            assert r.proof_sha256 == sha(*(digest for left, right in path + above for digest in left + right))


def test_manifest_of_odd_rows(spark):
    schema = "doc_id long, lang string, leaf string, received string"
    assert check_against_manifest(spark, spark.createDataFrame([], schema)).count() == 0
    rows = [(None, None, "a", "a"), (1, None, "b", "b"), (1, None, "b", "b"), (2, "x", None, None)]
    got = check_against_manifest(spark, spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 4 and all(r.verified for r in got)
    text = spark.createDataFrame([(1, None, "é")], "a int, b string, c string").select(row_digest("a", "b", "c").alias("d")).first().d
    assert text == sha("1:1", "-", "2:é")
