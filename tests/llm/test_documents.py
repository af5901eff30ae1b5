"""Corpus operators on small tables built here, odd rows included. All texts and personal data are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatprep.llm.components import connected_components
from chatprep.llm.decontamination import SEED, _matches, find_leaks, tile, tile_repetitive
from chatprep.llm.encoding import decode_ids, encode_texts, read_vocabulary
from chatprep.llm.fingerprints import GRAM, WINDOW, fingerprint_texts, winnow
from chatprep.llm.language_model import score_documents
from chatprep.llm import encoding as encoding_module
from chatprep.llm import near_duplicates as near_duplicates_module
from chatprep.llm.near_duplicates import near_duplicates
from chatprep.llm.personal_data import find_personal_data, mask_personal_data
from chatprep.llm.words import runs_of_words

SCHEMA = "doc_id long, text string, key string, row string, n long"  # with names that operators use themselves


def docs(spark, texts):
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, text, "k", None, 1) for i, text in rows], SCHEMA)


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (None, "one"), (5, "ß 漢字 \u0085 𝄞"), (6, "a " * 30_000)]


def test_components_match_a_search(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(1000 + i, 1001 + i) for i in range(40)] + [(5, 5)]
    parent = {n: n for link in links for n in link if link[0] != link[1]}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        if a != b:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    got = connected_components(spark, spark.createDataFrame(links, "x long, y long")).collect()
    assert {r.node: r.component for r in got} == {n: find(n) for n in parent} and len(got) == len(parent)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(spark):
    texts = {}
    for base in range(12):
        words = prose(base, 120).split()
        for copy in range(base % 4 + 1):
            edited = list(words)
            for _ in range(copy):
                edited[random.Random(base * 10 + copy).randrange(120)] = "EDIT"
            texts[base * 10 + copy] = " ".join(edited)
    texts |= {200: "Few WORDS", 201: "few words", 202: "few", 203: None, 204: "", 205: "  "}
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r for r in near_duplicates(spark, docs(spark, texts)).collect()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert all(r.n_shingles == len(sets[i]) and r.kept == (group[i] == i) for i, r in got.items())


def test_near_duplicates_among_many_similar_texts(spark):
    template, texts = prose(50, 150).split(), {}
    for i in range(300):
        rng, words = random.Random(i), list(template)
        for place in rng.sample(range(150), 7):
            words[place] = f"own{i}"
        texts[i] = " ".join(words)
        if i % 20 == 0:
            words[rng.randrange(150)] = "EDIT"
            texts[1000 + i] = " ".join(words)
    sets = {i: shingles(t) for i, t in texts.items()}
    linked = {(a, b) for a in texts for b in texts if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    assert linked == {(i, 1000 + i) for i in range(0, 300, 20)}
    got = {r.doc_id: r.component_id for r in near_duplicates(spark, docs(spark, texts)).collect()}
    assert got == {i: i - 1000 if i >= 1000 else i for i in texts}


def test_near_duplicates_hidden_in_a_large_group(spark):
    template, texts = prose(51, 300).split(), {}
    for i in range(2000):
        words = list(template)
        for place in random.Random(i).sample(range(300), 4):
            words[place] = f"own{i}"
        texts[i] = " ".join(words)
        if i % 10 == 0:
            start = random.Random(-i).randrange(5, 280)
            words[start:start + 14] = ["EDIT"] * 14
            texts[10_000 + i] = " ".join(words)
    sets = {i: shingles(t) for i, t in texts.items()}
    linked = [i for i in range(0, 2000, 10) if 100 * len(sets[i] & sets[10_000 + i]) >= 85 * len(sets[i] | sets[10_000 + i])]
    got = {r.doc_id: r.component_id for r in near_duplicates(spark, docs(spark, texts)).collect()}
    assert len(linked) > 150 and [i for i in linked if got[i] != got[10_000 + i]] == []


def test_long_texts_with_a_common_passage_are_not_compared(spark, monkeypatch):
    passage, compared = prose(60, 60), []
    texts = {i: prose(100 + i, 2500) + " " + passage + " " + prose(200 + i, 2500) for i in range(40)}
    texts[50] = texts[0] + " EDIT"
    confirm = near_duplicates_module._links

    def counted(spark, pairs, *args):
        compared.append(pairs.count())
        return confirm(spark, pairs, *args)

    monkeypatch.setattr(near_duplicates_module, "_links", counted)
    got = {r.doc_id: r.component_id for r in near_duplicates(spark, docs(spark, texts)).collect()}
    assert got == {i: 0 if i == 50 else i for i in texts} and sum(compared) <= 2


def test_leaks_survive_reordering(spark):
    passage = prose(77, 40).split()
    benchmark = spark.createDataFrame([(1, " ".join(passage)), (2, None), (3, ""), (4, prose(5, 30))], "item_id long, text string")
    texts = {10: prose(1, 50) + " " + " ".join(passage).upper(), 11: " ".join(passage[20:]) + " " + prose(2, 30) + " " + " ".join(passage[:20]),
             12: " ".join(passage[:12]) + " " + prose(3, 60), 13: prose(4, 300), 14: None, 15: ""}
    found = {(r.doc_id, r.item_id): r for r in find_leaks(spark, docs(spark, texts), benchmark).collect()}
    assert found.keys() == {(10, 1), (11, 1)} and found[10, 1].coverage == 1.0 and len(found[11, 1].tiles) == 2


def greedy_tiles(item, doc):
    """Tiles by comparing all places, the longest first."""
    item, doc, tiles = list(item), list(doc), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n] is not None:
                    n += 1
                best = max(best, (n, -i, -d))
        n, i, d = best[0], -best[1], -best[2]
        if n < SEED:
            return tiles
        tiles.append((i, d, n))
        item[i:i + n] = doc[d:d + n] = [None] * n


def test_tiles_match_brute_force():
    rng = np.random.default_rng(8)
    for size in (1, 2, 3, 6) * 10:
        item, doc = rng.integers(1, size + 1, rng.integers(4, 25)).astype(np.uint64), rng.integers(1, size + 1, rng.integers(4, 50)).astype(np.uint64)
        in_doc, in_item = _matches(*[runs_of_words(words, np.array([0, len(words)]), SEED)[0] for words in (doc, item)])
        assert tile(in_item, in_doc) == tile_repetitive(item, doc) == greedy_tiles(item.tolist(), doc.tolist())


def test_leaks_in_a_document_that_repeats_one_word(spark):
    benchmark = spark.createDataFrame([(1, "a " * 100), (2, "b " * 100)], "item_id long, text string")
    found = find_leaks(spark, docs(spark, {1: "a " * 1_000_000, 2: "b " * 50}), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.coverage) for r in found] == [(1, 1, 1.0)]


def test_personal_data_places_and_masks(spark):
    text = "é Write to a.b+c@mail.example.com, call +1 (555) 010-9999 or 10.0.0.255; card 4111 1111 1111 1111, not 999.1.1.1 or 4111 1111 1111 1112."
    frame = docs(spark, [(1, text), (1, text), (2, None), (3, ""), (4, "1" * 20_000), (5, "a" * 20_000 + "@")])
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind != "context"] for r in find_personal_data(spark, frame).collect()}
    assert [(kind, text[a:b]) for kind, a, b in got[1]] == [("email", "a.b+c@mail.example.com"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.255"),
                                                            ("card", "4111 1111 1111 1111")]
    assert got[2] == got[3] == got[4] == got[5] == []
    masked = [r.text for r in mask_personal_data(spark, frame).select("doc_id", "text").collect() if r.doc_id == 1]
    assert len(masked) == 2 and masked[0].startswith("é Write to [email], call [phone] or [ip]; card [card], not")


def test_context_finds_other_identifiers(spark):
    rows = [(i, f"reach user at 10.0.{i}.7 today") for i in range(30)] + [(100, "reach user at QX7731ZZ today"), (101, "version QX7731AA came out")]
    got = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(spark, docs(spark, rows)).collect()}
    assert got[100] == ["context"] and got[101] == []


def test_assigned_secrets_teach_their_context(spark):
    # All secrets are made up for the test.
    rows = [(i, f'x{i} token = "{random.Random(i).getrandbits(160):040x}" end') for i in range(20)]
    rows += [(100, 'y token = "k7f3q9" z'), (101, 'y flavour = "k7f3q8" z'), (102, "release 2024-01-17 of k7f3q7")]
    frame = docs(spark, rows).withColumn("spans", F.lit("own"))
    got = {r.doc_id: [(s.kind, s.end - s.start) for s in r.spans] for r in find_personal_data(spark, frame).collect()}
    assert all(got[i] == [("context", 40)] for i in range(20) if any(c.isalpha() for c in rows[i][1][-46:-6]))
    assert got[100] == [("context", 6)] and got[101] == got[102] == []


def test_encoding_matches_the_tokenizer(spark):
    from tokenizers import Tokenizer

    vocabulary = read_vocabulary()
    tokenizer = Tokenizer.from_str(vocabulary)
    rows = [*ODD, (7, "It's DON'T 12 ΑΣ<|endoftext|>x \x1cé")]
    out = decode_ids(spark, encode_texts(spark, docs(spark, rows), vocabulary), vocabulary).collect()
    assert len(out) == len(rows)
    for r in out:
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_winnowing_keeps_shared_passages():
    shared = prose(9, 40)[:GRAM + WINDOW - 1]
    one, two = winnow(prose(1, 80) + shared + prose(2, 10)), winnow(prose(3, 200) + shared + prose(4, 50))
    assert set(one[1].tolist()) & set(two[1].tolist())
    text = prose(6, 300)
    places, hashes = winnow(text, 5, 8)
    every = [winnow(text[i:i + 5], 5, 8)[1][0] for i in range(len(text) - 4)]
    want = sorted({max(range(i, i + 8), key=lambda j: (-int(every[j]), j)) for i in range(len(every) - 7)})
    assert places.tolist() == want and hashes.tolist() == [every[i] for i in want]


def test_short_texts_keep_a_fingerprint_when_half_is_replaced():
    for seed in range(200):
        text = prose(seed, 30)[:38 + seed % 80]
        edited = text[:(len(text) + 1) // 2] + prose(1000 + seed, 30)[:len(text) // 2]
        assert set(winnow(text)[1].tolist()) & set(winnow(edited)[1].tolist())


def test_fingerprint_likeness_matches_brute_force(spark):
    rows = [*ODD, *((100 + i, prose(i, 5 * i)[:i * 7] + prose(99, 40)) for i in range(30))]
    frame = docs(spark, rows).withColumn("other", F.lit(prose(99, 60))).withColumn("print", F.lit("replaced"))
    out = fingerprint_texts(spark, frame, {"text": "print"}, {"near": ("text", "other"), "same": ("other", "other")}).collect()
    assert len(out) == len(rows) and all(r.same == 1 for r in out)

    def hashes(text):
        return {int(h) for h in winnow(text or "")[1]}

    other = hashes(prose(99, 60))
    want = sorted((len(mine & other) / min(len(mine), len(other)) if mine else 0.0) for mine in (hashes(text) for _, text in rows))
    assert sorted(r.near for r in out) == want and len(set(want)) > 5
    assert all(len(r.print.split()) == len(winnow(dict(rows)[r.doc_id])[0]) for r in out if r.doc_id and r.doc_id >= 100)


def test_language_model_matches_brute_force(spark):
    texts = {1: "The cat sat on the mat", 2: "the cat ran", 3: None, 4: "", 5: "zebra", 6: "the cat ran"}
    words = {i: (t or "").lower().split() for i, t in texts.items()}
    singles = Counter(w for ws in words.values() if ws for w in ["<s>", *ws])
    pairs = Counter(p for ws in words.values() for p in zip(["<s>", *ws], ws))
    total = sum(singles.values())

    def score(a, b):
        return math.log((pairs[a, b] - 1) / (singles[a] - 1)) if pairs[a, b] > 1 else math.log(0.4 * ((singles[b] - 1) or 0.5) / total)

    got = {r.doc_id: r for r in score_documents(spark, docs(spark, texts)).collect()}
    for i, ws in words.items():
        assert got[i].n_words == len(ws)
        assert got[i].log_score == pytest.approx(sum(score(a, b) for a, b in zip(["<s>", *ws], ws)))
    assert got[3].mean_log_score is None


def test_common_shingles_are_counted_in_all_texts(spark):
    frame = docs(spark, enumerate(["a b c d e"] * 9 + ["f g h i j"] * 2 + ["k l m n o"]))
    counts = near_duplicates_module._shingle_counts(spark, frame)
    assert sorted(counts[counts > 0].tolist()) == [1, 2, 9]


def test_word_table_may_be_started_anew(monkeypatch):
    texts = [f"word{i % 7} Other, {i} <|endoftext|>x" if i % 4 else None for i in range(40)] + ["", " "]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    vocabulary = read_vocabulary()
    want = [ids for b in encoding_module._encode(vocabulary)(iter([batch])) for ids in b["ids"].to_pylist()]
    assert want == [encoding_module._tokenizer(vocabulary).encode(t or "", add_special_tokens=False).ids for t in texts]
    monkeypatch.setattr(encoding_module, "WORD_TABLE_ROWS", 5)
    monkeypatch.setattr(encoding_module, "ROWS_AT_ONCE", 3)
    assert [ids for b in encoding_module._encode(vocabulary)(iter([batch])) for ids in b["ids"].to_pylist()] == want
