"""Benchmark leaks by greedy string tiling.

A benchmark passage and a document become candidates when they share a run of ``SEED`` words. The pair
is then tiled: the longest run of words found in both, among words no tile covers yet, becomes a tile,
again and again until no run of ``SEED`` words is left. Runs are found by Karp-Rabin hashes. The share of
the passage that its tiles cover doesn't depend on their order, so reordered passages are caught too.

The benchmark is taken in blocks of bounded size, which every task holds in memory while it reads its
documents once; neither side is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatprep.llm.columns import slices_by_bytes
from chatprep.llm.words import BASE, INVERSE, hash_words, powers, runs_of_words
from chatprep.session import ship_package

SEED = 4
MIN_COVERAGE = 0.6
BLOCK_BYTES = 32 << 20
LISTED_PLACES = 1 << 20  # pairs of texts that match at more places are tiled without listing them
_RESULT = "doc_id long, item_id long, coverage double, tiles array<struct<item_word:int,doc_word:int,words:int>>"


def tile(item_places: np.ndarray, doc_places: np.ndarray, seed: int = SEED) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(first word in the item, first word in the document, words)`` of one pair.

    The two arrays hold, pairwise, the places where a run of ``seed`` words occurs in both texts. Of
    equally long runs, the first in the item, then in the document, is taken.
    """
    tiles = []
    while len(item_places):
        # Neighbours on one diagonal (place in the document less place in the item) form longer runs.
        diagonal = doc_places - item_places
        order = np.lexsort((item_places, diagonal))
        item_places, doc_places, diagonal = item_places[order], doc_places[order], diagonal[order]
        breaks = np.flatnonzero((np.diff(diagonal) != 0) | (np.diff(item_places) != 1)) + 1
        starts = np.concatenate([[0], breaks])
        lengths = np.diff(np.append(starts, len(item_places))) + seed - 1
        best = min(np.flatnonzero(lengths == lengths.max()), key=lambda i: (item_places[starts[i]], doc_places[starts[i]]))
        item_at, doc_at, length = int(item_places[starts[best]]), int(doc_places[starts[best]]), int(lengths[best])
        tiles.append((item_at, doc_at, length))
        free = (((item_places + seed <= item_at) | (item_places >= item_at + length))
                & ((doc_places + seed <= doc_at) | (doc_places >= doc_at + length)))
        item_places, doc_places = item_places[free], doc_places[free]
    return tiles


class _Runs:
    """Hashes of all runs of any length in a text, and which words no tile covers yet."""

    def __init__(self, words: np.ndarray):
        self.sums = np.append(np.uint64(0), np.cumsum(words * powers(BASE, len(words))))
        self.shifts = powers(INVERSE, len(words))
        self.covered = np.zeros(len(words), bool)

    def free(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the runs without covered words."""
        covered = np.append(0, np.cumsum(self.covered))
        places = np.flatnonzero(covered[length:] == covered[:-length])
        return places, (self.sums[places + length] - self.sums[places]) * self.shifts[places]


def tile_repetitive(item: np.ndarray, doc: np.ndarray, seed: int = SEED) -> list[tuple[int, int, int]]:
    """The tiles that :func:`tile` finds, from the word hashes of both texts.

    The length of each tile is found by bisection, so memory grows with the texts and not with the
    number of places where they match.
    """
    item_runs, doc_runs, tiles = _Runs(item), _Runs(doc), []

    def first_match(length: int) -> tuple[int, int] | None:
        places, hashes = item_runs.free(length)
        doc_places, doc_hashes = doc_runs.free(length)
        if not len(places) or not len(doc_places):
            return None
        known, first = np.unique(hashes, return_index=True)
        at = np.minimum(np.searchsorted(known, doc_hashes), len(known) - 1)
        hits = np.flatnonzero(known[at] == doc_hashes)
        if not len(hits):
            return None
        item_at = first[at[hits]].min()
        return int(places[item_at]), int(doc_places[hits[np.argmax(first[at[hits]] == item_at)]])

    longest = min(len(item), len(doc))
    while longest >= seed and (best := first_match(seed)):
        low, high = seed, longest
        while low < high:
            middle = (low + high + 1) // 2
            if found := first_match(middle):
                low, best = middle, found
            else:
                high = middle - 1
        longest = low
        tiles.append((*best, longest))
        item_runs.covered[best[0]:best[0] + longest] = doc_runs.covered[best[1]:best[1] + longest] = True
    return tiles


def _matches(runs: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a place in ``runs`` and a place in ``seeds`` with equal hashes."""
    order = np.argsort(seeds, kind="stable")
    low = np.searchsorted(seeds, runs, side="left", sorter=order)
    counts = np.searchsorted(seeds, runs, side="right", sorter=order) - low
    return np.repeat(np.arange(len(runs)), counts), order[_ranges(low, counts)]


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` consecutive numbers from each start."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _leaks(ids: pa.Array, texts: pa.Array, min_coverage: float):
    """Search documents for the passages ``texts``."""
    words, offsets = hash_words(texts)
    n_words = np.diff(offsets)
    runs, run_offsets = runs_of_words(words, offsets, SEED)
    # Each different run, the passages that hold it and how often they do.
    known, run = np.unique(runs, return_inverse=True)
    holders, repeats = np.unique(run * len(texts) + np.repeat(np.arange(len(texts)), np.diff(run_offsets)), return_counts=True)
    first_holder = np.searchsorted(holders, np.arange(len(known) + 1) * len(texts))

    def candidates(doc: np.ndarray, run: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Document, passage and number of matching places of pairs that may reach the coverage."""
        in_doc, times = np.unique(doc * len(known) + run, return_counts=True)
        starts, counts = first_holder[in_doc % len(known)], np.diff(first_holder)[in_doc % len(known)]
        at = _ranges(starts, counts)
        pairs, pair = np.unique(np.repeat(in_doc // len(known), counts) * len(texts) + holders[at] % len(texts), return_inverse=True)
        places = np.bincount(pair, repeats[at] * np.repeat(times, counts), len(pairs))
        # Tiles cover only words of matching runs.
        likely = np.bincount(pair, repeats[at], len(pairs)) * SEED >= min_coverage * n_words[pairs % len(texts)]
        return zip((pairs // len(texts))[likely].tolist(), (pairs % len(texts))[likely].tolist(), places[likely].tolist())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in slices_by_bytes(batch, "text") if len(known) else []:
                doc_words, doc_offsets = hash_words(part.column("text"))
                doc_runs, doc_run_offsets = runs_of_words(doc_words, doc_offsets, SEED)
                at = np.minimum(np.searchsorted(known, doc_runs), len(known) - 1)
                hits = np.flatnonzero(known[at] == doc_runs)
                bounds = np.searchsorted(hits, doc_run_offsets)
                for d, i, places in candidates(np.repeat(np.arange(part.num_rows), np.diff(bounds)), at[hits]):
                    if places <= LISTED_PLACES:
                        own = hits[bounds[d]:bounds[d + 1]]
                        in_doc, in_item = _matches(doc_runs[own], runs[run_offsets[i]:run_offsets[i + 1]])
                        tiles = tile(in_item, own[in_doc] - doc_run_offsets[d], SEED)
                    else:
                        tiles = tile_repetitive(words[offsets[i]:offsets[i + 1]], doc_words[doc_offsets[d]:doc_offsets[d + 1]], SEED)
                    tiles = [(a, b, min(n, int(n_words[i]))) for a, b, n in tiles]
                    coverage = sum(n for _, _, n in tiles) / n_words[i]
                    if coverage >= min_coverage:
                        found.append((part.column("doc_id")[d].as_py(), ids[i].as_py(), float(coverage),
                                      [dict(zip(("item_word", "doc_word", "words"), t)) for t in tiles]))
            columns = list(zip(*found)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64()),
                 pa.array(columns[3], pa.list_(pa.struct([("item_word", pa.int32()), ("doc_word", pa.int32()), ("words", pa.int32())])))],
                names=["doc_id", "item_id", "coverage", "tiles"])
    return search


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Documents that contain a benchmark passage: ``doc_id, item_id, coverage, tiles``.

    One row for each document and passage whose tiles cover at least ``min_coverage`` of the passage's
    words (lower-cased, split at white space). A passage of fewer than ``SEED`` words matches only a
    document that is exactly that passage. Null, empty and blank texts on either side match nothing.
    Repeated rows are reported like others; other columns are not read.
    """
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).dropna(subset=["text"])
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = n_bytes // BLOCK_BYTES + 1
    result = None
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids, texts = (pa.concat_arrays(part.column(c).chunks) if part.num_rows else pa.array([], t) for c, t in (
            ("item_id", pa.int64()), ("text", pa.string())))
        found = docs.mapInArrow(_leaks(ids, texts, min_coverage), _RESULT)
        result = found if result is None else result.union(found)
    return result
