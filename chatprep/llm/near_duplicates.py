"""Near duplicates: large groups by MinHash buckets, then every pair left by a join on rare shingles.

Documents with equal shingle sets form one class, and only one member of each class is compared.

First, documents that share MinHash values are put into common buckets, and a bucket's members are
compared with a few representatives. That links nearly all of a large group of near copies with work
that grows with its size, not with its square. It decides nothing else: what it misses is found next.

Then all pairs of documents that are not yet in one component are searched without loss. The shingles
of each set are ordered from rare to common. Two sets that overlap enough must share shingles among the
first few of both, the more the larger they are, so a join on those finds every such pair. Long documents
that have only a passage in common share too few of them and go no further. Each bit in which two parity maps differ stands for at least one shingle that only one set has,
so pairs with too many such bits are left out safely. All links are confirmed on whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatprep.llm.components import connected_components
from chatprep.llm.words import hash_words, mix, runs_of_words
from chatprep.session import ship_package
from chatprep.sources.tables import materialize

WORDS = 5
GROUPS = 3  # a bucket's key is one group of values of the first half and one of the second
WIDTH = 2
REPRESENTATIVES = 3  # of each bucket, besides its smallest id
PARITY = 512  # bits of a set's parity map: bit i tells whether an odd number of shingles has hash i
SHARED = 50  # near copies share one of their first shingles, and one more for each so many in the smaller set
BUCKET_BITS = 18  # shingles are counted by the first bits of their hashes
_SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>, parity array<long>"


def _shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and each text's offset among them."""
    shingles, offsets = runs_of_words(*hash_words(texts), WORDS)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _set_hashes(shingles: np.ndarray, offsets: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th hash of each text's whole set; 0 for an empty one."""
    out, filled = np.zeros(len(offsets) - 1, np.uint64), np.flatnonzero(np.diff(offsets))
    if len(filled):
        out[filled] = np.add.reduceat(mix(shingles, 1000 + k), offsets[filled])
    return out.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            shingles, offsets = _shingle_sets(part.column(1))
            sizes = np.diff(offsets)
            filled = np.flatnonzero(sizes)
            sketch = np.zeros((len(sizes), 2 * GROUPS * WIDTH), np.uint64)
            if len(filled):
                for k in range(sketch.shape[1]):
                    sketch[filled, k] = np.minimum.reduceat(mix(shingles, k + 1), offsets[filled])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * sketch.shape[1]),
                                             pa.array(sketch.ravel().view(np.int64)))
            slots = np.repeat(np.arange(len(sizes)), sizes) * PARITY + (mix(shingles) % np.uint64(PARITY)).astype(np.int64)
            odd = (np.bincount(slots, minlength=len(sizes) * PARITY) & 1).astype(np.uint8)
            parity = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * (PARITY // 64)),
                                              pa.array(np.packbits(odd).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).cast(pa.int64()), pa.array(sizes.astype(np.int64)), pa.array(_set_hashes(shingles, offsets, 0)),
                 pa.array(_set_hashes(shingles, offsets, 1)), lists, parity],
                names=["doc_id", "n_shingles", "set_a", "set_b", "sketch", "parity"])


def _confirmed(threshold: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                n = part.num_rows
                both = pa.concat_arrays([part.column(2).cast(pa.large_string()), part.column(3).cast(pa.large_string())])
                shingles, offsets = _shingle_sets(both)
                linked = np.zeros(n, bool)
                for i in range(n):
                    one, two = shingles[offsets[i]:offsets[i + 1]], shingles[offsets[n + i]:offsets[n + i + 1]]
                    shared = len(np.intersect1d(one, two, assume_unique=True))
                    linked[i] = 100 * shared >= threshold * (len(one) + len(two) - shared)
                yield part.select([0, 1]).filter(pa.array(linked))
    return confirm


def _rare_first(threshold: int, counts: np.ndarray):
    """Each set's size and first shingles, from rare to common, that a near copy must share some of."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                shingles, offsets = _shingle_sets(part.column(1))
                count = counts[_buckets(shingles)]
                whole, shingles, sizes = _set_hashes(shingles, offsets, 0), shingles.view(np.int64), np.diff(offsets)
                shingles = shingles[np.lexsort((shingles, count, np.repeat(np.arange(len(sizes)), sizes)))]
                first = np.where(sizes > 0, sizes * (100 - threshold) // 100 + sizes // SHARED + 1, 0)
                ends = np.cumsum(first)
                taken = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends + first, first)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(shingles[taken]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(whole), pa.array(sizes.astype(np.int64)), lists],
                                                 names=["rep", "set_a", "size", "shingles"])
    return select


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            np.add.at(counts, _buckets(_shingle_sets(batch.column(1).slice(at, 256))[0]), 1)
    filled = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], names=["bucket", "n"])


def _shingle_counts(spark: SparkSession, docs: DataFrame) -> np.ndarray:
    """How many shingles of all texts fall into each bucket; those of a common shingle stand out.

    The counts only order the shingles; any order finds the same pairs, a good one with less work.
    """
    found = materialize(spark, docs.mapInArrow(_bucket_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")), "shingle-counts").toArrow()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def _bucket_pairs(classes: DataFrame) -> DataFrame:
    """Pairs of each bucket's members with its representatives: those with the smallest hashes in it."""
    def group(side: int, i: int):
        return [F.col("sketch")[(side * GROUPS + i) * WIDTH + k] for k in range(WIDTH)]
    keys = [F.xxhash64(F.lit(i), F.lit(j), *group(0, i), *group(1, j)) for i in range(GROUPS) for j in range(GROUPS)]
    members = classes.select("rep", F.explode(F.array(*keys)).alias("key"))
    picks = {f"other_{k}": F.min_by("rep", F.xxhash64("key", "rep", F.lit(k))) for k in range(REPRESENTATIVES)}
    chosen = members.groupBy("key").agg(F.count("*").alias("n"), F.min("rep").alias("other"),
                                        *[c.alias(name) for name, c in picks.items()]).filter("n > 1").drop("n")
    return (members.join(chosen, "key").select("rep", F.explode(F.array("other", *picks)).alias("other"))
            .filter("rep != other").select(F.least("rep", "other").alias("a"), F.greatest("rep", "other").alias("b"))
            .distinct())


def _may_match(threshold: int) -> str:
    """Whether the sets of ``a`` and ``b`` can be near copies, by their sizes and parity maps."""
    differing = " + ".join(f"bit_count(a_parity[{k}] ^ b_parity[{k}])" for k in range(PARITY // 64))
    return (f"100 * least(a_size, b_size) >= {threshold} * greatest(a_size, b_size) "
            f"AND {100 + threshold} * ({differing}) <= {100 - threshold} * (a_size + b_size)")


def _pairs_across(spark: SparkSession, firsts: DataFrame, reps: DataFrame, threshold: int) -> DataFrame:
    """All pairs from different components that can overlap enough, judged by sizes and places.

    ``firsts`` comes from ``_rare_first``, ``reps`` has ``rep, set_a, parity, component``. Two members of
    the component that has most of a shingle's documents never meet, so a large group costs no work on
    its own pairs.
    """
    firsts = firsts.groupBy("rep", "set_a").agg(F.first("size").alias("size"), F.first("shingles").alias("shingles"))
    entries = materialize(spark, firsts.join(reps.drop("parity"), ["rep", "set_a"]).select(
        "rep", "set_a", "component", "size", F.posexplode("shingles").alias("place", "shingle")), "rare-shingles")
    largest = (entries.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle")
               .agg(F.max_by("component", "n").alias("largest"), F.count("*").alias("components"))
               .filter("components > 1").drop("components"))
    entries = materialize(spark, entries.join(largest, "shingle").withColumn("inside", F.expr("component = largest"))
                          .drop("largest").join(reps.drop("component"), ["rep", "set_a"]), "shared-shingles")
    # The smaller set of a pair must have the shingle even earlier than the larger one.
    small = entries.filter(f"(place - size DIV {SHARED}) * {100 + threshold} <= size * {100 - threshold}").select(
        "shingle", F.explode(F.expr("if(inside, array(false), array(false, true))")).alias("inside"),
        F.col("rep").alias("a"), F.col("component").alias("a_in"), F.col("size").alias("a_size"), F.col("place").alias("a_place"),
        F.col("parity").alias("a_parity"))
    large = entries.select("shingle", "inside", F.col("rep").alias("b"), F.col("component").alias("b_in"),
                           F.col("size").alias("b_size"), F.col("place").alias("b_place"), F.col("parity").alias("b_parity"))
    return small.join(large, ["shingle", "inside"]).filter(
        f"a_in != b_in AND (a_size < b_size OR a_size = b_size AND a < b) "
        f"AND {100 + threshold} * (least(a_size - a_place, b_size - b_place) + a_size DIV {SHARED}) >= {threshold} * (a_size + b_size) "
        f"AND {_may_match(threshold)}").groupBy("a", "b", "a_size").count().filter(f"count > a_size DIV {SHARED}").select("a", "b")


def _links(spark: SparkSession, pairs: DataFrame, docs: DataFrame, threshold: int) -> DataFrame:
    """The pairs whose texts are near copies."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = materialize(spark, docs.join(ends, "doc_id", "left_semi"), "candidates")
    return materialize(
        spark, pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b").mapInArrow(_confirmed(threshold), "a long, b long"), "links")


def near_duplicates(spark: SparkSession, docs: DataFrame, threshold: int = 85) -> DataFrame:
    """The group of near copies of each document: ``doc_id, n_shingles, component_id, kept``.

    A document's set holds its distinct shingles of five lower-cased words (``n_shingles``). Two
    documents are linked when their sets' intersection is at least ``threshold`` percent of their
    union; ``component_id`` is the smallest ``doc_id`` reachable over links, and ``kept`` marks the
    document that has it.

    A text with one to four words is one shingle. Null, empty and blank texts have an empty set and
    are linked with nothing. Rows that repeat a ``doc_id`` are grouped by their own texts. A row whose
    ``doc_id`` is null takes the component of documents with an equal set, or null, and is kept only
    if there is none. Other columns are not read. An empty table gives an empty result.
    """
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(spark, docs.mapInArrow(_signatures, _SIGNATURE), "signatures")
    classes = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("rep"), *[F.first(c).alias(c) for c in ("n_shingles", "sketch", "parity")])
    classes = materialize(spark, classes, "classes")

    sides = {c: classes.select(F.col("rep").alias(c), F.col("n_shingles").alias(f"{c}_size"), F.col("parity").alias(f"{c}_parity"))
             for c in ("a", "b")}
    pairs = materialize(spark, _bucket_pairs(classes).join(sides["a"], "a").join(sides["b"], "b")
                        .filter(_may_match(threshold)).select("a", "b").distinct(), "pairs")
    components = connected_components(spark, _links(spark, pairs, docs, threshold))
    reps = classes.join(components.withColumnRenamed("node", "rep"), "rep", "left").select(
        "rep", "set_a", "parity", F.coalesce("component", "rep").alias("component"))
    firsts = docs.filter("doc_id IS NOT NULL").mapInArrow(
        _rare_first(threshold, _shingle_counts(spark, docs)), "rep long, set_a long, size long, shingles array<long>")
    pairs = materialize(spark, _pairs_across(spark, firsts, reps, threshold), "pairs")
    components = connected_components(spark, components.union(_links(spark, pairs, docs, threshold)))

    grouped = classes.select("set_a", "set_b", "rep").join(components.withColumnRenamed("node", "rep"), "rep", "left")
    component = F.coalesce("component", "rep", "doc_id")
    return signed.join(grouped, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))
