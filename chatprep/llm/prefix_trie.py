"""Trie of conversation prefixes: which openings conversations share, and what sharing them saves.

A conversation's turns stand in positional columns, ``COLUMNS`` of them a row, and one ROLLUP over these
aggregates all prefixes at once. A long conversation goes on in further rows. Those are grouped by the
node that the row before them ends at, too, so that each row's prefixes continue that node's.

A node is represented by its member with the smallest id. That member then represents a whole run of
nodes, from the depth where it leaves all smaller ids' paths to its own end. Everything about a node's
subtree is therefore a sum over the node's members, which a second ROLLUP computes; no walk over the
tree's levels is needed.

Turns are handled as digests. Texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatprep.operators.packing import prefix_before
from chatprep.session import ship_package
from chatprep.sources.tables import materialize

COLUMNS = 8  # turns in a row
IDS_AT_ONCE = 4096  # written into one text at most
_TURNS = [f"turn_{i}" for i in range(1, COLUMNS + 1)]
_WORD = r"[^\x20\x09-\x0D]+"


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, turn``: each turn's place in its conversation, from 1, its digest and its words.

    Turns are in the order of ``turn``, null first, and then of their digests. A null ``role`` or ``text``
    counts as empty. Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turns = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).cast("long").alias("one"),
        F.struct("turn", F.struct(digest.alias("digest"), F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words")).alias("turn_id")).alias("at"))
    return prefix_before(turns, "conv_id", "at", "one", "before").select(
        "conv_id", (F.col("before") + 1).alias("place"), F.col("at.turn_id").alias("turn"))


def _node_key(turns: list[Column], empty: Column) -> list[Column]:
    """Two 64-bit hashes of the node that a row's turns lead to from the one before the row."""
    return [F.col(f"key_{k}").bitwiseXOR(F.when(empty, 0).otherwise(F.xxhash64(F.lit(k), "row", *turns))) for k in (0, 1)]


def _rows_of_turns(turns: DataFrame) -> DataFrame:
    """Conversations with their turns in columns, and what precedes and follows each row of them."""
    rows = turns.withColumn("row", F.expr(f"(greatest(place, 1) - 1) DIV {COLUMNS}")).groupBy("conv_id", "row").agg(
        *[F.max(F.when(F.col("place") == F.col("row") * COLUMNS + i, F.col("turn"))).alias(name) for i, name in enumerate(_TURNS, 1)],
        F.max("place").alias("last"), F.sum("turn.words").alias("words"))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    keys = [F.coalesce(F.bit_xor(F.xxhash64(F.lit(k), "row", *_TURNS)).over(earlier), F.lit(0)).alias(f"key_{k}") for k in (0, 1)]
    return rows.select("conv_id", "row", *_TURNS, *keys, F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("words_before"),
                       F.max("last").over(whole).alias("n_turns"), F.coalesce(F.sum("words").over(whole), F.lit(0)).alias("n_words"))


def _nodes(spark: SparkSession, rows: DataFrame, aggregates: str) -> DataFrame:
    """One row for each prefix: its keys and its parent's, its depth, the words before its last turn, and ``aggregates``."""
    found = spark.sql(
        f"SELECT row, key_0, key_1, words_before, {', '.join(_TURNS)}, {COLUMNS} - bit_count(grouping_id()) AS used, {aggregates} "
        f"FROM {{rows}} GROUP BY row, key_0, key_1, words_before, ROLLUP ({', '.join(_TURNS)})", rows=rows)
    # A shorter conversation's empty columns are no turns, and a later row's start is the end of the row before it.
    found = found.filter(F.when(F.col("used") == 0, F.col("row") == 0).otherwise(F.get(F.array(*_TURNS), F.col("used") - 1).isNotNull()))
    earlier = [F.when(F.col("used") > i, F.col(name)) for i, name in enumerate(_TURNS, 1)]
    words = sum((F.coalesce(turn["words"], F.lit(0)) for turn in earlier), F.col("words_before"))
    return found.select("*", F.array(*_node_key(_TURNS, F.col("used") == 0)).alias("node"), F.array(*_node_key(earlier, F.col("used") <= 1)).alias("parent"),
                        (F.col("row") * COLUMNS + F.col("used")).alias("depth"), words.alias("words_above")).drop(*_TURNS)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of each node's texts, which follow one another, joined by commas."""
    node, state = None, sha256()
    for batch in batches:
        for found, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if found != node:
                if node:
                    yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}])
                node, state = found, sha256()
            else:
                state.update(b",")
            state.update(ids.encode())
    if node:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}])


def _ends(rows: DataFrame) -> DataFrame:
    """For each node at which conversations end, the digest of their ids, ascending."""
    last = rows.filter(f"row = greatest(n_turns - 1, 0) DIV {COLUMNS}")
    ids = last.groupBy(F.array(*_node_key(_TURNS, F.col("n_turns") == 0)).alias("node"), F.expr(f"floor(conv_id / {IDS_AT_ONCE})").alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    return ids.repartition("node").sortWithinPartitions("node", "part").mapInArrow(_hash_lists, "node array<long>, ends_sha256 string")


def prefix_trie(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """One row for each distinct prefix of the conversations, the empty one included.

    ``turns`` is like the result of ``numbered_turns``; a row with place 0 and no turn makes a conversation
    count even if it has no turns. Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (words that need no second pass when each node
    of the subtree is computed once) and ``ends_sha256`` (of the ids of the conversations that end there).
    Repeated conversations share all their nodes. An empty table gives an empty result.
    """
    ship_package(spark)
    rows = materialize(spark, _rows_of_turns(turns), "trie-rows")
    nodes = materialize(spark, _nodes(spark, rows, "min(conv_id) AS conv_id, max(n_turns) AS longest"), "trie-nodes")
    firsts = nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "words_above", "parent")).alias("first"),
                                          F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    firsts = firsts.select("conv_id", "leaf", "first.*").join(parents, "parent", "left").select(
        "conv_id", "leaf", F.col("depth").alias("first"), "words_above", "parent_conv_id")
    # What a member shares with smaller ids: the words above the first node that it represents, or all of them.
    members = rows.join(firsts, "conv_id", "left").withColumn("shared", F.coalesce("words_above", "n_words"))
    branches = ", ".join(f"count_if(first = row * {COLUMNS} + {i})" for i in range(1, COLUMNS + 2))
    found = _nodes(spark, members, f"count(*) AS n_convs, min(struct(conv_id, n_turns, first, shared, parent_conv_id)) AS top, "
                                   f"sum(leaf) AS n_leaves, sum(shared) AS shared, array({branches}) AS branches")
    depth = F.col("depth")
    return found.join(_ends(rows), "node", "left").select(
        F.col("top.conv_id").alias("conv_id"), depth.cast("long").alias("depth"),
        F.when(depth > 0, F.when(F.col("top.first") == depth, F.col("top.parent_conv_id")).otherwise(F.col("top.conv_id"))).alias("parent_conv_id"),
        "n_convs", (F.get("branches", "used") + (F.col("top.n_turns") > depth).cast("long")).alias("n_children"), "n_leaves",
        (F.col("shared") - F.col("top.shared") - (F.col("n_convs") - 1) * F.col("words_above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
