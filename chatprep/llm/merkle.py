"""Merkle manifest: digests by which a reader checks single documents against one digest of the dataset.

The leaves of each language are hashed in runs of ``fanout`` until one digest is left, and the digests of
the languages likewise give the root. A parent keeps a copy of its hash state from before each child's
slot. To fold a changed leaf, the matching state goes on with the replacement and the siblings to its
right; what lies to its left is never hashed again.

Trees are built in blocks of consecutive nodes, so a block's task holds a bounded number of them however
large a language is. Digests go up from block to block, and the siblings above a block come down to it.
Texts are read once, to make the leaves, and never shuffled.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatprep.operators.packing import in_blocks
from chatprep.session import ship_package
from chatprep.sources.tables import materialize

BLOCK_NODES = 512  # at most, in a task's tree
_NODES = "tree string, place long, name string, digest string"
_PATHS = f"{_NODES}, top string, lefts array<string>, rights array<string>"
_CHECKED = "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the columns' texts, each as its number of UTF-8 bytes, ``:`` and the text; null is ``-``."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Number each tree's nodes from 0, and add the tree's ``size``."""
    blocks = in_blocks(nodes, "tree", *order)
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    runs = blocks.groupBy("tree", "_block").agg(F.min("_at").alias("first"), F.count("*").alias("n")).select(
        "tree", "_block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return blocks.join(runs, ["tree", "_block"]).select(*nodes.columns, (F.col("_at") + F.col("shift")).alias("place"), "size")


def _levels(size: int, fanout: int) -> int:
    """How often a block's nodes are hashed in runs: until one is left, also in a tree's last, shorter block."""
    levels, span = 0, 1
    while span < size and span * fanout <= BLOCK_NODES:
        levels, span = levels + 1, span * fanout
    return levels


def _block_of(fanout: int) -> Column:
    return F.expr(f"place DIV {fanout ** _levels(BLOCK_NODES, fanout)}")


def _hash_runs(digests: list[bytes], levels: int, fanout: int) -> tuple[bytes, list[list[tuple]]]:
    """The block's top digest and, for each level, what its nodes' parents keep for each slot: the hash
    state before it, the siblings to its left and those to its right."""
    slots = []
    for _ in range(levels):
        kept, parents = [], []
        for at in range(0, len(digests), fanout):
            run, state = digests[at:at + fanout], sha256()
            for k, digest in enumerate(run):
                kept.append((state.copy(), b"".join(run[:k]), b"".join(run[k + 1:])))
                state.update(digest)
            parents.append(state.hexdigest().encode())
        slots.append(kept)
        digests = parents
    return digests[0], slots


def _fold(digest: bytes, path: list[tuple]) -> bytes:
    """The root that follows when ``digest`` stands in its slot."""
    for state, _, right in path:
        state = state.copy()
        state.update(digest + right)
        digest = state.hexdigest().encode()
    return digest


def _in_order(block: pa.Table, column: str, fanout: int) -> tuple[pa.Table, list[list[tuple]], bytes]:
    block = block.sort_by("place")
    top, slots = _hash_runs([d.encode() for d in block[column].to_pylist()], _levels(block["size"][0].as_py(), fanout), fanout)
    return block, slots, top


def _paths(slots: list[list[tuple]], fanout: int, above: list[tuple]):
    for at in range(len(slots[0]) if slots else 1):
        path = []
        for kept in slots:
            path.append(kept[at])
            at //= fanout
        yield path + above


def _tops(fanout: int, span: int):
    def top(block: pa.Table) -> pa.Table:
        block, _, digest = _in_order(block, "digest", fanout)
        return pa.table({"tree": block["tree"][:1], "place": [block["place"][0].as_py() // span], "name": pa.nulls(1, pa.string()),
                         "digest": [digest.decode()], "size": [-(-block["size"][0].as_py() // span)]})
    return top


def _above(block: pa.Table) -> list[tuple]:
    return [(sha256(left.encode()), left.encode(), right.encode()) for left, right in zip(block["lefts"][0].as_py(), block["rights"][0].as_py())]


def _add_paths(fanout: int):
    def add(block: pa.Table, above: pa.Table) -> pa.Table:
        block, slots, _ = _in_order(block, "digest", fanout)
        paths = list(_paths(slots, fanout, _above(above)))
        return block.select(["tree", "place", "name", "digest"]).append_column("top", pa.array(above["top"].to_pylist() * len(paths), pa.string())).append_column(
            "lefts", pa.array([[left.decode() for _, left, _ in path] for path in paths], pa.list_(pa.string()))).append_column(
            "rights", pa.array([[right.decode() for _, _, right in path] for path in paths], pa.list_(pa.string())))
    return add


def _check_leaves(fanout: int):
    def check(block: pa.Table, above: pa.Table) -> pa.Table:
        block, slots, _ = _in_order(block, "leaf", fanout)
        proofs, roots = [], []
        for received, path in zip(block["received"].to_pylist(), _paths(slots, fanout, _above(above))):
            proofs.append(sha256(b"".join(left + right for _, left, right in path)).hexdigest())
            roots.append(_fold(received.encode(), path).decode())
        return pa.table({"doc_id": block["doc_id"], "leaf": block["leaf"], "subroot": pa.array(above["top"].to_pylist() * len(proofs), pa.string()),
                         "proof_sha256": proofs, "folded_root": roots})
    return check


def _climb(spark: SparkSession, nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """The nodes, their blocks' top digests, those of the blocks of these, up to one node for each tree."""
    levels, span = [nodes], fanout ** _levels(BLOCK_NODES, fanout)
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        blocks = levels[-1].select("tree", "place", "digest", "size").groupBy("tree", _block_of(fanout))
        levels.append(materialize(spark, blocks.applyInArrow(_tops(fanout, span), f"{_NODES}, size long"), "merkle-tops"))
    return levels


def _descend(levels: list[DataFrame], paths: DataFrame, fanout: int) -> DataFrame:
    """The paths of the lowest level's nodes, from those of the top level's."""
    for nodes in reversed(levels[:-1]):
        blocks = nodes.select("tree", "place", "name", "digest", "size").groupBy("tree", _block_of(fanout))
        paths = blocks.cogroup(paths.groupBy("tree", "place")).applyInArrow(_add_paths(fanout), _PATHS)
    return paths


def check_against_manifest(spark: SparkSession, leaves: DataFrame, fanout: int = 2) -> DataFrame:
    """Build the manifest over ``leaves`` and fold each row's ``received`` digest into it.

    ``leaves`` has ``doc_id, lang, leaf, received``: a row's digest when the manifest was made and now.
    Leaves of a language ascend by ``doc_id``, those with one id, or none, by digest; languages ascend
    bytewise, null first. Returns ``doc_id, leaf, subroot, root, proof_sha256`` (the digest of the siblings
    from the leaf up to the root), ``folded_root`` and ``verified``, whether that is the root. Repeated rows
    are leaves like any other; a null digest counts as an empty text. An empty table gives an empty result.
    """
    ship_package(spark)
    leaves = leaves.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("leaf", "received")])
    leaves = _placed(leaves, "doc_id", "leaf")
    languages = _climb(spark, leaves.select("*", F.col("leaf").alias("digest"), F.lit(None).cast("string").alias("name")), fanout)
    subroots = languages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = _climb(spark, _placed(subroots, "name"), fanout)
    root = upper[-1].first()

    nothing = F.array().cast("array<string>")
    paths = _descend(upper, upper[-1].select("tree", "place", "name", "digest", F.lit(None).cast("string").alias("top"), nothing.alias("lefts"), nothing.alias("rights")), fanout)
    paths = paths.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.lit(None).cast("string").alias("name"), "digest",
                         F.col("digest").alias("top"), "lefts", "rights")
    above = _descend(languages[1:], paths, fanout).groupBy("tree", "place")
    checked = leaves.groupBy("tree", _block_of(fanout)).cogroup(above).applyInArrow(_check_leaves(fanout), _CHECKED)
    root = F.lit(root["digest"] if root else None).cast("string")
    return checked.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
