"""Packing tokenized examples into training sequences, and running values over ordered rows.

Best fit decreasing looks at lengths only, and there are at most ``max_len`` of them. So packs are
planned from the number of examples of each length, and examples then look up their pack by their rank
among those of equal length. The ids themselves are moved by Spark alone, one pack at a time.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatprep.session import ship_package
from chatprep.sources.tables import materialize

_PLACE_BITS = 33  # monotonically_increasing_id holds the partition above these bits


def in_blocks(df: DataFrame, *order: str | Column) -> DataFrame:
    """``df`` written in order, in one block for each shuffle partition.

    Adds ``_at``, which rises by one from row to row of a block, and ``_block``. Rows with equal order
    values, however many, may lie in several blocks.
    """
    spark = df.sparkSession
    order = [*order, "_copy"]
    rows = df.withColumn("_copy", F.monotonically_increasing_id())
    rows = rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    rows = materialize(spark, rows.drop("_copy").withColumn("_at", F.monotonically_increasing_id()), "blocks")
    return rows.withColumn("_block", F.shiftright("_at", _PLACE_BITS))


def prefix_before(df: DataFrame, part_col: str, order_col: str, value_col: str, out: str, kind: str = "sum") -> DataFrame:
    """Add ``out``: the ``kind`` ('sum' or 'max') of ``value_col`` over the earlier rows of the same
    ``part_col`` in ``order_col`` order; for a first row null under 'max', 0 under 'sum'.

    Blocks of rows are aggregated, a window over the table of blocks gives what lies before each, and
    rows add their running value inside the block. No window ever spans a whole part.
    """
    agg = F.sum if kind == "sum" else F.max
    rows = in_blocks(df, part_col, order_col)
    earlier = Window.partitionBy(part_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(part_col, "_block").agg(agg(value_col).alias("_value")).select(
        F.col(part_col).alias("_part"), F.col("_block").alias("_start"), agg("_value").over(earlier).alias("_prior"))
    inside = Window.partitionBy(part_col, "_block").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    walked = rows.withColumn("_local", agg(value_col).over(inside)).join(
        starts, F.col(part_col).eqNullSafe(F.col("_part")) & (F.col("_block") == F.col("_start")))
    if kind == "sum":
        value = F.coalesce("_prior", F.lit(0)) + F.coalesce("_local", F.lit(0))
    else:
        value = F.greatest("_prior", "_local")
    return walked.select(*df.columns, value.alias(out))


def plan_packs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit decreasing over ``counts``, the number of examples of each length.

    Examples, longest first, join the fullest pack that they fit in, else open a new one. Returns rows
    ``(length, start, stop, per_pack, first_pack)``: examples ``start`` to ``stop - 1`` of a length go,
    ``per_pack`` at a time, into the packs from ``first_pack`` on. Packs with the same load are treated
    together, so work and result depend on ``capacity``, not on the number of examples.
    """
    plan, n_packs = [], 0
    open_packs = defaultdict(list)  # load -> runs of packs (first, number)
    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            load = max((load for load, runs in open_packs.items() if runs and load + length <= capacity), default=0)
            per_pack = (capacity - load) // length
            if load:
                first, n = open_packs[load].pop()
            else:
                first, n = n_packs, -(-(total - done) // per_pack)
                n_packs += n
            # A pack that has taken an example is the fullest one, so it is filled before the next.
            full, rest = min(n, (total - done) // per_pack), (total - done) % per_pack
            for each, packs in ((per_pack, full), (rest, int(full < n))):
                if each and packs:
                    plan.append((length, done, done + packs * each, each, first))
                    open_packs[load + each * length].append((first, packs))
                    done, first, n = done + packs * each, first + packs, n - packs
            if n:
                open_packs[load].append((first, n))
    return plan


def pack_best_fit(df: DataFrame, max_len: int = 1024, split_col: str = "split", id_col: str = "example_id",
                  ids_col: str = "input_ids", labels_col: str | None = None, lengths: bool = False) -> DataFrame:
    """Pack examples into sequences of at most ``max_len`` ids, best fit decreasing, never mixing splits.

    Examples with null or empty ids are left out; the others are cut to ``max_len`` (labels too) and stay
    whole. No two packs of a split would fit together. Ids may repeat: each row is packed once. Returns
    ``split, example_ids, input_ids``, ``labels`` if given, ``example_lengths`` if asked for, and
    ``n_tokens``. The input is read twice, so pass a scanned or written table, not an expensive plan.
    """
    ship_package(df.sparkSession)
    arrays = {"input_ids": ids_col} | ({"labels": labels_col} if labels_col else {})
    rows = df.filter(F.size(ids_col) > 0).select(
        F.col(split_col).alias("split"), F.col(id_col).cast("long").alias("example_id"),
        *[F.slice(source, 1, max_len).alias(name) for name, source in arrays.items()])
    rows = in_blocks(rows.withColumn("length", F.size("input_ids")), "split", F.desc("length"), "example_id")

    def plan(lengths: pd.DataFrame) -> pd.DataFrame:
        found = plan_packs(dict(zip(lengths["length"].tolist(), lengths["n"].tolist())), max_len)
        out = pd.DataFrame(found, columns=["length", "start", "stop", "per_pack", "first_pack"])
        out.insert(0, "split", lengths["split"].iloc[0])
        return out

    earlier = Window.partitionBy("split", "length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("split", "length", "_block").agg(F.min("_at").alias("first_at"), F.count("*").alias("n"))
    packs = runs.groupBy("split", "length").agg(F.sum("n").alias("n")).groupBy("split").applyInPandas(
        plan, "split string, length int, start long, stop long, per_pack long, first_pack long").alias("p")
    runs = runs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("r")
    # A few rows for each length and block, written so that the planner knows how few they are.
    steps = materialize(df.sparkSession, runs.join(packs, F.expr(
        "r.split <=> p.split AND r.length = p.length AND start < before + n AND stop > before")).groupBy(
        "r.split", "r.length", "_block", (F.col("first_at") - F.col("before")).alias("shift")).agg(
        F.collect_list(F.struct("start", "stop", "per_pack", "first_pack")).alias("steps")), "packs").alias("s")

    rank = F.col("_at") - F.col("shift")
    step = F.filter("steps", lambda s: (s["start"] <= rank) & (rank < s["stop"]))[0]
    placed = rows.alias("e").join(steps, F.expr("e.split <=> s.split AND e.length = s.length AND e._block = s._block")).select(
        "e.split", "_at", "example_id", "e.length", *arrays, rank.alias("rank"), step.alias("step"))
    pack = F.expr("step.first_pack + (rank - step.start) DIV step.per_pack")
    members = placed.groupBy("split", pack.alias("pack")).agg(
        F.sort_array(F.collect_list(F.struct("_at", "example_id", "length", *arrays))).alias("m"))
    return members.select(
        "split", F.col("m.example_id").alias("example_ids"), *[F.flatten(f"m.{name}").alias(name) for name in arrays],
        *([F.col("m.length").alias("example_lengths")] if lengths else []),
        F.aggregate("m.length", F.lit(0), lambda a, b: a + b).alias("n_tokens"))


def pack_concat(df: DataFrame, max_len: int = 1024, split_col: str = "split", id_col: str = "example_id",
                ids_col: str = "input_ids") -> DataFrame:
    """Concatenate each split's ids in ``id_col`` order and cut every ``max_len`` ids.

    Each example is cut into the pieces that fall into each chunk; a chunk gathers at most
    ``max_len`` ids, so every group is bounded. Returns ``split, pack_index, input_ids, n_tokens``.
    """
    rows = df.filter(F.size(ids_col) > 0).select(split_col, id_col, ids_col, F.size(ids_col).cast("bigint").alias("n"))
    rows = prefix_before(rows, split_col, id_col, "n", "o")
    o, n, c = F.col("o"), F.col("n"), F.lit(max_len)
    pieces = rows.select(split_col, "o", "n", ids_col, F.explode(F.sequence(F.floor(o / c), F.floor((o + n - 1) / c))).alias("pack_index"))
    start = F.greatest(o, F.col("pack_index") * c)
    end = F.least(o + n, (F.col("pack_index") + 1) * c)
    pieces = pieces.select(split_col, "pack_index", start.alias("start"),
                           F.slice(F.col(ids_col), (start - o + 1).cast("int"), (end - start).cast("int")).alias("piece"))
    packed = (pieces.groupBy(split_col, "pack_index")
              .agg(F.sort_array(F.collect_list(F.struct("start", "piece"))).alias("_p"))
              .select(split_col, F.col("pack_index").cast("int").alias("pack_index"), F.flatten("_p.piece").alias("input_ids")))
    return packed.withColumn("n_tokens", F.size("input_ids").cast("int"))


def pack(df: DataFrame, max_len: int = 1024, strategy: str = "best_fit", **kwargs) -> DataFrame:
    """Pack examples into sequences of at most ``max_len`` ids, never mixing splits:
    ``best_fit`` keeps examples whole (best fit decreasing); ``concat`` joins each split's ids in
    example order and cuts every ``max_len``."""
    if strategy == "best_fit":
        return pack_best_fit(df, max_len, **kwargs)
    if strategy == "concat":
        return pack_concat(df, max_len, **kwargs)
    raise ValueError("strategy is 'best_fit' or 'concat'")
