"""Profiling: shape, column profile, null counts, summary statistics, box-plot fences and clipping,
histograms, kernel density and box-plot summaries.

Every statistic is a whole-table aggregate with map-side partial aggregation. Quartiles are exact and
linearly interpolated at position p(n-1). For word counts they come from ``percentile``, whose state is a
value -> count map and therefore small; for columns with many distinct values, such as losses, use
``select_quantiles``, which holds no column in a task. ``approx=True`` variants use ``percentile_approx``.
Fitted fences are applied through a scalar subquery, so fitting and applying stay one lazy plan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from chatprep.session import ship_package

QUARTILES = (0.25, 0.5, 0.75)


def _stack(row_df: DataFrame, measures: Sequence[str], fields: Sequence[str], name: str = "measure") -> DataFrame:
    """Turn a one-row wide table with ``<measure>__<field>`` columns into one row per measure."""
    structs = [
        F.struct(F.lit(m).alias(name), *[F.col(f"{m}__{f}").alias(f) for f in fields]) for m in measures
    ]
    return row_df.select(F.inline(F.array(*structs)))


def shape(df: DataFrame) -> DataFrame:
    """Row count (repeated content included) and column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


# Spark type names that differ from the SQL type names a profile reports.
SQL_TYPE_NAMES = {"timestamp_ntz": "timestamp"}


def sql_type_name(data_type) -> str:
    name = data_type.simpleString()
    return SQL_TYPE_NAMES.get(name, name)


def column_profile(df: DataFrame) -> DataFrame:
    """Position (1-based), name, SQL type name and non-null count of every column, in one pass."""
    cols = df.columns
    counts = df.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(cols)])
    rows = [
        F.struct(F.lit(i + 1).cast("int").alias("position"), F.lit(c).alias("column_name"),
                 F.lit(sql_type_name(df.schema[c].dataType)).alias("data_type"),
                 F.col(f"c{i}").cast("bigint").alias("non_null"))
        for i, c in enumerate(cols)
    ]
    return counts.select(F.inline(F.array(*rows)))


def null_counts(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Nulls per column and missing values (nulls plus NaN in float columns), in one pass."""
    aggs, rows = [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, (DoubleType, FloatType)):
            aggs.append(F.count_if(c.isNull() | F.isnan(c)).alias(f"m{i}"))
            missing = F.col(f"m{i}")
        else:
            missing = F.col(f"n{i}")
        fields = [F.lit(f.name).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("nulls"),
                  missing.cast("bigint").alias("missing")]
        if table_name is not None:
            fields.insert(0, F.lit(table_name).alias("table_name"))
        rows.append(F.struct(*fields))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


SKETCH = 2000  # a narrower range holds about 4 / SKETCH of the values
FEW_VALUES = 10_000  # sorted in one task


def select_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = QUARTILES) -> dict[str, list[float | None]]:
    """Exact quantiles of each column, as ``percentile`` gives them, without holding a column in a task.

    The values next to each quantile's position are found by selection: two approximate percentiles close
    to the position cut the values into parts, one pass counts these, and the part that holds the position
    is cut again until few values, or copies of one, are left. Nulls are not counted, NaN is the largest
    value. A column without values gives None.
    """
    df = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    first = df.agg(*[f(c).alias(f"{name}_{i}") for i, c in enumerate(cols) for name, f in (("n", F.count), ("lo", F.min), ("hi", F.max))]).first()
    # A target is a column and a position in its order; its range holds ``n`` values and has ``below`` before it.
    targets = {}
    for i, c in enumerate(cols):
        n = first[f"n_{i}"]
        for position in {f(p * (n - 1)) for p in probs for f in (math.floor, math.ceil)} if n else ():
            targets[c, position] = {"lo": first[f"lo_{i}"], "hi": first[f"hi_{i}"], "below": 0, "n": n}

    def inside(key: tuple[str, int], lo: float, hi: float) -> Column:
        return F.when((F.col(key[0]) >= lo) & (F.col(key[0]) <= hi), F.col(key[0]))

    while wide := {key: t for key, t in targets.items() if t["lo"] != t["hi"] and t["n"] > FEW_VALUES}:
        guesses = []
        for key, t in wide.items():
            share = (key[1] - t["below"]) / t["n"]
            near = [max(share - 2 / SKETCH, 0.0), min(share + 2 / SKETCH, 1.0)]
            guesses.append(F.percentile_approx(inside(key, t["lo"], t["hi"]), near, SKETCH))
        guesses = df.agg(*guesses).first()
        parts = []
        for (key, t), (lo, hi) in zip(wide.items(), guesses):
            x = inside(key, t["lo"], t["hi"])
            # Each guess is a part of its own, so every round leaves fewer values.
            for part in (x < lo, x == lo, (x > lo) & (x < hi), (x == hi) & (x > lo), x > hi):
                parts.append(F.struct(F.count_if(part).alias("n"), F.min(F.when(part, x)).alias("lo"), F.max(F.when(part, x)).alias("hi")))
        counted = list(df.agg(*parts).first())
        for i, (key, t) in enumerate(wide.items()):
            for part in counted[5 * i:5 * i + 5]:
                if key[1] < t["below"] + part["n"]:
                    t |= part.asDict()
                    break
                t["below"] += part["n"]
    open_ = {key: t for key, t in targets.items() if t["lo"] != t["hi"]}
    found = {key: t["lo"] for key, t in targets.items()}
    if open_:
        found |= zip(open_, df.agg(*[F.array_sort(F.collect_list(inside(key, t["lo"], t["hi"])))[key[1] - t["below"]] for key, t in open_.items()]).first())

    def interpolated(c: str, n: int, p: float) -> float | None:
        if not n:
            return None
        position = p * (n - 1)
        low, high = math.floor(position), math.ceil(position)
        return found[c, low] if low == high else (high - position) * found[c, low] + (position - low) * found[c, high]

    return {c: [interpolated(c, first[f"n_{i}"], p) for p in probs] for i, c in enumerate(cols)}


def describe(df: DataFrame, cols: Sequence[str], continuous: bool = False) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each numeric column, one row each.

    Set ``continuous`` for columns with many distinct values (see :func:`select_quantiles`).
    """
    selected = select_quantiles(df, cols) if continuous else {}
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        quartiles = F.array(*map(F.lit, selected[c])).cast("array<double>") if continuous else F.percentile(x, F.array(*map(F.lit, QUARTILES)))
        aggs += [
            F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"), quartiles.alias(f"{c}__p"), F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs).select(*[
        e for c in cols for e in (
            F.col(f"{c}__count").cast("bigint").alias(f"{c}__count"), F.col(f"{c}__mean"), F.col(f"{c}__std"),
            F.col(f"{c}__min"), F.col(f"{c}__p")[0].alias(f"{c}__p25"), F.col(f"{c}__p")[1].alias(f"{c}__p50"),
            F.col(f"{c}__p")[2].alias(f"{c}__p75"), F.col(f"{c}__max"))
    ])
    return _stack(wide, cols, ["count", "mean", "std", "min", "p25", "p50", "p75", "max"])


def _quartile_agg(x: Column, approx: bool, accuracy: int) -> Column:
    probs = F.array(F.lit(0.25), F.lit(0.75))
    if approx:
        return F.percentile_approx(x, probs, accuracy)
    return F.percentile(x, probs)


def iqr_bounds_wide(df: DataFrame, cols: Sequence[str], whisker: float = 1.5, approx: bool = False,
                    accuracy: int = 10000, continuous: bool = False) -> DataFrame:
    """One row with ``<col>__q1``, ``__q3``, ``__lower`` and ``__upper`` for every column, in one pass, or
    by selection for ``continuous`` columns."""
    if continuous:
        selected = select_quantiles(df, cols, [0.25, 0.75])
        qs = df.sparkSession.range(1).select(*[F.array(*map(F.lit, selected[c])).cast("array<double>").alias(f"{c}__qs") for c in cols])
    else:
        qs = df.agg(*[_quartile_agg(F.col(c).cast("double"), approx, accuracy).alias(f"{c}__qs") for c in cols])
    out = []
    for c in cols:
        q1 = F.col(f"{c}__qs")[0].cast("double")
        q3 = F.col(f"{c}__qs")[1].cast("double")
        out += [q1.alias(f"{c}__q1"), q3.alias(f"{c}__q3"), (q1 - F.lit(whisker) * (q3 - q1)).alias(f"{c}__lower"),
                (q3 + F.lit(whisker) * (q3 - q1)).alias(f"{c}__upper")]
    return qs.select(*out)


def iqr_bounds(df: DataFrame, cols: Sequence[str], whisker: float = 1.5, approx: bool = False,
               accuracy: int = 10000, continuous: bool = False) -> DataFrame:
    """Box-plot fences per column: ``measure, q1, q3, lower, upper``.

    ``lower = q1 - whisker*(q3 - q1)`` and ``upper = q3 + whisker*(q3 - q1)``. With ``approx`` the
    quartiles come from ``percentile_approx`` (rank error about n/accuracy, values taken from the data).
    Set ``continuous`` for columns with many distinct values (see :func:`select_quantiles`).
    """
    return _stack(iqr_bounds_wide(df, cols, whisker, approx, accuracy, continuous), cols, ["q1", "q3", "lower", "upper"])


def clamp(x: Column, lower: Column, upper: Column) -> Column:
    """Nearest fence when outside, as double; null stays null (``greatest``/``least`` skip nulls)."""
    x = x.cast("double")
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(x, lower), upper))


class IqrClipper:
    """Box-plot clipper with a fit/transform split: fences fitted on one table apply to any other.

    The fitted bounds are a one-row DataFrame; :meth:`transform` reads them through a single scalar
    subquery, so no rows are collected and nothing is cross-joined.
    """

    def __init__(self, cols: Sequence[str], whisker: float = 1.5, approx: bool = False):
        self.cols = list(cols)
        self.whisker = whisker
        self.approx = approx
        self.bounds: DataFrame | None = None

    def fit(self, df: DataFrame) -> IqrClipper:
        self.bounds = iqr_bounds_wide(df, self.cols, self.whisker, self.approx)
        return self

    def bound_columns(self) -> Column:
        if self.bounds is None:
            raise ValueError("fit the clipper first")
        fields = [F.col(f"{c}__{k}") for c in self.cols for k in ("lower", "upper")]
        return self.bounds.select(F.struct(*fields).alias("b")).scalar()

    def transform(self, df: DataFrame, outputs: dict[str, str] | None = None) -> DataFrame:
        """Clamp each fitted column (into ``outputs[col]`` if given, else in place); no row is removed."""
        b = self.bound_columns()
        outputs = outputs or {}
        return df.withColumns({
            outputs.get(c, c): clamp(F.col(c), b[f"{c}__lower"], b[f"{c}__upper"]) for c in self.cols
        })

    def fit_transform(self, df: DataFrame, outputs: dict[str, str] | None = None) -> DataFrame:
        return self.fit(df).transform(df, outputs)


def iqr_clip(df: DataFrame, cols: Sequence[str], whisker: float = 1.5, fit_on: DataFrame | None = None) -> DataFrame:
    """Clamp ``cols`` into box-plot fences fitted on ``fit_on`` (default: ``df`` itself)."""
    return IqrClipper(cols, whisker).fit(df if fit_on is None else fit_on).transform(df)


def to_long(df: DataFrame, cols: Sequence[str], name: str = "measure", value: str = "v",
            keep: Sequence[str] = ()) -> DataFrame:
    """One row per (row, measure) with the value as double."""
    return df.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bin counts over each column's own range: ``measure, bin, lower, upper, count``.

    A constant column spans value +- 0.5; the last bin also holds the maximum; empty bins are listed.
    Nulls are not counted.
    """
    long = to_long(df, cols).filter(F.col("v").isNotNull())
    stats = long.groupBy("measure").agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    stats = stats.select(
        "measure",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    # stats has one row per measure name: a fixed, tiny set, safe to broadcast.
    counted = (long.join(F.broadcast(stats), "measure")
               .withColumn("bin", F.least(F.lit(bins - 1), F.floor((F.col("v") - F.col("lo")) / F.col("w"))).cast("int"))
               .groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = stats.select("measure", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counted, ["measure", "bin"], "left")
            .select("measure", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def _sum_kernels(points: int):
    """For each measure in a task, the kernels of its values summed at each grid point."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for measure, group in batch.groupby("measure"):
                lo, hi, h = group[["lo", "hi", "h"]].iloc[0]
                grid, total = np.linspace(lo, hi, points), sums.setdefault(measure, np.zeros(points))
                for at in range(0, len(group), 1000):
                    part = group.iloc[at:at + 1000]
                    total += part["k"].to_numpy(float) @ np.exp(-0.5 * ((grid - part["v"].to_numpy()[:, None]) / h) ** 2)
        yield pd.DataFrame({"measure": list(sums), "sums": list(sums.values())})
    return add


def density(df: DataFrame, cols: Sequence[str], points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density on a grid from min to max, with Scott's bandwidth s * n^(-1/5).

    ``measure, point, x, density, scaled``; ``scaled`` is the density times n * (max - min) / bins,
    the overlay on a ``bins``-bin histogram. A measure with zero spread or fewer than two values has
    no rows. Values are counted first; then each task sums one array of ``points`` numbers for its
    values of a measure, and only these arrays are shuffled.
    """
    ship_package(df.sparkSession)
    long = to_long(df, cols).filter(F.col("v").isNotNull())
    stats = (long.groupBy("measure")
             .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"),
                  F.max("v").alias("hi"))
             .filter((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    values = long.groupBy("measure", "v").agg(F.count(F.lit(1)).alias("k")).join(F.broadcast(stats), "measure")
    sums = values.select("measure", "v", "k", "lo", "hi", "h").mapInPandas(
        _sum_kernels(points), "measure string, sums array<double>")
    summed = sums.groupBy("measure").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(points)]).select(
        "measure", F.posexplode(F.array(*[f"s{i}" for i in range(points)])).alias("point", "sw"))
    x = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1)
    density_ = F.col("sw") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return summed.join(F.broadcast(stats), "measure").select(
        "measure", F.col("point").cast("int").alias("point"), x.alias("x"), density_.alias("density"),
        (density_ * F.col("n") * (F.col("hi") - F.col("lo")) / bins).alias("scaled"))


def box_summary(long: DataFrame, group_cols: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, whisker ends and outlier count per group of a long ``(group..., v)`` table.

    Whiskers end at the most extreme values inside the fences; outliers lie outside them.
    """
    group_cols = list(group_cols)
    long = long.filter(F.col("v").isNotNull())
    q = (long.groupBy(*group_cols).agg(F.percentile("v", F.array(*map(F.lit, QUARTILES))).alias("p"))
         .select(*group_cols, F.col("p")[0].alias("q1"), F.col("p")[1].alias("median"), F.col("p")[2].alias("q3"))
         .withColumn("lower", F.col("q1") - whisker * (F.col("q3") - F.col("q1")))
         .withColumn("upper", F.col("q3") + whisker * (F.col("q3") - F.col("q1"))))
    # q has one row per group; the groups here are a fixed set of (stage, measure) names.
    j = long.join(F.broadcast(q), group_cols)
    inside = (F.col("v") >= F.col("lower")) & (F.col("v") <= F.col("upper"))
    return j.groupBy(*group_cols, "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= F.col("lower"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("upper"), F.col("v"))).alias("whisker_high"),
        F.count_if(~inside).cast("bigint").alias("n_outliers"),
    )


def distinct_estimate(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """Non-null rows, estimated distinct values (HyperLogLog++) and the share of rows that repeat."""
    return (df.filter(F.col(col).isNotNull())
            .agg(F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct(col, rsd).alias("distinct"))
            .select(F.col("n_rows").cast("bigint"), F.col("distinct").cast("bigint").alias(f"distinct_{col}s"),
                    (1 - F.col("distinct") / F.col("n_rows")).alias("repeat_share")))
