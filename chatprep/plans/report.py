"""The whole profile of the pair table as one long table.

Rows are ``section, item, value``: ``value`` is a JSON object with that item's numbers. Sections:
shape, head, columns, nulls, duplicates, describe, longest, histogram, density, box and stage_counts (rows
after each exploratory cleaning step). The measured rows (first row per question, raw word counts) are written
once to a work table and every section reads that table or the raw one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatprep.operators import profile as P
from chatprep.operators.rows import head, key_counts, longest_row
from chatprep.plans.profile import box_long
from chatprep.plans.qa import LENGTHS, clip_raw, measure_raw
from chatprep.sources.tables import materialize, read_table


def _section(df: DataFrame, name: str, item) -> DataFrame:
    item_col = item if not isinstance(item, str) else F.col(item)
    return df.select(F.lit(name).alias("section"), item_col.cast("string").alias("item"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))


def profile_report(spark: SparkSession, raw: DataFrame) -> DataFrame:
    measured = materialize(spark, measure_raw(raw), "profile-measured")
    clipped = clip_raw(measured)
    groups = key_counts(raw, "question")
    duplicates = groups.agg(
        F.count_if(F.col("copies") > 1).alias("repeated_questions"),
        F.sum(F.when(F.col("copies") > 1, F.col("copies")).otherwise(0)).alias("rows_in_repeated_groups"),
        F.sum(F.when(F.col("copies") > 1, F.col("copies") - 1).otherwise(0)).alias("rows_dropped_by_dedup"))
    counts = clipped.agg(
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(F.col("a_len") > 3).alias("kept_after_length_filter"),
        F.count_if(F.col("a_len") < 3).alias("short_answers_listed"))
    longest = (longest_row(measured, "q_len", "row_id").withColumn("measure", F.lit("q_len"))
               .unionByName(longest_row(measured, "a_len", "row_id").withColumn("measure", F.lit("a_len"))))
    parts = [
        _section(P.shape(raw), "shape", F.lit("qa_raw")),
        _section(head(raw, "row_id", 5), "head", "position"),
        _section(P.column_profile(raw), "columns", "column_name"),
        _section(P.null_counts(raw), "nulls", "column_name"),
        _section(duplicates, "duplicates", F.lit("question")),
        _section(P.describe(measured, LENGTHS), "describe", "measure"),
        _section(longest, "longest", "measure"),
        _section(P.histogram(measured, LENGTHS, 30), "histogram", F.concat_ws(":", "measure", "bin")),
        _section(P.density(measured, LENGTHS, 200, 30), "density", F.concat_ws(":", "measure", "point")),
        _section(P.box_summary(box_long(measured), ["stage", "measure"]), "box", F.concat_ws(":", "stage", "measure")),
        _section(counts, "stage_counts", F.lit("qa_raw")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def qa_profile_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Head, types, nulls, duplicates, length statistics, longest rows, distributions and step counts."""
    return profile_report(spark, read_table(spark, table_dir, "qa_raw"))
