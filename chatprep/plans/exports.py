"""File-producing jobs: the preparation export, the exploratory export, CSV and split-folder round
trips, and the training-data steps (render, split, save, tokenize, pack or mask).

Exports to trainers are written in runs (see ``chatprep.sources.runs``): each run has a folder of its own,
which counts once all its files are complete. A run that stops midway leaves the one before it in force.
Other outputs go straight to the given paths, which must not exist yet. Nothing that a job was given is
appended to or deleted.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatprep.functions.chat import DEFAULT_TEMPLATE, ChatTemplate, render_chat
from chatprep.functions.labels import count_labelled, response_labels
from chatprep.functions.text import strip_space
from chatprep.operators.packing import pack_best_fit
from chatprep.operators.splits import split_new, split_three, split_two
from chatprep.operators.tokens import TokenizerSpec, encode_locally, fast_chat_tokenizer, tokenize, tokenize_segments
from chatprep.plans.chat import system_prompt
from chatprep.plans.qa import QA_PREPARE_EXPLORATORY_SQL, QA_PREPARE_SQL, prepare_qa, prepare_qa_exploratory
from chatprep.session import fresh_dir
from chatprep.sources.files import (read_all_splits, read_csv, require_path, write_csv, write_messages_jsonl,
                                    write_prompt_response_jsonl, write_splits)
from chatprep.sources.runs import latest_run, write_run
from chatprep.sources.tables import materialize, read_parquet, table_path

MAX_LEN = 1024


def export_qa(spark: SparkSession, input_path: str, output_path: str, system: str, seed: int = 42,
              val_fraction: float = 0.2, without_source: str | None = None) -> DataFrame:
    """The preparation job end to end, for a first export and for every later one.

    Prepared pairs (see :func:`prepare_qa`) are written to a new run under ``output_path``: ``csv`` with
    byte-order mark and header question,answer; ``train`` and ``val`` with one chat-message object a line
    and ``system`` as the system turn; and ``questions``, the split of each question exported so far. A question
    in the latest complete run's table keeps its split, also when another row stands for it now; exactly
    ``ceil(val_fraction * m)`` of the m new questions go to 'val'. So validation losses of successive
    trainings stay comparable, and a rerun changes nothing.

    ``without_source`` leaves out the rows of one source. Returns ``row_id, question, answer, split, is_new,
    question_id``, the last being the digest of the question as scraped. All paths are checked before
    anything is read.
    """
    require_path(input_path, "input")
    require_path(output_path, "output")
    raw = read_parquet(spark, input_path)
    if without_source is not None:
        raw = raw.filter(~F.col("source").eqNullSafe(without_source))
    prepared = prepare_qa(raw.withColumn("question_id", F.sha2("question", 256)), carry=["question_id"])
    prepared = prepared.select("row_id", "question", "answer", "question_id")
    earlier = latest_run(spark, output_path)
    if earlier:
        table = split_new(prepared, spark.read.parquet(f"{earlier}/questions"), "question_id", "row_id", val_fraction, seed)
    else:
        table = split_two(prepared, "row_id", val_fraction, seed).withColumn("is_new", F.lit(True))
    table = table.select("row_id", "question", "answer", "split", "is_new", "question_id")

    def write(run: str) -> None:
        write_csv(table.select("question", "answer"), f"{run}/csv")
        write_messages_jsonl(table.filter("split = 'train'"), f"{run}/train", system)
        write_messages_jsonl(table.filter("split = 'val'"), f"{run}/val", system)
        questions = table.select("question_id", "row_id", "split")
        if earlier:  # questions that are out for now may come back
            gone = spark.read.parquet(f"{earlier}/questions").join(questions, "question_id", "left_anti")
            questions = questions.unionByName(gone.withColumn("row_id", F.lit(None).cast("long")))
        questions.write.option("compression", "zstd").parquet(f"{run}/questions")

    write_run(spark, output_path, write)
    return table


def withdraw_source(spark: SparkSession, input_path: str, output_path: str, source: str, system: str, seed: int = 42) -> DataFrame:
    """Export again without the pairs of ``source`` (compared exactly), and tell what that changes.

    Other sources' answers to the same questions step in where there are any. One row for each question of
    the latest complete run or the new one: ``old_row_id, new_row_id, question, answer, split, change``, with
    ``change`` 'kept' (the same row), 'replaced', 'removed' or 'added'.
    """
    require_path(output_path, "output")
    earlier = latest_run(spark, output_path)
    if earlier is None:
        raise ValueError(f"{output_path} has no complete export to take a source out of")
    new = export_qa(spark, input_path, output_path, system, seed, without_source=source)
    old = spark.read.parquet(f"{earlier}/questions").filter("row_id IS NOT NULL").select("question_id", F.col("row_id").alias("old_row_id"))
    both = old.join(new.withColumnRenamed("row_id", "new_row_id"), "question_id", "full")
    change = (F.when(F.col("new_row_id").isNull(), "removed").when(F.col("old_row_id").isNull(), "added")
              .when(F.col("old_row_id") == F.col("new_row_id"), "kept").otherwise("replaced"))
    return both.select("old_row_id", "new_row_id", "question", "answer", "split", change.alias("change"))


def export_qa_csv(spark: SparkSession, input_path: str, csv_path: str) -> None:
    """Only the clean CSV of :func:`export_qa` (prepared pairs, header question,answer, byte-order
    mark), for pipelines that need nothing else from the export."""
    require_path(input_path, "input")
    require_path(csv_path, "CSV output")
    prepared = prepare_qa(read_parquet(spark, input_path))
    write_csv(prepared.select("question", "answer"), csv_path)


def export_qa_exploratory(spark: SparkSession, input_path: str, train_path: str, val_path: str, seed: int = 42,
                          val_fraction: float = 0.1) -> DataFrame:
    """The exploratory export: exploratory-cleaned pairs split 90/10, written as prompt/response
    JSON Lines.
    Returns ``row_id, prompt, response, split``."""
    for path, what in ((input_path, "input"), (train_path, "train output"), (val_path, "val output")):
        require_path(path, what)
    prepared = prepare_qa_exploratory(read_parquet(spark, input_path)).select("row_id", "question", "answer")
    table = split_two(prepared, "row_id", val_fraction, seed)
    write_prompt_response_jsonl(table.filter(F.col("split") == "train"), train_path)
    write_prompt_response_jsonl(table.filter(F.col("split") == "val"), val_path)
    return table.select("row_id", F.col("question").alias("prompt"), F.col("answer").alias("response"), "split")


def sft_splits(spark: SparkSession, csv_path: str, out_path: str, system: str | None, seed: int = 42,
               template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """The training-data steps from the clean CSV (every value text); see :func:`save_sft_splits`."""
    require_path(csv_path, "CSV input")
    return save_sft_splits(read_csv(spark, csv_path), out_path, system, seed, template)


def save_sft_splits(pairs: DataFrame, out_path: str, system: str | None, seed: int = 42,
                    template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Render each pair as chat text, split 75/15/10 with exact sizes and save each split as JSON.

    Repeated rows stay; equal rows are interchangeable, so a pair's split depends on its content only.
    """
    require_path(out_path, "splits output")
    text = render_chat([("system", F.lit(system)), ("user", F.col("question")), ("assistant", F.col("answer"))],
                       template)
    table = split_three(pairs.select("question", "answer", text.alias("text")), ["question", "answer"], 0.1, 0.1667, seed)
    write_splits(table, out_path)
    return table


def example_key(*cols: str):
    """A content key for rows without an id (equal rows get equal keys and are interchangeable)."""
    return F.xxhash64(*[F.col(c) for c in cols])


def sft_packed(splits: DataFrame, spec: TokenizerSpec, max_len: int = MAX_LEN) -> DataFrame:
    """Tokenize the rendered texts, cut at ``max_len`` and pack each split best fit decreasing.
    Returns ``split, input_ids, example_lengths, n_tokens``."""
    keyed = splits.withColumn("example_id", example_key("question", "answer", "text"))
    # Tokenized once and written, as packing reads its input twice.
    tokens = materialize(splits.sparkSession, tokenize(keyed, "text", spec, max_len)
                         .select("split", "example_id", "input_ids"), "sft-tokens")
    return pack_best_fit(tokens, max_len, lengths=True).drop("example_ids")


def chat_segments(system, question, answer, template: ChatTemplate = DEFAULT_TEMPLATE):
    """The rendered chat as separate texts: markers, each role header, each trimmed content."""
    parts = [F.lit(template.bos)]
    for role, content in (("system", system), ("user", question), ("assistant", answer)):
        prefix = F.lit(template.system_prefix if role == "system" else "")
        parts += [F.lit(template.header(role)), F.concat(prefix, strip_space(content)), F.lit(template.turn_end)]
    return F.array(*parts)


def segmented_ids(spec: TokenizerSpec, system: str | None, max_len: int, template: ChatTemplate):
    """Ids of the chat of ``question`` and ``answer``, every role header its own segment, cut at ``max_len``."""
    chat = chat_segments(F.lit(system), F.col("question"), F.col("answer"), template)
    return F.slice(tokenize_segments(chat, spec), 1, max_len)


def reply_labels(spec: TokenizerSpec, template: ChatTemplate, lengths=None):
    """Labels of ``input_ids`` that keep the assistant's replies; see :func:`response_labels`."""
    user, assistant = (encode_locally(spec, template.header(role)) for role in ("user", "assistant"))
    return response_labels(F.col("input_ids"), user, assistant, lengths=lengths)


def sft_masked(splits: DataFrame, spec: TokenizerSpec, system: str | None, max_len: int = MAX_LEN,
               template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Tokenize each chat with every role header as its own segment, cut at ``max_len`` and label only
    the assistant's reply. Returns ``question, answer, split, input_ids, attention_mask, labels,
    n_label_tokens``."""
    out = splits.withColumn("input_ids", segmented_ids(spec, system, max_len, template))
    return out.select(
        "question", "answer", "split", "input_ids",
        F.when(F.col("input_ids").isNotNull(), F.array_repeat(F.lit(1), F.size("input_ids"))).alias("attention_mask"),
        reply_labels(spec, template).alias("labels")).withColumn("n_label_tokens", count_labelled(F.col("labels")))


def sft_masked_packed(splits: DataFrame, spec: TokenizerSpec, system: str | None, max_len: int = MAX_LEN,
                      template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """The examples of :func:`sft_masked`, packed best fit decreasing with their labels. Returns ``split,
    input_ids, labels, example_lengths, n_tokens``.

    Each example is labelled on its own, but only in its pack, so that no labels are written and shuffled before.
    """
    tokens = materialize(splits.sparkSession, splits.select(
        "split", example_key("question", "answer").alias("example_id"),
        segmented_ids(spec, system, max_len, template).alias("input_ids")), "sft-tokens")
    packed = pack_best_fit(tokens, max_len, lengths=True)
    return packed.select("split", "input_ids", reply_labels(spec, template, F.col("example_lengths")).alias("labels"),
                         "example_lengths", "n_tokens")


def build_sft_dataset(spark: SparkSession, csv_path: str, out_path: str, system: str | None,
                      spec: TokenizerSpec | None = None, packing: bool = True, responses_only: bool = False,
                      max_len: int = MAX_LEN, seed: int = 42) -> DataFrame:
    """Trainer input from the clean CSV: render, split 75/15/10 and save the splits, then tokenize, with
    reply-only labels if ``responses_only``, and pack the examples if ``packing``."""
    spec = spec or fast_chat_tokenizer(DEFAULT_TEMPLATE.specials)
    splits = sft_splits(spark, csv_path, out_path, system, seed)
    if responses_only:
        return (sft_masked_packed if packing else sft_masked)(splits, spec, system, max_len)
    if packing:
        return sft_packed(splits, spec, max_len)
    keyed = splits.withColumn("example_id", example_key("question", "answer", "text"))
    return tokenize(keyed, "text", spec, max_len)


def training_data(spark: SparkSession, input_path: str, splits_path: str, output_path: str, system: str | None,
                  system_prefix: str = "", spec: TokenizerSpec | None = None, seed: int = 42) -> DataFrame:
    """From raw pairs to the trainer's input: prepare the pairs, save the rendered splits as JSON, then write
    packed sequences with reply-only labels to ``output_path``. Returns these sequences."""
    for path, what in ((input_path, "input"), (splits_path, "splits output"), (output_path, "output")):
        require_path(path, what)
    template = replace(DEFAULT_TEMPLATE, system_prefix=system_prefix)
    splits = save_sft_splits(prepare_qa(read_parquet(spark, input_path)), splits_path, system, seed, template)
    packed = sft_masked_packed(splits, spec or fast_chat_tokenizer(template.specials), system, template=template)
    packed.write.parquet(output_path)
    return spark.read.schema(packed.schema).parquet(output_path)


# --- queries -----------------------------------------------------------------------------------


def _outputs(spark: SparkSession, name: str) -> str:
    return fresh_dir(spark, name)


def qa_export_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Prepared pairs as CSV, split 80/20, each split as chat-message JSON Lines (instruction 1)."""
    exported = export_qa(spark, table_path(table_dir, "qa_raw"), _outputs(spark, "qa-export-out"), system_prompt(spark, table_dir, 1))
    return exported.select("row_id", "question", "answer", "split")


def source_withdrawal_job(spark: SparkSession, table_dir: str, source: str = "diendan_ykhoa") -> DataFrame:
    """What changes in the exported training data when ``source`` withdraws its permission."""
    raw, out, system = table_path(table_dir, "qa_raw"), _outputs(spark, "qa-withdrawal-out"), system_prompt(spark, table_dir, 1)
    export_qa(spark, raw, out, system)
    return withdraw_source(spark, raw, out, source, system)


def qa_exploratory_export_job(spark: SparkSession, table_dir: str) -> DataFrame:
    out = _outputs(spark, "qa-export-exploratory-out")
    return export_qa_exploratory(spark, table_path(table_dir, "qa_raw"), f"{out}/train_jsonl", f"{out}/val_jsonl")


def csv_roundtrip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with byte-order mark and read the folder back as one table of texts."""
    write_csv(df, path)
    return read_csv(spark, path)


def csv_roundtrip_qa(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairs written as CSV with byte-order mark and read back unchanged."""
    qa = read_parquet(spark, table_path(table_dir, "qa_raw")).select("row_id", "question", "answer")
    back = csv_roundtrip(spark, qa, fresh_dir(spark, "csv-roundtrip"))
    return back.select(F.col("row_id").cast("bigint").alias("row_id"), "question", "answer")


def splits_union_read(spark: SparkSession, table_dir: str) -> DataFrame:
    """A 75/15/10 split saved as one JSON folder per split and read back as one table."""
    qa = read_parquet(spark, table_path(table_dir, "qa_raw")).select("row_id", "question", "answer")
    path = fresh_dir(spark, "splits-union")
    write_splits(split_three(qa, "row_id"), path)
    back = read_all_splits(spark, path, "row_id bigint, question string, answer string")
    return back.select("row_id", "question", "answer", "split")


def sft_splits_from_tables(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean CSV of the pair table, then its rendered 75/15/10 splits (instruction 2)."""
    out = _outputs(spark, "sft")
    export_qa_csv(spark, table_path(table_dir, "qa_raw"), f"{out}/medicalqa_csv")
    return sft_splits(spark, f"{out}/medicalqa_csv", f"{out}/splits", system_prompt(spark, table_dir, 2))


def sft_splits_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean CSV rendered as chat text (instruction 2), split 75/15/10, saved per split."""
    return sft_splits_from_tables(spark, table_dir).select("question", "answer", "text", "split")


def sft_packed_job(spark: SparkSession, table_dir: str, spec: TokenizerSpec | None = None) -> DataFrame:
    spec = spec or fast_chat_tokenizer(DEFAULT_TEMPLATE.specials)
    return sft_packed(sft_splits_from_tables(spark, table_dir), spec)


def sft_masked_packed_job(spark: SparkSession, table_dir: str, spec: TokenizerSpec | None = None) -> DataFrame:
    """Trainer input for training on replies only, in packed sequences."""
    spec = spec or fast_chat_tokenizer(DEFAULT_TEMPLATE.specials)
    return sft_masked_packed(sft_splits_from_tables(spark, table_dir), spec, system_prompt(spark, table_dir, 2))


def training_data_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Packed training sequences with reply-only labels, from the raw pairs in one go (instruction 2)."""
    out = _outputs(spark, "training-data")
    return training_data(spark, table_path(table_dir, "qa_raw"), f"{out}/splits", f"{out}/packed", system_prompt(spark, table_dir, 2))


def sft_masked_job(spark: SparkSession, table_dir: str, spec: TokenizerSpec | None = None) -> DataFrame:
    spec = spec or fast_chat_tokenizer(DEFAULT_TEMPLATE.specials)
    return sft_masked(sft_splits_from_tables(spark, table_dir), spec, system_prompt(spark, table_dir, 2))


# --- reference SQL -------------------------------------------------------------------------------


CSV_ROUNDTRIP_QA_SQL = "SELECT row_id, question, answer FROM qa_raw"


def _rank_split(source: str, cuts: str) -> str:
    return f"""SELECT *, CASE {cuts} END AS split FROM (
        SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) - 1 AS rk,
               count(*) OVER () AS n FROM ({source}))"""


SPLITS_UNION_READ_SQL = f"""
SELECT row_id, question, answer, split FROM ({_rank_split(
    'SELECT row_id, question, answer FROM qa_raw',
    "WHEN rk < ceil(0.1 * n) THEN 'test' WHEN rk < ceil(0.1 * n) + ceil(0.1667 * (n - ceil(0.1 * n))) THEN 'val' ELSE 'train'")})
"""

QA_EXPORT_JOB_SQL = f"""
SELECT row_id, question, answer, split FROM ({_rank_split(QA_PREPARE_SQL, "WHEN rk < ceil(0.2 * n) THEN 'val' ELSE 'train'")})
"""

QA_EXPLORATORY_EXPORT_JOB_SQL = f"""
SELECT row_id, question AS prompt, answer AS response, split
FROM ({_rank_split(QA_PREPARE_EXPLORATORY_SQL, "WHEN rk < ceil(0.1 * n) THEN 'val' ELSE 'train'")})
"""
