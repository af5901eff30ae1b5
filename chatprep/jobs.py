"""Command-line entry points for the batch jobs (run with ``spark-submit`` or ``python -m``).

    python -m chatprep.jobs prepare --input qa_raw.parquet --output prepared/
    python -m chatprep.jobs export --input qa_raw.parquet --output exports/ --system "..."
    python -m chatprep.jobs withdraw --input qa_raw.parquet --output exports/ --source some_site --system "..." --changes changes/
    python -m chatprep.jobs disposition --input qa_raw.parquet --quarantine quarantine/
    python -m chatprep.jobs training-data --input qa_raw.parquet --splits splits/ --output packed/ --system "..."
    python -m chatprep.jobs sft-splits --csv medicalqa_csv/ --output splits/ --system "..."
    python -m chatprep.jobs sft-dataset --csv medicalqa_csv/ --splits splits/ --output packed/ --system "..." --responses-only
    python -m chatprep.jobs evaluate --splits splits/ --scorer my_models:load_scorer --output loss/
    python -m chatprep.jobs score-file --csv heldout.csv --scorer my_models:load_scorer --system "..." --output loss/
    python -m chatprep.jobs report --tables tables/ --output report/

``export`` and ``withdraw`` add a run to their output folder and print where its files are; a run counts once
all of them are complete. Other output folders must not exist yet. No job deletes or appends to a file.
"""

from __future__ import annotations

import argparse
import sys
from importlib import import_module

from chatprep.session import build_session
from chatprep.sources.files import require_path, write_json
from chatprep.sources.runs import latest_run


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chatprep.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("prepare", help="pairs fit for training, written as Parquet")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    e = sub.add_parser("export", help="prepared CSV plus train/val chat-message JSON Lines; questions exported before keep their split")
    w = sub.add_parser("withdraw", help="export again without one source's pairs, and list what changes")
    for job in (e, w):
        for a in ("--input", "--output", "--system"):
            job.add_argument(a, required=True)
        job.add_argument("--seed", type=int, default=42)
    w.add_argument("--source", required=True)
    w.add_argument("--changes", required=True)
    d = sub.add_parser("disposition", help="reason per raw row; dropped rows to a quarantine table")
    d.add_argument("--input", required=True)
    d.add_argument("--quarantine", required=True)
    raw = sub.add_parser("training-data", help="raw pairs as packed training sequences with reply-only labels; splits saved")
    for a in ("--input", "--splits", "--output", "--system"):
        raw.add_argument(a, required=True)
    raw.add_argument("--system-prefix", default="", help="text to put before the system instruction")
    s = sub.add_parser("sft-splits", help="render the clean CSV as chat text, split 75/15/10, save per split")
    for a in ("--csv", "--output", "--system"):
        s.add_argument(a, required=True)
    t = sub.add_parser("sft-dataset", help="the clean CSV as trainer input: splits saved, examples tokenized and packed")
    for a in ("--csv", "--splits", "--output", "--system"):
        t.add_argument(a, required=True)
    t.add_argument("--responses-only", action="store_true", help="label only the replies")
    t.add_argument("--no-packing", action="store_true", help="one example a row")
    v = sub.add_parser("evaluate", help="mean token loss of one saved split under a model")
    for a in ("--splits", "--output"):
        v.add_argument(a, required=True)
    v.add_argument("--scorer", required=True, help="module:function that returns the model, called once a task")
    v.add_argument("--split", default="test")
    f = sub.add_parser("score-file", help="mean token loss of a CSV file of pairs under a model")
    for a in ("--csv", "--output", "--system"):
        f.add_argument(a, required=True)
    f.add_argument("--scorer", required=True, help="module:function that returns the model, called once a task")
    r = sub.add_parser("report", help="the profile report of a folder of tables, as JSON")
    r.add_argument("--tables", required=True)
    r.add_argument("--output", required=True)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    for name in ("input", "output", "csv", "quarantine", "tables", "splits", "changes"):
        if hasattr(args, name):
            require_path(getattr(args, name), name)
    spark = build_session(args.master, f"chatprep-{args.job}")
    if args.job == "prepare":
        from chatprep.plans.qa import prepare_qa
        from chatprep.sources.tables import read_parquet

        prepare_qa(read_parquet(spark, args.input)).write.parquet(args.output)
    elif args.job == "export":
        from chatprep.plans.exports import export_qa

        export_qa(spark, args.input, args.output, args.system, args.seed)
        print(latest_run(spark, args.output))
    elif args.job == "withdraw":
        from chatprep.plans.exports import withdraw_source

        withdraw_source(spark, args.input, args.output, args.source, args.system, args.seed).write.parquet(args.changes)
        print(latest_run(spark, args.output))
    elif args.job == "disposition":
        from chatprep.plans.qa import disposition_job

        disposition_job(spark, args.input, args.quarantine)
    elif args.job == "training-data":
        from chatprep.plans.exports import training_data

        training_data(spark, args.input, args.splits, args.output, args.system, args.system_prefix)
    elif args.job == "sft-splits":
        from chatprep.plans.exports import sft_splits

        sft_splits(spark, args.csv, args.output, args.system)
    elif args.job == "sft-dataset":
        from chatprep.plans.exports import build_sft_dataset

        build_sft_dataset(spark, args.csv, args.splits, args.system, packing=not args.no_packing,
                          responses_only=args.responses_only).write.parquet(args.output)
    elif args.job == "evaluate":
        from chatprep.plans.generation import default_chat_spec, heldout_eval
        from chatprep.sources.files import read_all_splits

        module, name = args.scorer.split(":")
        splits = read_all_splits(spark, args.splits, "question string, answer string, text string")
        write_json(heldout_eval(splits, getattr(import_module(module), name), default_chat_spec(), args.split), args.output)
    elif args.job == "score-file":
        from chatprep.plans.generation import default_chat_spec, score_file

        module, name = args.scorer.split(":")
        write_json(score_file(spark, args.csv, getattr(import_module(module), name), default_chat_spec(), args.system), args.output)
    elif args.job == "report":
        from chatprep.plans.report import qa_profile_report

        write_json(qa_profile_report(spark, args.tables), args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
