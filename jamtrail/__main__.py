"""Command line for the three jobs, for ``spark-submit`` or ``python -m jamtrail``.

    lifetimes ROOT GLOB... --output DIR [--rejected DIR] [--columns C...]
        JSON Lines archive under ROOT -> headed CSV of jam lifetimes
    observations YEAR_FOLDER --output DIR
        one-document snapshot tree -> cleaned observation table and every step
    train LIFETIMES_CSV --output DIR [--epochs N] [--limit N]
        lifetime CSV -> duration model, moments, split and loss history
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from jamtrail.schemas import DEFAULT_COLUMNS


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="jamtrail")
    sub = parser.add_subparsers(dest="command", required=True)
    lt = sub.add_parser("lifetimes", help="jam lifetimes of a JSON Lines archive")
    lt.add_argument("root")
    lt.add_argument("patterns", nargs="+", help="globs relative to ROOT")
    lt.add_argument("--output", required=True)
    lt.add_argument("--rejected")
    lt.add_argument("--columns", nargs="+", default=list(DEFAULT_COLUMNS))
    ob = sub.add_parser("observations", help="clean observations of a one-document tree")
    ob.add_argument("year_folder")
    ob.add_argument("--corrupt", choices=["fail", "skip"], default="fail", help="what a corrupt document does")
    ob.add_argument("--output", required=True)
    tr = sub.add_parser("train", help="train the duration model on a lifetime CSV")
    tr.add_argument("lifetimes")
    tr.add_argument("--output", required=True)
    tr.add_argument("--epochs", type=int, default=100)
    tr.add_argument("--limit", type=int, default=None, help="train on the first N lifetimes only")
    return parser


def run(spark: SparkSession, argv: list[str]) -> None:
    args = _parser().parse_args(argv)
    if args.command == "lifetimes":
        from jamtrail.plans.lifetime_jobs import run_lifetime_job
        from jamtrail.sources.files import scan_feed
        files, lines = scan_feed(spark, args.root, args.patterns)
        run_lifetime_job(files, lines, ["**"], args.output, columns=args.columns, rejected_output=args.rejected)
    elif args.command == "observations":
        from jamtrail.plans.observation_jobs import run_observation_job
        from jamtrail.sources.files import scan_snapshot_tree
        year = args.year_folder.rstrip("/").rsplit("/", 1)[-1]
        run_observation_job(scan_snapshot_tree(spark, args.year_folder, corrupt=args.corrupt), year, args.output)
    else:
        from jamtrail.model.training import TrainConfig
        from jamtrail.plans.lifetime_jobs import read_lifetimes_csv
        from jamtrail.plans.models import SHARDS, TrainingRun, first_lifetimes, model_rows
        lifetimes = read_lifetimes_csv(spark, args.lifetimes)
        if args.limit:
            lifetimes = first_lifetimes(lifetimes, args.limit)
        run = TrainingRun(spark, model_rows(lifetimes), config=TrainConfig(epochs=args.epochs, shards=SHARDS),
                          work=args.output)
        run.train()
        run.history().orderBy("epoch").coalesce(1).write.csv(f"{args.output.rstrip('/')}/history", header=True)


def main() -> None:
    from jamtrail.session import build_session
    run(build_session(master=None, app_name="jamtrail"), sys.argv[1:])


if __name__ == "__main__":
    main()
