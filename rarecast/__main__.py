"""Command line: ``python -m rarecast <command> TABLES_DIR [options]``.

Commands:

- ``wide``: build the wide table and write it under the run folder.
- ``experiment``: ingest, prepare, train and evaluate; prints the metrics row.
- ``score``: score every current accident with the saved state of a run.
- ``profile NAME``: run one profiling job and print its rows.
"""

from __future__ import annotations

import argparse
import json
import logging

from pyspark.sql import SparkSession

from rarecast.plans import experiment, ingest, profiling
from rarecast.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="rarecast")
    parser.add_argument("command", choices=["wide", "experiment", "score", "profile"])
    parser.add_argument("tables", help="folder with the crash tables as <name>.parquet or <name>.csv")
    parser.add_argument("name", nargs="?", help="profiling job name (for 'profile')")
    parser.add_argument("--out", help="run folder (default: under spark.checkpoint.dir)")
    parser.add_argument("--settings", default="{}",
                        help='experiment settings as JSON, e.g. {"model": "random_forest"}')
    parser.add_argument("--clean-by-training-rows", action="store_true",
                        help="take the cleaning statistics from training rows only")
    parser.add_argument("--master", help="Spark master, for local runs")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    existing = SparkSession.getActiveSession()
    spark = existing or build_session(args.master)
    exp = experiment.Experiment(spark, args.tables, out_dir=args.out,
                                clean_by_training_rows=args.clean_by_training_rows)
    settings = json.loads(args.settings)
    if args.command == "wide":
        exp.ingest()
        print(exp.wide_path)
    elif args.command == "experiment":
        exp.run(settings).show(truncate=False)
    elif args.command == "score":
        wide = ingest.wide_table(ingest.Tables(spark, args.tables))
        out = f"{exp.out}/scores"
        experiment.score_rows(exp, wide, settings).write.mode("overwrite").parquet(out)
        print(out)
    else:
        job = getattr(profiling, args.name or "", None)
        if job is None or not callable(job):
            parser.error(f"unknown profiling job: {args.name}")
        job(spark, args.tables).show(100, truncate=False)
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
