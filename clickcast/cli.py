"""Command line: ``python -m clickcast.cli --train DIR --test DIR --result DIR``.

Reads the labeled (train) and unlabeled (test) CSV folders, runs the whole
job and writes one headered CSV part ``id,click`` to the result folder.
Rejected lines go to ``<result>_quarantine``. Exits with status 1 when a
path is missing.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from clickcast.schema import REFERENCE_SETTINGS, default_roles
from clickcast.sources.csv_files import read_lines


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickcast")
    parser.add_argument("--train", required=False)
    parser.add_argument("--test", required=False)
    parser.add_argument("--result", required=False)
    args = parser.parse_args(argv)
    missing = [n for n in ("train", "test", "result") if not getattr(args, n)]
    if missing:
        print(f"missing required option(s): {', '.join('--' + m for m in missing)}", file=sys.stderr)
        return 1
    from clickcast.plans.csv_jobs import run_csv_job
    spark = SparkSession.builder.appName("clickcast").getOrCreate()
    lines = read_lines(spark, args.train, "train/").unionByName(read_lines(spark, args.test, "test/"))
    report = run_csv_job(spark, lines, default_roles(), REFERENCE_SETTINGS, args.result,
                         args.result.rstrip("/") + "_quarantine")
    for stage_no, stage, param, value in report["stages"]:
        print(f"stage {stage_no} {stage}: {param}={value}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
