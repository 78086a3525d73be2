"""Command line: run the batch job or validate contracts over a folder of raw tables.

    python -m tillroll full --raw /data/retail --out /shared/retail-job
    python -m tillroll incremental --raw /data/retail-next --out /shared/retail-job
    python -m tillroll validate --raw /data/retail
    python -m tillroll refresh-kpis --out /shared/retail-job
    python -m tillroll models --out /shared/retail-job
    python -m tillroll diagnose --out /shared/retail-job
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tillroll.plans import batch_job, daily
from tillroll.plans.retail import RetailData
from tillroll.session import build_session, remove_work_dirs

# Commands that work on an existing job folder alone.
ON_JOB_FOLDER = {"refresh-kpis": batch_job.refresh_kpis, "models": daily.report_models, "diagnose": daily.diagnose_exports}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll")
    parser.add_argument("command", choices=["full", "incremental", "validate", *ON_JOB_FOLDER])
    parser.add_argument("--raw", help="folder holding the raw Parquet tables")
    parser.add_argument("--out", help="job folder on shared storage (warehouse, exports, reports)")
    parser.add_argument("--master", default=None, help="Spark master; default: the one spark-submit sets")
    parser.add_argument("--min-score", default="0.90", help="minimum table quality score of the health gate")
    args = parser.parse_args(argv)

    if args.command != "validate" and not args.out:
        parser.error("--out is required for a run")
    if args.command not in ON_JOB_FOLDER and not args.raw:
        parser.error("--raw is required")
    spark = build_session(args.master)
    try:
        run_command(spark, args)
    finally:
        remove_work_dirs(spark)


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one command and show its result."""
    if args.command in ON_JOB_FOLDER:
        ON_JOB_FOLDER[args.command](spark, args.out).show(100, truncate=False)
        return
    data = RetailData.from_dir(spark, args.raw, staged=False)
    if args.command == "validate":
        batch_job.contract_validation_run(data.raw, data.rules).show(200, truncate=False)
        return
    started = datetime.now(timezone.utc)
    run = batch_job.full_run if args.command == "full" else batch_job.incremental_run
    run(spark, data.raw, data.rules, args.out, started, None, args.min_score).show(truncate=False)


if __name__ == "__main__":
    main()
