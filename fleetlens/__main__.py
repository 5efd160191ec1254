"""Run one job from the command line.

    python -m fleetlens reports.alert_summary /data/telemetry
    python -m fleetlens history.host_daily_health /data/telemetry --out /data/reports/daily
    spark-submit --py-files fleetlens.zip fleetlens/__main__.py jobs.batch_history_load /data/telemetry

The job is ``<module>.<function>`` inside ``fleetlens.plans``; its result is
written as Parquet to ``--out`` (replacing that folder) or else shown.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module:
        raise SystemExit("name the job as <module>.<function>, e.g. reports.alert_summary")
    fn = getattr(importlib.import_module(f"fleetlens.plans.{module}"), name, None)
    if not callable(fn):
        raise SystemExit(f"no job {job}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in fleetlens.plans")
    parser.add_argument("tables_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"fleetlens {args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
