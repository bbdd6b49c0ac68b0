"""Command line: run one job over a folder of source tables and write its result.

    python -m crewlens JOB TABLES_DIR OUTPUT_PATH [--checkpoint-dir DIR] [--master URL]

The output replaces the Parquet table at OUTPUT_PATH.  ``python -m crewlens
--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys


def jobs() -> dict:
    from crewlens.plans import (accounts, activation, attribution, dimensions, fraud, fraud_review, funnel,
                                headcount, incremental, invoicing, monitoring, onboarding, payments, payouts,
                                profiles, quality, recruiting, risk, roster, staffing, web)
    from crewlens.streaming import account_status, ip_quality, logins, takeover

    found = {}
    for module in (accounts, activation, attribution, dimensions, fraud, fraud_review, funnel, headcount,
                   incremental, invoicing, monitoring, onboarding, payments, payouts, profiles, quality,
                   recruiting, risk, roster, staffing, web, account_status, ip_quality, logins, takeover):
        for name in dir(module):
            if name.endswith("_job") and callable(getattr(module, name)):
                found[name[:-len("_job")]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crewlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--checkpoint-dir", help="shared folder for persisted tables")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list:
        print("\n".join(sorted(table)))
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT_PATH are required")
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    from crewlens.session import build_session

    started_here = SparkSession.getActiveSession() is None
    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, f"crewlens-{args.job}", extra=extra)
    table[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output)
    if started_here:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
