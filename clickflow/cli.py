"""Command-line entry for spark-submit.

    spark-submit --py-files clickflow.zip clickflow/cli.py batch  --input <json dir> --output <dir>
    spark-submit --py-files clickflow.zip clickflow/cli.py ingest --landing <dir> --warehouse <dir> --state <dir>

``batch`` runs the whole batch job over landed JSON files and exits non-zero
when the quality gate fails (after writing the report). ``ingest`` applies
the landed files not yet processed to the warehouse's fact table, file by file.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from clickflow.plans.batch import QualityGateFailed, run_batch_from_json
from clickflow.plans.ingest import ingest_lines, landed_lines
from clickflow.plans.warehouse import Warehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickflow")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("batch", help="clean, check and publish one batch of JSON event files")
    b.add_argument("--input", required=True)
    b.add_argument("--output", required=True)
    b.add_argument("--report-only-gate", action="store_true", help="publish even when the gate fails")
    b.add_argument("--derived-sessions", action="store_true", help="summarise gap-derived sessions")
    i = sub.add_parser("ingest", help="apply newly landed JSON files to the fact table")
    i.add_argument("--landing", required=True)
    i.add_argument("--warehouse", required=True, help="folder of the warehouse tables")
    i.add_argument("--state", required=True, help="folder for the stream checkpoint and per-file reports")
    i.add_argument("--files-per-trigger", type=int, default=1)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"clickflow-{args.command}").getOrCreate()
    if args.command == "batch":
        try:
            result = run_batch_from_json(
                spark, args.input, args.output, enforce=not args.report_only_gate, derived_sessions=args.derived_sessions
            )
        except QualityGateFailed as err:
            print(err, file=sys.stderr)
            return 2
        print(f"published {result.fact_path}; quality report at {result.report_path}; passed={result.passed}")
        return 0
    lines = landed_lines(spark, args.landing, args.files_per_trigger)
    ingest_lines(Warehouse(spark, args.warehouse), lines, f"{args.state}/checkpoint", f"{args.state}/file_reports")
    return 0


if __name__ == "__main__":
    sys.exit(main())
