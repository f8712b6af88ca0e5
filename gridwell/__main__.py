"""Command line: run a query or an audited job.

    python -m gridwell query NAME --tables DIR [--output DIR] [--show N]
    python -m gridwell refresh --tables DIR --warehouse DIR
    python -m gridwell refresh-files --landing DIR --warehouse DIR
    python -m gridwell quarantine --tables DIR --warehouse DIR
    python -m gridwell resume --tables DIR --warehouse DIR

``--tables`` is a folder of ``<name>.parquet`` tables; ``--landing`` a folder of landing files.
Use spark-submit (or PYSPARK_SUBMIT_ARGS) to choose the master and resources; ``--master``
only applies when no session is configured.
"""

from __future__ import annotations

import argparse
import sys

from gridwell.plans import files, grids, pipeline, production, runs, staged
from gridwell.session import build_session
from gridwell.sources.tables import read_table
from gridwell.sources.workbooks import landing_files

QUERY_MODULES = (grids, staged, production, runs, files)


def find_query(name: str):
    for module in QUERY_MODULES:
        query = getattr(module, name, None)
        if callable(query) and not name.startswith("_"):
            return query
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gridwell")
    parser.add_argument("--master", default="local[*]")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one query and show or write its result")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--output", help="write the result as Parquet to this folder")
    q.add_argument("--show", type=int, default=20)
    for command in ("refresh", "quarantine", "resume"):
        p = sub.add_parser(command)
        p.add_argument("--tables", required=True)
        p.add_argument("--warehouse", required=True)
    f = sub.add_parser("refresh-files")
    f.add_argument("--landing", required=True)
    f.add_argument("--warehouse", required=True)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "query":
        df = find_query(args.name)(spark, args.tables)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
        return 0
    warehouse = pipeline.Warehouse(args.warehouse)
    pipeline.create_tables(spark, warehouse)
    try:
        if args.command == "refresh":
            result = pipeline.run_all_sources(spark, read_table(spark, args.tables, "sheet_rows"), warehouse)
        elif args.command == "refresh-files":
            result = pipeline.refresh_from_workbook_files(spark, landing_files(spark, args.landing), warehouse)
        elif args.command == "quarantine":
            result = pipeline.quarantine_staged_records(spark, read_table(spark, args.tables, "staged_records"), warehouse)
        else:
            result = pipeline.resume_after_failure(spark, read_table(spark, args.tables, "sheet_rows"), warehouse)
    except pipeline.RunFailed as failure:
        failure.result.show(truncate=False)
        print(f"run failed: {failure}", file=sys.stderr)
        return 1
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
