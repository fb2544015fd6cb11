"""Command line: run one job over a folder of stored tables.

    python -m balancete statement --root /data/budget --depth 2 [--output DIR] [--format csv]
    python -m balancete load --root /data/budget [--ledger DIR] [--quarantine DIR] [--amount-format br]
    python -m balancete stage --root /data/budget
    python -m balancete save --root /data/budget --ledger latest [--export DIR]
    python -m balancete delete --root /data/budget [--balances DIR]
    python -m balancete statement --root /data/budget --depth 4 --balances DIR

Every job writes to new folders only; the printed line names what was stored.
"""

from __future__ import annotations

import argparse
import json

from balancete.plans import ingest, maintenance, reports
from balancete.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="balancete", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    statement = sub.add_parser("statement", help="write the formatted income statement")
    statement.add_argument("--depth", type=int, default=1)
    statement.add_argument("--output")
    statement.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    statement.add_argument("--balances", help="read this stored balance table instead of the ledger")
    load = sub.add_parser("load", help="load delivered CSV lines into a typed ledger")
    load.add_argument("--csv", help="load these CSV files instead of the table of delivered lines")
    load.add_argument("--split-files", action="store_true", help="no field of the CSV files holds a line break")
    load.add_argument("--ledger")
    load.add_argument("--quarantine")
    load.add_argument("--amount-format", choices=["auto", "br", "plain"], default="auto")
    load.add_argument("--date-order", choices=["monthfirst", "dayfirst", "auto"], default="auto")
    stage = sub.add_parser("stage", help="stage valid entry-form requests as pending entries")
    save = sub.add_parser("save", help="commit pending entries, export the ledger, rebuild balances")
    save.add_argument("--export")
    delete = sub.add_parser("delete", help="delete the requested entries and store new balances")
    delete.add_argument("--balances", help="update this stored balance table instead of rebuilding")
    for p in (statement, stage, save, delete):
        p.add_argument("--ledger", help="start from this stored ledger version ('latest' for the newest)")
    for p in sub.choices.values():
        p.add_argument("--root", required=True, help="folder holding <table>.parquet")
        p.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.job == "statement" and args.balances:
        result = reports.statement_from_stored_balances(spark, args.root, args.balances, args.depth)
    elif args.job == "statement":
        result = reports.statement_report_job(spark, args.root, args.depth, args.output, args.format, args.ledger)
    elif args.job == "load":
        dayfirst = {"monthfirst": False, "dayfirst": True, "auto": "auto"}[args.date_order]
        if args.csv:
            result = ingest.import_ledger_files(
                spark, args.root, args.csv, args.amount_format, dayfirst, multi_line=not args.split_files
            )
        else:
            result = ingest.load_ledger(spark, args.root, args.ledger, args.quarantine, args.amount_format, dayfirst)
    elif args.job == "stage":
        result = maintenance.stage_entries(spark, args.root, ledger_path=args.ledger)
    elif args.job == "save":
        result = maintenance.save_and_refresh(spark, args.root, args.export, ledger_path=args.ledger)
    else:
        result = maintenance.delete_entries(spark, args.root, balances_path=args.balances, ledger_path=args.ledger)
    print(json.dumps({"job": args.job, "rows": result.count(), "stored": result.inputFiles()[:1]}))


if __name__ == "__main__":
    main()
