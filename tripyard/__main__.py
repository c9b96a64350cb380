"""Command line for the trip jobs.

    python -m tripyard bronze-to-silver --input-path RAW --bronze-output B --silver-output S
    python -m tripyard silver-to-gold --silver-path S --gold-root G
    python -m tripyard refresh --input-path RAW --root ROOT
    python -m tripyard check --silver-path S --gold-root G
    python -m tripyard reload-month --input-path RAW --silver-path S --gold-root G --month 2023-02
    python -m tripyard export --gold-root G --warehouse NAME
    python -m tripyard load-new --input-path LANDING --root ROOT
    python -m tripyard roll-back --gold-root G

``refresh``, ``load-new`` and ``check`` exit non-zero when a data-quality check
fails; ``check`` reads the stored tables and rebuilds nothing. ``load-new`` takes only
files that no earlier run loaded, and keeps all layers under its own root.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from tripyard.operators import gold, quality
from tripyard.plans import incremental, jobs, stored
from tripyard.session import build_session
from tripyard.sources import storage, warehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripyard", description="Taxi-trip lakehouse jobs")
    sub = parser.add_subparsers(dest="command", required=True)

    b2s = sub.add_parser("bronze-to-silver", help="land raw files as Bronze and clean them into Silver")
    b2s.add_argument("--input-path", required=True)
    b2s.add_argument("--bronze-output", required=True)
    b2s.add_argument("--silver-output", required=True)
    b2s.add_argument("--rebalance", action="store_true", help="even out Silver file sizes with one shuffle")

    s2g = sub.add_parser("silver-to-gold", help="build the Gold tables from stored Silver")
    s2g.add_argument("--silver-path", required=True)
    s2g.add_argument("--gold-root", required=True)

    ref = sub.add_parser("refresh", help="refresh every layer, then run the checks")
    ref.add_argument("--input-path", required=True)
    ref.add_argument("--root", required=True)

    chk = sub.add_parser("check", help="run the checks on stored Gold")
    chk.add_argument("--silver-path", required=True)
    chk.add_argument("--gold-root", required=True)

    late = sub.add_parser("reload-month", help="replace one pickup month of stored Silver and Gold")
    late.add_argument("--input-path", required=True)
    late.add_argument("--silver-path", required=True)
    late.add_argument("--gold-root", required=True)
    late.add_argument("--month", required=True, type=lambda text: dt.datetime.strptime(text, "%Y-%m"))

    exp = sub.add_parser("export", help="deliver stored Gold to a warehouse")
    exp.add_argument("--gold-root", required=True)
    exp.add_argument("--warehouse", required=True, help="name of the warehouse, whose settings are in the environment")

    new = sub.add_parser("load-new", help="bring every layer up to date from raw files not loaded before, then run the checks")
    new.add_argument("--input-path", required=True)
    new.add_argument("--root", required=True)

    back = sub.add_parser("roll-back", help="return stored Gold to its state before the last change")
    back.add_argument("--gold-root", required=True)

    for builds_tables in (s2g, ref, late, new, back):
        builds_tables.add_argument("--database", default="tripyard", help="catalog database that holds the Gold tables")

    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(f"tripyard-{args.command}", args.master)
    if args.command == "bronze-to-silver":
        jobs.build_silver(spark, args.input_path, args.bronze_output, args.silver_output, rebalance=args.rebalance)
    elif args.command == "silver-to-gold":
        jobs.build_gold(spark, storage.read_silver(spark, args.silver_path, gold.SILVER_INPUTS), args.gold_root, args.database)
    elif args.command == "check":
        report = jobs.check_gold(spark, args.silver_path, args.gold_root)
        rows = report.collect()
        for row in rows:
            print(row)
        return int(not all(row.passed for row in rows))
    elif args.command == "reload-month":
        month = args.month.year, args.month.month
        stored.reload_silver_month(spark, args.input_path, args.silver_path, *month)
        stored.refresh_gold_month(spark, args.silver_path, args.gold_root, *month, database=args.database)
    elif args.command == "roll-back":
        jobs.roll_back_gold(spark, args.gold_root, args.database)
    elif args.command == "export":
        stored.export_gold(spark, args.gold_root, warehouse.WarehouseTarget.from_environment(args.warehouse))
    else:
        try:
            job = incremental.load_new_files if args.command == "load-new" else jobs.refresh
            report = job(spark, args.input_path, args.root, database=args.database)
        except quality.QualityCheckFailed as failure:
            for row in failure.report_rows:
                print(row, file=sys.stderr)
            print(str(failure), file=sys.stderr)
            return 1
        report.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
