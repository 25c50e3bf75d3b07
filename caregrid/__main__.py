"""Command line: run the warehouse jobs against a landing folder and a warehouse root.

    python -m caregrid full-run --landing <path> --warehouse <path>
    python -m caregrid bronze-load --landing <path> --warehouse <path> [--batch b1 --batch b2]
    python -m caregrid resume-load --landing <path> --warehouse <path> --batch <label>
    python -m caregrid take-deliveries --landing <path> --warehouse <path>
    python -m caregrid silver-refresh --warehouse <path>
    python -m caregrid gold-refresh --warehouse <path>
    python -m caregrid analytics-refresh --warehouse <path>
    python -m caregrid kpi <name> --warehouse <path>

Paths may be on any Hadoop-compatible store. Use ``spark-submit -m caregrid ...``
(or ``python -m`` with a configured session) to run on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from caregrid.plans import bronze as B
from caregrid.plans import kpis as K
from caregrid.plans import pipeline as PL
from caregrid.plans.incremental import warehouse_incremental_run
from caregrid.sources.tables import Warehouse


def _kpi(spark: SparkSession, wh: Warehouse, name: str):
    fn = getattr(K, name, None)
    if fn is None or not callable(fn):
        raise SystemExit(f"unknown KPI {name!r}")
    gold = PL.gold_tables(wh)
    params = list(inspect.signature(fn).parameters)
    if params[:2] == ["dim_patient", "facts"]:
        return fn(gold["dim_patient"], gold)
    if params[0] == "facts":
        from caregrid.plans.gold import CALENDAR_END, CALENDAR_START

        return fn(gold, CALENDAR_START, CALENDAR_END)
    args = [gold[p] for p in params if p in gold]
    return fn(*args)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="caregrid", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=[
        "full-run", "bronze-load", "resume-load", "take-deliveries", "silver-refresh", "gold-refresh", "analytics-refresh", "kpi"])
    parser.add_argument("name", nargs="?", help="KPI name for the kpi command, e.g. kpi_cost_by_class")
    parser.add_argument("--landing", help="folder of delivered files: <feed>/batch_id=<label>/*.csv")
    parser.add_argument("--warehouse", required=True, help="warehouse root folder")
    parser.add_argument("--prefix", default="caregrid", help="catalog database prefix")
    parser.add_argument("--batch", action="append", help="delivery label (repeatable)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"caregrid-{args.command}").getOrCreate()
    wh = Warehouse(spark, args.warehouse, prefix=args.prefix)
    if args.command == "full-run":
        out = PL.warehouse_full_run(spark, wh, args.landing)
    elif args.command == "bronze-load":
        out = B.bronze_load(spark, wh, args.landing, batch_ids=args.batch)
    elif args.command == "resume-load":
        if not args.batch or len(args.batch) != 1:
            raise SystemExit("resume-load needs exactly one --batch")
        out = B.resume_bronze_load(spark, wh, args.landing, args.batch[0])
    elif args.command == "take-deliveries":
        out = warehouse_incremental_run(spark, wh, args.landing)
    elif args.command == "silver-refresh":
        out = PL.silver_refresh(spark, wh)
    elif args.command == "gold-refresh":
        out = PL.gold_refresh(spark, wh)
    elif args.command == "analytics-refresh":
        out = PL.analytics_refresh(spark, wh)
    else:
        out = _kpi(spark, wh, args.name or "")
    out.show(1000, truncate=False)


if __name__ == "__main__":
    main()
