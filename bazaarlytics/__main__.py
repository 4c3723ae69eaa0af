"""Command line: run one report, or the whole suite, on a folder of marketplace exports.

    python -m bazaarlytics report monthly_trend /data/exports
    python -m bazaarlytics suite /data/exports /shared/reports
    python -m bazaarlytics ingest /data/exports /shared/staging
    python -m bazaarlytics sql /data/exports "SELECT ... FROM order_fact ..."

The session comes from ``SparkSession.builder.getOrCreate()``, so master, memory and the
shared ``spark.checkpoint.dir`` are taken from ``spark-submit`` or the cluster defaults.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bazaarlytics")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="show one report")
    rep.add_argument("name")
    rep.add_argument("exports")
    rep.add_argument("--rows", type=int, default=50)
    run = sub.add_parser("suite", help="build the fact once and publish every report")
    run.add_argument("exports")
    run.add_argument("out")
    ing = sub.add_parser("ingest", help="validate, quarantine and stage the raw exports")
    ing.add_argument("exports")
    ing.add_argument("out")
    sql = sub.add_parser("sql", help="run SQL over the exports, the fact and the calendar")
    sql.add_argument("exports")
    sql.add_argument("query")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("bazaarlytics").getOrCreate()
    if args.command == "report":
        from bazaarlytics.plans import reports

        getattr(reports, args.name)(spark, args.exports).show(args.rows, truncate=False)
    elif args.command == "suite":
        from bazaarlytics.plans.suite import run_suite

        run_suite(spark, args.exports, args.out).show(200, truncate=False)
    elif args.command == "ingest":
        from bazaarlytics.plans.ingest import validate_exports

        validate_exports(spark, args.exports, args.out).show(truncate=False)
    else:
        from bazaarlytics.plans.context import context
        from bazaarlytics.sources.schemas import TABLE_NAMES
        from bazaarlytics.sources.sinks import register_views

        ctx = context(spark, args.exports)
        views = {name: ctx.tables.raw(name) for name in TABLE_NAMES}
        views.update(order_fact=ctx.fact, date_dimension=ctx.calendar)
        register_views(spark, views)
        spark.sql(args.query).show(100, truncate=False)


if __name__ == "__main__":
    main()
