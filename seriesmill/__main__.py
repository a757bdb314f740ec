"""Command line: run a job or a named query against a warehouse root.

    python -m seriesmill publish  --root ROOT --out FOLDER
    python -m seriesmill mirror   --root ROOT --target TARGET
    python -m seriesmill consume  --root ROOT --out FOLDER
    python -m seriesmill refresh  --root ROOT --target TARGET --out FOLDER
    python -m seriesmill query reports.report_best_years --root ROOT --out FOLDER

The Spark session comes from ``spark-submit`` (or a local default); set
``spark.checkpoint.dir`` to a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from seriesmill import tables


def _session() -> SparkSession:
    return SparkSession.builder.appName("seriesmill").getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="seriesmill")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("publish", "mirror", "consume", "refresh", "query"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--root", required=True, help="folder holding <table>.parquet datasets")
        if name == "query":
            cmd.add_argument("name", help="<module>.<function> under seriesmill.plans")
        if name in ("mirror", "refresh"):
            cmd.add_argument("--target", required=True, help="mirror target location")
        if name != "mirror":
            cmd.add_argument("--out", required=True, help="output folder")
    args = parser.parse_args(argv)
    spark = _session()

    if args.command == "publish":
        from seriesmill.plans.report_job import publish

        publish(spark, tables.observations(spark, args.root), tables.population_docs(spark, args.root), args.out).show()
    elif args.command == "mirror":
        from seriesmill.plans.sync_job import mirror

        mirror(spark, tables.fetched_files(spark, args.root), tables.bucket_listing(spark, args.root), args.target).report.show()
    elif args.command == "consume":
        from seriesmill.plans.notifications import consume

        out = args.out.rstrip("/")
        consume(
            spark, tables.notifications(spark, args.root), tables.result_files(spark, args.root),
            f"{out}/log", f"{out}/dead_letters",
        ).groupBy("status").count().show()
    elif args.command == "refresh":
        from seriesmill.plans.refresh_job import daily_refresh

        daily_refresh(spark, args.root, args.target, args.out).show(truncate=False)
    else:
        module_name, _, func_name = args.name.rpartition(".")
        module = importlib.import_module(f"seriesmill.plans.{module_name}")
        getattr(module, func_name)(spark, args.root).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
