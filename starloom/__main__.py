"""Run a job from the command line.

    python -m starloom --list
    python -m starloom country_revenue_share /data/extracts --show 20
    python -m starloom build_sales_star /data/extracts
    python -m starloom raw_total_revenue /data/extracts --output /data/reports/raw_total --format csv
    python -m starloom publish-star sales_raw /lake/gold
    python -m starloom star-from-text /landing/extracts /lake
    python -m starloom top_customers /lake/gold --published
    python -m starloom ingest-stream /landing/sales /lake/sales_ingest

``star-from-text`` starts from ``;`` text files in the folders ``sales``,
``customers``, ``addresses``, ``divisions`` and ``regions``.  It lands them in
``<output>/raw`` and publishes the star to ``<output>/gold``.

``publish-star`` builds the star from the registered tables of a catalog
database and publishes it to a folder.  With ``--published``, a star report
reads such a folder instead of building the star from extracts.

``ingest-stream`` takes every landed file not yet ingested (first landing per file
name), appends its lines to ``<output>/raw_sales``, updates the daily revenue
partials, and prints the current daily totals; rerun it whenever files land.

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit``
settings (master, memory, ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from starloom import jobs
from starloom.plans import analytics, models, star_reports
from starloom.plans.sales_model import load_star
from starloom.plans.warehouse import publish_star, star_from_text_files
from starloom.sources.extracts import RawTables, raw_tables_from_catalog
from starloom.streaming.landing import IngestPaths, daily_revenue, run_ingest


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "root"]
        and not name.startswith("_")
        and name not in ("raw_tables", "star")
    )


def star_report_functions() -> dict:
    """Jobs that only need a star, by name."""
    found = {name: fn for module in (star_reports, analytics, models) for name, fn in inspect.getmembers(module, inspect.isfunction)}
    found |= {"dashboard_sales_cube": star_reports.sales_cube, "customer_segments_kmeans": models.customer_segments}
    takes_star = lambda fn: next(iter(inspect.signature(fn).parameters), None) == "star"
    return {name: found[name] for name in job_names() if name in found and takes_star(found[name])}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starloom", description="Run a starloom job over a folder of extracts.")
    parser.add_argument("job", nargs="?", help="job name (see --list), star-from-text, publish-star or ingest-stream")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet extracts; for publish-star, the database")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output folder is given")
    parser.add_argument("--output", help="write the result to this folder instead of printing it")
    parser.add_argument("output_root", nargs="?", help="for star-from-text, publish-star and ingest-stream: folder for the results")
    parser.add_argument("--published", action="store_true", help="report from the published star in the given folder")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return
    if args.job == "ingest-stream" and args.root and args.output_root:
        spark = SparkSession.builder.appName("starloom-ingest-stream").getOrCreate()
        paths = IngestPaths(args.output_root)
        run_ingest(spark, args.root, paths)
        daily_revenue(spark, paths).show(args.show, truncate=False)
        return
    if args.job == "publish-star" and args.root and args.output_root:
        spark = SparkSession.builder.appName("starloom-publish-star").getOrCreate()
        publish_star(raw_tables_from_catalog(spark, args.root), args.output_root)
        return
    if args.job == "star-from-text" and args.root and args.output_root:
        spark = SparkSession.builder.appName("starloom-star-from-text").getOrCreate()
        folders = {entity: f"{args.root}/{entity}" for entity in RawTables.NAMES}
        star_from_text_files(spark, folders, raw_zone=f"{args.output_root}/raw", gold=f"{args.output_root}/gold")
        return
    reports = star_report_functions()
    if args.published and args.job not in reports:
        parser.error(f"--published goes with one of: {', '.join(sorted(reports))}")
    if args.job not in job_names() or not args.root:
        parser.error("give a job name from --list and the extracts folder")
    spark = SparkSession.builder.appName(f"starloom-{args.job}").getOrCreate()
    if args.published:
        result = reports[args.job](load_star(spark, args.root))
    else:
        result = getattr(jobs, args.job)(spark, args.root)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).option("sep", ";").csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
