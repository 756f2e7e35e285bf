"""The whole run: extracts to raw tables, raw tables to the published star, published star to reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import fill_missing
from starloom.operators import hot_keys, reconcile
from starloom.operators.lineage import checkpoint
from starloom.plans import quality, raw_reports, sales_model, star_reports
from starloom.plans.sales_model import Star
from starloom.plans.star_sums import with_shared_sums
from starloom.sources import snapshots, text_files, zones
from starloom.sources.extracts import RawTables, raw_tables_from_catalog

#: Reports of a run, each with the column that labels its rows, if any.
REPORTS = [
    (star_reports.total_revenue, None),
    (star_reports.total_units, None),
    (star_reports.best_seller, "item"),
    (star_reports.top_items_by_units, "item"),
    (star_reports.top_items_by_revenue, "item"),
    (star_reports.sales_by_month, "month"),
    (star_reports.country_revenue_share, "country"),
    (star_reports.revenue_by_year, "year"),
    (star_reports.top_customers, "customer"),
    (star_reports.top_customers_total, None),
]


def prepared_star(raw: RawTables, keep: list[str] = []) -> Star:
    """The star for a job that writes all of it.

    The customer profile, the time dimension and the number of sales lines of
    each customer key are stored first.  The counts give both the keys that
    occur on sales and the hot ones among them.
    """
    profile, times, counts = zones.concurrently([
        lambda: sales_model.materialize_profile(raw),
        lambda: checkpoint(sales_model.dim_time(raw.sales)),
        lambda: checkpoint(raw.sales.groupBy("customer_key").agg(F.count(F.lit(1)).alias("rows"))),
    ])
    hot = hot_keys(counts, "customer_key")
    return sales_model.build_star(raw, profile=profile, sales_keys=counts.select("customer_key"), hot=hot, keep=keep, times=times)


def write_star(raw: RawTables, folder: str, keep: list[str] = []) -> dict[str, str]:
    """Build the star's four tables and write them below ``folder`` as concurrent jobs; returns each table's path."""
    return zones.write_gold(prepared_star(raw, keep).tables(), folder)


def publish_star(raw: RawTables, gold: str, keep: list[str] = []) -> dict[str, str]:
    """Build the star and publish its four tables below ``gold``, where they replace the previous ones all at once."""
    version = snapshots.new_version(gold)
    paths = write_star(raw, version, keep)
    snapshots.publish(raw.sales.sparkSession, gold, version)
    return paths


def publish_checked_star(raw: RawTables, gold: str) -> DataFrame:
    """Publish the star only if it keeps all rules of ``quality.star_violations``; returns those, and whether it did.

    The checks read the written tables, which nobody else sees yet.  After a
    failed one, readers keep the previous star.
    """
    spark = raw.sales.sparkSession
    version = snapshots.new_version(gold)
    write_star(raw, version)
    found = checkpoint(quality.star_violations(raw, sales_model.load_star(spark, version)))
    passed = found.where("violations > 0").isEmpty()
    if passed:
        snapshots.publish(spark, gold, version)
    return found.select("rule", "violations", (F.col("violations") == 0).alias("passed"), F.lit(passed).alias("published"))


def star_from_text_files(spark: SparkSession, folders: dict[str, str], *, raw_zone: str, gold: str, sales_file_name: Column | None = None) -> Star:
    """From folders of ``;`` text files to the published star, whose fact says where each line comes from.

    See ``text_files.land_text_extracts`` for the folders and how lines are read.
    """
    raw = text_files.land_text_extracts(spark, folders, raw_zone, sales_file_name)
    publish_star(raw, gold, keep=["file_name", "line_no"])
    return sales_model.load_star(spark, gold)


def all_reports(star: Star) -> DataFrame:
    """Every report of ``REPORTS`` in one table, its rows numbered in the report's own order."""

    def rows(report, label: str | None) -> DataFrame:
        df = report(star)
        has = lambda column, kind: (F.col(column) if column in df.columns else F.lit(None)).cast(kind).alias(column)
        # Ids of a sorted table rise with its order; the window then runs over a report's few rows.
        return df.withColumn("__order", F.monotonically_increasing_id()).select(
            F.lit(report.__name__).alias("report"),
            F.row_number().over(Window.orderBy("__order")).alias("position"),
            (F.col(label).cast("string") if label else F.lit(None).cast("string")).alias("label"),
            has("country", "string") if label == "customer" else F.lit(None).cast("string").alias("country"),
            has("total_quantity", "double"),
            has("total_amount", "decimal(18,2)"),
            has("pct", "decimal(18,2)"),
        )

    return reduce(DataFrame.unionByName, [rows(report, label) for report, label in REPORTS])


def _figures(rows: DataFrame, report: str, label: str | None, clean: bool) -> DataFrame:
    """A report as ``(report, label, country, measure, value)``; with ``clean``, its raw texts read as in the star."""
    measures = [c for c in ("total_quantity", "total_amount", "pct") if c in rows.columns]
    text = lambda c: fill_missing(c) if clean else F.col(c)
    if label is None:
        name = F.lit(None)
    elif label in ("month", "year"):
        name = F.col(label).cast("int")
    else:
        name = text(label)
    country = text("country") if label == "customer" else F.lit(None)
    named = rows.select(name.cast("string").alias("label"), country.cast("string").alias("country"), *measures)
    # Raw texts that only differ in how they are missing become one.
    sums = named.groupBy("label", "country").agg(*[F.sum(m).alias(m) for m in measures])
    figures = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(18,2)").alias("value")) for m in measures]))
    return sums.select(F.lit(report).alias("report"), "label", "country", figures.alias("x")).select("report", "label", "country", "x.*")


def reconcile_reports(raw: RawTables, star: Star) -> DataFrame:
    """Every figure of the star's reports next to the same one from the raw extracts, and the gap between them.

    Figures that only one side has are compared with 0.
    """
    keys = ["report", "label", "country", "measure"]
    twins = [(report, getattr(raw_reports, f"raw_{report.__name__}", None), label) for report, label in REPORTS]
    modelled = [_figures(report(star), report.__name__, label, clean=False) for report, twin, label in twins if twin]
    given = [_figures(twin(raw), report.__name__, label, clean=True) for report, twin, label in twins if twin]
    sides = [reduce(DataFrame.unionByName, side).withColumnRenamed("value", name) for side, name in ((modelled, "star_value"), (given, "raw_value"))]
    return reconcile(*sides, keys, "star_value", "raw_value").withColumn("diff", F.col("diff").cast("decimal(18,2)"))


def run_warehouse(spark: SparkSession, extracts: RawTables, *, raw_zone: str, database: str, gold: str, checks: str) -> DataFrame:
    """Land and register the extracts, publish the star built from the registered tables, and report from it.

    The yearly revenue of the published star next to that of the raw sales goes
    to ``<checks>/revenue_by_year``.
    """
    zones.land_raw_zone(spark, extracts.by_source(), raw_zone)
    zones.register_raw_tables(spark, raw_zone, database)
    registered = raw_tables_from_catalog(spark, database)
    publish_star(registered, gold)
    published = with_shared_sums(sales_model.load_star(spark, gold))
    quality.reconcile_revenue_by_year(registered, published).write.mode("overwrite").parquet(f"{checks}/revenue_by_year")
    return all_reports(published)
