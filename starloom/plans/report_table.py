"""All figures of the reports on a published star in one long table, for dashboards that look them up by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import analytics, star_reports
from starloom.plans.sales_model import load_star
from starloom.sources import snapshots
from starloom.sources.zones import concurrently

#: Each report with the columns that tell its rows apart.
REPORTS = {
    "revenue_by_year_month": (star_reports.revenue_by_year_month, ["year", "month"]),
    "revenue_by_country_year": (star_reports.revenue_by_country_year, ["country", "year"]),
    "revenue_by_division_region": (star_reports.revenue_by_division_region, ["division_name", "region_name"]),
    "top_items_per_year": (star_reports.top_items_per_year, ["year", "rank", "item"]),
    "country_revenue_growth": (star_reports.country_revenue_growth, ["country", "year"]),
    "cumulative_monthly_revenue": (star_reports.cumulative_monthly_revenue, ["year", "month"]),
    "margin_by_item_class": (star_reports.margin_by_item_class, ["item_class"]),
    "discount_by_sales_rep": (star_reports.discount_by_sales_rep, ["sales_rep"]),
    "returns_by_item": (star_reports.returns_by_item, ["item"]),
    "basket_size_by_month": (star_reports.basket_size_by_month, ["year", "month"]),
    "customer_rfm": (star_reports.customer_rfm, ["customer_key"]),
    "customer_revenue_deciles": (analytics.customer_revenue_deciles, ["decile"]),
    "dashboard_sales_cube": (star_reports.sales_cube, ["level", "year", "country", "item_class"]),
}
KEYS = 4


def long_figures(report: DataFrame, keys: list[str]) -> DataFrame:
    """``(key_1 .. key_4, measure, value)``: a row for each row and numeric column of ``report``, also where the figure is NULL.

    The ``keys`` become text.  Other columns that hold no numbers are left out.
    """
    measures = [f.name for f in report.schema if f.name not in keys and f.dataType.typeName() in ("integer", "long", "double", "decimal")]
    named = [F.col(c).cast("string") for c in keys] + [F.lit(None).cast("string")] * (KEYS - len(keys))
    figures = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
    return report.select(*[c.alias(f"key_{k}") for k, c in enumerate(named, 1)], figures.alias("x")).select(*[f"key_{k}" for k in range(1, KEYS + 1)], "x.*")


def refresh_report_table(spark: SparkSession, gold: str, target: str) -> DataFrame:
    """Compute every report of ``REPORTS`` from the star published in ``gold`` and store their figures below ``target``.

    Readers keep the previous figures until all new ones are there.
    """
    star, version = load_star(spark, gold), snapshots.new_version(target)

    def write(name: str) -> None:
        report, keys = REPORTS[name]
        long_figures(report(star), keys).write.parquet(f"{version}/report={name}")

    concurrently([lambda name=name: write(name) for name in REPORTS])
    snapshots.publish(spark, target, version)
    return read_report_table(spark, target)


def read_report_table(spark: SparkSession, target: str) -> DataFrame:
    """The figures stored last; a filter on ``report`` reads only that report's files."""
    stored = spark.read.parquet(snapshots.current_version(spark, target))
    return stored.select("report", *[c for c in stored.columns if c != "report"])
