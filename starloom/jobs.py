"""Runnable jobs: each takes a ``SparkSession`` and the folder holding the
extract tables (``<root>/<table>.parquet``) and returns a DataFrame.

Jobs that publish tables write them under the session's shared
``spark.checkpoint.dir`` (one folder per input folder, replaced on rerun) and
return what they wrote, read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import analytics, dept_history, master_data, models, quality, raw_reports, report_table, sales_control, sales_model, star_reports, warehouse
from starloom.functions import parse_decimal
from starloom.operators import fill_missing_text
from starloom.sources import deliveries, landing, zones
from starloom.sources.extracts import RawTables, raw_tables_from_catalog, read_raw_tables
from starloom.streaming import upsert


def work_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """Output folder for jobs over ``root``: stable per input, on the shared checkpoint storage."""
    tag = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return zones.shared_dir(spark, "starloom", tag, *parts)


def raw_tables(spark: SparkSession, root: str) -> RawTables:
    """The five extracts under ``root``, opened when first used."""
    return read_raw_tables(spark, root)


def star(spark: SparkSession, root: str) -> sales_model.Star:
    """The star built from the extracts under ``root``."""
    return sales_model.build_star(raw_tables(spark, root))


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _database(folder: str) -> str:
    """Name of the catalog database over one raw zone."""
    return "sales_raw_" + hashlib.sha1(folder.encode("utf-8")).hexdigest()[:8]


# Model steps -----------------------------------------------------------------


def dedupe_customers(spark, root):
    """One customer row per customer key; the survivor sorts first by the other columns."""
    return sales_model.dedupe_customers(raw_tables(spark, root).customers)


def dedupe_addresses(spark, root):
    """One address row per address number; the survivor sorts first by the other columns."""
    return sales_model.dedupe_addresses(raw_tables(spark, root).addresses)


def parse_sales_measures(spark, root):
    """Every sales line's eight measures as decimals (decimal comma read, missing as 0)."""
    return sales_model.parse_sales_measures(raw_tables(spark, root).sales)


def parse_invoice_dates(spark, root):
    """Every sales line's day-first invoice date parsed, with calendar parts and labels."""
    return sales_model.parse_invoice_dates(raw_tables(spark, root).sales)


def fill_missing_customer_text(spark, root):
    """The customer extract with every missing value replaced by the sentinel text."""
    return fill_missing_text(raw_tables(spark, root).customers)


def enrich_sales_lines(spark, root):
    """Every sales line with its matched customer, country, division and region, raw."""
    return sales_model.enrich_sales_lines(raw_tables(spark, root))


def dim_time(spark, root):
    """Writes the time dimension to the gold zone and returns it."""
    return _written(spark, sales_model.dim_time(raw_tables(spark, root).sales), work_dir(spark, root, "gold", "dim_time"))


def dim_customer(spark, root):
    """Writes the customer dimension to the gold zone and returns it."""
    return _written(spark, star(spark, root).dim_customer, work_dir(spark, root, "gold", "dim_customer"))


def dim_location(spark, root):
    """Writes the location dimension to the gold zone and returns it."""
    return _written(spark, star(spark, root).dim_location, work_dir(spark, root, "gold", "dim_location"))


def fact_sales(spark, root):
    """Writes the sales fact to the gold zone and returns it."""
    return _written(spark, star(spark, root).fact, work_dir(spark, root, "gold", "fact_sales"))


def build_sales_star(spark, root):
    """The batch job: builds the star, publishes its four tables and reports their rows."""
    paths = warehouse.publish_star(raw_tables(spark, root), work_dir(spark, root, "gold"))

    def count(name: str, path: str):
        return lambda: (name, spark.read.parquet(path).count())

    counts = zones.concurrently([count(name, path) for name, path in paths.items()])
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_report_tables(spark, root):
    """Every figure of the reports on the published star, stored in one long table."""
    gold = work_dir(spark, root, "gold")
    warehouse.publish_star(raw_tables(spark, root), gold)
    return report_table.refresh_report_table(spark, gold, work_dir(spark, root, "report_table"))


def publish_checked_star(spark, root):
    """Builds the star and publishes it only if it keeps the modelling rules; reports on each rule."""
    return warehouse.publish_checked_star(raw_tables(spark, root), work_dir(spark, root, "checked", "gold"))


def sales_warehouse_run(spark, root):
    """The whole run: raw zone, catalog tables, published star, and every sales report from it."""
    return warehouse.run_warehouse(
        spark,
        raw_tables(spark, root),
        raw_zone=work_dir(spark, root, "warehouse", "raw_zone"),
        database=_database(work_dir(spark, root, "warehouse")),
        gold=work_dir(spark, root, "warehouse", "gold"),
        checks=work_dir(spark, root, "warehouse", "checks"),
    )


def reconcile_reports(spark, root):
    """Every figure of the published star's reports next to the one from the registered raw tables."""
    folder = work_dir(spark, root, "reconciled")
    zones.land_raw_zone(spark, raw_tables(spark, root).by_source(), f"{folder}/raw_zone")
    zones.register_raw_tables(spark, f"{folder}/raw_zone", _database(folder))
    registered = raw_tables_from_catalog(spark, _database(folder))
    warehouse.publish_star(registered, f"{folder}/gold")
    return warehouse.reconcile_reports(registered, sales_model.load_star(spark, f"{folder}/gold"))


# Star reports -------------------------------------------------------------------


def total_revenue(spark, root):
    """Total revenue over the star."""
    return star_reports.total_revenue(star(spark, root))


def total_units(spark, root):
    """Total units over the star."""
    return star_reports.total_units(star(spark, root))


def best_seller(spark, root):
    """The item with the most units over the star."""
    return star_reports.best_seller(star(spark, root))


def top_items_by_units(spark, root):
    """The five items with the most units over the star."""
    return star_reports.top_items_by_units(star(spark, root))


def top_items_by_revenue(spark, root):
    """The five items with the most revenue over the star."""
    return star_reports.top_items_by_revenue(star(spark, root))


def sales_by_month(spark, root):
    """Units and revenue per calendar month, years pooled, over the star."""
    return star_reports.sales_by_month(star(spark, root))


def country_revenue_share(spark, root):
    """Revenue and share of total revenue per country over the star."""
    return star_reports.country_revenue_share(star(spark, root))


def revenue_by_year(spark, root):
    """Revenue per invoice year over the star."""
    return star_reports.revenue_by_year(star(spark, root))


def top_customers(spark, root):
    """The ten best (customer name, country) groups by revenue over the star."""
    return star_reports.top_customers(star(spark, root))


def top_customers_total(spark, root):
    """Combined rounded revenue of the ten best customers."""
    return star_reports.top_customers_total(star(spark, root))


def revenue_by_year_month(spark, root):
    """Units and revenue per (year, month) over the star."""
    return star_reports.revenue_by_year_month(star(spark, root))


def revenue_by_country_year(spark, root):
    """Lines and revenue per (country, year) over the star."""
    return star_reports.revenue_by_country_year(star(spark, root))


def revenue_by_division_region(spark, root):
    """Lines, units and revenue per (division, region) over the star."""
    return star_reports.revenue_by_division_region(star(spark, root))


def top_items_per_year(spark, root):
    """The five highest-revenue items within each invoice year."""
    return star_reports.top_items_per_year(star(spark, root))


def country_revenue_growth(spark, root):
    """Year-over-year revenue growth per country."""
    return star_reports.country_revenue_growth(star(spark, root))


def cumulative_monthly_revenue(spark, root):
    """Monthly revenue with its running year-to-date total."""
    return star_reports.cumulative_monthly_revenue(star(spark, root))


def margin_by_item_class(spark, root):
    """Revenue, cost, margin and margin share per item class."""
    return star_reports.margin_by_item_class(star(spark, root))


def discount_by_sales_rep(spark, root):
    """List-price revenue, discounts and discount rate per sales rep."""
    return star_reports.discount_by_sales_rep(star(spark, root))


def returns_by_item(spark, root):
    """Returned lines, units and value per item."""
    return star_reports.returns_by_item(star(spark, root))


def basket_size_by_month(spark, root):
    """Invoices, lines and lines per invoice per (year, month)."""
    return star_reports.basket_size_by_month(star(spark, root))


def customer_rfm(spark, root):
    """Recency, frequency and revenue per customer key."""
    return star_reports.customer_rfm(star(spark, root))


def revenue_by_item_class_month(spark, root):
    """Lines, units and revenue per (item class, year, month)."""
    return star_reports.revenue_by_item_class_month(star(spark, root))


def customer_first_purchase_cohorts(spark, root):
    """Monthly cohorts of first purchase with later-month activity."""
    return star_reports.customer_first_purchase_cohorts(star(spark, root))


def dashboard_sales_cube(spark, root):
    """Sales for every combination and subtotal of year, country and item class."""
    return star_reports.sales_cube(star(spark, root))


def customer_revenue_deciles(spark, root):
    """Revenue concentration over ten equal-rank customer bands."""
    return analytics.customer_revenue_deciles(star(spark, root))


def approx_amount_quantiles_by_country(spark, root):
    """Approximate median and 90th percentile of line revenue per country."""
    return analytics.approx_amount_quantiles_by_country(star(spark, root))


def customer_segments_kmeans(spark, root):
    """K-means value segments of customers on recency, frequency and revenue."""
    return models.customer_segments(star(spark, root))


def late_delivery_classifier(spark, root):
    """Train and evaluate a late-delivery classifier; metrics per split."""
    return models.late_delivery_classifier(star(spark, root))


def monthly_revenue_forecast(spark, root):
    """Three-month linear revenue forecast per country."""
    return models.monthly_revenue_forecast(star(spark, root))


# Raw reports --------------------------------------------------------------------


def raw_total_revenue(spark, root):
    """Total revenue straight from the sales extract (control figure)."""
    return raw_reports.raw_total_revenue(raw_tables(spark, root))


def raw_total_units(spark, root):
    """Total units straight from the sales extract."""
    return raw_reports.raw_total_units(raw_tables(spark, root))


def raw_best_seller(spark, root):
    """The item with the most units, straight from the sales extract."""
    return raw_reports.raw_best_seller(raw_tables(spark, root))


def raw_top_items_by_units(spark, root):
    """The five items with the most units, straight from the sales extract."""
    return raw_reports.raw_top_items_by_units(raw_tables(spark, root))


def raw_top_items_by_revenue(spark, root):
    """The five items with the most revenue, straight from the sales extract."""
    return raw_reports.raw_top_items_by_revenue(raw_tables(spark, root))


def raw_sales_by_month(spark, root):
    """Units and revenue per two-digit month label, straight from the sales extract."""
    return raw_reports.raw_sales_by_month(raw_tables(spark, root))


def raw_country_revenue_share(spark, root):
    """Revenue share per country joining sales straight to raw addresses."""
    return raw_reports.raw_country_revenue_share(raw_tables(spark, root))


def raw_revenue_by_year(spark, root):
    """Revenue per four-digit year label, straight from the sales extract."""
    return raw_reports.raw_revenue_by_year(raw_tables(spark, root))


def raw_top_customers(spark, root):
    """The ten best customers from the raw tables, join duplication included."""
    return raw_reports.raw_top_customers(raw_tables(spark, root))


def late_delivery_by_month(spark, root):
    """Share of lines delivered after the promised date per (year, month)."""
    return analytics.late_delivery_by_month(raw_tables(spark, root))


def delivery_backlog_by_day(spark, root):
    """Open and overdue lines and their value at the end of each day."""
    return sales_control.delivery_backlog_by_day(raw_tables(spark, root).sales)


def unbacked_returns(spark, root):
    """Returns of more units than the customer had bought of the item until then."""
    return sales_control.unbacked_returns(raw_tables(spark, root).sales)


def revenue_restatements(spark, root):
    """How each invoice month's revenue changed as files landed late or again."""
    return sales_control.revenue_restatements(_landed(spark, root))


def approx_distinct_customers_by_month(spark, root):
    """Estimated distinct buying customers per (year, month)."""
    return analytics.approx_distinct_customers_by_month(raw_tables(spark, root))


def approx_heavy_hitter_items(spark, root):
    """Items holding at least 1% of all positive units."""
    return analytics.approx_heavy_hitter_items(raw_tables(spark, root))


def item_pairs_same_invoice(spark, root):
    """The twenty item pairs that share the most invoices."""
    return analytics.item_pairs_same_invoice(raw_tables(spark, root))


# Checks -------------------------------------------------------------------------


def check_filled(spark, root):
    """Missing and unparseable values per column of the five extracts."""
    return quality.check_filled(raw_tables(spark, root))


def check_dimension_unique(spark, root):
    """Surrogate keys that occur on more than one dimension row."""
    return quality.check_dimension_unique(star(spark, root))


def check_star_integrity(spark, root):
    """Whether the star keeps every line and every fact key resolves."""
    raw = raw_tables(spark, root)
    return quality.check_star_integrity(raw, sales_model.build_star(raw))


def check_lookup_keys(spark, root):
    """Repeated codes in the customer, address, division and region extracts."""
    return quality.check_lookup_keys(raw_tables(spark, root))


def stale_customer_records(spark, root):
    """Customers whose latest sale is over a year older than the latest sale of all."""
    return quality.stale_customer_records(raw_tables(spark, root))


def customer_account_groups(spark, root):
    """Customer keys that belong to one business, by shared names and addresses."""
    return master_data.customer_account_groups(raw_tables(spark, root))


def item_master(spark, root):
    """The prevailing name and class of every item number."""
    return master_data.item_master(raw_tables(spark, root))


def orphan_sales_customers(spark, root):
    """Customer keys on sales with no customer record, with their lines and revenue."""
    return quality.orphan_sales_customers(raw_tables(spark, root))


def customers_without_address(spark, root):
    """Customers whose address number matches no address record."""
    return quality.customers_without_address(raw_tables(spark, root))


def duplicate_sales_lines(spark, root):
    """Whole sales rows delivered more than once."""
    return quality.duplicate_sales_lines(raw_tables(spark, root))


def invalid_invoice_dates(spark, root):
    """Quarantines the lines to their own table and returns it."""
    found = quality.invalid_invoice_dates(raw_tables(spark, root))
    return _written(spark, found, work_dir(spark, root, "quarantine", "invalid_invoice_dates"))


def reconcile_revenue_by_year(spark, root):
    """Yearly revenue of the star against the raw extract, with the gap per year."""
    raw = raw_tables(spark, root)
    return quality.reconcile_revenue_by_year(raw, sales_model.build_star(raw))


# Department history ---------------------------------------------------------------


def latest_dept_dates(spark, root):
    """Each employee's latest start and latest end date, taken independently."""
    return dept_history.latest_dates(dept_history.read_history(spark, f"{root}/dept_assignments.parquet"))


def current_dept_assignments(spark, root):
    """Each employee's rows matching both latest dates."""
    return dept_history.current_rows(dept_history.read_history(spark, f"{root}/dept_assignments.parquet"))


# Ingest and publish -------------------------------------------------------------------


def _landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed text lines under ``root``."""
    return spark.read.parquet(f"{root}/landed_lines.parquet")


def ingest_sales_extract(spark, root):
    """Parses every landing into raw sales rows, writes them to the raw sales directory, returns them."""
    parsed = landing.parse_landed_lines(_landed(spark, root))
    return _written(spark, parsed, work_dir(spark, root, "raw", "sales_ingested"))


def quarantine_malformed_lines(spark, root):
    """Writes lines with the wrong field count apart from the raw sales table and returns them."""
    bad = landing.malformed_lines(_landed(spark, root))
    return _written(spark, bad, work_dir(spark, root, "quarantine", "malformed_lines"))


def land_raw_zone(spark, root):
    """Lands the five extracts as text in one raw directory each and reports them."""
    return zones.land_raw_zone(spark, raw_tables(spark, root).by_source(), work_dir(spark, root, "raw_zone"))


def register_raw_tables(spark, root):
    """Lands the extracts, registers commented text tables over them, reports rows read back."""
    raw_root = work_dir(spark, root, "raw_zone")
    zones.land_raw_zone(spark, raw_tables(spark, root).by_source(), raw_root)
    return zones.register_raw_tables(spark, raw_root, _database(raw_root))


def export_star_csv(spark, root):
    """Publishes the star as ';' text with headers and reports rows read back."""
    return zones.export_delimited(spark, warehouse.prepared_star(raw_tables(spark, root)).tables(), work_dir(spark, root, "export"))


def export_star_for_dashboard(spark, root):
    """Exports the star as one ';' file with decimal commas per table and returns the sales fact as it reads back."""
    folder = work_dir(spark, root, "dashboard")
    built = warehouse.prepared_star(raw_tables(spark, root))
    back = zones.export_tables(spark, built.tables(), folder, decimal_comma=True, single_file=True)["fact_sales"]
    measures = {f.name: parse_decimal(f.name) for f in built.fact.schema if f.dataType.typeName() == "decimal"}
    return back.withColumns(measures)


def load_verified_deliveries(spark, root):
    """Loads the deliveries that arrived whole, sets the others aside, and reports on each."""
    return deliveries.load_verified(
        spark,
        _landed(spark, root),
        spark.read.parquet(f"{root}/delivery_manifests.parquet"),
        raw_sales=work_dir(spark, root, "raw", "sales_verified"),
        quarantine=work_dir(spark, root, "quarantine", "deliveries"),
        report=work_dir(spark, root, "raw", "deliveries"),
    )


def upsert_relanded_files(spark, root):
    """Merges every landing into a file-keyed raw table and returns the held lines."""
    target = work_dir(spark, root, "raw", "sales_merged")
    upsert.merge_landings(spark, _landed(spark, root), target)
    return upsert.merged_lines(spark, target)
