"""Plan shape: pruned scans, pushed filters, no Python in the hot path, partial aggregation."""

from __future__ import annotations

import pytest

from starloom import jobs
from starloom.plans import sales_model, star_reports, warehouse
from starloom.sources.extracts import read_raw_tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_raw_total_reads_one_column(spark, data_dir):
    plan = plan_text(jobs.raw_total_revenue(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<sales_amount:string>" in plan.replace("\n", " ") or "struct<sales_amount:string>" in plan


def test_fact_has_no_python_and_prunes_for_reports(spark, data_dir):
    df = jobs.total_revenue(spark, f"{data_dir}/sf0.001")
    plan = plan_text(df)
    assert "Python" not in plan
    assert "partial_sum" in plan


def test_a_sales_line_is_parsed_once_and_before_the_customer_join(spark, data_dir):
    plan = jobs.star(spark, f"{data_dir}/sf0.001").fact._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("^[0-9]{1,2}/") == 1
    assert "RLIKE" not in plan[: plan.index("Join LeftOuter")]


def test_reports_on_a_stored_star_group_by_short_keys(spark, data_dir, scratch_dir):
    warehouse.publish_star(read_raw_tables(spark, f"{data_dir}/sf0.001"), scratch_dir)
    stored = sales_model.load_star(spark, scratch_dir)
    for report in (star_reports.top_customers, star_reports.customer_rfm, star_reports.basket_size_by_month):
        plan = plan_text(report(stored))
        assert "unhex(" in plan and "hashpartitioning(customer_sk" not in plan


def test_star_reports_reduce_before_joining_dimensions(spark, data_dir):
    plan = plan_text(jobs.country_revenue_share(spark, f"{data_dir}/sf0.001"))
    assert plan.count("partial_sum") >= 2
    assert "Python" not in plan


def test_invalid_dates_filter_reaches_the_scan(spark, data_dir):
    from starloom.plans import quality
    from starloom.sources.extracts import read_raw_tables

    df = quality.invalid_invoice_dates(read_raw_tables(spark, f"{data_dir}/sf0.001"))
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(invoice_date)]" in plan


WINDOWED_AND_RANKED = [
    "top_items_per_year",
    "cumulative_monthly_revenue",
    "customer_revenue_deciles",
    "country_revenue_growth",
    "dedupe_customers",
    "dedupe_addresses",
    "current_dept_assignments",
    "top_customers",
    "fact_sales",
    "enrich_sales_lines",
]


@pytest.mark.parametrize("name", WINDOWED_AND_RANKED)
def test_no_single_task_window_and_no_python(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    df.collect()
    plan = plan_text(df)
    assert all(bracket_groups(line) == 3 for line in plan.split("\n") if "Window [" in line), plan
    assert "Python" not in plan


def bracket_groups(line: str) -> int:
    """Top-level ``[...]`` groups after ``Window``: expressions, partition keys, order (two when unpartitioned)."""
    text, depth, groups = line[line.index("Window [") + len("Window ") :], 0, 0
    for ch in text:
        if ch == "[":
            if depth == 0:
                groups += 1
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


def test_bracket_groups_spots_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    unpartitioned = spark.range(5).withColumn("c", F.sum("id").over(Window.orderBy("id")))
    partitioned = spark.range(5).withColumn("c", F.sum("id").over(Window.partitionBy(F.col("id") % 2).orderBy("id")))

    def window_lines(df):
        return [x for x in plan_text(df).split("\n") if "Window [" in x]

    assert [bracket_groups(x) for x in window_lines(unpartitioned)] == [2]
    assert [bracket_groups(x) for x in window_lines(partitioned)] == [3]


def test_stale_customers_by_hand(spark):
    from starloom.plans import quality
    from starloom.sources.extracts import CUSTOMER_COLUMNS, SALES_COLUMNS, RawTables

    def rows(columns, *given):
        return spark.createDataFrame([tuple(g.get(c) for c in columns) for g in given], ", ".join(f"{c} string" for c in columns))

    sold = [("a", "01/01/2018"), ("a", "3/1/2018"), ("b", "02/01/2018"), ("c", "03/01/2019"), ("d", "31/02/2018"), (None, "01/01/2017")]
    sales = rows(SALES_COLUMNS, *({"customer_key": k, "invoice_date": d} for k, d in sold))
    customers = rows(CUSTOMER_COLUMNS, *({"customer_key": k, "customer": f"name {k}"} for k in ("a", "b", "c", "d", None)))
    found = quality.stale_customer_records(RawTables(sales, customers, None, None, None)).collect()
    # a was last seen exactly 365 days before the latest sale; d and the NULL key have no dated sale.
    assert {r.customer_key: r.days_since for r in found} == {"b": 366, "d": None, None: None}
