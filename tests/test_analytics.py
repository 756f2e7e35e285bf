"""Approximate and learned jobs checked against exact answers or held-out data."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from starloom.functions import is_present, parse_day_first
from starloom.plans import analytics, models, quality, sales_model
from starloom.plans.raw_reports import raw_quantity
from starloom.sources.extracts import RawTables, read_raw_tables


def test_distinct_customer_estimates_within_five_percent(spark, data_dir):
    raw = read_raw_tables(spark, f"{data_dir}/sf0.01")
    got = {(r.year, r.month): (r.customers_est, r.lines) for r in analytics.approx_distinct_customers_by_month(raw).collect()}
    d = parse_day_first("invoice_date")
    exact = (
        raw.sales.where(is_present("customer_key") & d.isNotNull())
        .groupBy(F.year(d).alias("y"), F.month(d).alias("m"))
        .agg(F.countDistinct("customer_key").alias("n"), F.count(F.lit(1)).alias("lines"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        est, lines = got[(r.y, r.m)]
        assert lines == r.lines
        assert abs(est - r.n) <= 0.05 * r.n


def test_quantiles_within_rank_tolerance(spark, data_dir):
    star = sales_model.build_star(read_raw_tables(spark, f"{data_dir}/odd"))
    got = {r.country: r for r in analytics.approx_amount_quantiles_by_country(star).collect()}
    lines = star.fact.where(F.col("amount").isNotNull()).join(star.dim_location, "location_sk")
    values = {}
    for r in lines.select("country", F.col("amount").cast("double").alias("a")).collect():
        values.setdefault(r.country, []).append(r.a)
    assert set(values) == set(got)
    for country, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[country].lines == n
        for q, est in ((0.5, got[country].p50), (0.9, got[country].p90)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vals[lo - 1] <= est <= vals[hi - 1]


def test_heavy_hitters_meet_their_bounds(spark, data_dir):
    raw = read_raw_tables(spark, f"{data_dir}/odd")
    got = {r.item: r.units_est for r in analytics.approx_heavy_hitter_items(raw).collect()}
    exact = {
        r.item: float(r.u)
        for r in raw.sales.select("item", raw_quantity().alias("q")).where(F.col("q") > 0).groupBy("item")
        .agg(F.sum("q").alias("u")).collect()
    }
    total = sum(exact.values())
    for item, units in exact.items():
        if units >= 0.01 * total:
            assert item in got
        if units < 0.005 * total:
            assert item not in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= 0.001 * total


def test_segments_cover_every_customer(spark, data_dir):
    star = sales_model.build_star(read_raw_tables(spark, f"{data_dir}/sf0.001"))
    segments = models.customer_segments(star, k=3)
    rows = segments.collect()
    assert len(rows) == len({r.customer_key for r in rows})
    assert {r.segment for r in rows} <= {0, 1, 2}
    again = {r.customer_key: r.segment for r in models.customer_segments(star, k=3).collect()}
    assert again == {r.customer_key: r.segment for r in rows}


def test_classifier_reports_held_out_metrics(spark, data_dir):
    star = sales_model.build_star(read_raw_tables(spark, f"{data_dir}/sf0.001"))
    rows = {r.split: r for r in models.late_delivery_classifier(star).collect()}
    assert set(rows) == {"train", "test"}
    assert rows["test"].rows > 0 and 0 <= rows["test"].accuracy <= 1 and 0 <= rows["test"].auc <= 1
    assert rows["train"].rows + rows["test"].rows == models.delivery_examples(star).count()


def test_forecast_is_the_least_squares_trend(spark, data_dir):
    star = sales_model.build_star(read_raw_tables(spark, f"{data_dir}/sf0.001"))
    forecast = models.monthly_revenue_forecast(star).collect()
    history = (
        star.fact.where(F.col("invoice_date").isNotNull())
        .join(star.dim_location, "location_sk")
        .groupBy("country", (F.year("invoice_date") * 12 + F.month("invoice_date") - 1).alias("t"))
        .agg(F.sum("amount").cast("double").alias("y"))
        .collect()
    )
    last_t = max(r.t for r in history)
    country = forecast[0].country
    sold = {r.t: r.y for r in history if r.country == country}
    pts = [(t, sold.get(t, 0.0)) for t in range(min(sold), last_t + 1)]
    t = np.array([p[0] for p in pts], dtype=float)
    y = np.array([p[1] for p in pts])
    slope, intercept = np.polyfit(t, y, 1) if len(pts) > 1 else (0.0, y[0])
    mine = [r for r in forecast if r.country == country]
    assert [r.step for r in mine] == [1, 2, 3]
    for r in mine:
        assert r.year * 12 + r.month - 1 == last_t + r.step
        assert abs(float(r.forecast_amount) - (intercept + slope * (last_t + r.step))) < 0.02


def test_item_pairs_match_brute_force_with_small_blocks(spark):
    from itertools import combinations

    from starloom.sources.extracts import SALES_COLUMNS, RawTables, text_schema

    rows = []
    baskets = {"i1": ["a", "b", "c"], "i2": ["a", "b"], "i3": ["b", "c", "c"], "i4": ["d"], "i5": ["a", "c", "é"], " ": ["a", "b"]}
    for inv, items in baskets.items():
        for it in items:
            r = dict.fromkeys(SALES_COLUMNS)
            r.update(invoice_number=inv, item_number=it)
            rows.append(tuple(r[c] for c in SALES_COLUMNS))
    sales = spark.createDataFrame(rows, text_schema(SALES_COLUMNS))
    raw = RawTables(sales, sales, sales, sales, sales)
    got = {(r.item_a, r.item_b): r.invoices for r in analytics.item_pairs_same_invoice(raw).collect()}
    blocked = {(r.item_a, r.item_b): r.invoices for r in analytics.item_pairs_same_invoice(raw, item_block=2).collect()}
    assert blocked == got
    expected = {}
    for inv, items in baskets.items():
        if inv.strip():
            for a, b in combinations(sorted(set(items)), 2):
                expected[(a, b)] = expected.get((a, b), 0) + 1
    assert got == expected


def test_few_whole_rows_are_compared_in_full(spark):
    columns = quality.SALES_COLUMNS
    row = lambda **own: tuple(own.get(c) for c in columns)
    # The second and third row differ only in which field is missing.
    rows = [row(invoice_number="1", u_m="x")] * 2 + [row(line_number="7"), row(item_number="7"), row(), row(), row()]
    sales = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    found = quality.duplicate_sales_lines(RawTables(sales, None, None, None, None))
    assert sorted(map(tuple, found.collect()), key=str) == [("1", None, None, 2), (None, None, None, 3)]
    assert "Join LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()


def test_forecast_sums_up_lines_before_it_joins_customers(spark, data_dir):
    star = sales_model.build_star(read_raw_tables(spark, f"{data_dir}/sf0.001"))
    plan = models.monthly_revenue_forecast(star)._jdf.queryExecution().optimizedPlan().toString()
    assert "sha2" not in plan  # no line needs its surrogate keys
