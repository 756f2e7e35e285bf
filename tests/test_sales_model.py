"""The star's rules on tiny hand-built extracts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from starloom import SENTINEL
from starloom.operators import hot_keys
from starloom.plans import quality, raw_reports, sales_model, star_reports
from starloom.plans.sales_model import UNKNOWN_CUSTOMER_SK, UNKNOWN_LOCATION_SK, UNKNOWN_TIME_SK
from starloom.sources import zones
from starloom.sources.extracts import (
    ADDRESS_COLUMNS,
    CUSTOMER_COLUMNS,
    DIVISION_COLUMNS,
    REGION_COLUMNS,
    SALES_COLUMNS,
    RawTables,
    text_schema,
)


# Sales, customers and addresses below are made up for the tests.


def sale(customer_key, invoice_date, amount, quantity="1", item="widget", invoice="1", line="1"):
    row = dict.fromkeys(SALES_COLUMNS)
    row.update(customer_key=customer_key, invoice_date=invoice_date, sales_amount=amount, sales_quantity=quantity,
               item=item, invoice_number=invoice, line_number=line)
    return tuple(row[c] for c in SALES_COLUMNS)


def customer(key, name, address, division="1", region="0"):
    row = dict.fromkeys(CUSTOMER_COLUMNS, "x")
    row.update(customer_key=key, customer=name, address_number=address, division=division, region_code=region)
    return tuple(row[c] for c in CUSTOMER_COLUMNS)


def address(number, country, city="c"):
    row = dict.fromkeys(ADDRESS_COLUMNS, "   ")
    row.update(address_number=number, country=country, city=city)
    return tuple(row[c] for c in ADDRESS_COLUMNS)


def raw_tables(spark, sales, customers, addresses, divisions=(("1", "Export"),), regions=(("0", "North"),)):
    def mk(rows, cols):
        return spark.createDataFrame(list(rows), text_schema(cols))

    return RawTables(
        mk(sales, SALES_COLUMNS),
        mk(customers, CUSTOMER_COLUMNS),
        mk(addresses, ADDRESS_COLUMNS),
        mk(divisions, DIVISION_COLUMNS),
        mk(regions, REGION_COLUMNS),
    )


def test_unknown_members_are_shared_and_absent_customers_skipped(spark):
    raw = raw_tables(
        spark,
        sales=[sale("u1", "01/02/2018", "10"), sale("u2", "", "5"), sale(None, "bad", "1"), sale("c1", "2/2/2018", "2")],
        customers=[customer("c1", "One", "a1"), customer("c2", "No sales", "a2"), customer("c3", "No address", "zz")],
        addresses=[address("a1", "US"), address("a2", "BR")],
    )
    star = sales_model.build_star(raw)
    dim_c = star.dim_customer.collect()
    assert sorted(r.customer for r in dim_c) == [SENTINEL, "One"]
    assert {r.customer_sk for r in dim_c if r.customer == SENTINEL} == {UNKNOWN_CUSTOMER_SK}
    assert {r.location_sk for r in star.dim_location.collect()} >= {UNKNOWN_LOCATION_SK}
    times = {r.invoice_date: r.time_sk for r in star.dim_time.collect()}
    assert times[None] == UNKNOWN_TIME_SK and len(times) == 3
    fact = star.fact.collect()
    assert len(fact) == 4
    assert sum(1 for r in fact if r.customer_sk == UNKNOWN_CUSTOMER_SK) == 3


def test_customer_without_address_keeps_own_number_division_and_region(spark):
    raw = raw_tables(
        spark,
        sales=[sale("c3", "01/02/2018", "1")],
        customers=[customer("c3", "No address", "zz", division="1", region="0")],
        addresses=[address("a1", "US")],
    )
    loc = sales_model.build_star(raw).dim_location.collect()
    assert len(loc) == 1
    row = loc[0]
    assert (row.address_number, row.division, row.region_code, row.division_name) == ("zz", "1", "0", "Export")
    assert row.city == row.country == row.state == SENTINEL


def test_months_sort_as_integers_and_years_pool(spark):
    raw = raw_tables(
        spark,
        sales=[sale("c1", "10/10/2017", "1"), sale("c1", "10/02/2018", "2"), sale("c1", "11/02/2017", "3")],
        customers=[customer("c1", "One", "a1")],
        addresses=[address("a1", "US")],
    )
    rows = star_reports.sales_by_month(sales_model.build_star(raw)).collect()
    assert [(r.month, r.total_amount) for r in rows] == [(2, Decimal("5.00")), (10, Decimal("1.00"))]


def test_raw_share_counts_fan_out_and_uses_pre_join_total(spark):
    # A sale of 10 whose key has two address rows in one country, and a sale of 30 with none.
    raw = raw_tables(
        spark,
        sales=[sale("k1", "01/01/2018", "10"), sale("k2", "01/01/2018", "30")],
        customers=[customer("k1", "A", "k1"), customer("k2", "B", "k2")],
        addresses=[address("k1", "US", "x"), address("k1", "US", "y")],
    )
    raw_rows = raw_reports.raw_country_revenue_share(raw).collect()
    assert [(r.country, r.total_amount, r.pct) for r in raw_rows] == [("US", Decimal("20.00"), Decimal("50.00"))]
    star_rows = star_reports.country_revenue_share(sales_model.build_star(raw)).collect()
    assert [(r.country, r.total_amount, r.pct) for r in star_rows] == [
        (SENTINEL, Decimal("30.00"), Decimal("75.00")),
        ("US", Decimal("10.00"), Decimal("25.00")),
    ]


def test_zero_total_share_is_null(spark):
    raw = raw_tables(
        spark,
        sales=[sale("k1", "01/01/2018", "10"), sale("k1", "01/01/2018", "-10")],
        customers=[customer("k1", "A", "k1")],
        addresses=[address("k1", "US")],
    )
    rows = star_reports.country_revenue_share(sales_model.build_star(raw)).collect()
    assert [(r.country, r.pct) for r in rows] == [("US", None)]


def test_repeated_region_code_fans_out_and_checks_see_it(spark):
    raw = raw_tables(
        spark,
        sales=[sale("k1", "01/01/2018", "10"), sale("k2", "01/01/2018", "5")],
        customers=[customer("k1", "A", "k1", region="5"), customer("k2", "B", "k2", region="1")],
        addresses=[address("k1", "US"), address("k2", "US")],
        regions=(("5", "South"), ("5", "Overseas"), ("1", "North")),
    )
    star = sales_model.build_star(raw)
    assert star.fact.count() == 3
    integrity = quality.check_star_integrity(raw, star).first()
    assert (integrity.sales_rows, integrity.fact_rows, integrity.ok) == (2, 3, False)
    recon = quality.reconcile_revenue_by_year(raw, star).collect()
    assert [(r.year, r.diff, r.matched) for r in recon] == [(2018, Decimal("10.00"), False)]
    codes = quality.check_lookup_keys(raw).collect()
    assert [(r.table_name, r.code, r.rows, r.conflicting) for r in codes] == [("sales_regions", "5", 2, True)]


def test_top_customers_group_names_across_keys(spark):
    raw = raw_tables(
        spark,
        sales=[sale("k1", "01/01/2018", "10"), sale("k2", "01/01/2018", "5"), sale("k3", "01/01/2018", "15")],
        customers=[customer("k1", "Same", "a"), customer("k2", "Same", "a"), customer("k3", "Other", "b")],
        addresses=[address("a", "US"), address("b", "US")],
    )
    rows = star_reports.top_customers(sales_model.build_star(raw), k=1).collect()
    assert [(r.customer, r.country, r.total_amount) for r in rows] == [("Other", "US", Decimal("15.00"))]
    rows = star_reports.top_customers(sales_model.build_star(raw), k=2).collect()
    assert [(r.customer, r.total_amount) for r in rows] == [("Other", Decimal("15.00")), ("Same", Decimal("15.00"))]


def test_salted_fact_equals_plain_fact(spark, data_dir):
    from starloom.sources.extracts import read_raw_tables

    raw = read_raw_tables(spark, f"{data_dir}/odd")
    profile = sales_model.materialize_profile(raw)
    plain = sales_model.fact_sales(raw.sales, profile)
    counts = raw.sales.groupBy("customer_key").agg(F.count(F.lit(1)).alias("rows"))
    salted = sales_model.fact_sales(raw.sales, profile, hot_keys(counts, "customer_key", rows_per_salt=50))
    assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0
    assert salted.agg(F.count(F.lit(1))).first()[0] == plain.count()


def test_reports_over_published_star_equal_lazy_star(spark, data_dir, scratch_dir):
    from starloom.sources import zones
    from starloom.sources.extracts import read_raw_tables

    raw = read_raw_tables(spark, f"{data_dir}/sf0.001")
    lazy = sales_model.build_star(raw)
    zones.write_gold(lazy.tables(), scratch_dir)
    stored = sales_model.load_star(spark, scratch_dir)
    for report in (star_reports.country_revenue_share, star_reports.top_customers, star_reports.sales_by_month):
        assert report(stored).collect() == report(lazy).collect()
    names = sales_model.register_star_views(stored, "gold_")
    assert names == ["gold_fact_sales", "gold_dim_time", "gold_dim_customer", "gold_dim_location"]
    total = spark.sql("SELECT CAST(sum(amount) AS DECIMAL(18,2)) AS t FROM gold_fact_sales").first().t
    assert total == star_reports.total_revenue(stored).first().total_amount


def test_defining_a_report_starts_no_job_and_reads_only_its_columns(spark, data_dir):
    from starloom import jobs

    spark.sparkContext.setJobGroup("define", "define")
    report = jobs.total_revenue(spark, f"{data_dir}/sf0.001")
    jobs_started = spark.sparkContext.statusTracker().getJobIdsForGroup("define")
    spark.sparkContext.setJobGroup("tests", "tests")
    # Opening a Parquet table reads its footer in one small job each.
    assert len(jobs_started) <= 5
    scan = next(x for x in report._jdf.queryExecution().executedPlan().toString().splitlines() if "invoice_lines" in x)
    assert "sales_amount" in scan and "sales_rep" not in scan and "invoice_date" not in scan.split("ReadSchema")[1]


def test_reports_worked_out_by_hand_on_both_kinds_of_star(spark, scratch_dir):
    # Region 0 is listed twice, so the lines of c1 count twice; c2 has no address, and u is no customer.
    raw = raw_tables(
        spark,
        sales=[
            sale("c1", "10/10/2017", "1,50", "3", "nut"),
            sale("c1", "11/02/2018", "2,25", "-1", "bolt"),
            sale("c2", "31/02/2018", "10", "4", "bolt"),
            sale("u", "1/2/2018", "0,125", "", "nut"),
            sale(None, None, "x", "1", "  "),
        ],
        customers=[customer("c1", "One", "a1"), customer("c2", "Two", "zz", region="9"), customer("c3", "No sales", "a1")],
        addresses=[address("a1", "US")],
        regions=(("0", "North"), ("0", "Old North")),
    )
    built = sales_model.build_star(raw)
    zones.write_gold(built.tables(), scratch_dir)
    money = Decimal
    for star in (built, sales_model.load_star(spark, scratch_dir)):
        rows = lambda report, *options: [tuple(r) for r in getattr(star_reports, report)(star, *options).collect()]
        assert rows("total_revenue") == [(money("17.63"),)]
        assert rows("total_units") == [(9.0,)]
        assert rows("best_seller") == [("nut", 6.0)]
        assert rows("top_items_by_units") == [("nut", 6.0), ("bolt", 2.0), (SENTINEL, 1.0)]
        assert rows("top_items_by_revenue") == [("bolt", money("14.50")), ("nut", money("3.13")), (SENTINEL, None)]
        assert rows("sales_by_month") == [(None, 5.0, money("10.00")), (2, -2.0, money("4.63")), (10, 6.0, money("3.00"))]
        assert rows("revenue_by_year") == [(None, money("10.00")), (2017, money("3.00")), (2018, money("4.63"))]
        assert rows("country_revenue_share") == [(SENTINEL, money("10.13"), money("57.45")), ("US", money("7.50"), money("42.55"))]
        assert rows("top_customers", 2) == [("Two", SENTINEL, money("10.00")), ("One", "US", money("7.50"))]
        assert rows("top_customers_total", 2) == [(money("17.50"),)]
        assert rows("revenue_by_division_region") == [
            ("Export", SENTINEL, 1, 4.0, money("10.00")),
            ("Export", "North", 2, 2.0, money("3.75")),
            ("Export", "Old North", 2, 2.0, money("3.75")),
            (SENTINEL, SENTINEL, 2, 1.0, money("0.13")),
        ]


def test_raw_reports_worked_out_by_hand(spark):
    raw = raw_tables(
        spark,
        sales=[
            sale("k1", "10/10/2017", "1,50", "3", "nut"),
            sale("k1", "11/02/2018", "2,25", "-1", "bolt"),
            sale("k2", "31/02/2018", "10", "4", "bolt"),
            sale(None, None, "1.234,56", "", None),
        ],
        customers=[customer("k1", "A", "k1"), customer("k1", "B", "k1"), customer("k2", "C", "k2")],
        addresses=[address("k1", "US")],
    )
    money = Decimal
    rows = lambda report: [tuple(r) for r in getattr(raw_reports, report)(raw).collect()]
    assert rows("raw_total_revenue") == [(money("13.75"),)]
    assert rows("raw_total_units") == [(6.0,)]
    # Both items have three units, so their names decide.
    assert rows("raw_best_seller") == [("bolt", 3.0)]
    assert rows("raw_top_items_by_units") == [("bolt", 3.0), ("nut", 3.0), (None, None)]
    assert rows("raw_top_items_by_revenue") == [("bolt", money("12.25")), ("nut", money("1.50")), (None, None)]
    assert rows("raw_sales_by_month") == [(None, 4.0, money("10.00")), ("02", -1.0, money("2.25")), ("10", 3.0, money("1.50"))]
    assert rows("raw_revenue_by_year") == [(None, money("10.00")), ("2017", money("1.50")), ("2018", money("2.25"))]
    assert rows("raw_top_customers") == [("C", None, money("10.00")), ("A", "US", money("3.75")), ("B", "US", money("3.75"))]
