"""Landed lines, raw zone, catalog tables, export, merges and the ingestion stream."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from starloom.sources import landing, zones
from starloom.sources.extracts import CUSTOMER_COLUMNS, SALES_COLUMNS, text_schema
from starloom.streaming import upsert
from starloom.streaming.landing import IngestPaths, daily_revenue, ingested_lines, run_ingest

T0 = datetime.datetime(2018, 3, 1, 8, 0)
T1 = datetime.datetime(2018, 3, 2, 8, 0)
HEADER = ";".join(SALES_COLUMNS)


def data_line(invoice_date="01/02/2018", amount="10,5", extra=0, cut=None):
    """A landed sales line made up for the test; ``cut`` and ``extra`` corrupt it on purpose."""
    fields = ["" for _ in SALES_COLUMNS]
    fields[SALES_COLUMNS.index("invoice_date")] = invoice_date
    fields[SALES_COLUMNS.index("sales_amount")] = amount
    fields[SALES_COLUMNS.index("item")] = ' "quoted '
    fields[SALES_COLUMNS.index("u_m")] = "\\N"
    fields += ["x"] * extra
    text = ";".join(fields)
    return text if cut is None else ";".join(fields[:cut])


def landed_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, landed_at timestamp_ntz, line string")


def test_parse_binds_by_position_and_skips_header_and_blank(spark):
    rows = [
        ("f1", 0, T0, HEADER),
        ("f1", 1, T0, data_line()),
        ("f1", 2, T0, "   "),
        ("f1", 3, T0, data_line(cut=5)),
        ("f1", 4, T0, data_line(extra=2)),
        ("f1", 5, T0, ""),
    ]
    parsed = landing.parse_landed_lines(landed_df(spark, rows)).orderBy("line_no").collect()
    assert [r.line_no for r in parsed] == [1, 3, 4]
    first = parsed[0]
    assert first.sales_amount == "10,5" and first.item == ' "quoted ' and first.u_m is None
    assert first.customer_key is None
    assert parsed[1].invoice_date == "01/02/2018" and parsed[1].sales_amount is None
    assert parsed[2].u_m is None
    bad = {r.line_no: (r.field_count, r.reason) for r in landing.malformed_lines(landed_df(spark, rows)).collect()}
    assert bad == {3: (5, "short"), 4: (23, "long")}


def test_raw_zone_round_trip_is_exact(spark, scratch_dir):
    tricky = [("a;b", '"q"', "  ", "", None, "x\ty", "\\N", "line 1\r\nline \"2\";", "trail ", "ü", "1", "2")]
    df = spark.createDataFrame(tricky, text_schema(CUSTOMER_COLUMNS))
    report = zones.land_raw_zone(spark, {"customer_master": df}, scratch_dir).collect()
    assert [(r.entity, r.row_count, r.column_count) for r in report] == [("customers", 1, 12)]
    back = spark.read.parquet(f"{scratch_dir}/customers").collect()
    assert [tuple(r) for r in back] == tricky
    again = zones.land_raw_zone(spark, {"customer_master": df}, scratch_dir).collect()
    assert again == report


def test_register_tables_reads_back_and_leaves_existing(spark, scratch_dir, data_dir):
    from starloom.sources.extracts import read_raw_tables

    raw = read_raw_tables(spark, f"{data_dir}/sf0.001")
    zones.land_raw_zone(spark, raw.by_source(), scratch_dir)
    first = {r.table_name: (r.column_count, r.row_count) for r in zones.register_raw_tables(spark, scratch_dir, "t_raw").collect()}
    assert first["sales"] == (21, raw.sales.count()) and first["regions"] == (2, raw.regions.count())
    again = {r.table_name: (r.column_count, r.row_count) for r in zones.register_raw_tables(spark, scratch_dir, "t_raw").collect()}
    assert again == first
    back = spark.table("t_raw.customers")
    assert back.exceptAll(raw.customers).count() == 0 and raw.customers.exceptAll(back).count() == 0


def test_merge_replaces_a_redelivered_file_and_is_idempotent(spark, scratch_dir):
    target = f"{scratch_dir}/by_file"
    first = landed_df(spark, [("f1", 0, T0, HEADER), ("f1", 1, T0, "old1"), ("f1", 2, T0, "old2"), ("f2", 0, T0, HEADER), ("f2", 1, T0, "keep")])
    upsert.merge_landings(spark, first, target)
    again = landed_df(spark, [("f1", 0, T1, HEADER), ("f1", 1, T1, "new1")])
    upsert.merge_landings(spark, again, target)
    upsert.merge_landings(spark, again, target)
    upsert.merge_landings(spark, first.where(F.col("file_name") == "f1"), target)  # an older landing applied late
    got = sorted((r.file_name, r.line_no, r.landed_at, r.line) for r in upsert.merged_lines(spark, target).collect())
    assert got == [("f1", 1, T1, "new1"), ("f2", 1, T0, "keep")]


def test_stream_with_restarts_equals_batch_over_first_landings(spark, scratch_dir, data_dir):
    landed = spark.read.parquet(f"{data_dir}/sf0.001/landed_lines.parquet")
    paths = IngestPaths(f"{scratch_dir}/out")
    landing_dir = f"{scratch_dir}/landing"
    times = sorted(r.landed_at for r in landed.select("landed_at").distinct().collect())
    cut = times[len(times) // 2]
    landed.where(F.col("landed_at") <= cut).write.mode("append").parquet(landing_dir)
    run_ingest(spark, landing_dir, paths)
    run_ingest(spark, landing_dir, paths)  # a restart with nothing new changes nothing
    landed.where(F.col("landed_at") > cut).write.mode("append").parquet(landing_dir)
    landed.where(F.col("landed_at") <= cut).write.mode("append").parquet(landing_dir)  # the same landings arrive again
    run_ingest(spark, landing_dir, paths, max_files_per_trigger=1)
    got = ingested_lines(spark, paths)
    expected = landing.parse_landed_lines(landing.first_landings(landed))
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    revenue = {r.invoice_date: (r.lines, r.total_amount) for r in daily_revenue(spark, paths).collect()}
    assert sum(v[0] for v in revenue.values()) == expected.count()


def test_register_after_relanding_reads_the_new_files(spark, scratch_dir, data_dir):
    from starloom.sources.extracts import read_raw_tables

    raw = read_raw_tables(spark, f"{data_dir}/sf0.001")
    zones.land_raw_zone(spark, raw.by_source(), scratch_dir)
    zones.register_raw_tables(spark, scratch_dir, "t_reland")
    spark.table("t_reland.sales").count()
    zones.land_raw_zone(spark, raw.by_source(), scratch_dir)
    again = {r.table_name: r.row_count for r in zones.register_raw_tables(spark, scratch_dir, "t_reland").collect()}
    assert again["sales"] == raw.sales.count()


def test_star_from_registered_text_tables_equals_star_from_extracts(spark, scratch_dir, data_dir):
    from starloom.plans import sales_model, star_reports
    from starloom.sources.extracts import raw_tables_from_catalog, read_raw_tables

    raw = read_raw_tables(spark, f"{data_dir}/odd")
    zones.land_raw_zone(spark, raw.by_source(), scratch_dir)
    zones.register_raw_tables(spark, scratch_dir, "t_text_star")
    from_text = raw_tables_from_catalog(spark, "t_text_star")
    assert from_text.sales.exceptAll(raw.sales).count() == 0 and raw.sales.exceptAll(from_text.sales).count() == 0
    for report in (star_reports.country_revenue_share, star_reports.top_customers):
        assert report(sales_model.build_star(from_text)).collect() == report(sales_model.build_star(raw)).collect()


def test_stream_result_does_not_depend_on_arrival_order(spark, scratch_dir, data_dir):
    from starloom.functions import parse_day_first, parse_decimal, round_money

    landed = spark.read.parquet(f"{data_dir}/sf0.001/landed_lines.parquet")
    paths = IngestPaths(f"{scratch_dir}/out")
    landing_dir = f"{scratch_dir}/landing"
    times = sorted(r.landed_at for r in landed.select("landed_at").distinct().collect())
    cut = times[len(times) // 2]
    # Later landings reach the folder first; the earlier ones follow.
    landed.where(F.col("landed_at") > cut).write.mode("append").parquet(landing_dir)
    run_ingest(spark, landing_dir, paths)
    landed.where(F.col("landed_at") <= cut).write.mode("append").parquet(landing_dir)
    run_ingest(spark, landing_dir, paths)
    expected = landing.parse_landed_lines(landing.first_landings(landed))
    got = ingested_lines(spark, paths)
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    daily = {r.invoice_date: (r.lines, r.total_amount) for r in daily_revenue(spark, paths).collect()}
    exact = (
        expected.groupBy(parse_day_first("invoice_date").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"), round_money(F.sum(parse_decimal("sales_amount"))).alias("t"))
        .collect()
    )
    assert daily == {r.d: (r.n, r.t) for r in exact}


def test_a_landing_split_over_batches_loses_and_repeats_nothing(spark, scratch_dir):
    import datetime

    from starloom.streaming import landing, versions

    # Made-up lines of one file, delivered twice; its parts arrive one batch each, one of them again.
    first, again = datetime.datetime(2018, 1, 2), datetime.datetime(2018, 3, 1)
    line = lambda k: ";".join([f"v{k}"] * 21)
    parts = [(first, [0, 1, 2]), (first, [3, 4]), (again, [0, 1, 2, 3, 4]), (first, [1, 2]), (first, [5])]
    paths, folder = landing.IngestPaths(f"{scratch_dir}/out"), f"{scratch_dir}/landing"
    for k, (landed_at, numbers) in enumerate(parts):
        rows = [("a.csv", n, landed_at, line(n)) for n in numbers]
        spark.createDataFrame(rows, versions.LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        if k in (1, 4):  # the others wait, so that batches and restarts differ
            landing.run_ingest(spark, folder, paths, max_files_per_trigger=1)
    got = landing.ingested_lines(spark, paths).select("line_no", "landed_at", "sales_rep").collect()
    assert sorted(tuple(r) for r in got) == [(n, first, f"v{n}") for n in range(1, 6)]
    assert landing.daily_revenue(spark, paths).first().lines == 5
