"""A streamed star rewritten by month, and the table of all report figures."""

from __future__ import annotations

import datetime

from starloom.plans import report_table, sales_model, star_reports, warehouse
from starloom.sources.extracts import read_raw_tables
from starloom.streaming import versions
from starloom.streaming.rewrite import fact_months, rewrite_star
from starloom.streaming.star import StarPaths, run_star_stream, streamed_fact, streamed_star
from tests.conftest import assert_same_rows
from tests.test_sales_model import address, customer, raw_tables, sale


def fact_rows(spark, paths):
    return streamed_fact(spark, paths).collect()


def test_rewritten_star_keeps_its_rows_and_takes_later_landings(spark, scratch_dir, data_dir):
    root = f"{data_dir}/odd"
    raw = read_raw_tables(spark, root)
    landed = spark.read.parquet(f"{root}/landed_lines.parquet").selectExpr("file_name", "line_no", "cast(landed_at as timestamp_ntz) landed_at", "line")
    again = landed.where("pmod(hash(file_name), 3) = 0").selectExpr("file_name", "line_no", "landed_at + interval 900 days landed_at", "line").where("line_no < 20")
    rewritten, plain = StarPaths(f"{scratch_dir}/rewritten"), StarPaths(f"{scratch_dir}/plain")
    folder = f"{scratch_dir}/landing"
    halves = [landed.where(f"pmod(hash(file_name), 2) = {k}") for k in range(2)]

    halves[0].repartition(2).write.parquet(folder)
    run_star_stream(spark, folder, raw, rewritten, max_files_per_trigger=1)
    rows, before = fact_rows(spark, rewritten), fact_months(spark, rewritten).collect()
    rewrite_star(spark, rewritten)
    assert_same_rows(fact_rows(spark, rewritten), rows)
    months = fact_months(spark, rewritten).collect()
    assert [m[:4] for m in months] == [m[:4] for m in before]
    assert {m.files for m in months} == {1} and max(m.files for m in before) > 1

    halves[1].unionByName(again).coalesce(1).write.mode("append").parquet(folder)  # also replaces files on the other side of the rewrite
    run_star_stream(spark, folder, raw, rewritten)
    run_star_stream(spark, folder, raw, plain)
    assert_same_rows(fact_rows(spark, rewritten), fact_rows(spark, plain))
    rewrite_star(spark, rewritten, lines_per_file=50)
    months = fact_months(spark, rewritten).collect()
    assert all(m.files <= -(-m.lines // 50) for m in months) and max(m.files for m in months) > 1
    stored = spark.read.parquet(rewritten.current(spark).table("fact_sales"))
    assert stored.count() == sum(m.lines for m in months)  # replaced lines are gone
    per_file = stored.selectExpr("_metadata.file_path f", "date_trunc('month', invoice_date) m").distinct().groupBy("f").count()
    assert per_file.where("count > 1").isEmpty()
    rewrite_star(spark, rewritten, lines_per_file=50)
    assert fact_months(spark, rewritten).collect() == months
    for name, table in streamed_star(spark, rewritten).tables().items():
        assert_same_rows(table.collect(), streamed_star(spark, plain).tables()[name].select(table.columns).collect())


def test_a_batch_reads_its_landed_lines_for_the_fact_alone(spark, scratch_dir, monkeypatch):
    from_lines, write = {}, versions.write_batch

    def noted(df, path, *args, **options):
        from_lines[path.rsplit("/", 1)[1]] = "InMemoryRelation" in df._jdf.queryExecution().optimizedPlan().toString()
        write(df, path, *args, **options)

    monkeypatch.setattr(versions, "write_batch", noted)
    sales = [sale("k", "1/2/2018", "1"), sale("nobody", None, "2")]
    day = datetime.datetime(2018, 3, 1)
    landed = [("f", n, day, line) for n, line in enumerate(["header", *(";".join(v or "" for v in s) for s in sales)])]
    spark.createDataFrame(landed, versions.LANDED_SCHEMA).write.parquet(f"{scratch_dir}/landing")
    raw, paths = raw_tables(spark, sales, [customer("k", "N", "a"), customer("m", "M", "a")], [address("a", "us")]), StarPaths(f"{scratch_dir}/star")
    run_star_stream(spark, f"{scratch_dir}/landing", raw, paths)
    assert from_lines == {"fact_sales": True, "landings": True, "dim_time": False, "dim_customer": False, "dim_location": False}
    full = sales_model.build_star(raw).tables()
    for name, table in streamed_star(spark, paths).tables().items():
        assert_same_rows(table.select(full[name].columns).collect(), full[name].collect())


def test_rewriting_a_star_without_lines(spark, scratch_dir, data_dir):
    raw = read_raw_tables(spark, f"{data_dir}/odd")
    landed = spark.read.parquet(f"{data_dir}/odd/landed_lines.parquet").selectExpr("file_name", "line_no", "cast(landed_at as timestamp_ntz) landed_at", "line")
    landed.where("line_no = 0").limit(1).write.parquet(f"{scratch_dir}/landing")  # only a header
    paths = StarPaths(f"{scratch_dir}/star")
    run_star_stream(spark, f"{scratch_dir}/landing", raw, paths)
    rewrite_star(spark, paths)
    assert streamed_fact(spark, paths).isEmpty() and fact_months(spark, paths).isEmpty()


def test_stored_figures_are_those_of_the_reports(spark, scratch_dir, data_dir):
    gold, target = f"{scratch_dir}/gold", f"{scratch_dir}/figures"
    warehouse.publish_star(read_raw_tables(spark, f"{data_dir}/odd"), gold)
    found = report_table.refresh_report_table(spark, gold, target)
    rows = found.collect()
    keys = [tuple(r)[:6] for r in rows]
    assert len(keys) == len(set(keys)) and {k[0] for k in keys} == set(report_table.REPORTS)
    value = {tuple(r)[:6]: r.value for r in rows}
    star = sales_model.load_star(spark, gold)
    growth = star_reports.country_revenue_growth(star).collect()
    assert any(r.growth_pct is None for r in growth)
    for r in growth:
        key = ("country_revenue_growth", r.country, None if r.year is None else str(r.year), None, None)
        for measure in ("total_amount", "prev_amount", "growth_pct"):
            assert value[*key, measure] == (None if r[measure] is None else float(r[measure]))
    for r in star_reports.top_items_per_year(star).collect():
        assert value["top_items_per_year", str(r.year) if r.year else None, str(r["rank"]), r["item"], None, "total_amount"] == float(r.total_amount)
    assert {k[5] for k in keys if k[0] == "customer_rfm"} == {"recency_days", "invoices", "total_amount"}
    assert_same_rows(report_table.refresh_report_table(spark, gold, target).collect(), rows)
