"""The whole run, master data, deliveries and the continuously kept star on made-up rows and small tables."""

from __future__ import annotations

import datetime
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from starloom import __main__ as cli
from starloom import SENTINEL, jobs
from starloom.plans import master_data, models, sales_model, star_reports, star_sums, warehouse
from starloom.sources import deliveries, zones
from starloom.sources.extracts import SALES_COLUMNS, RawTables, read_raw_tables
from starloom.sources.landing import is_data_line, parse_landed_lines
from starloom.streaming.star import StarPaths, run_star_stream, streamed_fact, streamed_star
from tests.test_sales_model import address, customer, raw_tables, sale

T0, T1 = datetime.datetime(2018, 1, 2), datetime.datetime(2018, 3, 1)


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_whole_run_reports_what_the_single_reports_say(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = defaultdict(list)
    for r in sorted(jobs.sales_warehouse_run(spark, root).collect(), key=lambda r: (r.report, r.position)):
        rows[r.report].append(r)
    assert set(rows) == {report.__name__ for report, _ in warehouse.REPORTS}
    for report, label in warehouse.REPORTS:
        expected = getattr(jobs, report.__name__)(spark, root).collect()
        got = rows[report.__name__]
        assert [r.position for r in got] == list(range(1, len(expected) + 1))
        for r, e in zip(got, expected):
            e = e.asDict()
            assert r.label == (None if label is None or e[label] is None else str(e[label]))
            assert r.country == (e["country"] if label == "customer" else None)
            for c in ("total_quantity", "total_amount", "pct"):
                assert r[c] == e.get(c)


def test_command_line_publishes_from_the_catalog_and_reports_from_the_star(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    zones.land_raw_zone(spark, read_raw_tables(spark, root).by_source(), f"{scratch_dir}/raw")
    zones.register_raw_tables(spark, f"{scratch_dir}/raw", "t_cli")
    cli.main(["publish-star", "t_cli", f"{scratch_dir}/gold"])
    cli.main(["top_customers", f"{scratch_dir}/gold", "--published", "--output", f"{scratch_dir}/top"])
    assert spark.read.parquet(f"{scratch_dir}/top").collect() == jobs.top_customers(spark, root).collect()


def test_accounts_join_over_names_addresses_and_chains(spark):
    customers = [
        customer("5", "Acme", "a1"), customer("3", " ACME ", "a2"), customer("9", "Other", "a2"),  # 5 - 3 by name, 3 - 9 by address
        customer("1", "Acme", "a3"),  # another country
        customer("7", "  ", "a4"), customer("8", "  ", "a5"), customer("6", "Solo", None), customer("4", "Solo", " "),
        customer(None, "Acme", "a1"),
    ]
    addresses = [address("a1", "us"), address("a2", "US "), address("a3", "br"), address("a4", "us"), address("a5", "us")]
    got = master_data.customer_account_groups(raw_tables(spark, [], customers, addresses)).collect()
    assert sorted(map(tuple, got)) == [
        ("1", "1", 1), ("3", "3", 3), ("4", "4", 1), ("5", "3", 3), ("6", "6", 1), ("7", "7", 1), ("8", "8", 1), ("9", "3", 3),
    ]


def test_accounts_equal_brute_force(spark, data_dir):
    raw = read_raw_tables(spark, f"{data_dir}/sf0.001")
    country = {r.address_number: r.country for r in sales_model.dedupe_addresses(raw.addresses).collect()}
    group, members = {}, defaultdict(set)
    values = defaultdict(list)
    for r in sales_model.dedupe_customers(raw.customers).collect():
        if r.customer_key is None:
            continue
        group[r.customer_key] = r.customer_key
        members[r.customer_key] = {r.customer_key}
        name, land = ((x or "").strip(" ").lower() for x in (r.customer, country.get(r.address_number)))
        if name and land:
            values[name, land].append(r.customer_key)
        if (r.address_number or "").strip(" "):
            values[r.address_number].append(r.customer_key)
    for keys in values.values():
        for k in keys[1:]:
            a, b = group[keys[0]], group[k]
            if a != b:
                members[a] |= members.pop(b)
                group.update(dict.fromkeys(members[a], a))
    expected = sorted((k, min(members[g]), len(members[g])) for k, g in group.items())
    assert sorted(map(tuple, master_data.customer_account_groups(raw).collect())) == expected


def test_item_names_by_majority_then_text(spark):
    column = {c: i for i, c in enumerate(SALES_COLUMNS)}

    def line(number, item, kind, date):
        row = list(sale("c", date, "1", item=item))
        row[column["item_number"]], row[column["item_class"]] = number, kind
        return tuple(row)

    sales = [
        line("1", "Nut", "B", "3/1/2018"), line("1", "Nut", "A", "31/02/2018"), line("1", "nut ", " ", "1/1/2018"), line("1", " ", None, None),
        line(" 1", None, "A", None), line(" ", "x", "x", "1/1/2018"),
    ]
    got = master_data.item_master(raw_tables(spark, sales, [], [])).orderBy("item_number").collect()
    assert list(map(tuple, got)) == [
        (" 1", None, "A", 0, 1, None, None),
        ("1", "Nut", "A", 2, 4, datetime.date(2018, 1, 1), datetime.date(2018, 1, 3)),
    ]


def test_only_whole_deliveries_are_loaded(spark, scratch_dir):
    lines = [("a", 0, T0, "h"), ("a", 1, T0, "é"), ("a", 2, T0, " "), ("a", 0, T1, "h"), ("b", 0, T0, "h"), ("b", 1, T0, "v")]
    landed = spark.createDataFrame(lines, "file_name string, line_no bigint, landed_at timestamp_ntz, line string")
    sent = [("a", T0, 3, 7), ("a", T1, 2, 4), ("c", T0, 0, 0)]
    manifests = spark.createDataFrame(sent, "file_name string, landed_at timestamp_ntz, line_count bigint, byte_count bigint")
    paths = {k: f"{scratch_dir}/{k}" for k in ("raw_sales", "quarantine", "report")}
    for _ in range(2):
        got = deliveries.load_verified(spark, landed, manifests, **paths).orderBy("file_name", "landed_at").collect()
        assert [(r.file_name, r.landed_at, r.lines, r.bytes, r.status, r.loaded, r.loaded_rows) for r in got] == [
            ("a", T0, 3, 7, "complete", True, 1),
            ("a", T1, 1, 2, "mismatched", False, 0),
            ("b", T0, 2, 4, "unannounced", False, 0),
            ("c", T0, 0, 0, "complete", True, 0),
        ]
        assert [(r.file_name, r.line_no) for r in spark.read.parquet(paths["raw_sales"]).collect()] == [("a", 1)]
        assert spark.read.parquet(paths["quarantine"]).count() == 3


def test_streamed_star_equals_a_full_build(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    raw = read_raw_tables(spark, root)
    landed = spark.read.parquet(f"{root}/landed_lines.parquet")
    paths, folder = StarPaths(f"{scratch_dir}/out"), f"{scratch_dir}/landing"
    # Landings arrive in two portions each, some portions twice, with a restart in between.
    odd = F.col("line_no") % 2 == 1
    for part in (landed.where(odd), landed.where(~odd).unionByName(landed.where("line_no % 10 = 1"))):
        part.repartition(3, "landed_at").write.mode("append").parquet(folder)
        run_star_stream(spark, folder, raw, paths, max_files_per_trigger=1)
    newest = landed.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    lines = parse_landed_lines(landed.join(newest, ["file_name", "landed_at"], "left_semi").where(is_data_line()))
    full = sales_model.build_star(RawTables(lines.select(*SALES_COLUMNS), raw.customers, raw.addresses, raw.divisions, raw.regions))
    now = streamed_star(spark, paths)
    for name, table in full.tables().items():
        assert same_rows(now.tables()[name], table), name
    assert streamed_fact(spark, paths).select("file_name", "line_no").distinct().count() == lines.count()
    assert star_reports.revenue_by_year(now).collect() == star_reports.revenue_by_year(full).collect()


def test_a_star_to_be_written_reads_its_customers_once(spark, data_dir):
    star = warehouse.prepared_star(read_raw_tables(spark, f"{data_dir}/sf0.001"))
    for name in ("fact_sales", "dim_customer", "dim_location"):
        assert not [f for f in star.tables()[name].inputFiles() if "customer_master" in f], name


def test_dashboard_files_read_back_value_by_value(spark, scratch_dir):
    texts = ['a;b "c"', " two\nlines ", "\\N", "x\\", "'", "1,5", '"']
    sales = [sale("k", d, a, item=t) for t, d, a in zip(texts, ["1/2/2018"] * 5 + ["31/02/2018", None], ["1,5", "-2,25", "", "1.2.3", "0", "7", "8"])]
    star = sales_model.build_star(raw_tables(spark, sales, [customer("k", "N", "a")], [address("a", "us")]))
    report = zones.export_delimited(spark, star.tables(), scratch_dir, decimal_comma=True, single_file=True).collect()
    assert {r.table_name: r.row_count for r in report} == {"fact_sales": 7, "dim_time": 2, "dim_customer": 1, "dim_location": 1}
    assert len([f for f in spark.read.option("header", True).csv(f"{scratch_dir}/fact_sales").inputFiles()]) == 1
    got = {r["item"]: (r.amount, r.invoice_date) for r in zones.read_export(spark, f"{scratch_dir}/fact_sales").collect()}
    day = "2018-02-01"
    assert got == dict(zip(texts, [
        ("1,500000", day), ("-2,250000", day), ("0,000000", day), (None, day), ("0,000000", day),
        ("7,000000", "Nao Informado"), ("8,000000", "Nao Informado"),
    ]))


def test_cube_counts_by_hand(spark):
    sales = [sale("k", "1/2/2018", "1,005", invoice="i1"), sale("k", "1/2/2018", "1", invoice="i1"), sale("m", "1/2/2019", "5", invoice=" "), sale("z", None, "7", invoice="i2")]
    star = sales_model.build_star(raw_tables(spark, sales, [customer("k", "N", "a"), customer("m", "M", "a")], [address("a", "us")]))
    rows = star_reports.sales_cube(star).collect()
    by_level = {(r.level, r.year, r.country): (r.lines, r.invoices, r.customers, r.total_amount) for r in rows if "item_class" not in r.level}
    none = "Nao Informado"
    assert by_level == {
        ("total", None, None): (4, 2, 2, Decimal("14.01")),
        ("year", 2018, None): (2, 1, 1, Decimal("2.01")),
        ("year", 2019, None): (1, 0, 1, Decimal("5.00")),
        ("year", None, None): (1, 1, 0, Decimal("7.00")),
        ("country", None, "us"): (3, 1, 2, Decimal("7.01")),
        ("country", None, none): (1, 1, 0, Decimal("7.00")),
        ("year+country", 2018, "us"): (2, 1, 1, Decimal("2.01")),
        ("year+country", 2019, "us"): (1, 0, 1, Decimal("5.00")),
        ("year+country", None, none): (1, 1, 0, Decimal("7.00")),
    }
    assert len(rows) == 2 * len(by_level)


def test_cube_repeats_no_line_for_each_level(spark):
    star = sales_model.build_star(raw_tables(spark, [sale("k", "1/2/2018", "1", invoice="i1")], [customer("k", "N", "a")], [address("a", "us")]))
    assert "Expand" not in star_reports.sales_cube(star)._jdf.queryExecution().optimizedPlan().toString()


def test_classifier_finds_a_planted_signal(spark):
    column = {c: i for i, c in enumerate(SALES_COLUMNS)}

    def line(k):
        row = list(sale("k", "1/2/2018", "1", invoice=f"i{k}"))
        late = k % 3 == 0
        row[column["item_class"]] = "slow" if late else "fast"
        row[column["promised_delivery_date"]], row[column["actual_delivery_date"]] = "5/2/2018", "9/2/2018" if late else "4/2/2018"
        return tuple(row)

    star = sales_model.build_star(raw_tables(spark, map(line, range(300)), [customer("k", "N", "a")], [address("a", "us")]))
    scores = {r.split: r for r in models.late_delivery_classifier(star).collect()}
    assert scores["test"].accuracy > 0.95 and scores["test"].auc > 0.95


def test_segments_separate_planted_groups(spark):
    small = [sale(f"s{k}", "1/1/2017", "1") for k in range(10)]
    large = [sale(f"l{k}", "1/6/2019", "90000", invoice=f"i{n}") for k in range(10) for n in range(8)]
    customers = [customer(f"{g}{k}", "N", "a") for g in "sl" for k in range(10)]
    nobody = [sale("missing", "1/1/2018", "5")]
    star = sales_model.build_star(raw_tables(spark, small + large + nobody, customers, [address("a", "us")]))
    got = {r.customer_key: r.segment for r in models.customer_segments(star, k=2).collect()}
    assert len(got) == 20
    assert len({got[f"s{k}"] for k in range(10)}) == len({got[f"l{k}"] for k in range(10)}) == 1
    assert got["s0"] != got["l0"]


def test_reports_are_reconciled_on_all_measures(spark):
    # Made up: c1 has two addresses in the raw extract and one in the star; a missing item has two raw spellings.
    raw = raw_tables(
        spark,
        sales=[sale("c1", "10/02/2018", "10", "2", None), sale("c1", "10/02/2018", "5", "1", " "), sale("u", None, "1.234,56", "1", "nut")],
        customers=[customer("c1", "One", "c1")],
        addresses=[address("c1", "US", "x"), address("c1", "US", "y")],
    )
    found = {(r.report, r.label, r.country, r.measure): (r.star_value, r.raw_value, r.diff, r.matched) for r in warehouse.reconcile_reports(raw, sales_model.build_star(raw)).collect()}
    figures = lambda *values: (*(v if v is None else Decimal(v) for v in values), values[2] == "0")
    assert found["total_revenue", None, None, "total_amount"] == figures("15", "15", "0")
    assert found["top_items_by_units", SENTINEL, None, "total_quantity"] == figures("3", "3", "0")
    assert found["sales_by_month", "2", None, "total_amount"] == figures("15", "15", "0")
    assert found["sales_by_month", None, None, "total_amount"] == figures(None, None, "0")
    assert found["country_revenue_share", "US", None, "total_amount"] == figures("15", "30", "-15")
    assert found["country_revenue_share", "US", None, "pct"] == figures("100", "200", "-100")
    assert found["top_customers", "One", "US", "total_amount"] == figures("15", "30", "-15")
    assert found["top_customers", SENTINEL, SENTINEL, "total_amount"] == figures(None, None, "0")


def test_reports_of_a_run_share_the_scans_of_the_fact(spark, scratch_dir):
    sales = [sale("k", "1/2/2018", "1,005", item="x"), sale("k", "3/2/2018", "2", item=" "), sale("m", None, "1.2.3"), sale("z", "1/2/2019", "-7", "2")]
    customers = [customer("k", "N", "a"), customer("m", "M", "b")]
    warehouse.publish_star(raw_tables(spark, sales, customers, [address("a", "us")]), scratch_dir)
    published = sales_model.load_star(spark, scratch_dir)
    shared = star_sums.with_shared_sums(published)
    for report, _ in warehouse.REPORTS:
        assert not [f for f in report(shared).inputFiles() if "fact_sales" in f], report.__name__
        assert report(shared).collect() == report(published).collect(), report.__name__


def test_dates_are_parsed_once_for_each_text(spark):
    plan = sales_model.dim_time(raw_tables(spark, [sale("k", "1/2/2018", "1")], [], []).sales)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 2
