"""Text extracts with numbered lines, and published versions of the star."""

from __future__ import annotations

from collections import Counter

import pytest

from starloom import __main__ as cli
from starloom.plans import sales_model, star_reports, warehouse
from starloom.sources import snapshots, text_files, zones
from starloom.sources.extracts import EXTRACTS
from tests.test_sales_model import address, customer, raw_tables, sale


def test_lines_of_split_files_are_numbered_without_gaps(spark, tmp_path):
    files = {"a.txt": [f"{k};{'x' * (k * 37 % 90)}\r" for k in range(900)], "b.txt": ["only"], "c.txt": ["", " ", "é;\\N", ""]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode() + b"\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        numbered = text_files.numbered_lines(spark, str(tmp_path))
        assert numbered.rdd.getNumPartitions() > 5
        got = Counter(tuple(r) for r in numbered.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == Counter((name, k, line) for name, lines in files.items() for k, line in enumerate(lines))


def _write_extracts(folder, raw) -> None:
    """Made-up extracts as text files with a header each."""
    for (entity, columns), table in zip(EXTRACTS.values(), raw.by_source().values()):
        (folder / entity).mkdir(parents=True)
        rows = [";".join("\\N" if v is None else v for v in row) for row in table.collect()]
        (folder / entity / "part.txt").write_text("\n".join([";".join(columns), "", *rows]) + "\n")


def test_one_command_leads_from_text_files_to_reports(spark, tmp_path):
    raw = raw_tables(
        spark,
        sales=[sale("c1", "10/10/2017", "1,50"), sale("u", "1/2/2018", "2")],
        customers=[customer("c1", "One", "a1")],
        addresses=[address("a1", "US")],
    )
    _write_extracts(tmp_path / "in", raw)
    cli.main(["star-from-text", str(tmp_path / "in"), str(tmp_path / "lake")])
    star = sales_model.load_star(spark, str(tmp_path / "lake/gold"))
    assert {(r.file_name, r.line_no, str(r.invoice_date)) for r in star.fact.collect()} == {("part.txt", 2, "2017-10-10"), ("part.txt", 3, "2018-02-01")}
    built = sales_model.build_star(raw)
    assert star_reports.top_customers(star).collect() == star_reports.top_customers(built).collect()
    assert star.fact.select(*sales_model.FACT_COLUMNS).exceptAll(built.fact).isEmpty()


def _sales(spark, amount: str, **lookups):
    return raw_tables(spark, sales=[sale("c1", "10/10/2017", amount)], customers=[customer("c1", "One", "a1")], addresses=[address("a1", "US")], **lookups)


def _revenue(spark, gold: str) -> str:
    return str(star_reports.total_revenue(sales_model.load_star(spark, gold)).first()[0])


def test_readers_keep_the_old_star_when_a_run_breaks_off(spark, scratch_dir, monkeypatch):
    warehouse.publish_star(_sales(spark, "1"), scratch_dir)
    reader = sales_model.load_star(spark, scratch_dir)

    def broken(tables, root):
        tables["fact_sales"].write.parquet(f"{root}/fact_sales")
        raise RuntimeError("stopped between two tables")

    with monkeypatch.context() as patch:
        patch.setattr(zones, "write_gold", broken)
        with pytest.raises(RuntimeError):
            warehouse.publish_star(_sales(spark, "2"), scratch_dir)
    assert _revenue(spark, scratch_dir) == "1.00"
    warehouse.publish_star(_sales(spark, "3"), scratch_dir)
    assert _revenue(spark, scratch_dir) == "3.00"
    # A reader that began before stays with the tables it found.
    assert str(star_reports.total_revenue(reader).first()[0]) == "1.00"


def test_star_that_breaks_a_rule_is_not_published(spark, scratch_dir):
    rows = lambda raw: {r.rule: (r.violations, r.passed, r.published) for r in warehouse.publish_checked_star(raw, scratch_dir).collect()}
    fine = rows(_sales(spark, "1"))
    assert fine == dict.fromkeys(["lines_kept", "keys_resolve", "members_unique", "texts_filled"], (0, True, True))
    # Region 0 is listed twice, so the only line counts twice.
    doubled = rows(_sales(spark, "2", regions=(("0", "North"), ("0", "Old North"))))
    assert doubled["lines_kept"] == (1, False, False) and doubled["texts_filled"] == (0, True, False)
    assert _revenue(spark, scratch_dir) == "1.00"
    assert snapshots.current_version(spark, f"{scratch_dir}/none") is None
