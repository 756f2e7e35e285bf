"""Every job that has a DuckDB twin returns the same rows as its twin."""

from __future__ import annotations

import pytest

from starloom import jobs
from starloom.plans.sql_twins import SQL_TWINS
from tests.conftest import assert_same_rows, duck

ODD_ONLY = {"fact_sales", "parse_sales_measures", "parse_invoice_dates", "enrich_sales_lines", "ingest_sales_extract", "export_star_for_dashboard", "item_master"}
# Jobs with staged input that live outside the library; their own tests cover them.
STAGED = {"stream_ingest_sales_files", "stream_daily_revenue", "stream_sales_star"}


@pytest.mark.parametrize("name", sorted(set(SQL_TWINS) - STAGED))
def test_matches_sql_on_odd_tables(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    got = getattr(jobs, name)(spark, folder)
    expected = duck(folder).sql(SQL_TWINS[name])
    assert got.columns == list(expected.columns)
    assert_same_rows(got.collect(), expected.fetchall())


@pytest.mark.parametrize("name", sorted(set(SQL_TWINS) - ODD_ONLY - STAGED))
def test_matches_sql_at_smallest_scale(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    got = getattr(jobs, name)(spark, folder)
    assert_same_rows(got.collect(), duck(folder).sql(SQL_TWINS[name]).fetchall())
