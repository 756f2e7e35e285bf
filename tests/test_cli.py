"""The command-line runner."""

from __future__ import annotations

from starloom import __main__ as cli


def test_lists_every_job_once(capsys):
    cli.main(["--list"])
    names = capsys.readouterr().out.split()
    assert len(names) == len(set(names)) >= 60
    assert {"build_sales_star", "country_revenue_share", "raw_total_revenue"} <= set(names)
    assert not any(n.startswith("_") for n in names)


def test_runs_a_job_into_an_output_folder(spark, data_dir, scratch_dir):
    out = f"{scratch_dir}/raw_total"
    cli.main(["raw_total_revenue", f"{data_dir}/sf0.001", "--output", out, "--format", "csv"])
    back = spark.read.option("header", True).option("sep", ";").csv(out).collect()
    expected = cli.jobs.raw_total_revenue(spark, f"{data_dir}/sf0.001").first().total_amount
    assert [r.total_amount for r in back] == [str(expected)]
