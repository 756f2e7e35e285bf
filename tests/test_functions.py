"""Column rules on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from starloom import SENTINEL
from starloom.functions import (
    date_key,
    fill_missing,
    is_unparseable,
    literal_key,
    parse_day_first,
    parse_decimal,
    percent,
    round_money,
    surrogate_key,
    unknown_key,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_money_reads_decimal_comma_and_zero_fills_missing(spark):
    values = ["12,5", "-0,75", "1.234,56", "", "   ", None, "abc", " 7 ", "4,0", ".5", "5."]
    df = one_col(spark, values).select(parse_decimal("v", missing_as_zero=True).alias("p"))
    got = [r.p for r in df.collect()]
    assert got == [
        Decimal("12.500000"),
        Decimal("-0.750000"),
        None,
        Decimal("0E-6"),
        Decimal("0E-6"),
        Decimal("0E-6"),
        None,
        Decimal("7.000000"),
        Decimal("4.000000"),
        None,
        None,
    ]


def test_quantity_rule_keeps_commas_unreadable(spark):
    df = one_col(spark, ["4,0", "4", "-3", "4.0"]).select(parse_decimal("v", decimal_comma=False).alias("p"))
    assert [r.p for r in df.collect()] == [None, Decimal("4.000000"), Decimal("-3.000000"), Decimal("4.000000")]


def test_unparseable_ignores_missing(spark):
    df = one_col(spark, ["", None, "x", "1,5", "1.234,56"]).select(is_unparseable("v").alias("u"))
    assert [r.u for r in df.collect()] == [False, False, True, False, True]


def test_sum_rounds_once_after_summing(spark):
    df = one_col(spark, ["0,004", "0,004"]).select(parse_decimal("v").alias("p"))
    assert df.agg(round_money(F.sum("p")).alias("t")).first().t == Decimal("0.01")


def test_round_half_up_is_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1.005"),), (Decimal("-1.005"),)], "v decimal(18,6)")
    assert [r.m for r in df.select(round_money("v").alias("m")).collect()] == [Decimal("1.01"), Decimal("-1.01")]


def test_missing_text_becomes_sentinel_and_others_stay_byte_for_byte(spark):
    values = ["", "   ", None, "\t", " a ", "x"]
    got = [r.f for r in one_col(spark, values).select(fill_missing("v").alias("f")).collect()]
    assert got == [SENTINEL, SENTINEL, SENTINEL, "\t", " a ", "x"]
    twice = one_col(spark, values).select(fill_missing(fill_missing("v")).alias("f")).collect()
    assert [r.f for r in twice] == got


def test_day_first_dates(spark):
    values = ["01/02/2018", "1/2/2018", "31/02/2018", "15/13/2018", "00/05/2018", "", None, "1/2/18", " 1/2/2018", "29/02/2020"]
    got = [r.d for r in one_col(spark, values).select(parse_day_first("v").alias("d")).collect()]
    feb1 = datetime.date(2018, 2, 1)
    assert got == [feb1, feb1, None, None, None, None, None, None, None, datetime.date(2020, 2, 29)]


def test_published_key_vectors(spark):
    # Keys recorded by the original export, recomputed from their attribute text.
    assert literal_key(["2018-05-2720185272"], "") == "02e62a4645c0b32d769802cc7d71968289501eb9d9c39b5c1edfdaf6ae596731"
    assert unknown_key(5) == "664af3fc7985d2f827eeb92187e22a5fb19914d4418b7182c58467a1cbdbc867"
    assert unknown_key(11) == "0a92e2ff4e2f8c58ff2b0e9e0e821a983d75da5d137a55f589af9cb80d352a3e"
    assert unknown_key(13) == "1233169455d9b1de968ec2b90cab39088dbb4784f59abfb6ee4a9743483ce242"
    df = spark.createDataFrame([(datetime.date(2018, 5, 27),), (None,)], "d date")
    keys = [r.k for r in df.select(date_key("d").alias("k")).collect()]
    assert keys == [literal_key(["2018-05-2720185272"], ""), unknown_key(5)]


def test_separator_keeps_split_values_apart(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3")], "a string, b string")
    bare = df.select(surrogate_key(["a", "b"], sep="").alias("k")).collect()
    default = df.select(surrogate_key(["a", "b"]).alias("k")).collect()
    assert bare[0].k == bare[1].k
    assert default[0].k != default[1].k


def test_percent_is_exact_and_null_on_zero(spark):
    rows = [(Decimal("1"), Decimal("3")), (Decimal("2"), Decimal("3")), (Decimal("1"), Decimal("0")),
            (Decimal("-1"), Decimal("8")), (Decimal("1"), None), (Decimal("1"), Decimal("80000"))]
    df = spark.createDataFrame(rows, "p decimal(28,6), w decimal(28,6)")
    got = [r.x for r in df.select(percent("p", "w").alias("x")).collect()]
    assert got == [Decimal("33.33"), Decimal("66.67"), None, Decimal("-12.50"), None, Decimal("0.00")]


def test_a_number_with_a_line_break_is_unreadable(spark):
    df = spark.createDataFrame([("12\n",), ("12",)], "v string")
    assert [r[0] for r in df.select(parse_decimal("v").cast("int")).collect()] == [None, 12]


def test_measures_are_read_with_spaces_around_them_and_in_no_other_shape(spark):
    values = [" 1,5 ", "1.5", "-2", "", "  ", None, "1,2,3", "1.234,56", "+5", "1e3", ",5", "5,", "- 5", "\t5", "1234567890123"]
    rows = one_col(spark, values).select(parse_decimal("v", missing_as_zero=True), parse_decimal("v", decimal_comma=False)).collect()
    comma = [Decimal("1.5"), Decimal("1.5"), Decimal(-2), Decimal(0), Decimal(0), Decimal(0)]
    assert [r[0] for r in rows] == comma + [None] * 9
    assert [r[1] for r in rows] == [None, Decimal("1.5"), Decimal(-2)] + [None] * 12
