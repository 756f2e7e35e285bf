"""Property tests: core operators against plain-Python versions on random rows."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions import parse_decimal
from starloom.operators import hot_keys, keep_first_by_key, skew_safe_join

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))

measure_text = st.one_of(
    st.none(),
    st.sampled_from(["", " ", "   ", "\t", "1.234,56", ",5", "5,", "-", "--1", "1e3", "+3", " 12,50 ", "4,0", "007"]),
    st.builds(
        lambda sign, whole, frac, comma, pad: f"{pad}{sign}{whole}{(',' if comma else '.') + frac if frac else ''}{pad}",
        st.sampled_from(["", "-"]),
        st.integers(min_value=0, max_value=10**9).map(str),
        st.one_of(st.just(""), st.integers(min_value=0, max_value=999999).map(lambda n: str(n).zfill(2))),
        st.booleans(),
        st.sampled_from(["", " ", "  "]),
    ),
)


def expected_measure(text, comma: bool):
    if text is None or text.strip(" ") == "":
        return Decimal(0)
    t = text.strip(" ")
    if comma:
        t = t.replace(",", ".")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        return None
    try:
        return Decimal(t).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


@SETTINGS
@given(st.lists(measure_text, min_size=1, max_size=30))
def test_measure_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(
        parse_decimal("v", missing_as_zero=True).alias("m"),
        parse_decimal("v", decimal_comma=False, missing_as_zero=True).alias("q"),
    ).collect()
    for v, row in zip(values, got):
        assert row.m == expected_measure(v, True), v
        assert row.q == expected_measure(v, False), v


text_or_null = st.one_of(st.none(), st.sampled_from(["", " ", "a", "A", "b", "é", "a ", "Z"]))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([None, "k1", "k2", "k3"]), text_or_null, text_or_null), min_size=1, max_size=40))
def test_survivor_matches_sorting(spark, rows):
    df = spark.createDataFrame(rows, "key string, a string, b string")
    got = {r.key: (r.a, r.b) for r in keep_first_by_key(df, ["key"]).collect()}

    def order(row):
        return tuple((v is None, v or "") for v in row[1:])

    expected = {}
    for row in sorted(rows, key=order):
        expected.setdefault(row[0], row[1:])
    assert got == expected


@SETTINGS
@given(
    st.lists(st.sampled_from([None, "hot", "hot", "hot", "a", "b", "c"]), min_size=1, max_size=60),
    st.lists(st.tuples(st.sampled_from(["hot", "a", "b", "d"]), st.integers(0, 3)), max_size=8),
    st.sampled_from(["left", "inner"]),
)
def test_salted_join_matches_nested_loops(spark, left_keys, right_rows, how):
    left = [(k, i) for i, k in enumerate(left_keys)]
    ldf = spark.createDataFrame(left, "key string, n int")
    rdf = spark.createDataFrame(right_rows, "key string, v int")
    got = sorted(
        (tuple(r) for r in skew_safe_join(ldf, rdf, "key", how, hot=hot_keys(ldf.groupBy("key").agg(F.count("*").alias("rows")), "key", rows_per_salt=3))
         .select("key", "n", "v").collect()),
        key=repr,
    )
    expected = []
    for k, n in left:
        matches = [v for rk, v in right_rows if k is not None and rk == k]
        expected += [(k, n, v) for v in matches] or ([(k, n, None)] if how == "left" else [])
    assert got == sorted(expected, key=repr)
