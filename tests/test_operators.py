"""Operators against brute-force versions on small rows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from starloom.operators import (
    duplicate_keys,
    frequent_keys,
    global_rank,
    keep_first_by_key,
    reconcile,
    repeated_codes,
    hot_keys,
    salted,
    skew_safe_join,
    top_k,
    unresolved_count,
)


def test_survivor_is_first_by_other_columns_null_last(spark):
    # Conflicting re-registrations made up for the test.
    rows = [
        ("k1", "Acme", "1"),
        ("k1", "ACME", "2"),
        ("k1", None, "0"),
        ("k2", "b", None),
        ("k2", "b", "z"),
        (None, "x", "1"),
        (None, "w", "1"),
        ("k3", "same", "s"),
        ("k3", "same", "s"),
    ]
    df = spark.createDataFrame(rows, "key string, name string, other string")
    got = {r.key: (r.name, r.other) for r in keep_first_by_key(df, ["key"]).collect()}
    assert got == {"k1": ("ACME", "2"), "k2": ("b", "z"), None: ("w", "1"), "k3": ("same", "s")}
    assert keep_first_by_key(df, ["key"]).columns == df.columns


def _brute_join(left, right, how):
    out = []
    for lrow in left:
        matches = [r for r in right if lrow[0] is not None and r[0] == lrow[0]]
        if matches:
            out.extend(lrow + r[1:] for r in matches)
        elif how == "left":
            out.append(lrow + (None,) * (len(right[0]) - 1))
    return sorted(out, key=str)


def test_salted_join_equals_plain_join_with_hot_and_null_keys(spark):
    rng = random.Random(3)
    keys = ["hot"] * 300 + [None] * 120 + [f"k{i % 17}" for i in range(200)]
    left = [(k, i) for i, k in enumerate(keys)]
    right = [("hot", "H1"), ("hot", "H2"), ("k1", "one")] + [(f"k{i}", f"v{i}") for i in range(3, 12)]
    rng.shuffle(left)
    ldf = spark.createDataFrame(left, "key string, n int")
    rdf = spark.createDataFrame(right, "key string, val string")
    for how in ("left", "inner"):
        hot = hot_keys(ldf.groupBy("key").agg(F.count("*").alias("rows")), "key", rows_per_salt=40)
        joined = skew_safe_join(ldf, rdf, "key", how, hot=hot)
        got = sorted((tuple(r) for r in joined.select("key", "n", "val").collect()), key=str)
        assert got == _brute_join(left, right, how)
        plain = skew_safe_join(ldf, rdf, "key", how)
        assert sorted((tuple(r) for r in plain.select("key", "n", "val").collect()), key=str) == got


def test_salted_join_spreads_a_hot_key(spark):
    ldf = spark.createDataFrame([("hot", 0)] * 400 + [(None, 0)] * 200 + [("c", 1)], "key string, n int")
    rdf = spark.createDataFrame([("hot", "x"), ("c", "y")], "key string, val string")
    hot = hot_keys(ldf.groupBy("key").agg(F.count("*").alias("rows")), "key", rows_per_salt=50)
    spread = F.monotonically_increasing_id()
    per_salt = {(r["key"], r["__salt"]): r["count"] for r in salted(ldf, "key", hot, spread).groupBy("key", "__salt").count().collect()}
    assert len(per_salt) == 8 + 4 + 1 and max(per_salt.values()) < 100
    assert skew_safe_join(ldf, rdf, "key", "left", hot=hot, spread=spread).count() == 601


def test_global_rank_matches_sorting(spark):
    rng = random.Random(5)
    rows = [(f"c{i:04d}", rng.choice([None, 0, 1, 2, 5, 5, 9]) if i % 7 else 5) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, v int").repartition(6)
    ranked = global_rank(df, [F.desc_nulls_last("v"), F.asc("key")], "r")
    got = {r.key: r.r for r in ranked.collect()}
    expected = sorted(rows, key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))
    assert got == {k: i + 1 for i, (k, _) in enumerate(expected)}


def test_top_k_breaks_ties_by_text(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", None)], "item string, s int")
    got = [r.item for r in top_k(df, 3, [F.desc_nulls_last("s"), F.asc("item")]).collect()]
    assert got == ["c", "a", "b"]


def test_repeated_codes_tell_conflicts_from_copies(spark):
    rows = [("1", "a"), ("1", "a"), ("2", "a"), ("2", "b"), ("3", "c"), (None, "x"), (None, "y")]
    df = spark.createDataFrame(rows, "code string, name string")
    got = {r.code: (r.rows, r.distinct_rows, r.conflicting) for r in repeated_codes(df, "code").collect()}
    assert got == {"1": (2, 1, False), "2": (2, 2, True), None: (2, 2, True)}


def test_duplicate_keys_null_equals_null(spark):
    df = spark.createDataFrame([(None, ""), (None, ""), (None, None), ("", None)], "a string, b string")
    got = {(r.a, r.b): r.c for r in duplicate_keys(df, ["a", "b"], "c").collect()}
    assert got == {(None, ""): 2}


def test_reconcile_treats_missing_side_as_zero(spark):
    left = spark.createDataFrame([(None, 5), (2017, 10), (2018, 3)], "year int, a int")
    right = spark.createDataFrame([(None, 5), (2017, 7), (2019, 1)], "year int, b int")
    got = {r.year: (r.a, r.b, r.diff, r.matched) for r in reconcile(left, right, ["year"], "a", "b").collect()}
    assert got == {None: (5, 5, 0, True), 2017: (10, 7, 3, False), 2018: (3, None, 3, False), 2019: (None, 1, -1, False)}


def test_unresolved_count(spark):
    fact = spark.createDataFrame([("a",), ("a",), ("b",), ("z",)], "k string")
    dim = spark.createDataFrame([("a",), ("b",)], "k string")
    assert unresolved_count(fact, dim, "k").first().unresolved == 1


def test_frequent_keys_keep_their_bounds_with_few_counters(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["big", None, *map(str, range(3000))] if rng.random() < 0.6 else ["big", "big", None]), rng.choice([1, 5, None, -3])) for _ in range(20_000)]
    exact = Counter()
    for key, n in rows:
        exact[key] += max(n or 0, 0)
    total = sum(exact.values())
    found = frequent_keys(spark.createDataFrame(rows, "k string, n int").repartition(5), "k", F.col("n"), 0.1, counters=50)
    got = {r.k: r.estimate for r in found.collect()}
    assert {k for k, n in exact.items() if n >= 0.1 * total} <= set(got)
    assert all(abs(exact[k] - estimate) <= total / 50 and exact[k] >= 0.08 * total for k, estimate in got.items())
    assert frequent_keys(spark.createDataFrame([], "k string, n int"), "k", F.col("n"), 0.1).count() == 0
