"""Data checks that return their findings as rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: list[str], count_col: str = "rows") -> DataFrame:
    """Key tuples (NULL equal to NULL) that occur on two or more rows, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def repeated_codes(df: DataFrame, code: str) -> DataFrame:
    """Codes on two or more rows: ``code``, ``rows``, ``distinct_rows``, ``conflicting``.

    Two map-side-combined aggregates instead of a distinct count, so a code
    with many rows is never gathered in one task.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_row.groupBy(code)
        .agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
        .withColumn("conflicting", F.col("distinct_rows") > 1)
    )


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_measure: str,
    right_measure: str,
    diff_col: str = "diff",
) -> DataFrame:
    """Full outer comparison of two small reports on ``keys`` (NULL matches NULL).

    ``diff`` treats a missing side as 0; ``matched`` is true when the difference is 0.
    """
    lk = {k: f"__l_{k}" for k in keys}
    rk = {k: f"__r_{k}" for k in keys}
    lhs = left.select(*[F.col(k).alias(lk[k]) for k in keys], F.col(left_measure))
    rhs = right.select(*[F.col(k).alias(rk[k]) for k in keys], F.col(right_measure))
    cond = reduce(lambda a, b: a & b, [F.col(lk[k]).eqNullSafe(F.col(rk[k])) for k in keys])
    joined = lhs.join(rhs, cond, "full")
    diff = F.coalesce(F.col(left_measure), F.lit(0)) - F.coalesce(F.col(right_measure), F.lit(0))
    return joined.select(
        *[F.coalesce(F.col(lk[k]), F.col(rk[k])).alias(k) for k in keys],
        F.col(left_measure),
        F.col(right_measure),
        diff.alias(diff_col),
    ).withColumn("matched", F.col(diff_col) == 0)


def unresolved_count(fact: DataFrame, dim: DataFrame, key: str, weight: str | None = None) -> DataFrame:
    """Number of ``fact`` rows whose ``key`` has no row in ``dim``, as one row ``unresolved``.

    The fact is first reduced to one row per key, so the anti join only sees
    distinct keys.  With ``weight``, each input row stands for that many fact
    rows (a fact already reduced to counts).
    """
    n = F.sum(weight) if weight else F.count(F.lit(1))
    per_key = fact.groupBy(key).agg(n.alias("__n"))
    missing = per_key.join(dim.select(key).distinct(), key, "left_anti")
    return missing.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("unresolved"))
