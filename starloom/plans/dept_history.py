"""Employee department history: latest dates and current assignments.

The two maxima are taken independently, as the relational source does: an
employee whose latest start and latest end lie on different rows has no current
row, and one with several rows matching both keeps them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY_COLUMNS = ["emp_no", "dept_no", "from_date", "to_date"]


def read_history(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(
        F.col("emp_no").cast("bigint"),
        F.col("dept_no").cast("string"),
        F.col("from_date").cast("date"),
        F.col("to_date").cast("date"),
    )


def latest_dates(history: DataFrame, key: str = "emp_no", date_cols: tuple[str, str] = ("from_date", "to_date")) -> DataFrame:
    """Per key, the maximum of each date column, each taken on its own."""
    return history.groupBy(key).agg(*[F.max(c).alias(c) for c in date_cols])


def current_rows(history: DataFrame, key: str = "emp_no", date_cols: tuple[str, str] = ("from_date", "to_date")) -> DataFrame:
    """Rows whose dates all equal their key's maxima.

    A semi join against the per-key maxima (one row per key) keeps the history's
    own rows; a hot key is split by adaptive skew handling since its other side
    is a single row.
    """
    latest = latest_dates(history, key, date_cols)
    return history.join(latest, [key, *date_cols], "left_semi").select(*history.columns)
