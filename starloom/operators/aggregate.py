"""Grouped sums and rankings.

Sums are partial-then-final hash aggregates, so a hot group never has to fit in
one task.  Rankings are ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k followed by a single merge of ``k`` rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.lineage import checkpoint


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows by ``order``; put every tie-breaker in ``order``."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered from 1.

    Spark plans ``row_number() <= k`` as a ``WindowGroupLimit`` that trims each
    group to ``k`` rows before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def running_sum(df: DataFrame, measure: str, partition: list[str], order: list[str], out: str) -> DataFrame:
    """Cumulative sum of ``measure`` within ``partition`` in ``order``, current row included."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(measure).over(w))


def global_rank(df: DataFrame, order: list[Column], out: str = "rank") -> DataFrame:
    """1-based position of every row in a total ``order``, without a one-task window.

    Rows are range-partitioned and sorted on ``order`` and checkpointed, so
    partitions and their row order are fixed; each row's position inside its
    partition comes from ``monotonically_increasing_id`` (partition index in the
    upper bits, row number in the lower 33), and the row counts of earlier
    partitions, one small number per partition, are added as an offset.  Put a
    unique tie-breaker last in ``order`` for a deterministic result.
    """
    spark = df.sparkSession
    ranged = checkpoint(df.repartitionByRange(*order).sortWithinPartitions(*order))
    pos = ranged.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    sizes = sorted((r["__pid"], r["n"]) for r in pos.groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for pid, n in sizes:
        offsets.append((pid, running))
        running += n
    offset_df = spark.createDataFrame(offsets, "__pid int, __offset bigint")
    return (
        pos.join(F.broadcast(offset_df), "__pid")
        .withColumn(out, F.col("__offset") + F.col("__local") + 1)
        .drop("__pid", "__local", "__offset")
    )
