"""Merges the many small batches of a streamed star into few files per invoice month.

The rewritten tables go to a new folder that readers and the stream switch to
once all of them are complete (see ``sources.snapshots``), so a rewrite that
stops midway leaves the star as it was.  They have the layout that the stream
writes, with everything merged under one batch id of its own.  Later batches
are therefore added, and replace earlier landings, as if nothing had happened.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import round_money
from starloom.sources import snapshots
from starloom.streaming import versions
from starloom.streaming.star import DIMENSIONS, MONTH, StarPaths, streamed_star, write_fact

#: Lower than the id of any batch, so that even a batch that is repeated after the rewrite finds its lines here.
MERGED_BATCH = -2
LINES_PER_FILE = 4_000_000


def _one_month_per_task(fact: DataFrame, lines_per_file: int) -> DataFrame:
    """``fact`` with every month spread evenly over as many tasks as it needs files, and no task with two months."""
    months = fact.groupBy(MONTH).agg(F.count(F.lit(1)).alias("lines")).orderBy(MONTH).collect()  # the calendar bounds their number
    if not months:
        return fact
    files = [-(-m.lines // lines_per_file) for m in months]
    first = [0, *accumulate(files)]
    tasks = fact.sparkSession.createDataFrame([(m[MONTH], n, at) for m, n, at in zip(months, files, first)], "month int, files int, first int")
    placed = fact.join(F.broadcast(tasks), F.col(MONTH).eqNullSafe(F.col("month")))
    task = F.col("first") + F.pmod(F.xxhash64("file_name", "line_no"), F.col("files"))
    return placed.repartitionById(first[-1], task.cast("int")).drop("month", "files", "first")


def rewrite_star(spark: SparkSession, paths: StarPaths, *, lines_per_file: int = LINES_PER_FILE) -> None:
    """Rewrite the star below ``paths.root`` without replaced lines and unused members; readers see the same rows.

    Run it while no stream adds to the star.  The folders of before stay for
    readers that still use them; whoever looks after the storage may delete them.
    """
    old, new = paths.current(spark), StarPaths(paths.root, snapshots.new_version(paths.root))
    known = versions.registry(spark, old.registry)
    fact = versions.counting_lines(spark.read.parquet(old.table("fact_sales")), known, latest=True)
    versions.ensure_table(spark, fact.drop(MONTH).schema, new.table("fact_sales"), by=[MONTH])
    write_fact(_one_month_per_task(fact, lines_per_file), new, MERGED_BATCH)
    star = streamed_star(spark, old).tables()
    for name, rows in [*((d, star[d]) for d in DIMENSIONS), ("landings", versions.counting_landings(known, latest=True))]:
        versions.ensure_table(spark, rows.schema, new.table(name))
        versions.write_batch(rows, new.table(name), MERGED_BATCH)
    snapshots.publish(spark, paths.root, new.version)


def fact_months(spark: SparkSession, paths: StarPaths) -> DataFrame:
    """Per invoice month of the streamed fact: its lines, their amount, and the number of files that hold them.

    Lines without a valid invoice date are a month of their own, with NULL for
    year and month.
    """
    paths = paths.current(spark)
    stored = spark.read.parquet(paths.table("fact_sales")).select(
        *versions.LANDING, "batch_id", F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"), "amount", F.col("_metadata.file_path").alias("file")
    )
    lines = versions.counting_lines(stored, versions.registry(spark, paths.registry), latest=True)
    per_file = lines.groupBy("year", "month", "file").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"))
    return (
        per_file.groupBy("year", "month")
        .agg(F.sum("lines").alias("lines"), round_money(F.sum("amount")).alias("total_amount"), F.count(F.lit(1)).alias("files"))
        .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))
    )
