"""Continuous ingestion of landed sales files.

Landed lines arrive as files of ``(file_name, line_no, landed_at, line)`` rows
in a landing directory and are read with Structured Streaming.  Each
micro-batch (``foreachBatch``):

1. finds the landings in the batch and keeps, per file name, only the first;
2. drops landings later than one already ingested for the same file name by an
   earlier batch (a small registry of (file name, landed_at)), and lines of the
   same landing that an earlier batch has stored, as a landing may reach the
   stream in several batches;
3. parses the surviving lines into the 21-column raw sales rows and appends
   them, with per-file, per-date revenue partials and the registry entries.

Readers take, per file name, the registered landing with the smallest
``landed_at`` and keep only its rows and partials.  So a re-delivery that
arrives after the first delivery is never written, and a first delivery that
arrives after a re-delivery supersedes it; either way the result is the first
landing of every file, whatever order the files reach the stream in.

Every write replaces the partition ``batch_id=<id>`` of its table, and the
registry is read only for earlier batch ids, so a batch replayed after a crash
writes exactly what it wrote before: nothing is lost or counted twice, and the
checkpoint makes a restart resume after the last committed batch.  A file that
lands late adds its dates' partials whenever it arrives, so no total is dropped
for lateness.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import parse_day_first, parse_decimal, round_money
from starloom.sources.extracts import SALES_COLUMNS
from starloom.sources.landing import parse_landed_lines
from starloom.streaming import versions


@dataclass(frozen=True)
class IngestPaths:
    """Folders of one ingestion pipeline, all on shared storage."""

    root: str

    @property
    def raw_sales(self) -> str:
        return f"{self.root}/raw_sales"

    @property
    def registry(self) -> str:
        return f"{self.root}/ingested_files"

    @property
    def daily(self) -> str:
        return f"{self.root}/daily_revenue_partials"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _ensure_tables(spark: SparkSession, paths: IngestPaths) -> None:
    rows = parse_landed_lines(spark.createDataFrame([], versions.LANDED_SCHEMA))
    versions.ensure_table(spark, rows.schema, paths.raw_sales)
    versions.ensure_table(spark, daily_partials(rows).schema, paths.daily)
    versions.ensure_table(spark, versions.LANDING_SCHEMA, paths.registry)


def daily_partials(lines: DataFrame) -> DataFrame:
    """Lines and exact revenue per landing and parsed invoice date (NULL for missing or invalid dates)."""
    return lines.groupBy("file_name", "landed_at", parse_day_first("invoice_date").alias("invoice_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(parse_decimal("sales_amount")).alias("amount")
    )


def ingest_batch(batch: DataFrame, batch_id: int, paths: IngestPaths) -> None:
    """Apply one micro-batch of landed lines; idempotent for a given ``batch_id``."""
    known = versions.registry(batch.sparkSession, paths.registry).where(F.col("batch_id") < batch_id)
    batch = batch.persist()
    try:
        landings, new_lines = versions.still_to_store(batch, known, paths.raw_sales, latest=False)
        parsed = parse_landed_lines(new_lines)
        versions.write_batch(parsed, paths.raw_sales, batch_id)
        versions.write_batch(daily_partials(parsed), paths.daily, batch_id)
        versions.write_batch(landings, paths.registry, batch_id)
    finally:
        batch.unpersist()


def run_ingest(
    spark: SparkSession,
    landing_dir: str,
    paths: IngestPaths,
    *,
    max_files_per_trigger: int | None = None,
) -> None:
    """Ingest everything now in ``landing_dir`` and stop; rerun to pick up later landings.

    The file source hands files over oldest first, so landings are applied in
    arrival order; the checkpoint records which files were already taken.
    """
    _ensure_tables(spark, paths)
    apply = lambda batch, batch_id: ingest_batch(batch, batch_id, paths)
    versions.run_stream(spark, landing_dir, paths.checkpoint, apply, max_files_per_trigger=max_files_per_trigger)


def ingested_lines(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The raw sales rows of the first landing of every file ingested so far."""
    lines = versions.current_lines(spark, paths.raw_sales, paths.registry, latest=False)
    return lines.select("file_name", "line_no", "landed_at", *SALES_COLUMNS)


def daily_revenue(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Current lines and revenue per invoice date, summed over the partials of the counting landings."""
    partials = versions.current_lines(spark, paths.daily, paths.registry, latest=False)
    return (
        partials.groupBy("invoice_date")
        .agg(F.sum("lines").cast("bigint").alias("lines"), round_money(F.sum("amount")).alias("total_amount"))
        .orderBy(F.asc_nulls_first("invoice_date"))
    )
