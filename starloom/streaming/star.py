"""A sales star that follows the landed files, without rebuilding it from all extracts.

Each micro-batch adds the fact rows of its new lines and the dimension members
that the star lacks.  Of every file the latest landing counts; rows of earlier
ones stay behind unread (see ``streaming.versions``) until ``streaming.rewrite``
merges the batches.  Customers, addresses and lookups stand still while a stream
runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.plans import sales_model
from starloom.plans.sales_model import Star
from starloom.sources import snapshots
from starloom.sources.extracts import SALES_COLUMNS, RawTables, text_schema
from starloom.sources.landing import parse_landed_lines
from starloom.streaming import versions

#: The fact's files are divided by this column, ``yyyyMM`` of the invoice date, so reports on a month skip the others.
MONTH = "invoice_month"
DIMENSIONS = {"dim_time": "time_sk", "dim_customer": "customer_sk", "dim_location": "location_sk"}


@dataclass(frozen=True)
class StarPaths:
    """Folders of one continuously kept star, all on shared storage.

    The tables lie in ``root`` until they are rewritten for the first time,
    then in ``version``.
    """

    root: str
    version: str | None = None

    def current(self, spark: SparkSession) -> StarPaths:
        """With the tables that are read and added to now."""
        return StarPaths(self.root, snapshots.current_version(spark, self.root))

    def table(self, name: str) -> str:
        return f"{self.version or self.root}/{name}"

    @property
    def registry(self) -> str:
        return self.table("landings")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _members(fact: DataFrame, profile: DataFrame, held: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The dimension members that rows of the fact need and ``held`` lacks."""
    missing = lambda name, columns: fact.select(*columns).distinct().join(held[name], DIMENSIONS[name], "left_anti")
    return {
        "dim_time": sales_model.time_members(missing("dim_time", ["time_sk", "invoice_date"]).select("invoice_date")),
        "dim_customer": sales_model.members_of(profile, missing("dim_customer", ["customer_sk"])),
        "dim_location": sales_model.members_of(profile, missing("dim_location", ["location_sk"])),
    }


def _ensure_tables(spark: SparkSession, profile: DataFrame, paths: StarPaths) -> None:
    no_lines = spark.createDataFrame([], T.StructType([*(versions.LANDED_SCHEMA[c] for c in versions.LINE), *text_schema(SALES_COLUMNS)]))
    fact = sales_model.fact_sales(no_lines, profile, keep=versions.LINE)
    versions.ensure_table(spark, fact.schema, paths.table("fact_sales"), by=[MONTH])
    for name, rows in _members(fact, profile, dict.fromkeys(DIMENSIONS, fact)).items():
        versions.ensure_table(spark, rows.schema, paths.table(name))
    versions.ensure_table(spark, versions.LANDING_SCHEMA, paths.registry)


def write_fact(rows: DataFrame, paths: StarPaths, batch_id: int) -> None:
    """Replace one batch's fact rows."""
    month = F.year("invoice_date") * 100 + F.month("invoice_date")
    versions.write_batch(rows.withColumn(MONTH, month), paths.table("fact_sales"), batch_id, by=[MONTH])


def apply_batch(batch: DataFrame, batch_id: int, profile: DataFrame, paths: StarPaths) -> None:
    """Bring the star up to date with one micro-batch of landed lines; a repeated batch changes nothing."""
    spark = batch.sparkSession
    known = versions.registry(spark, paths.registry).where(F.col("batch_id") < batch_id)
    batch = batch.persist()
    try:
        landings, new = versions.still_to_store(batch, known, paths.table("fact_sales"), latest=True)
        write_fact(sales_model.fact_sales(parse_landed_lines(new), profile, keep=versions.LINE), paths, batch_id)
        # Keys are read from the fact as written: lines are then matched with customers once, not for each dimension.
        fact = spark.read.parquet(paths.table("fact_sales")).where(F.col("batch_id") == batch_id)
        held = {name: spark.read.parquet(paths.table(name)).where(F.col("batch_id") < batch_id) for name in DIMENSIONS}
        for name, rows in _members(fact, profile, held).items():
            versions.write_batch(rows, paths.table(name), batch_id)
        versions.write_batch(landings, paths.registry, batch_id)
    finally:
        batch.unpersist()


def run_star_stream(spark: SparkSession, landing_dir: str, raw: RawTables, paths: StarPaths, *, max_files_per_trigger: int | None = None) -> None:
    """Bring the star up to date with everything in ``landing_dir`` and stop; rerun as files land."""
    paths = paths.current(spark)
    profile = sales_model.materialize_profile(raw)
    _ensure_tables(spark, profile, paths)
    apply = lambda batch, batch_id: apply_batch(batch, batch_id, profile, paths)
    versions.run_stream(spark, landing_dir, paths.checkpoint, apply, max_files_per_trigger=max_files_per_trigger)


def streamed_fact(spark: SparkSession, paths: StarPaths) -> DataFrame:
    """Fact rows of the latest landing of every file, with ``file_name`` and ``line_no``."""
    paths = paths.current(spark)
    rows = versions.current_lines(spark, paths.table("fact_sales"), paths.registry, latest=True)
    return rows.select("file_name", "line_no", *sales_model.FACT_COLUMNS)


def streamed_star(spark: SparkSession, paths: StarPaths) -> Star:
    """The star as of now, for reports: members that only replaced lines used are left out."""
    paths = paths.current(spark)
    fact = versions.current_lines(spark, paths.table("fact_sales"), paths.registry, latest=True).select(*sales_model.FACT_COLUMNS)
    dims = {
        name: spark.read.parquet(paths.table(name)).drop("batch_id").join(fact.select(sk).distinct(), sk, "left_semi")
        for name, sk in DIMENSIONS.items()
    }
    return Star(fact=fact, **dims)
