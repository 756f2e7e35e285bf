"""Tables of landed files that arrive in portions, again, or out of order.

Each batch writes its lines to the partition ``batch_id=<id>`` of a lines table
and then notes its landings, ``(file_name, landed_at)``, in the same partition
of a small registry.  The registry decides which landing of a file counts: the
first or the latest.  A batch that is repeated rewrites its own partitions, and
lines without a registry entry of their batch are never read, so nothing is
lost or counted twice wherever a run stops.  Nothing is rewritten when a file
arrives again, and the number of folders follows the batches, not the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDING = ["file_name", "landed_at"]
LINE = [*LANDING, "line_no"]

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("landed_at", T.TimestampNTZType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)
LANDING_SCHEMA = T.StructType([LANDED_SCHEMA[c] for c in LANDING])
REGISTRY_SCHEMA = T.StructType([*LANDING_SCHEMA, T.StructField("batch_id", T.LongType())])


def write_batch(df: DataFrame, path: str, batch_id: int, by: list[str] = []) -> None:
    """Replace one batch's partition of the table at ``path``, which the columns ``by`` divide further."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *by)
        .parquet(path)
    )


def ensure_table(spark: SparkSession, schema: T.StructType, path: str, by: list[str] = []) -> None:
    """Give a batch table an empty partition, so that it can be read before the first batch has rows."""
    folder = "/".join([path, "batch_id=-1", *[f"{c}=0" for c in by]])
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(folder)


def registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REGISTRY_SCHEMA).parquet(path)


def counting_landings(known: DataFrame, latest: bool) -> DataFrame:
    """Per file name, the one landing of ``known(file_name, landed_at)`` that counts."""
    return known.groupBy("file_name").agg((F.max if latest else F.min)("landed_at").alias("landed_at"))


def still_to_store(batch: DataFrame, known: DataFrame, lines_path: str, latest: bool) -> tuple[DataFrame, DataFrame]:
    """The landings of ``batch`` that count so far, and their lines that no earlier batch has stored.

    ``known`` holds the registry entries of earlier batches.  A landing that
    arrives in several portions keeps its earlier lines; to find those, only
    the partitions of the batches that brought them are read.
    """
    held = counting_landings(known, latest).withColumnRenamed("landed_at", "held_at")
    counts = F.col("landed_at") >= F.col("held_at") if latest else F.col("landed_at") <= F.col("held_at")
    landings = counting_landings(batch, latest).join(held, "file_name", "left").where(F.col("held_at").isNull() | counts).select(*LANDING)
    portions = known.join(landings, LANDING, "left_semi")
    schema = T.StructType([*(LANDED_SCHEMA[c] for c in LINE), REGISTRY_SCHEMA["batch_id"]])
    stored = batch.sparkSession.read.schema(schema).parquet(lines_path).join(portions, [*LANDING, "batch_id"], "left_semi")
    lines = batch.join(landings, LANDING, "left_semi").dropDuplicates(LINE).join(stored, LINE, "left_anti")
    return landings, lines


def counting_lines(lines: DataFrame, known: DataFrame, latest: bool) -> DataFrame:
    """Of stored ``lines``, those of the landings in the registry ``known`` that count."""
    counting = known.join(counting_landings(known, latest), LANDING, "left_semi")
    return lines.join(counting, [*LANDING, "batch_id"], "left_semi").drop("batch_id")


def current_lines(spark: SparkSession, lines_path: str, registry_path: str, latest: bool) -> DataFrame:
    """The stored lines of the landings that count."""
    return counting_lines(spark.read.parquet(lines_path), registry(spark, registry_path), latest)


def run_stream(spark: SparkSession, landing_dir: str, checkpoint: str, apply, *, max_files_per_trigger: int | None = None) -> None:
    """Give every landed file not yet taken to ``apply(batch, batch_id)`` and stop when caught up.

    The checkpoint records which files were taken; a batch that was cut short
    comes again with the same id and files.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(landing_dir)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
