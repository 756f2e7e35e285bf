"""Deliveries checked against what their sender announced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.sources.landing import is_data_line, parse_landed_lines

DELIVERY = ["file_name", "landed_at"]


def verify_deliveries(landed: DataFrame, manifests: DataFrame) -> DataFrame:
    """One row per delivery that arrived or was announced, with its ``status`` and whether it is to be ``loaded``.

    A delivery is ``complete`` if its lines and bytes (one more for each line's
    end) equal its manifest's, else ``mismatched``, or ``unannounced`` without
    a manifest.  The latest complete delivery of a file is loaded.
    """
    arrived = landed.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).alias("bytes"),
        F.count_if(is_data_line()).alias("data_lines"),
    )
    announced = manifests.select(*DELIVERY, F.col("line_count").alias("expected_lines"), F.col("byte_count").alias("expected_bytes"), F.lit(True).alias("announced"))
    whole = (F.col("lines") == F.col("expected_lines")) & (F.col("bytes") == F.col("expected_bytes"))
    status = F.when(F.col("announced").isNull(), "unannounced").when(whole, "complete").otherwise("mismatched")
    rows = arrived.join(announced, DELIVERY, "full").fillna(0, ["lines", "bytes", "data_lines"]).withColumn("status", status)
    # A file has few deliveries, so the window stays small.
    complete_at = F.when(F.col("status") == "complete", F.col("landed_at"))
    loaded = F.coalesce(complete_at == F.max(complete_at).over(Window.partitionBy("file_name")), F.lit(False))
    return rows.withColumn("loaded", loaded).select(
        *DELIVERY, "lines", "bytes", "expected_lines", "expected_bytes", "status", "loaded",
        F.when(F.col("loaded"), F.col("data_lines")).otherwise(0).cast("bigint").alias("loaded_rows"),
    )


def load_verified(spark: SparkSession, landed: DataFrame, manifests: DataFrame, *, raw_sales: str, quarantine: str, report: str) -> DataFrame:
    """Write the rows of loaded deliveries to ``raw_sales`` and the lines of faulty ones to ``quarantine``.

    All three tables are replaced.  Returns the report, one row per delivery.
    """
    verify_deliveries(landed, manifests).write.mode("overwrite").parquet(report)
    deliveries = spark.read.parquet(report)
    loaded = landed.join(deliveries.where("loaded"), DELIVERY, "left_semi")
    parse_landed_lines(loaded).write.mode("overwrite").parquet(raw_sales)
    faulty = deliveries.where("status <> 'complete'").select(*DELIVERY, "status")
    landed.join(faulty, DELIVERY).write.mode("overwrite").parquet(quarantine)
    return deliveries
