"""Folders of ``;``-delimited text files, read in parallel with every line numbered.

Spark reads a large file in splits and does not say which line a split starts
with.  So the lines of every split are counted first.  The counts, one small row
for each split, are added up within each file, and every line gets its file's
earlier lines plus its own place in the split.  No text is shuffled.

A line feed ends a line and nothing else does; quotes have no meaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.lineage import stored
from starloom.sources.extracts import EXTRACTS, RawTables, bind_by_position
from starloom.sources.landing import parse_landed_lines
from starloom.sources.zones import concurrently

SPLIT = ["__file", "__split"]


def numbered_lines(spark: SparkSession, folder: str, file_name: Column | None = None) -> DataFrame:
    """``(file_name, line_no, line)`` for every line below ``folder``; numbers start at 0 in each file.

    ``file_name`` may derive another name from ``_metadata``, such as that of a
    file's folder.  Names must be unique.
    """
    name = F.col("_metadata.file_name") if file_name is None else file_name
    # Ids rise by one from line to line within a split.
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder).select(
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__split"),
        name.alias("file_name"),
        F.monotonically_increasing_id().alias("__id"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy(*SPLIT).agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__lines"))
    earlier = Window.partitionBy("__file").orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(*SPLIT, (F.coalesce(F.sum("__lines").over(earlier), F.lit(0)) - F.col("__first")).alias("__start"))
    # One row per split, stored so that Spark knows how little it is.
    return lines.join(stored(starts), SPLIT).select("file_name", (F.col("__id") + F.col("__start")).alias("line_no"), "line")


def land_text_extracts(spark: SparkSession, folders: dict[str, str], raw_zone: str, sales_file_name: Column | None = None) -> RawTables:
    """Turn the text files of each extract into all-text Parquet below ``raw_zone`` and return the landed tables.

    ``folders`` has a folder for each of ``sales``, ``customers``,
    ``addresses``, ``divisions`` and ``regions``.  The first line of every file
    and blank lines are skipped.  Fields bind by position, ``\\N`` and an empty
    field are NULL, short lines are padded with NULL, and more fields are
    dropped.  Sales keep their ``file_name`` and ``line_no``.
    """

    def land(entity: str, columns: list[str]):
        def run() -> DataFrame:
            sales = entity == "sales"
            keys = ["file_name", "line_no"] if sales else []
            lines = numbered_lines(spark, folders[entity], sales_file_name if sales else None)
            path = f"{raw_zone}/{entity}"
            # Own columns come first: readers bind extract columns by position.
            parse_landed_lines(lines, keys, columns).select(*columns, *keys).write.mode("overwrite").parquet(path)
            landed = spark.read.parquet(path)
            return landed if sales else bind_by_position(landed, columns)

        return run

    return RawTables(*concurrently([land(*extract) for extract in EXTRACTS.values()]))
