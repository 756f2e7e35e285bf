"""Landed text lines of the sales extract.

A landed file arrives as rows ``(file_name, line_no, landed_at, line)``; line 0
of every file is a header.  Fields split on every ``;`` with no quoting, bind
by position to the 21 sales columns, and ``\\N`` or an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sources.extracts import SALES_COLUMNS

LANDING_KEYS = ["file_name", "line_no", "landed_at"]


def is_data_line(line_no: Column | None = None, line: Column | None = None) -> Column:
    """Not the header (line 0) and not empty or only spaces."""
    line_no = F.col("line_no") if line_no is None else line_no
    line = F.col("line") if line is None else line
    return (line_no > 0) & (F.trim(line) != "")


def _fields(line: Column) -> Column:
    return F.split(line, ";", -1)


def field_count(line: Column | None = None) -> Column:
    return F.size(_fields(F.col("line") if line is None else line))


def parse_landed_lines(landed: DataFrame, keys: list[str] = LANDING_KEYS, columns: list[str] = SALES_COLUMNS) -> DataFrame:
    """Data lines of every landing as raw text rows of ``columns``, after their source ``keys``."""
    fields = _fields(F.col("line"))

    def field(i: int) -> Column:
        v = F.get(fields, i)
        return F.when((v == "\\N") | (v == ""), F.lit(None).cast("string")).otherwise(v)

    return landed.where(is_data_line()).select(
        *[F.col(k) for k in keys], *[field(i).alias(c) for i, c in enumerate(columns)]
    )


def malformed_lines(landed: DataFrame, expected_fields: int = len(SALES_COLUMNS)) -> DataFrame:
    """Data lines whose field count is not ``expected_fields``, with reason ``short`` or ``long``."""
    n = field_count()
    return (
        landed.where(is_data_line())
        .withColumn("field_count", n.cast("int"))
        .where(F.col("field_count") != expected_fields)
        .select(
            *LANDING_KEYS,
            "field_count",
            F.when(F.col("field_count") < expected_fields, F.lit("short")).otherwise(F.lit("long")).alias("reason"),
        )
    )


def first_landings(landed: DataFrame) -> DataFrame:
    """All lines of the first landing of each file name."""
    first = landed.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    return landed.join(first, ["file_name", "landed_at"], "left_semi")
