"""Missing-value rules for text columns.

A value is *missing* when it is NULL, empty, or made only of space characters.
Spark's ``trim`` strips spaces only, so tabs and other whitespace count as data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom import SENTINEL


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the value is NULL, empty or only spaces; never NULL itself."""
    c = col_of(c)
    return c.isNull() | (F.trim(c) == "")


def is_present(c: str | Column) -> Column:
    return ~is_missing(c)


def fill_missing(c: str | Column, value: str = SENTINEL) -> Column:
    """Replace a missing value by ``value``; keep every other value byte for byte."""
    c = col_of(c)
    return F.when(is_missing(c), F.lit(value)).otherwise(c)
