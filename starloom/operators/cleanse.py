"""Column-wise cleansing applied to whole DataFrames in one projection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom import SENTINEL
from starloom.functions import fill_missing


def fill_missing_text(df: DataFrame, cols: list[str] | None = None, sentinel: str = SENTINEL) -> DataFrame:
    """Missing values (NULL, empty, spaces) become ``sentinel``; others are untouched."""
    cols = df.columns if cols is None else cols
    return df.withColumns({c: fill_missing(c, sentinel) for c in cols})
