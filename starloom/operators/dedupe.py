"""Keep one row per key.

The survivor is chosen by a fixed order (each column ascending by code point,
NULL last), so reruns pick the same row whatever the file or partition order.
It is computed as a ``min`` over a struct instead of a window: ``min`` is
combined map-side, so a key that holds a large share of the rows never has to
fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _null_last(c: str):
    # (is_null, value): false sorts before true, so present values come first.
    return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c)


def keep_first_by_key(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` tuple (NULL keys form one group).

    ``order`` defaults to every other column in table order.  Exact repeats
    collapse; output rows are a subset of the input rows, with values unchanged.
    """
    order = order or [c for c in df.columns if c not in keys]
    rest = [c for c in df.columns if c not in keys]
    missing = [c for c in rest if c not in order]
    # Columns outside the order still ride along; they only break ties last.
    ranked = F.struct(*[_null_last(c) for c in order + missing]).alias("__first")
    first = df.groupBy(*keys).agg(F.min(ranked).alias("__first"))
    return first.select(*[F.col(c) if c in keys else F.col(f"__first.`{c}`.v").alias(c) for c in df.columns])
