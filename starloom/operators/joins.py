"""Joins that stay sound when one key is hot.

``skew_safe_join`` leaves the physical plan to Spark, whose size estimates and
adaptive execution pick the strategy.  Where the row counts of the keys are
known, a job can pass the hot ones: their rows are then spread over salt
values, and the other side repeats its rows for those keys once per salt.  The
join runs on ``(key, salt)``, so no task gets much more than ``rows_per_salt``
rows of one key, and the result stays the same.  Defining a join starts no job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_SALT = 4_000_000


def hot_keys(counts: DataFrame, key: str, rows: str = "rows", *, rows_per_salt: int = DEFAULT_ROWS_PER_SALT) -> DataFrame:
    """Keys of ``counts`` (NULL included) with more than ``rows_per_salt`` rows, and their numbers of salts.

    A table of n rows has at most ``n / rows_per_salt`` of them.
    """
    salts = F.ceil(F.col(rows) / F.lit(rows_per_salt))
    return counts.where(F.col(rows) > rows_per_salt).select(F.col(key).alias("__hot_key"), salts.alias("__salts"))


def salted(big: DataFrame, key: str, hot: DataFrame, spread: Column | None = None) -> DataFrame:
    """``big`` with a ``__salt`` column: 0, or one of a hot key's salts.

    By default the salt is a hash of the row, which a retried task repeats
    whatever order its rows come in.  Equal rows then share a salt.  For a
    table read from files, ``F.monotonically_increasing_id()`` spreads those
    too and is just as repeatable.
    """
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in big.columns]) if spread is None else spread
    numbered = big.withColumn("__spread", spread)
    # The hot keys are few by construction (see hot_keys), so a copy goes to every executor.
    found = numbered.join(F.broadcast(hot), numbered[key].eqNullSafe(hot["__hot_key"]), "left")
    salt = F.coalesce(F.pmod("__spread", "__salts"), F.lit(0))
    return found.withColumn("__salt", salt.cast("long")).drop("__hot_key", "__salts", "__spread")


def skew_safe_join(
    big: DataFrame, other: DataFrame, key: str, how: str = "left", *, hot: DataFrame | None = None, spread: Column | None = None
) -> DataFrame:
    """``big.join(other, key, how)`` for an ``inner`` or ``left`` join, with the rows of ``hot`` keys spread.

    NULL keys match nothing, as in any equi-join; a hot NULL key is spread
    like any other.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_safe_join supports inner and left joins")
    if hot is None:
        return big.join(other, key, how)
    repeated = other.join(F.broadcast(hot), other[key] == hot["__hot_key"], "left")
    salts = F.sequence(F.lit(0).cast("long"), F.coalesce("__salts", F.lit(1)).cast("long") - 1)
    repeated = repeated.withColumn("__salt", F.explode(salts)).drop("__hot_key", "__salts")
    return salted(big, key, hot, spread).join(repeated, [key, "__salt"], how).drop("__salt")
