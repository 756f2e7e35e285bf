"""Hashed surrogate keys.

A member's key is the lowercase hex SHA-256 of its attributes joined in a fixed
order.  The sales model joins them with no separator so that its keys equal the
ones already published; the general default puts a unit separator between
values so that ``("1", "23")`` and ``("12", "3")`` stay apart.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom import SENTINEL
from starloom.functions.text import col_of

UNIT_SEPARATOR = "\x1f"


def surrogate_key(cols: list[str | Column], sep: str = UNIT_SEPARATOR) -> Column:
    """SHA-256 of the values joined by ``sep``.

    ``concat_ws`` silently skips NULLs, so callers fill missing values first;
    any NULL left is hashed as the empty string here to keep positions fixed.
    """
    parts = [F.coalesce(col_of(c).cast("string"), F.lit("")) for c in cols]
    return F.sha2(F.concat_ws(sep, *parts), 256)


def key_bytes(c: str | Column) -> Column:
    """A surrogate key as its 32 bytes, half the length of its text, for grouping and joining."""
    return F.unhex(col_of(c))


def literal_key(values: list[str], sep: str = UNIT_SEPARATOR) -> str:
    """The key ``surrogate_key`` gives for constant values, computed locally."""
    return hashlib.sha256(sep.join(values).encode("utf-8")).hexdigest()


def unknown_key(n_attributes: int, sentinel: str = SENTINEL, sep: str = "") -> str:
    """Key of the member whose every attribute is the sentinel."""
    return literal_key([sentinel] * n_attributes, sep)


def date_key(d: str | Column, sentinel: str = SENTINEL) -> Column:
    """Key of a calendar date: ISO date, year, month, day and quarter, unpadded, no separator.

    A NULL date gets the key of five sentinels, the unknown time member.
    """
    d = col_of(d)
    text = F.concat(
        d.cast("string"),
        F.year(d).cast("string"),
        F.month(d).cast("string"),
        F.dayofmonth(d).cast("string"),
        F.quarter(d).cast("string"),
    )
    return F.when(d.isNull(), F.lit(unknown_key(5, sentinel))).otherwise(F.sha2(text, 256))
