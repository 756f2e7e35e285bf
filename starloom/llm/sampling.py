"""Bounded samples of text for fitting the shape of a model on the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bytes_of_text import flat

_PARTS = 1 << 30
#: Longer texts than one part in so many of a share are cut.
_PIECES = 64


def sample_texts(docs: DataFrame, id_column: str, text_column: str, group_column: str | None, sample_bytes: int) -> dict[object, tuple[np.ndarray, np.ndarray]]:
    """About ``sample_bytes`` of text in all, drawn by id in equal shares for each group.

    Returns each group's bytes and row offsets.  A group that has less than
    its share is taken whole.  Of others, long texts are cut into pieces that
    are drawn one by one, so that every text counts by its length and no
    single one fills the share.  Every group has a row at least.  NULL texts
    take no part.  One scan adds up the groups and one draws from all of them.
    """
    group = F.lit(0) if group_column is None else F.col(f"`{group_column}`")
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"), group.alias("group")).where("text IS NOT NULL")
    totals = {r["group"]: r["n"] for r in rows.groupBy("group").agg(F.sum(F.octet_length("text")).alias("n")).collect()}
    if not totals:
        return {}
    share = sample_bytes // len(totals)
    piece = max(1, share // _PIECES)
    large = {name: int(_PARTS * share / n) for name, n in totals.items() if n > share}
    texts = F.array("text")
    if large:
        texts = F.when(F.col("group").isin(list(large)), _drawn(large, piece)).otherwise(texts)
    found = rows.select("group", F.explode(texts).alias("text")).toArrow()
    missing = set(large) - set(found["group"].unique().to_pylist())
    if missing:
        first = rows.where(F.col("group").isin(list(missing)) & (F.col("text") != "")).groupBy("group").agg(F.min(F.substring("text", 1, piece)).alias("text"))
        found = pa.concat_tables([found, first.toArrow().cast(found.schema)])
    out = {}
    for name in sorted(totals):
        data, bounds = flat(found.filter(pc.equal(found["group"], pa.scalar(name, found["group"].type)))["text"])
        out[name] = data, np.array(bounds)
    return out


def _drawn(limits: dict[object, int], piece: int) -> Column:
    """Pieces of up to ``piece`` characters of a text, each drawn with its group's chance: the limit in ``_PARTS``."""
    start = F.substring("text", 1, 256)  # tells rows apart that share an id or have none
    limit = F.element_at(F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]), F.col("group"))
    last = F.floor((F.char_length("text") - 1) / piece).cast("int")
    numbers = F.filter(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda k: F.pmod(F.xxhash64("id", start, k), F.lit(_PARTS)) < limit)
    return F.when(F.col("text") != "", F.transform(numbers, lambda k: F.substring(F.col("text"), k * piece + 1, F.lit(piece))))
