"""Heavy keys in one pass with bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.lineage import stored


def frequent_keys(df: DataFrame, key: str, weight: Column, share: float, *, counters: int = 4096) -> DataFrame:
    """``(key, estimate)`` of all keys that hold at least ``share`` of the summed ``weight``, and maybe a few just below.

    Every task keeps at most ``counters`` keys.  If there are more, it takes
    the weight of the heaviest one too many from all of them, and drops those
    with nothing left (Misra and Gries).  What a key loses that way is at most
    the total divided by ``counters``, in all tasks together.  An estimate adds
    half of that loss, and ``share`` must be well above it.  NULL is a key like any
    other.  Rows whose weight is NULL or not above 0 don't count.
    """
    rows = df.select(F.col(f"`{key}`").cast("string").alias("key"), weight.cast("double").alias("weight")).where("weight > 0")

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total, lost = pa.table({"key": pa.array([], pa.string()), "weight": pa.array([], pa.float64())}), 0.0, 0.0
        for batch in batches:
            new = pa.Table.from_batches([batch])
            total += new["weight"].to_numpy().sum()
            held = pa.concat_tables([held, new.cast(held.schema)]).group_by("key").aggregate([("weight", "sum")]).select(["key", "weight_sum"]).rename_columns(["key", "weight"])
            if held.num_rows > counters:
                weights = held["weight"].to_numpy()
                less = np.partition(weights, -counters - 1)[-counters - 1]
                lost += less
                left = pa.table({"key": held["key"], "weight": weights - less})
                held = left.filter(pa.array(weights > less))
        # The first row carries what concerns the whole task.
        keys, weights = held["key"].to_pylist(), held["weight"].to_pylist()
        columns = [pa.array([None, *keys], pa.string()), pa.array([0.0, *weights]), pa.array([total] + [0.0] * len(keys)), pa.array([lost] + [0.0] * len(keys))]
        yield pa.RecordBatch.from_arrays(columns, ["key", "weight", "total", "lost"])

    sums = rows.mapInArrow(summarize, "key string, weight double, total double, lost double")
    sums = sums.groupBy("key").agg(F.sum("weight").alias("weight"), F.sum("total").alias("total"), F.sum("lost").alias("lost"))
    sums = stored(sums)  # as the totals are needed too, and the input is to be read once
    total, lost = sums.agg(F.sum("total")).scalar(), sums.agg(F.sum("lost")).scalar()
    heavy = sums.where((F.col("weight") > 0) & (F.col("weight") + lost >= total * share))
    return heavy.select(F.col("key").alias(key), (F.col("weight") + lost / 2).alias("estimate"))
