"""Approximate nearest neighbours by cosine, with one small-world graph for each shard of the vectors.

Equal vectors are indexed once, with the smallest ids that have them.  Each
shard becomes a row of flat arrays (vectors, ids, neighbour numbers), stored on
shared storage.  Queries visit every shard in blocks, so a task holds one shard
and one block.  Shard results are scored on the original vectors and merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.lineage import stored

from . import graph_index

SHARD_VECTORS = 8192
BLOCK_QUERIES = 8192
BREADTH = 160


def _usable(vector: Column) -> Column:
    """No NULL, no component that is NULL or not finite, and not the zero vector."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def _index(group: pa.Table) -> pa.Table:
    """One shard as a row: its table in random order, and the graph's layers."""
    group = group.take(pa.array(np.random.default_rng(0).permutation(len(group))))
    layers = graph_index.build(_unit(_matrix(group["vector"])))
    columns = {
        "shard": pa.array([group["shard"][0].as_py()], pa.int64()),
        "vectors": pa.array([group["vector"].to_pylist()], pa.list_(group["vector"].type)),
        "ids": pa.array([group["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
        "layers": pa.array([[x.astype(np.int32).tobytes() for x in layers]], pa.list_(pa.binary())),
    }
    return pa.table(columns)


def _searched(k: int, breadth: int):
    def best(queries: pa.Table, index: pa.Table) -> pa.Table:
        found: tuple[list, list, list] = ([], [], [])
        if len(queries) and len(index):
            nodes = index["vectors"].combine_chunks().flatten()
            vectors = nodes.flatten().to_numpy(zero_copy_only=False).reshape(len(nodes), -1).astype(np.float64)
            ids = index["ids"][0].as_py()
            layers = [np.frombuffer(x.as_py(), np.int32).reshape(-1, graph_index.NEIGHBOURS) for x in index["layers"][0]]
            asked = _matrix(queries["vector"]).astype(np.float64)
            rows = graph_index.search(layers, _unit(vectors), _unit(asked), max(breadth, k + 1))[:, : k + 1]
            lengths, asked_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(asked, axis=1)
            score = np.einsum("qd,qkd->qk", asked, vectors[rows]) / (asked_lengths[:, None] * lengths[rows])
            for query, row, own in zip(queries["query_id"].to_pylist(), rows, score):
                for node, value in zip(row, own):
                    for other in ids[node] if node >= 0 else ():
                        if other != query:
                            for column, x in zip(found, (query, other, value)):
                                column.append(x)
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], pa.float64())})

    return best


def nearest_neighbours(
    vectors: DataFrame, queries: Column, id_column: str = "vec_id", vector_column: str = "embedding", *, k: int = 5, breadth: int = BREADTH, shard_vectors: int = SHARD_VECTORS
) -> DataFrame:
    """The ``k`` nearest other rows found for every row of ``vectors`` where ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``,
    the cosine of the original vectors in double precision.  Ties go to the
    smaller id.  Rows take no part if their id or vector is NULL, if a
    component is NULL or not finite, or if the vector is zero.  All vectors
    need the same length, and ids are integers that name a row each.
    ``breadth`` trades time for recall.
    """
    rows = vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{vector_column}`").alias("vector"), queries.alias("asked"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("vector")))

    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    copies = Window.partitionBy("vector").orderBy("id")
    few = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    distinct = stored(few.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    shards = max(1, -(-distinct.count() // shard_vectors))
    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)))
    kind = distinct.schema["vector"].dataType.simpleString()
    index = stored(dealt.groupBy("shard").applyInArrow(_index, f"shard long, vectors array<{kind}>, ids array<array<bigint>>, layers array<binary>"))

    asked = rows.where("asked").select(F.col("id").alias("query_id"), "vector")
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))).withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    spread = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = asked.groupBy("shard", "block").cogroup(spread.groupBy("shard", "block")).applyInArrow(_searched(k, breadth), "query_id long, id long, score double")

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
