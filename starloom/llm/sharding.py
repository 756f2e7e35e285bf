"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

The ring has ``CELLS`` equal cells.  Every shard owns many virtual nodes on it,
and a row belongs to the next virtual node clockwise from its id's hash.  A
shard takes rows only up to its capacity; the rest of a cell continues
clockwise to the next shard with room.  Capacities add up to the number of
rows and differ by one at most, so the shards' row counts do too.

Only row counts per cell reach the driver (``CELLS`` numbers at most).  It
walks the ring once and returns which stretch of each cell goes where.  A cell
that is crowded, as many rows share an id or have none, is ranked in parts.
"""

from __future__ import annotations

import bisect
import hashlib
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 16
VIRTUAL_NODES = 256
#: Cells with more rows, and with several times the average, are ranked in parts.
CROWDED = 1 << 14


def _ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """``(cell, shard)`` of every virtual node, clockwise; a shard's nodes never depend on the others."""
    at = lambda shard, k: int.from_bytes(hashlib.blake2b(f"{shard}/{k}".encode(), digest_size=8).digest(), "big") % CELLS
    return sorted((at(shard, k), shard) for shard in range(shards) for k in range(virtual_nodes))


def _stretches(counts: dict[int, int], shards: int, virtual_nodes: int) -> list[tuple[int, int, int, int, int]]:
    """``(cell, first rank, last rank, shard, slot of the first)`` for all rows of all cells."""
    ring = _ring(shards, virtual_nodes)
    cells = [cell for cell, _ in ring]
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    taken = [0] * shards
    out = []

    def place(cell: int, rank: int, left: int, node: int) -> tuple[int, int]:
        shard = ring[node % len(ring)][1]
        if n := min(left, room[shard] - taken[shard]):
            out.append((cell, rank, rank + n - 1, shard, taken[shard]))
            taken[shard] += n
        return rank + n, left - n

    overflow = []
    for cell in sorted(counts):
        home = bisect.bisect_left(cells, cell)
        rank, left = place(cell, 0, counts[cell], home)
        if left:
            overflow.append((cell, rank, left, home + 1))
    for cell, rank, left, node in overflow:
        while left:
            rank, left = place(cell, rank, left, node)
            node += 1
    return out


def assign_shards(docs: DataFrame, id_column: str = "doc_id", *, shards: int = 8, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """All rows and columns of ``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    Placement depends on the ids and the number of shards alone.  Rows that
    share an id, or have none, lie next to each other on the ring and are
    split between shards only where one is full.  Columns of ``docs`` named
    ``shard`` or ``slot`` are replaced.
    """
    key = F.xxhash64(F.col(f"`{id_column}`"))
    docs = docs.drop("shard", "slot").withColumn("__key", key).withColumn("__cell", F.pmod(F.shiftrightunsigned("__key", 20), F.lit(CELLS)))
    counts = {r["__cell"]: r["n"] for r in docs.groupBy("__cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    stretches = docs.sparkSession.createDataFrame(
        _stretches(counts, shards, virtual_nodes), "__cell long, __first long, __last long, shard int, __slot long"
    )
    docs = _in_parts(docs, counts)
    rank = F.row_number().over(Window.partitionBy("__cell", "__part").orderBy("__key", F.col(f"`{id_column}`"), "__row")) - 1
    ranked = docs.withColumn("__rank", rank + F.col("__before"))
    placed = ranked.join(F.broadcast(stretches), "__cell").where("__rank BETWEEN __first AND __last")
    return placed.withColumn("slot", F.col("__slot") + F.col("__rank") - F.col("__first")).drop(
        "__cell", "__row", "__part", "__before", "__key", "__rank", "__first", "__last", "__slot"
    )


def _in_parts(docs: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Adds ``__part`` of the cell and ``__before``, the rows in the cell's earlier parts.

    In crowded cells ``__row``, a hash of the whole row, decides on the part,
    and on the order of rows that share an id.
    """
    most = max(CROWDED, 4 * sum(counts.values()) // CELLS)
    parts = [(cell, -(-n // most)) for cell, n in counts.items() if n > most]
    if not parts:
        return docs.withColumns({name: F.lit(0) for name in ("__row", "__part", "__before")})
    spark = docs.sparkSession
    hashed = [F.col(f"`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString()]  # Spark hashes no maps
    docs = docs.join(F.broadcast(spark.createDataFrame(parts, "__cell long, __parts long")), "__cell", "left")
    docs = docs.withColumn("__row", F.when(F.col("__parts").isNotNull(), F.xxhash64(*hashed)))
    docs = docs.withColumn("__part", F.coalesce(F.pmod("__row", "__parts"), F.lit(0))).drop("__parts")
    crowded = docs.where(F.col("__cell").isin([cell for cell, _ in parts]))
    before, offsets = defaultdict(int), []
    for cell, part, n in sorted(crowded.groupBy("__cell", "__part").agg(F.count(F.lit(1))).collect()):
        offsets.append((cell, part, before[cell]))
        before[cell] += n
    offsets = F.broadcast(spark.createDataFrame(offsets, "__cell long, __part long, __before long"))
    return docs.join(offsets, ["__cell", "__part"], "left").fillna(0, ["__before"])
