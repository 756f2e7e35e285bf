"""Near-duplicate documents by min-max hashing, with every link confirmed on whole texts.

1. Each text becomes its set of word shingles.  Under each of ``permutations``
   hash functions both the smallest and the largest value are kept: two
   signature values for one evaluation, each equal in two sets with a
   probability of their Jaccard similarity.
2. Three functions (six values) make a band.  Sets that agree in a band share
   a bucket.  With 50 bands, two sets of similarity 0.8 meet in one with a
   probability of 1 - 2.5e-7, and sets below 0.4 hardly ever.
3. Documents with equal sets count as one.  Buckets tie the rest into
   families of candidates, as links to the bucket's smallest id.
4. Within a family, the exact similarity of every pair comes from products of
   0/1 shingle matrices.  A large family is cut into blocks, and each pair of
   blocks is a task of its own, so memory is bounded at any family size.
   Only a spanning forest of the confirmed links leaves a task, never all pairs.
5. The components of the confirmed links are the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators import connected_components
from starloom.operators.lineage import stored

from . import bytes_of_text as text_bytes

FUNCTIONS_PER_BAND = 3
BANDS = 50
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 500_000
MATRIX_COLUMNS = 4096


def _distinct_per_row(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each row, and their new bounds."""
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return (np.concatenate(sets) if sets else shingles), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def _set_keys(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit number for each non-empty set, equal for equal sets."""
    return text_bytes.mix(np.add.reduceat(text_bytes.mix(sets + np.uint64(1)), bounds[:-1]) + np.diff(bounds).astype(np.uint64))


def _signatures(width: int, bands: int):
    rng = np.random.default_rng(7)
    n = bands * FUNCTIONS_PER_BAND
    flips = rng.integers(1, 2**63, n, dtype=np.uint64)
    factors = rng.integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_bytes.small_batches(batches, 1):
            data, bounds = text_bytes.flat(batch.column(1))
            for first, last in text_bytes.row_groups(bounds):
                words, at = text_bytes.word_hashes(data, bounds[first : last + 1])
                sets, at = _distinct_per_row(*text_bytes.shingle_hashes(words, at, width))
                sizes = np.diff(at)
                full = np.flatnonzero(sizes)
                keys = np.zeros(last - first, np.uint64)
                out = np.zeros((last - first, bands), np.uint64)
                if len(full):
                    starts = at[full]
                    keys[full] = _set_keys(sets, np.append(starts, len(sets)))
                    for k in range(n):
                        values = (sets ^ flips[k]) * factors[k]
                        band = k // FUNCTIONS_PER_BAND
                        for extreme in (np.minimum, np.maximum):
                            out[full, band] = text_bytes.mix(out[full, band] + extreme.reduceat(values, starts) + np.uint64(band + 1))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))]).astype(np.int32)), pa.array(out[full].reshape(-1).view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(sizes), pa.array(keys.view(np.int64)), lists], ["id", "n_shingles", "set_key", "bands"]
                )

    return rows


def _overlaps(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    order = np.argsort(sets, kind="stable")
    owner, values = owner[order], sets[order]
    column = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    shared = np.bincount(column)[column] > 1 if len(values) else np.zeros(0, bool)
    owner, column = owner[shared], column[shared]
    out = np.zeros((n, n))
    if len(column):
        column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]]))
        for start in range(0, int(column[-1]) + 1, MATRIX_COLUMNS):
            a, b = np.searchsorted(column, [start, start + MATRIX_COLUMNS])
            block = np.zeros((n, int(column[b - 1]) - start + 1), np.float32)
            block[owner[a:b], column[a:b] - start] = 1
            out += block @ block.T
    return out


def _forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of a symmetric link matrix that is not the first of its component, with that first node."""
    low = np.arange(len(linked))
    while True:
        step = np.minimum(low, np.where(linked, low[None, :], len(linked)).min(1, initial=len(linked)))
        step = step[step]
        if (step == low).all():
            nodes = np.flatnonzero(low != np.arange(len(low)))
            return nodes, low[nodes]
        low = step


def _confirmed(width: int, percent: int):
    """Exact links among the documents of one pair of blocks."""

    def links(group: pa.Table) -> pa.Table:
        data, bounds = text_bytes.flat(group["text"])
        sets, at = _distinct_per_row(*text_bytes.shingle_hashes(*text_bytes.word_hashes(data, bounds), width))
        keys = group["set_key"].to_numpy().view(np.uint64)
        sizes = np.diff(at)
        full = np.flatnonzero(sizes)
        own = np.zeros(len(keys), bool)  # false where another text of the same id was joined
        if len(full):
            own[full] = _set_keys(sets, np.append(at[full], len(sets))) == keys[full]
        both = _overlaps(sets, at)
        linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
        linked &= own[:, None] & own[None, :]
        a, b = _forest(linked)
        ids = group["id"].combine_chunks()
        return pa.Table.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], ["a", "b"])

    return links


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, width: int = 5, percent: int = 80, bands: int = BANDS
) -> DataFrame:
    """Groups documents whose sets of ``width``-word shingles overlap by ``percent`` or more.

    Returns one row for each input row: the id, ``n_shingles`` (size of its
    set), ``component_id`` (smallest id reachable over links, itself included)
    and ``kept`` (whether it has that id).  A text of fewer words than
    ``width`` has one shingle, its whole sequence.  A NULL, empty or wordless
    text has none and links with nothing.  Rows that share an id are one
    document.  A row without an id links with nothing and is kept.  Other
    columns are ignored.
    """
    docs = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    id_type = docs.schema["id"].dataType
    signed = T.StructType(
        [T.StructField("id", id_type), T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))]
    )
    rows = stored(docs.mapInArrow(_signatures(width, bands), signed))

    named = rows.where("n_shingles > 0 AND id IS NOT NULL")
    copies = stored(named.groupBy("set_key").agg(F.min("id").alias("id"), F.max("n_shingles").alias("n_shingles")))
    banded = named.join(copies.select("set_key", "id"), ["set_key", "id"]).select("id", F.posexplode("bands").alias("band", "bucket"))
    shared = banded.groupBy("band", "bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    candidates = banded.join(shared, ["band", "bucket"]).where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    members = connected_components(candidates).join(copies, "id")

    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES))
    members = members.join(members.groupBy("component").agg(blocks.alias("blocks")), "component")
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = members.join(docs, "id").select("id", "set_key", "text", "component", own.alias("own"), other.alias("other"))
    tasks = pairs.groupBy("component", F.least("own", "other").alias("block"), F.greatest("own", "other").alias("with_block"))
    link = T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)])
    groups = connected_components(tasks.applyInArrow(_confirmed(width, percent), link))

    per_set = copies.join(groups, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    out = rows.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key")).join(per_set, "set_key", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return out.select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )
