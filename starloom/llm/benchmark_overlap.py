"""Finds passages of benchmark items in documents with one Aho-Corasick automaton.

Texts are normalised to lower-case words with one space between them.  The
automaton holds every window of ``window`` consecutive words of every item, so
one scan of a document finds all of them, however many items there are.  Word
positions lead back to offsets in the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .bytes_of_text import ALPHANUMERIC, small_batches

#: Benchmark text in one automaton, which takes some hundred times as much memory.  A larger benchmark
#: is dealt over several, and a task holds one of them at a time.
AUTOMATON_BYTES = 512 << 10

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMAL = bytes(ord(chr(b).lower()) if b < 128 and ALPHANUMERIC[b] else b if b >= 128 else 32 for b in range(256))

RESULT = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    ]
)


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMAL).split()


def automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton | None:
    """Windows of the items' words, each with its length and the items that have it."""
    owners: dict[bytes, set[str]] = defaultdict(set)
    for item, text in items:
        words = _words(text)
        for k in range(max(1, len(words) - window + 1) if words else 0):
            owners[b" ".join(words[k : k + window])].add(item)
    if not owners:
        return None
    out = ahocorasick.Automaton()
    for phrase, own in owners.items():
        out.add_word(f" {phrase.decode()} ", (phrase.count(b" ") + 1, own))
    out.make_automaton()
    return out


def _passages(text: str, hits: list[tuple[int, tuple[int, set[str]]]], normal: str) -> tuple[int, list[str], list[dict]]:
    """Words inside any hit, the items hit, and the stretches of the original text."""
    spaces = np.flatnonzero(np.frombuffer(normal.encode("utf-32-le"), np.uint32) == 32)
    after = np.searchsorted(spaces, [end for end, _ in hits])  # words before the closing space
    change = np.zeros(len(spaces), np.int64)
    np.add.at(change, after - [n for _, (n, _) in hits], 1)
    np.add.at(change, after, -1)
    hit = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
    offsets = [m.span() for m in _WORD.finditer(text)]
    spans = [{"start": offsets[a][0], "end": offsets[b - 1][1]} for a, b in zip(edges[::2], edges[1::2])]
    return int(hit.sum()), sorted(set().union(*(own for _, (_, own) in hits))), spans


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    *,
    window: int = 10,
) -> DataFrame:
    """All rows and columns of ``docs`` with the benchmark passages they contain.

    Adds ``n_words``, ``n_hit`` (words inside a passage), ``items`` (sorted ids
    of the items with a passage) and ``spans`` (offsets of the passages in the
    original text, end exclusive).  An item of fewer than ``window`` words is
    one passage as a whole.  NULL and empty texts have no words and no
    passages; items without an id are skipped, and repeated ones count once.
    Columns of ``docs`` with the names above are replaced.
    """
    docs = docs.drop(*RESULT.names)
    known = benchmark.select(F.col(f"`{item_column}`").cast("string").alias("item"), F.col(f"`{item_text_column}`").alias("text")).dropna().distinct()
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // AUTOMATON_BYTES
    spark = docs.sparkSession
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    shared = [spark.sparkContext.broadcast([tuple(r) for r in known.where(part == k).collect()]) for k in range(parts)]
    at = docs.columns.index(text_column)

    kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only = automaton(shared[0].value, window) if parts == 1 else None
        for part in small_batches(batches, at):
            texts = [x.as_py() or "" for x in part.column(at)]
            normal = [f" {b' '.join(_words(x)).decode()} " for x in texts]
            hits = [[] for _ in texts]
            for k in range(parts):
                finder = only or automaton(shared[k].value, window)
                for own, x in zip(hits, normal if finder else []):
                    own.extend(finder.iter(x))
            counts = [x.count(" ") - 1 if len(x) > 2 else 0 for x in normal]
            found = [(c, *(_passages(x, h, n) if h else (0, [], []))) for x, c, h, n in zip(texts, counts, hits, normal)]
            made = [pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*part.columns, *made], [*part.schema.names, *RESULT.names])

    return docs.mapInArrow(scan, T.StructType([*docs.schema.fields, *RESULT.fields]))
