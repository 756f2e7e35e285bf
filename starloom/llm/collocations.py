"""Finds phrases whose words stand together more often than their parts would by chance.

Texts are kept as blocks of word numbers.  A phrase can only be frequent if all
its parts are, so phrases grow by one word a round: in every block, pairs of
(frequent phrase, next word) are counted; Spark adds up the counts of all
blocks; and the frequent pairs are ranked, which numbers the phrases of the
next round.

Numbers follow frequency, so the frequent pairs lie close together.  A block
cuts the plane of all pairs into square tiles.  Well-filled tiles are counted in
an array with a cell for each pair, the others by sorting.

There are many more pairs than frequent ones.  So the counts travel as
compressed arrays of sorted numbers, dealt by number into parts that fit in a task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators import global_rank, top_k_per_group
from starloom.operators.lineage import stored

from .bytes_of_text import flat, row_groups, small_batches

UNKNOWN_GROUP = "und"
BLOCK_BYTES = 1 << 21
TILE = 256
#: Up to so many frequent phrases of one length are sent to all executors.  Beyond, a join gives each block its own.
SHARED_PHRASES = 1 << 23
#: The text of a word needs the memory of about so many numbers.
_NUMBERS_PER_WORD = 8
#: Counts that are added up at once.
PART = 1 << 21
#: A tile is well filled with one pair for this many cells.
_SPARSE = 16
#: Punctuation and line ends cut a text into pieces; a tab separates words.
_SIGNS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\n" * 10 + b" ")


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed, as most of the memory of a task holds such arrays."""
    raw = numbers.tobytes()
    return len(raw).to_bytes(8, "big") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "big"), codec="zstd"), kind)


def pack_ascending(numbers: np.ndarray) -> bytes:
    """The steps between ``numbers``, first all their lowest bytes, then the next: nearly all but the lowest are 0."""
    return _packed(np.diff(numbers, prepend=0).view(np.uint8).reshape(-1, 8).T)


def unpack_ascending(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(_unpacked(packed, np.uint8).reshape(8, -1).T).view(np.int64).reshape(-1))


def add_up(symbols: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct symbols in ascending order, and the sums of their counts."""
    every = np.concatenate(symbols)
    order = np.argsort(every, kind="stable")
    every = every[order]
    first = np.flatnonzero(np.diff(every, prepend=-1))
    return every[first], np.add.reduceat(np.concatenate(counts)[order], first, dtype=np.int64) if len(first) else np.zeros(0, np.int64)


def _block(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Distinct words of several texts, and for each place the number of its word, or -1 between two pieces."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    gap, nothing = numbers[b"\n"], numbers[b""]
    joined = b" \n ".join(text.lower().translate(_SIGNS).replace(b"\n", b" \n ") for text in texts)
    places = np.fromiter(map(numbers.__getitem__, joined.split(b" ")), np.int32)
    places = places[places != nothing]
    return list(numbers)[2:], np.where(places == gap, -1, places - 2).astype(np.int32)


def _numbered_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # A block's number tells its task and its place there, so a repeated task gives the same ones.
    number = count(TaskContext.get().partitionId() << 33)
    for batch in small_batches(batches, 1):
        data, bounds = flat(batch.column(1))
        groups = batch.column(0).to_pylist()
        for first, last in row_groups(bounds, BLOCK_BYTES):
            for group in sorted(set(groups[first:last])):
                texts = [data[bounds[k] : bounds[k + 1]].tobytes() for k in range(first, last) if groups[k] == group]
                words, places = _block(texts)
                if words:
                    counts = np.bincount(places[places >= 0], minlength=len(words))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([next(number)]), pa.array([group]), pa.array([words], pa.list_(pa.binary())).cast(pa.list_(pa.string())), pa.array([counts]), pa.array([_packed(places)])],
                        ["block", "group", "symbols", "counts", "places"],
                    )


def count_pairs(left: np.ndarray, right: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs as ``left * width + right``, and their counts."""
    tiles = left // TILE * (width // TILE + 1) + right // TILE
    order = np.argsort(tiles, kind="stable")
    edges = np.flatnonzero(np.diff(tiles[order], prepend=-1, append=-1))
    full = np.diff(edges) * _SPARSE >= TILE * TILE
    codes, counts = [], []
    for a, b in zip(edges[:-1][full], edges[1:][full]):
        own = order[a:b]
        filled = np.bincount(left[own] % TILE * TILE + right[own] % TILE)
        used = np.flatnonzero(filled)
        corner = left[own[0]] // TILE * TILE * width + right[own[0]] // TILE * TILE
        codes.append(corner + used // TILE * width + used % TILE)
        counts.append(filled[used])
    rest = order[np.repeat(~full, np.diff(edges))]
    sparse, n = np.unique(left[rest] * width + right[rest], return_counts=True)
    return np.concatenate([*codes, sparse]), np.concatenate([*counts, n])


def _ranks(values: np.ndarray, known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The id that ``known``, sorted values and their ids, gives for each value, or -1."""
    given, ids = known
    if not len(given):
        return np.full(len(values), -1, np.int64)
    at = np.minimum(np.searchsorted(given, values), len(given) - 1)
    return np.where(given[at] == values, ids[at], -1)


def _sorted(values: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(values)
    return values[order], ids[order]


def _word_ranks(row: dict[str, pa.Scalar], words: dict[str, tuple[pa.Array, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Places in a block's list of words, and their ranks among the frequent ``words`` of its group."""
    frequent, ids = words.get(row["group"].as_py(), (pa.array([], pa.string()), np.zeros(0, np.int64)))
    found = pc.index_in(row["symbols"].values, frequent).to_numpy(zero_copy_only=False)
    at = np.flatnonzero(~np.isnan(found))
    return at, ids[found[at].astype(np.int64)]


_BLOCKS = pa.schema([("block", pa.int64()), ("symbols", pa.binary()), ("counts", pa.binary()), ("places", pa.binary()), ("words", pa.binary())])
_BLOCK_COLUMNS = "block long, symbols binary, counts binary, places binary, words binary"


def _extended(row: dict[str, pa.Scalar], known: tuple[np.ndarray, np.ndarray], length: int, width: int) -> pa.RecordBatch | None:
    """Counts, in one block of texts, the phrases with one word more than ``length``.

    ``known`` has the frequent phrases of ``length`` words and their ranks.
    From the second round on, a place has the rank of the phrase of
    ``length - 1`` words that begins there, and the rank of its own word.
    """
    shorter, words = (_unpacked(row[c].as_py()) if row[c].is_valid else None for c in ("places", "words"))
    if length > 1:
        shorter, own = (words if shorter is None else shorter)[: 1 - length].astype(np.int64), words[length - 1 :]
        shorter = np.where((shorter >= 0) & (own >= 0), shorter * width + own, -1)
    phrases = _ranks(shorter, known)
    words = phrases if length == 1 else words
    at = np.flatnonzero((phrases[:-1] >= 0) & (phrases[1:] >= 0) & (words[length : length + len(phrases) - 1] >= 0))
    if not len(at):
        return None
    symbols, counts = _sorted(*count_pairs(phrases[at].astype(np.int64), words[at + length].astype(np.int64), width))
    begins, needed = np.full((2, len(words)), -1, np.int32)
    needed[at + length] = words[at + length]
    if length == 1:
        needed[at] = words[at]
    else:
        begins[at] = phrases[at]
    values = [row["block"].as_py(), pack_ascending(symbols), _packed(counts.astype(np.int32)), None if length == 1 else _packed(begins), _packed(needed)]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _BLOCKS)], schema=_BLOCKS)


def _rows(table: pa.Table | pa.RecordBatch) -> Iterator[dict[str, pa.Scalar]]:
    for k in range(table.num_rows):
        yield {name: table.column(name)[k] for name in table.schema.names}


def _longer_phrases(blocks: DataFrame, ranked: DataFrame, length: int, width: int, numbers: Callable[[], DataFrame]) -> DataFrame:
    """``blocks`` with the phrases of one word more than those in ``ranked``.

    ``numbers`` gives, for each block, the ``value`` and ``id`` of its own
    phrases.  It is only used where ``ranked`` is too long for every executor.
    """
    if ranked.count() <= SHARED_PHRASES // (_NUMBERS_PER_WORD if length == 1 else 1):
        shared = _shared_ranks(ranked, length)

        def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in _rows(batch):
                    found = _extended(row, _word_ranks(row, shared.value) if length == 1 else shared.value, length, width)
                    if found is not None:
                        yield found
                    pa.default_memory_pool().release_unused()

        columns = ["block", "places", "words", *(["group", "symbols"] if length == 1 else [])]
        return _stored(blocks.select(*columns).mapInArrow(extend, _BLOCK_COLUMNS))

    def extend_one(block: pa.Table, own: pa.Table) -> pa.Table:
        known = _sorted(own["value"].to_numpy(), own["id"].to_numpy())
        found = [_extended(row, known, length, width) for row in _rows(block)] if own.num_rows else []
        return pa.Table.from_batches([x for x in found if x is not None], _BLOCKS)

    # Only one block with its own phrases is in memory at a time.
    pairs = blocks.select("block", "places", "words").groupBy("block").cogroup(numbers().groupBy("own_block"))
    return _stored(pairs.applyInArrow(extend_one, _BLOCK_COLUMNS))


def _stored(blocks: DataFrame) -> DataFrame:
    return stored(blocks, compression="zstd")


def _ranked(sums: DataFrame, keys: list[str]) -> DataFrame:
    """``sums`` with an ``id`` from 0, the most frequent first."""
    return stored(global_rank(sums, [F.desc("n"), *keys], "id").withColumn("id", F.col("id") - 1))


def _phrase_counts(blocks: DataFrame, least_count: int, parts: int) -> DataFrame:
    """``(symbol, n)`` for the phrases that all ``blocks`` together have often enough."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, counts = [], []

        def dealt() -> pa.RecordBatch:
            every, n = add_up(symbols, counts)
            symbols.clear(), counts.clear()
            part = every % parts
            order = np.argsort(part, kind="stable")
            edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=parts))
            own = [order[a:b] for a, b in zip(edges[:-1], edges[1:])]
            columns = [[int(part[x[0]]) for x in own], [pack_ascending(every[x]) for x in own], [_packed(n[x]) for x in own]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()))], ["part", "symbols", "counts"])

        for batch in batches:
            for row in _rows(batch):
                symbols.append(unpack_ascending(row["symbols"].as_py()))
                counts.append(_unpacked(row["counts"].as_py()))
                if sum(map(len, symbols)) >= PART:
                    yield dealt()
        if symbols:
            yield dealt()

    def total(part: pa.Table) -> pa.Table:
        symbols, n = add_up([unpack_ascending(x.as_py()) for x in part["symbols"]], [_unpacked(x.as_py(), np.int64) for x in part["counts"]])
        often = n >= least_count
        return pa.table({"symbol": symbols[often], "n": n[often]})

    return blocks.select("symbols", "counts").mapInArrow(deal, "part long, symbols binary, counts binary").groupBy("part").applyInArrow(total, "symbol long, n long")


def _own_words(blocks: DataFrame, ranked: DataFrame) -> DataFrame:
    """The places of frequent words in each block's list, and their ranks."""
    symbols = blocks.select("block", "group", F.posexplode("symbols").alias("value", "symbol"))
    return symbols.join(ranked, ["group", "symbol"]).select(F.col("block").alias("own_block"), F.col("value").cast("long").alias("value"), "id")


def _own_phrases(blocks: DataFrame, ranked: DataFrame) -> DataFrame:
    """The frequent phrases that each block has, and their ranks."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                symbols = unpack_ascending(row["symbols"].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(symbols), row["block"].as_py())), pa.array(symbols)], ["block", "symbol"])

    symbols = blocks.select("block", "symbols").mapInArrow(unpack, "block long, symbol long")
    return symbols.join(ranked, "symbol").select(F.col("block").alias("own_block"), F.col("symbol").alias("value"), "id")


def _shared_ranks(ranked: DataFrame, length: int):
    """The ranks of all frequent phrases for every executor."""
    rows = ranked.drop("n").toArrow()
    ids = rows["id"].to_numpy().astype(np.int32)
    if length > 1:
        return ranked.sparkSession.sparkContext.broadcast(_sorted(rows["symbol"].to_numpy(), ids))
    groups = rows["group"].to_numpy()
    own = {group: np.flatnonzero(groups == group) for group in set(groups)}
    return ranked.sparkSession.sparkContext.broadcast({group: (rows["symbol"].take(at).combine_chunks(), ids[at]) for group, at in own.items()})


def frequent_phrases(docs: DataFrame, text_column: str, group_column: str, *, least_count: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """All words and phrases with at least ``least_count`` occurrences in their group, and the words of each group.

    The first table is ``(group, phrase, length, n)`` with the words joined by
    a space, the second ``(group, total)``.
    """
    group = F.coalesce(F.col(f"`{group_column}`").cast("string"), F.lit(UNKNOWN_GROUP))
    texts = docs.select(group.alias("group"), F.col(f"`{text_column}`").alias("text")).where("text <> ''")
    blocks = _stored(texts.mapInArrow(_numbered_texts, "block long, group string, symbols array<string>, counts array<long>, places binary"))
    blocks = blocks.withColumn("words", F.lit(None).cast("binary"))
    totals = blocks.groupBy("group").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total"))
    symbols = blocks.select("group", F.explode(F.arrays_zip("symbols", "counts")).alias("x")).select("group", F.col("x.symbols").alias("symbol"), F.col("x.counts").alias("count"))
    sums = symbols.groupBy("group", "symbol").agg(F.sum("count").alias("n")).where(F.col("n") >= least_count)
    words = _ranked(sums, ["group", "symbol"])
    width = max(words.count(), 1)
    # No block has more phrases of one length than words.
    parts = 1 + (totals.agg(F.sum("total")).first()[0] or 0) // PART
    last_words = words.select(F.col("id").alias("word"), F.col("symbol").alias("last"))
    phrases = words.select("id", "group", F.col("symbol").alias("phrase"), F.lit(1).alias("length"), "n")
    out = phrases.drop("id")
    pairs = words
    for length in range(1, longest):
        own = _own_words if length == 1 else _own_phrases
        blocks = _longer_phrases(blocks, pairs, length, width, lambda: own(blocks, pairs))
        pairs = _ranked(_phrase_counts(blocks, least_count, parts), ["symbol"])
        if pairs.isEmpty():
            break
        split = pairs.select("id", "n", F.expr(f"symbol div {width}").alias("first"), (F.col("symbol") % width).alias("word"))
        firsts = phrases.select(F.col("id").alias("first"), "group", "phrase")
        longer = split.join(firsts, "first").join(last_words, "word")
        phrases = stored(longer.select("id", "group", F.concat_ws(" ", "phrase", "last").alias("phrase"), F.lit(length + 1).alias("length"), "n"))
        out = out.unionByName(phrases.drop("id"))
    return out, totals


def _parts(start, length, name: str):
    return F.array_join(F.slice("words", start, length), " ").alias(name)


def collocations(docs: DataFrame, text_column: str = "text", group_column: str = "lang", *, least_count: int = 100, longest: int = 5, first: int = 2000) -> DataFrame:
    """The ``first`` phrases of each group by score: ``(group, rank, phrase, a, l, r, n, score)``.

    Words are what blanks and tabs separate within pieces, and pieces what
    line ends and ``.,;:!?`` separate; only A-Z become lower case.  ``a``
    counts the phrase, which may overlap itself, and ``n`` all words of the
    group.  A phrase of two to ``longest`` words with ``a >= least_count`` is
    cut in two where ``score``, the whole part of ``1000 * a * n / (l * r)``,
    is lowest (the first such place); ``l`` and ``r`` count the two parts.  A
    phrase that never stands outside one longer phrase is left out.  Ties go to
    the higher ``a``, then by the bytes of the phrase.

    NULL and empty texts have no words, and a NULL group counts as ``und``.
    Repeated rows count each time.  An empty table gives an empty one.
    """
    known, totals = frequent_phrases(docs, text_column, group_column, least_count=least_count, longest=longest)
    known = stored(known)
    phrases = known.where("length > 1").withColumn("words", F.split("phrase", " "))
    lengths = F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size")
    inner = phrases.where("length > 2").select("group", "words", "length", "n", lengths)
    inner = inner.select("group", "words", "n", "size", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("start"))
    # A phrase occurs at least as often as any longer one around it.
    around = inner.groupBy("group", _parts(F.col("start"), F.col("size"), "phrase")).agg(F.max("n").alias("n"))
    free = phrases.join(around, ["group", "phrase", "n"], "left_anti")
    cuts = free.select("group", "phrase", "n", "length", "words", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cuts = cuts.select("group", "phrase", F.col("n").alias("a"), "cut", _parts(F.lit(1), F.col("cut"), "left"), _parts(F.col("cut") + 1, F.col("length") - F.col("cut"), "right"))
    counts = lambda part, name: known.select("group", F.col("phrase").alias(part), F.col("n").alias(name))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    scored = cuts.join(counts("left", "l"), ["group", "left"]).join(counts("right", "r"), ["group", "right"]).join(totals, "group")
    scored = scored.withColumns({"above": (exact("a") * exact("total")).cast("decimal(34,0)") * F.lit(1000).cast("decimal(4,0)"), "below": exact("l") * exact("r")})
    lowest = scored.groupBy("group", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("x"))
    best = lowest.select("group", "phrase", "a", "x.l", "x.r", "n", "x.score")
    ranked = top_k_per_group(best, ["group"], first, [F.desc("score"), F.desc("a"), F.asc("phrase")])
    return ranked.select("group", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
