"""Groups spelling variants: words that differ by one character from a much more frequent word.

A permuterm index holds every rotation of a word and an end mark.  If two words
differ in one character, then some rotation of each ends with it, and all before
it is the same.  So the rotations are sorted by everything but their last
character, and neighbours stand side by side:

* a replaced character: both words have the same rotation up to the last character;
* an inserted one: that part of the longer word is a whole rotation of the shorter.

Rotations are sorted by a digest that is rolled on from one rotation to the
next, so a very long word needs no more room for each than a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators import global_rank
from starloom.operators.lineage import stored

#: Letters of Western European languages; the signs for multiplication and division lie among them.
WORD = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_MODULUS = 2**127 - 1
_BASE = 0x5DEECE66D2B79F3A1C6EF372FE94F82B
_END_MARK = 0x110000  # beyond every character
_BATCH = 50_000

#: What a row of the index stands for.
_WHOLE, _FIRST_OF_RUN, _LATER_OF_RUN = 0, 1, 2


def words_of(text: Column) -> Column:
    """The words of a text as an array; only A-Z become lower case, and NULL has none."""
    found = F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(WORD), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def rotations(word: str) -> Iterator[tuple[int, int]]:
    """Digests of all rotations of ``word`` and its end mark, and of each without the character it would end with.

    Of equal characters in a row, any may be the inserted one, with the same
    result.  Only the first counts, so two words meet once.
    """
    top = pow(_BASE, len(word), _MODULUS)
    rolled = 0
    for c in (*map(ord, word), _END_MARK):
        rolled = (rolled * _BASE + c) % _MODULUS
    before = None
    for c in map(ord, word):
        yield rolled, _WHOLE
        rest = (rolled - c * top) % _MODULUS
        yield rest, _LATER_OF_RUN if c == before else _FIRST_OF_RUN
        rolled, before = (rest * _BASE + c) % _MODULUS, c
    yield rolled, _WHOLE


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def packed() -> pa.RecordBatch:
        columns = [pa.array(digests, pa.binary()), pa.array(kinds, pa.int32()), pa.array(ranks, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["digest", "kind", "rank"])

    digests, kinds, ranks = [], [], []
    for batch in batches:
        for word, rank in zip(*(column.to_pylist() for column in batch.columns)):
            for digest, kind in rotations(word):
                digests.append(digest.to_bytes(16, "big"))
                kinds.append(kind)
                ranks.append(rank)
                if len(ranks) == _BATCH:
                    yield packed()
                    digests, kinds, ranks = [], [], []
    yield packed()


def near_words(words: DataFrame) -> DataFrame:
    """``(rank, n_near, best)`` of every word of ``words(word, rank)`` with near words: how many, and their lowest rank.

    The words must be distinct.  A group of rotations has one word for each
    character that can stand in one place, and is scanned in order.
    """
    index = words.select("word", "rank").mapInArrow(_index, "digest binary, kind int, rank long")
    group = Window.partitionBy("digest")
    among = lambda kinds, value="rank": F.when(F.col("kind").isin(*kinds), F.col(value))
    replaced, inserted = [_FIRST_OF_RUN, _LATER_OF_RUN], [_FIRST_OF_RUN]
    in_order = group.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scanned = index.select(
        "rank",
        "kind",
        F.min(among([_WHOLE])).over(group).alias("shorter"),
        F.count(among(inserted)).over(group).alias("n_longer"),
        F.min(among(inserted)).over(group).alias("longer"),
        F.count(among(replaced)).over(group).alias("n_equal"),
        F.min(among(replaced)).over(group).alias("first"),
        F.nth_value(among(replaced), 2, ignoreNulls=True).over(in_order).alias("second"),
    )
    other = F.when(F.col("first") == F.col("rank"), F.col("second")).otherwise(F.col("first"))
    shorter = F.when(F.col("kind") == _FIRST_OF_RUN, F.col("shorter"))
    whole = F.col("kind") == _WHOLE
    found = scanned.select(
        "rank",
        F.when(whole, F.col("n_longer")).otherwise(F.col("n_equal") - 1 + shorter.isNotNull().cast("int")).alias("n_near"),
        F.when(whole, F.col("longer")).otherwise(F.least(other, shorter)).alias("best"),
    )
    return found.where("n_near > 0").groupBy("rank").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(rank, root)`` for ``forms(rank, up)``, following each word upwards to the end.

    Each round doubles the steps taken.  A form is at least twice as frequent,
    so no chain is longer than the logarithm of the highest count.
    """
    moved = True
    while moved:
        ahead = forms.select(F.col("rank").alias("up"), F.col("up").alias("further"))
        forms = stored(forms.join(ahead, "up", "left").select("rank", F.coalesce("further", "up").alias("up"), F.col("further").isNotNull().alias("moved")))
        moved = not forms.where("moved").isEmpty()
        forms = forms.drop("moved")
    return forms.withColumnRenamed("up", "root")


def spelling_variants(words: DataFrame, word_column: str = "word", *, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every distinct word of ``words``, which has one row per occurrence.

    Words shorter than ``least_length`` characters or with fewer than
    ``least_count`` occurrences take no part; nor does NULL.  Two words are
    near if one inserted, deleted or replaced character makes them equal.
    ``form`` is the most frequent near word (of equals, the first by code
    point) if it is at least twice as frequent, else NULL.  ``root`` is the
    last word reached by following forms.  ``n`` and ``form_n`` count
    occurrences, and ``n_near`` near words.  An empty table gives an empty one.
    """
    word = F.col(f"`{word_column}`")
    counts = words.select(word.alias("word")).where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # The most frequent word comes first, so the best of several words is the one with the lowest rank.
    ranked = stored(global_rank(counts.where(F.col("n") >= least_count), [F.desc("n"), F.asc("word")]))
    near = ranked.join(near_words(ranked), "rank", "left")
    best = ranked.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = near.join(best, "best", "left")
    more = F.col("form_n") >= 2 * F.col("n")
    near = stored(near.select("rank", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *[F.when(more, F.col(c)).alias(c) for c in ("best", "form", "form_n")]))
    roots = _roots(near.where("best IS NOT NULL").select("rank", F.col("best").alias("up")))
    named = roots.join(ranked.select(F.col("rank").alias("root"), F.col("word").alias("root_word")), "root").select("rank", "root_word")
    out = near.join(named, "rank", "left")
    return out.select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
