"""Scores texts with a context tree, and with plain word frequencies as a yardstick.

Both need the words of all training texts: the yardstick their numbers, the
tree its contexts within words (see ``word_contexts``).  One table holds both
for each word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.lineage import stored

from .bytes_of_text import AS_WRITTEN, GROUP_BYTES, flat, found_words, row_groups, small_batches, word_hashes
from .likelihood import TextModel
from .word_contexts import bytes_needed, word_gains

#: The most frequent words, which executors look up in memory.  All others are looked up by a join.
FREQUENT_WORDS = 1 << 18


def _count_words(start_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Written forms with their first bytes; those of texts that are not for training count 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0, 4 * GROUP_BYTES):
            training = batch.column(1).to_numpy(zero_copy_only=False)
            data, bounds = flat(batch.column(0))
            written, starts, lengths = found_words(data, bounds, values=AS_WRITTEN)
            words, first, at = np.unique(written, return_index=True, return_inverse=True)
            counts = np.bincount(at, training[np.searchsorted(bounds[1:], starts, "right")], len(words)).astype(np.int64)
            plain = word_hashes(data, bounds)[0][first]
            edges = np.concatenate([[0], np.cumsum(np.minimum(lengths[first], start_bytes))])
            begins = data[np.arange(edges[-1]) + np.repeat(starts[first] - edges[:-1], np.diff(edges))]
            begins = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(begins)])
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(plain.view(np.int64)), begins, pa.array(counts)], ["word", "plain", "start", "n"])

    return count


def score_words(docs: DataFrame, training: DataFrame, model: TextModel, text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` but the text, with its log10 probability under ``model`` and under word frequencies.

    A text is its lower-case words and one end.  ``base_score`` adds up
    log10((c + 1) / (N + V + 1)) over them, where c is how often ``training``
    has the token, N how many tokens it has and V how many different ones.
    Also adds ``n_tokens``, ``n_known`` (tokens with c > 0), ``train_tokens``
    (N) and ``score`` (of ``model``, continued by the contexts within the words
    of ``training``).  NULL counts as an empty text.  Columns of ``docs`` with
    these names are replaced.
    """
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    spark = docs.sparkSession
    tree = spark.sparkContext.broadcast(model)
    text = F.col(f"`{text_column}`")
    texts = training.select(text.alias("text"), F.lit(1).alias("n")).unionByName(docs.select(text.alias("text"), F.lit(0).alias("n")))
    forms = stored(texts.mapInArrow(_count_words(bytes_needed(model)), "word long, plain long, start binary, n long").groupBy("word", "plain", "start").agg(F.sum("n").alias("n")))
    plain = forms.where("n > 0").groupBy("plain").agg(F.sum("n").alias("n"))
    ends = training.count()
    tokens, kinds = plain.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, kinds = tokens + ends, kinds + (ends > 0)
    words = stored(
        forms.select("word", "plain")
        .join(plain, "plain", "left")
        .join(word_gains(forms, tree), "word", "left")
        .select("word", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("gain", F.lit(0.0)).alias("gain"))
    )
    frequent = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    order = np.argsort(frequent["word"].to_numpy())
    shared = spark.sparkContext.broadcast([frequent[name].to_numpy()[order] for name in ("word", "n", "gain")])

    at = docs.columns.index(text_column)
    kept = [k for k in range(len(docs.columns)) if k != at]
    made = ["__row", "n_tokens", "n_known", "__sum", "score", "__rare"]
    end_log = float(np.log10(ends + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, gains = shared.value
        model = tree.value
        row = TaskContext.get().partitionId() << 40
        for batch in small_batches(batches, at):
            data, bounds = flat(batch.column(at))
            scores = model.log10_probability(data, bounds)
            for first, last in row_groups(bounds):
                found, starts = word_hashes(data, bounds[first : last + 1], values=AS_WRITTEN)
                found = found.view(np.int64)
                place = np.minimum(np.searchsorted(known, found), len(known) - 1) if len(known) else np.zeros(len(found), np.int64)
                hit = known[place] == found if len(known) else np.zeros(len(found), bool)
                sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[starts])
                logs, gained = np.zeros(len(found)), np.zeros(len(found))
                logs[hit] = np.log10(counts[place[hit]] + 1)
                gained[hit] = gains[place[hit]]
                in_training = np.zeros(len(found), np.int64)
                in_training[hit] = counts[place[hit]] > 0
                rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(~hit)])[starts].astype(np.int32)), pa.array(found[~hit]))
                n = last - first
                columns = [np.arange(row, row + n), np.diff(starts) + 1, sums(in_training) + (ends > 0), sums(logs) + end_log, scores[first:last] + sums(gained)]
                row += n
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(first, n) for k in kept), *map(pa.array, columns), rare], [*(batch.schema.names[k] for k in kept), *made]
                )

    kinds_of = dict(zip(made, [T.LongType(), T.LongType(), T.LongType(), T.DoubleType(), T.DoubleType(), T.ArrayType(T.LongType())]))
    schema = T.StructType([*(docs.schema.fields[k] for k in kept), *(T.StructField(k, v) for k, v in kinds_of.items())])
    rows = stored(docs.mapInArrow(score, schema))
    rare = (
        rows.select("__row", F.explode("__rare").alias("word"))
        .join(words, "word")
        .groupBy("__row")
        .agg(F.count_if(F.col("n") > 0).alias("__known"), F.sum(F.log10(F.col("n") + 1)).alias("__logs"), F.sum("gain").alias("__gain"))
    )
    zero = F.lit(0)
    return rows.join(rare, "__row", "left").select(
        *(F.col(f"`{docs.columns[k]}`") for k in kept),
        "n_tokens",
        (F.col("n_known") + F.coalesce("__known", zero)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("__sum") + F.coalesce("__logs", zero) - F.col("n_tokens") * F.log10(F.lit(float(tokens + kinds + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("__gain", F.lit(0.0))).alias("score"),
    )
