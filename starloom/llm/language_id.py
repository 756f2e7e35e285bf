"""Language identification by prediction by partial matching over bytes.

Each language has counts of which byte follows which context of up to
``LONGEST`` bytes.  A byte that a context has seen costs what its share says.
Otherwise the language pays for an escape and asks the next shorter context.
Statistics are frozen after fitting, so the cost of every byte in every context
is looked up in one table, and a text's code length in each language is exact.
The shortest code names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .bytes_of_text import flat, row_groups, small_batches
from .contexts import EDGE, Contexts, build_contexts, count_contexts, longest_first, read
from .sampling import sample_texts

LONGEST = 4
SAMPLE_BYTES = 8 << 20
STATES = 1 << 14
UNKNOWN = "und"

_LETTER = np.zeros(256, np.int64)
_LETTER[[b for b in range(128) if chr(b).isalpha()]] = 1


@dataclass
class LanguageModel:
    languages: list[str]
    contexts: Contexts
    #: Bits for every language and ``state * width + symbol``.
    bits: np.ndarray


def _escape_costs(contexts: Contexts, counts: np.ndarray) -> np.ndarray:
    """Bits of every symbol after every context, with escapes to shorter contexts."""
    counts = counts.reshape(-1, contexts.width).astype(np.float64)
    levels = list(longest_first(contexts))
    for states, shorter in levels:
        np.add.at(counts, shorter, counts[states])
    total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
    seen = counts / np.maximum(total + kinds, 1)
    escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
    chance = np.where(counts > 0, seen, escape / 256)
    for states, shorter in reversed(levels):
        chance[states] = np.where(counts[states] > 0, seen[states], escape[states] * chance[shorter])
    return -np.log2(chance).astype(np.float32).reshape(-1)


def fit_languages(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", *, sample_bytes: int = SAMPLE_BYTES) -> LanguageModel:
    """Fits a model on a sample of about ``sample_bytes`` of the labelled texts, the same share for each language.

    Rows without a language or text take no part.  If no others are left, the
    model has no languages and finds none.
    """
    samples = sample_texts(labelled.where(F.col(f"`{language_column}`").isNotNull()), id_column, text_column, language_column, sample_bytes)
    if not samples:
        contexts = build_contexts(np.full(1, EDGE, np.uint64), np.ones(1), LONGEST, STATES)
        return LanguageModel([], contexts, np.zeros((0, len(contexts.step)), np.float32))
    found = [count_contexts(*sample, LONGEST) for sample in samples.values()]
    contexts = build_contexts(np.concatenate([k for k, _ in found]), np.concatenate([n for _, n in found]), LONGEST, max(256, STATES // len(samples)))
    counts = [np.bincount(read(contexts, *sample)[0], minlength=len(contexts.step)) for sample in samples.values()]
    return LanguageModel([str(x) for x in samples], contexts, np.stack([_escape_costs(contexts, c) for c in counts]))


def _letters(data: np.ndarray, bounds: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Which rows have a letter of any alphabet."""
    before = np.concatenate([[0], np.cumsum(_LETTER[data[bounds[0] : bounds[-1]]])])
    out = np.diff(before[bounds - bounds[0]]) > 0
    for row in np.flatnonzero(~out & (np.diff(bounds) > 0)):
        out[row] = any(c.isalpha() for c in texts[int(row)].as_py())
    return out


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and ``score``.

    ``score`` is the probability of the language given the whole text, with
    all languages equally likely before.  A text that is NULL or has no letter
    is ``und`` with a score of 0, and so is every text if the model has no
    languages.  Ties go to the first language by name.
    Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index(text_column)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [*model.languages, UNKNOWN]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in small_batches(batches, at):
            data, bounds = flat(batch.column(at))
            best, score = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
            for first, last in row_groups(bounds) if model.languages else ():
                own = bounds[first : last + 1]
                codes, starts = read(model.contexts, data, own)
                bits = np.stack([np.add.reduceat(table[codes], starts, dtype=np.float64) for table in model.bits])
                known = _letters(data, own, batch.column(at).slice(first, last - first))
                best[first:last][known] = bits.argmin(0)[known]
                score[first:last][known] = (1 / np.exp2(np.maximum(bits.min(0) - bits, -1000)).sum(0))[known]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()).take(pa.array(best)), pa.array(score)], [*batch.schema.names, "lang_pred", "score"]
            )

    return docs.mapInArrow(label, T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
