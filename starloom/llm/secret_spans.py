"""Finds credentials in texts and rates them by what it would take to guess them.

Three patterns name secrets by their form alone.  Other values in a credential
context (``pwd: ...``, ``Authorization: Bearer ...``) count as secrets if
guessing them is expensive, which tells a real key from a placeholder.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .guess_cost import log10_guesses

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_NAME = r"""(?:password|passwd|passphrase|pwd|secret|token|api_?key|access_?key|private_?key|credentials?|bearer)["']?"""
_VALUE = r"""["']?([^\s"'<>,;]{6,})"""
#: Blanks that line up columns are taken as they come and never given back, so long runs cost no more than their length.
_ASSIGNED = re.compile(_NAME + r"[\x20\t]*+[:=][\x20\t]*+" + _VALUE, re.I | re.A)
_SPOKEN = re.compile(_NAME + r"[\x20\t]++" + _VALUE, re.I | re.A)
#: Every text with a match of any pattern above matches this one, which is cheap to test for whole columns.
_ANY = r"(?i:passw|passphrase|pwd|secret|token|api_?key|access_?key|private_?key|credential|bearer)|AKIA|[0-9a-f]{24}"

KINDS = ["assign", "access", "hex", "guess"]
LEAST_GUESSES = 10.0

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("log10_guesses", pa.float64())])
SECRETS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("log10_guesses", T.DoubleType())])
)


def find_secrets(text: str, words: dict[str, int], least_guesses: float = LEAST_GUESSES) -> list[dict]:
    """Spans by start, then kind; offsets count characters, and ends are exclusive."""
    values = [("assign", m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    values += [("access", m.span(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    values += [("hex", m.span(), m[0]) for m in _HEX.finditer(text)]
    found = [(kind, span, log10_guesses(value, words)) for kind, span, value in values]
    rated = lambda matches: [("guess", m.span(1), cost) for m in matches if (cost := log10_guesses(m[1], words)) >= least_guesses]
    assigned = rated(_ASSIGNED.finditer(text))
    ends = {span[1] for _, span, _ in assigned}
    # After a mere blank, most values are the next word of a sentence, or the name of an assignment.
    found += assigned + rated(m for m in _SPOKEN.finditer(text) if re.search(r"\d", m[1]) and m.end(1) not in ends)
    found.sort(key=lambda x: (x[1][0], KINDS.index(x[0])))
    return [{"kind": kind, "start": start, "end": end, "log10_guesses": cost} for kind, (start, end), cost in found]


def secret_spans(docs: DataFrame, words: dict[str, int], text_column: str = "text", *, least_guesses: float = LEAST_GUESSES) -> DataFrame:
    """All rows and columns of ``docs`` with ``secrets``, the credentials in their whole texts.

    ``assign`` spans an assignment to a name like ``token``, ``access`` an
    access key, ``hex`` a long hexadecimal number, and ``guess`` any value in
    a credential context that takes ``10 ** least_guesses`` guesses or more.
    Where only a blank separates name and value, the value must have a digit.
    ``words`` has the guesses that dictionary words take.
    NULL and empty texts have no secrets.  A column named ``secrets`` is
    replaced.
    """
    docs = docs.drop("secrets")
    at = docs.columns.index(text_column)
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maybe = pc.fill_null(pc.match_substring_regex(batch.column(at), _ANY), False).to_pylist()
            found = [find_secrets(batch.column(at)[k].as_py(), shared.value, least_guesses) if hit else [] for k, hit in enumerate(maybe)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(_SPAN))], [*batch.schema.names, "secrets"])

    return docs.mapInArrow(scan, T.StructType([*docs.schema.fields, T.StructField("secrets", SECRETS)]))
