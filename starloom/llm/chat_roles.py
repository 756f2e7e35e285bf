"""Recovers who speaks in chat transcripts, line by line, and renders the turns in one format.

Transcripts mark speakers in many ways, and not always.  A hidden Markov model
has two states for each role, a turn's first line and its other lines.  It sees
a few features of every line: a speaker marker and its kind, a question mark,
shortness.  Viterbi's algorithm finds the most likely states of a conversation.

Lines are dealt into sorted parts of bounded size.  A conversation that spans
several parts is decoded exactly all the same: each part is summed up by the
best score between any two states, these summaries are chained, and every part
is then decoded between the scores that reach it from both sides.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.lineage import stored


ROLES = ["system", "user", "assistant"]
#: Names under which transcripts introduce each role.
SPEAKERS = {"system": "system|context|instructions?", "user": "user|human|customer|question|q|prompt|me", "assistant": "assistant|ai|bot|model|answer|a|agent|response"}
PART_LINES = 20_000
FEATURES = 16
STATES = 2 * len(ROLES)

_MARKERS = [re.compile(rf"\s*(?:(?:\*\*|\[)?(?:{names})(?:\*\*|\])?\s*:(?:\*\*)?|#+\s*(?:{names})\s*:?\s*$|<\|(?:{names})\|>)\s*", re.I) for names in SPEAKERS.values()]


@dataclass
class RoleModel:
    """Log probabilities: of the first line's state, of the next state, and of each state's features."""

    first: np.ndarray
    after: np.ndarray
    seen: np.ndarray


def _features(lines: list[str]) -> tuple[np.ndarray, list[str]]:
    """A number for each line's features, and the line without its marker."""
    numbers, plain = np.zeros(len(lines), np.int64), []
    for k, line in enumerate(lines):
        kind = 0
        for role, marker in enumerate(_MARKERS, 1):
            if found := marker.match(line):
                kind, line = role, line[found.end() :]
                break
        numbers[k] = kind * 4 + line.rstrip().endswith("?") * 2 + (len(line) < 40)
        plain.append(line)
    return numbers, plain


def _runs(conversations: list) -> list[tuple[int, int]]:
    """Stretches of equal values."""
    cuts = [k for k in range(1, len(conversations)) if conversations[k] != conversations[k - 1]]
    return list(zip([0, *cuts], [*cuts, len(conversations)]))


def _parts(lines: DataFrame, conversation: str, position: str, text: str, *more: str) -> DataFrame:
    """Lines in order, numbered by parts of about ``PART_LINES``."""
    named = lines.select(
        F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{position}`").alias("position"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("line"), *more
    )
    order = [F.col(k).asc_nulls_last() for k in ("conversation", "position", "line")]
    return stored(named.repartitionByRange(1 + lines.count() // PART_LINES, *order).withColumn("part", F.spark_partition_id()))


def _ordered(group: pa.Table) -> pa.Table:
    return group.sort_by([(k, "ascending") for k in ("conversation", "position", "line")])


def fit_roles(lines: DataFrame, conversation: str = "conv_id", position: str = "position", text: str = "line", role: str = "role", begins: str = "begins") -> RoleModel:
    """Counts states and features in labelled lines; ``begins`` marks the first line of a turn.

    Lines with another role or none are skipped.  Every count starts at 1, so
    a model can also be had from an empty table.
    """

    def count(group: pa.Table) -> pa.Table:
        group = _ordered(group)
        features, _ = _features(group["line"].to_pylist())
        states = np.array([2 * ROLES.index(r) + (not b) for r, b in zip(group["role"].to_pylist(), group["begins"].to_pylist())])
        codes = [STATES + STATES**2 + states * FEATURES + features]
        for a, b in _runs(group["conversation"].to_pylist()):
            codes += [states[a : a + 1], STATES + states[a : b - 1] * STATES + states[a + 1 : b]]
        code, n = np.unique(np.concatenate(codes), return_counts=True)
        return pa.table({"code": code, "n": n})

    known = _parts(lines.where(F.col(f"`{role}`").isin(ROLES)), conversation, position, text, F.col(f"`{role}`").alias("role"), F.coalesce(F.col(f"`{begins}`"), F.lit(False)).alias("begins"))
    total = np.ones(STATES + STATES**2 + STATES * FEATURES)
    for code, n in known.groupBy("part").applyInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n")).collect():
        total[code] += n
    first, after, seen = np.split(total, [STATES, STATES + STATES**2])
    share = lambda x: np.log(x / x.sum(-1, keepdims=True))
    return RoleModel(share(first), share(after.reshape(STATES, STATES)), share(seen.reshape(STATES, FEATURES)))


def _decode(model: RoleModel, seen: np.ndarray, entry: np.ndarray, leave: np.ndarray) -> np.ndarray:
    """Most likely states, given the scores of the states before the first line's features and after the last line."""
    back = np.zeros((len(seen), STATES), np.int64)
    score = entry + seen[0]
    for k in range(1, len(seen)):
        ways = score[:, None] + model.after
        back[k] = ways.argmax(0)
        score = ways.max(0) + seen[k]
    states = np.zeros(len(seen), np.int64)
    states[-1] = (score + leave).argmax()
    for k in range(len(seen) - 1, 0, -1):
        states[k - 1] = back[k, states[k]]
    return states


def recover_roles(lines: DataFrame, model: RoleModel, conversation: str = "conv_id", position: str = "position", text: str = "line") -> DataFrame:
    """One row for each line: conversation, position, ``role``, ``begins`` (a turn's first line) and ``rendered``.

    ``rendered`` is the line without its speaker marker.  A turn's first line
    follows a line ``<|role|>``.  Lines are ordered by position, then text; a
    NULL position comes last, and a NULL text is an empty line.  Rows without
    a conversation form one of their own.  Other columns are ignored.
    """
    parts = _parts(lines, conversation, position, text)
    kind, place = (parts.schema[k].dataType.simpleString() for k in ("conversation", "position"))
    emitted = model.seen.T

    def summary(group: pa.Table) -> pa.Table:
        """Best scores from each state of a part's first line to each of its last line."""
        features, _ = _features(_ordered(group)["line"].to_pylist())
        through = np.where(np.eye(STATES, dtype=bool), emitted[features[0]], -np.inf)
        for seen in emitted[features[1:]]:
            through = (through[:, :, None] + model.after).max(1) + seen
        return pa.table({"conversation": group["conversation"][:1], "part": group["part"][:1], "through": pa.array([through.reshape(-1).tolist()])})

    def chain(group: pa.Table) -> pa.Table:
        """Scores that reach each part of a conversation from the parts before and after it."""
        group = group.sort_by("part")
        through = [np.array(x).reshape(STATES, STATES) for x in group["through"].to_pylist()]
        entry, leave = [model.first], [np.zeros(STATES)]
        for own in through[:-1]:
            entry.append(((entry[-1][:, None] + own).max(0)[:, None] + model.after).max(0))
        for own in through[:0:-1]:
            leave.insert(0, (model.after + (own + leave[0]).max(1)).max(1))
        return pa.table({"conversation": group["conversation"], "part": group["part"], "entry": pa.array([x.tolist() for x in entry]), "leave": pa.array([x.tolist() for x in leave])})

    def decode(group: pa.Table, borders: pa.Table) -> pa.Table:
        group = _ordered(group)
        around = {b["conversation"]: (np.array(b["entry"]), np.array(b["leave"])) for b in borders.to_pylist()}
        features, plain = _features(group["line"].to_pylist())
        names = group["conversation"].to_pylist()
        states = [_decode(model, emitted[features[a:b]], *around.get(names[a], (model.first, np.zeros(STATES)))) for a, b in _runs(names)]
        states = np.concatenate(states) if states else np.zeros(0, np.int64)
        roles = [ROLES[k] for k in states // 2]
        rendered = [x if inside else f"<|{role}|>\n{x}" for x, inside, role in zip(plain, states % 2, roles)]
        made = {"role": pa.array(roles, pa.string()), "begins": pa.array(states % 2 == 0), "rendered": pa.array(rendered, pa.string())}
        return pa.table({"conversation": group["conversation"], "position": group["position"], **made})

    ends = parts.groupBy(F.col("conversation").alias("c")).agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b")
    split = parts.join(ends, F.col("conversation").eqNullSafe(F.col("c")), "left_semi")
    summaries = split.groupBy("conversation", "part").applyInArrow(summary, f"conversation {kind}, part int, through array<double>")
    borders = summaries.groupBy("conversation").applyInArrow(chain, f"conversation {kind}, part int, entry array<double>, leave array<double>")
    found = parts.groupBy("part").cogroup(borders.groupBy("part")).applyInArrow(
        decode, f"conversation {kind}, position {place}, role string, begins boolean, rendered string"
    )
    return found.withColumnsRenamed({"conversation": conversation, "position": position})
