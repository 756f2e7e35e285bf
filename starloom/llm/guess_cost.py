"""How many guesses a password takes, by the cheapest way to put it together.

Dynamic programming over positions finds the segmentation of least cost into
dictionary words, dates, repeats, keyboard walks and stretches that have to be
tried out.  Costs are decimal logarithms of numbers of guesses.
"""

from __future__ import annotations

import base64
import math
import re
from array import array

#: Rows of keys and orders of characters that people type along.
WALKS = ["qwertyuiop", "asdfghjkl", "zxcvbnm", "qwertzuiop", "azertyuiop", "1234567890", "abcdefghijklmnopqrstuvwxyz"]
#: Characters that often stand for letters.
LOOKALIKES = str.maketrans("013457@$", "oleastas")

SEGMENT = 0.5
LONGEST_WORD = 24
LONGEST_UNIT = 8
#: Walks of up to so many keys are tried from every start, longer ones from the cheapest.
NEAR = 32

_PAIRS = {pair for row in WALKS for way in (row, row[::-1]) for pair in zip(way, way[1:])}
_DATE = re.compile(
    r"(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01])"
    r"|(?:(?:0?[1-9]|[12]\d|3[01])[-/.]?(?:0?[1-9]|1[0-2])[-/.]?)?(?:19|20)\d\d"
)
_WALK = math.log10(2 * sum(map(len, WALKS)))


def words_by_rank(vocabulary: str) -> dict[str, int]:
    """Lower-case words of a rank file (lines of a base64 token and its rank) with their ranks from 1.

    Earlier tokens are more frequent, so a rank is about the number of guesses.
    """
    out: dict[str, int] = {}
    with open(vocabulary, "rb") as lines:
        for line in lines:
            token, rank = line.split()
            word = base64.b64decode(token).decode("utf-8", "ignore").strip().lower()
            if len(word) > 2 and word.isalpha():
                out.setdefault(word, int(rank) + 1)
    return out


def _pool(value: str) -> float:
    """Log of how many characters each untold character could be."""
    if re.fullmatch(r"[0-9a-f]+", value) and re.search(r"[a-f]", value) and re.search(r"\d", value):
        return math.log10(16)
    kinds = (r"[a-z]", 26), (r"[A-Z]", 26), (r"[0-9]", 10), (r"[^a-zA-Z0-9]", 33)
    return math.log10(max(1, sum(n for kind, n in kinds if re.search(kind, value))))


def log10_guesses(value: str, words: dict[str, int]) -> float:
    """Cost of the cheapest segmentation of ``value``; 0 for an empty one.  Time is linear in the length."""
    pool = _pool(value)
    lower = value.lower()
    plain = lower.translate(LOOKALIKES)
    size = len(value)
    best = array("d", [0.0]) + array("d", [math.inf]) * size
    tried = math.inf  # best cost where the last stretch is tried out
    differs = [0] * (LONGEST_UNIT + 1)  # by distance, the next character unlike the one that far behind it
    cheapest = 0  # start within the current walk

    def offer(end: int, cost: float) -> None:
        best[end] = min(best[end], cost + SEGMENT)

    for start in range(size):
        tried = min(tried, best[start] + SEGMENT) + pool
        for end in range(start + 3, min(size, start + LONGEST_WORD) + 1):
            rank = words.get(plain[start:end])
            if rank:
                changed = (value[start:end] != lower[start:end]) + (lower[start:end] != plain[start:end])
                offer(end, best[start] + math.log10(rank) + changed)
        if date := _DATE.match(value, start):
            offer(date.end(), best[start] + (2.3 if len(date[0]) == 4 else 4.9))
        for unit in range(1, LONGEST_UNIT + 1):
            at = max(differs[unit], start)
            while at + unit < size and value[at] == value[at + unit]:
                at += 1
            differs[unit] = at
            times = 1 + (at - start) // unit
            if times > 1:
                if times * unit > 2:
                    offer(start + times * unit, best[start] + unit * pool + math.log10(times))
                break
        if not start or (lower[start - 1], lower[start]) not in _PAIRS or best[start] < best[cheapest]:
            cheapest = start
        if start + 1 - cheapest > 2:
            offer(start + 1, best[cheapest] + _WALK + math.log10(start + 1 - cheapest))
        end = start + 1
        while end < min(size, start + NEAR) and (lower[end - 1], lower[end]) in _PAIRS:
            end += 1
            if end - start > 2:
                offer(end, best[start] + _WALK + math.log10(end - start))
        best[start + 1] = min(best[start + 1], tried)
    return best[-1]
