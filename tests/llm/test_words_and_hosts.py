"""Spelling variants, collocations and page verdicts on small made-up tables, against brute force."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import collocations, host_trust, spelling_variants
from starloom.llm.host_trust import Rule


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(8)
    # Made-up words over few letters, so that many are near each other.
    words = ["".join(rng.choices("abé", k=rng.choice([5, 6, 7]))) for _ in range(90)] + ["x" * 3000, "x" * 3001, "aaaa", "aaaaa"]
    rows = [(w, 1) for w in words for _ in range(rng.choice([1, 3, 4, 9, 20]))] + [(None, 1)] * 5
    got = {r.word: r for r in spelling_variants.spelling_variants(spark.createDataFrame(rows, "word string, n int")).collect()}
    n = {w: c for w, c in Counter(w for w, _ in rows if w).items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if _near(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    assert set(got) == set(n) and any(form.values())
    for w, r in got.items():
        root = w
        while form[root]:
            root = form[root]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (n[w], len(near[w]), form[w], n.get(form[w]), root)


def test_words_keep_accented_capitals(spark):
    frame = spark.createDataFrame([("ÉTÉ Straße x-Ray 12",), (None,), ("",)], "text string")
    assert [r[0] for r in frame.select(spelling_variants.words_of(F.col("text"))).collect()] == [["ÉtÉ", "straße", "x", "ray"], [], []]


def _phrases_by_hand(docs: list[tuple], least: int, longest: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for text, lang, *_ in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = re.findall(r"[^\x20\x09]+", "".join(c.lower() if c.isascii() else c for c in piece))
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    rows = []
    for lang, n in counts.items():
        frequent = {p: a for p, a in n.items() if a >= least and len(p) > 1}
        inner = {p[i:j] for p, a in frequent.items() for i, j in itertools.combinations(range(len(p) + 1), 2) if j - i < len(p) and n[p[i:j]] == a}
        for p in frequent.keys() - inner:
            score, cut = min((1000 * n[p] * total[lang] // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            rows.append((lang, " ".join(p), n[p], n[p[:cut]], n[p[cut:]], total[lang], score))
    return rows


@pytest.mark.parametrize("tile, shared", [(4, 1 << 20), (256, 0)])
def test_collocations_match_all_phrases(spark, monkeypatch, tile, shared):
    monkeypatch.setattr(collocations, "TILE", tile)
    monkeypatch.setattr(collocations, "SHARED_PHRASES", shared)
    rng = random.Random(5)
    words = ["The", "é", "É", "new", "york", "a-b", "\x00", "city", "of"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " \t", ", ", "\n"]) + rng.choice(["", "", "new york City "]) for _ in range(n))
    docs = [(text(rng.choice([2, 30, 90])), rng.choice(["aa", "bb", None]), "own", "own") for _ in range(60)]
    docs += [docs[0], (None, "aa", "own", "own"), ("", None, "own", "own"), (" .\n", "cc", "own", "own"), ("the the " * 20_000, "dd", "own", "own")]
    frame = spark.createDataFrame(docs, "text string, lang string, block string, symbols string").repartition(3)
    got = collocations.collocations(frame, least_count=12).collect()
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in got) == sorted(_phrases_by_hand(docs, 12, 5))
    for lang in {r.group for r in got}:
        own = sorted((r for r in got if r.group == lang), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, len(own) + 1))
        assert own == sorted(own, key=lambda r: (-r.score, -r.a, r.phrase.encode()))


def test_pairs_are_counted_alike_in_full_and_sparse_tiles():
    rng = np.random.default_rng(2)
    left, right = np.minimum(rng.zipf(1.3, (2, 60_000)), 3000) - 1
    codes, counts = collocations.count_pairs(left, right, 3000)
    assert dict(zip(codes.tolist(), counts.tolist())) == Counter((left * 3000 + right).tolist())


# Made-up hosts and pages.
RULES = [Rule("net", "/", "block"), Rule("good.net", "/en/", "allow"), Rule("fair.org", "/", "allow")]


def test_links_decide_where_no_rule_fits(spark):
    link = lambda *hosts: " ".join(f'<a href="https://{h}/x">x</a>' for h in hosts)
    pages = [
        (1, "http://spam.net/a", None),
        (2, "http://fair.org/a", link("friend.com", "FRIEND.com")),
        (3, "http://friend.com/a?b", link("second.com")),
        (4, "http://second.com#x", '<a href="/local">x</a>'),
        (5, "http://shady.com/a", link("spam.net")),
        (6, "http://behind.com/a", link("shady.com")),
        (7, "http://alone.com/a", ""),
        (8, "http://www.GOOD.net/en/a", ""),
        (9, "http://notgood.net/en/a", ""),
        (10, None, link("spam.net")),
        (11, "no scheme", None),
        (12, "http://shady.com/b", link("spam.net")),
        (12, "http://shady.com/b", link("spam.net")),
    ]
    frame = spark.createDataFrame([(*p, "own", "own") for p in pages], "id int, url string, html string, rule string, pages string")
    got = host_trust.judge_pages(frame, RULES)
    assert got.columns == ["id", "url", "html", "pages", "host", "path", "rule", "verdict"]
    rows = {r.id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert rows == {
        1: ("spam.net", "/a", "net/", "block"),
        2: ("fair.org", "/a", "fair.org/", "allow"),
        3: ("friend.com", "/a", None, "allow"),
        4: ("second.com", "", None, "allow"),
        5: ("shady.com", "/a", None, "block"),
        6: ("behind.com", "/a", None, "block"),
        7: ("alone.com", "/a", None, "allow"),
        8: ("www.good.net", "/en/a", "good.net/en/", "allow"),
        9: ("notgood.net", "/en/a", "net/", "block"),
        10: ("", "", None, "allow"),
        11: ("", "", None, "allow"),
        12: ("shady.com", "/b", None, "block"),
    }
    assert got.count() == len(pages)


def test_rank_equals_the_solved_equations(spark):
    links = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c"), ("c", "e")]
    seeds = [("a", 3), ("d", 1)]
    found = host_trust.propagated_rank(spark.createDataFrame(links, "src string, dst string"), spark.createDataFrame(seeds, "host string, weight long"), tolerance=1e-5)
    names = "abcde"
    flow = np.zeros((5, 5))
    for s, d in links:
        flow[names.index(d), names.index(s)] = 0.85 / sum(x == s for x, _ in links)
    start = np.array([0.75, 0, 0, 0.25, 0])
    rank = np.linalg.solve(np.eye(5) - flow, start)
    assert {r.host: r.rank for r in found.collect()} == pytest.approx(dict(zip(names, rank / rank.sum())), abs=1e-4)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string, text string, lang string, word string")
    assert host_trust.judge_pages(empty, RULES).count() == 0
    assert spelling_variants.spelling_variants(empty).count() == 0
    assert collocations.collocations(empty).count() == 0


def test_numbers_unpack_as_packed_and_add_up():
    numbers = np.array([0, 1, 255, 256, 2**40, 2**62])
    assert collocations.unpack_ascending(collocations.pack_ascending(numbers)).tolist() == numbers.tolist()
    symbols, counts = collocations.add_up([numbers, numbers[2:4]], [np.ones(6, np.int32), np.full(2, 5, np.int32)])
    assert (symbols.tolist(), counts.tolist()) == (numbers.tolist(), [1, 1, 6, 6, 1, 1])


def test_blocks_are_joined_one_at_a_time_with_their_phrases(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARED_PHRASES", 0)
    plans = []
    monkeypatch.setattr(collocations, "_stored", lambda df: plans.append(df._jdf.queryExecution().toString()) or collocations.stored(df))
    frame = spark.createDataFrame([("the old city of york " * 20, "en")], "text string, lang string")
    assert collocations.collocations(frame, least_count=12).count()
    assert len(plans) == 5 and not any("collect_list" in plan for plan in plans)
