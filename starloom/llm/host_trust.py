"""Allows or blocks web pages: by rules, and where none fits, by the company their hosts keep.

Trust starts at hosts with pages that a rule allows and flows along links: a
good host seldom links to a bad one.  Distrust starts at hosts whose pages are
mostly blocked and flows against the links: who links to a bad host is suspect.
Both are personalised PageRanks over the links between hosts.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators import hot_keys, skew_safe_join
from starloom.operators.lineage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Links that name a host; others stay on the host of their page.
_LINKED_HOST = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
DAMPING = 0.85
#: Rank still under way when the spreading stops, as a share of all.
TOLERANCE = 0.02


class Rule(NamedTuple):
    """Applies to ``host`` and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def _lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, in lower case; empty without ``://``."""
    return _lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """The path after the host, without query and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct ``(rule, verdict)``, else NULL; of equal ones a blocking rule wins."""
    ranked = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block"))
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    named = lambda r: F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
    return F.coalesce(*[F.when(fits(r), named(r)) for r in ranked], F.lit(None))


def host_links(pages: DataFrame) -> DataFrame:
    """``(src, dst)``, once for each pair of different hosts with a link, from ``pages(host, html)``."""
    linked = F.explode(F.regexp_extract_all("html", F.lit(_LINKED_HOST), F.lit(1)))
    links = pages.where("host <> ''").select(F.col("host").alias("src"), linked.alias("dst"))
    return links.select("src", _lower(F.col("dst")).alias("dst")).where("src <> dst").distinct()


def propagated_rank(links: DataFrame, seeds: DataFrame, *, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``(host, rank)``: PageRank of ``links(src, dst)`` personalised to ``seeds(host, weight)``; all ranks add up to 1.

    Every round passes on only what the last one moved, until less than
    ``tolerance`` of the rank is under way, so the number of rounds does not
    depend on the graph.  Rank that reaches a host without links starts again
    at the seeds, which comes to the same as scaling the result.
    """
    degrees = stored(links.groupBy("src").agg(F.count(F.lit(1)).alias("rows")))
    shares = links.join(degrees, "src").select("src", "dst", (damping / F.col("rows")).alias("share"))
    shares, hot = stored(shares), hot_keys(degrees, "src")
    total = seeds.agg(F.sum("weight")).first()[0] or 0.0
    moving = stored(seeds.select("host", (F.col("weight") / F.lit(total or 1.0)).alias("rank")))
    rounds, under_way = [moving], 1.0 if total else 0.0
    while under_way > tolerance:
        sent = skew_safe_join(shares, moving.withColumnRenamed("host", "src"), "src", "inner", hot=hot)
        moving = stored(sent.groupBy(F.col("dst").alias("host")).agg(F.sum(F.col("rank") * F.col("share")).alias("rank")))
        rounds.append(moving)
        under_way = moving.agg(F.sum("rank")).first()[0] or 0.0
    ranks = stored(reduce(DataFrame.unionByName, rounds).groupBy("host").agg(F.sum("rank").alias("rank")))
    scale = ranks.agg(F.sum("rank")).first()[0] or 1.0
    return ranks.select("host", (F.col("rank") / F.lit(scale)).alias("rank"))


def judge_hosts(links: DataFrame, hosts: DataFrame) -> DataFrame:
    """``(host, trust, distrust)`` of every host that either reaches, from ``hosts(host, pages, allowed, blocked)``.

    A host is distrusted from the start if rules block more than half of its
    pages, and trusted if they allow any of its pages and it is not distrusted.
    """
    bad = F.col("blocked") * 2 > F.col("pages")
    trust = propagated_rank(links, hosts.where(~bad & (F.col("allowed") > 0)).select("host", F.col("allowed").alias("weight")))
    reverse = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    distrust = propagated_rank(reverse, hosts.where(bad).select("host", F.col("blocked").alias("weight")))
    both = trust.withColumnRenamed("rank", "trust").join(distrust.withColumnRenamed("rank", "distrust"), "host", "full")
    return both.fillna(0.0, ["trust", "distrust"])


def judge_pages(pages: DataFrame, rules: list[Rule], url_column: str = "url", html_column: str = "html") -> DataFrame:
    """All rows and columns of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    The longest fitting rule decides.  Where none fits, a page is blocked if
    its host has more distrust than trust.  Links are read from whole pages;
    NULL pages have none.  URLs that are NULL or lack ``://`` have an empty
    host and path and are allowed.  Repeated pages count each time for their
    host, and their links once.  Columns named like the new ones are replaced.
    ``rules`` become one expression, so they should be hundreds, not millions.
    """
    url = F.col(f"`{url_column}`")
    own = pages.select(url_host(url).alias("host"), url_path(url).alias("path"), F.col(f"`{html_column}`").alias("html"))
    verdict = longest_rule(F.col("host"), F.col("path"), rules)["verdict"]
    hosts = stored(
        own.where("host <> ''").groupBy("host").agg(
            F.count(F.lit(1)).alias("pages"), F.count_if(verdict == "allow").alias("allowed"), F.count_if(verdict == "block").alias("blocked")
        )
    )
    judged = judge_hosts(stored(host_links(own)), hosts)
    suspects = judged.where("distrust > trust").select(F.col("host").alias("__host"), F.lit("block").alias("__suspect"))
    out = pages.drop("host", "path", "rule", "verdict", "__host", "__suspect")
    out = out.withColumns({"__host": url_host(url), "path": url_path(url)})
    out = out.withColumn("__rule", longest_rule(F.col("__host"), F.col("path"), rules))
    hot = hot_keys(hosts.join(suspects, hosts["host"] == suspects["__host"], "left_semi"), "host", "pages")
    out = skew_safe_join(out, suspects, "__host", "left", hot=hot)
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "__host", "__suspect")]
    return out.select(
        *[F.col(f"`{c}`") for c in kept],
        F.col("__host").alias("host"),
        "path",
        F.col("__rule.rule").alias("rule"),
        F.coalesce(F.col("__rule.verdict"), F.col("__suspect"), F.lit("allow")).alias("verdict"),
    )
