"""Web addresses judged by rules, and by the company that their hosts keep.

Rules decide the addresses they fit. For all others, trust spreads from hosts
that rules allow along links, and distrust spreads against the links from
hosts that rules block: who links to bad hosts is suspect. Both are
personalised PageRanks over the graph of hosts. A third one, against the links
from all hosts alike, says how much distrust a host would get by chance.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.session import materialize


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


# The share of rank that is passed on each time, and how little may still move in the end, of 1 in all.
DAMPING, SETTLED = 0.85, 1e-3
RANKS = ["trust", "distrust", "even"]


def host_of(url: Column) -> Column:
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(rest, "^[^/?#]*", 0), F.lit("")), capitals, capitals.lower())


def path_of(url: Column) -> Column:
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    return F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, null if none does."""
    order = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in order]
    none = F.lit(None).cast("string")
    return tuple(F.coalesce(*(F.when(f, F.lit(v)) for f, v in zip(fits, values)), none)
                 for values in ([r.host + r.path for r in order], [r.verdict for r in order]))


def host_links(pages: DataFrame) -> DataFrame:
    """Different hosts that pages link, ``a`` to ``b``; links without a scheme count too."""
    target = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"""(?i)href\s*=\s*["']?(?:[a-z]+:)?(//[^/?#"'\s>]+)"""), 1)
    return pages.select(F.col("host").alias("a"), F.explode(F.array_distinct(target)).alias("url")) \
        .select("a", host_of(F.concat(F.lit(":"), "url")).alias("b")).where("a <> b and a <> '' and b <> ''").distinct()


def host_ranks(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """What reaches each ``host`` over links of the ``trust``, ``distrust`` and ``even`` shares that ``seeds`` start with."""
    links = materialize(links)
    out = links.groupBy("a").agg((1 / F.count(F.lit(1))).alias("share"))
    into = links.groupBy("b").agg((1 / F.count(F.lit(1))).alias("share"))
    zero = F.lit(0.0)
    flows = materialize(
        links.join(out, "a").select(F.col("a").alias("host"), F.col("b").alias("to"), "share", zero.alias("back"))
        .unionByName(links.join(into, "b").select(F.col("b").alias("host"), F.col("a").alias("to"), zero.alias("share"),
                                                  F.col("share").alias("back"))))
    sums = seeds.agg(*(F.sum(c).alias(c) for c in RANKS)).first()
    start = materialize(seeds.select("host", *((F.col(c) / (sums[c] or 1.0)).alias(c) for c in RANKS)))
    reached, moved = start.select("host", *(zero.alias(c) for c in RANKS)), 1.0
    while moved > SETTLED:
        # What arrived, and each seed's own share anew, goes on to the next hosts.
        ranks = reached.unionByName(start.select("host", *(((1 - DAMPING) * F.col(c)).alias(c) for c in RANKS)))
        again = materialize(ranks.join(flows, "host").groupBy(F.col("to").alias("host")).agg(
            *(F.sum(DAMPING * F.col(c) * F.col("share" if c == "trust" else "back")).alias(c) for c in RANKS)))
        change = again.unionByName(reached.select("host", *((-F.col(c)).alias(c) for c in RANKS))) \
            .groupBy("host").agg(*(F.abs(F.sum(c)).alias(c) for c in RANKS))
        moved = max(v or 0.0 for v in change.agg(*(F.sum(c) for c in RANKS)).first())
        reached = again
    return reached


def judge_urls(pages: DataFrame, rules: list[Rule], threshold: float = 2.0, id_col: str = "page_id",
               url_col: str = "url", html_col: str = "html") -> DataFrame:
    """A verdict, ``allow`` or ``block``, for the address of every page.

    Returns one row per row of ``pages``: its id, ``host``, ``path``, ``rule``
    (the longest that fits the host, or a domain above it, and the beginning
    of the path; null if none does) and ``verdict``, the rule's or else the
    host's. A host is blocked when more distrust than trust reaches it over
    links, and ``threshold`` times as much as by chance: its links lead to
    blocked hosts that much more often than others' do. Rules that block some
    paths of a host leave its other pages alone. Null addresses and those
    without ``://`` have an empty host and path, and are allowed. Repeated rows
    are judged each.
    """
    own = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"),
                       path_of(F.col(url_col)).alias("path"), F.col(html_col).alias("html"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    own = own.withColumn("rule", rule).withColumn("ruled", verdict)
    # A host is a seed by the shares of its pages that rules allow and block.
    seeds = own.where("host <> ''").groupBy("host").agg(
        F.avg((F.coalesce("ruled", F.lit("")) == "allow").cast("double")).alias("trust"),
        F.avg((F.coalesce("ruled", F.lit("")) == "block").cast("double")).alias("distrust"), F.lit(1.0).alias("even"))
    suspect = (F.col("distrust") > F.col("trust")) & (F.col("distrust") > threshold * F.col("even"))
    blocked = host_ranks(host_links(own), seeds).where(suspect).select("host", F.lit("block").alias("spread"))
    return own.drop("html").join(blocked, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "spread", F.lit("allow")).alias("verdict"))
