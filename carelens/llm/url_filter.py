"""URL filter from rules and, where no rule fits, from the link graph of hosts.

Trust starts at hosts whose pages the rules allow and follows links; distrust starts at hosts whose
pages the rules block and goes back to the hosts that link to them. Both are personalised PageRanks,
read as the share of a host's whole rank that comes from such hosts, so that one threshold fits hosts
of any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.workspace import Workspace, sized

#: Host and path of a URL; the hosts of absolute links in a page.
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINKED_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Pages of ``host`` and its subdomains whose path starts with ``path`` get ``verdict``
    (``allow`` or ``block``)."""

    host: str
    path: str
    verdict: str


def url_part(url: Column, part: int) -> Column:
    """Host (1, A-Z lower-cased) or path (2) of a URL; empty for null and without ``://``."""
    found = F.coalesce(F.regexp_extract(url, URL_PARTS, part), F.lit(""))
    return F.translate(found, UPPER, LOWER) if part == 1 else found


def rules_by_host(hosts: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """``host`` with ``rules``, those of the host and the domains above it, the longest first."""
    listed = hosts.sparkSession.createDataFrame(
        [astuple(r) for r in rules], "domain string, path string, verdict string")
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(
        F.slice(labels, k, F.size(labels)), "."))
    told = F.concat("domain", "path")
    return (hosts.select("host", F.explode(above).alias("domain")).join(listed, "domain")
            .groupBy("host").agg(F.sort_array(F.collect_list(F.struct(
                F.length(told).alias("size"), F.length("domain").alias("specific"),
                told.alias("rule"), "path", "verdict")), asc=False).alias("rules")))


def host_links(links: DataFrame, sizes: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``weight``: pages with such a link.

    Every page also counts as a link within its host, whose menu it carries. A host and the domain
    above it count as linked once each way if both have pages, as one owner runs them. ``sizes`` has
    the number of ``pages`` per ``host``.
    """
    parent = F.regexp_extract("host", r"^[^.]*\.(.+)$", 1)
    family = sizes.select("host", parent.alias("parent")).join(
        sizes.filter("host <> ''").select(F.col("host").alias("parent")), "parent")
    once = F.lit(1).cast("long")
    return (links.filter("source <> target")
            .unionByName(sizes.select(F.col("host").alias("source"), F.col("host").alias("target"),
                                      F.col("pages").alias("weight")))
            .union(family.select("host", "parent", once)).union(family.select("parent", "host", once))
            .groupBy("source", "target").agg(F.sum("weight").alias("weight")))


def steps_of(links: DataFrame, hosts: DataFrame) -> DataFrame:
    """Where rank goes: ``kind``, ``host``, ``next`` and the ``part`` of the host's rank.

    ``trust`` follows links and ``distrust`` goes against them. A host without a link in that
    direction keeps its rank.
    """
    both = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"),
                        F.col("target").alias("next"), "weight").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"),
                     F.col("source").alias("next"), "weight"))
    sums = both.groupBy("kind", "host").agg(F.sum("weight").alias("total"))
    kinds = hosts.select(F.explode(F.array(F.lit("trust"), F.lit("distrust"))).alias("kind"), "host")
    stay = kinds.join(sums, ["kind", "host"], "left_anti").select(
        "kind", "host", F.col("host").alias("next"), F.lit(1.0).alias("part"))
    return both.join(sums, ["kind", "host"]).select(
        "kind", "host", "next", (F.col("weight") / F.col("total")).alias("part")).unionByName(stay)


def propagate(space: Workspace, seeds: DataFrame, steps: DataFrame, damping: float = 0.85,
              precision: float = 0.001, turns: int = 60) -> DataFrame:
    """``kind``, ``host`` and ``share``: the part of a host's PageRank that starts at seeds.

    ``seeds`` has a row per kind and host with ``seed`` (0 to 1). Rank restarts at each host with
    1 - ``damping`` of its own; turns end when no host changes by ``precision``.
    """
    restart, none = F.lit(1 - damping), F.lit(0.0)
    ranks = space.store(seeds.select("*", F.col("seed").alias("seeded"), F.lit(1.0).alias("whole"),
                                     F.lit(1.0).alias("moved")), "ranks")
    for _ in range(turns):
        part = damping * F.col("part")
        come = ranks.join(steps, ["kind", "host"]).select(
            "kind", F.col("next").alias("host"), none.alias("seed"),
            (F.col("seeded") * part).alias("seeded"), (F.col("whole") * part).alias("whole"),
            none.alias("old_seeded"), none.alias("old_whole"))
        own = ranks.select("kind", "host", "seed", (F.col("seed") * restart).alias("seeded"),
                           restart.alias("whole"), F.col("seeded").alias("old_seeded"),
                           F.col("whole").alias("old_whole"))
        moved = F.greatest(F.abs(F.col("seeded") - F.col("old_seeded")),
                           F.abs(F.col("whole") - F.col("old_whole")))
        further = space.store(
            own.unionByName(come).groupBy("kind", "host")
            .agg(*[F.sum(c).alias(c) for c in own.columns[2:]])
            .select("kind", "host", "seed", "seeded", "whole", moved.alias("moved")), "ranks")
        space.drop(ranks)
        ranks = further
        if ranks.filter(F.col("moved") >= precision).isEmpty():
            break
    return ranks.select("kind", "host", (F.col("seeded") / F.col("whole")).alias("share"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], distrust_from: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) per page.

    ``pages`` has ``page_id``, ``url`` and ``html``. The longest rule that fits a URL decides.
    Without one, the page is blocked if its host's distrust is ``distrust_from`` or more and exceeds
    its trust. A host starts with as much trust and distrust as the share of its pages that rules
    allow and block; a linked host without pages is judged by its front page. A null URL and one
    without ``://`` have an empty host and path. Null pages link nowhere, repeated rows are judged
    each, other columns are ignored, and an empty table gives no rows.
    """
    space = Workspace(pages.sparkSession, "urls")
    url = F.col("url").cast("string")
    read = space.store(pages.select(
        "page_id", url_part(url, 1).alias("host"), url_part(url, 2).alias("path"),
        F.array_distinct(F.transform(
            F.regexp_extract_all(F.col("html").cast("string"), F.lit(LINKED_HOST), F.lit(1)),
            lambda host: F.translate(host, UPPER, LOWER))).alias("linked")), "pages")
    links = space.store(read.select(F.col("host").alias("source"), F.explode("linked").alias("target"))
                        .groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight")), "links")
    own = space.store(read.groupBy("host").agg(F.count(F.lit(1)).alias("pages")), "sizes")
    hosts = space.store(own.select("host").union(links.select("target")).distinct(), "hosts")
    listed = space.store(rules_by_host(hosts, rules), "rules")
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"]))
    judged = space.store(
        read.select("page_id", "host", "path").join(sized(listed), "host", "left")
        .select("page_id", "host", "path", F.get(fitting, F.lit(0)).alias("best"))
        .select("page_id", "host", "path", "best.rule", "best.verdict"), "judged")
    front = hosts.join(own, "host", "left_anti").join(listed, "host", "left").select(
        "host", F.get(F.filter("rules", lambda r: F.startswith(F.lit("/"), r["path"])), F.lit(0))
        ["verdict"].alias("verdict"))
    seeds = judged.select("host", "verdict").unionByName(front).groupBy("host").agg(
        *[F.avg(F.when(F.col("verdict") == v, 1.0).otherwise(0.0)).alias(v)
          for v in ("allow", "block")])
    seeds = seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), "allow", F.lit("distrust"), "block")).alias("kind", "seed")).select(
        "kind", "host", "seed")
    steps = space.store(steps_of(host_links(links, own), hosts), "steps")
    shares = propagate(space, seeds, steps).groupBy("host").agg(
        *[F.max(F.when(F.col("kind") == k, F.col("share"))).alias(k) for k in ("trust", "distrust")])
    bad = space.store(shares.filter(
        (F.col("distrust") >= distrust_from) & (F.col("distrust") > F.col("trust"))).select(
        "host", F.lit("block").alias("by_links")), "distrusted")
    return judged.join(sized(bad), "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", "by_links", F.lit("allow")).alias("verdict"))
