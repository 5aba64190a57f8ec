"""URL filters: explicit rules first, and trust spread over the link graph for all other pages.

Trust starts at hosts that the rules mostly allow and follows links: who is linked by trusted
hosts is probably fine. Distrust starts at hosts that the rules mostly block and follows links
backwards: who links to blocked hosts is probably no better. Both are personalised PageRank.
A host is blocked if its distrust outweighs its trust and is more than a quarter of an even share,
that is, of what each host had if all distrust were spread evenly.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import stored

# (verdict, rule): a host with its subdomains, and what the path must start with.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

# Public suffixes of two labels: their domains belong to different people and don't vouch for each other.
SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "co.kr", "co.in",
            "co.za", "com.br", "com.ar", "com.mx", "com.tr", "com.cn", "com.tw", "com.hk", "com.sg")

DAMPING = 0.85
# Scores are stored every few steps, and final once no host's changes by more than this.
STEPS_PER_WRITE = 6
SETTLED = 0.01
MIN_DISTRUST = 0.25

# The host of absolute links and of links that keep the page's scheme.
_LINK = r"""(?i)href\s{0,9}=\s{0,9}["']?(?:https?:)?//([^/?#"'\s<>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of a URL; both are empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest rule that fits, or null."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def host_edges(pages: DataFrame, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """``source``, ``target`` and ``links`` between different hosts.

    Besides the links in ``html``, a host and the domain above it vouch for each other, down to
    domains of two labels, but not across public ``suffixes``.
    """
    host, _ = host_and_path(F.col("url"))
    linked = (pages.where(F.col("html").contains("//"))
              .select(host.alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("target"))
              .select("source", F.translate("target", ascii_uppercase, ascii_lowercase).alias("target"))
              .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))
    labels = F.split("host", r"\.")
    steps = F.when(F.size(labels) > 2, F.sequence(F.lit(1), F.size(labels) - 2))
    domains = (pages.select(host.alias("host")).distinct().where(~F.col("host").rlike(r"^[0-9.:]*$"))
               .select(labels.alias("labels"), F.explode(steps).alias("k"))
               .select(*(F.array_join(F.slice("labels", F.col("k") + i, F.size("labels")), ".").alias(name)
                         for i, name in enumerate(("source", "target")))).distinct()
               .where(~F.col("target").isin(*suffixes)))
    both = domains.unionByName(domains.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return (linked.unionByName(both.withColumn("links", F.lit(1).cast("long")))
            .where("source != target and source != '' and target != ''")
            .groupBy("source", "target").agg(F.sum("links").alias("links")))


def host_trust(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` of every host that either reaches; 1 is an even share."""
    host, path = host_and_path(F.col("url"))
    ruled = pages.select(host.alias("host"), matching_rule(host, path, rules)["verdict"].alias("verdict"))
    share = {v: F.sum(F.when(F.col("verdict") == v, 1).otherwise(0)) / F.count(F.lit(1)) for v in ("allow", "block")}
    hosts = stored(ruled.where("host != ''").groupBy("host")
                   .agg(share["allow"].alias("allow"), share["block"].alias("block")), "ruled-hosts")
    even_share = F.lit(float(hosts.count()))
    seeds = (hosts.select("host", F.when(F.col("allow") > 0.5, "trust").when(F.col("block") > 0.5, "distrust").alias("kind"))
             .where("kind is not null"))
    totals = seeds.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    seeds = stored(seeds.join(totals, "kind").select("host", "kind", (even_share / F.col("n")).alias("seed")), "trust-seeds")

    edges = stored(host_edges(pages, suffixes), "host-edges")
    ways = (edges.withColumn("kind", F.lit("trust"))
            .unionByName(edges.select(F.col("target").alias("source"), F.col("source").alias("target"), "links",
                                      F.lit("distrust").alias("kind"))))
    out = ways.groupBy("source", "kind").agg(F.sum("links").alias("all_links"))
    ways = stored(ways.join(out, ["source", "kind"])
                  .select(F.col("source").alias("host"), "kind", "target", (F.col("links") / F.col("all_links")).alias("share")),
                  "link-shares")

    scores = seeds.select("host", "kind", F.col("seed").alias("score"))
    start = seeds.select("host", "kind", ((1 - DAMPING) * F.col("seed")).alias("score"))
    while True:
        before = scores
        for _ in range(STEPS_PER_WRITE):
            passed = scores.join(ways, ["host", "kind"]).select(
                F.col("target").alias("host"), "kind", (DAMPING * F.col("score") * F.col("share")).alias("score"))
            scores = passed.unionByName(start).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        scores = stored(scores, "trust")
        changes = (scores.unionByName(before.withColumn("score", -F.col("score")))
                   .groupBy("host", "kind").agg(F.abs(F.sum("score")).alias("change")))
        if changes.where(F.col("change") > SETTLED).isEmpty():
            break
    of = {k: F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")}
    return scores.groupBy("host").agg(*of.values())


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` of every page.

    Pages without a usable URL have an empty host that no rule or link reaches; they are
    allowed. Repeated pages are each judged alike.
    """
    host, path = host_and_path(F.coalesce("url", F.lit("")))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), matching_rule(host, path, rules).alias("found"))
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    by_graph = F.when((distrust > trust) & (distrust > MIN_DISTRUST), "block").otherwise("allow")
    return judged.join(host_trust(pages, rules), "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_graph).alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))
