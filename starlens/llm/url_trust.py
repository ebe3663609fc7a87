"""URL filters: written rules first, and for other pages what the link graph says of their host.

Trust starts at hosts that allow rules name and flows along links; distrust
starts at hosts that block rules name and flows against them, to those who link
there. Both are personalised PageRank over host edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.joins import join_spread
from starlens.plans.workspace import materialize

Rule = tuple[str, str, str]  # host, start of the path, allow or block
LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next slash, ? or #, in lower case; empty without ://."""
    return F.coalesce(_lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as (rule, verdict); a rule also holds for its host's subdomains."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """(source, target, weight) between hosts: links of (host, html), and one each way between a host and its parent domain."""
    links = (pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("target"))
             .select(F.col("host").alias("source"), _lower(F.col("target")).alias("target"))
             .groupBy("source", "target").agg(F.count("*").cast("double").alias("weight")))
    hosts = links.select("target").union(pages.select("host")).distinct().toDF("host")
    # a.b.example.org is followed by b.example.org and example.org; single labels are left out
    domains = F.expr("transform(sequence(1, size(split(host, '[.]'))), i -> array_join(slice(split(host, '[.]'), i, 999), '.'))")
    steps = hosts.select(F.explode(domains).alias("name")).distinct()
    parents = (steps.select(F.col("name").alias("source"), F.expr("substr(name, instr(name, '.') + 1)").alias("target"))
               .where(F.contains("target", F.lit("."))))
    both = parents.union(parents.select("target", "source")).withColumn("weight", F.lit(1.0))
    return links.union(both).where("source != target").groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def spread(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 24, stored_every: int = 6) -> DataFrame:
    """(flow, host, rank): personalised PageRank of each flow over its own edges.

    ``edges`` has (flow, source, target, weight), ``seeds`` (flow, host, weight).
    What reaches a host without outgoing edges stays there.
    """
    out = edges.groupBy("flow", "source").agg(F.sum("weight").alias("out"))
    shares = materialize(edges.join(out, ["flow", "source"]).select(
        "flow", F.col("source").alias("host"), "target", (F.col("weight") / F.col("out")).alias("share")))
    total = seeds.groupBy("flow").agg(F.sum("weight").alias("total"))
    start = materialize(seeds.join(total, "flow").select("flow", "host", (F.col("weight") / F.col("total")).alias("rank")))
    rank = start
    for i in range(1, rounds + 1):
        moved = rank.join(shares, ["flow", "host"]).select(
            "flow", F.col("target").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank"))
        again = start.select("flow", "host", (F.col("rank") * (1 - damping)).alias("rank"))
        rank = moved.union(again).groupBy("flow", "host").agg(F.sum("rank").alias("rank"))
        if i % stored_every == 0:
            rank = materialize(rank)
    return rank


def judge_pages(pages: DataFrame, rules: Sequence[Rule], least_trust: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust) of every row of ``pages`` (page_id, url, html).

    Without a rule a page is blocked when trust makes up less than ``least_trust``
    of what its host received in trust and distrust. Hosts that neither
    reaches are allowed, and so are pages without a host.
    """
    placed = pages.select("page_id", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    placed = placed.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    named = placed.where("host != ''")
    edges = materialize(host_edges(named.select("host", "html")))
    forward = edges.select(F.lit("trust").alias("flow"), "source", "target", "weight")
    backward = edges.select(F.lit("distrust").alias("flow"), F.col("target").alias("source"),
                            F.col("source").alias("target"), "weight")
    seeds = (named.where("found is not null")
             .groupBy(F.when(F.col("found.verdict") == "allow", "trust").otherwise("distrust").alias("flow"), "host")
             .agg(F.count("*").cast("double").alias("weight")))
    received = spread(forward.union(backward), seeds).groupBy("host").agg(
        F.sum(F.when(F.col("flow") == "trust", F.col("rank")).otherwise(0.0)).alias("good"), F.sum("rank").alias("all"))
    trust = received.select("host", (F.col("good") / F.col("all")).alias("trust"))
    by_host = F.when(F.col("trust") < least_trust, "block").otherwise("allow")
    # one host may have most of the pages
    return join_spread(placed.drop("html"), trust, ["host"], "page_id", how="left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_host).alias("verdict"), "trust")
