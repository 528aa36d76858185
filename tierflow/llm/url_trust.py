"""Allowing and blocking URLs by rules, and by what their hosts link to."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.tables import settled

#: Part of a host's score that flows along its links in each step.
DAMPING = 0.85
#: A host is blocked when its distrust is more than this many times its trust.
DISTRUST_RATIO = 1.0
#: Steps end when no host's score moves by more than this share of itself.
TOLERANCE = 1e-2

_LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#:"'\s<>]++)"""


class Rule(NamedTuple):
    """Allows or blocks the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty where it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = lower_ascii(F.regexp_extract(rest, "^[^/?#]*+", 0))
    return host, F.regexp_extract(rest, "^[^/?#]*+([^?#]*+)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def host_scores(pages: DataFrame, links: DataFrame) -> DataFrame:
    """(host, trust, distrust) for every host of ``pages`` (host, verdict) and ``links`` (host, target).

    Trust starts at hosts with mostly allowed pages and follows links; distrust starts at hosts
    with mostly blocked pages and follows them backwards, from a bad host to those that link to it.
    """
    between = links.where("host != target AND host != '' AND target != ''").groupBy("host", "target").count()
    out = between.groupBy("host").agg(F.sum("count").alias("out"))
    into = between.groupBy("target").agg(F.sum("count").alias("into"))
    edges = settled(
        between.join(out, "host")
        .join(into, "target")
        .select("host", "target", (F.col("count") / F.col("out")).alias("forward"), (F.col("count") / F.col("into")).alias("backward"))
    )
    mostly = lambda verdict: F.when(2 * F.count_if(F.col("verdict") == verdict) > F.count("*"), F.count("*")).otherwise(0)
    judged = pages.where("host != ''").groupBy("host").agg(mostly("allow").alias("allowed"), mostly("block").alias("blocked"))
    hosts = judged.unionByName(edges.select(F.col("target").alias("host")).distinct(), allowMissingColumns=True)
    counted = settled(hosts.groupBy("host").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("allowed", "blocked"))))
    total = counted.agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")).first()
    seeds = counted.select(
        "host",
        (F.col("allowed") / max(total.allowed or 0, 1)).alias("trust_seed"),
        (F.col("blocked") / max(total.blocked or 0, 1)).alias("distrust_seed"),
    )
    start = {kind: (1 - DAMPING) * F.col(f"{kind}_seed") for kind in ("trust", "distrust")}
    scores, moved = seeds.withColumns(start), 1.0
    while moved > TOLERANCE:
        forward = edges.join(scores, "host").select(
            F.col("target").alias("host"), (F.col("trust") * F.col("forward")).alias("trust_in"), F.lit(0.0).alias("distrust_in")
        )
        backward = edges.join(scores.withColumnRenamed("host", "target"), "target").select(
            "host", F.lit(0.0).alias("trust_in"), (F.col("distrust") * F.col("backward")).alias("distrust_in")
        )
        arrived = forward.union(backward).groupBy("host").agg(F.sum("trust_in").alias("trust_in"), F.sum("distrust_in").alias("distrust_in"))
        flow = lambda kind: (1 - DAMPING) * F.col(f"{kind}_seed") + DAMPING * F.coalesce(f"{kind}_in", F.lit(0.0))
        stepped = settled(
            scores.withColumnsRenamed({"trust": "trust_was", "distrust": "distrust_was"})
            .join(arrived, "host", "left")
            .withColumns({"trust": flow("trust"), "distrust": flow("distrust")})
            .drop("trust_in", "distrust_in")
        )
        # A host that is reached for the first time moves by its whole score, so the steps go on.
        share = lambda kind: F.coalesce(F.try_divide(F.abs(F.col(kind) - F.col(f"{kind}_was")), F.col(kind)), F.lit(0.0))
        moved = stepped.agg(F.max(F.greatest(share("trust"), share("distrust")))).first()[0] or 0.0
        scores = stepped.drop("trust_was", "distrust_was")
    return scores.select("host", "trust", "distrust")


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    The longest fitting rule decides.  Where none fits, the page's host does: it is blocked if
    more distrust than trust reaches it over the links between hosts.  A host that neither
    reaches, and a null or malformed URL, is allowed.  Repeated rows count as often as they
    come; null pages have no links.
    """
    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.col(html_col).alias("html"))
    judged = parsed.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)).select("*", "match.*").drop("match")
    site = F.substring_index("host", ":", 1)  # links name the same host with and without a port
    targets = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_LINK), F.lit(1))
    links = parsed.select(site.alias("host"), F.explode(targets).alias("target")).withColumn("target", lower_ascii(F.col("target")))
    scores = host_scores(judged.select(site.alias("host"), "verdict"), links)
    blocked = scores.where(F.col("distrust") > DISTRUST_RATIO * F.col("trust")).select(F.col("host").alias("site"), F.lit("block").alias("host_verdict"))
    return judged.join(blocked, site == F.col("site"), "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", "host_verdict", F.lit("allow")).alias("verdict")
    )
