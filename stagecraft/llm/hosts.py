"""URL filter: rules first, then trust that spreads along links between hosts.

A rule names a host and a path and fits every URL of that host and its
subdomains whose path starts so; the longest rule wins. URLs without a rule
are judged by their host. Trust starts at hosts whose pages the rules allow
and follows links (personalised PageRank); distrust starts at hosts whose pages
the rules block and follows links backwards, from a page to those that point at
it. A host is blocked when its distrust outweighs its trust by a given factor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecraft.llm.columns import col, others
from stagecraft.session import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule (``host/path``) that fits, and its verdict; both null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for name in sorted(rules, key=lambda r: (len(r), r)):
        on, start = name.partition("/")[0], "/" + name.partition("/")[2]
        fits = ((host == on) | host.endswith("." + on)) & path.startswith(start)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, rules[name]).otherwise(verdict)
    return rule, verdict


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Weighted links ``src, dst, weight`` between different hosts.

    Anchors that name a host link to it. A host and the nearest parent domain
    that has pages itself belong to one site and link to each other.
    """
    hosts = pages.select(host_of(col(url)).alias("src"), col(html).alias("html"))
    target = F.explode(F.regexp_extract_all(
        F.col("html"), F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:[a-z]+:)?//[^/?#"'\s>]+)"""), F.lit(1)))
    anchors = (hosts.select("src", target.alias("to"))
               .select("src", host_of(F.concat(F.lit("x:"), F.regexp_replace("to", "^[A-Za-z]+:", "")))
                       .alias("dst")))
    known = hosts.select("src").distinct()
    labels = F.split("src", r"\.")
    parents = (known.select("src", F.posexplode(F.transform(
        F.sequence(F.lit(2), F.greatest(F.size(labels), F.lit(2))),
        lambda i: F.array_join(F.slice(labels, i, F.greatest(F.size(labels), F.lit(1))), "."))).alias("up", "dst"))
        .join(known.withColumnRenamed("src", "dst"), "dst")
        .groupBy("src").agg(F.min_by("dst", "up").alias("dst")))
    site = parents.unionByName(parents.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (anchors.unionByName(site).filter("src != dst and src != '' and dst != ''")
            .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, error: float = 1e-4) -> DataFrame:
    """Personalised PageRank ``host, score`` from ``seeds`` (``host, weight``).

    A walk restarts at a seed with probability ``1 - damping`` and ends where
    no link leads on. After ``n`` steps at most ``damping ** n`` of the score is
    missing, so the number of steps follows from ``error``. Lineage is cut by
    checkpoints every few steps.
    """
    checkpoint_dir(links.sparkSession)
    total = seeds.agg(F.sum("weight")).first()[0] or 1.0
    start = seeds.select("host", (F.col("weight") / total * (1 - damping)).alias("score"))
    share = (links.join(links.groupBy("src").agg(F.sum("weight").alias("all")), "src")
             .select("src", "dst", (damping * F.col("weight") / F.col("all")).alias("share"))).checkpoint()
    if share.isEmpty():
        return start
    moving, parts, step, left = start.checkpoint(), [], 0, 1.0
    parts.append(moving)
    while left > error:
        moving = (share.join(moving, F.col("src") == F.col("host"))
                  .groupBy(F.col("dst").alias("host")).agg(F.sum(F.col("share") * F.col("score")).alias("score")))
        step, left = step + 1, left * damping
        parts.append(moving)
        if step % 4 == 0:
            done = reduce(DataFrame.unionByName, parts).groupBy("host").agg(F.sum("score").alias("score"))
            parts, moving = [done.checkpoint()], moving.checkpoint()
    return reduce(DataFrame.unionByName, parts).groupBy("host").agg(F.sum("score").alias("score"))


def judge_urls(pages: DataFrame, rules: dict[str, str], factor: float = 2.0, url: str = "url",
               html: str = "html") -> DataFrame:
    """``pages`` with ``host``, ``path``, the fitting ``rule`` and the ``verdict``, allow or block.

    Null URLs and those without ``://`` have an empty host and path. A host
    that neither trust nor distrust reaches is allowed, and so is a tie.
    ``rules`` maps ``host/path`` to a verdict. Without pages the result is empty.
    """
    names = ("host", "path", "rule", "verdict", "trust", "distrust")
    host, path = host_of(col(url)), path_of(col(url))
    rule, verdict = matching_rule(host, path, rules)
    seen = (pages.select(host.alias("host"), verdict.alias("verdict")).filter("verdict is not null")
            .groupBy("host", "verdict").agg(F.count(F.lit(1)).cast("double").alias("weight"))).checkpoint()
    links = host_links(pages, url, html).checkpoint()
    back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    # Seeds weigh by their share of all ruled pages, so both scores are comparable.
    n = dict(seen.groupBy("verdict").agg(F.sum("weight")).collect())
    scored = (spread(links, seen.filter("verdict = 'allow'")).select(
        "host", (F.col("score") * n.get("allow", 0.0)).alias("trust"), F.lit(0.0).alias("distrust"))
        .unionByName(spread(back, seen.filter("verdict = 'block'")).select(
            "host", F.lit(0.0).alias("trust"), (F.col("score") * n.get("block", 0.0)).alias("distrust")))
        .groupBy(F.col("host").alias("__host")).agg(F.sum("trust").alias("__trust"),
                                                    F.sum("distrust").alias("__distrust")))
    judged = (pages.select(*others(pages, *names), host.alias("host"), path.alias("path"),
                           rule.alias("rule"), verdict.alias("verdict"))
              .join(scored, F.col("host") == F.col("__host"), "left"))
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("__trust", "__distrust"))
    return judged.select(*others(pages, *names), "host", "path", "rule", F.coalesce(
        "verdict", F.when(distrust > factor * trust, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"))
