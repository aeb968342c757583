"""Judge URLs by rules, and hosts without a rule by the company they keep.

Rules name a host and the beginning of a path. Where none fits, trust and
distrust spread over the links between hosts: trust flows from hosts with
allowed pages to the hosts that they link to, distrust from hosts with
blocked pages back to the hosts that link there, each as a personalised
PageRank (after TrustRank and Anti-TrustRank). A host is blocked if nearly
all that reaches it is distrust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize

#: Share of a host's trust that it passes on, rounds of passing on, and after how many of them the result is written.
DAMPING, ROUNDS, WRITTEN = 0.85, 12, 4
#: Share of distrust in all that reaches a host above which it is blocked.
DISTRUSTED = 0.8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A URL's host, then its path.
URL = "://([^/?#]*)([^?#]*)"
#: The target of a link in a page's HTML, where it names a host.
LINK = r"""(?i)\s(?:href|src)\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty for null or other URLs."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What stands between the host and any ``?`` or ``#``; empty for null or other URLs."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def longest_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits the row's ``host`` and ``path``, as a struct of ``rule`` and ``verdict``; null if none fits."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, name, start in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``weight`` for every two hosts that are linked, from pages' ``host`` and ``html``.

    A host and the domain above it, down to two labels, link each other:
    whoever runs ``example.com`` answers for ``blog.example.com``.
    """
    urls = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("url"))
    named = urls.select(F.col("host").alias("source"), host(F.concat(F.lit(":"), F.regexp_extract("url", "//.*", 0))).alias("target"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    chain = pages.select("host").distinct().where(F.size(labels) > 2).select(domains.alias("name")).select(F.explode(F.arrays_zip(F.col("name"), F.slice("name", 2, 1000).alias("above"))).alias("pair"))
    steps = chain.select(F.col("pair.name").alias("a"), F.col("pair.above").alias("b")).distinct()
    links = named.unionAll(steps.select("a", "b")).unionAll(steps.select("b", "a"))
    return links.where("source != '' and target != '' and source != target").groupBy("source", "target").agg(F.count("*").alias("weight"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` of every host that either reaches.

    ``seeds`` has ``host`` and its own ``trust`` and ``distrust``. Both spread
    in the same rounds, trust along the links and distrust against them.
    """
    spark = links.sparkSession
    both = links.select(F.lit("trust").alias("kind"), "source", "target", "weight").unionAll(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    )
    total = both.groupBy("kind", "source").agg(F.sum("weight").alias("total"))
    shares = materialize(spark, both.join(total, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (F.col("weight") / F.col("total")).alias("share")), "host-shares")
    start = seeds.unpivot("host", ["trust", "distrust"], "kind", "mass").where("mass > 0")
    start = materialize(spark, start.groupBy("kind", "host").agg(F.sum("mass").alias("mass")), "host-seeds")
    reached = start
    for number in range(1, ROUNDS + 1):
        passed = shares.join(reached, ["kind", "host"]).select("kind", F.col("target").alias("host"), (F.col("mass") * F.col("share") * DAMPING).alias("mass"))
        kept = start.select("kind", "host", (F.col("mass") * (1 - DAMPING)).alias("mass"))
        reached = passed.unionAll(kept).groupBy("kind", "host").agg(F.sum("mass").alias("mass"))
        if number % WRITTEN == 0:
            reached = materialize(spark, reached, "host-trust")
    mass = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("mass"))), F.lit(0.0)).alias(kind)
    return reached.groupBy("host").agg(mass("trust"), mass("distrust"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    ``rules`` are (verdict, host, beginning of the path) and few enough to
    stand in the plan; the longest one that fits a URL decides. A rule fits
    its host and all hosts below it. Other pages take the verdict of their
    host, which is to allow it where neither trust nor distrust reaches it.
    Null URLs and those without ``://`` have an empty host and path and are
    allowed. Repeated rows are judged each on its own.
    """
    spark = pages.sparkSession
    parts = pages.select(F.col(id).alias("id"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"), F.col(html).alias("html"))
    ruled = parts.withColumn("found", longest_rule(rules))
    count = lambda verdict: F.count_if(F.col("found.verdict") == verdict).cast("double")
    seeds = ruled.where("host != ''").groupBy("host").agg(count("allow").alias("trust"), count("block").alias("distrust"))
    reached = spread(host_links(parts), seeds)
    blocked = reached.where(F.col("distrust") > DISTRUSTED * (F.col("trust") + F.col("distrust"))).select("host", F.lit("block").alias("hosts"))
    judged = ruled.select("id", "host", "path", "found").join(blocked, "host", "left")
    verdict = F.coalesce("found.verdict", "hosts", F.lit("allow"))
    return judged.select(F.col("id").alias(id), "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))
