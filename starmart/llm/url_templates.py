"""URL filtering by path templates, learned from the URLs that rules have labelled.

A template is a host with a path in which variable segments are wildcards. The tree of
templates grows level by level. At each level, a segment keeps a branch of its own if it is
frequent below its parent and its share of blocked URLs differs clearly from the parent's.
Other segments merge into one wildcard branch, but those with labels only join segments
without if they are a pattern: most segments there have labels, and nearly all of these say the
same. A few labelled sections thus say nothing about the sections beside them, however many
URLs they have. A template is settled once it has no labels or a single path, so the tree
is as deep as the labels need it. Shares are smoothed towards one half, where branches without labels stay. A URL
that no rule decides is blocked if nearly all of its template's smoothed labels are.

Everything is built from DataFrame functions over distinct host and path pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

WILDCARD = "*"
PRIOR = 4.0  # labels, half of them blocked, that every template starts with
ALIKE = 0.8  # the smoothed part of labelled segments that has to agree in a pattern


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def deciding_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` that fits, or null.

    A rule is a host and the start of a path, like ``example.com/de/``. It fits the host and
    all its subdomains.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, start = rule.partition("/")
        there = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(there & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def path_templates(urls: DataFrame, min_share: float = 0.05, min_count: int = 5, distinct_at: float = 2.0) -> DataFrame:
    """The template of each URL and its smoothed share of blocked ones.

    ``urls`` has a row for each ``host`` and ``path``, with the numbers of URLs, ``n``, of
    labelled ones, ``labelled``, and of ``blocked`` ones. Adds ``template`` and ``purity``. A
    segment is frequent from ``min_count`` URLs and a share of ``min_share`` below its parent
    on; its share of blocked URLs is distinct from ``distinct_at`` standard errors on. A segment
    named like the wildcard is written ``%2A``; all that follows a settled template is ``**``.
    """
    checkpoint_root(urls.sparkSession)
    sums = [F.sum(c).alias(c) for c in ("n", "labelled", "blocked")]
    purity = (F.col("blocked") + PRIOR / 2) / (F.col("labelled") + PRIOR)
    nodes = urls.withColumns({
        "_segments": F.filter(F.split("path", "/"), lambda s: s != ""),
        "template": F.col("host"),
    })
    settled, level = [], 0
    while True:
        undecided = nodes.groupBy("template").agg(F.count("*").alias("paths"), F.sum("labelled").alias("labels"))
        undecided = undecided.where("paths > 1 AND labels > 0").select("template", F.lit(True).alias("_undecided"))
        more = F.size("_segments") > level
        marked = nodes.join(undecided, "template", "left").withColumn("_open", more & F.col("_undecided").isNotNull()).checkpoint()
        rest = F.when(more, F.lit("/**")).otherwise("")
        settled.append(marked.where("NOT _open").select(*urls.columns, F.concat("template", rest).alias("template")))
        nodes = marked.where("_open").drop("_undecided", "_open")
        if nodes.isEmpty():
            break
        below = nodes.withColumn("segment", F.get("_segments", F.lit(level)))
        branches = below.groupBy("template", "segment").agg(*sums).checkpoint()
        # Each labelled segment has one vote, however many URLs it has.
        share = F.try_divide("blocked", "labelled")
        parents = branches.groupBy("template").agg(
            *sums, F.count("*").alias("segments"), F.count(share).alias("voters"), F.coalesce(F.sum(share), F.lit(0.0)).alias("votes")
        )
        vote = (F.col("votes") + PRIOR / 2) / (F.col("voters") + PRIOR)
        pattern = (2 * F.col("voters") > F.col("segments")) & (F.greatest(vote, 1 - vote) >= ALIKE)
        parents = parents.select(
            "template", F.col("n").alias("n_parent"), purity.alias("parent"), F.try_divide("votes", "voters").alias("usual"),
            (pattern | (F.col("voters") == F.col("segments"))).alias("mergeable"),
        )
        error = F.sqrt(F.greatest(F.col("parent") * (1 - F.col("parent")), F.lit(0.01)) / (F.col("labelled") + PRIOR))
        frequent = (F.col("n") >= min_count) & (F.col("n") >= min_share * F.col("n_parent"))
        distinct = F.abs(purity - F.col("parent")) >= distinct_at * error
        similar = F.col("mergeable") & (F.abs(share - F.col("usual")) <= 1 - ALIKE)
        own = F.when(F.col("labelled") > 0, (frequent & distinct) | ~similar).otherwise(frequent & F.col("usual").isNotNull())
        kept = branches.join(parents, "template").where(own).select("template", F.col("segment").alias("own")).checkpoint()
        here = (nodes.template == kept.template) & (F.get(nodes._segments, F.lit(level)) == kept.own)
        name = F.when(F.col("own") == WILDCARD, "%2A").otherwise(F.col("own"))
        step = F.concat(nodes.template, F.lit("/"), F.coalesce(name, F.lit(WILDCARD)))
        nodes = nodes.join(kept, here, "left").select(*urls.columns, "_segments", step.alias("template"))
        level += 1
    nodes = reduce(DataFrame.unionByName, settled)
    known = nodes.groupBy("template").agg(*sums).select("template", purity.alias("purity")).checkpoint()
    return nodes.join(known, "template")


def judge_urls(pages: DataFrame, block: Sequence[str], allow: Sequence[str], threshold: float = 0.8) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict``.

    The longest rule that fits a URL decides, and labels it. Any other URL is blocked if its
    template's smoothed share of blocked URLs reaches ``threshold``. Null URLs and those without
    ``://`` have an empty host and path, and are judged as one template. Columns of the same
    names are replaced. An empty table stays empty.
    """
    pages = pages.drop("host", "path", "rule", "template", "purity", "verdict")
    located = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    ruled = located.withColumn("rule", deciding_rule(F.col("host"), F.col("path"), [*block, *allow]))
    urls = ruled.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count("rule").alias("labelled"), F.count_if(F.col("rule").isin(*block)).alias("blocked")
    )
    judged = path_templates(urls).select("host", "path", "template", "purity")
    is_blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*block)).otherwise(F.col("purity") >= threshold)
    return ruled.join(judged, ["host", "path"]).select(
        *(F.col(f"`{c}`") for c in pages.columns), "host", "path", "rule", "template", "purity",
        F.when(is_blocked, "block").otherwise("allow").alias("verdict"),
    )
