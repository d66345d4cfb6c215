"""Judging web pages by URL rules and by trust that spreads over links between hosts.

A host is distrusted as far as its links lead to pages that a block rule names, and trusted as
far as the links to it come from pages that an allow rule names. Both are read from the host's
own personalised PageRank: that of a surfer who starts there and follows links, forward for
distrust and backward for trust, until a page with a rule. So a blocked host counts in full for
everyone who links there, however many they are.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.tables import write_once

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"(?i)\bhref\s*=\s*[\"']?\s*([^\"'\s>]+)"
_ABSOLUTE = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)"


def _lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for NULL."""
    url = F.coalesce(url, F.lit(""))
    return _lower(F.regexp_extract(url, _URL, 1)), F.regexp_extract(url, _URL, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path prefix, such as ``example.net/en/``) that fits, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``links`` between hosts; a relative link leads to the page's own host.

    ``pages`` needs ``host`` and ``html``. Links to mail, script and other addresses without a host are skipped.
    """
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("link"))
    named = F.regexp_extract("link", _ABSOLUTE, 1)
    local = ~F.col("link").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:")
    target = F.when(named != "", _lower(named)).when(local, F.col("host"))
    return links.select(F.col("host").alias("source"), target.alias("target")).where("target is not null").groupBy(
        "source", "target").agg(F.count(F.lit(1)).alias("links"))


def _reach(hosts: DataFrame, own: str, edges: DataFrame, damping: float, rounds: int, enough: float) -> DataFrame:
    """``host`` and ``score``: the chance that a surfer from there ends on pages of the kind ``own``.

    The surfer stops on a page with a rule, and else follows one of ``edges`` (source, target, share) or gives up.
    """
    scores = hosts.select("host", F.col(own).alias("score"))
    for _ in range(rounds):
        ahead = edges.join(scores, F.col("target") == F.col("host")).groupBy(F.col("source").alias("host")).agg(
            F.sum(F.col("score") * F.col("share")).alias("ahead"))
        after = hosts.join(ahead, "host", "left").join(scores, "host").select(
            "host", (F.col(own) + damping * (1 - F.col("allowed") - F.col("blocked")) * F.coalesce("ahead", F.lit(0.0))).alias("score"),
            F.col("score").alias("before"))
        after = write_once(after, "hosts")
        scores = after.select("host", "score")
        if (after.agg(F.max(F.abs(F.col("score") - F.col("before")))).first()[0] or 0.0) < enough:
            break
    return scores


def judge_pages(
    pages: DataFrame, rules: dict[str, str], threshold: float = 0.5, damping: float = 0.85, rounds: int = 30
) -> DataFrame:
    """Allow or block every page.

    ``rules`` maps a host and path prefix to ``allow`` or ``block``; a rule holds for its host
    and all subdomains, and the longest that fits decides. Other pages go by their host: it is
    blocked when its distrust exceeds its trust by more than ``threshold``. Both are between 0 and
    1 and start from the share of its pages that such rules name, so a host without links to or
    from others is blocked when rules block most of it, and one without rules when most of its
    links to other hosts lead to blocked pages. Links within a host do not count. Scores are
    stable to 0.001 or after ``rounds`` rounds.

    Input: ``page_id``, ``url``, ``html``. Output per row: ``page_id``, ``host``, ``path``,
    ``rule`` (NULL if none fits), ``verdict``, ``trust``, ``distrust``. Pages without a host are
    judged together; hosts that are only linked to pass scores on but have no rules of their own.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    judged = write_once(parts.select("page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("rule")), "hosts")
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None).cast("string")
    judged = judged.withColumn("ruled", verdicts)
    links = write_once(host_links(parts).where("source != target"), "hosts")

    def share(of: str) -> Column:
        return F.sum(F.when(F.col("ruled") == of, 1.0).otherwise(0.0)) / F.count(F.lit(1))

    own = judged.groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
    hosts = own.union(links.select("target", F.lit(0.0), F.lit(0.0))).groupBy("host").agg(
        F.max("allowed").alias("allowed"), F.max("blocked").alias("blocked"))
    hosts = write_once(hosts, "hosts")

    def edges(start: str, end: str) -> DataFrame:
        """Each host's links as shares."""
        ends = links.select(F.col(start).alias("source"), F.col(end).alias("target"), "links")
        sums = ends.groupBy("source").agg(F.sum("links").alias("all"))
        return write_once(ends.join(sums, "source").select("source", "target", (F.col("links") / F.col("all")).alias("share")), "hosts")

    trust = _reach(hosts, "allowed", edges("target", "source"), damping, rounds, 0.001)
    distrust = _reach(hosts, "blocked", edges("source", "target"), damping, rounds, 0.001)
    scores = trust.withColumnRenamed("score", "trust").join(distrust.withColumnRenamed("score", "distrust"), "host")
    by_host = F.when(F.col("distrust") - F.col("trust") > threshold, "block").otherwise("allow")
    return judged.join(scores, "host").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"), "trust", "distrust")
