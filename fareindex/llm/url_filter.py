"""URL filter: a blocked Bloom filter of the listed URLs, then an exact hash join of the possible hits.

A rule lists a host and a path with a verdict. It fits a URL whose host is the rule's or a subdomain of it and whose
path starts with the rule's. Each URL offers the keys under which a rule may be listed: every suffix of its host at
a dot with every prefix of its path at a slash (and the whole path), as far as the longest listed ones go. The Bloom
filter drops nearly all of them before anything is shuffled; it has a fixed number of 64-bit blocks, so its broadcast has a fixed size however long
the list grows, and what it wrongly lets through ends in the exact join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareindex.llm.bloom import possible

def canonical_host(url: Column) -> Column:
    """After the first ``://`` up to a slash, question mark, hash or the end, with A-Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def canonical_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Verdict on the ``url`` of every page.

    ``rules`` has ``host``, ``path`` and ``verdict``; a rule's path ends in a slash, or else stands for that one path.
    The longest fitting rule wins (host and path together, then the longer host). Returns a row for each page:
    ``page_id``, ``host``, ``path``, ``rule`` (host and path, null if none fits) and ``verdict`` (``allow`` if none
    fits). A null URL, or one without ``://``, has an empty host and path and is allowed. Repeated pages are judged
    alike, and other columns are ignored.
    """
    parsed = pages.select("page_id", "url").select(
        "page_id",
        F.coalesce(canonical_host(F.col("url")), F.lit("")).alias("host"),
        F.coalesce(canonical_path(F.col("url")), F.lit("")).alias("path"),
    )
    listed = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict").filter(
        "rule_host is not null and rule_path is not null and verdict is not null"
    )
    listed = listed.groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))  # block beats allow

    # No rule has more labels or steps than these, so a long URL offers no more keys than a short one.
    parts = listed.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")))).first()
    most_labels, most_steps = [F.lit(n or 1) for n in parts]
    labels = F.split("host", r"\.")
    hosts = F.transform(
        F.sequence(F.greatest(F.lit(1), F.size(labels) - most_labels + 1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    steps = F.split("path", "/")
    paths = F.transform(
        F.sequence(F.lit(1), F.least(F.size(steps), most_steps)),
        lambda i: F.concat(F.array_join(F.slice(steps, 1, i), "/"), F.when(i < F.size(steps), "/").otherwise("")),
    )
    offered = (
        parsed.select("host", "path").filter("host != ''").distinct()
        .select("host", "path", F.explode(hosts).alias("rule_host"), F.array_distinct(paths).alias("paths"))
        .select("host", "path", "rule_host", F.explode("paths").alias("rule_path"))
    )
    hits = possible(offered, ["rule_host", "rule_path"], listed, ["rule_host", "rule_path"])
    rule = F.concat("rule_host", "rule_path")
    best = (
        hits.join(listed.hint("shuffle_hash"), ["rule_host", "rule_path"])
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length(rule), F.length("rule_host"), rule.alias("rule"), "verdict")).alias("best"))
    )
    return parsed.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
    )
