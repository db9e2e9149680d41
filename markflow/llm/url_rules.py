"""Allow and block rules for URLs, matched by a sort-merge range join.

A host's key is its labels reversed (``com.example.www.``), which turns "this
host and its subdomains" into an interval of keys. Hosts and rules, sorted by
key, are swept once; a stack holds the rules whose intervals enclose the
current key, the innermost on top.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOSTS_PER_SLICE = 50_000
SPLITTER_SAMPLE = 20_000
RULE_TYPE = "array<struct<host string, path string, verdict string>>"


def url_host(url: Column) -> Column:
    """Lower-cased text between ``://`` and the next ``/``, ``?``, ``#`` or the
    end; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty like the host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by slice and key, rules before hosts: each host with the
    rules that enclose it."""
    stack: list[tuple[str, list[dict]]] = []
    current = None
    for batch in batches:
        hosts, active = [], []
        for part, key, name, rules in zip(batch["slice"], batch["key"], batch["host"], batch["rules"]):
            if part != current:
                stack, current = [], part
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rules is not None:
                stack.append((key, list(rules)))
            elif stack:
                hosts.append(name)
                active.append([r for _, own in stack for r in own])
        yield pd.DataFrame({"host": pd.Series(hosts, dtype=object), "active": pd.Series(active, dtype=object)})


def active_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Each distinct host that any rule's host encloses, with those rules.

    Keys are dealt into slices of about ``HOSTS_PER_SLICE`` hosts by splitters
    from a bounded sample; the sample affects balance only. A rule goes to
    every slice that its interval meets.
    """
    spark = hosts.sparkSession
    keyed = hosts.select("host").distinct().withColumn("key", host_key(F.col("host")))
    n = keyed.count()
    share = min(1.0, SPLITTER_SAMPLE / max(n, 1))
    sample = sorted(r.key for r in keyed.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000)).select("key").toLocalIterator())
    slices = max(1, min(n // HOSTS_PER_SLICE + 1, len(sample)))
    splitters = spark.sparkContext.broadcast([sample[len(sample) * k // slices] for k in range(1, slices)])

    @F.pandas_udf("int")
    def slice_of(key: pd.Series) -> pd.Series:
        return key.map(lambda k: bisect_right(splitters.value, k)).astype("int32")

    by_host = (
        rules.where("host is not null and path is not null")
        .groupBy("host").agg(F.collect_set(F.struct("host", "path", "verdict")).alias("rules"))
        .withColumn("key", host_key(F.col("host")))
        .withColumn("slice", F.explode(F.sequence(slice_of("key"), slice_of(F.concat("key", F.lit("\U0010ffff"))))))
    )
    rows = keyed.select(slice_of("key").alias("slice"), "key", "host", F.lit(None).cast(RULE_TYPE).alias("rules"))
    return (
        rows.unionByName(by_host)
        .repartition("slice")
        .sortWithinPartitions("slice", "key", F.col("rules").isNull())
        .mapInPandas(_sweep, f"host string, active {RULE_TYPE}")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict on every page's URL, by the longest rule that fits.

    A rule (``host``, ``path``, ``verdict``) fits its host and all subdomains
    when the URL's path starts with the rule's. The longest host wins, then
    the longest path, then, for contradicting copies of one rule, ``block``.
    URLs that no rule fits, null ones included, get ``default``.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    fitting = F.filter("active", lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(
        F.length(r["host"]).alias("h"), F.length(r["path"]).alias("p"), r["verdict"].alias("verdict"),
        F.concat(r["host"], r["path"]).alias("rule"),
    )))
    return (
        parsed.join(active_rules(parsed, rules), "host", "left")
        .withColumn("best", best)
        .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )
