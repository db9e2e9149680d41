"""Whom supervisors answer for, directly and through other supervisors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markflow import config
from markflow.sources.storage import cut_lineage


def supervision_reach(roles: DataFrame) -> DataFrame:
    """Per supervisor how many people are one link below (``direct``) and any
    number of links below (``total``), the links to the farthest of them by the
    shortest chain (``levels``), and whether a chain leads back (``circular``).

    Each turn joins the chains found so far with each other, so their length
    doubles; of several chains between two people the shortest stays. Turns end
    once none is new or shorter, in circles too. Each is written, so plans stay short.
    """
    held = roles.where((F.lower("role") == "supervisor") & (F.col("contextlevel") == config.CONTEXT_USER))
    ends = ["supervisor_id", "person"]
    chains = cut_lineage(
        held.select(F.col("userid").alias("supervisor_id"), F.col("instanceid").alias("person")).distinct().withColumn("links", F.lit(1))
    )
    size, before = chains.agg(F.count("*"), F.sum("links")).first(), None
    while size != before:
        on = chains.select(F.col("supervisor_id").alias("person"), F.col("person").alias("below"), F.col("links").alias("more"))
        longer = chains.join(on, "person").select("supervisor_id", F.col("below").alias("person"), (F.col("links") + F.col("more")).alias("links"))
        chains = cut_lineage(chains.unionByName(longer).groupBy(*ends).agg(F.min("links").alias("links")))
        size, before = chains.agg(F.count("*"), F.sum("links")).first(), size
    other = F.col("person") != F.col("supervisor_id")
    return chains.groupBy("supervisor_id").agg(
        F.count(F.when(other & (F.col("links") == 1), 1)).alias("direct"),
        F.count(F.when(other, 1)).alias("total"),
        F.coalesce(F.max(F.when(other, F.col("links"))), F.lit(0)).alias("levels"),
        F.coalesce(F.bool_or(~other), F.lit(False)).alias("circular"),
    )
