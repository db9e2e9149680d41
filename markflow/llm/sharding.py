"""Cuts a corpus into contiguous shards of equal bytes by global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markflow.sources.storage import cut_lineage


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """Per document its shard (0 to ``shards`` - 1) and its place there.

    Documents are ordered by ``doc_id`` (null first; equal ids by the text's
    checksum). A document's size is its text's UTF-8 bytes plus 1, so a null
    or empty text has size 1. Its shard is where the middle of its bytes falls
    when all bytes are cut at ``shards`` equal targets; a shard is off its
    target by at most one document's size.

    Only ids, sizes and checksums are shuffled. Each range of ids is summed on
    its own; the ranges' totals, one row each, give every range its offset.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    ranged = cut_lineage(
        sized.repartitionByRange("doc_id", "text_crc32", "size").withColumn("part", F.spark_partition_id())
    )
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
    )
    all_bytes = totals.agg(F.sum("bytes").alias("all_bytes"))
    inside = Window.partitionBy("part").orderBy("doc_id", "text_crc32", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        ranged.withColumns({"end": F.sum("size").over(inside), "row": F.count("*").over(inside)})
        .join(F.broadcast(offsets), "part")
        .join(F.broadcast(all_bytes))
        .select(
            "doc_id", "size", "text_crc32",
            (F.col("row") + F.col("rows_before") - 1).alias("row"),
            F.expr(f"int((2 * (bytes_before + end) - size) * {shards} div (2 * all_bytes))").alias("shard"),
        )
    )
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )
