"""Deals documents into blocks small enough to hold in one task's memory.

What a block needs to know about the corpus it asks for and gets as rows; the
corpus's own tables are never held by a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20
BLOCK = "__block"


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``docs`` with a column ``BLOCK``, and the number of blocks, each of
    about ``block_bytes`` of text. Rows with equal ``doc_id`` share a block."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size) // block_bytes + 1
    return docs.withColumn(BLOCK, F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")), blocks
