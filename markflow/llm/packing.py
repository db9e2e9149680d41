"""Packs tokenised documents into training sequences of balanced cost.

A document's cost is linear in its length (the dense layers) plus quadratic
(attention within the document). Documents go, longest first, to the
cheapest sequence that still has room for them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markflow.llm.word_bpe import WordCodec

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Cost of one token in the dense layers, in units of one token attending to
# one other: about six times the width of a small model.
LINEAR_COST = 4608.0
SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def cost(length: np.ndarray | int) -> np.ndarray | float:
    return LINEAR_COST * length + length * length / 2.0


def pack(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> list[Piece]:
    """Places every token of documents of ``lengths`` in a sequence.

    There are as many sequences as the tokens fill, and they end up full. The
    rest, less than one sequence, makes sequences whose lengths are powers of
    two, so nothing is padded. A document is cut where it is longer than a
    sequence and where no sequence has room for it whole.
    """
    total = int(lengths.sum())
    sizes = [capacity] * (total // capacity) + [1 << b for b in range(capacity.bit_length(), -1, -1) if (total % capacity) >> b & 1]
    room, load = np.array(sizes, dtype=np.int64), np.zeros(len(sizes))
    pieces, opened = [], 0

    def place(document: int, start: int, length: int, sequence: int) -> None:
        pieces.append(Piece(document, start, length, sequence, sizes[sequence] - int(room[sequence])))
        room[sequence] -= length
        load[sequence] += cost(length)

    starts = np.zeros(len(lengths), dtype=np.int64)
    for document in np.flatnonzero(lengths >= capacity).tolist():
        while lengths[document] - starts[document] >= capacity:
            place(document, int(starts[document]), capacity, opened)
            starts[document] += capacity
            opened += 1
    rest = lengths - starts
    for document in np.argsort(-rest, kind="stable").tolist():
        left, start = int(rest[document]), int(starts[document])
        while left:
            fits = room >= left
            sequence = int(np.argmin(np.where(fits if fits.any() else room > 0, load, np.inf)))
            length = min(left, int(room[sequence]))
            place(document, start, length, sequence)
            left, start = left - length, start + length
    return pieces


def pack_documents(docs: DataFrame, tokenizer_json: bytes, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: where it lies and which ids it holds.

    Texts are tokenised whole and end with ``END_OF_DOCUMENT``; a null or
    empty text is that id alone. Repeated rows are packed each. Sequences are
    filled from one batch of documents at a time, in the task that reads it:
    there is no shuffle, and a batch wastes nothing, so larger groups would
    not pack better. ``sequence_id`` is unique over all tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec, used = WordCodec(shared.value), TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, bounds = codec.encode(batch["text"].tolist())
            ids = np.insert(ids, bounds[1:], END_OF_DOCUMENT).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            lengths = np.diff(bounds)
            pieces = pack(lengths, capacity)
            out = pd.DataFrame(pieces, columns=Piece._fields)
            begin = (bounds[out["document"]] + out["start"]).tolist()
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].array[out["document"]],
                "start": out["start"],
                "length": out["length"],
                "ids_crc32": [zlib.crc32(ids[a : a + n]) for a, n in zip(begin, out["length"].tolist())],
                "doc_tokens": lengths[out["document"]],
                "sequence_id": out["sequence"] + used,
                "offset": out["offset"],
            })
            used += int(out["sequence"].max()) + 1

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, SCHEMA)
