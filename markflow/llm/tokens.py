"""Byte-level BPE encoding of whole texts by tree reduction, and decoding.

A text is encoded by halves. Two neighbours join by encoding anew only a
window around their border. A position between a non-space and a white-space
character always starts a new match of the split pattern, whatever stands
further left or right, so tokens outside a window that reaches from one such
position to the next are final. The window grows until it finds them.
Decoding concatenates the halves' bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Well below the usual length of a document, so most are encoded by halves.
LEAF_CHARS = 512
_BORDER = re.compile(r"(?<=[^\s\x1c-\x1f\x85])(?=[ \t\n])")


class ByteCodec:
    """Encodes text to token ids and back, by the lines of a rank file."""

    def __init__(self, rank_lines: bytes, leaf: int = LEAF_CHARS):
        import tiktoken

        ranks = {base64.b64decode(t): int(r) for t, r in (x.split() for x in rank_lines.splitlines() if x)}
        self._leaf = leaf
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._bytes[rank] = token
        self._sizes = np.array([len(t) for t in self._bytes], dtype=np.int64)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self._leaf:
            return np.array(self._encoding.encode_ordinary(text), dtype="<u4")
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, text: str, middle: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        reach, begin, end = 64, None, None
        while begin is None or end is None:
            if begin is None:
                low = max(0, middle - reach)
                borders = [m.start() for m in _BORDER.finditer(text, low, middle)]
                begin = borders[-1] if borders else 0 if low == 0 else None
            if end is None:
                high = min(len(text), middle + reach)
                border = _BORDER.search(text, middle + 1, high)
                end = border.start() if border else high if high == len(text) else None
            reach *= 2
        window = self._encoding.encode_ordinary(text[begin:end])
        kept = self._outside(left[::-1], len(text[begin:middle].encode()))
        dropped = self._outside(right, len(text[middle:end].encode()))
        return np.concatenate([left[: len(left) - kept], np.array(window, dtype="<u4"), right[dropped:]])

    def _outside(self, ids: np.ndarray, size: int) -> int:
        """How many of the first ``ids`` make up ``size`` bytes."""
        return int(np.searchsorted(np.cumsum(self._sizes[ids[:size]]), size)) + 1 if size else 0

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self._leaf:
            return b"".join(map(self._bytes.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def read_ranks(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """The rank file ``name`` of a tokenizer folder (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_digests(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """Per document its token count and digests of its ids and decoded bytes.

    A null text counts as empty: no tokens, digests of no bytes. Repeated rows
    each give a row. The vocabulary, of fixed size, is broadcast; each text is
    encoded whole in the task that reads it, without a shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_lines)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = ByteCodec(shared.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = codec.encode(text)
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
