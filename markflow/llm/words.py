"""Word sequences as arrays of 64-bit hashes, computed a batch of texts at a
time.

A word is a longest run of bytes other than the space and the controls 9 to
13. A word's hash is a polynomial over its bytes, read off prefix sums, so a
batch costs a few array passes and no Python loop over words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

BREAKS = b" \t\n\v\f\r"
_BREAK = re.compile(rb"[ \t-\r]")
_SLICE = 1 << 17

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = _U(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits (a bijection)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=_U)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
_BYTE[list(BREAKS)] = 0
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_UP: np.ndarray = _powers(_BASE, 1)
_DOWN: np.ndarray = _powers(_INVERSE, 1)


def _hash_slice(data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, start and end positions of the words of ``data``."""
    global _UP, _DOWN
    if len(_UP) <= len(data):
        _UP, _DOWN = _powers(_BASE, len(data) + 1), _powers(_INVERSE, len(data) + 1)
    values = table[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.not_equal(values, 0, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    values *= _UP[: len(data)]
    sums = np.zeros(len(data) + 1, dtype=_U)
    np.cumsum(values, out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _DOWN[starts]
    return mix(hashes ^ (ends - starts).astype(_U) * _STEP), starts, ends


class Words(NamedTuple):
    """The words of some texts, in order. Text ``i`` has the words
    ``bounds[i]`` to ``bounds[i + 1]``; word ``k`` is
    ``data[starts[k]:ends[k]]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: bytes

    def text(self, k: int) -> bytes:
        return self.data[self.starts[k] : self.ends[k]]


def find_words(texts: Iterable[str | None], fold_case: bool = False) -> Words:
    """All words of ``texts``; a null text has none.

    ``fold_case`` gives A-Z the hashes of a-z. Texts of any length are read
    whole, a slice at a time, cut between words.
    """
    coded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    at = np.cumsum([0] + [len(c) + 1 for c in coded])
    joined = b"\n".join(coded) + b"\n"
    data, table = np.frombuffer(joined, dtype=np.uint8), _FOLDED if fold_case else _BYTE
    parts, begin = [(np.empty(0, _U), np.empty(0, np.int64), np.empty(0, np.int64))], 0
    while begin < len(joined):
        cut = _BREAK.search(joined, min(begin + _SLICE, len(joined) - 1))
        end = cut.end() if cut else len(joined)
        h, s, e = _hash_slice(data[begin:end], table)
        parts.append((h, s + begin, e + begin))
        begin = end
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts))
    return Words(hashes, np.searchsorted(starts, at), starts, ends, joined)


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, _U)
    out = hashes[:n].copy()
    for k in range(1, length):
        out *= _STEP
        out += hashes[k : k + n]
    return mix(out)


def runs_within(bounds: np.ndarray, length: int) -> np.ndarray:
    """Start positions of the runs of ``length`` words that lie in one text."""
    sizes = np.maximum(np.diff(bounds) - length + 1, 0)
    first = np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
    return first + np.arange(len(first))


def in_parts(texts: list[str | None], characters: int) -> Iterator[slice]:
    """Slices of ``texts`` of about ``characters`` each, to bound the arrays
    made from them. A longer text has a slice of its own."""
    begin = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text or "") > characters:
            yield slice(begin, k)
            begin, size = k, 0
        size += len(text or "")
    if begin < len(texts):
        yield slice(begin, len(texts))
