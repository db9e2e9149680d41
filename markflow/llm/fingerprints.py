"""Document fingerprints from closed syncmers over words.

A run of ``RUN`` words is chosen when the smallest of its words' hashes stands
at either end. Whether a run is chosen depends on its own words alone, so the
same passage gives the same anchors in every document. A fingerprint is the
``SKETCH`` smallest anchor hashes of a text. Everything here is a column
expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN = 3
SKETCH = 64


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _chosen(words: Column) -> Column:
    """The hashes of the closed syncmers of an array of word hashes."""

    def closed(start: Column) -> Column:
        inner = F.least(*[words[start + k] for k in range(1, RUN - 1)]) if RUN > 3 else words[start + 1]
        return F.least(words[start], words[start + RUN - 1]) <= inner

    starts = F.when(F.size(words) >= RUN, F.sequence(F.lit(0), F.size(words) - RUN)).otherwise(F.array().cast("array<int>"))
    return F.transform(F.filter(starts, closed), lambda i: F.xxhash64(*[words[i + k] for k in range(RUN)]))


def sketch(text: Column) -> Column:
    """The anchors kept of ``text``, ascending, as an array of long.

    A null text counts as empty. A text without any chosen run, such as one of
    fewer than ``RUN`` words, has the hash of its whole word sequence as its
    only anchor, so no sketch is empty and equal texts have equal sketches.
    """
    words = F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " ")), " ")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def smallest(h: Column) -> Column:
        return _bind(
            F.slice(F.array_distinct(F.sort_array(_chosen(h))), 1, SKETCH),
            lambda found: F.when(F.size(found) > 0, found).otherwise(F.array(F.xxhash64(h))),
        )

    return _bind(hashes, smallest)


def fingerprint(anchors: Column) -> Column:
    """A sketch as one string, 16 hexadecimal digits an anchor."""
    return F.array_join(F.transform(anchors, lambda a: F.lpad(F.lower(F.hex(a)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common anchors of two sketches' texts, 0 to 1: of the
    smallest anchors of both together, those that both have."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    return _bind(union, lambda u: F.size(F.array_intersect(F.array_intersect(a, b), u)) / F.size(u))
