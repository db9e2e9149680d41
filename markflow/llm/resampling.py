"""Draws documents that resemble a target text collection.

Every run of one to three words is hashed into a bucket. A bucket's gain is the
logarithm of how much more frequent it is in the target than in the corpus; a
document weighs the sum of its features' gains. Noise of the Gumbel distribution
is added, so that taking the highest scores draws without replacement in
proportion to the exponential weights.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markflow.llm.words import in_parts
from markflow.sources.storage import cut_lineage

BUCKETS = 10000
LONGEST_RUN = 3
LEAST_WORDS = 20
PERCENT = 5
SCALE = 1000
# A search step counts the rows above this many thresholds at once.
THRESHOLDS = 16
PART_CHARACTERS = 1 << 20

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_SPACE = zlib.crc32(b" ")
POLYNOMIAL = 0xEDB88320  # of CRC-32, lowest power first
_SHIFTS: dict[int, np.ndarray] = {}


def _shift_table(length: int) -> np.ndarray:
    """What ``length`` further bytes of zeros make of a CRC-32, per byte of it:
    the checksum is linear, so four look-ups give the new value."""
    if length not in _SHIFTS:
        bits = np.left_shift(1, np.arange(32)).astype(np.uint32)
        if length == 1:
            moved = bits >> 8
            for k in range(8):
                value = 1 << k
                for _ in range(8):
                    value = value >> 1 ^ (POLYNOMIAL if value & 1 else 0)
                moved[k] = value
        else:
            moved = _shift(_shift(bits, length // 2), length - length // 2)
        chosen = np.arange(256)[:, None] >> np.arange(8) & 1 == 1
        _SHIFTS[length] = np.stack(
            [np.bitwise_xor.reduce(np.where(chosen, moved[k : k + 8], np.uint32(0)), axis=1) for k in range(0, 32, 8)]
        )
    return _SHIFTS[length]


def _shift(crc: np.ndarray, length: int) -> np.ndarray:
    steps = [length] if length <= 256 else [1 << k for k in range(length.bit_length()) if length >> k & 1]
    for table in map(_shift_table, steps):
        crc = table[0, crc & 255] ^ table[1, crc >> 8 & 255] ^ table[2, crc >> 16 & 255] ^ table[3, crc >> 24]
    return crc


def _append(crc: np.ndarray, other: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of two joined byte strings from those of its parts. ``lengths``
    are the second parts' lengths."""
    out = np.empty_like(crc)
    order = np.argsort(lengths, kind="stable")
    edges = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
    for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        same = order[begin:end]
        out[same] = _shift(crc[same], int(lengths[same[0]]))
    return out ^ other


def find_features(texts: Iterable[str | None], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all features of ``texts``, the number of the text each is
    of, and the number of words per text.

    Words are runs of ASCII letters (case ignored), digits and non-ASCII
    characters. A feature is one to three consecutive words joined by a space;
    its bucket is the CRC-32 of its UTF-8 bytes modulo ``buckets``.
    """
    words = [_WORD.findall((t or "").encode("utf-8", "surrogatepass").lower()) for t in texts]
    counts = np.array([len(w) for w in words], dtype=np.int64)
    crc = np.fromiter((zlib.crc32(w) for ws in words for w in ws), np.uint32, counts.sum())
    lengths = np.fromiter((len(w) for ws in words for w in ws), np.int64, counts.sum())
    owner = np.repeat(np.arange(len(words)), counts)
    spaced = _append(np.full(len(crc), _SPACE, dtype=np.uint32), crc, lengths)
    found, owners, run = [crc % buckets], [owner], crc
    for length in range(2, LONGEST_RUN + 1):
        run = _append(run[:-1], spaced[length - 1 :], lengths[length - 1 :] + 1)
        inside = owner[: len(run)] == owner[length - 1 :]
        found.append(run[inside] % buckets)
        owners.append(owner[: len(run)][inside])
    return np.concatenate(found), np.concatenate(owners), counts


def count_buckets(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket. Each task sends
    one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            values = batch["text"].to_pylist()
            for part in in_parts(values, PART_CHARACTERS):
                total += np.bincount(find_features(values[part], buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, dtype=np.int64)
    for row in found.collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """``SCALE`` times the logarithm of each bucket's share of ``target`` over
    its share of ``corpus``, rounded down; every bucket counts once more."""
    s_all, t_all, n = float(corpus.sum()), float(target.sum()), float(len(corpus))
    ratios = (target + 1.0) * (s_all + n) / ((corpus + 1.0) * (t_all + n))
    return np.array([math.floor(SCALE * math.log(r)) for r in ratios.tolist()], dtype=np.int64)


def _noise(seed: int) -> Column:
    """A document's Gumbel noise in units of 1 / ``SCALE``, fixed by its id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((drawn + 0.5) / float(1 << 32)))).cast("long")


def _search(rows: DataFrame, value: str, wanted: int) -> int | None:
    """The ``wanted``-th highest ``value`` of ``rows``, or None if there are
    fewer rows. Each turn counts the rows above some thresholds and keeps the
    interval between two of them; no row is sorted or collected."""
    low, high, n = rows.agg(F.min(value), F.max(value), F.count(value)).first()
    if wanted < 1 or n < wanted:
        return None
    while low < high:
        step = max(1, (high - low) // THRESHOLDS)
        cuts = [c for c in (low + step * (k + 1) for k in range(THRESHOLDS)) if c <= high]
        above = rows.agg(*[F.count(F.when(F.col(value) >= c, 1)) for c in cuts]).first()
        enough = sum(count >= wanted for count in above)
        low, high = ([low, *cuts][enough], cuts[enough] - 1 if enough < len(cuts) else high)
    return low


def draw(scored: DataFrame, wanted: int) -> DataFrame:
    """``scored`` (a stored table with ``doc_id``, ``score`` and ``eligible``)
    with ``rank``: 1 to ``wanted`` for the eligible rows of highest score, ties
    by smaller ``doc_id`` (null last), null for the others."""
    keyed = scored.withColumn("late", -F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    pool = keyed.where("eligible")
    cutoff = _search(pool, "score", wanted)
    if cutoff is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    above = pool.where(F.col("score") > cutoff).count()
    latest = _search(pool.where(F.col("score") == cutoff), "late", wanted - above)
    drawn = F.col("eligible") & ((F.col("score") > cutoff) | ((F.col("score") == cutoff) & (F.col("late") >= latest)))
    ranges = cut_lineage(
        keyed.where(drawn)
        .repartitionByRange(F.col("score").desc(), F.col("late").desc())
        .withColumn("range", F.spark_partition_id())
    )
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("range").agg(F.count("*").alias("n")).select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("range").orderBy(F.col("score").desc(), F.col("late").desc())
    placed = ranges.join(F.broadcast(offsets), "range").withColumn("rank", F.row_number().over(inside) + F.col("before"))
    # Only rows that repeat the last one drawn can be too many.
    ranked = placed.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")).cast("long"))
    others = keyed.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*scored.columns, "rank").unionByName(others.select(*scored.columns, "rank"))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = 42,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Draws ``percent`` of the documents with ``least_words`` or more words,
    those most like ``target`` likelier.

    Returns for every row of ``docs`` (``doc_id``, ``text``) ``n_features``,
    ``weight``, ``score`` and ``rank``: 1 for the highest score drawn, null if
    not drawn. A null text has no features. Rows with equal id and text are
    separate rows with equal scores. If ``target`` is empty, rare features
    weigh more; an empty ``docs`` gives an empty result.
    """
    gains = bucket_gains(count_buckets(docs, buckets), count_buckets(target, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["text"].to_pylist()
            for part in in_parts(values, PART_CHARACTERS):
                found, owner, words = find_features(values[part], buckets)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"][part],
                    "n_features": np.bincount(owner, minlength=len(words)),
                    "weight": np.bincount(owner, gains[found], len(words)).astype(np.int64),
                    "eligible": words >= least_words,
                })

    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_features long, weight long, eligible boolean"
    )
    scored = cut_lineage(weighed.withColumn("score", F.col("weight") + _noise(seed)))
    wanted = percent * scored.where("eligible").count() // 100
    return draw(scored, wanted).select("doc_id", "n_features", "weight", "score", "rank")

