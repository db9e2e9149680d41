"""Quality classifier: logistic regression on hashed word n-grams, trained
with follow-the-regularised-leader updates.

A word is seen as itself (case folded) and as its shape: which kinds of bytes
it holds and whether it repeats the word before. Runs of up to three words tell
prose from ordinary words in a wrong order; runs of up to three shapes catch tables, symbol noise, shouting and repetition in words never seen
before. A document's features are the relative frequencies of its hashed
n-grams, so texts of every length are judged alike and a score is one sparse
dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markflow.llm.words import find_words, hash_runs, in_parts, mix

BINS = 1 << 18
TRAINING_ROWS = 20_000
THRESHOLD = 0.7
SCALE = 20.0
#: Characters whose n-grams are in memory at once.
_PART = 1 << 20

_KINDS = np.full(256, 64, dtype=np.uint8)
_KINDS[97:123] = 1
_KINDS[128:] = 1
_KINDS[65:91] = 2
_KINDS[48:58] = 4
_KINDS[[ord("."), ord(",")]] = 8
_KINDS[[ord("!"), ord("?")]] = 16
_KINDS[ord("|")] = 32
_U = np.uint64


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bins of all n-grams of ``texts``, one column per kind of n-gram,
    and each text's bounds. An n-gram is filed under its first word."""
    found = find_words(texts, fold_case=True)
    words, n = found.hashes, len(found.hashes)
    if not n:
        return np.empty((0, 6), np.int64), found.bounds
    spans = np.column_stack([found.starts, found.ends]).ravel()
    kinds = np.bitwise_or.reduceat(_KINDS[np.frombuffer(found.data, np.uint8)], spans)[::2].astype(_U)
    again = np.zeros(n, dtype=_U)
    again[1:] = words[1:] == words[:-1]
    shapes = mix(kinds * _U(2) + again + _U(1))
    columns = [words]
    for kind, (units, length) in enumerate([(shapes, 1), (shapes, 2), (shapes, 3), (words, 2), (words, 3)], 1):
        runs = np.zeros(n, dtype=_U)
        runs[: max(n - length + 1, 0)] = hash_runs(units, length)
        for k in range(1, length):  # runs that would leave their text end with it
            ends = found.bounds[1:] - k
            runs[ends[(ends >= found.bounds[:-1]) & (ends >= 0)]] = k
        columns.append(mix(runs + _U(kind)))
    return (np.column_stack(columns) % _U(BINS)).astype(np.int64), found.bounds


def train(rows: Iterator[tuple[str, int]], epochs: int = 4, alpha: float = 0.3, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights (bins, then the bias) learnt from (text, label) in the order given."""
    z, n = np.zeros(BINS + 1), np.zeros(BINS + 1)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[i]) <= l1, 0.0, (np.sign(z[i]) * l1 - z[i]) / ((1.0 + np.sqrt(n[i])) / alpha + l2))

    examples = []
    for text, label in rows:
        bins, _ = features([text])
        where, counts = np.unique(bins, return_counts=True)
        examples.append((where.astype(np.int32), counts.astype(np.int32), SCALE / max(len(bins), 1), label))
    for _ in range(epochs):
        for where, counts, share, label in examples:
            where, x = np.append(where, BINS), np.append(counts * share, 1.0)
            w = weights(where)
            g = (1.0 / (1.0 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[where] += g - (np.sqrt(n[where] + g * g) - np.sqrt(n[where])) / alpha * w
            n[where] += g * g
    return weights(slice(None))


def score(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each text."""
    return np.concatenate([np.empty(0), *(_score_part(texts[part], weights) for part in in_parts(texts, _PART))])


def _score_part(texts: list[str], weights: np.ndarray) -> np.ndarray:
    bins, bounds = features(texts)
    sums = np.concatenate([[0.0], np.cumsum(weights[bins].sum(axis=1))])
    sizes = np.maximum(np.diff(bounds), 1)
    return 1.0 / (1.0 + np.exp(-np.clip((sums[bounds[1:]] - sums[bounds[:-1]]) * SCALE / sizes + weights[BINS], -35, 35)))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learns from the labelled documents, at most about ``max_rows`` of them,
    chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1). Null ids, texts and
    labels teach nothing. Without any labelled row all weights are zero, and
    every score is one half.
    """
    known = labels.where("label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    share = min(1.0, max_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64(F.col("doc_id"), F.lit(7)), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id")

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["order", "text"])
        return pd.DataFrame({"weights": [train(zip(group["text"], group["label"])).astype("<f4").tobytes()]})

    model = (
        rows.select("text", "label", F.xxhash64("doc_id").alias("order"))
        .groupBy(F.lit("all")).applyInPandas(learn, "weights binary").first()
    )
    return np.frombuffer(model[0], "<f4").astype(float) if model else np.zeros(BINS + 1)


def score_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` of every document; a null text counts as empty.
    The weights, of fixed size, are broadcast; texts are not shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "score": score(batch["text"].tolist(), shared.value)})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, "doc_id long, score double")


def keep_good(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns.
    Weights that nothing was learnt for keep every document."""
    if not weights.any():
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def quality(text: pd.Series) -> pd.Series:
        return pd.Series(score(text.tolist(), shared.value))

    return docs.where(quality(F.coalesce("text", F.lit(""))) >= threshold)
