"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its word shingles. Its signature has ``CHUNKS`` chunks
of ``CHUNK`` symbols, each the low 16 bits of a MinHash. Two signatures that
differ in fewer than ``CHUNKS * (ERRORS + 1)`` symbols have, by the pigeonhole
principle, a chunk with at most ``ERRORS`` differences; every document is filed
under each of its chunks with each choice of ``ERRORS`` symbols left out, so
such a pair always meets. Pairs that meet are confirmed on their full sets.

Only groups are asked for, so pairs inside a group already found are not
tested: each bucket first links its members to one of them, in turns, until few
pairs are left that are in different groups; then all of those are compared,
first by a sketch of their sets, so that texts just below the threshold, of which
a large group can have many, don't become rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markflow.operators.components import connected_components
from markflow.sources.storage import cut_lineage
from markflow.llm.words import find_words, hash_runs, in_parts, mix

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
CHUNKS, CHUNK, ERRORS = 10, 5, 1
#: Pairs that differ in more symbols are dropped before their sets are read. A
#: pair of similarity 0.8 differs in 10 of 50, in over 25 about once in a million.
FARTHEST = 25
#: All open pairs are compared once there are at most this many per bucket entry.
PAIRS_PER_ROW = 2
#: Turns that pair each bucket with one member; what is left is compared in full.
TURNS = 4
#: Shingles in a sketch. Smaller sets are in it whole.
SKETCH = 256
#: What a sketch may miss: equal hashes, and for larger sets six standard
#: deviations of the number of shingles that two samples share.
HASH_SLACK, SAMPLE_SLACK = 2, 40

_U = np.uint64
_SEEDS = mix(np.arange(1, CHUNKS * CHUNK + 1, dtype=_U)) | _U(1)
_PART = 1 << 21


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes. A text of fewer words
    than a shingle has its whole word sequence as its only one; a text without
    words has none. A-Z equal a-z."""
    found = find_words(texts, fold_case=True)
    runs, out = hash_runs(found.hashes, words), []
    for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(runs[a : b - words + 1]))
        else:
            out.append(hash_runs(found.hashes[a:b], b - a) if b > a else np.empty(0, _U))
    return out


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of symbols per set; the sets hold at least one shingle."""
    joined = np.concatenate(sets)
    at = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), len(_SEEDS)), dtype=np.int32)
    for k, seed in enumerate(_SEEDS):
        out[:, k] = (mix(np.minimum.reduceat(joined * seed ^ (joined >> _U(29)), at)) & _U(0xFFFF)).astype(np.int32)
    return out


def profiles(docs: DataFrame, words: int) -> DataFrame:
    """Per document the size of its shingle set, a 128-bit digest of the set
    and its signature (null for an empty set)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in in_parts(texts, _PART):
                sets = shingle_sets(texts[part], words)
                full = [k for k, s in enumerate(sets) if len(s)]
                signatures: list[np.ndarray | None] = [None] * len(sets)
                for k, row in zip(full, _signatures([sets[k] for k in full]) if full else []):
                    signatures[k] = row
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].array[part],
                    "n_shingles": [len(s) for s in sets],
                    "set_a": [int(s.sum().astype(np.int64)) for s in sets],
                    "set_b": [int(mix(s).sum().astype(np.int64)) for s in sets],
                    "signature": signatures,
                })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        run, "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>"
    )


def _sketches(texts: DataFrame, words: int) -> DataFrame:
    """Per text its set's size and the ``SKETCH`` shingles of the smallest
    hashes, which are the same sample of any two sets."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["text"].tolist()
            for part in in_parts(values, _PART):
                sets = shingle_sets(values[part], words)
                samples = [np.sort(mix(s))[:SKETCH].astype(np.uint32).view(np.int32) for s in sets]
                yield pd.DataFrame({"id": batch["id"].array[part], "size": [len(s) for s in sets], "sketch": samples})

    return texts.mapInPandas(run, "id long, size long, sketch array<int>")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sketches of rows ``a`` and ``b`` allow for a link."""
    larger = F.greatest(f"{a}.size", f"{b}.size")
    slack = F.when(larger > SKETCH, SAMPLE_SLACK).otherwise(HASH_SLACK)
    common = (F.size(F.array_intersect(f"{a}.sketch", f"{b}.sketch")) + slack) * larger / F.least(larger, F.lit(SKETCH))
    return (100 + percent) * common >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _bucket_keys(signature: Column) -> Column:
    keys = []
    for chunk in range(CHUNKS):
        for left_out in combinations(range(CHUNK), ERRORS):
            symbols = [signature[chunk * CHUNK + k] for k in range(CHUNK) if k not in left_out]
            keys.append(F.xxhash64(F.lit(len(keys)), *symbols))
    return F.array(*keys)


def _differing(a: str, b: str) -> Column:
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x != y), lambda d: d))


def _confirmed(pairs: DataFrame, signatures: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The distinct ``pairs`` (``a``, ``b``) whose full sets are similar enough."""

    def side(table: DataFrame, name: str, column: str) -> DataFrame:
        return table.select(F.col("id").alias(name), F.col(column).alias(f"{column}_{name}"))

    close = (
        pairs.distinct()
        .join(side(signatures, "a", "signature"), "a").join(side(signatures, "b", "signature"), "b")
        .where(_differing("signature_a", "signature_b") <= FARTHEST).select("a", "b")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in in_parts((batch["text_a"] + batch["text_b"]).tolist(), _PART):
                rows = batch.iloc[part]
                distinct = list(dict.fromkeys([*rows["text_a"], *rows["text_b"]]))
                sets = dict(zip(distinct, shingle_sets(distinct, words)))
                keep = []
                for x, y in zip(rows["text_a"], rows["text_b"]):
                    common = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                    keep.append(100 * common >= percent * (len(sets[x]) + len(sets[y]) - common))
                yield rows.loc[keep, ["a", "b"]]

    return (
        close.join(side(texts, "a", "text"), "a").join(side(texts, "b", "text"), "b")
        .mapInPandas(compare, "a long, b long")
    )


def _candidates(
    shared: DataFrame, digest: DataFrame, texts: DataFrame, groups: DataFrame | None, turn: int, words: int, percent: int
) -> tuple[DataFrame, bool]:
    """Pairs to confirm next, of documents that meet in a bucket and are still
    in different groups, and whether these are all such pairs.

    While there are many, each bucket only pairs its members with one of them.
    Who that is changes with every turn and agrees between buckets, so a large
    group soon hangs together and few pairs remain.
    """
    component = F.col("id") if groups is None else F.coalesce("component_id", "id")
    labelled = (shared if groups is None else shared.join(groups, "id", "left")).select("key", "id", component.alias("component"))
    leader = F.max(F.struct(F.xxhash64("id", F.lit(turn)).alias("rank"), F.col("id").alias("leader"), F.col("component").alias("its")))
    buckets = (
        labelled.groupBy("key", "component").agg(F.count("*").alias("n"), leader.alias("top"))
        .groupBy("key").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("inside"), F.max("top").alias("top"))
        .where("n * n > inside").select("key", "n", ((F.col("n") * F.col("n") - F.col("inside")) / 2).alias("pairs"), "top.leader", "top.its")
    )
    members = cut_lineage(labelled.join(buckets, "key"))
    rows, pairs = members.agg(F.count("*"), F.coalesce(F.sum(F.col("pairs") / F.col("n")), F.lit(0.0))).first()
    if pairs > PAIRS_PER_ROW * rows and turn < TURNS:
        star = members.where("component != its")
        return star.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")), False
    keys = digest.select("id", _bucket_keys(F.col("signature")).alias("keys"))
    # As a written table, both sides of the join below share one shuffle.
    sketches = cut_lineage(_sketches(texts.join(members.select("id").distinct(), "id", "left_semi"), words))
    signed = members.select("key", "id", "component").join(keys.join(sketches, "id"), "id")
    x, y = signed.alias("x"), signed.alias("y")
    first_common = F.array_position(F.zip_with("x.keys", "y.keys", lambda p, q: p == q), F.lit(True)).cast("int")
    across = x.join(
        y,
        F.expr("x.key = y.key and x.id < y.id and x.component != y.component")
        & (F.get("x.keys", first_common - 1) == F.col("x.key"))  # a pair counts in one bucket only
        & _may_link("x", "y", percent),
    )
    return across.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")), True


def group_near_documents(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable over links of documents whose shingle sets' intersection is at
    least ``percent`` % of their union.

    Null and empty texts, and null ids, link with nothing. Rows that share an
    id share their links. Equal sets are joined first and go on as one, so a
    large group of copies costs one row per copy.
    """
    all_docs = cut_lineage(profiles(docs, words))
    sets = all_docs.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
    distinct = cut_lineage(sets.agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")))
    keyed = distinct.select("id", F.explode(_bucket_keys(F.col("signature"))).alias("key"))
    company = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    shared = cut_lineage(keyed.join(company, "key").select("key", "id"))

    members = shared.select("id").distinct()
    digest = distinct.select("id", "signature").join(members, "id")
    texts = cut_lineage(
        docs.select(F.col("doc_id").cast("long").alias("id"), "text")
        .join(members, "id").groupBy("id").agg(F.min("text").alias("text"))
    )
    groups, turn, exhausted = None, 0, False
    while not exhausted:
        pairs, exhausted = _candidates(shared, digest, texts, groups, turn, words, percent)
        links = cut_lineage(_confirmed(pairs, digest, texts, words, percent))
        links = links if groups is None else links.unionByName(groups.select(F.col("component_id").alias("a"), F.col("id").alias("b")))
        groups, turn = connected_components(links), turn + 1

    copies = distinct.join(all_docs.select("doc_id", "set_a", "set_b"), ["set_a", "set_b"]).where("doc_id > id")
    final = connected_components(
        groups.select(F.col("component_id").alias("a"), F.col("id").alias("b"))
        .unionByName(copies.select(F.col("id").alias("a"), F.col("doc_id").alias("b")))
    )
    return all_docs.join(final.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The documents without all but one, the smallest ``doc_id``, of each
    group of near duplicates. Of rows with equal ids, all or none stay."""
    dropped = group_near_documents(docs, words, percent).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
