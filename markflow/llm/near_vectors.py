"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random
projection; vectors near a split go to both sides. Vectors are compared only
within a leaf and only with vectors of the same label. A pair is counted in
the first leaf that holds both, so links are counted without listing pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markflow.operators.components import connected_components
from markflow.sources.storage import cut_lineage

SIMILARITY = 0.93
TREES = 8
#: Half the width of the overlap at a split; unit vectors.
SPILL = 0.03
LEAF_ROWS = 1000
#: Leaves with more rows are compared in tiles of this many, each a task's work.
TILE_ROWS = 2000
#: The splits are fitted on about this many vectors.
FIT_ROWS = 20_000


class Forest:
    """Random splits; node ``k`` of a tree has the children ``2k+1``, ``2k+2``."""

    def __init__(self, sample: np.ndarray, dimensions: int, depth: int, seed: int = 1):
        random = np.random.default_rng(seed)
        self.depth, nodes = depth, (1 << depth) - 1
        self.planes = random.standard_normal((TREES, nodes, dimensions)).astype(np.float32)
        self.planes /= np.maximum(np.linalg.norm(self.planes, axis=2, keepdims=True), 1e-9)
        self.cuts = np.zeros((TREES, nodes))
        for tree in range(TREES):
            node = np.zeros(len(sample), dtype=np.int64)
            for level in range(depth):
                along = np.einsum("ij,ij->i", sample, self.planes[tree][node])
                for k in range((1 << level) - 1, (2 << level) - 1):
                    if (inside := along[node == k]).size:
                        self.cuts[tree, k] = np.median(inside)
                node = 2 * node + 1 + (along >= self.cuts[tree][node])

    def leaves(self, vectors: np.ndarray) -> list[list[int]]:
        """The leaves of each vector, numbered through all trees, ascending."""
        out: list[list[int]] = [[] for _ in vectors]
        for tree in range(TREES):
            row, node = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
            for _ in range(self.depth):
                planes = self.planes[tree][node][:, : vectors.shape[1]]
                beyond = np.einsum("ij,ij->i", vectors[row], planes) - self.cuts[tree][node]
                low, high = beyond < SPILL, beyond >= -SPILL
                row, node = np.concatenate([row[low], row[high]]), np.concatenate([2 * node[low] + 1, 2 * node[high] + 2])
            for r, leaf in sorted(zip(row.tolist(), (node + (tree << (self.depth + 1))).tolist())):
                out[r].append(leaf)
        return out


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack(vectors.to_list()).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compare(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links within a tile (one part) or between its two parts: per vector how
    many, and a vector that it hangs together with."""
    group = group.sort_values("id", ignore_index=True)
    leaf, unit = group["leaf"].iloc[0], _unit(group["embedding"])
    earlier = [[c for c in leaves if c < leaf] for leaves in group["leaves"]]
    codes = {c: k for k, c in enumerate(sorted({c for own in earlier for c in own}))}
    met = np.zeros((len(group), len(codes)), dtype=np.float32)
    for k, own in enumerate(earlier):
        met[k, [codes[c] for c in own]] = 1
    part, copies = group["part"].to_numpy(), group["copies"].to_numpy()
    across = group["tile_a"].iloc[0] != group["tile_b"].iloc[0]
    linked = np.zeros((len(group), len(group)), dtype=bool)
    for begin in range(0, len(group), 512):
        rows = slice(begin, begin + 512)
        linked[rows] = (unit[rows] @ unit.T >= similarity) & (met[rows] @ met.T == 0)
        if across:
            linked[rows] &= part[rows, None] != part[None]
    np.fill_diagonal(linked, False)
    links, root = linked @ copies, _roots(linked)
    ids = group["id"].to_numpy()
    return pd.DataFrame({"id": ids, "links": links, "other": ids[root]})[links > 0]


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first row that each row hangs together with."""
    root = np.arange(len(linked))
    while True:
        near = root.copy()
        for k in np.flatnonzero(linked.any(axis=1)).tolist():
            near[k] = min(near[k], root[linked[k]].min())
        near = near[near]
        if (near == root).all():
            return root
        root = near


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``, ``label``) ``n_links``,
    the number of others whose cosine with it is at least ``similarity``, and
    ``component_id``, the smallest ``vec_id`` reachable over such links.

    Only vectors of equal label and length are compared, in double precision.
    Null labels, ids and vectors, zero vectors and vectors with null or
    non-finite components link with nothing. Equal vectors are compared as one.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = rows.where(finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    distinct = cut_lineage(sound.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))

    count, dimensions = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    share = min(1.0, FIT_ROWS / max(count, 1))
    chosen = distinct.where(
        (F.size("embedding") == dimensions) & (F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    ).select("embedding").toPandas()
    sample = _unit(chosen["embedding"]) if len(chosen) else np.zeros((0, dimensions))
    depth = max(0, min(math.ceil(math.log2(max(count / LEAF_ROWS, 1))), int(math.log2(max(len(sample) / 8, 1)))))
    forest = vectors.sparkSession.sparkContext.broadcast(Forest(sample, dimensions, depth))

    def file_under(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, alike in batch.groupby(batch["embedding"].str.len()):
                yield alike.assign(leaves=forest.value.leaves(_unit(alike["embedding"])))

    filed = cut_lineage(distinct.mapInPandas(file_under, "label int, embedding array<double>, id long, copies long, leaves array<long>"))
    placed = filed.withColumns({"leaf": F.explode("leaves"), "length": F.size("embedding")})
    leaf = ["label", "length", "leaf"]
    parts = placed.groupBy(*leaf).agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("parts"))
    tiles = (
        placed.join(parts, leaf)
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"tile_a": F.least("part", "with"), "tile_b": F.greatest("part", "with")})
    )
    found = cut_lineage(
        tiles.groupBy(*leaf, "tile_a", "tile_b")
        .applyInPandas(lambda group: _compare(group, similarity), "id long, links long, other long")
    )
    same = distinct.where("copies > 1").join(sound, ["label", "embedding"]).where("vec_id > id").select("id", F.col("vec_id").alias("other"))
    groups = connected_components(
        found.select("id", "other").unionByName(same).where("id != other").select(F.col("id").alias("a"), F.col("other").alias("b"))
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    totals = distinct.join(links, "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return (
        rows.join(totals, ["label", "embedding"], "left")
        .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    )
