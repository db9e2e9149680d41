"""Removes passages that the corpus already holds, by comparing windows of words.

Every repeated passage of at least ``min_words`` words is made up of repeated
windows of exactly that length, so only these are looked for:

1. Every window is filed under the smallest hash of its ``GRAM``-word runs.
   Equal windows share that key, and neighbouring windows mostly do, so one
   stretch of text stands for several windows.
2. Stretches whose key occurs once in the corpus hold no repeat and go no
   further. The rest are dealt out by key. A key that many blocks hold is
   lengthened to the whole window, which splits its group.
3. In each group, equal windows are found by their hashes; every one but the
   earliest is a repeat, and its words are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markflow.llm.blocks import BLOCK, in_blocks
from markflow.llm.words import Words, find_words, hash_runs, runs_within

MIN_WORDS = 20
GRAM = 5
#: Text in a block: all its words and stretches are in memory at once.
BLOCK_BYTES = 8 << 20
#: A key held by more blocks than this is lengthened to the whole window.
HEAVY_BLOCKS = 64


class _Stretches:
    """The windows of a block, and the stretches of neighbours with one key."""

    def __init__(self, words: Words, length: int):
        grams = hash_runs(words.hashes, min(GRAM, length))
        self.windows = runs_within(words.bounds, length)
        width, reach, smallest = length - min(GRAM, length) + 1, 1, grams
        while reach < width:
            step = min(reach, width - reach)
            smallest = np.minimum(smallest[: len(smallest) - step], smallest[step:])
            reach += step
        keys = smallest[self.windows]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (np.diff(self.windows) != 1)
        self.first = np.flatnonzero(new)
        self.sizes = np.diff(np.append(self.first, len(keys)))
        self.keys, self.starts = keys[self.first], self.windows[self.first]
        self._grams, self._width = grams, width

    def repeats_inside(self) -> np.ndarray:
        """Whether a stretch holds the run of its key more than once."""
        if not len(self.keys):
            return np.empty(0, dtype=bool)
        spans = self.sizes + self._width - 1
        begin = np.concatenate([[0], np.cumsum(spans)[:-1]])
        at = np.repeat(self.starts - begin, spans) + np.arange(spans.sum())
        return np.add.reduceat((self._grams[at] == np.repeat(self.keys, spans)).astype(np.int32), begin) > 1


def _sorted(docs: pa.Table) -> pa.Table:
    """Rows in the order that decides which of two passages is the earlier."""
    return docs.take(pc.sort_indices(docs, [("doc_id", "ascending"), ("text", "ascending")])).combine_chunks()


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, keep_layout: bool = False) -> DataFrame:
    """``docs`` with every word removed from ``text`` that lies in a window of
    ``min_words`` words which also starts earlier: in a document with a smaller
    ``doc_id``, or earlier in the same one. Windows are judged on the input.
    Kept words are joined by single spaces, or, with ``keep_layout``, keep the
    white space that follows them, and texts without repeats stay as they are.

    All other columns stay; ``n_words`` and ``n_removed`` are added (or
    replaced). A null text counts as empty. Null ids come last; rows with equal
    ids are ordered by their text, so of equal rows one keeps its words.
    """
    plain = docs.select(*[c for c in docs.columns if c not in ("n_words", "n_removed")])
    dealt, groups = in_blocks(plain, BLOCK_BYTES)
    texts = dealt.select(*plain.columns, BLOCK)

    def list_keys(table: pa.Table) -> pa.Table:
        found = _Stretches(find_words(table["text"].to_pylist()), min_words)
        keys, first, counts = np.unique(found.keys, return_index=True, return_counts=True)
        inside = np.zeros(len(keys), dtype=bool)
        inside[np.searchsorted(keys, found.keys[found.repeats_inside()])] = True
        block = pa.array(np.full(len(keys), table[BLOCK][0].as_py(), dtype=np.int32))
        return pa.table({"key": _signed(keys), BLOCK: block, "again": pa.array((counts > 1) | inside)})

    def cut_stretches(docs: pa.Table, wanted: pa.Table) -> pa.Table:
        docs = _sorted(docs)
        words = find_words(docs["text"].to_pylist())
        found = _Stretches(words, min_words)
        order = np.argsort(keys := wanted["key"].to_numpy().view(np.uint64))
        keys, heavy = keys[order], wanted["heavy"].to_numpy()[order]
        place = np.minimum(np.searchsorted(keys, found.keys), max(len(keys) - 1, 0))
        hit = np.flatnonzero(keys[place] == found.keys) if len(keys) else np.empty(0, np.int64)
        whole, single = hit[~heavy[place[hit]]], hit[heavy[place[hit]]]
        alone = np.repeat(found.first[single] - np.cumsum(found.sizes[single]) + found.sizes[single], found.sizes[single])
        alone = found.windows[alone + np.arange(len(alone))]
        full = hash_runs(words.hashes, min_words)
        group = np.concatenate([found.keys[whole], full[alone]])
        start = np.concatenate([found.starts[whole], alone])
        windows = np.concatenate([found.sizes[whole], np.ones(len(alone), np.int64)])
        # Of equal stretches in a block the first one alone has to be compared.
        by = np.argsort(start)
        group, start, windows = group[by], start[by], windows[by]
        ends = start + windows + min_words - 1
        content = np.stack([group, full[start], full[ends - min_words], windows.astype(np.uint64)], axis=1) if len(start) else np.empty((0, 4), np.uint64)
        text = [words.data[a:b] for a, b in zip(words.starts[start].tolist(), words.ends[ends - 1].tolist())]
        seen: set[tuple[int, bytes]] = set()
        for k, t in enumerate(text):
            if (mark := (int(content[k, 0]), t)) in seen:
                text[k] = None
            seen.add(mark)
        row = np.searchsorted(words.bounds, start, side="right") - 1
        return pa.table({
            "group": pa.array((group % np.uint64(groups)).astype(np.int32)),
            BLOCK: pa.array(np.full(len(start), docs[BLOCK][0].as_py() if len(docs) else 0, dtype=np.int32)),
            "doc_id": docs["doc_id"].take(pa.array(row)).cast(pa.int64()).combine_chunks(),
            "start": pa.array(start), "windows": pa.array(windows), "words": pa.array(text, pa.binary()),
        })

    def find_nodes(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [("doc_id", "ascending"), (BLOCK, "ascending"), ("start", "ascending")]))
        copied = pc.is_null(table["words"]).to_numpy()
        words = find_words([(t or b"").decode("utf-8", "surrogatepass") for t in table["words"].to_pylist()])
        leaves = runs_within(words.bounds, min_words)
        _, earliest, node = np.unique(hash_runs(words.hashes, min_words)[leaves], return_index=True, return_inverse=True)
        repeated = earliest[node] != np.arange(len(leaves))
        sizes = np.where(copied, 0, table["windows"].to_numpy())
        ends = np.cumsum(sizes)
        marks = [
            np.packbits(repeated[end - size : end]).tobytes() if size else None
            for size, end in zip(sizes.tolist(), ends.tolist())
        ]
        return pa.table({
            BLOCK: table[BLOCK], "start": table["start"], "windows": table["windows"], "repeated": pa.array(marks, pa.binary()),
        })

    def drop_words(docs: pa.Table, marks: pa.Table) -> pa.Table:
        docs = _sorted(docs)
        words = find_words(docs["text"].to_pylist())
        change = np.zeros(len(words.hashes) + 1, dtype=np.int32)
        for start, windows, bits in zip(*(marks[c].to_pylist() for c in ("start", "windows", "repeated"))):
            if bits is None:
                change[start] += 1
                change[start + windows + min_words - 1] -= 1
            else:
                at = start + np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), count=windows))
                np.add.at(change, at, 1)
                np.add.at(change, at + min_words, -1)
        kept = np.cumsum(change[:-1]) == 0
        bounds, data = words.bounds, words.data
        out, counts = [], np.concatenate([[0], np.cumsum(kept)])
        left = np.diff(counts[bounds])
        at = np.flatnonzero(kept)
        ends = np.append(words.starts[1:], len(data))[at] if keep_layout else words.ends[at]
        starts = words.starts[at]
        glue = b"" if keep_layout else b" "
        for k, (a, b) in enumerate(zip(counts[bounds[:-1]].tolist(), counts[bounds[1:]].tolist())):
            if keep_layout and b - a == bounds[k + 1] - bounds[k]:
                out.append(docs["text"][k].as_py())
            else:
                spans = zip(starts[a:b].tolist(), ends[a:b].tolist())
                text = glue.join([data[i:j] for i, j in spans]).decode("utf-8", "surrogatepass")
                out.append(text.rstrip() if keep_layout else text)
        docs = docs.drop_columns([BLOCK]).set_column(docs.column_names.index("text"), "text", pa.array(out, pa.string()))
        total = np.diff(bounds)
        return docs.append_column("n_words", pa.array(total.astype(np.int64))).append_column("n_removed", pa.array((total - left).astype(np.int64)))

    by_key = Window.partitionBy("key")
    keys = texts.groupBy(BLOCK).applyInArrow(list_keys, f"key long, {BLOCK} int, again boolean")
    wanted = (
        keys.withColumn("blocks", F.count("*").over(by_key))
        .where("blocks > 1 or again")
        .select("key", BLOCK, (F.col("blocks") > HEAVY_BLOCKS).alias("heavy"))
    )
    stretches = texts.groupBy(BLOCK).cogroup(wanted.groupBy(BLOCK)).applyInArrow(
        cut_stretches, f"group int, {BLOCK} int, doc_id long, start long, windows long, words binary"
    )
    marks = stretches.groupBy("group").applyInArrow(find_nodes, f"{BLOCK} int, start long, windows long, repeated binary")
    schema = plain.schema.add("n_words", "long").add("n_removed", "long")
    return texts.groupBy(BLOCK).cogroup(marks.groupBy(BLOCK)).applyInArrow(drop_words, schema)
