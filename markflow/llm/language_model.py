"""Scores texts with a weighted backoff automaton learnt from the corpus.

The model is a smoothed n-gram model over words, with runs of up to ``ORDER``
words. Every run of fewer words that was seen in training, however rarely, is a
state; its arcs are the words seen after it, and a failure arc leads to the
state without its first word. The last of these is the root, which has an arc
for every word. Probabilities are interpolated as by Witten and Bell, so they
sum to one in every state:

    p(w)     = (c(w) + 1) / (N + V + 1)
    p(w | h) = (c(h w) + T(h) p(w | h')) / (c(h) + T(h))

where ``h'`` is ``h`` without its first word and ``T(h)`` counts the distinct
words seen after ``h``. The model grows with the corpus and is never held
whole: each block of documents fetches the counts that its own runs need and
that it can't know by itself.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markflow.llm.blocks import BLOCK, in_blocks
from markflow.llm.words import find_words, hash_runs, runs_within

#: Words in the longest runs that are learnt.
ORDER = 3
#: Text in a block: all its runs are in memory at once.
BLOCK_BYTES = 8 << 20
END = np.uint64(0x656E64)

_SCORES = "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, each text's bounds, and
    whether each token is learnt from."""
    found = find_words(table["text"].to_pylist(), fold_case=True)
    tokens = np.insert(found.hashes, found.bounds[1:], END)
    bounds = found.bounds + np.arange(len(found.bounds))
    return tokens, bounds, np.repeat(np.array(table["training"].to_pylist(), dtype=bool), np.diff(bounds))


class _Runs(NamedTuple):
    """The distinct runs of one length. Run ``k`` has the hash ``keys[k]``,
    stands at token ``first[k]`` and is learnt ``counts[k]`` times;
    ``number`` has the run that starts at each token, if one does."""

    keys: np.ndarray
    first: np.ndarray
    counts: np.ndarray
    number: np.ndarray


def _sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``keys`` in order, and the place that each had; equal ones keep theirs.

    Keys that end with their place are sorted as plain numbers, in a third of the time of
    ``np.argsort``. That is left for the few arrays whose order the cut-off ends decide."""
    if not len(keys):
        return keys, np.empty(0, dtype=np.int64)
    low, bits = keys.min(), len(keys).bit_length()
    cut = max(int(keys.max() - low).bit_length() + bits - 64, 0)
    packed = (keys - low) >> np.uint64(cut) << np.uint64(bits)
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= np.uint64((1 << bits) - 1)
    order = packed.view(np.int64)
    found = keys[order]
    if cut and (found[1:] < found[:-1]).any():
        order = np.argsort(keys, kind="stable")
        found = keys[order]
    return found, order


def _find_runs(tokens: np.ndarray, bounds: np.ndarray, learnt: np.ndarray, length: int) -> _Runs:
    at = runs_within(bounds, length)
    keys = tokens if length == 1 else hash_runs(tokens, length)[at]
    keys, order = _sort(keys)
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    starts, at = np.flatnonzero(new), at[order]
    number = np.zeros(len(tokens), dtype=np.int32)
    number[at] = np.cumsum(new) - 1
    counts = np.add.reduceat(learnt[at], starts, dtype=np.int64) if len(at) else starts
    return _Runs(keys[starts], at[starts], counts, number)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed by byte planes: of small ones little is left."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view("<u8").ravel().astype(np.int64)


class _Sums(NamedTuple):
    """How blocks add up numbers that they hold under the same keys.

    A block sends sorted keys as their differences, in one row for each range of
    hashes that it has, and gets its reply in the same order, without keys. Single words
    have whole hashes. Longer runs have ``bits`` of them, which grow with the corpus:
    about one run in 100,000 shares its numbers with another at every size."""

    ranges: int
    bits: int

    def send(self, block: int, length: int, keys: np.ndarray, values: np.ndarray) -> list[dict]:
        ranges = ((keys >> np.uint64(32)) * np.uint64(self.ranges)) >> np.uint64(32)
        edges = [0, *(np.flatnonzero(np.diff(ranges)) + 1).tolist(), len(keys)] if len(keys) else [0]
        short = keys >> np.uint64(0 if length < 2 else 64 - self.bits)
        return [
            {BLOCK: block, "length": length, "range": int(ranges[i]), "size": j - i,
             "keys": _pack(np.diff(short[i:j], prepend=np.uint64(0))), "values": _pack(values[i:j])}
            for i, j in zip(edges, edges[1:])
        ]


_SENT = pa.schema([(BLOCK, pa.int32()), ("length", pa.int32()), ("range", pa.int64()), ("size", pa.int64()), ("keys", pa.binary()), ("values", pa.binary())])
_SENT_SQL = f"{BLOCK} int, length int, range long, size long, keys binary, values binary"
_REPLY_SQL = f"{BLOCK} int, length int, range long, size long, followers boolean, reply binary, shared long, keys binary"
#: Flags in the lowest bits of a reply: the block is the first that learnt the key; others sent it, too.
_FIRST, _SHARED = 1, 2


def _add_up(sent: pa.Table, followers: bool) -> pa.Table:
    """Replies to all rows of one range: what the other blocks hold under each key.

    States that several blocks sent are numbered (``keys``, as differences), so that
    these need not send the hashes again to add up what follows them."""
    sent = sent.sort_by(BLOCK)  # a task that runs again must name the same first block
    sizes = sent["size"].to_pylist()
    keys = np.concatenate([np.cumsum(_unpack(k, n).view(np.uint64)) for k, n in zip(sent["keys"].to_pylist(), sizes)])
    values = np.concatenate([_unpack(v, n) for v, n in zip(sent["values"].to_pylist(), sizes)])
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    starts, group = np.flatnonzero(new), np.cumsum(new) - 1
    shared = np.diff(np.append(starts, len(keys))) > 1
    reply = ((np.add.reduceat(values, starts)[group] - values) << 2) + _SHARED * shared[group]
    learnt = np.flatnonzero(values > 0)
    reply[learnt[np.flatnonzero(np.diff(group[learnt], prepend=-1))]] += _FIRST
    back, numbers = np.empty_like(reply), np.empty_like(reply)
    back[order], numbers[order] = reply, np.cumsum(shared)[group]
    edges = np.cumsum([0, *sizes])
    asks = _SHARED if not followers and sent["length"][0].as_py() < ORDER else 0
    states = [numbers[i:j][back[i:j] & asks > 0] for i, j in zip(edges, edges[1:])]
    return pa.table({
        BLOCK: sent[BLOCK], "length": sent["length"], "range": sent["range"], "size": sent["size"],
        "followers": pa.array([followers] * len(sizes)), "reply": pa.array([_pack(back[i:j]) for i, j in zip(edges, edges[1:])], pa.binary()),
        "shared": pa.array([len(x) for x in states], pa.int64()), "keys": pa.array([_pack(np.diff(x, prepend=0)) for x in states], pa.binary()),
    })


def _read_replies(replies: pa.Table, followers: bool) -> list[np.ndarray]:
    """For each length the replies to a block's keys, in their order."""
    rows = sorted((r for r in replies.to_pylist() if r["followers"] == followers), key=lambda r: r["range"])
    parts = [[np.empty(0, np.int64)] for _ in range(ORDER + 1)]
    for r in rows:
        parts[r["length"]].append(_unpack(r["reply"], r["size"]))
    return [np.concatenate(p) for p in parts]


class _Counts:
    """All runs of a block, how often each was learnt in the corpus (``counts``), and
    how many of the words seen after each state this block was the first to learn
    (``followers``). Other blocks hold the rest for states that are ``shared``."""

    def __init__(self, table: pa.Table, replies: pa.Table):
        self.tokens, self.bounds, learnt = _tokens(table)
        self.runs = [_find_runs(self.tokens, self.bounds, learnt, length) for length in range(1, ORDER + 1)]
        replied = _read_replies(replies, followers=False)[1:]
        self.counts = [runs.counts + (reply >> 2) for runs, reply in zip(self.runs, replied)]
        self.shared = [np.flatnonzero(reply & _SHARED) for reply in replied[:-1]]
        first = [(reply & _FIRST) > 0 for reply in replied]
        self.followers = [
            np.bincount(runs.number[longer.first[new]], minlength=len(runs.keys))
            for runs, longer, new in zip(self.runs, self.runs[1:], first[1:])
        ]
        self.root = np.array([first[0].sum(), learnt.sum()])  # distinct words, and all


def _send_counts(table: pa.Table, sums: _Sums) -> pa.Table:
    tokens, bounds, learnt = _tokens(table)
    rows = []
    for length in range(1, ORDER + 1):
        runs = _find_runs(tokens, bounds, learnt, length)
        rows += sums.send(table[BLOCK][0].as_py(), length, runs.keys, runs.counts)
    return pa.Table.from_pylist(rows, _SENT)


def _send_followers(table: pa.Table, replies: pa.Table, sums: _Sums) -> pa.Table:
    block, own = table[BLOCK][0].as_py(), _Counts(table, replies)
    rows = sums.send(block, 0, np.arange(2, dtype=np.uint64), own.root)
    values = np.concatenate([followers[shared] for followers, shared in zip(own.followers, own.shared)])
    begin = 0
    for r in sorted(replies.to_pylist(), key=lambda r: (r["length"], r["range"])):
        if r["shared"]:
            end = begin + r["shared"]
            rows.append({BLOCK: block, "length": r["length"], "range": r["range"], "size": r["shared"], "keys": r["keys"], "values": _pack(values[begin:end])})
            begin = end
    return pa.Table.from_pylist(rows, _SENT)


class Automaton:
    """The part of the model that a block's texts can reach.

    States and arcs are runs: the run ``h w`` is the arc by ``w`` from the state
    ``h``. ``weights[k]`` has the arcs of ``k + 1`` words, NaN where the state has no such
    arc, and ``failure[k]`` the failure arcs of the states of ``k + 1`` words.
    """

    def __init__(self, table: pa.Table, replies: pa.Table):
        own = _Counts(table, replies)
        self.bounds, self.runs, counts, followers = own.bounds, own.runs, own.counts, own.followers
        others = _read_replies(replies, followers=True)
        distinct, self.train_tokens = (own.root + (others[0] >> 2)).tolist()
        for k, shared in enumerate(own.shared):
            followers[k][shared] += others[k + 1] >> 2
        self.weights, self.failure = [], []
        self.known = counts[0] > 0
        chance = (counts[0] + 1) / (self.train_tokens + distinct + 1)
        self.weights.append(np.log10(chance))
        for k in range(1, ORDER):
            first, state = self.runs[k].first, self.runs[k - 1].number[self.runs[k].first]
            seen, kinds = counts[k - 1][state], followers[k - 1][state]
            lower = chance[self.runs[k - 1].number[first + 1]]
            chance = np.where(seen > 0, (counts[k] + kinds * lower) / np.maximum(seen + kinds, 1), lower)
            self.weights.append(np.where(counts[k] > 0, np.log10(chance), np.nan))  # no arc where nothing was seen
            # A state that was never seen, or that ends its text, leaves all to the shorter one.
            kinds, seen = followers[k - 1], counts[k - 1]
            self.failure.append(np.log10(np.where(kinds > 0, kinds / np.maximum(seen + kinds, 1), 1.0)))

    def read(self) -> np.ndarray:
        """What each token adds to the log10 probability of its text.

        The words before a token tell the state it is read in, so all tokens are read
        at once: each starts from its longest state and follows failure arcs to
        the first state with an arc for it. States never seen fail for free.
        """
        total, waits = np.zeros(self.bounds[-1]), np.ones(self.bounds[-1], dtype=bool)
        before = np.arange(len(total)) - np.repeat(self.bounds[:-1], np.diff(self.bounds))
        for k in reversed(range(ORDER)):
            at = np.flatnonzero(waits & (before >= k))
            arcs = self.weights[k][self.runs[k].number[at - k]]
            fails = np.isnan(arcs)
            if k:
                arcs[fails] = self.failure[k - 1][self.runs[k - 1].number[at[fails] - k]]
            total[at] += arcs
            waits[at] = fails
        return total


def _score_block(docs: pa.Table, replies: pa.Table) -> pa.Table:
    model = Automaton(docs, replies)
    bounds, place = model.bounds, model.runs[0].number
    known = np.concatenate([[0], np.cumsum(model.known[place])])
    return pa.table({
        "doc_id": docs["doc_id"].cast(pa.int64()), "training": docs["training"],
        "n_tokens": pa.array(np.diff(bounds).astype(np.int64)), "n_known": pa.array(np.diff(known[bounds]).astype(np.int64)),
        "train_tokens": pa.array(np.full(len(docs), model.train_tokens, dtype=np.int64)),
        "base_score": pa.array(np.add.reduceat(model.weights[0][place], bounds[:-1])),
        "score": pa.array(np.add.reduceat(model.read(), bounds[:-1])),
    })


def score_documents(docs: DataFrame, training: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The log10 probability of every document under a model of the documents
    for which ``training`` holds.

    Tokens are words with A-Z lower-cased, then one end token per text; a null
    text counts as empty. Per document: ``training``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` (all tokens learnt
    from), ``base_score`` (by single words) and ``score`` (by the automaton).
    Repeated rows count, and are scored, each. Without training texts every
    token has probability one.
    """
    dealt, blocks = in_blocks(docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training")), block_bytes)
    texts = dealt.select("doc_id", "text", "training", BLOCK)
    sums = _Sums(ranges=blocks, bits=min((blocks * block_bytes).bit_length() + 14, 64))

    def add_up(sent: DataFrame, followers: bool) -> DataFrame:
        return sent.groupBy("length", "range").applyInArrow(lambda rows: _add_up(rows, followers), _REPLY_SQL).repartition(BLOCK)

    # Both steps that read the counts share their shuffle by block.
    counts = add_up(texts.groupBy(BLOCK).applyInArrow(lambda docs: _send_counts(docs, sums), _SENT_SQL), False)
    sent = texts.groupBy(BLOCK).cogroup(counts.groupBy(BLOCK)).applyInArrow(lambda docs, replies: _send_followers(docs, replies, sums), _SENT_SQL)
    replies = counts.unionByName(add_up(sent, True))
    return texts.groupBy(BLOCK).cogroup(replies.groupBy(BLOCK)).applyInArrow(_score_block, _SCORES)
