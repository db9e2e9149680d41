"""Importance resampling against plain Python. All texts are made up for the
tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from markflow.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, buckets):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(folded)
    runs = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def expected(rows, target, percent, buckets=resampling.BUCKETS):
    found = [(i, *features(t, buckets)) for i, t in rows]
    s = Counter(b for *_, fs in found for b in fs)
    t = Counter(b for text in target for b in features(text, buckets)[1])
    s_all, t_all = s.total() + buckets, t.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all)))
    out = []
    for doc_id, words, fs in found:
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, fs))
        out.append([doc_id, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words >= 20])
    pool = sorted((r for r in out if r[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    ranks = {id(r): k + 1 for k, r in enumerate(pool[: percent * len(pool) // 100])}
    return sorted(((*r[:4], ranks.get(id(r))) for r in out), key=str)


def corpus(count=300):
    pick = random.Random(4)
    word = lambda: "".join(pick.choice("abcÉß9_Z") for _ in range(pick.randint(1, 4)))
    rows = [(k * 3, " ".join(word() for _ in range(pick.randint(0, 60)))) for k in range(count)]
    rows += [(2**60 + 1, rows[5][1]), (-4, None), (-5, ""), (-6, "q" * 100_000 + " r" * 30), (None, "a b " * 20), (-7, "--- !!"), (-8, "é " * 40_000)]
    return rows, [word() + " " + word() for _ in range(30)] + [None]


@pytest.mark.parametrize("percent", [0, 5, 60, 100])
def test_documents_are_drawn_as_in_plain_python(spark, docs, percent):
    rows, target = corpus()
    texts = spark.createDataFrame([(t, "clash") for t in target], "text string, score string")
    got = resampling.resample(docs(rows).withColumn("score", F.lit("clash")), texts, percent)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, target, percent)


def test_repeated_rows_take_ranks_of_their_own(docs):
    rows = [(1, "a b " * 20)] * 10 + [(2, "c")]
    got = resampling.resample(docs(rows), docs([(1, "a b")]), percent=50).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4, 5] and len(got) == 11


def test_ties_go_to_the_smaller_id(spark):
    rows = [(k, 7 if k % 2 else 9, k < 90) for k in range(100)] + [(None, 7, True)]
    scored = spark.createDataFrame(rows, "doc_id long, score long, eligible boolean")
    got = {r.doc_id: r["rank"] for r in resampling.draw(scored, 60).collect()}
    want = [*range(0, 90, 2), *range(1, 31, 2)]
    assert {i: r for i, r in got.items() if r} == {i: k + 1 for k, i in enumerate(want)}
    assert resampling.draw(scored, 91).where("doc_id is null").first()["rank"] == 91


def test_empty_tables(docs):
    some, none = docs([(1, "a b " * 20)]), docs([(0, None)]).limit(0)
    assert resampling.resample(none, some).count() == 0
    assert resampling.resample(some, none, percent=100).first()["rank"] == 1
