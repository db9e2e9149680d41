"""Text operators against brute force and the public tokenizers. All texts are
made up for the tests."""

import hashlib
import math
import random
import re
import sys
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from markflow.llm import language_model, near_documents, packing, quality, repeats, sharding, tokens, word_bpe
from markflow.llm.blocks import BLOCK

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(seed=3, count=60):
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 4)))
    passage = " ".join(word() for _ in range(30))
    rows = []
    for k in range(count):
        own = [word() for _ in range(pick.randint(0, 120))]
        if k % 3 == 0:
            own.insert(len(own) // 2, passage)
        rows.append((k * 7, " ".join(own)))
    copy = rows[9][1].split(" ")
    rows += [(3, rows[9][1]), (5, " ".join(copy[:-1] + ["new"])), (8, "a " * 60), (11, None), (12, ""), (None, "b c"), (12, "same id"), (12, "same id")]
    return rows


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or ""))


def test_repeated_passages_go_and_the_first_one_stays(docs):
    rows, seen, want = corpus(), set(), []
    for doc_id, text in in_order(rows):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        want.append((doc_id, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    found = repeats.remove_repeats(docs(rows))
    assert found.columns == ["doc_id", "text", "lang", "n_words", "n_removed"]
    got = [(r.doc_id, r.text, r.n_words, r.n_removed) for r in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_a_text_without_repeats_keeps_its_layout(docs):
    found = repeats.remove_repeats(docs([(1, "a\n  b\tc ")]), keep_layout=True)
    assert found.first().text == "a\n  b\tc "


@pytest.mark.parametrize("words", [4, 5])
def test_near_documents_match_brute_force(docs, words):
    rows = corpus()
    sets, group = {}, {}
    for doc_id, text in in_order(rows):
        if doc_id is None:
            continue
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(text or "")]
        grams = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
        sets.setdefault(doc_id, []).append(grams)
        group[doc_id] = doc_id
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and any(x and y and 100 * len(x & y) >= 80 * len(x | y) for x in sets[a] for y in sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = near_documents.group_near_documents(docs(rows), words=words).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group


def test_byte_tokens_match_the_public_encoder_and_come_back(vocabulary_folder):
    lines = tokens.read_ranks(vocabulary_folder)
    whole, halves = tokens.ByteCodec(lines, leaf=1 << 30), tokens.ByteCodec(lines, leaf=40)
    pick = random.Random(1)
    for _ in range(300):
        text = "".join(pick.choice("ab \n\t'sre1é漢.,😀\x1c\x85") for _ in range(pick.randint(0, 500)))
        ids = halves.encode(text)
        assert ids.tolist() == whole.encode(text).tolist()
        assert halves.decode(ids) == text.encode()


def test_a_document_of_usual_length_is_encoded_by_halves(vocabulary_folder, monkeypatch):
    joins, join = [], tokens.ByteCodec._join
    monkeypatch.setattr(tokens.ByteCodec, "_join", lambda self, text, *rest: joins.append(len(text)) or join(self, text, *rest))
    lines = tokens.read_ranks(vocabulary_folder)
    text = "It's a plain text, of 1500 characters. " * 40
    assert tokens.ByteCodec(lines).encode(text).tolist() == tokens.ByteCodec(lines, leaf=1 << 30).encode(text).tolist()
    assert max(joins, default=0) == len(text) and len(joins) > 1


def test_word_ids_match_the_public_tokenizer(vocabulary_folder):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(f"{vocabulary_folder}/word_bpe_49k.json")
    plain.encode_special_tokens = True
    texts = ["", "  ", "it's İX ΣΑΣ ΟΔΟΣ <|endoftext|>", "éa 漢字 123 \x01\x1c\x85z 😀", "a" * 3000, "x y z"] + [t or "" for _, t in corpus()]
    ids, at = word_bpe.WordCodec(word_bpe.read_vocabulary(vocabulary_folder)).encode(texts)
    for k, one in enumerate(plain.encode_batch(texts, add_special_tokens=False)):
        assert ids[at[k] : at[k + 1]].tolist() == one.ids


def test_packing_places_every_token_once_without_padding():
    lengths = np.array([1, 5000, 2048, 700, 700, 700, 3, 1500, 90, 1])
    pieces = packing.pack(lengths)
    for k, n in enumerate(lengths):
        own = sorted((p.start, p.length) for p in pieces if p.document == k)
        assert [s for s, _ in own] == np.cumsum([0] + [m for _, m in own])[:-1].tolist() and sum(m for _, m in own) == n
    for sequence in {p.sequence for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence == sequence)
        total = sum(m for _, m in own)
        assert [o for o, _ in own] == np.cumsum([0] + [m for _, m in own])[:-1].tolist()
        assert total <= 2048 and total & (total - 1) == 0


def test_shards_are_contiguous_and_near_equal(docs):
    rows = corpus()
    got = sorted(sharding.shard_by_bytes(docs(rows), 4).collect(), key=lambda r: (r.shard, r.slot))
    assert [r.slot for r in got] == [k for s in range(4) for k in range(sum(r.shard == s for r in got))]
    ids = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert ids == sorted(ids)
    sizes = [sum(r.size for r in got if r.shard == s) for s in range(4)]
    assert sum(sizes) == sum(len((t or "").encode()) + 1 for _, t in rows)
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in got)


def test_automaton_is_a_probability_and_beats_single_words(spark):
    text = "the cat sat on the mat and the dog sat on the rug"
    rows = [(k, text) for k in range(20)] + [(100, text), (101, "zz " + text), (102, None), (None, "the"), (103, "the mat"), (104, "mat the")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_documents(docs, docs.doc_id < 100).collect()}
    assert got[100].score > got[100].base_score and got[103].score > got[104].score
    assert got[101].n_tokens == got[101].n_known + 1 and got[102].n_tokens == 1
    assert got[0].train_tokens == 20 * 14
    assert all(r.score < 0 for r in got.values())


def test_language_model_learns_what_follows_rare_words(spark):
    rows = [(k, t) for k, t in corpus() if k is not None] + [(1000, "once upon a rare time"), (1001, "upon a rare time"), (1002, "a b upon a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held_out = lambda k: k % 5 == 1
    split = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + [None] for _, t in rows]
    counts, after = Counter(), defaultdict(set)
    for (k, _), words in zip(rows, split):
        for size in (1, 2, 3):
            for i in range(len(words) - size + 1 if not held_out(k) else 0):
                run = tuple(words[i : i + size])
                counts[run] += 1
                after[run[:-1]].add(run[-1])
    total = sum(n for run, n in counts.items() if len(run) == 1)

    def chance(state, word):
        if not state:
            return (counts[(word,)] + 1) / (total + len(after[()]) + 1)
        seen, kinds, lower = counts[state], len(after[state]), chance(state[1:], word)
        return (counts[state + (word,)] + kinds * lower) / (seen + kinds) if seen else lower

    want = sorted((k, sum(math.log10(chance(tuple(w[max(i - 2, 0) : i]), w[i])) for i in range(len(w)))) for (k, _), w in zip(rows, split))
    for block_bytes in (1 << 20, 2000):
        found = language_model.score_documents(docs, docs.doc_id % 5 != 1, block_bytes=block_bytes).collect()
        got = sorted((r.doc_id, r.score) for r in found)
        assert [k for k, _ in got] == [k for k, _ in want] and {r.train_tokens for r in found} == {total}
        assert np.allclose([s for _, s in got], [s for _, s in want])


def test_a_pair_seen_once_scores_above_an_unseen_one(spark):
    docs = spark.createDataFrame([(1, "red fox"), (2, "old dog"), (100, "red fox"), (101, "red dog")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_documents(docs, docs.doc_id < 100).collect()}
    assert got[100].base_score == got[101].base_score and got[100].score > got[101].score


@pytest.mark.parametrize("keys", [[], [7], [3, 1, 3, 1, 2], [(5 << 60) + 3, (5 << 60) + 1, 2**64 - 1, (5 << 60) + 2, 0, 0]])
def test_run_hashes_are_sorted_in_full(keys):
    found, order = language_model._sort(np.array(keys, dtype=np.uint64))
    assert found.tolist() == sorted(keys) and order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)


def test_scoring_runs_no_python_per_word():
    def lines_run(text):
        docs = pa.table({"doc_id": [1], "text": [text], "training": [True], BLOCK: pa.array([0], pa.int32())})
        sums, steps = language_model._Sums(ranges=1, bits=64), Counter()
        add_up = lambda sent, followers: [language_model._add_up(sent.slice(k, 1), followers) for k in range(len(sent))]
        counts = pa.concat_tables(add_up(language_model._send_counts(docs, sums), False))
        replies = pa.concat_tables([counts, *add_up(language_model._send_followers(docs, counts, sums), True)])

        def trace(frame, event, _):
            steps[event] += frame.f_code.co_filename == language_model.__file__
            return trace

        before = sys.gettrace()
        sys.settrace(trace)
        try:
            language_model._score_block(docs, replies)
        finally:
            sys.settrace(before)
        return steps["line"]

    assert 0 < lines_run("a b c " * 1000) == lines_run("a b c " * 10)


def test_quality_separates_noise_from_prose_on_unseen_rows(spark):
    pick = random.Random(5)
    prose = lambda: " ".join(pick.choice(["the", "of", "rain", "falls", "on", "hills."]) for _ in range(40))
    noise = lambda: " ".join(pick.choice(["x|", "|", "AA!!", "b$$$", "|"]) for _ in range(40))
    rows = [(k, prose() if k % 2 else noise(), k % 2) for k in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 100] + [(900, 1), (None, 0), (5, None)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in quality.score_documents(docs, quality.fit(docs, labels)).collect()}
    assert len(scores) == 202 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.7) == (y == 1) for i, _, y in rows if i >= 100)


def test_without_labels_every_document_stays(docs):
    rows = docs([(1, "a b"), (2, None), (2, None)])
    none = docs([(1, "x")]).selectExpr("doc_id", "null as label")
    assert quality.keep_good(rows, quality.fit(rows, none)).count() == 3


def test_quality_tells_prose_from_the_same_words_in_a_wrong_order():
    pick, words = random.Random(7), "the rain falls on green hills while we walk home".split()
    turned = lambda k: (words[k:] + words[:k]) * 3
    rows = [(" ".join(turned(pick.randrange(10))[:: 1 if k % 2 else -1]), k % 2) for k in range(200)]
    scores = quality.score([t for t, _ in rows[100:]], quality.train(iter(rows[:100])))
    assert all((s >= 0.7) == (y == 1) for s, (_, y) in zip(scores, rows[100:]))


@pytest.mark.parametrize("job", [
    repeats.remove_repeats,
    near_documents.keep_one_of_each_group,
    lambda d: sharding.shard_by_bytes(d, 3),
    lambda d: tokens.token_digests(d, tokens.read_ranks()),
    lambda d: packing.pack_documents(d, word_bpe.read_vocabulary()),
    lambda d: language_model.score_documents(d, d.doc_id > 0),
], ids=["repeats", "near", "shards", "tokens", "packing", "model"])
def test_an_empty_table_gives_an_empty_table(docs, job):
    assert job(docs([])).count() == 0


def test_decoded_digest_is_the_texts_own(docs):
    for row in tokens.token_digests(docs([(1, "héllo  wörld\n"), (2, None)]), tokens.read_ranks()).collect():
        assert row.decoded_sha256 == hashlib.sha256({1: "héllo  wörld\n", 2: ""}[row.doc_id].encode()).hexdigest()
