"""Vector and URL operators, and column expressions, against brute force."""

import numpy as np
from pyspark.sql import functions as F

from markflow.llm import near_vectors, url_rules
from markflow.llm.fingerprints import fingerprint, likeness, sketch


def test_vectors_link_as_in_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LEAF_ROWS", 40)
    monkeypatch.setattr(near_vectors, "TILE_ROWS", 30)
    random = np.random.default_rng(2)
    centres = random.standard_normal((60, 16))
    vectors = np.concatenate([c + 0.18 * random.standard_normal((6, 16)) for c in centres])
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(vectors)]
    rows += [(1000, rows[0][1], 0), (1001, rows[0][1], None), (1002, None, 0), (1003, [0.0] * 16, 0), (1004, [float("nan")] * 16, 0), (1005, [None] * 16, 0)]
    unit = np.array([r[1] for r in rows[:361]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:361]])
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(361, dtype=bool)
    group = np.arange(361)
    for _ in range(20):
        group = np.minimum(group, np.where(links, group, 10**9).min(axis=1))
    names = np.array([r[0] for r in rows[:361]])
    got = {r.vec_id: r for r in near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(rows) and links.sum() > 300
    assert sum(got[n].n_links for n in names.tolist()) >= 0.98 * links.sum()
    assert all(got[n].n_links <= m for n, m in zip(names.tolist(), links.sum(axis=1).tolist()))
    assert np.mean([got[n].component_id == names[g] for n, g in zip(names.tolist(), group.tolist())]) > 0.98
    assert all(got[k].n_links == 0 and got[k].component_id == k for k in range(1001, 1006))


def test_the_longest_rule_wins(spark):
    rules = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/", "allow"), ("net", "/es/", "block")]
    urls = {
        "http://x.com/q": "com/", "http://A.com/en/1?u=/": "a.com/en/", "https://b.www.a.com/en/": "www.a.com/en/",
        "http://www.a.com/de/": "com/", "http://ba.com/en/": "com/", "http://a.com": None, "http://k.net/es/#a": "net/es/",
        "http://net/es": None, "no scheme": None, None: None, "http://a.org/en/": None, "://a.com/en/://x": "a.com/en/",
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r.page_id: r.rule for r in got} == dict(enumerate(urls.values()))
    verdict = {h + p: v for h, p, v in rules}
    assert all(r.verdict == verdict.get(r.rule, "allow") for r in got)


def test_fingerprints_follow_shared_text(spark):
    words = [f"w{k * k % 97}x{k}" for k in range(200)]
    texts = [" ".join(words), " ".join(words), " ".join(words[:150] + ["new"] * 50), "other " * 9, "", None, "one"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id long, text string").withColumn("s", sketch(F.col("text")))
    base = rows.where("id = 0").select(F.col("s").alias("base"))
    got = {r.id: r for r in rows.join(F.broadcast(base)).select("id", fingerprint(F.col("s")).alias("f"), likeness(F.col("s"), F.col("base")).alias("like")).collect()}
    assert got[0].f == got[1].f and got[1].like == 1.0 and got[4].f == got[5].f
    assert 0.4 < got[2].like < 0.95 and got[3].like == 0.0 and all(r.f for r in got.values())
