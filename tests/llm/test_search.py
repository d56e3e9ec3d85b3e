"""Spelling variants, nearest vectors and ranked search against brute force, on rows made up here."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.llm import lexical_search, spelling, vantage_trees

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(2)
    stems = ["".join(rng.choice("abé") for _ in range(rng.randint(4, 9))) for _ in range(60)]
    texts = [None, "", "12 ?!", "ÉTUDE étude Étude", "interest " * 9 + "intrest " * 4 + "intrst " * 3, "x" * 5000]
    texts += [" ".join(rng.choice(stems).upper() if rng.random() < 0.1 else rng.choice(stems) for _ in range(40)) for _ in range(40)]
    count = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(SMALL)))
    count = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    want, form = {}, {}
    for w, n in count.items():
        near = [v for v in count if one_edit(w, v)]
        best = min(near, key=lambda v: (-count[v], v), default=None)
        form[w] = best if best and count[best] >= 2 * n else None
        want[w] = (form[w], n, len(near), count[best] if form[w] else None)
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, form string")
    found = spelling.spelling_variants(docs.select(spelling.letter_runs(F.col("text")).alias("words"), "form")).collect()
    assert {r["word"]: (r["form"], r["n"], r["n_near"], r["form_n"]) for r in found} == want
    assert sum(f is not None for f in form.values()) > 5
    for r in found:
        root = r["word"]
        while form[root]:
            root = form[root]
        assert r["root"] == root
    assert {r["word"]: r["root"] for r in found}["intrest"] == "interest"
    assert spelling.spelling_variants(spark.createDataFrame([], "words array<string>")).count() == 0


def test_keys_of_words_are_not_broadcast(spark, tmp_path):
    spark.createDataFrame([(f"word{i}",) for i in range(100)], "word string").write.parquet(f"{tmp_path}/words")
    plan = spelling.near_words(spark.read.parquet(f"{tmp_path}/words"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("clustered", [False, True])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, clustered):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(700, 6)) * rng.uniform(0.5, 2, (700, 1))
    if clustered:
        points = points[rng.integers(0, 7, 700)] * 9 + rng.normal(size=(700, 6)) * 0.1
    points[100:300] = points[100]  # a vector that many rows share
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)]
    odd = [(1000, None, 1), (1005, [0.0] * 6, 1), (1010, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (1015, [math.inf] * 6, 1), (1020, [math.nan] * 6, 1), (1025, [], 1), (None, [1.0] * 6, 1), (1030, [1.0, 2.0], 1)]
    monkeypatch.setattr(vantage_trees, "SHARD_VECTORS", 400)
    vectors = spark.createDataFrame([*rows, *odd, rows[5]], "vec_id long, embedding array<double>, score int").repartition(5)
    found = vantage_trees.nearest_vectors(vectors, F.col("vec_id") % 5 == 0, k=7).collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found}
    assert len(got) == len(found) == 140 * 7
    for q in range(0, 700, 5):
        scores = (points * points[q]).sum(1)
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:7]
        assert [got[q, k + 1][0] for k in range(7)] == order
        assert [got[q, k + 1][1] for k in range(7)] == pytest.approx(scores[order].tolist(), rel=1e-12)
    assert vantage_trees.nearest_vectors(vectors.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_halves_are_left_out_without_loss_unless_relaxed(monkeypatch):
    monkeypatch.setattr(vantage_trees, "LEAF", 16)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20, 8))[rng.integers(0, 20, 2000)] + rng.normal(size=(2000, 8)) * 0.05
    tree = vantage_trees.VantageTree(np.arange(2000), points, 10)
    compared = []
    compare = vantage_trees.VantageTree._compare
    monkeypatch.setattr(vantage_trees.VantageTree, "_compare", lambda self, leaf, which, asked: (compared.append(len(which)), compare(self, leaf, which, asked))[1])
    exact = np.sort(points[:50] @ points.T, axis=1)[:, :-11:-1]
    visits = {}
    for relax in (1.0, 1.1):
        compared.clear()
        scores, _ = tree.nearest(points[:50], relax)
        visits[relax] = sum(compared)
        assert np.allclose(scores, exact, rtol=1e-9 if relax == 1 else 0.1)
    assert visits[1.1] < visits[1.0] < 50 * 2000 / 16


def test_ranked_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", 100)
    monkeypatch.setattr(lexical_search, "LEAF", 8)
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 12)  # several passes
    rng = random.Random(3)
    texts = [None, "", "--", "W1 w2_w3", "été Été 5"]
    texts += [" ".join(f"w{int(rng.paretovariate(0.7)) % 90}" for _ in range(rng.choice([3, 30, 300]))) for _ in range(400)]
    texts += ["w7 w8 w9"] * 60
    questions = [(1, "w7 w8, w9!"), (2, "Été w88 w3 w3"), (3, None), (4, "nowhere"), (None, "w5"), (5, "w1"), (5, "W2")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, rank int").repartition(3)
    found = lexical_search.best_documents(docs, spark.createDataFrame(questions, "item_id long, text string"), k=20).collect()

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(SMALL))

    counts = {i: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    total, holding = sum(c.total() for c in counts.values()), Counter(t for c in counts.values() for t in c)
    want = set()
    for item in {i for i, _ in questions}:
        asked = {t for i, text in questions if i == item for t in terms(text)}
        scores = []
        for doc, c in counts.items():
            length = 50 + 50 * c.total() * len(counts) // total
            weight = {t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1))) for t in asked}
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * length)) for t in asked), doc))
        want |= {(item, k + 1, doc, -s) for k, (s, doc) in enumerate(sorted(scores)[:20]) if s}
    assert {tuple(r) for r in found} == want
    assert lexical_search.best_documents(docs.limit(0), spark.createDataFrame(questions, "item_id long, text string")).count() == 0
    assert lexical_search.best_documents(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
