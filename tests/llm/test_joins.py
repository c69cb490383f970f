"""Similarity join, repeated passages and inner products against brute force."""

import random
from collections import defaultdict

import numpy as np
import pytest

from agriprice.llm import inner_product, jaccard_join, passages


def brute_components(texts, words_of):
    sets = {}
    for doc, text in texts.items():
        w = words_of(text)
        sets[doc] = {tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    label = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {d: low if c == high else c for d, c in label.items()}
    return {d: (len(sets[d]), label[d]) for d in sets}


def near_copies(seed):
    """Invented word sequences: groups of edited copies, chains, exact copies and texts of a few words."""
    r = random.Random(seed)
    texts = ["", None, " \n\t", "one", "ONE", "one two three", "one two three", "one two three four five"]
    for size in (40, 60, 200):
        base = [f"w{r.randrange(9999)}" for _ in range(size)]
        current = base
        for _ in range(14):
            current = list(base if r.random() < 0.6 else current)
            for _ in range(r.randrange(1, 1 + size // 20)):
                current[r.randrange(len(current))] = f"v{r.randrange(9999)}"
            texts += [" ".join(current)] * r.choice((1, 1, 2))
    return dict(enumerate(texts))


@pytest.mark.parametrize("block_docs", [2048, 4])
def test_similarity_join_equals_brute_force(spark, words_of, monkeypatch, block_docs):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", block_docs)  # small blocks: groups of several blocks
    texts = near_copies(block_docs)
    docs = spark.createDataFrame([(d, t, "x") for d, t in texts.items()], "doc_id long, text string, component string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.join_similar(docs).collect()}
    assert got == brute_components(texts, words_of)
    kept = {r.doc_id for r in jaccard_join.keep_one_of_each(docs).collect()}
    assert kept == {c for _, c in got.values()}


def test_routes_grow_with_shared_shingles_and_not_with_blocks(spark):
    """Invented pages of one template with entries of their own, in 64 blocks; every page shares its entries with one other page."""
    r = random.Random(7)
    template = " ".join(f"t{i}" for i in range(60))
    rows = []
    for i in range(0, 256, 2):
        entries = " ".join(f"e{r.randrange(10**6)}" for _ in range(60))
        rows += [(1, (i + j) % 64, i + j, f"{template} {entries} x{j}", True) for j in range(2)]
    members = spark.createDataFrame(rows, "cluster long, block int, doc_id long, text string, outside boolean")
    got = {(x.doc_id, x.block) for x in jaccard_join._routes(members, "routes").collect()}
    assert got == {(i, (i ^ 1) % 64) for i in range(256)}


def test_slices_find_the_same_links(spark, words_of, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 300)
    monkeypatch.setattr(jaccard_join, "SLICE_CHARS", 400)
    texts = near_copies(11)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.join_similar(docs).collect()}
    assert got == brute_components(texts, words_of)


def test_joins_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.join_similar(none).count() == 0
    assert passages.repeated_passages(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<bigint>")
    assert inner_product.top_products(vectors, "vec_id % 2 = 0").count() == 0


def test_repeated_passages_equal_brute_force(spark, words_of):
    r = random.Random(5)
    word = lambda: f"w{r.randrange(5000)}"
    shared = [[word() for _ in range(n)] for n in (49, 50, 51, 80, 300)]
    texts = ["", None, "short text", " ".join(["be"] * 200), "x " + " ".join(["be"] * 130)]
    for i in range(60):
        inner = shared[i % 5] if i % 3 else []
        texts.append(" ".join([word() for _ in range(r.randrange(80))] + inner + [word() for _ in range(r.randrange(80))]))
    footer = [word() for _ in range(20)]  # ends shared passages and many other texts
    for _ in range(30):
        own = [word() for _ in range(30)]
        texts += [" ".join([word() for _ in range(9)] + own + footer + [word() for _ in range(r.randrange(9))]) for _ in range(2)]
    texts += [" ".join([word() for _ in range(40)] + footer + [word() for _ in range(9)]) for _ in range(60)]
    texts += [" ".join(shared[0] + ["-"] * 150 + shared[1])] * 2
    places = defaultdict(set)
    for doc, text in enumerate(texts):
        w = words_of(text)
        for i in range(len(w) - 49):
            places[tuple(w[i: i + 50])].add((doc, i))
    want = defaultdict(set)
    for found in places.values():
        if len({d for d, _ in found}) > 1:
            for doc, i in found:
                want[doc] |= set(range(i, i + 50))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = defaultdict(set)
    for row in passages.repeated_passages(docs).collect():
        got[row.doc_id] |= set(range(row.first_word, row.end_word))
    assert set(got) == set(want)
    assert {d for d in want if got[d] != want[d]} == set()


@pytest.mark.parametrize("spread", [0.0, 2.0])
def test_top_products_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(inner_product, "BUCKET_ROWS", 32)
    monkeypatch.setattr(inner_product, "QUERY_ROWS", 16)
    monkeypatch.setattr(inner_product, "GROUP_BUCKETS", 2)
    r = np.random.default_rng(3)
    vectors = (r.normal(size=(300, 6)) * np.exp(spread * r.normal(size=(300, 1))) * 50).astype(int)
    vectors[40:80] = vectors[40]  # ties
    vectors[100:103] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None)]
    got = defaultdict(list)
    for x in inner_product.top_products(spark.createDataFrame(rows, "vec_id long, vector array<bigint>"), "vec_id % 5 = 0").orderBy("query_id", "rank").collect():
        got[x.query_id].append((x.vec_id, x.score))
    scores = vectors @ vectors.T
    for q in range(0, 300, 5):
        order = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[q, i], i))[:5]
        assert got[q] == [(i, scores[q, i]) for i in order]
    assert set(got) == set(range(0, 300, 5))


def test_top_products_of_empty_vectors(spark):
    """Vectors without components have the product 0 with every other vector."""
    empty = [(i, []) for i in range(4)]
    for rows in (empty, [*empty, (4, [3, 4]), (5, [-1])]):
        got = inner_product.top_products(spark.createDataFrame(rows, "vec_id long, vector array<bigint>"), "vec_id = 0", k=3)
        assert sorted(map(tuple, got.collect())) == [(0, i, i, 0) for i in (1, 2, 3)]


def test_short_buckets_are_left_out_before_they_are_copied(spark, monkeypatch):
    monkeypatch.setattr(inner_product, "BUCKET_ROWS", 16)
    monkeypatch.setattr(inner_product, "GROUP_BUCKETS", 1)
    copied = []
    found = inner_product._open_parts
    monkeypatch.setattr(inner_product, "_open_parts", lambda *args: copied.append((found(*args).count(), args[-1])) or found(*args))
    rows = [(i, [1000 - i if i < 16 else 1, 1]) for i in range(200)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<bigint>")
    got = [r.vec_id for r in inner_product.top_products(vectors, "vec_id = 0").orderBy("rank").collect()]
    assert got == [1, 2, 3, 4, 5]
    assert copied[0][0] <= 1 < copied[0][1]
