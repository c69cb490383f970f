"""Learned operators: held-out accuracy on invented languages, and defined results for odd rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from agriprice.llm import context_tree, language_id, quality


def invented(n, seed=1):
    """Documents of made-up words in two invented languages; every fifth one is only shouting."""
    r = random.Random(seed)
    syllables = {"aa": ["ta", "ri", "no", "ke"], "bb": ["schu", "vop", "gra", "lenz"]}
    for i in range(n):
        lang = "aa" if i % 2 else "bb"
        words = ["".join(r.choice(syllables[lang]) for _ in range(r.randrange(1, 4))) for _ in range(r.randrange(5, 80))]
        junk = i % 5 == 0
        yield i, "!! ".join(words).upper() if junk else " ".join(words), lang, int(not junk)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*invented(400), (1000, None, "aa", None), (1001, "", None, 1), (1002, "12 34 !?", "bb", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int").withColumn("score", F.lit(7)).cache()


def test_languages_of_held_out_texts(docs):
    model = language_id.fit_languages(docs.where("doc_id % 3 <> 0"))
    got = {r.doc_id: r for r in language_id.predict_languages(docs, model).collect()}
    known = {r.doc_id: r.lang for r in docs.where("doc_id % 3 = 0 and doc_id < 1000").collect()}
    assert np.mean([got[d].lang_pred == c for d, c in known.items()]) > 0.98
    assert all(got[d].lang_pred == "und" and got[d].score == 0 for d in (1000, 1001, 1002))
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language_id.keep_known_languages(docs).columns == docs.columns
    nothing = language_id.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language_id.predict_languages(docs, nothing).collect()} == {"und"}


def test_quality_of_held_out_texts(docs):
    measured = quality.with_statistics(docs).cache()
    labels = docs.select("doc_id", "quality")
    model = quality.fit_quality(measured.where("doc_id % 3 <> 0"), labels)
    got = {r.doc_id: r for r in quality.score_quality(measured, model).collect()}
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got.values())
    held = [(r.quality, got[r.doc_id].predicted) for r in labels.where("doc_id % 3 = 0 and doc_id < 1000").collect()]
    assert np.mean([a == b for a, b in held]) > 0.95
    one = quality.fit_quality(measured, labels.where("quality = 1"))
    assert {r.score for r in quality.score_quality(measured, one).collect()} == {1.0}


def test_text_scores(spark, docs, words_of):
    rows = docs.withColumn("held_out", F.col("doc_id") % 7 == 0)
    got = {r.doc_id: r for r in context_tree.score_texts(rows).collect()}
    source = {r.doc_id: (words_of(r.text), r.held_out) for r in rows.collect()}
    counts, ends = {}, 0
    for words, held in source.values():
        if not held:
            ends += 1
            for w in words:
                counts[w] = counts.get(w, 0) + 1
    n, v = sum(counts.values()) + ends, len(counts) + 1
    for doc, (words, _) in source.items():
        seen = [counts.get(w, 0) for w in words] + [ends]
        base = sum(math.log10((c + 0.1) / (n + 0.1 * (v + 1))) for c in seen)
        assert (got[doc].n_tokens, got[doc].n_known, got[doc].train_tokens) == (len(seen), sum(c > 0 for c in seen), n)
        assert got[doc].base_score == pytest.approx(base)
    held = [d for d, (words, h) in source.items() if h and words]
    assert sum(got[d].score for d in held) > sum(got[d].base_score for d in held)
    assert got[1000].score == got[1001].score < 0
    assert context_tree.score_texts(rows.limit(0)).count() == 0


def test_mixture_over_all_next_bytes_is_a_distribution():
    r = np.random.default_rng(1)
    keys = np.unique(r.integers(0, 3, 400).astype(np.uint64) << np.uint64(16) | r.integers(97, 101, 400).astype(np.uint64))
    trees = context_tree.Subtrees(keys, r.integers(1, 50, len(keys)))
    context = keys[0] - (keys[0] & np.uint64(255))
    every = context | np.arange(256, dtype=np.uint64)
    chance = np.ones(256)
    for bit in range(8):
        one, known = trees.predict(every, bit)
        one = np.where(known, one, 0.5)
        chance *= np.where(np.arange(256) >> (7 - bit) & 1, one, 1 - one)
    assert chance.sum() == pytest.approx(1)
