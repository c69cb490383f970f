"""Operators on whole texts keep a task's memory bounded, also with one very long text or very many languages."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from agriprice.llm import context_tree, language_id, words


def peak_of(work):
    tracemalloc.start()
    try:
        return work(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_pieces_of_a_long_text_have_its_ngrams(monkeypatch):
    r = random.Random(1)
    texts = ["".join(r.choice("ab é中\U0001F600Z\n") for _ in range(n)) for n in (0, 1, 2, 3000, 7, 2500)] + [None]
    whole = [(f.tolist(), c.tolist()) for f, c in language_id._gram_counts(pa.array(texts))]
    model = language_id.LanguageModel(["x", "y"], np.ones(1 << 16))
    model.weights = np.random.default_rng(2).random(model.weights.shape)
    names, scores = model.predict(pa.array(texts))
    monkeypatch.setattr(language_id, "WINDOW_BYTES", 100)
    monkeypatch.setattr(language_id, "SCORED_WEIGHTS", 600)
    cut = [(f[f > 0].tolist(), c[f > 0].tolist()) for f, c in language_id._gram_counts(pa.array(texts))]
    assert cut == [([b for b in f if b], [n for b, n in zip(f, c) if b]) for f, c in whole]
    again, close = model.predict(pa.array(texts))
    assert again == names and np.allclose(close, scores, atol=1e-6)


def test_memory_of_language_identification():
    letters = np.frombuffer(b"abcdefghij klmno", np.uint8)
    text = letters[np.random.default_rng(1).integers(0, 16, 40 << 20)].tobytes().decode()
    few, many = (language_id.LanguageModel([f"l{i:03}" for i in range(n)], np.ones(1 << 16)) for n in (4, 100))
    long, short = pa.array([text]), pa.array([text[i: i + 2000] for i in range(0, 2 << 20, 2000)])
    language_id._letters()
    assert peak_of(lambda: few.predict(long))[1] < 150
    assert peak_of(lambda: sum(1 for _ in language_id._gram_counts(long)))[1] < 150
    assert peak_of(lambda: many.predict(short))[1] < 150


def test_contexts_of_every_byte_take_little_memory():
    texts = ["", None, " ", "a", " A", "a ", "A\0b  c\td\n", "h\u00e9 \u65e5\u672c x", ""]  # made up for the test
    spread = context_tree._SPREAD.tolist()
    expected, cuts = [], [0]
    for text in texts:
        line = b"".join(w + b" " for w in (text or "").encode().lower().split()) + b"\0"
        for i, byte in enumerate(line):
            last = [line[i - j] if i >= j else 0 for j in range(1, 6)]
            expected.append(int.from_bytes([*spread[last[0] << 8 | last[1]].to_bytes(2, "big"), *last, byte], "big"))
        cuts.append(len(expected))
    (_, data, offsets), = words.blocks(pa.array(texts))
    keys, at = context_tree.byte_contexts(data, offsets, *words.word_bounds(data, offsets))
    assert (keys.tolist(), at.tolist()) == (expected, cuts)
    (_, data, offsets), = words.blocks(pa.array(["some words " * 20_000] * 5))
    found = words.word_bounds(data, offsets)
    _, peak = peak_of(lambda: context_tree.byte_contexts(data, offsets, *found))
    assert peak < 40 * len(data) / 1e6


def test_places_of_keys_in_a_sorted_table():
    table = np.unique(np.random.default_rng(1).integers(0, 2**64, 500, dtype=np.uint64))
    at = np.random.default_rng(2).integers(0, len(table), 1000)
    assert words.places(table, table[at], run=64).tolist() == at.tolist()
    assert words.places(table, table[:0]).tolist() == []


def test_workers_give_back_memory_of_texts_they_have_read(monkeypatch):
    released = []

    class Pool:
        def release_unused(self):
            released.append(True)

    monkeypatch.setattr(words.pa, "default_memory_pool", Pool)
    assert len(list(words.shingle_sets(pa.array(["a b", None])))) == 2
    assert released
