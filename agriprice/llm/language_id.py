"""Language identification: sparse multinomial logistic regression on character n-grams.

Features are hashed n-grams of one to three characters, weighted by TF-IDF (share of the text's n-grams
times inverse document frequency). The weights are trained by follow-the-regularised-leader
with elastic-net penalties, which leaves most of them at zero; a temperature fitted on texts kept apart
calibrates the confidence. Document frequencies cover all training texts; the weights are fitted on a
bounded sample per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agriprice.llm import words as wd
from agriprice.llm.chunks import split_of

BUCKET_BITS = 16
SAMPLE_PER_LANGUAGE = 1000
UNKNOWN = "und"
WINDOW_BYTES = 1 << 19
SCORED_WEIGHTS = 1 << 18
ALPHA, BETA, L1, L2, EPOCHS = 0.5, 1.0, 1e-4, 1e-5, 3
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_SCALE = 10.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case form of every letter's code point; 32 for all other characters."""
    out = np.full(0x110000, 32, np.uint32)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            low = c.lower()
            out[i] = ord(low) if len(low) == 1 else i
    return out


def _pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, int, bool]]:
    """Runs of whole texts, and long texts in pieces: first row, bytes, offsets, bytes of the next piece at the end, and
    whether the last text goes on.

    A piece ends with the two characters after it, for the n-grams that begin in it.
    """
    for row, data, offsets in wd.blocks(texts, WINDOW_BYTES):
        if len(offsets) > 2 or len(data) <= 2 * WINDOW_BYTES:
            yield row, data, offsets, 0, False
            continue
        start = 0
        while start < len(data):
            # Where characters begin around the end of the window.
            begins = np.flatnonzero((data[start + WINDOW_BYTES: start + WINDOW_BYTES + 16] & 0xC0) != 0x80) + start + WINDOW_BYTES
            end, seen = (int(begins[0]), int(begins[2])) if len(begins) > 2 else (len(data), len(data))
            yield row, data[start:seen], np.array([0, seen - start]), seen - end, end < len(data)
            start = end


def _features(data: np.ndarray, offsets: np.ndarray, ahead: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram buckets (one row per order, 0 where an n-gram would leave its text), text offsets, letters per text.

    N-grams that begin in the last ``ahead`` bytes are left to the next piece.
    """
    code = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    at = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    code = _letters()[np.minimum(code, 0x10FFFF)]
    out = np.zeros((3, len(code)), np.uint32)
    running = np.zeros(len(code), np.uint32)
    for n in range(min(3, len(code))):
        running = running[: len(code) - n] + code[n:] * _FACTORS[n]
        mixed = (running ^ (running >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        out[n, : len(code) - n] = (mixed >> np.uint32(32 - BUCKET_BITS)) | np.uint32(1)
        for j in range(1, n + 1):
            ends = at[1:] - j
            out[n, ends[ends >= 0]] = 0
    if ahead:
        own = len(code) - int(((data[-ahead:] & 0xC0) != 0x80).sum())
        out, code, at = out[:, :own], code[:own], np.array([0, own])
    letters = np.diff(np.concatenate(([0], np.cumsum(code != 32)))[at])
    return out, at, letters


def _gram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct buckets and their counts of every text."""
    long = None
    for _, data, offsets, ahead, goes_on in _pieces(texts):
        grams, at, _ = _features(data, offsets, ahead)
        if goes_on or long is not None:
            count = np.bincount(grams.ravel(), minlength=1 << BUCKET_BITS)
            long = count if long is None else long + count
            if not goes_on:
                found = np.flatnonzero(long)
                yield found, long[found]
                long = None
            continue
        for a, b in zip(at[:-1], at[1:], strict=True):
            yield np.unique(grams[:, a:b], return_counts=True)


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """Number of training texts holding each hashed n-gram (at most 2**16 rows reach the driver)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for found, _ in _gram_counts(batch.column("text")):
                total[found] += 1
        at = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(at), "texts": pa.array(total[at])})

    rows = texts.select("text").mapInArrow(counted, "bucket long, texts long").groupBy("bucket").agg(
        F.sum("texts").alias("texts")).toPandas()
    out = np.zeros(1 << BUCKET_BITS)
    out[rows["bucket"].to_numpy(np.int64)] = rows["texts"]
    return out


def _sample(train: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Language, buckets and term frequencies of about ``SAMPLE_PER_LANGUAGE`` texts of each language.

    Every scan task picks its own rows by their hash, so no text is shuffled.
    """
    shares = [F.lit(x) for lang, n in train.groupBy("lang").count().collect() for x in (lang, SAMPLE_PER_LANGUAGE / n)]
    if not shares:
        return []
    picked = train.where(F.pmod(F.xxhash64("text", "doc_id"), F.lit(1_000_000)) < F.create_map(*shares)[F.col("lang")] * 1_000_000)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at_bytes, share_bytes = [], []
            for found, count in _gram_counts(batch.column("text")):
                at_bytes.append(found.astype(np.uint32).tobytes())
                share_bytes.append((count / max(1, count.sum())).astype(np.float32).tobytes())
            yield pa.record_batch({"lang": batch.column("lang"), "bucket": pa.array(at_bytes, pa.binary()),
                                   "share": pa.array(share_bytes, pa.binary())})

    rows = picked.select("lang", "text").mapInArrow(counted, "lang string, bucket binary, share binary").collect()
    rows = sorted((r.lang, bytes(r.bucket), bytes(r.share)) for r in rows)
    return [(lang, np.frombuffer(b, np.uint32), np.frombuffer(s, np.float32)) for lang, b, s in rows]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


class LanguageModel:
    """Weights per n-gram and language, biases and the temperature."""

    def __init__(self, languages: list[str], idf: np.ndarray):
        self.languages, self.idf = languages, idf * _SCALE
        self.weights, self.bias, self.temperature = np.zeros((len(idf), len(languages))), np.zeros(len(languages)), 1.0

    def fit(self, sample: list[tuple[str, np.ndarray, np.ndarray]]) -> LanguageModel:
        number = {c: i for i, c in enumerate(self.languages)}
        rows = [(number[c], np.append(b, 0), np.append(s * self.idf[b], 1.0)) for c, b, s in sample]  # bucket 0: bias
        order = np.random.default_rng(1).permutation(len(rows))
        apart, fitted = order[: len(rows) // 5], order[len(rows) // 5:]
        z, n = np.zeros_like(self.weights), np.zeros_like(self.weights)

        def current(at: np.ndarray) -> np.ndarray:
            zi = z[at]
            return np.where(np.abs(zi) > L1, -(zi - np.sign(zi) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0.0)

        for _ in range(EPOCHS):
            for i in fitted:
                label, at, x = rows[i]
                w = current(at)
                error = _softmax(x @ w)
                error[label] -= 1
                gradient = x[:, None] * error
                seen = n[at]
                n[at] = seen + gradient**2
                z[at] += gradient - (np.sqrt(n[at]) - np.sqrt(seen)) / ALPHA * w
        weights = current(np.arange(len(z)))
        self.bias, self.weights = weights[0].copy(), weights * self.idf[:, None]
        self.weights[0] = 0
        if len(apart):
            logits = np.array([rows[i][2] @ weights[rows[i][1]] for i in apart])
            labels = np.array([rows[i][0] for i in apart])
            grid = np.exp(np.linspace(-4, 4, 161))
            target = np.full(logits.shape, 1 / (len(labels) + 2) / logits.shape[1])  # one expected error beyond those seen
            target[np.arange(len(labels)), labels] += 1 - 1 / (len(labels) + 2)
            loss = [-(target * np.log(_softmax(logits / t) + 1e-300)).sum(1).mean() for t in grid]
            self.temperature = float(grid[int(np.argmin(loss))])
        return self

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and confidence of every text, however long it is and however many languages there are."""
        total = np.zeros((len(texts), len(self.languages)))
        size, letters = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        weights = self.weights.astype(np.float32)
        step = max(256, SCORED_WEIGHTS // max(1, len(self.languages)))
        for row, data, offsets, ahead, _ in _pieces(texts):
            grams, at, seen = _features(data, offsets, ahead)
            size[row: row + len(seen)] += np.diff(at)
            letters[row: row + len(seen)] += seen
            full = np.flatnonzero(np.diff(at))
            begins = at[:-1][full]
            for start in range(0, grams.shape[1] if self.languages else 0, step):
                part = grams[:, start: start + step]
                first, last = np.searchsorted(begins, start, "right") - 1, np.searchsorted(begins, start + part.shape[1])
                cuts = np.maximum(begins[first:last] - start, 0)
                for grams_of_order in part:
                    total[row + full[first:last]] += np.add.reduceat(weights[grams_of_order], cuts, axis=0, dtype=np.float64)
        names = np.array([*self.languages, UNKNOWN], object)
        unknown = (letters == 0) | (not self.languages)
        if not self.languages:
            return names[np.zeros(len(texts), int)].tolist(), np.zeros(len(texts))
        chance = _softmax((total / np.maximum(1, 3 * size)[:, None] + self.bias) / self.temperature)
        return names[np.where(unknown, len(self.languages), chance.argmax(1))].tolist(), np.where(unknown, 0.0, chance.max(1, initial=0.0))


def fit_languages(train: DataFrame) -> LanguageModel:
    """Learn the languages of ``train`` (``doc_id``, ``text``, ``lang``); rows with a null in text or lang are left out.

    Repeated rows count each time. Without rows there are no languages, and every text is ``und``.
    """
    train = train.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    found = _document_frequencies(train)
    sample = _sample(train)
    return LanguageModel(sorted({r[0] for r in sample}), np.log((1 + train.count()) / (1 + found)) + 1).fit(sample)


def predict_languages(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row with ``lang_pred`` and ``score`` (0 to 1) from its whole text.

    Null texts and texts without a letter get ``und`` and score 0; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2**16 weights per language
    schema = T.StructType([*docs.select(*keep).schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column("text"))
            yield pa.record_batch([*[batch.column(c) for c in keep], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                  names=[*keep, "lang_pred", "score"])

    return docs.select(*keep, "text").mapInArrow(predicted, schema)


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents, learning from three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("held_out", split_of("doc_id", 4) == 2)
    model = fit_languages(docs.where("not held_out"))
    return predict_languages(docs, model, ("doc_id", "held_out"))


def keep_known_languages(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Rows of ``docs`` whose language is recognised with at least ``least_score``; all columns stay.

    The languages are learnt from the ``lang`` column; rows without text or without a letter go.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_languages(docs))  # 2**16 weights per language

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column("text"))
            yield batch.filter(pa.array([n != UNKNOWN and s >= least_score for n, s in zip(names, scores, strict=True)], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
