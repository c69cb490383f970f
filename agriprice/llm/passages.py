"""Repeated passages by sparse suffixes over the whole corpus.

Two texts that share a passage of ``MIN_WORDS`` words share a minimiser inside it: a place whose hash of the next
words is the smallest within a window. Suffixes are therefore kept only where their first ``MIN_WORDS`` words hold a
minimiser that occurs in several documents. Suffixes that begin with the same ``MIN_WORDS`` words are counted by the hash of
these words, so every partner is found, however many other documents share a part of the passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from agriprice.llm import chunks as ch
from agriprice.llm import words as wd

MIN_WORDS = 50
ANCHOR_WORDS = 12
_WINDOW = MIN_WORDS - ANCHOR_WORDS + 1
_NONE = np.uint64(2**64 - 1)
_ANCHORS, _SUFFIXES = 0, 1


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every run of ``width`` values, by doubling."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def anchors(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the minimisers of a block of texts (``at``: their offsets in ``words``)."""
    value = np.full(len(words) + 2 * _WINDOW, _NONE)
    inner = wd.grams(words, ANCHOR_WORDS)
    value[_WINDOW: _WINDOW + len(inner)] = inner
    for j in range(1, ANCHOR_WORDS):  # runs that would cross into the next text
        ends = at[1:] - j
        value[_WINDOW + ends[ends >= 0]] = _NONE
    least = _sliding(value, _WINDOW, np.minimum)
    chosen = _sliding(least, _WINDOW, np.maximum)
    value = value[_WINDOW - 1: _WINDOW - 1 + len(chosen)]
    place = np.flatnonzero((value == chosen) & (value != _NONE)) - 1
    long = np.repeat(np.diff(at) >= MIN_WORDS, np.diff(at))
    place = place[long[place]]
    return place, inner[place]


def _counted(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a chunk's blocks (places, keys, offsets of the texts) with the number of documents that have them."""
    counts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for place, key, at in found:
        owner = np.searchsorted(at, place, "right").astype(np.uint64)
        counts.append(wd.tally(key[np.unique(wd.mix(key) ^ owner, return_index=True)[1]]))
    return wd.tally(np.concatenate([k for k, _ in counts]), np.concatenate([c for _, c in counts]))


def _asked(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    return {_ANCHORS: _counted([(*anchors(words, at), at) for _, words, at in wd.hashed_words(table.column("text"))])}


def _suffixes(table: pa.Table, known: dict) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block its first row, the places and hashes of suffixes that hold a shared anchor, and the texts' offsets."""
    keys, shared, out = _asked(table)[_ANCHORS][0], np.frombuffer(known[_ANCHORS][0], np.uint8), []
    for row, words, at in wd.hashed_words(table.column("text")):
        every = wd.grams(words, MIN_WORDS)
        place, key = anchors(words, at)
        held = np.zeros(len(words) + 1, np.int64)
        held[place[shared[np.searchsorted(keys, key)] > 0] + 1] = 1
        held = np.cumsum(held)
        start = np.arange(len(every))
        inside = start + MIN_WORDS <= np.repeat(at[1:], np.diff(at))[: len(every)]
        place = np.flatnonzero(inside & (held[start + _WINDOW] > held[start]))
        out.append((row, place, every[place], at))
    return out


def _passages(table: pa.Table, known: dict) -> pa.Table:
    """Joined passages of a chunk's documents."""
    blocks, shared = _suffixes(table, known), np.frombuffer(known[_SUFFIXES][0], np.uint8)
    keys = _counted([b[1:] for b in blocks])[0]
    ids, out = table.column("doc_id").to_numpy(), [np.zeros((3, 0), np.int64)]
    for row, place, key, at in blocks:
        place = place[shared[np.searchsorted(keys, key)] > 0]
        if len(place):
            owner = np.searchsorted(at, place, "right") - 1
            new = (owner[1:] != owner[:-1]) | (place[1:] > place[:-1] + MIN_WORDS)
            first, last = np.concatenate(([True], new)), np.concatenate((new, [True]))
            own = owner[first]
            out.append(np.stack([ids[row + own], place[first] - at[own], place[last] + MIN_WORDS - at[own]]))
    return pa.table(dict(zip(("doc_id", "first_word", "end_word"), np.concatenate(out, 1), strict=True)))


def repeated_passages(docs: DataFrame, job: str = "passages") -> DataFrame:
    """Passages of at least ``MIN_WORDS`` words that occur in more than one document.

    ``docs`` has distinct ``doc_id`` and ``text``. Returns ``doc_id, first_word, end_word`` (word numbers from 0, end
    exclusive), overlapping passages joined; documents without one have no row. Null and short texts have none;
    repeats inside one document do not count; an empty table gives no rows.
    """
    packed = ch.pack(docs.select("doc_id", "text"), job)
    bits = ch.shard_bits(packed)
    several = lambda kind, keys, counts: ((counts > 1).astype(np.uint8), [0])
    known = ch.stored(ch.answer(ch.ask(packed, bits, _asked), several), job)
    suffixes = ch.ask_further(packed, known, bits, lambda table, got: {_SUFFIXES: _counted([b[1:] for b in _suffixes(table, got)])})
    return ch.deliver(packed, known.union(ch.answer(suffixes, several)), _passages, "doc_id long, first_word long, end_word long")


def corpus_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share with other documents."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
