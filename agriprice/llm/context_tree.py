"""Language-model scoring by context-tree weighting over bytes.

Every byte is predicted as eight binary decisions. Each decision has a tree of the up to
five preceding bytes; every node holds a Krichevsky-Trofimov estimate of its counts, and
the tree-weighting posterior mixes the estimates of all depths along the current context.
A context never seen in training ends the path at its parent.

Counts, mixture weights and word frequencies cover the whole training corpus. They are
kept in shards of the context space and looked up per chunk of documents (see
``chunks``), so no task holds the whole model. Only the counts of the two shallowest levels (at
most 256 * 255 nodes) go through the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriprice.llm import chunks as ch
from agriprice.llm import words as wd

DEPTH = 5
WORDS, BYTES = 0, 1
_END_OF_TEXT = wd.mix(np.array([0xE0F], np.uint64))[0]
_SPREAD = np.random.default_rng(7).permutation(65536).astype(np.uint64)
_U8, _LOG2 = np.uint64(8), math.log(2)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0 (Stirling's series after a shift by 8)."""
    shift = np.ones_like(x)
    for j in range(8):
        shift *= x + j
        if j == 3:
            first, shift = shift, np.ones_like(x)
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + series - np.log(first) - np.log(shift)


def _block_probability(n0: np.ndarray, n1: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(n0 + 0.5) + _log_gamma(n1 + 0.5) - _log_gamma(n0 + n1 + 1) - math.log(math.pi)


def byte_contexts(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                  at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key (context and next byte) of every predicted byte, and the texts' offsets in them.

    A text is modelled as its lower-cased words, each followed by one space, and an end mark.
    """
    texts = np.arange(len(offsets))
    # A gap before each text and after the last: its first byte may end the word before it, the others are the context of a text's start.
    gaps = (offsets + texts * (DEPTH + 1))[:, None] + np.arange(DEPTH + 1)
    size = len(data) + gaps.size
    inside, kept, line = np.ones(size, bool), np.zeros(size, bool), np.zeros(size, np.uint8)
    inside[gaps] = False
    kept[inside], line[inside] = ~wd.SPACE[data], wd.LOWER[data]
    kept[gaps[:, 1:]] = True
    after = ends + np.repeat(texts[1:], np.diff(at)) * (DEPTH + 1)
    kept[after], line[after] = True, 32
    line = np.concatenate((np.zeros(7 - DEPTH, np.uint8), line[kept]))
    sizes = np.diff(np.concatenate(([0], np.cumsum(ends - starts)))[at]) + np.diff(at)
    predicted = np.ones(len(line) - 7, bool)
    predicted[(np.cumsum(sizes) + texts[:-1] * DEPTH)[:, None] + np.arange(1, DEPTH)] = False
    # Eight bytes as one number: the predicted byte on top, below it the preceding ones, the nearest first.
    run = np.lib.stride_tricks.sliding_window_view(line, 8).view("<u8")[:, 0][predicted]
    key = _SPREAD[(run >> np.uint64(40) & np.uint64(65535)).astype(np.int64)] << np.uint64(48)
    key |= run >> _U8 & np.uint64((1 << 8 * DEPTH) - 1 << 8)
    key |= run >> np.uint64(56)
    return key, np.concatenate(([0], np.cumsum(sizes + 1)))


def _nodes(keys: np.ndarray, counts: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes (context, earlier bits of the byte) with their counts of 0 and 1 for one bit position."""
    byte = keys & np.uint64(255)
    node = keys - byte + (np.uint64(1 << bit) | byte >> np.uint64(8 - bit))
    one = (byte >> np.uint64(7 - bit) & np.uint64(1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
    ones = np.add.reduceat(counts * one, first)
    return node[first], (np.add.reduceat(counts, first) - ones).astype(float), ones.astype(float)


class Subtrees:
    """Weighted context trees below every two-byte context of one shard."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, shallowest: int = 2):
        self.shallowest, self.levels = shallowest, {}
        by_depth = {DEPTH: (keys, counts)}
        for d in range(DEPTH - 1, shallowest - 1, -1):
            k, c = by_depth[d + 1]
            by_depth[d] = wd.tally(k >> np.uint64(16) << _U8 | k & np.uint64(255), c)
        for bit in range(8):
            below = None
            for d in range(DEPTH, shallowest - 1, -1):
                node, n0, n1 = _nodes(*by_depth[d], bit)
                alone = weighted = _block_probability(n0, n1)
                own = np.ones(len(node))
                if below is not None:
                    parent = below[0] >> np.uint64(16) << _U8 | below[0] & np.uint64(255)
                    split = np.bincount(np.searchsorted(node, parent), below[1], len(node))
                    own = 1 / (1 + np.exp(np.clip(split - alone, -700, 700)))
                    weighted = np.logaddexp(alone, split) - _LOG2
                self.levels[bit, d] = node, own, (n1 + 0.5) / (n0 + n1 + 1)
                below = node, weighted, n0, n1
            self.levels[bit, "top"] = below

    def predict(self, keys: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
        """Chance of a 1 at the shallowest level for each key, and whether that level knows its context."""
        byte = keys & np.uint64(255)
        partial = np.uint64(1 << bit) | byte >> np.uint64(8 - bit)
        chance, known = np.zeros(len(keys)), np.zeros(len(keys), bool)
        for d in range(DEPTH, self.shallowest - 1, -1):
            node, own, kt = self.levels[bit, d]
            context = keys >> np.uint64(8 * (DEPTH - d + 1)) << _U8
            at, there = wd.find(node, context | partial)
            here = np.where(known, own[at] * kt[at] + (1 - own[at]) * chance, kt[at])
            chance, known = np.where(there, here, chance), known | there
        return chance, known


def _root_mixture(rows: list) -> np.ndarray:
    """Mixture of depths 0 and 1 for every (last byte, earlier bits): value = a + r * deeper, or alone."""
    n, below = np.zeros((2, 256, 256)), np.zeros((256, 256))
    for r in rows:
        n[0, r.node >> 8, r.node & 255], n[1, r.node >> 8, r.node & 255] = r.n0, r.n1
        below[r.node >> 8, r.node & 255] = r.weighted
    alone = _block_probability(n[0], n[1])
    own1 = 1 / (1 + np.exp(np.clip(below - alone, -700, 700)))
    kt1 = (n[1] + 0.5) / (n.sum(0) + 1)
    weighted = np.where(n.sum(0) > 0, np.logaddexp(alone, below) - _LOG2, 0)
    root = n.sum(1)
    own0 = 1 / (1 + np.exp(np.clip(weighted.sum(0) - _block_probability(root[0], root[1]), -700, 700)))
    kt0 = (root[1] + 0.5) / (root.sum(0) + 1)
    seen = n.sum(0) > 0
    a = own0 * kt0 + (1 - own0) * own1 * kt1
    r = (1 - own0) * (1 - own1)
    return np.stack([a, r, np.where(seen, own0 * kt0 + (1 - own0) * kt1, kt0)])


def _count(table: pa.Table, words: bool) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Distinct words and byte contexts of a chunk, with their counts in its training texts."""
    train = table.column("held_out").to_numpy() == 0
    parts: dict[int, list] = {WORDS: [], BYTES: []}
    for row, data, offsets in wd.blocks(table.column("text")):
        starts, ends, at = wd.word_bounds(data, offsets)
        keep = train[row: row + len(offsets) - 1]
        keys, cuts = byte_contexts(data, offsets, starts, ends, at)
        found = [(BYTES, keys, cuts)]
        if words:
            found.append((WORDS, wd.word_hashes(data, starts, ends), at))
        for kind, k, cut in found:
            learnt = np.repeat(keep, np.diff(cut))
            parts[kind].append(wd.tally(k[learnt]))
            if words and not keep.all():
                asked, _ = wd.tally(k[~learnt])
                parts[kind].append((asked, np.zeros(len(asked), np.int64)))
    if words:
        parts[WORDS].append((np.array([_END_OF_TEXT]), np.array([int(train.sum())])))
    return {kind: wd.tally(np.concatenate([k for k, _ in p]), np.concatenate([c for _, c in p]))
            for kind, p in parts.items() if p}


def score_texts(docs: DataFrame, job: str = "context-tree") -> DataFrame:
    """Score every text by a model of the texts that are not held out.

    ``docs`` has ``doc_id``, ``text`` and a boolean ``held_out``; other columns are ignored. Null texts
    read as empty: they are one end mark. Returns per row ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score`` (smoothed word frequencies), ``score`` (log10 probability of the text)
    and ``bits_per_byte`` (its code length). An empty table gives no rows; repeated rows are scored alike.
    """
    spark = docs.sparkSession
    packed = ch.pack(docs.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "text"), job)
    bits = ch.shard_bits(packed)

    def shallow(table: pa.Table) -> pa.Table:
        _, keys, counts = ch.merged(table)
        known = counts > 0
        if not known.any():
            return pa.table({"node": pa.array([], pa.int32()), **{c: pa.array([], pa.float64()) for c in ("n0", "n1", "weighted")}})
        trees = Subtrees(keys[known], counts[known])
        top = [trees.levels[bit, "top"] for bit in range(8)]
        node, weighted, n0, n1 = (np.concatenate(x) for x in zip(*top, strict=True))
        node = (node >> np.uint64(16) & np.uint64(255)) << _U8 | node & np.uint64(255)
        sums = [np.bincount(node.astype(np.int64), x, 65536) for x in (n0, n1, weighted)]
        at = np.flatnonzero(sums[0] + sums[1])
        return pa.table({"node": pa.array(at, pa.int32()), "n0": sums[0][at], "n1": sums[1][at], "weighted": sums[2][at]})

    # At most 256 * 255 rows: one for each last byte and earlier bits of the next.
    root = _root_mixture(
        ch.ask(packed, bits, lambda t: _count(t, words=False)).groupBy("shard")
        .applyInArrow(shallow, "node int, n0 double, n1 double, weighted double")
        .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("n0", "n1", "weighted")]).collect())

    def values(kind: int, keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, list[int]]:
        if kind == WORDS:
            return counts, [int(counts.sum()), int((counts > 0).sum())]
        known = counts > 0
        trees = Subtrees(keys[known], counts[known]) if known.any() else None
        total = np.zeros(len(keys))
        last = (keys >> np.uint64(8 * DEPTH) & np.uint64(255)).astype(np.int64)
        byte = (keys & np.uint64(255)).astype(np.int64)
        for bit in range(8):
            a, r, alone = root[:, last, 1 << bit | byte >> (8 - bit)]
            one = alone
            if trees:
                chance, there = trees.predict(keys, bit)
                one = np.where(there, a + r * chance, alone)
            total += np.log10(np.where(byte >> (7 - bit) & 1, one, 1 - one))
        return total.astype(np.float32), [0, 0]

    def scored(table: pa.Table, known: dict) -> pa.Table:
        keys = _count(table, words=True)
        counts = np.frombuffer(known[WORDS][0], np.int64)
        cost = np.frombuffer(known[BYTES][0], np.float32)
        n, v = (int(x) for x in known[WORDS][1])
        ends = counts[np.searchsorted(keys[WORDS][0], _END_OF_TEXT)]
        size = table.num_rows
        tokens, seen, base, score, length = (np.zeros(size) for _ in range(5))
        for row, data, offsets in wd.blocks(table.column("text")):
            starts, stops, at = wd.word_bounds(data, offsets)
            here = slice(row, row + len(offsets) - 1)
            c = counts[wd.places(keys[WORDS][0], wd.word_hashes(data, starts, stops))]
            tokens[here] = np.diff(at) + 1
            seen[here] = np.diff(np.concatenate(([0], np.cumsum(c > 0)))[at]) + (ends > 0)
            base[here] = np.diff(np.concatenate(([0], np.cumsum(np.log10(c + 0.1))))[at]) + math.log10(ends + 0.1)
            k, cuts = byte_contexts(data, offsets, starts, stops, at)
            each = cost[wd.places(keys[BYTES][0], k)].astype(float)
            score[here] = np.add.reduceat(each, cuts[:-1])
            length[here] = np.diff(cuts)
        return pa.table({
            "doc_id": table.column("doc_id").cast(pa.int64()), "held_out": table.column("held_out"),
            "n_tokens": tokens.astype(np.int64), "n_known": seen.astype(np.int64),
            "train_tokens": pa.array([n] * size, pa.int64()),
            "base_score": base - tokens * math.log10(n + 0.1 * (v + 1)),
            "score": score, "bits_per_byte": -score / length / math.log10(2)})

    requests = ch.ask(packed, bits, lambda t: _count(t, words=True))
    return ch.deliver(packed, ch.answer(requests, values), scored,
                      "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                      "base_score double, score double, bits_per_byte double")


def score_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a model of nine tenths of them; the tenth by id checksum is held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_texts(docs.select("doc_id", "text", (ch.split_of("doc_id", 10) == 0).alias("held_out")))
