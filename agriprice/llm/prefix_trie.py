"""Prefix tree of conversations, from vertical bitmaps.

Conversations are dealt into blocks of neighbouring ids. In a block, every (position, turn) has a bitset of the
conversations that hold it. Intersecting a node's bitset with those of the next position gives its children; counting
bits gives its members. Blocks agree on a node by a digest of its turns, so merging them is a sum per node, and a first turn shared by
a third of all conversations costs one row per block.

Null roles and texts read as empty. Turns are ordered by ``turn`` (null first), equal ones in an order that depends on their content
only. A row with null turn, role and text is no turn, so a conversation with only such a row has none. Repeated rows are turns of their
own. An empty table has an empty tree. A block holds short digests, not texts, of whole conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agriprice.llm.chunks import stored

BLOCK_CONVERSATIONS = 4096
BLOCK_TURNS = 1 << 18
OUTPUT_ROWS = 1 << 14
ROOT = bytes(16)
_WORD = r"[^\x20\x09-\x0D]+"
_FOUND = pa.schema([("node", pa.binary()), ("above", pa.list_(pa.binary())), ("depth", pa.int64()), ("conv_id", pa.int64()),
                    ("n_convs", pa.int64()), ("words", pa.int64()), ("ends", pa.list_(pa.int64()))])

Turn = tuple[bytes, int]


@dataclass
class Trie:
    """``nodes``: one row per distinct beginning of a conversation. ``ends``: for each node, the ascending ids of the
    conversations that end there, in blocks that ascend by their first id."""
    nodes: DataFrame
    ends: DataFrame


def _digests(conversations: DataFrame) -> DataFrame:
    """One short row per turn: its digest and number of words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    absent = F.col("turn").isNull() & F.col("role").isNull() & F.col("text").isNull()
    return conversations.select("conv_id", "turn", F.when(~absent, digest).alias("digest"),
                                F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[list[Turn]]]]:
    """Whole conversations of a task, in blocks of bounded size."""
    ids, turns, size = [], [], 0
    for batch in batches:
        for conv_id, digest, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "words")), strict=True):
            if not ids or ids[-1] != conv_id:
                if len(ids) >= BLOCK_CONVERSATIONS or size >= BLOCK_TURNS:
                    yield ids, turns
                    ids, turns, size = [], [], 0
                ids.append(conv_id)
                turns.append([])
            if digest is not None:
                turns[-1].append((digest, words))
                size += 1
    if ids:
        yield ids, turns


def _ancestors(path: list[bytes]) -> list[bytes]:
    """The nodes 1, 2, 4, 8 ... levels above the last one of a path."""
    return [path[-1 - (1 << i)] for i in range((len(path) - 1).bit_length())]


def _numbers(bits: int, ids: list[int]) -> list[int]:
    found = []
    while bits:
        last = bits & -bits
        found.append(ids[last.bit_length() - 1])
        bits ^= last
    return found


def grow(ids: list[int], turns: list[list[Turn]]) -> Iterator[tuple]:
    """Nodes of one block, depth first: node, ancestors, depth, smallest member, members, words, members that end here."""
    postings: dict[tuple[int, bytes], int] = {}
    longer = [0] * (max(map(len, turns)) + 1)  # by position: conversations with a turn there
    for i, own in enumerate(turns):
        for at, (digest, _) in enumerate(own):
            postings[at, digest] = postings.get((at, digest), 0) | 1 << i
            longer[at] |= 1 << i
    waiting, path = [(0, ROOT, (1 << len(ids)) - 1, 0)], []
    while waiting:
        depth, node, members, words = waiting.pop()
        path[depth:] = [node]
        smallest = ids[(members & -members).bit_length() - 1]
        yield node, _ancestors(path), depth, smallest, members.bit_count(), words, _numbers(members & ~longer[depth], ids)
        rest = members & longer[depth]
        while rest:
            digest, size = turns[(rest & -rest).bit_length() - 1][depth]
            child = members & postings[depth, digest]
            waiting.append((depth + 1, hashlib.blake2b(node + digest, digest_size=16).digest(), child, size))
            rest &= ~child


def _grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, turns in _blocks(batches):
        nodes = grow(ids, turns)
        while rows := list(islice(nodes, OUTPUT_ROWS)):
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _FOUND, strict=True)], schema=_FOUND)


def _add_to_ancestors(nodes: DataFrame, level: int, sums: dict[str, str]) -> DataFrame:
    """Add the named columns of every node to those of its ancestor ``2 ** level`` levels above.

    Doing so for levels 0, 1, 2 ... sums whole subtrees, in as many steps as the deepest node's depth has binary digits.
    """
    above = nodes.where(F.size("above") > level).select(F.col("above")[level].alias("node"), *[F.expr(v).alias(k) for k, v in sums.items()])
    kept = [c for c in nodes.columns if c not in sums and c != "node"]
    return nodes.unionByName(above, allowMissingColumns=True).groupBy("node").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in kept], *[F.sum(c).alias(c) for c in sums])


def prefix_trie(conversations: DataFrame) -> Trie:
    """Prefix tree of ``conversations`` (conv_id, turn, role, text).

    Nodes have ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``, and, summed over
    their subtree, ``n_leaves`` and ``saved_words``: the words that storing each shared turn once saves.
    """
    order = ["conv_id", F.asc_nulls_first("turn"), "digest"]
    turns = stored(_digests(conversations), "trie")
    found = stored(turns.repartitionByRange("conv_id").sortWithinPartitions(*order).mapInArrow(
        _grown, "node binary, above array<binary>, depth long, conv_id long, n_convs long, words long, ends array<long>"), "trie")
    nodes = found.groupBy("node").agg(F.first("above").alias("above"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                      F.sum("n_convs").alias("n_convs"), F.first("words").alias("words"))
    nodes = nodes.withColumn("saved_words", (F.col("n_convs") - 1) * F.col("words")).withColumn("n_children", F.lit(0).cast("long")).drop("words")
    nodes = stored(_add_to_ancestors(nodes, 0, {"n_children": "1L", "saved_words": "0L"}), "trie")
    nodes = nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
    for level in range((nodes.agg(F.max("depth")).first()[0] or 0).bit_length()):
        nodes = stored(_add_to_ancestors(nodes, level, {c: c for c in ("n_leaves", "saved_words")}), "trie")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.withColumn("parent", F.get("above", F.lit(0))).join(parents, "parent", "left").drop("above")
    return Trie(nodes, found.where(F.size("ends") > 0).select("node", "ends"))
