"""Exact similarity join on word shingles: T-occurrence search with DivideSkip.

Documents are linked when their sets of five-word shingles have a Jaccard similarity of
0.8 or more. The steps, each bounded per task:

1. Texts with equal sets form one class; only one member goes on.
2. Linked sets must share one of their rarest shingles (a prefix of a fifth of the set,
   ordered by the number of documents that hold each shingle). Inverted lists of these prefixes,
   combined per chunk of documents before they are shuffled, join classes into candidate groups.
3. In every group an inverted index answers T-occurrence searches: short lists are merged with a
   heap, long lists are only probed for what the merge retained (DivideSkip). A large group is cut
   into blocks; documents outside its main component are then searched for in the other blocks that
   share one of their prefix shingles.

No pair is emitted for documents already connected, so copies cost rows in proportion to their number.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriprice.llm import words as wd
from agriprice.llm.chunks import deliver, pack, shard_bits, stored, unpack
from agriprice.llm.components import components

PERCENT = 80
BLOCK_DOCS = 2048
BLOCK_SHINGLES = 4 << 20
SLICE_CHARS = 16 << 20
_SIZE_STEP = math.log(1.05)
_SIZE_REACH = math.ceil(math.log(100 / PERCENT) / _SIZE_STEP) + 1
_ORDER_WEIGHT = 0.0085
CHUNK_BYTES = 8 << 20


def _signature(shingles: np.ndarray) -> tuple[int, int]:
    return tuple(int(wd.mix(shingles ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for salt in (1, 2))


def _signatures(docs: DataFrame) -> DataFrame:
    """Per document the size and 128-bit signature of its set."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), *_signature(s)) for _, s in wd.shingle_sets(batch.column("text"))]
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), "n": columns[0],
                                   "high": columns[1], "low": columns[2]})

    return docs.mapInArrow(signed, "doc_id long, n long, high long, low long")


def _sets_of(chunk: pa.Table) -> list[np.ndarray]:
    return [s for _, s in wd.shingle_sets(chunk.column("text")) if len(s)]


def _distinct(sets: list[np.ndarray], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct leading ``32 + bits`` bits of shingles, and how many sets hold each."""
    every = np.concatenate([np.zeros(0, np.uint64), *sets])
    every >>= np.uint64(32 - bits)
    every.sort()
    first = np.flatnonzero(np.concatenate((every[:1] == every[:1], every[1:] != every[:-1])))
    return every[first], np.diff(np.append(first, len(every)))


def _counted(chunks: DataFrame, bits: int) -> DataFrame:
    """For every chunk, in how many documents of the corpus each of its shingles occurs.

    A shard owns the shingles with its leading ``bits``; the next 32 bits name a shingle there. Shingles that
    collide share a count, which can only make a list longer.
    """

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, blob in zip(batch.column("chunk").to_pylist(), batch.column("docs"), strict=True):
                sets = _sets_of(unpack(blob.as_py()))
                if not sets:
                    continue
                keys, counts = _distinct(sets, bits)
                del sets
                cuts = np.searchsorted(keys, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
                parts = list(zip(cuts[:-1], cuts[1:], strict=True))
                keys, counts = keys.astype(np.uint32), counts.astype(np.uint32)
                yield pa.record_batch({
                    "shard": pa.array(range(len(parts)), pa.int32()), "chunk": pa.array([chunk] * len(parts), pa.int64()),
                    "keys": pa.array([keys[a:b].tobytes() for a, b in parts], pa.binary()),
                    "counts": pa.array([counts[a:b].tobytes() for a, b in parts], pa.binary())})

    def answered(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k.as_py(), np.uint32) for k in table.column("keys")]
        every = np.concatenate(keys)
        order = np.argsort(every)
        ranked = every[order]
        first = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1]))) if len(ranked) else np.zeros(0, np.int64)
        counts = np.concatenate([np.frombuffer(c.as_py(), np.uint32) for c in table.column("counts")])
        total = np.empty(len(every), np.uint32)
        if len(every):
            sums = np.minimum(np.add.reduceat(counts[order].astype(np.int64), first), 2**32 - 1)
            total[order] = np.repeat(sums, np.diff(np.append(first, len(every))))
        parts = np.split(total, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({
            "kind": pa.array([0] * len(keys), pa.int32()), "shard": table.column("shard"), "chunk": table.column("chunk"),
            "values": pa.array([t.tobytes() for t in parts], pa.binary()),
            "totals": pa.array([[]] * len(keys), pa.list_(pa.int64()))})

    return (chunks.mapInArrow(asked, "shard int, chunk long, keys binary, counts binary").groupBy("shard")
            .applyInArrow(answered, "kind int, shard int, chunk long, values binary, totals array<long>"))


def _prefix(shingles: np.ndarray, bits: int, keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The rarest shingles of a set, mixed: every linked set has one of them among its own.

    ``keys`` are the chunk's distinct shingles and ``totals`` their documents; a shingle of one document links nothing.
    """
    counts = totals[np.searchsorted(keys, shingles >> np.uint64(32 - bits))]
    shared = np.flatnonzero(counts > 1)
    size = len(shared) - -(-PERCENT * len(shingles) // 100) + 1
    return wd.mix(shingles[shared[np.argsort(counts[shared], kind="stable")[:max(0, size)]]])


def _runs(token: np.ndarray, node: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple:
    """Join list entries of a token whose set sizes can match: runs, and links of nodes to their run's smallest."""
    order = np.lexsort((low, token))
    token, node, low, high = token[order], node[order], low[order], high[order]
    reach = np.maximum.accumulate(high.astype(np.int64) + (np.cumsum(np.concatenate(([0], token[1:] != token[:-1]))) << 9))
    own = low.astype(np.int64) + (np.cumsum(np.concatenate(([0], token[1:] != token[:-1]))) << 9)
    first = np.flatnonzero(np.concatenate(([True], (token[1:] != token[:-1]) | (own[1:] > reach[:-1] + _SIZE_REACH))))
    least = np.minimum.reduceat(node, first)
    label = np.repeat(least, np.diff(np.append(first, len(token))))
    far = node != label
    links = np.unique(np.stack([node[far], label[far]], 1), axis=0) if far.any() else np.zeros((0, 2), np.int64)
    return (token[first], least, low[first], np.maximum.reduceat(high, first)), links


def _candidate_links(docs: DataFrame, bits: int, job: str) -> DataFrame:
    """Links between classes (first half of their signature) that share one of their rarest shingles."""
    chunks = pack(docs.select("text"), job, CHUNK_BYTES)
    shard = shard_bits(chunks)

    def listed(chunk: pa.Table, known: dict) -> pa.Table:
        sets = _sets_of(chunk)
        keys, totals = _distinct(sets, shard)[0], np.frombuffer(known[0][0] if known else b"", np.uint32)
        seen: set[int] = set()
        held: list[tuple] = []
        for s in sets:
            node = _signature(s)[0]
            if node in seen:
                continue
            seen.add(node)
            if len(prefix := _prefix(s, shard, keys, totals)):
                held.append((prefix, node, min(255, int(math.log(len(s)) / _SIZE_STEP))))
        if not held:
            return pa.schema([("shard", pa.int32()), *((c, pa.binary()) for c in ("token", "node", "low", "high", "links"))]).empty_table()
        token = np.concatenate([h[0] for h in held])
        node = np.repeat(np.array([h[1] for h in held], np.int64), [len(h[0]) for h in held])
        level = np.repeat(np.array([h[2] for h in held], np.uint8), [len(h[0]) for h in held])
        (token, node, low, high), links = _runs(token, node, level, level)
        cuts = np.concatenate(([0], np.searchsorted(token, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)), [len(token)]))
        parts = list(zip(cuts[:-1], cuts[1:], strict=True))
        token = (token >> np.uint64(32 - bits)).astype(np.uint32)  # the shard holds the leading bits
        cut = lambda x: pa.array([x[a:b].tobytes() for a, b in parts], pa.binary())
        return pa.table({
            "shard": pa.array(range(len(parts)), pa.int32()), "token": cut(token), "node": cut(node),
            "low": cut(low), "high": cut(high),
            "links": pa.array([links.tobytes() if i == 0 else b"" for i in range(len(parts))], pa.binary())})

    def joined(table: pa.Table) -> pa.Table:
        read = lambda c, kind: np.concatenate([np.frombuffer(x.as_py(), kind) for x in table.column(c)])
        found = [np.frombuffer(x.as_py(), np.int64).reshape(-1, 2) for x in table.column("links")]
        lists = read("token", np.uint32), read("node", np.int64), read("low", np.uint8), read("high", np.uint8)
        if len(lists[0]):
            found.append(_runs(*lists)[1])
        links = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pa.array(links[:, 0]), "b": pa.array(links[:, 1])})

    schema = "shard int, token binary, node binary, low binary, high binary, links binary"
    return (deliver(chunks, _counted(chunks, shard), listed, schema).groupBy("shard")
            .applyInArrow(joined, "a long, b long"))


class Index:
    """Inverted lists of a block of sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        token = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(token, kind="stable")
        token, self.docs = token[order], owner[order]
        self.first = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1])))
        self.tokens, self.lengths = token[self.first], np.diff(np.append(self.first, len(token)))
        self.places = np.repeat(np.arange(len(self.tokens)), self.lengths) * len(sets) + self.docs

    def centre(self) -> int:
        """The set whose shingles are the most common ones on average."""
        weight = np.bincount(self.docs, np.repeat(self.lengths, self.lengths), len(self.sizes))
        return int(np.argmax(weight / self.sizes))

    def search(self, query: np.ndarray) -> np.ndarray:
        """Sets with the required overlap with ``query`` (DivideSkip)."""
        at, there = wd.find(self.tokens, query)
        lists = at[there]
        needed = -(-PERCENT * len(query) // 100)
        if len(lists) < needed:
            return np.zeros(0, np.int64)
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        longest = int(self.lengths[lists[-1]])
        probed = min(needed - 1, int(needed / (_ORDER_WEIGHT * math.log2(longest + 1) + 1)))
        short, long = lists[: len(lists) - probed], lists[len(lists) - probed:]
        starts = self.first[short]
        merged = heapq.merge(*(self.docs[a:b].tolist() for a, b in zip(starts.tolist(), (starts + self.lengths[short]).tolist(), strict=True)))
        kept, counts = np.unique(np.fromiter(merged, np.int64), return_counts=True)
        sizes = self.sizes[kept]
        fit = (counts >= needed - probed) & (sizes * 100 >= PERCENT * len(query)) & (len(query) * 100 >= PERCENT * sizes)
        kept, counts = kept[fit], counts[fit]
        if not len(kept):
            return kept
        found = wd.find(self.places, (long[:, None] * len(self.sizes) + kept[None, :]).ravel())[1]
        overlap = counts + found.reshape(len(long), len(kept)).sum(0)
        return kept[overlap * 100 >= PERCENT * (len(query) + self.sizes[kept] - overlap)]


def link_block(sets: list[np.ndarray]) -> tuple[np.ndarray, int]:
    """Component of every set of a block (its smallest position), and the block's central set.

    Sets linked to the centre are connected through it; every other set is searched for itself.
    """
    index = Index(sets)
    centre = index.centre()
    label = np.arange(len(sets))
    near = index.search(sets[centre])
    label[near] = near.min()
    if len(sets) > 2:
        for i in np.setdiff1d(np.arange(len(sets)), near):
            met = np.unique(label[index.search(sets[i])])
            if len(met) > 1:
                label[np.isin(label, met)] = met[0]
    return label, centre


def _grouped(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Row numbers, documents and sets of every (group, block) of a table."""
    sets = [s for _, s in wd.shingle_sets(table.column("text"))]
    keys = np.stack([table.column(c).to_numpy() for c in ("cluster", "block")], 1)
    ids = table.column("doc_id").to_numpy()
    order = np.lexsort((ids, keys[:, 1], keys[:, 0]))
    cuts = np.flatnonzero(np.any(keys[order][1:] != keys[order][:-1], axis=1)) + 1
    for rows in np.split(order, cuts):
        yield rows, ids[rows], [sets[i] for i in rows]


def _link_blocks(members: DataFrame, tasks: int) -> DataFrame:
    """Links ``a, b`` that connect every component of a block, with the block's centre."""

    def linked(table: pa.Table) -> pa.Table:
        rows, b, centres = [], [], []
        for at, ids, sets in _grouped(table):
            label, centre = link_block(sets)
            rows.append(at), b.append(ids[label]), centres.append(np.arange(len(at)) == centre)
        rows = np.concatenate(rows)
        return pa.table({"cluster": table.column("cluster").take(rows), "a": table.column("doc_id").take(rows),
                         "b": np.concatenate(b), "centre": np.concatenate(centres)})

    return (members.withColumn("task", F.pmod(F.xxhash64("cluster", "block"), F.lit(tasks))).groupBy("task")
            .applyInArrow(linked, "cluster long, a long, b long, centre boolean"))


def _routes(members: DataFrame, job: str) -> DataFrame:
    """``doc_id, cluster, block``: other blocks of its group that share a prefix shingle with an ``outside`` document.

    ``members`` has ``cluster, block, doc_id, text, outside``.
    """
    chunks = pack(members, job, CHUNK_BYTES)
    shard = shard_bits(chunks)

    def listed(chunk: pa.Table, known: dict) -> pa.Table:
        sets = [s for _, s in wd.shingle_sets(chunk.column("text"))]
        keys, totals = _distinct(sets, shard)[0], np.frombuffer(known[0][0], np.uint32)
        tokens = [_prefix(s, shard, keys, totals) for s in sets]
        owner = pa.array(np.repeat(np.arange(len(sets)), [len(t) for t in tokens]))
        return chunk.select(["cluster", "block", "doc_id", "outside"]).take(owner).append_column(
            "token", pa.array(np.concatenate(tokens).view(np.int64)))

    tokens = stored(deliver(chunks, _counted(chunks, shard), listed, "cluster long, block int, doc_id long, outside boolean, token long"), job)
    held = tokens.select("cluster", "token", F.col("block").alias("other")).distinct()
    return (tokens.where("outside").join(held, ["cluster", "token"]).where("block <> other")
            .select("doc_id", "cluster", F.col("other").alias("block")).distinct())


def _link_across(members: DataFrame, links: DataFrame, job: str) -> DataFrame:
    """Further links within groups of several blocks."""
    many = members.where("blocks > 1").select("cluster", "block", "blocks", "doc_id", "text")
    if many.isEmpty():
        return links.select("a", "b")
    centre_blocks = F.ceil(F.col("blocks") / BLOCK_DOCS)
    centres = many.join(links.where("centre").select(F.col("a").alias("doc_id")), "doc_id").withColumn(
        "block", (-1 - F.pmod(F.xxhash64("doc_id"), centre_blocks)).cast("int"))
    links = links.select("a", "b").union(_link_blocks(centres.select(many.columns), 1 + centres.count() // BLOCK_DOCS).select("a", "b"))
    links = stored(links, job)
    placed = many.select("doc_id", "cluster").join(
        components(links, job).withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    main = placed.groupBy("cluster", "component").count().groupBy("cluster").agg(F.max_by("component", "count").alias("main"))
    outside = placed.join(main, "cluster").select("doc_id", (F.col("component") != F.col("main")).alias("outside"))
    routes = _routes(many.drop("blocks").join(outside, "doc_id"), job)
    asked = stored(routes.join(many.select("doc_id", "text"), "doc_id"), job)
    # A block's queries come in slices of bounded size; each slice gets its own copy of the block.
    slices = stored(asked.groupBy("cluster", "block").agg(F.ceil(F.sum(F.length("text") + 64) / SLICE_CHARS).cast("int").alias("slices")), job)
    asked = asked.join(slices, ["cluster", "block"]).withColumn("slice", F.pmod(F.xxhash64("doc_id"), "slices").cast("int"))
    blocks = many.join(slices, ["cluster", "block"]).withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))

    def searched(block: pa.Table, queries: pa.Table) -> pa.Table:
        a, b = [], []
        if block.num_rows and queries.num_rows:
            index, ids = Index([s for _, s in wd.shingle_sets(block.column("text"))]), block.column("doc_id").to_numpy()
            for (_, s), doc in zip(wd.shingle_sets(queries.column("text")), queries.column("doc_id").to_pylist(), strict=True):
                if len(found := index.search(s)):
                    a.append(doc), b.append(int(ids[found].min()))
                    a.extend(ids[found].tolist()), b.extend([int(ids[found].min())] * len(found))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())}).group_by(["a", "b"]).aggregate([])

    by = ["cluster", "block", "slice"]
    more = (blocks.select(*by, "doc_id", "text").groupBy(*by).cogroup(asked.select(*by, "doc_id", "text").groupBy(*by))
            .applyInArrow(searched, "a long, b long"))
    return links.union(more)


def join_similar(docs: DataFrame, job: str = "jaccard-join") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, ``text``; ids are distinct).

    ``component_id`` is the smallest id that links reach. Null or empty texts and texts without words have
    no shingle and are linked with nothing; texts of fewer than five words have one. Other columns are
    ignored; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    rows = stored(_signatures(docs), job)
    size = rows.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    bits = min(16, max(4, (size // 4_000_000).bit_length()))
    classes = stored(rows.where("n > 0").groupBy("high", "low", "n").agg(F.min("doc_id").alias("first")), job)
    candidates = components(_candidate_links(docs, bits, job), job)
    candidates = candidates.union(candidates.select("component", "component").distinct())
    placed = candidates.toDF("high", "cluster").join(classes.select("high", F.col("first").alias("doc_id"), "n"), "high")
    full = F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n") / BLOCK_SHINGLES)
    blocks = placed.groupBy("cluster").agg(F.ceil(full).cast("int").alias("blocks"))
    placed = placed.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    members = stored(docs.join(placed.drop("high", "n"), "doc_id"), job)
    links = _link_across(members, stored(_link_blocks(members, 1 + members.count() // 512), job), job)
    found = components(links, job).withColumnRenamed("node", "first")
    named = classes.join(found, "first", "left").select("high", "low", "n", F.coalesce("component", "first").alias("component"))
    return rows.join(named, ["high", "low", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def link_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return join_similar(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Documents that stand for their near-duplicate component: one of each, every column kept."""
    first = join_similar(docs).where("doc_id = component_id").select(F.col("doc_id").alias("_kept"))
    return docs.join(first, docs["doc_id"] == first["_kept"], "left_semi")
