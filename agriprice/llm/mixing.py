"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every source gets a target number of words. Complete epochs of a source come first; the rest is filled with
documents in the order of exponential keys divided by quality weights, so better documents come earlier. The order is
never computed for a whole source: keys fall into ranges, range sizes are summed, and only the range in which the budget
ends is sorted. What is left there goes on to the following ranges, until no remaining document fits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agriprice.llm.chunks import stored

WORD = r"[^\x20\x09-\x0D]+"
RANGE_DOCS = 2000
MOST_EPOCHS = 2


def _few_rows(spark: SparkSession, rows: list[tuple], **columns: pa.DataType) -> DataFrame:
    """A table of a few rows that is part of the plan: executors start no Python workers to read it."""
    values = zip(*rows, strict=True) if rows else [()] * len(columns)
    return spark.createDataFrame(pa.table({n: pa.array(list(v), t) for (n, t), v in zip(columns.items(), values, strict=True)}))


def source_targets(sizes: np.ndarray, weights: np.ndarray, total: float) -> np.ndarray:
    """Share ``total`` by weight; a source stops at ``MOST_EPOCHS`` times its size and its excess is shared again."""
    limit, targets, open_ = MOST_EPOCHS * sizes.astype(float), np.zeros(len(sizes)), sizes > 0
    while open_.any() and total > 1e-9:
        share = np.where(open_, weights, 0) * (total / weights[open_].sum())
        full = open_ & (share >= limit)
        if not full.any():
            return targets + share
        targets[full] = limit[full]
        total -= limit[full].sum()
        open_ &= ~full
    return targets


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Documents of one range that fit into what is left of their source's budget, in the order of their keys."""
    left, picked = float(rows["left"].iloc[0]), []
    rows = rows.sort_values(["key", "doc_id"])
    for doc, size in zip(rows["doc_id"], rows["size"], strict=True):
        if size <= left:
            picked.append(doc)
            left -= size
    return pd.DataFrame({"doc_id": pd.Series(picked, dtype="int64"), "number": rows["number"].iloc[0], "left": left}).astype(
        {"number": "int64", "left": "float64"})


def _fill_ranges(placed: DataFrame, budgets: list[float], job: str) -> tuple[list[list[tuple[int, int, float]]], DataFrame]:
    """Fill each source's budget in the order of the keys.

    Returns per source steps ``after, before, most``: of the ranges between the first two, all documents of up to ``most``
    words are taken; and the ``doc_id`` of the documents picked from ranges in which a budget ended.
    """
    spark, docs = placed.sparkSession, placed.where("size > 0").select("number", "range", "doc_id", "size", "key")
    steps: list[list[tuple[int, int, float]]] = [[] for _ in budgets]
    picked = _few_rows(spark, [], doc_id=pa.int64())
    open_ = {i: (-1, b) for i, b in enumerate(budgets) if b >= 1}
    so_far = Window.partitionBy("number").orderBy("range")
    while open_:
        now = _few_rows(spark, [(i, a, b) for i, (a, b) in open_.items()], number=pa.int64(), after=pa.int64(), left=pa.float64())
        # One row for each source: the range in which its budget ends, and the words of those before it.
        ends = (docs.join(F.broadcast(now), "number").where("range > after and size <= left")
                .groupBy("number", "range").agg(F.sum("size").alias("words"), F.first("left").alias("left"))
                .withColumn("upto", F.sum("words").over(so_far)).groupBy("number")
                .agg(F.min(F.expr("if(upto > left, range, null)")).alias("edge"),
                     F.coalesce(F.max(F.expr("if(upto <= left, upto, null)")), F.lit(0)).alias("whole")).collect())
        edges = []
        for r in ends:
            after, left = open_[r.number]
            steps[r.number].append((after, 1 << 62 if r.edge is None else r.edge, left))
            if r.edge is not None:
                edges.append((r.number, r.edge, left - r.whole))
        open_ = {i: (edge, left) for i, edge, left in edges}
        if edges:
            ending = _few_rows(spark, edges, number=pa.int64(), range=pa.int64(), left=pa.float64())
            edge = docs.join(F.broadcast(ending), ["number", "range"])
            filled = stored(edge.where("size <= left").groupBy("number").applyInPandas(_fill, "doc_id long, number long, left double"), job)
            picked = picked.union(filled.select("doc_id"))
            for r in filled.groupBy("number").agg(F.first("left").alias("left")).collect():
                open_[r.number] = (open_[r.number][0], r.left)
    return steps, picked


def _one_more(mix: DataFrame) -> DataFrame:
    """For each source the document, if any, with which it ends up nearer to its target than without: ``doc_id, more``."""
    missing = mix.groupBy("number").agg((F.max("target") - F.sum(F.col("size") * (F.col("epochs") + F.col("extra")))).alias("missing"))
    nearer = mix.join(F.broadcast(missing), "number").where(f"extra = 0 and epochs < {MOST_EPOCHS} and size > 0 and size < 2 * missing")  # one row for each source
    best = F.min_by("doc_id", F.struct(F.abs(F.col("missing") - F.col("size")), "key", "doc_id"))
    return nearer.groupBy("number").agg(best.alias("doc_id")).select("doc_id", F.lit(1).alias("more"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, seed: int = 17,
                job: str = "mixing") -> DataFrame:
    """How often each document goes into a mix of ``share`` times the corpus.

    Sources in code point order (null last) take ``weights`` in turn. ``docs`` has distinct ``doc_id``, ``text`` and
    ``source``; other columns are ignored. Returns ``doc_id, size`` (words), ``source_size``, ``target`` (words of its
    source) and ``taken`` (words, repeats counted). Null and empty texts have size 0 and are never taken; an empty table
    gives no rows. The same rows and seed always give the same mix.
    """
    text = F.coalesce("text", F.lit(""))
    marks = F.length(text) - F.length(F.translate(text, "!%&*$#|<>{}[]=_~^", ""))
    size = F.regexp_count(text, F.lit(WORD)).cast("long")
    even = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = stored(docs.select("doc_id", "source", size.alias("size"), (1 / (1 + marks / F.greatest(size, F.lit(1)))).alias("weight"))
                   .select("doc_id", "source", "size", (-F.log(even) / F.col("weight")).alias("key")), job)
    # One row for each source.
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).collect()
    sources.sort(key=lambda r: (r.source is None, (r.source or "").encode("utf-32-be")))
    sizes = np.array([r.source_size for r in sources], np.int64)
    targets = source_targets(sizes, np.resize(np.array(weights, float), len(sizes)), share * float(sizes.sum()))
    epochs = [int(min(MOST_EPOCHS, t // max(1, r.source_size))) for r, t in zip(sources, targets.tolist(), strict=True)]
    plan = _few_rows(
        docs.sparkSession, [(r.source, int(r.source_size), t, n, -(-r.n // RANGE_DOCS), i)
                            for i, (r, t, n) in enumerate(zip(sources, targets.tolist(), epochs, strict=True))],
        source=pa.string(), source_size=pa.int64(), target=pa.float64(), epochs=pa.int32(), ranges=pa.int64(), number=pa.int64())
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    placed = (sized.join(plan, same(sized, plan)).drop(plan["source"])
              .withColumn("range", F.least(F.floor((1 - F.exp(-F.col("key"))) * F.col("ranges")), F.col("ranges") - 1)))
    rest = [t - n * r.source_size for r, t, n in zip(sources, targets.tolist(), epochs, strict=True)]
    steps, picked = _fill_ranges(placed, rest, job)
    step = pa.struct({"after": pa.int64(), "before": pa.int64(), "most": pa.float64()})
    whole = _few_rows(docs.sparkSession, [(i, [dict(zip(("after", "before", "most"), s, strict=True)) for s in own]) for i, own in enumerate(steps)],
                      number=pa.int64(), steps=pa.list_(step))
    taken = F.exists("steps", lambda s: (F.col("range") > s["after"]) & (F.col("range") < s["before"]) & (F.col("size") <= s["most"]))
    extra = F.when(taken, 1).otherwise(F.coalesce("picked", F.lit(0)))
    placed = placed.join(F.broadcast(whole), "number")
    filled = picked.withColumn("picked", F.lit(1))
    mix = stored(placed.join(filled, "doc_id", "left").select(
        "doc_id", "number", "key", "size", "source_size", "target", "epochs", extra.cast("int").alias("extra")), job)
    mix = mix.join(_one_more(mix), "doc_id", "left").withColumn("extra", F.col("extra") + F.coalesce("more", F.lit(0)))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * (F.col("epochs") + F.col("extra"))).alias("taken"))


def mix_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def take_mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns; a document taken twice has two rows."""
    taken = (mix_sources(docs).where("taken > 0")
             .select(F.col("doc_id").alias("_taken"), F.expr("explode(sequence(1, int(taken / size)))").alias("_copy")))
    return docs.join(taken, docs["doc_id"] == taken["_taken"]).drop("_taken", "_copy")
