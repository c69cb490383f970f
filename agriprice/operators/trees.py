"""Tree ensembles stored as tables, and scoring with them.

A model is a registry row (model_id, ordered feature names, base value, ...)
plus node rows (model_id, tree, weight, node, feature, threshold, left_node,
right_node, value, cover, gain). A prediction is ``base + sum(weight * leaf
value)`` where each tree is walked from node 0, going left when the row's
feature value is ``<= threshold``.

Scoring has two physical strategies:

* **broadcast** (default when the node table is at most ``max_broadcast_nodes``
  rows, checked with a count first): the node table is packed into NumPy arrays,
  shipped once per executor as a broadcast variable, and every Arrow batch of
  rows is walked level by level with vectorised NumPy, inside ``mapInPandas``.
* **relational** (beyond that size): rows are joined to their model's trees and
  walked one level per equi-join on (model_id, tree, node), so neither rows nor
  models ever have to fit in one task; AQE splits skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agriprice.session import cut_lineage

NODE_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("tree", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left_node", T.IntegerType()),
    T.StructField("right_node", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("cover", T.DoubleType()),
    T.StructField("gain", T.DoubleType()),
])

REGISTRY_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("prefix", T.StringType()),
    T.StructField("slug", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("base", T.DoubleType()),
    T.StructField("train_start", T.DateType()),
    T.StructField("train_end", T.DateType()),
    T.StructField("source", T.StringType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
])

DEFAULT_MAX_BROADCAST_NODES = 2_000_000


@dataclass
class PackedTree:
    """One tree as flat arrays indexed by node number (feature -1 marks a leaf)."""
    weight: float
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray


@dataclass
class PackedModel:
    model_id: str
    base: float
    features: list[str]
    trees: list[PackedTree] = field(default_factory=list)


def pack_trees(node_pdf: pd.DataFrame, feature_index: dict[str, int]) -> list[PackedTree]:
    """Pack one model's node rows into per-tree arrays.

    A node with no feature is a leaf. A walk that would go to a missing child
    (NULL, or a node number without a row) stops at the current node and takes
    its value; this is encoded by giving such a split a synthetic leaf child
    with the parent's value and the parent's remaining cover, so scoring and
    Shapley values follow the same rule.
    """
    trees = []
    for _, t in node_pdf.groupby("tree", sort=True):
        t = t.drop_duplicates(subset=["node"])
        size = int(t["node"].max()) + 1
        feat = np.full(size, -1, dtype=np.int64)
        thr = np.zeros(size)
        left = np.full(size, -1, dtype=np.int64)
        right = np.full(size, -1, dtype=np.int64)
        val = np.zeros(size)
        cov = np.zeros(size)
        exists = np.zeros(size, dtype=bool)
        idx = t["node"].to_numpy(dtype=np.int64)
        exists[idx] = True
        split = t["feature"].notna().to_numpy()
        names = t["feature"].to_numpy()
        feat[idx[split]] = [feature_index.get(n, -2) for n in names[split]]
        thr[idx[split]] = t["threshold"].to_numpy(dtype=float, na_value=np.nan)[split]
        left[idx[split]] = t["left_node"].to_numpy(dtype=float, na_value=-1)[split].astype(np.int64)
        right[idx[split]] = t["right_node"].to_numpy(dtype=float, na_value=-1)[split].astype(np.int64)
        val[idx] = t["value"].to_numpy(dtype=float)
        cov[idx] = t["cover"].to_numpy(dtype=float)
        extra_val, extra_cov = [], []
        for node in np.flatnonzero(feat != -1):
            for arr, other in ((left, right), (right, left)):
                child = arr[node]
                if 0 <= child < size and exists[child]:
                    continue
                sib = other[node]
                sib_cov = cov[sib] if 0 <= sib < size and exists[sib] else 0.0
                arr[node] = size + len(extra_val)
                extra_val.append(val[node])
                extra_cov.append(max(cov[node] - sib_cov, 0.0))
        if extra_val:
            k = len(extra_val)
            feat = np.concatenate([feat, np.full(k, -1, dtype=np.int64)])
            thr = np.concatenate([thr, np.zeros(k)])
            left = np.concatenate([left, np.full(k, -1, dtype=np.int64)])
            right = np.concatenate([right, np.full(k, -1, dtype=np.int64)])
            val = np.concatenate([val, np.array(extra_val)])
            cov = np.concatenate([cov, np.array(extra_cov)])
        trees.append(PackedTree(float(t["weight"].iloc[0]), feat, thr, left, right, val, cov))
    return trees


def pack_model(model_id: str, base: float, features: Sequence[str], node_pdf: pd.DataFrame) -> PackedModel:
    """Pack one model; without node rows it is its base alone.

    Splits are bound to the rows' columns by name, also where the registry does not list the feature.
    """
    feats = list(dict.fromkeys([*features, *sorted(node_pdf["feature"].dropna().unique())]))
    return PackedModel(model_id, base, feats, pack_trees(node_pdf, {n: i for i, n in enumerate(feats)}))


def pack_models(nodes: DataFrame, registry: DataFrame,
                max_nodes: int = DEFAULT_MAX_BROADCAST_NODES) -> dict[str, PackedModel] | None:
    """Collect and pack the models, or None when the node table exceeds ``max_nodes``.

    The size is checked with a count before anything is collected.
    """
    if nodes.count() > max_nodes:
        return None
    reg = registry.select("model_id", "base", "features").toPandas()
    npdf = nodes.select(*[f.name for f in NODE_SCHEMA.fields]).toPandas()
    by_model = dict(tuple(npdf.groupby("model_id")))
    models = {}
    for rec in reg.itertuples(index=False):
        models[rec.model_id] = pack_model(rec.model_id, float(rec.base), rec.features,
                                          by_model.get(rec.model_id, npdf.iloc[:0]))
    return models


def walk(tree: PackedTree, x: np.ndarray) -> np.ndarray:
    """Leaf index reached by each row of ``x`` (rows x model features)."""
    n = x.shape[0]
    node = np.zeros(n, dtype=np.int64)
    rows = np.arange(n)
    active = tree.feature[node] >= 0
    while active.any():
        f = tree.feature[node]
        fv = x[rows, np.where(f >= 0, f, 0)]
        go_left = fv <= tree.threshold[node]
        nxt = np.where(go_left, tree.left[node], tree.right[node])
        node = np.where(active, nxt, node)
        active = tree.feature[node] >= 0
    return node


def predict_packed(model: PackedModel, x: np.ndarray) -> np.ndarray:
    out = np.full(x.shape[0], model.base, dtype=float)
    for t in model.trees:
        out += t.weight * t.value[walk(t, x)]
    return out


def _feature_union(models: dict[str, PackedModel]) -> list[str]:
    names: list[str] = []
    for m in models.values():
        for f in m.features:
            if f not in names:
                names.append(f)
    return names


def score_broadcast(rows: DataFrame, models: dict[str, PackedModel], keys: Sequence[str],
                    model_col: str = "model_id", out_col: str = "prediction", bc=None) -> DataFrame:
    """Score rows with broadcast packed models; returns keys, model_col and the prediction.

    ``bc`` is an existing broadcast of ``models`` (a long-running stream ships
    its models once); by default a new broadcast is made.
    """
    spark = rows.sparkSession
    feats = _feature_union(models)
    bc = bc if bc is not None else spark.sparkContext.broadcast(models)
    keys = list(keys)
    in_cols = list(dict.fromkeys([model_col, *keys, *[f for f in feats if f in rows.columns]]))
    out_fields = [rows.schema[c] for c in dict.fromkeys([*keys, model_col])]
    schema = T.StructType(out_fields + [T.StructField(out_col, T.DoubleType())])

    def score(batches):
        packed = bc.value
        for pdf in batches:
            pred = np.full(len(pdf), np.nan)
            for mid, idx in pdf.groupby(model_col, sort=False).indices.items():
                m = packed.get(mid)
                if m is None:
                    continue
                x = pdf.iloc[idx].reindex(columns=m.features).to_numpy(dtype=float)
                pred[idx] = predict_packed(m, x)
            out = pdf[[c for c in dict.fromkeys([*keys, model_col])]].copy()
            out[out_col] = pred
            yield out

    return rows.select(*in_cols).mapInPandas(score, schema)


def score_relational(rows: DataFrame, nodes: DataFrame, registry: DataFrame, keys: Sequence[str],
                     model_col: str = "model_id", out_col: str = "prediction") -> DataFrame:
    """Score rows by walking trees with one equi-join per tree level.

    Each row is paired with its model's trees (a join on model_id with the
    (model_id, tree) list), carries its features as a map, and advances one level
    per join on (model_id, tree, node). A walk ends at a leaf, or at a split
    whose chosen child is missing (then the split's own value counts). The
    frontier is checkpointed to the shared folder each level, so lineage stays
    short and a lost executor only recomputes one level. The final sum of
    weight * value per row plus the base is one grouped aggregate.
    """
    keys = list(keys)
    reg = registry.select(F.col("model_id").alias(model_col), "base", "features")
    named = registry.select(F.explode("features").alias("feature")).union(nodes.select("feature")).distinct()
    used = {r[0] for r in named.where(F.col("feature").isin(rows.columns)).collect()}  # at most one per column
    present = [n for n in rows.columns if n in used]
    fmap = F.create_map(*[x for n in present for x in (F.lit(n), F.col(n).cast("double"))])
    base_rows = rows.select(*keys, model_col, fmap.alias("_x")).withColumn(
        "_rid", F.monotonically_increasing_id())
    base_rows = cut_lineage(base_rows)
    trees = nodes.select(F.col("model_id").alias(model_col), "tree", "weight").distinct()
    cur = (base_rows.join(trees, model_col, "inner")
           .withColumn("_node", F.lit(0)).withColumn("_pval", F.lit(None).cast("double")))
    level_nodes = nodes.dropDuplicates(["model_id", "tree", "node"]).select(
        F.col("model_id").alias(model_col), "tree", F.col("node").alias("_node"),
        "feature", "threshold", "left_node", "right_node", "value", F.lit(True).alias("_found"))
    ends = []
    while True:
        step = cut_lineage(cur.join(level_nodes, [model_col, "tree", "_node"], "left"))
        go_left = F.element_at(F.col("_x"), F.col("feature")) <= F.col("threshold")
        nxt = F.when(go_left, F.col("left_node")).otherwise(F.col("right_node"))
        step = step.withColumn("_next", F.when(F.col("feature").isNotNull(), nxt))
        missing = F.col("_found").isNull()
        ends.append(step.filter(missing | F.col("_next").isNull()).select(
            "_rid", *keys, model_col, "weight",
            F.when(missing, F.col("_pval")).otherwise(F.col("value")).alias("value")))
        inner = step.filter(~missing & F.col("_next").isNotNull())
        if inner.isEmpty():
            break
        cur = inner.select("_rid", *keys, model_col, "_x", "tree", "weight",
                           F.col("_next").alias("_node"), F.col("value").alias("_pval"))
    done = ends[0]
    for extra in ends[1:]:
        done = done.unionByName(extra)
    total = done.groupBy("_rid").agg(F.sum(F.col("weight") * F.col("value")).alias("_sum"))
    # Every input row comes back; rows without a model get a NULL prediction.
    out = (base_rows.drop("_x").join(total, "_rid", "left")
           .join(reg.select(model_col, "base"), model_col, "left"))
    # A model without trees predicts its base.
    return out.select(*keys, model_col, (F.col("base") + F.coalesce("_sum", F.lit(0.0))).alias(out_col))


@dataclass
class ModelSet:
    """Models ready for scoring: packed and broadcast when small enough, else tables only."""
    nodes: DataFrame
    registry: DataFrame
    packed: dict[str, PackedModel] | None
    bc: object = None


def prepare_models(nodes: DataFrame, registry: DataFrame,
                   max_broadcast_nodes: int = DEFAULT_MAX_BROADCAST_NODES) -> ModelSet:
    """Pack and broadcast the models once (after a size check), for repeated scoring."""
    packed = pack_models(nodes, registry, max_broadcast_nodes)
    bc = nodes.sparkSession.sparkContext.broadcast(packed) if packed is not None else None
    return ModelSet(nodes, registry, packed, bc)


def score(rows: DataFrame, nodes: DataFrame, registry: DataFrame, keys: Sequence[str],
          model_col: str = "model_id", out_col: str = "prediction",
          max_broadcast_nodes: int = DEFAULT_MAX_BROADCAST_NODES, prepared: ModelSet | None = None) -> DataFrame:
    """Score each row with the model named in ``model_col`` (see module doc for strategies).

    Every input row is returned; a row whose model is unknown gets a NULL prediction.
    """
    ms = prepared or prepare_models(nodes, registry, max_broadcast_nodes)
    if ms.packed is not None:
        return score_broadcast(rows, ms.packed, keys, model_col, out_col, ms.bc)
    return score_relational(rows, ms.nodes, ms.registry, keys, model_col, out_col)


def impurity_importance(nodes: DataFrame, registry: DataFrame) -> DataFrame:
    """Mean per-tree share of split gain per feature, over trees with positive total gain.

    One row per model and registry feature; unused features get 0.
    """
    splits = nodes.filter(F.col("feature").isNotNull())
    per_tree_feat = splits.groupBy("model_id", "tree", "feature").agg(F.sum("gain").alias("g"))
    tree_total = splits.groupBy("model_id", "tree").agg(F.sum("gain").alias("tg")).filter(F.col("tg") > 0)
    n_trees = tree_total.groupBy("model_id").agg(F.count(F.lit(1)).alias("nt"))
    shares = per_tree_feat.join(tree_total, ["model_id", "tree"], "inner").groupBy("model_id", "feature").agg(
        F.sum(F.col("g") / F.col("tg")).alias("s"))
    feats = registry.select("model_id", F.explode("features").alias("feature"))
    j = feats.join(shares, ["model_id", "feature"], "left").join(n_trees, "model_id", "left")
    imp = F.when(F.col("nt").isNull(), F.lit(0.0)).otherwise(F.coalesce(F.col("s"), F.lit(0.0)) / F.col("nt"))
    return j.select("model_id", "feature", imp.alias("importance"))


def top_features(importance: DataFrame, k: int = 5) -> DataFrame:
    """The k most important features per model, ties by feature name."""
    w = Window.partitionBy("model_id").orderBy(F.col("importance").desc(), F.col("feature").asc())
    r = importance.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return r.select("model_id", "rank", "feature", "importance")


def empty_models(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    return spark.createDataFrame([], NODE_SCHEMA), spark.createDataFrame([], REGISTRY_SCHEMA)
