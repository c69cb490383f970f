"""MLlib tree ensembles as node tables.

Pooled models (one model over many series' rows) are trained with MLlib's
distributed RandomForestRegressor / GBTRegressor. A saved MLlib ensemble keeps
its nodes as Parquet (tree id, node id in preorder, prediction, impurity
statistics, gain, children, split); one projection of that table gives the
package's node-table format, so pooled and per-series models are scored,
explained and stored the same way. The layout is pinned by a round-trip test
(scores from the node table equal MLlib's ``transform``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensemble_nodes(spark: SparkSession, model, feature_names: Sequence[str], model_id: str,
                   path: str, tree_weights: Sequence[float] | None = None) -> DataFrame:
    """Save ``model`` under ``path`` and return its node-table rows.

    Cover is the (bootstrap-weighted) number of training rows at the node, and
    gain is MLlib's impurity decrease times that cover, i.e. the node's total
    variance reduction. ``tree_weights`` defaults to the model's own weights for
    boosting and 1 / number of trees for a forest (whose output is the mean).
    """
    model.write().overwrite().save(path)
    data = spark.read.parquet(f"{path}/data")
    if tree_weights is None:
        if hasattr(model, "treeWeights") and type(model).__name__.startswith("GBT"):
            tree_weights = list(model.treeWeights)
        else:
            k = model.getNumTrees
            tree_weights = [1.0 / k] * k
    weights = spark.createDataFrame([(i, float(w)) for i, w in enumerate(tree_weights)], "tree int, weight double")
    names = F.array(*[F.lit(n) for n in feature_names])
    nd = F.col("nodeData")
    is_split = nd["leftChild"] >= 0
    nodes = data.select(
        F.lit(model_id).alias("model_id"),
        F.col("treeID").cast("int").alias("tree"),
        nd["id"].cast("int").alias("node"),
        F.when(is_split, F.element_at(names, nd["split"]["featureIndex"] + 1)).alias("feature"),
        F.when(is_split, F.element_at(nd["split"]["leftCategoriesOrThreshold"], 1)).alias("threshold"),
        F.when(is_split, nd["leftChild"]).cast("int").alias("left_node"),
        F.when(is_split, nd["rightChild"]).cast("int").alias("right_node"),
        nd["prediction"].alias("value"),
        F.element_at(nd["impurityStats"], 1).alias("cover"),
        F.when(is_split, nd["gain"] * F.element_at(nd["impurityStats"], 1)).alias("gain"),
    )
    return nodes.join(F.broadcast(weights), "tree", "inner").select(
        "model_id", "tree", "weight", "node", "feature", "threshold", "left_node", "right_node",
        "value", "cover", "gain")
