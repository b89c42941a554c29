"""Exact path-dependent Shapley attributions of a tree ensemble's margin.

The ensemble is read from its saved node table (one row per tree node, so
its size is bounded by trees x 2^depth) and turned into one record per leaf:
the leaf value times the tree weight, and for each feature tested on the
path the interval (lo, hi] the path allows and the product of the cover
ratios of that feature's splits.

For one leaf with path features U, the game "expected leaf contribution
when the features in S are known" is a product over U of either the sample's
indicator o_j (inside the interval) or the cover share z_j. Its Shapley value
for feature i is

    value * (o_i - z_i) * sum_s c_s * s! (|U| - 1 - s)! / |U|!

where c_s are the coefficients of prod_{j in U, j != i} (z_j + o_j t). Summed
over leaves and trees this is the path-dependent tree explainer's result,
computed for a whole Arrow batch of samples at once with array operations;
attributions plus the expected margin equal each sample's margin.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Leaf:
    value: float  # leaf prediction times tree weight
    features: list[int]
    lo: list[float]
    hi: list[float]
    share: list[float]  # product of cover ratios of the feature's splits on the path


def ensemble_leaves(spark: SparkSession, model_path: str, weights: list[float]) -> list[Leaf]:
    """Leaf records of a saved MLlib tree ensemble (continuous splits: left when x <= threshold)."""
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.coalesce(F.get(F.col("nodeData.impurityStats"), 0), F.col("nodeData.rawCount").cast("double")).alias("cover"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
    ).collect()
    trees: dict[int, dict[int, object]] = {}
    for n in nodes:
        trees.setdefault(n["treeID"], {})[n["id"]] = n
    leaves: list[Leaf] = []
    for tid, tree in trees.items():
        w = weights[tid]
        stack = [(0, {})]
        while stack:
            nid, path = stack.pop()
            node = tree[nid]
            if node["left"] < 0:
                feats = sorted(path)
                leaves.append(
                    Leaf(
                        node["prediction"] * w,
                        feats,
                        [path[f][0] for f in feats],
                        [path[f][1] for f in feats],
                        [path[f][2] for f in feats],
                    )
                )
                continue
            f, thr, cover = node["feature"], node["threshold"], node["cover"]
            lo, hi, share = path.get(f, (-math.inf, math.inf, 1.0))
            for child, side in ((node["left"], "left"), (node["right"], "right")):
                ratio = tree[child]["cover"] / cover if cover > 0 else 0.0
                bounds = (lo, min(hi, thr)) if side == "left" else (max(lo, thr), hi)
                stack.append((child, {**path, f: (*bounds, share * ratio)}))
    return leaves


def expected_margin(leaves: list[Leaf]) -> float:
    """The margin with no feature known: leaf values weighted by cover shares."""
    return float(sum(lf.value * float(np.prod(lf.share)) for lf in leaves))


def _weights(m: int) -> np.ndarray:
    return np.array([math.factorial(s) * math.factorial(m - 1 - s) / math.factorial(m) for s in range(m)])


def shapley_values(x: np.ndarray, leaves: list[Leaf], n_features: int) -> np.ndarray:
    """(samples x features) attributions of the ensemble margin."""
    phi = np.zeros((x.shape[0], n_features))
    for lf in leaves:
        m = len(lf.features)
        if m == 0:
            continue
        inside = [((x[:, f] > lo) & (x[:, f] <= hi)).astype(np.float64) for f, lo, hi in zip(lf.features, lf.lo, lf.hi)]
        w = _weights(m)
        for i in range(m):
            poly = [np.ones(x.shape[0])]
            for j in range(m):
                if j == i:
                    continue
                nxt = [poly[0] * lf.share[j]]
                for s in range(1, len(poly)):
                    nxt.append(poly[s] * lf.share[j] + poly[s - 1] * inside[j])
                nxt.append(poly[-1] * inside[j])
                poly = nxt
            total = sum(poly[s] * w[s] for s in range(m))
            phi[:, lf.features[i]] += lf.value * (inside[i] - lf.share[i]) * total
    return phi


def attributions(rows: DataFrame, leaves: list[Leaf], features: list[str], key: str) -> DataFrame:
    """Long rows (key, feature, value): one attribution per sample and feature.

    A shuffle-free projection: each Arrow batch is explained on its own with
    the broadcast leaf records."""
    names = np.array(features)

    def explain(batches):
        for b in batches:
            x = b[features].to_numpy(dtype=np.float64)
            phi = shapley_values(x, leaves, len(features))
            yield pd.DataFrame(
                {
                    key: np.repeat(b[key].to_numpy(), len(features)),
                    "feature": np.tile(names, len(b)),
                    "value": phi.ravel(),
                }
            )

    return rows.select(key, *features).mapInPandas(explain, f"{key} long, feature string, value double")


def ranking(attr: DataFrame, features: list[str]) -> DataFrame:
    """(feature, mean_abs, rank): mean absolute attribution, rank 1 largest, ties by name."""
    from pyspark.sql import Window

    means = attr.groupBy("feature").agg(F.avg(F.abs("value")).alias("mean_abs"))
    # One row per feature: the window ranks the report, not the data.
    order = Window.orderBy(F.col("mean_abs").desc(), F.col("feature"))
    return means.select("feature", "mean_abs", F.row_number().over(order).cast("int").alias("rank"))
