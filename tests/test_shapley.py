"""Tree Shapley attributions against brute-force subset enumeration and the efficiency law."""

from __future__ import annotations

import itertools
import math
import os
import tempfile

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from docrisk.operators import shapley


def _model(spark, n: int = 300, seed: int = 5):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 6, size=(n, 4)).astype(float)
    x[:, 3] = 2.0  # a constant feature the trees can never split on
    x[: n // 5] = x[0]  # a block of repeated rows
    y = ((x[:, 0] + rng.normal(0, 1, n) > 2.5) ^ (x[:, 1] > 4)).astype(float)
    df = spark.createDataFrame([(int(i), Vectors.dense(x[i]), float(y[i])) for i in range(n)], ["k", "features", "label"])
    model = GBTClassifier(maxIter=6, maxDepth=3, subsamplingRate=0.8, seed=seed).fit(df)
    path = os.path.join(tempfile.mkdtemp(prefix="shap-test-"), "model")
    model.write().save(path)
    margin = np.array(model.transform(df).select(vector_to_array("rawPrediction")[1].alias("m")).toPandas()["m"])
    return model, path, x, margin


def _value(tree_nodes, x_row, known):
    """Expected tree output when only the features in ``known`` are fixed."""
    def walk(nid):
        n = tree_nodes[nid]
        if n["left"] < 0:
            return n["prediction"]
        left, right = tree_nodes[n["left"]], tree_nodes[n["right"]]
        if n["feature"] in known:
            return walk(n["left"] if x_row[n["feature"]] <= n["threshold"] else n["right"])
        return (left["cover"] * walk(n["left"]) + right["cover"] * walk(n["right"])) / n["cover"]
    return walk(0)


def _brute(spark, path, weights, x, n_features):
    rows = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID", "nodeData.id AS id", "nodeData.prediction AS prediction", "get(nodeData.impurityStats, 0) AS cover",
        "nodeData.leftChild AS left", "nodeData.rightChild AS right", "nodeData.split.featureIndex AS feature",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold").collect()
    trees = {}
    for r in rows:
        trees.setdefault(r["treeID"], {})[r["id"]] = r
    phi = np.zeros((len(x), n_features))
    for i, xr in enumerate(x):
        for f in range(n_features):
            others = [g for g in range(n_features) if g != f]
            for size in range(len(others) + 1):
                w = math.factorial(size) * math.factorial(n_features - size - 1) / math.factorial(n_features)
                for sub in itertools.combinations(others, size):
                    s = set(sub)
                    for tid, nodes in trees.items():
                        phi[i, f] += w * weights[tid] * (_value(nodes, xr, s | {f}) - _value(nodes, xr, s))
    return phi


def test_attributions_match_subset_enumeration_and_sum_to_margin(spark):
    model, path, x, margin = _model(spark)
    weights = list(model.treeWeights)
    leaves = shapley.ensemble_leaves(spark, path, weights)
    phi = shapley.shapley_values(x, leaves, 4)
    base = shapley.expected_margin(leaves)
    assert np.allclose(phi.sum(axis=1) + base, margin, atol=1e-6)
    assert np.all(phi[:, 3] == 0.0)
    sample = x[::37]
    assert np.allclose(shapley.shapley_values(sample, leaves, 4), _brute(spark, path, weights, sample, 4), atol=1e-9)


def test_distributed_attributions_and_ranking(spark):
    model, path, x, margin = _model(spark, 200, 9)
    leaves = shapley.ensemble_leaves(spark, path, list(model.treeWeights))
    rows = spark.createDataFrame([(int(i), *map(float, x[i])) for i in range(len(x))], "sample_id long, a double, b double, c double, d double")
    attr = shapley.attributions(rows, leaves, ["a", "b", "c", "d"], "sample_id").cache()
    assert attr.count() == len(x) * 4
    local = shapley.shapley_values(x, leaves, 4)
    got = attr.toPandas().pivot(index="sample_id", columns="feature", values="value").sort_index()[["a", "b", "c", "d"]].to_numpy()
    assert np.allclose(got, local, atol=1e-12)
    rank = {r["feature"]: (r["mean_abs"], r["rank"]) for r in shapley.ranking(attr, ["a", "b", "c", "d"]).collect()}
    assert rank["d"] == (0.0, 4)
    assert sorted(v[1] for v in rank.values()) == [1, 2, 3, 4]
    assert math.isclose(rank["a"][0], float(np.abs(local[:, 0]).mean()), rel_tol=1e-9)
