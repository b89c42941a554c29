"""Classifiers trained and applied as distributed Spark jobs.

Rows never leave the cluster to train: every fit is an MLlib estimator, a
handful of grouped aggregates (Gaussian naive Bayes) or a series of passes over
cached blocks (network, kernel machine). Preprocessing
statistics are fitted on training rows and applied as literal expressions.
Independent fits (folds, grid points, ablations) are submitted concurrently
from a thread pool, which Spark schedules as parallel jobs over one cached
vector table.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docrisk import schema as S
from docrisk.functions.columns import hash_unit
from docrisk.operators import descent
from docrisk.operators.moments import feature_moments
from docrisk.operators.shapes import quantiles, to_long
from docrisk.session import materialize

PARALLEL_FITS = 8
# Every partition sends statistics of all tree nodes, so a partition should hold many rows.
ROWS_PER_PARTITION = 50_000
# Fits on small tables wait for Spark's scheduler more than they compute. One on a
# large table fills the cluster, and many would crowd each other out of its memory.
ROWS_AT_ONCE, MOST_FITS = 2_000_000, 16


def fit_table(data: DataFrame) -> DataFrame:
    """``data`` cached for fits, in partitions large enough for them and no more than
    there are cores, so that what a fit sends does not grow with the rows."""
    data = materialize(data)
    cores = data.sparkSession.sparkContext.defaultParallelism
    return data.coalesce(max(1, min(cores, data.count() // ROWS_PER_PARTITION))).cache()


def fits_at_once(data: DataFrame) -> int:
    """How many fits on the cached ``data`` should run side by side."""
    return min(MOST_FITS, max(2, ROWS_AT_ONCE // max(data.count(), 1)))


def run_concurrently(tasks, parallelism: int = PARALLEL_FITS) -> list:
    """Run independent fit-and-score callables as concurrent Spark jobs."""
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def assemble(df: DataFrame, features: list[str], out: str = "features", keep: list[str] | None = None) -> DataFrame:
    keep = keep if keep is not None else [c for c in df.columns if c not in features]
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="keep").transform(df).select(*keep, out)


# --- fitted scalings (statistics from training rows, applied as literals) ---


def log1p_columns(df: DataFrame, features: list[str]) -> DataFrame:
    return df.select(*[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(-0.999999))).alias(c) if c in features else F.col(c) for c in df.columns])


def standardise(df: DataFrame, train: DataFrame, features: list[str]) -> DataFrame:
    """(x - training mean) / training population std, std 0 as 1."""
    m = {r["feature"]: r for r in feature_moments(train, features).collect()}
    exprs = []
    for c in df.columns:
        if c in features:
            mu = m[c]["mean"] or 0.0
            sd = m[c]["std_pop"] or 1.0
            exprs.append(((F.col(c).cast("double") - F.lit(mu)) / F.lit(sd)).alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def robust_standardise(df: DataFrame, train: DataFrame, features: list[str]) -> DataFrame:
    """(x - training median) / training IQR (interpolated quartiles), IQR 0 as 1."""
    q = quantiles(to_long(train, features, []), ["feature"], [0.25, 0.5, 0.75], "linear").collect()
    st: dict[str, dict[float, float]] = {}
    for r in q:
        st.setdefault(r["feature"], {})[r["q"]] = r["value"]
    exprs = []
    for c in df.columns:
        if c in features:
            s = st.get(c, {})
            med = s.get(0.5, 0.0)
            iqr = (s.get(0.75, 0.0) - s.get(0.25, 0.0)) or 1.0
            exprs.append(((F.col(c).cast("double") - F.lit(med)) / F.lit(iqr)).alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def scored(model, data: DataFrame, key: str = S.KEY, label: str = S.LABEL, threshold: float = 0.5, features: str = "features") -> DataFrame:
    """(key, label, score = probability of class 1, prediction = score >= threshold)."""
    out = model.transform(data.select(key, label, features))
    score = vector_to_array(F.col("probability"))[1]
    return out.select(key, label, score.alias("score"), (score >= threshold).cast("long").alias("prediction"))


# --- estimators -------------------------------------------------------------


def tree(max_depth: int = 5, min_leaf: int = 1, criterion: str = "gini", max_features: str = "all", seed: int = 42, max_bins: int = 64):
    # A single tree has no feature sampling in MLlib; per-split subsets need a one-tree forest.
    if max_features == "all":
        return DecisionTreeClassifier(maxDepth=max_depth, minInstancesPerNode=min_leaf, impurity=criterion, maxBins=max_bins, seed=seed, cacheNodeIds=True)
    return RandomForestClassifier(
        numTrees=1, bootstrap=False, subsamplingRate=1.0, maxDepth=max_depth, minInstancesPerNode=min_leaf,
        impurity=criterion, featureSubsetStrategy=max_features, maxBins=max_bins, seed=seed, cacheNodeIds=True,
    )


def accuracy_by_depth(model, held_out: DataFrame, depths: list[int], path: str, label: str = S.LABEL) -> dict[int, float]:
    """Accuracy on ``held_out`` of a fitted tree when it is cut at each of these depths."""
    found = confusion_by_depth(model, held_out, depths, path, label)
    return {d: (c["tp"] + c["tn"]) / max(sum(c.values()), 1) for d, c in found.items()}


def confusion_by_depth(model, held_out: DataFrame, depths: list[int], path: str, label: str = S.LABEL) -> dict[int, dict[str, int]]:
    """Confusion counts on ``held_out`` of a fitted tree when it is cut at each of these depths.

    A node's split depends on its own rows and features alone, never on the
    depth limit, so the top of a deep tree is a tree of the lower limit. The
    node table is written to ``path``; a tree always fits the driver.
    """
    model.write().overwrite().save(path)
    stored = held_out.sparkSession.read.parquet(f"{path}/data")
    if "nodeData" in stored.columns:
        stored = stored.select("nodeData.*")
    nodes = {n["id"]: n for n in stored.select("id", "prediction", "leftChild", "rightChild").collect()}
    # The predictions on the way to each leaf; the model numbers its leaves from left to right.
    ways, stack = [], [(0, ())]
    while stack:
        number, way = stack.pop()
        node = nodes[number]
        way = (*way, node["prediction"])
        if node["leftChild"] < 0:
            ways.append(way)
        else:
            stack += [(node["rightChild"], way), (node["leftChild"], way)]
    leaf = vector_to_array("leaf")[0] if isinstance(model, RandomForestClassificationModel) else F.col("leaf")
    met = model.setLeafCol("leaf").transform(held_out).groupBy(leaf.cast("int").alias("leaf"), label).count().collect()
    names = {(1, 1): "tp", (1, 0): "fp", (0, 1): "fn", (0, 0): "tn"}
    out = {d: dict.fromkeys(names.values(), 0) for d in depths}
    for m in met:
        for d in depths:
            out[d][names[int(ways[m["leaf"]][: d + 1][-1]), m[label]]] += m["count"]
    return out


def forest(trees: int = 100, max_depth: int = 8, min_leaf: int = 1, max_features: str = "sqrt", weight_col: str | None = None, seed: int = 42, max_bins: int = 64):
    rf = RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, minInstancesPerNode=min_leaf, featureSubsetStrategy=max_features, maxBins=max_bins, seed=seed,
        cacheNodeIds=True,
    )
    if weight_col:
        rf = rf.setWeightCol(weight_col)
    return rf


def boosted(rounds: int = 100, rate: float = 0.1, depth: int = 3, subsample: float = 0.8, feature_fraction: str = "all",
            weight_col: str | None = None, validation_col: str | None = None, seed: int = 42, max_bins: int = 64):
    g = GBTClassifier(maxIter=rounds, stepSize=rate, maxDepth=depth, subsamplingRate=subsample, featureSubsetStrategy=feature_fraction, maxBins=max_bins, seed=seed)
    if weight_col:
        g = g.setWeightCol(weight_col)
    if validation_col:
        g = g.setValidationIndicatorCol(validation_col)
    return g


def logistic(n_train: int, C: float = 1.0, weight_col: str | None = None):
    """L2 logistic regression with the penalty of inverse strength C: MLlib
    scales the loss by 1 / n, so regParam = 1 / (C n)."""
    lr = LogisticRegression(regParam=1.0 / (C * max(n_train, 1)), elasticNetParam=0.0, standardization=False, maxIter=200, tol=1e-8)
    if weight_col:
        lr = lr.setWeightCol(weight_col)
    return lr


# --- Gaussian naive Bayes as aggregates ------------------------------------


def gaussian_nb(train: DataFrame, test: DataFrame, features: list[str], key: str = S.KEY, label: str = S.LABEL) -> DataFrame:
    """Gaussian naive Bayes fully determined by training statistics: class
    priors, per-class means and population variances plus 1e-9 x the largest
    feature variance; features with zero smoothed variance are skipped."""
    per = {(r[label], r["feature"]): r for r in feature_moments(train, features, [label]).collect()}
    overall = {r["feature"]: r for r in feature_moments(train, features).collect()}
    eps = 1e-9 * max((overall[f]["var_pop"] or 0.0) for f in features)
    classes = sorted({c for c, _ in per})
    n = sum(per[(c, features[0])]["rows"] for c in classes)
    logs = {}
    for c in classes:
        total = F.lit(math.log(per[(c, features[0])]["rows"] / n))
        for f in features:
            r = per[(c, f)]
            var = (r["var_pop"] or 0.0) + eps
            if var <= 0:
                continue
            x = F.col(f).cast("double")
            total = total + F.lit(-0.5 * math.log(2 * math.pi * var)) - (x - F.lit(r["mean"])) ** 2 / F.lit(2 * var)
        logs[c] = total
    if 1 not in logs:
        score = F.lit(0.0)
    elif 0 not in logs:
        score = F.lit(1.0)
    else:
        score = 1.0 / (1.0 + F.exp(logs[0] - logs[1]))
    return test.select(key, label, score.alias("score")).withColumn("prediction", (F.col("score") >= 0.5).cast("long"))


# --- network and RBF kernel machine -------------------------------------------


def _judged(scores: DataFrame) -> DataFrame:
    return scores.withColumn("prediction", (F.col("score") >= 0.5).cast("long"))


def mlp(train: DataFrame, test: DataFrame, features: list[str], hidden: tuple[int, ...] = (64, 32), seed: int = 42) -> DataFrame:
    """A feed-forward network with these hidden layers, scored on the test rows."""
    return _judged(descent.network(train, test, features, hidden, seed))


def kernel_svm(train: DataFrame, test: DataFrame, features: list[str], C: float = 1.0, seed: int = 42,
               key: str = S.KEY, label: str = S.LABEL, calibration_share: float = 0.2) -> DataFrame:
    """RBF support vector machine with balanced class weights and Platt-calibrated
    probabilities: a linear SVM on random Fourier features, then a logistic fit of
    the label on the SVM margin over held-out training rows."""
    held = hash_unit(key, f"{seed}-platt") < calibration_share
    margins = descent.kernel_margins(train.filter(~held), features, 1.0 / len(features), C, seed=seed)
    vectors = lambda rows: assemble(descent.scored_by(rows, features, margins, key, label), ["score"], keep=[key, label])
    platt = LogisticRegression(regParam=0.0, maxIter=100).setLabelCol(label).fit(vectors(train.filter(held)).cache())
    return scored(platt, vectors(test), key, label)
