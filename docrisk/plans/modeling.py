"""Model training, cross-validation and explanation jobs over the feature rows.

Input of every job: one row per delivery with label 0/1, de-duplicated on the
40 features plus label (smallest key kept), missing features as 0. Holdout
and fold assignments use the seeded key hash, so they are stable across runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docrisk import schema as S
from docrisk.functions.columns import hash_unit
from docrisk.operators import models as M
from docrisk.operators import prepare, shapley, split
from docrisk.plans.datasets import labelled_samples
from docrisk.session import scratch_dir
from docrisk.sources.tables import read_samples

FOLD_TREES = 100
FOLD_DEPTH = 10


def model_rows(spark: SparkSession, tables: str, features: list[str] = S.FEATURES) -> DataFrame:
    """Labelled, de-duplicated, zero-filled rows with the holdout split (test share 0.2)."""
    rows = prepare.model_rows(read_samples(spark, tables), features)
    return split.holdout_split(rows, 0.2, 42)


def _train_test(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = rows.cache()
    return rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")


def _fit_score(estimator, train: DataFrame, test: DataFrame, features: list[str]) -> DataFrame:
    tr = M.assemble(train, features).cache()
    te = M.assemble(test, features)
    return M.scored(estimator.fit(tr), te)


def fit_logistic(spark: SparkSession, tables: str) -> DataFrame:
    """L2 logistic regression (C = 1) on log1p'd features standardised with training statistics."""
    rows = M.log1p_columns(model_rows(spark, tables), S.FEATURES)
    train, test = _train_test(rows)
    rows = M.standardise(rows, train, S.FEATURES)
    train, test = _train_test(rows)
    return _fit_score(M.logistic(train.count()), train, test, S.FEATURES)


def fit_tree(spark: SparkSession, tables: str) -> DataFrame:
    """One Gini tree of depth 5, at least one row per leaf."""
    train, test = _train_test(model_rows(spark, tables))
    return _fit_score(M.tree(5, 1, "gini"), train, test, S.FEATURES)


def malicious_weight(weight: float = 8.0):
    return F.when(F.col(S.LABEL) == 1, F.lit(weight)).otherwise(F.lit(1.0))


def fit_forest(spark: SparkSession, tables: str) -> DataFrame:
    """The robust preset: robust-scaled features, 50 trees of depth 4, leaves of
    at least 15 rows, square-root feature sampling, weight 8 for malicious rows."""
    rows = model_rows(spark, tables)
    train, _ = _train_test(rows)
    rows = M.robust_standardise(rows, train, S.FEATURES).withColumn("weight", malicious_weight(8.0))
    train, test = _train_test(rows)
    return _fit_score(M.forest(50, 4, 15, "sqrt", weight_col="weight"), train, test, S.FEATURES)


def validation_flag(seed: int = 42, lo: float = 0.2, hi: float = 0.3):
    """Training rows whose key hash falls in the decile after the test share."""
    u = hash_unit(S.KEY, seed)
    return (u >= lo) & (u < hi)


def _boosted_model(spark: SparkSession, tables: str):
    """Boosted trees: 100 rounds, rate 0.1, depth 3, row sampling 0.8, feature
    sampling 0.8, early stopping on the next hash decile of training rows."""
    rows = model_rows(spark, tables).withColumn("is_valid", validation_flag())
    train, test = _train_test(rows)
    tr = M.assemble(train, S.FEATURES).cache()
    return M.boosted(100, 0.1, 3, 0.8, "0.8", validation_col="is_valid").fit(tr), rows, test


def fit_boosted(spark: SparkSession, tables: str) -> DataFrame:
    """The boosted model of ``_boosted_model`` scored on the test rows."""
    model, _, test = _boosted_model(spark, tables)
    return M.scored(model, M.assemble(test, S.FEATURES))


def shap_attributions(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Exact path-dependent Shapley attributions of the boosted model's raw
    margin for every model row, written as (sample_id, feature, value) under
    ``out``; returns the features ranked by mean absolute attribution."""
    model, rows, _ = _boosted_model(spark, tables)
    out = out or scratch_dir(spark, f"shap-{uuid.uuid4().hex[:12]}")
    model.write().overwrite().save(f"{out}/model")
    leaves = shapley.ensemble_leaves(spark, f"{out}/model", list(model.treeWeights))
    shapley.attributions(rows, leaves, S.FEATURES, S.KEY).write.mode("overwrite").parquet(f"{out}/attributions")
    return shapley.ranking(spark.read.parquet(f"{out}/attributions"), S.FEATURES)


def fit_gaussian_nb(spark: SparkSession, tables: str) -> DataFrame:
    train, test = _train_test(model_rows(spark, tables))
    return M.gaussian_nb(train, test, S.FEATURES)


def _standardised(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Training and test rows, log1p'd and standardised with training statistics."""
    rows = M.log1p_columns(model_rows(spark, tables), S.FEATURES).cache()
    rows = M.standardise(rows, rows.filter(F.col("split") == "train"), S.FEATURES)
    return rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")


def fit_kernel_svm(spark: SparkSession, tables: str) -> DataFrame:
    """RBF kernel machine (C = 1, gamma = 1 / features, balanced weights, Platt probabilities)."""
    return M.kernel_svm(*_standardised(spark, tables), S.FEATURES)


def fit_mlp(spark: SparkSession, tables: str) -> DataFrame:
    """A network with hidden layers of 64 and 32 units and a softmax output."""
    return M.mlp(*_standardised(spark, tables), S.FEATURES)


# --- folds -----------------------------------------------------------------


def fold_rows(spark: SparkSession, tables: str, repeat: int = 1, k: int = 5) -> DataFrame:
    """Model rows with the fold that each has among all labelled samples."""
    rows = prepare.model_rows(read_samples(spark, tables))
    folds = split.assign_folds(labelled_samples(spark, tables).select(S.KEY, S.LABEL), k=k, repeats=repeat).filter(F.col("repeat") == repeat).drop("repeat")
    return rows.join(folds, S.KEY)


def out_of_fold(rows: DataFrame, make_estimator, features: list[str], k: int, parallelism: int | None = None) -> DataFrame:
    """Each row scored by the model fitted on the other folds; fits run concurrently."""
    data = M.fit_table(M.assemble(rows, features, keep=[S.KEY, S.LABEL, "fold"]))

    def task(f):
        def run():
            model = make_estimator().fit(data.filter(F.col("fold") != f))
            return M.scored(model, data.filter(F.col("fold") == f)).withColumn("fold", F.lit(f))
        return run

    parts = M.run_concurrently([task(f) for f in range(k)], parallelism or M.fits_at_once(data))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fold_metrics(oof: DataFrame, by: list[str] | None = None, weight: str | None = None) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 per fold (0.0 when undefined);
    the ``weight`` column says how many samples a row stands for."""
    by = by or ["fold"]
    pred = F.col("prediction") == 1
    pos = F.col(S.LABEL) == 1
    count = lambda test: F.sum(F.when(test, F.col(weight) if weight else F.lit(1)).otherwise(F.lit(0)))
    g = oof.groupBy(*by).agg(
        count(pred & pos).alias("tp"), count(pred & ~pos).alias("fp"), count(~pred & pos).alias("fn"), count(F.lit(True)).alias("n"),
        count(pred == pos).alias("ok"),
    )
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")), F.lit(0.0))
    f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    return g.select(*by, (F.col("ok") / F.col("n")).alias("accuracy"), p.alias("precision"), r.alias("recall"), f1.alias("f1"))


def _forest100():
    return M.forest(FOLD_TREES, FOLD_DEPTH, 1, "sqrt")


def out_of_fold_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Every sample's class and probability from the fold model that did not see it (100-tree forests)."""
    oof = out_of_fold(fold_rows(spark, tables), _forest100, S.FEATURES, 5)
    return oof.select(S.KEY, F.col("fold").cast("int"), S.LABEL, "score", "prediction")


def cross_validate(spark: SparkSession, tables: str) -> DataFrame:
    """Per-fold metrics of a 100-tree forest on the stratified folds, with mean and population std rows."""
    m = fold_metrics(out_of_fold(fold_rows(spark, tables), _forest100, S.FEATURES, 5)).cache()
    metrics = ["accuracy", "precision", "recall", "f1"]
    per = m.select(F.col("fold").cast("string").alias("fold"), *metrics)
    mean = m.agg(*[F.avg(c).alias(c) for c in metrics]).select(F.lit("mean").alias("fold"), *metrics)
    std = m.agg(*[F.stddev_pop(c).alias(c) for c in metrics]).select(F.lit("std").alias("fold"), *metrics)
    return per.unionByName(mean).unionByName(std)


def feature_importance(spark: SparkSession, tables: str, dominant: float = 0.5) -> DataFrame:
    """Importances of a 100-tree forest on all rows, ranked, with a dominance warning."""
    rows = prepare.model_rows(read_samples(spark, tables))
    data = M.fit_table(M.assemble(rows, S.FEATURES))
    model = M.forest(FOLD_TREES, FOLD_DEPTH, 1, "sqrt").fit(data)
    imp = model.featureImportances.toArray()
    pairs = sorted(zip(S.FEATURES, [float(x) for x in imp]), key=lambda t: (-t[1], t[0]))
    out = [(f, v, i + 1, v > dominant) for i, (f, v) in enumerate(pairs)]
    return spark.createDataFrame(out, "feature string, importance double, rank int, dominant boolean")
