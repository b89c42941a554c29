"""Model selection, tuning and ablation jobs.

All of them score candidate models by cross-validation over folds of the
seeded key hash. Each job caches one vector table and submits the
independent fits (folds x candidates) concurrently, so the cluster runs
several small MLlib jobs at once instead of one after another.
"""

from __future__ import annotations

import itertools
import json
import math
import uuid

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docrisk import schema as S
from docrisk.functions.columns import hash_unit
from docrisk.operators import audit, boosting, models as M, prepare, split, tests, transform
from docrisk.operators.search import ParzenSearch, Range, confusion_by_rounds, confusion_by_size
from docrisk.operators.shapes import to_long
from docrisk.plans.datasets import labelled_samples
from docrisk.plans.modeling import feature_importance, fold_metrics, malicious_weight
from docrisk.session import materialize, scratch_dir
from docrisk.sources.tables import read_samples


def _rows(spark: SparkSession, tables: str, features: list[str] = S.FEATURES) -> DataFrame:
    return prepare.model_rows(read_samples(spark, tables), features)


def with_folds(spark: SparkSession, tables: str, k: int, seed: int, stratify: bool = True) -> DataFrame:
    """Model rows with the fold that each has among all labelled samples."""
    f = split.assign_folds(labelled_samples(spark, tables).select(S.KEY, S.LABEL), k=k, repeats=1, stratify=stratify, seed=seed)
    return _rows(spark, tables).join(f.drop("repeat"), S.KEY)


def cv_folds(data: DataFrame, make_estimator, k: int, fold_col: str = "fold", features: str = "features", tag: dict | None = None):
    """Tasks that fit on all folds but one and score the held-out fold; each
    returns the fold's metrics as a dict."""
    def task(f):
        def run():
            model = make_estimator().fit(data.filter(F.col(fold_col) != f))
            s = M.scored(model, data.filter(F.col(fold_col) == f), features=features)
            m = fold_metrics(s.withColumn("fold", F.lit(f))).first().asDict()
            m.update(tag or {})
            return m
        return run
    return [task(f) for f in range(k)]


def _summary(results: list[dict], by: list[str]) -> dict:
    groups: dict[tuple, list[dict]] = {}
    for r in results:
        groups.setdefault(tuple(r[b] for b in by), []).append(r)
    out = {}
    for key, rs in groups.items():
        acc = [r["accuracy"] for r in rs]
        mu = sum(acc) / len(acc)
        out[key] = {
            "n": len(rs),
            "accuracy_mean": mu,
            "accuracy_std": math.sqrt(sum((a - mu) ** 2 for a in acc) / len(acc)),
            "precision_mean": sum(r["precision"] for r in rs) / len(rs),
            "recall_mean": sum(r["recall"] for r in rs) / len(rs),
            "f1_mean": sum(r["f1"] for r in rs) / len(rs),
        }
    return out


def _forest100(features_count: int | None = None):
    return lambda: M.forest(100, 10, 1, "sqrt")


# --- comparisons -------------------------------------------------------------


def model_comparison_cv(spark: SparkSession, tables: str) -> DataFrame:
    """Tree, forest, boosted trees, standardised logistic regression and Gaussian
    naive Bayes ranked by stratified 10-fold accuracy, with class-1 precision, recall and F1."""
    rows = M.fit_table(with_folds(spark, tables, 10, 42))
    data = M.assemble(rows, S.FEATURES, keep=[S.KEY, S.LABEL, "fold"]).cache()
    n = data.count()
    families = {
        "decision_tree": lambda: M.tree(5, 1, "gini"),
        "random_forest": _forest100(),
        "gradient_boosting": lambda: M.boosted(50, 0.1, 3, 0.8, "all"),
        "logistic_regression": lambda: Pipeline(stages=[
            StandardScaler(inputCol="features", outputCol="z", withMean=True, withStd=True),
            M.logistic(int(n * 0.9)).setFeaturesCol("z"),
        ]),
    }
    tasks = []
    for name, make in families.items():
        tasks += cv_folds(data, make, 10, tag={"model": name})

    def nb_task(f):
        def run():
            s = M.gaussian_nb(rows.filter(F.col("fold") != f), rows.filter(F.col("fold") == f), S.FEATURES)
            m = fold_metrics(s.withColumn("fold", F.lit(f))).first().asDict()
            m["model"] = "gaussian_nb"
            return m
        return run

    tasks += [nb_task(f) for f in range(10)]
    summary = _summary(M.run_concurrently(tasks, M.fits_at_once(data)), ["model"])
    ranked = sorted(summary.items(), key=lambda kv: (-kv[1]["accuracy_mean"], kv[0][0]))
    out = [
        (k[0], v["accuracy_mean"], v["accuracy_std"], v["precision_mean"], v["recall_mean"], v["f1_mean"], i + 1)
        for i, (k, v) in enumerate(ranked)
    ]
    return spark.createDataFrame(
        out, "model string, accuracy_mean double, accuracy_std double, precision_mean double, recall_mean double, f1_mean double, rank int"
    )


def compare_cv_strategies(spark: SparkSession, tables: str) -> DataFrame:
    """A 100-tree forest under plain 5-fold, stratified 5- and 10-fold and repeated 5x2 folds."""
    rows = _rows(spark, tables).cache()
    plain = rows.join(
        split.rank_within(rows.select(S.KEY, S.LABEL), [], 42).select(S.KEY, (F.col("rank") % 5).cast("int").alias("f_kfold5")), S.KEY
    )
    for name, k, seed in (("f_stratified5", 5, 1), ("f_stratified10", 10, 1), ("f_rep2", 5, 2)):
        samples = labelled_samples(spark, tables).select(S.KEY, S.LABEL)
        f = split.assign_folds(samples, k=k, repeats=1, seed=seed).select(S.KEY, F.col("fold").alias(name))
        plain = plain.join(f, S.KEY)
    data = M.fit_table(M.assemble(plain, S.FEATURES, keep=[S.KEY, S.LABEL, "f_kfold5", "f_stratified5", "f_stratified10", "f_rep2"]))
    tasks = []
    tasks += cv_folds(data, _forest100(), 5, "f_kfold5", tag={"strategy": "kfold5"})
    tasks += cv_folds(data, _forest100(), 5, "f_stratified5", tag={"strategy": "stratified5"})
    tasks += cv_folds(data, _forest100(), 10, "f_stratified10", tag={"strategy": "stratified10"})
    tasks += cv_folds(data, _forest100(), 5, "f_rep2", tag={"strategy": "repeated5x2"})
    found = M.run_concurrently(tasks, M.fits_at_once(data))
    # The first repeat has the folds, and so the fits, of the stratified five.
    found += [m | {"strategy": "repeated5x2"} for m in found if m["strategy"] == "stratified5"]
    summary = _summary(found, ["strategy"])
    order = ["kfold5", "stratified5", "stratified10", "repeated5x2"]
    out = [(s, summary[(s,)]["n"], summary[(s,)]["accuracy_mean"], summary[(s,)]["accuracy_std"], summary[(s,)]["f1_mean"]) for s in order]
    return spark.createDataFrame(out, "strategy string, n_fits int, accuracy_mean double, accuracy_std double, f1_mean double")


def learning_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Train and test accuracy of a 100-tree forest on nested shares 0.1 ... 1.0
    of each training fold (ordered by key hash), averaged over 5 stratified folds."""
    data = M.fit_table(M.assemble(with_folds(spark, tables, 5, 1), S.FEATURES, keep=[S.KEY, S.LABEL, "fold"]))
    # Each training set is put into order once, for all its shares.
    ordered = [M.fit_table(split.rank_within(data.filter(F.col("fold") != f), [], 42)) for f in range(5)]
    fractions = [round(0.1 * i, 1) for i in range(1, 11)]

    def task(f, frac):
        def run():
            sub = ordered[f].filter(F.col("rank") < F.ceil(F.col("rank_of") * F.lit(frac)))
            model = M.forest(100, 10, 1, "sqrt").fit(sub)
            acc = lambda d: M.scored(model, d).agg(F.avg((F.col("prediction") == F.col(S.LABEL)).cast("double"))).first()[0]
            return {"fraction": frac, "fold": f, "rows": sub.count(), "train": acc(sub), "test": acc(data.filter(F.col("fold") == f))}
        return run

    res = M.run_concurrently([task(f, fr) for fr in fractions for f in range(5)], M.fits_at_once(data))
    out = []
    prev = None
    for fr in fractions:
        rs = [r for r in res if r["fraction"] == fr]
        tr = sum(r["train"] for r in rs) / len(rs)
        te = sum(r["test"] for r in rs) / len(rs)
        out.append((fr, sum(r["rows"] for r in rs) / len(rs), tr, te, tr - te > 0.05, prev is not None and te - prev < 0.01))
        prev = te
    return spark.createDataFrame(out, "fraction double, train_rows double, train_accuracy double, test_accuracy double, overfit boolean, saturated boolean")


def _importance_order(data: DataFrame, features: list[str]) -> list[str]:
    model = M.forest(100, 10, 1, "sqrt").fit(data)
    imp = model.featureImportances.toArray()
    return [f for f, _ in sorted(zip(features, imp), key=lambda t: (-t[1], t[0]))]


def progressive_ablation(spark: SparkSession, tables: str) -> DataFrame:
    """5-fold accuracy of a 100-tree forest after removing the 0, 5, 10, 15 and
    20 most important features (importance from a forest on all rows)."""
    rows = M.fit_table(with_folds(spark, tables, 5, 1))
    order = [r["feature"] for r in feature_importance(spark, tables).orderBy("rank").collect()]
    tasks = []
    for n in (0, 5, 10, 15, 20):
        keep = [f for f in S.FEATURES if f not in order[:n]]
        data = M.assemble(rows, keep, keep=[S.KEY, S.LABEL, "fold"])
        tasks += cv_folds(data, _forest100(), 5, tag={"removed_n": n})
    summary = _summary(M.run_concurrently(tasks, M.fits_at_once(rows)), ["removed_n"])
    out = [(n, order[:n], summary[(n,)]["accuracy_mean"], summary[(n,)]["accuracy_std"]) for n in (0, 5, 10, 15, 20)]
    return spark.createDataFrame(out, "removed_n int, removed array<string>, accuracy_mean double, accuracy_std double")


def compare_feature_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Forest accuracy on all features, without the features whose class ranges
    do not overlap, and without the chi-square / ANOVA top-ten features."""
    rows = M.fit_table(with_folds(spark, tables, 5, 1))
    lab = prepare.labelled(prepare.distinct_samples(read_samples(spark, tables)))
    disjoint = {r["feature"] for r in audit.class_shift_report(lab).filter(~F.col("ranges_overlap")).collect()}
    top = {r["feature"] for r in tests.top_k(tests.chi2_scores(lab), "chi2").union(tests.top_k(tests.anova_scores(lab), "f")).collect()}
    sets = {
        "all": list(S.FEATURES),
        "no_disjoint": [f for f in S.FEATURES if f not in disjoint],
        "no_top_scored": [f for f in S.FEATURES if f not in top],
    }
    tasks = []
    for name, feats in sets.items():
        data = M.assemble(rows, feats, keep=[S.KEY, S.LABEL, "fold"])
        tasks += cv_folds(data, _forest100(), 5, tag={"feature_set": name})
    summary = _summary(M.run_concurrently(tasks, M.fits_at_once(rows)), ["feature_set"])
    base = summary[("all",)]["accuracy_mean"]
    out = [(name, len(sets[name]), summary[(name,)]["accuracy_mean"], summary[(name,)]["accuracy_mean"] - base) for name in sets]
    return spark.createDataFrame(out, "feature_set string, n_features int, accuracy_mean double, delta double")


# --- ablations on the holdout split ------------------------------------------


def _holdout_accuracy(rows: DataFrame, features: list[str], rounds: int = 30):
    def run():
        train = M.assemble(rows.filter(F.col("split") == "train"), features, keep=[S.KEY, S.LABEL])
        test = M.assemble(rows.filter(F.col("split") == "test"), features, keep=[S.KEY, S.LABEL])
        model = M.boosted(rounds, 0.1, 3, 0.8, "all").fit(train)
        return M.scored(model, test).agg(F.avg((F.col("prediction") == F.col(S.LABEL)).cast("double"))).first()[0]
    return run


def drop_column_ablation(spark: SparkSession, tables: str, threshold: float = 0.96) -> DataFrame:
    """Holdout accuracy of boosted trees refitted without each feature in turn."""
    rows = M.fit_table(split.holdout_split(_rows(spark, tables), 0.2, 42))
    accs = M.run_concurrently([_holdout_accuracy(rows, [g for g in S.FEATURES if g != f]) for f in S.FEATURES], M.fits_at_once(rows))
    out = [(f, a, a < threshold) for f, a in zip(S.FEATURES, accs)]
    return spark.createDataFrame(out, "feature string, accuracy_without double, below boolean")


def combination_ablation(spark: SparkSession, tables: str, top_n: int = 6, max_k: int = 3, threshold: float = 0.96) -> DataFrame:
    """Remove every subset of size 1..max_k of the ``top_n`` most important
    features, level by level, stopping after the first size at which some
    removal takes holdout accuracy below the threshold."""
    rows = M.fit_table(split.holdout_split(_rows(spark, tables), 0.2, 42))
    order = _importance_order(M.assemble(rows.filter(F.col("split") == "train"), S.FEATURES, keep=[S.LABEL]), S.FEATURES)[:top_n]
    out = []
    for k in range(1, max_k + 1):
        subsets = list(itertools.combinations(order, k))
        accs = M.run_concurrently([_holdout_accuracy(rows, [f for f in S.FEATURES if f not in s]) for s in subsets], M.fits_at_once(rows))
        out += [(k, list(s), a, a < threshold) for s, a in zip(subsets, accs)]
        if any(a < threshold for a in accs):
            break
    breaking = min((k for k, _, _, b in out if b), default=None)
    return spark.createDataFrame(
        [(k, s, a, b, breaking) for k, s, a, b in out],
        "k int, removed array<string>, accuracy double, below boolean, smallest_breaking_k int",
    )


# --- grid and random searches ----------------------------------------------


def grid_search_tree(spark: SparkSession, tables: str) -> DataFrame:
    """All 192 tree settings (criterion x depth x leaf x feature sampling) by
    stratified 5-fold accuracy. One deep tree per fold serves all depths."""
    rows = with_folds(spark, tables, 5, 1)
    data = M.fit_table(M.assemble(rows, S.FEATURES, keep=[S.KEY, S.LABEL, "fold"]))
    criteria, depths, leaves, sampling = ["gini", "entropy"], [3, 5, 8, 12, 16, 20, 25, 30], [1, 2, 5, 10], ["all", "sqrt", "log2"]
    grown = list(itertools.product(criteria, leaves, sampling))
    folder = scratch_dir(spark, f"trees-{uuid.uuid4().hex[:12]}")

    def task(number: int, fold: int):
        criterion, leaf, features = grown[number]

        def run() -> dict[int, float]:
            model = M.tree(max(depths), leaf, criterion, features).fit(data.filter(F.col("fold") != fold))
            return M.accuracy_by_depth(model, data.filter(F.col("fold") == fold), depths, f"{folder}/{number}-{fold}")

        return run

    found = M.run_concurrently([task(i, f) for i in range(len(grown)) for f in range(5)], M.fits_at_once(data))
    data.unpersist()
    mean = {(*g, d): sum(a[d] for a in found[5 * i : 5 * i + 5]) / 5 for i, g in enumerate(grown) for d in depths}
    grid = list(itertools.product(criteria, depths, leaves, sampling))
    scores = [mean[c, leaf, mf, d] for c, d, leaf, mf in grid]
    best = scores.index(max(scores))
    out = [(*setting, score, i == best) for i, (setting, score) in enumerate(zip(grid, scores))]
    return spark.createDataFrame(out, "criterion string, max_depth int, min_leaf int, max_features string, accuracy_mean double, is_best boolean")


def tune_forest_grid(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """24 weighted forests (trees x depth x leaf, weight 8 for malicious) by
    stratified 5-fold recall of the malicious class; the best is refitted on all rows and saved.
    One large forest per leaf size and fold serves all numbers of trees and depths."""
    rows = with_folds(spark, tables, 5, 42).withColumn("weight", malicious_weight(8.0))
    data = M.fit_table(M.assemble(rows, S.FEATURES, keep=[S.KEY, S.LABEL, "fold", "weight"]))
    trees, depths, leaves = [50, 100, 200], [4, 8, 12, 16], [5, 15]
    grid = list(itertools.product(trees, depths, leaves))
    folder = scratch_dir(spark, f"forests-{uuid.uuid4().hex[:12]}")

    def task(leaf: int, fold: int):
        def run() -> dict[tuple[int, int], float]:
            model = M.forest(max(trees), max(depths), leaf, "sqrt", weight_col="weight").fit(data.filter(F.col("fold") != fold))
            found = confusion_by_size(model, data.filter(F.col("fold") == fold), list(itertools.product(trees, depths)), f"{folder}/{leaf}-{fold}")
            return {size: c["tp"] / max(1, c["tp"] + c["fn"]) for size, c in found.items()}

        return run

    found = M.run_concurrently([task(leaf, f) for leaf in leaves for f in range(5)], M.fits_at_once(data))
    recall = [sum(r[t, d] for r in found[5 * leaves.index(leaf) :][:5]) / 5 for t, d, leaf in grid]
    best = min(range(len(grid)), key=lambda i: (-recall[i], *grid[i]))
    t, d, leaf = grid[best]
    refit = M.forest(t, d, leaf, "sqrt", weight_col="weight").fit(data)
    refit.write().overwrite().save(model_path or scratch_dir(spark, f"forest-{uuid.uuid4().hex[:12]}"))
    out = [(*setting, recall[i], i == best) for i, setting in enumerate(grid)]
    return spark.createDataFrame(out, "trees int, max_depth int, min_leaf int, recall_mean double, is_best boolean")


FOREST_SPACE = {
    "trees": [50, 100, 200, 300],
    "max_depth": [4, 8, 12, 16, 20, 30],
    "min_leaf": [1, 2, 4],
    "max_features": ["sqrt", "log2", "all"],
    "criterion": ["gini", "entropy"],
}


def random_search(spark: SparkSession, tables: str, n_iter: int = 20, seed: int = 42) -> DataFrame:
    """A seeded sample of ``n_iter`` settings from the 432-setting forest grid
    and the default forest, by stratified 5-fold accuracy; reports the gain of
    each over the default and refits the best on all rows. Settings that differ
    in trees and depth alone share one large forest per fold."""
    grid = list(itertools.product(*FOREST_SPACE.values()))
    picks = sorted(range(len(grid)), key=lambda i: (hash_rank(seed, i), i))[:n_iter]
    rows = with_folds(spark, tables, 5, 1)
    data = M.fit_table(M.assemble(rows, S.FEATURES, keep=[S.KEY, S.LABEL, "fold"]))
    cands = {"default": (100, 10, 1, "sqrt", "gini")}
    cands.update({f"setting_{i}": grid[i] for i in picks})

    def est(t, d, leaf, mf, crit):
        return lambda: M.forest(t, d, leaf, mf).setImpurity(crit)

    grown: dict[tuple, list[tuple[int, int]]] = {}
    for trees, depth, *kind in cands.values():
        grown.setdefault(tuple(kind), []).append((trees, depth))
    folder = scratch_dir(spark, f"forests-{uuid.uuid4().hex[:12]}")

    def task(number: int, kind: tuple, fold: int):
        def run() -> dict[tuple, float]:
            sizes = grown[kind]
            model = est(max(t for t, _ in sizes), max(d for _, d in sizes), *kind)().fit(data.filter(F.col("fold") != fold))
            found = confusion_by_size(model, data.filter(F.col("fold") == fold), sizes, f"{folder}/{number}-{fold}")
            return {(*size, *kind): f1_and_accuracy(c)[1] for size, c in found.items()}

        return run

    found = M.run_concurrently([task(i, kind, f) for i, kind in enumerate(grown) for f in range(5)], M.fits_at_once(data))
    accuracy = {name: sum(part.get(p, 0.0) for part in found) / 5 for name, p in cands.items()}
    base = accuracy["default"]
    best = max((n for n in cands if n != "default"), key=lambda n: (accuracy[n], -picks.index(int(n.split("_")[1]))))
    est(*cands[best])().fit(data)
    out = [(n, *cands[n], accuracy[n], accuracy[n] - base, n == best) for n in cands]
    return spark.createDataFrame(
        out, "setting string, trees int, max_depth int, min_leaf int, max_features string, criterion string, accuracy_mean double, gain double, is_best boolean"
    )


def hash_rank(seed: int, i: int) -> str:
    import hashlib

    return hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:8]


FAMILY_SPACE = {
    "gradient_boosting": {"rate": Range(0.03, 0.3, log=True), "depth": Range(2, 5, whole=True), "subsample": Range(0.5, 1.0)},
    "random_forest": {"trees": Range(20, 60, whole=True), "max_depth": Range(5, 14, whole=True), "min_leaf": Range(1, 10, whole=True)},
    "decision_tree": {"min_leaf": Range(1, 20, whole=True)},
    "logistic_regression": {"C": Range(0.01, 10.0, log=True)},
}
# One fit of these families is scored at each of several sizes.
FAMILY_SIZES = {"gradient_boosting": ("rounds", [10, 15, 20, 25, 30, 40]), "decision_tree": ("max_depth", [3, 4, 5, 6, 8, 10, 14])}
ROWS_PER_PARTITION = 50_000
# Fits on small tables wait for Spark's scheduler more than they compute.
SMALL_FITS = 16


def family_estimator(family: str, p: dict, n_train: int):
    """An unfitted model of one family with these settings."""
    if family == "decision_tree":
        return M.tree(p["max_depth"], p["min_leaf"])
    if family == "random_forest":
        return M.forest(p["trees"], p["max_depth"], p["min_leaf"])
    if family == "gradient_boosting":
        return M.boosted(p["rounds"], p["rate"], p["depth"], p["subsample"])
    scaler = StandardScaler(inputCol="features", outputCol="z", withMean=True, withStd=True)
    return Pipeline(stages=[scaler, M.logistic(n_train, p["C"]).setMaxIter(50).setFeaturesCol("z")])


def family_search(
    spark: SparkSession, tables: str, trials: int = 60, at_once: int = 4, k: int = 10, seed: int = 42, model_path: str | None = None
) -> DataFrame:
    """``trials`` settings of (model family, its parameters) by stratified ``k``-fold
    F1 of the malicious class, chosen by a search that learns from those before.

    A fit gives one trial for each of its family's ``FAMILY_SIZES``. The best
    trial is fitted again on all rows and saved, to ``model_path`` if it is given.
    """
    folder = scratch_dir(spark, f"families-{uuid.uuid4().hex[:12]}")
    rows = M.assemble(M.log1p_columns(with_folds(spark, tables, k, 1), S.FEATURES), S.FEATURES, keep=[S.KEY, S.LABEL, "fold"])
    rows = materialize(rows)
    n = rows.count()
    # Small tables are fitted in one task each: the folds keep the cores busy.
    data = rows.coalesce(max(1, n // ROWS_PER_PARTITION)).cache()
    parallel = SMALL_FITS if n < ROWS_PER_PARTITION else M.PARALLEL_FITS
    search = ParzenSearch(FAMILY_SPACE, seed, random_first=8)

    def task(number: int, family: str, p: dict, fold: int):
        def run() -> dict:
            name, sizes = FAMILY_SIZES.get(family, (None, [None]))
            model = family_estimator(family, p | {name: sizes[-1]}, n * (k - 1) // k).fit(data.filter(F.col("fold") != fold))
            held_out, path = data.filter(F.col("fold") == fold), f"{folder}/{number}-{fold}"
            if family == "gradient_boosting":
                return {size: counts for (size, _), counts in confusion_by_rounds(model, held_out, sizes, path).items()}
            return M.confusion_by_depth(model, held_out, sizes, path) if name else {None: confusion(M.scored(model, held_out))}

        return run

    done: list[tuple[str, dict, float, float]] = []
    number = 0
    while len(done) < trials:
        # The longest fits go first.
        asked = sorted(search.suggest(at_once), key=lambda a: list(FAMILY_SPACE).index(a[0]))
        settings = [search.settings(*a) for a in asked]
        found = M.run_concurrently([task(number + i, family, p, f) for i, ((family, _), p) in enumerate(zip(asked, settings)) for f in range(k)], parallel)
        for i, ((family, units), p) in enumerate(zip(asked, settings)):
            folds = found[i * k : (i + 1) * k]
            scores = {size: [f1_and_accuracy(f[size]) for f in folds] for size in folds[0]}
            own = [(family, p | ({FAMILY_SIZES[family][0]: size} if size else {}), *(sum(x) / k for x in zip(*s))) for size, s in scores.items()]
            search.tell(family, units, max(x[2] for x in own))
            done += own
        number += at_once
    best = max(range(len(done)), key=lambda t: (done[t][2], -t))
    chosen = family_estimator(*done[best][:2], n).fit(data)
    chosen.write().overwrite().save(model_path or f"{folder}/best")
    data.unpersist()
    out = [(t, family, json.dumps(p), f1, accuracy, t == best) for t, (family, p, f1, accuracy) in enumerate(done)]
    return spark.createDataFrame(out, "trial int, family string, params string, f1_mean double, accuracy_mean double, is_best boolean")


def confusion(scored: DataFrame) -> dict[str, int]:
    said, true = F.col("prediction") == 1, F.col(S.LABEL) == 1
    kinds = {"tp": said & true, "fp": said & ~true, "fn": ~said & true, "tn": ~said & ~true}
    return scored.agg(*[F.count_if(test).alias(name) for name, test in kinds.items()]).first().asDict()


def f1_and_accuracy(c: dict[str, int]) -> tuple[float, float]:
    """Both are 0 where they are undefined."""
    return 2 * c["tp"] / max(1, 2 * c["tp"] + c["fp"] + c["fn"]), (c["tp"] + c["tn"]) / max(1, sum(c.values()))


# --- cost-sensitive tuning -----------------------------------------------------


THRESHOLDS = tuple(round(0.1 + 0.05 * i, 2) for i in range(9))
COST_SPACE = {"boosted": {"rate": Range(0.03, 0.3, log=True), "depth": Range(2, 5, whole=True), "weight": Range(1.0, 10.0)}}
COST_ROUNDS = [20, 40, 60]
# Settings whose trees grow together, before the search learns from them.
COST_FITS_AT_ONCE = 16


def f_beta(c: dict[str, int], beta: float) -> tuple[float, float, float]:
    """Precision, recall and F-beta; each is 0 where it is undefined."""
    weighed = (1 + beta**2) * c["tp"]
    return c["tp"] / max(1, c["tp"] + c["fp"]), c["tp"] / max(1, c["tp"] + c["fn"]), weighed / max(1, weighed + beta**2 * c["fn"] + c["fp"])


def cost_sensitive_tuning(
    spark: SparkSession, tables: str, fits: int = 48, beta: float = 3.0, seed: int = 42, model_path: str | None = None
) -> DataFrame:
    """Boosted trees, malicious-class weight (1-10) and decision threshold
    (0.1-0.5) chosen by F-beta on a validation split; test rows are used only
    for the final report.

    Each of the ``fits`` settings comes from a search that learns from those
    before, and is scored at every ``COST_ROUNDS`` and ``THRESHOLDS``. The chosen
    settings are fitted again, and the model and its threshold are saved together.
    """
    rows = prepare.zero_filled(labelled_samples(spark, tables).select(S.KEY, *S.FEATURES, S.LABEL)).withColumn("_u", hash_unit(S.KEY, seed))
    train, valid, test = range(3)
    data = M.fit_table(rows.withColumn("part", F.when(F.col("_u") < 0.6, train).when(F.col("_u") < 0.8, valid).otherwise(test)).drop("_u"))
    binned = boosting.binned_rows(data, S.FEATURES, "part", learned=[train])
    folder = model_path or scratch_dir(spark, f"cost-model-{uuid.uuid4().hex[:12]}")

    search = ParzenSearch(COST_SPACE, seed)
    best: tuple[float, dict, int, float] | None = None
    for first in range(0, fits, COST_FITS_AT_ONCE):
        asked = search.suggest(min(COST_FITS_AT_ONCE, fits - first))
        settings = [search.settings(*a) for a in asked]
        models = boosting.grow(binned, [boosting.Boosting(frozenset([train]), COST_ROUNDS[-1], subsample=0.8, **p) for p in settings])
        found = boosting.judge(binned, models, [frozenset([valid])] * len(models), COST_ROUNDS, THRESHOLDS)
        for (family, units), p, cases in zip(asked, settings, found):
            scores = {case: f_beta(c, beta)[2] for case, c in cases.items()}
            top = max(scores, key=scores.get)
            search.tell(family, units, scores[top])
            if best is None or scores[top] > best[0]:
                best = scores[top], p, *top
    binned.unpersist()
    _, p, rounds, threshold = best
    # The reported scores are those of the model that is saved.
    vectors = M.assemble(data, S.FEATURES, keep=[S.KEY, S.LABEL, "part"])
    weight = F.when(F.col(S.LABEL) == 1, F.lit(p["weight"])).otherwise(F.lit(1.0))
    model = M.boosted(rounds, p["rate"], p["depth"], 0.8, "all", weight_col="weight").fit(vectors.filter(F.col("part") == train).withColumn("weight", weight))
    checked, tested = (
        confusion_by_rounds(model, vectors.filter(F.col("part") == part), [rounds], f"{folder}/model", thresholds=(threshold,))[rounds, threshold]
        for part in (valid, test)
    )
    data.unpersist()
    spark.createDataFrame([(threshold, p["weight"])], "threshold double, positive_weight double").write.mode("overwrite").parquet(f"{folder}/threshold")
    return spark.createDataFrame(
        [(p["weight"], threshold, f_beta(checked, beta)[2], *f_beta(tested, beta))],
        "positive_weight double, threshold double, valid_f_beta double, test_precision double, test_recall double, test_f_beta double",
    )


# --- single-feature power: 400 logistic models as grouped Newton steps ------


def single_feature_power(spark: SparkSession, tables: str, k: int = 10, C: float = 1.0, iterations: int = 25) -> DataFrame:
    """One standardised logistic regression (L2, C = 1) per feature, scored by
    stratified 10-fold cross-validation; ranked by mean F1 of the malicious class.

    All features x folds models are fitted together: every Newton step is one
    grouped aggregate of gradients and Hessians, with the current coefficients
    (one row per model) broadcast. Models are fitted on counts of equal values,
    so their table grows with the distinct values of a feature, not with the rows.
    """
    rows = with_folds(spark, tables, k, 1)
    long = to_long(rows, S.FEATURES, [S.LABEL, "fold"]).withColumnRenamed("value", "x")
    long = long.groupBy("feature", "x", S.LABEL, "fold").agg(F.count(F.lit(1)).alias("n")).cache()
    # Each row trains the k - 1 models whose held-out fold is not its own.
    others = F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda m: m != F.col("fold"))
    train = long.select("feature", "x", S.LABEL, "n", F.explode(others).alias("model_fold"))
    train = train.groupBy("feature", "x", S.LABEL, "model_fold").agg(F.sum("n").alias("n")).cache()
    mean = train.groupBy("feature", "model_fold").agg((F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("mu"))
    off = F.col("x") - F.col("mu")
    st = train.join(F.broadcast(mean), ["feature", "model_fold"]).groupBy("feature", "model_fold").agg(
        F.first("mu").alias("mu"), F.sqrt(F.sum(F.col("n") * off * off) / F.sum("n")).alias("sd")
    )
    st = st.withColumn("sd", F.when((F.col("sd") == 0) | F.col("sd").isNull(), F.lit(1.0)).otherwise(F.col("sd"))).cache()
    z = (F.col("x") - F.col("mu")) / F.col("sd")
    params = {(r["feature"], r["model_fold"]): (0.0, 0.0) for r in st.select("feature", "model_fold").collect()}
    tz = train.join(F.broadcast(st), ["feature", "model_fold"]).select("feature", "model_fold", "n", z.alias("z"), F.col(S.LABEL).cast("double").alias("y")).cache()
    for _ in range(iterations):
        pt = spark.createDataFrame([(f, m, b, w) for (f, m), (b, w) in params.items()], "feature string, model_fold int, b double, w double")
        p = 1 / (1 + F.exp(-(F.col("b") + F.col("w") * F.col("z"))))
        q, miss = F.col("n") * p * (1 - p), F.col("n") * (p - F.col("y"))
        agg = tz.join(F.broadcast(pt), ["feature", "model_fold"]).groupBy("feature", "model_fold").agg(
            F.sum(miss).alias("gb"), F.sum(miss * F.col("z")).alias("gw"),
            F.sum(q).alias("hbb"), F.sum(q * F.col("z")).alias("hbw"), F.sum(q * F.col("z") * F.col("z")).alias("hww"),
        ).collect()
        moved = 0.0
        for r in agg:
            key = (r["feature"], r["model_fold"])
            b, w = params[key]
            gb, gw = r["gb"], r["gw"] + w / C
            hbb, hbw, hww = r["hbb"] + 1e-12, r["hbw"], r["hww"] + 1.0 / C
            det = hbb * hww - hbw * hbw
            if det <= 0:
                continue
            db = (hww * gb - hbw * gw) / det
            dw = (hbb * gw - hbw * gb) / det
            params[key] = (b - db, w - dw)
            moved = max(moved, abs(db), abs(dw))
        if moved < 1e-9:
            break
    pt = spark.createDataFrame([(f, m, b, w) for (f, m), (b, w) in params.items()], "feature string, model_fold int, b double, w double")
    fitted = st.join(pt, ["feature", "model_fold"]).withColumnRenamed("model_fold", "fold")
    # One row per (feature, fold) model.
    test = long.join(F.broadcast(fitted), ["feature", "fold"])
    score = 1 / (1 + F.exp(-(F.col("b") + F.col("w") * (F.col("x") - F.col("mu")) / F.col("sd"))))
    s = test.select("feature", "fold", S.LABEL, "n", (score >= 0.5).cast("long").alias("prediction"))
    m = fold_metrics(s, ["feature", "fold"], "n").groupBy("feature").agg(
        F.avg("accuracy").alias("accuracy"), F.avg("recall").alias("recall"), F.avg("f1").alias("f1")
    )
    order = Window.orderBy(F.col("f1").desc(), F.col("feature"))
    # A window over one row per feature.
    return m.select("feature", "accuracy", "recall", "f1", F.row_number().over(order).cast("int").alias("rank"))


# --- engineered features study -----------------------------------------------


def engineered_feature_study(spark: SparkSession, tables: str) -> DataFrame:
    """Boosted trees on the raw features against boosted trees on raw plus
    engineered (composite, ratio, flag, density) features after variance and
    correlation selection; holdout accuracy, recall and F1 of each set."""
    base = _rows(spark, tables)
    eng = transform.engineered_features(base)
    rows = split.holdout_split(base.join(eng, S.KEY), 0.2, 42).cache()
    eng_cols = [c for c in eng.columns if c != S.KEY]
    train = rows.filter(F.col("split") == "train")
    from docrisk.operators.select import selection_job

    cand = [*S.FEATURES, *eng_cols]
    sel = selection_job(train.select(S.KEY, S.LABEL, *cand), cand).filter("kept").collect()
    chosen = [r["feature"] for r in sel]
    out = []
    for name, feats in (("raw", S.FEATURES), ("engineered_selected", chosen)):
        tr = M.assemble(train, feats, keep=[S.KEY, S.LABEL])
        te = M.assemble(rows.filter(F.col("split") == "test"), feats, keep=[S.KEY, S.LABEL])
        s = M.scored(M.boosted(50, 0.1, 3, 0.8, "all").fit(tr), te)
        m = fold_metrics(s.withColumn("fold", F.lit(0))).first()
        out.append((name, len(feats), m["accuracy"], m["recall"], m["f1"]))
    return spark.createDataFrame(out, "feature_set string, n_features int, accuracy double, recall double, f1 double")
