"""Feature engineering and fitted transforms.

Fitted statistics (caps, means, quartiles, bounds) are computed by one
aggregate, collected (they are sized by the schema) and applied as literals
in a single projection, which Catalyst folds and codegen keeps in one stage.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docrisk import schema as S
from docrisk.operators.moments import feature_moments
from docrisk.operators.shapes import quantiles, to_long


def _z(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def _guard(num, den):
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def engineered_features(df: DataFrame, key: str = S.KEY) -> DataFrame:
    """Composite counts, guarded ratios, presence flags and densities; NULL inputs count as 0."""
    js_total = _z("js_count") + _z("javascript_count")
    return df.select(
        key,
        (_z("openaction_count") + _z("aa_count") + _z("launch_count")).alias("auto_exec_triggers"),
        (_z("submitform_count") + _z("acroform_count") + _z("xfa_count")).alias("form_exploit_indicators"),
        js_total.alias("js_total"),
        (_z("endstream_count") - _z("stream_count")).alias("extra_endstream_count"),
        _guard(_z("name_obfuscations"), _z("object_count")).alias("obfuscation_rate"),
        _guard(js_total, _z("stream_count")).alias("js_per_stream"),
        F.when(_z("file_size") > 0, 1 - _z("text_length").cast("double") / _z("file_size").cast("double"))
        .otherwise(F.lit(0.0))
        .alias("non_text_content_ratio"),
        (_z("js_count") > 0).cast("int").alias("has_javascript"),
        (_z("openaction_count") > 0).cast("int").alias("has_openaction"),
        (_z("stream_count").cast("double") / (_z("object_count") + 1)).alias("stream_density"),
        (_z("js_count").cast("double") / (_z("object_count") + 1)).alias("js_density"),
        (F.coalesce(F.col("entropy_of_streams"), F.lit(0.0)) / (_z("file_size") + 1)).alias("entropy_density"),
    )


def wide_features(df: DataFrame, features: list[str] = S.FEATURES, max_above: float = 50.0) -> list[str]:
    """Features whose non-null maximum exceeds ``max_above``."""
    m = feature_moments(df, features).collect()
    return [f for f in features if any(r["feature"] == f and r["max"] is not None and r["max"] > max_above for r in m)]


def fit_caps(train: DataFrame, features: list[str] = S.FEATURES, q: float = 0.99) -> DataFrame:
    """Nearest-rank ``q`` quantile of each feature's non-null training values:
    (feature, cap, n); NULL cap and n = 0 for a feature with no values."""
    caps = quantiles(to_long(train, features, []), ["feature"], [q], "nearest").select("feature", F.col("value").alias("cap"), "n")
    spark = train.sparkSession
    every = spark.createDataFrame([(f,) for f in features], "feature string")
    return every.join(caps, "feature", "left").select(
        "feature", F.col("cap").cast("double"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def capped_log1p(x, cap: float):
    """log1p(min(x, cap)) keeping NULL as NULL (never the cap)."""
    x = x.cast("double")
    return F.log1p(F.when(x > F.lit(cap), F.lit(cap)).otherwise(x))


def winsorize_log1p(df: DataFrame, caps: dict[str, float], key: str = S.KEY) -> DataFrame:
    """Long (key, feature, value) of log1p(min(x, cap)) for the capped features."""
    feats = [f for f in caps if f in df.columns]
    wide = df.select(key, *[capped_log1p(F.col(f), caps[f]).alias(f) for f in feats])
    return wide.unpivot([key], feats, "feature", "value")


def standard_scale(df: DataFrame, train: DataFrame, features: list[str] = S.FEATURES, key: str = S.KEY) -> DataFrame:
    """Long (key, feature, value) of (x - mean) / population std of the training
    values, std 0 as 1; NULL stays NULL."""
    m = {r["feature"]: r for r in feature_moments(train, features).collect()}
    exprs = []
    for f in features:
        mu = m[f]["mean"]
        sd = m[f]["std_pop"]
        sd = 1.0 if not sd else sd
        exprs.append(((F.col(f).cast("double") - F.lit(mu)) / F.lit(sd)).alias(f))
    return df.select(key, *exprs).unpivot([key], features, "feature", "value")


def robust_scale(df: DataFrame, train: DataFrame, features: list[str] = S.FEATURES, key: str = S.KEY) -> DataFrame:
    """Long (key, feature, value) of (x - median) / IQR with interpolated
    training quartiles, IQR 0 as 1; NULL stays NULL."""
    q = quantiles(to_long(train, features, []), ["feature"], [0.25, 0.5, 0.75], "linear").collect()
    stats = {}
    for r in q:
        stats.setdefault(r["feature"], {})[r["q"]] = r["value"]
    exprs = []
    for f in features:
        s = stats.get(f, {})
        med = s.get(0.5)
        iqr = (s.get(0.75) - s.get(0.25)) if s else None
        iqr = 1.0 if not iqr else iqr
        exprs.append(((F.col(f).cast("double") - F.lit(med)) / F.lit(iqr)).alias(f))
    return df.select(key, *exprs).unpivot([key], features, "feature", "value")


def minmax_scale(df: DataFrame, features: list[str] = S.FEATURES, key: str = S.KEY, fit: DataFrame | None = None) -> DataFrame:
    """Long (key, feature, value) of (x - min) / (max - min) with bounds from
    ``fit`` (default: the rows themselves); a constant feature gives 0.0."""
    m = {r["feature"]: r for r in feature_moments(fit if fit is not None else df, features).collect()}
    exprs = []
    for f in features:
        lo, hi = m[f]["min"], m[f]["max"]
        if lo is None or hi == lo:
            e = F.when(F.col(f).isNotNull(), F.lit(0.0))
        else:
            e = (F.col(f).cast("double") - F.lit(lo)) / F.lit(hi - lo)
        exprs.append(e.alias(f))
    return df.select(key, *exprs).unpivot([key], features, "feature", "value")


def absent_columns(df: DataFrame, features: list[str]) -> list[str]:
    """The features that a table lacks, in order."""
    return [f for f in features if f not in df.columns]


def aligned(df: DataFrame, features: list[str]) -> dict[str, Column]:
    """Each feature by name as a double: 0 if the table lacks it, and for NULL and NaN."""
    lacking = set(absent_columns(df, features))
    return {f: F.lit(0.0) if f in lacking else F.coalesce(F.nanvl(F.col(f).cast("double"), F.lit(0.0)), F.lit(0.0)) for f in features}


def align_features(df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``features``, an array in the model's order."""
    return df.select(*keep, F.array(*aligned(df, features).values()).alias("features"))


def model_vector(df: DataFrame, spec: list[tuple[str, float | None]], key: str = S.KEY) -> DataFrame:
    """(key, features array<double>) of log1p(min(coalesce(x, 0), cap)) in the order of ``spec``;
    a feature whose cap is None is only logged."""
    vals = []
    for f, cap in spec:
        x = F.coalesce(F.col(f).cast("double"), F.lit(0.0))
        x = F.when(F.isnan(x), F.lit(0.0)).otherwise(x)
        vals.append(F.log1p(x if cap is None else F.when(x > F.lit(cap), F.lit(cap)).otherwise(x)))
    return df.select(key, F.array(*vals).alias("features"))


def covariance_matrix(df: DataFrame, features: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Means and population covariance of the features (a features x features
    matrix), summed by MLlib over mean-centred vectors."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    m = {r["feature"]: r for r in feature_moments(df, features).collect()}
    mu = np.array([m[f]["mean"] or 0.0 for f in features])
    sd = np.array([m[f]["std_pop"] or 0.0 for f in features])
    centred = df.select(*[(F.col(f).cast("double") - F.lit(float(x))).alias(f) for f, x in zip(features, mu)])
    vec = VectorAssembler(inputCols=features, outputCol="v").transform(centred).select("v")
    corr = np.nan_to_num(Correlation.corr(vec, "v", "pearson").first()[0].toArray(), nan=0.0)
    np.fill_diagonal(corr, 1.0)
    return mu, corr * np.outer(sd, sd)


def pca_project(df: DataFrame, features: list[str], k: int = 12, key: str = S.KEY) -> DataFrame:
    """Long (key, component, score, explained_ratio) of the centred projection
    onto the top ``k`` principal components (largest loading made positive).

    The covariance is a distributed sum; its eigen-decomposition is a
    features x features problem solved on the driver.
    """
    mu, cov = covariance_matrix(df, features)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    total = float(vals.sum()) if vals.sum() != 0 else 1.0
    comps = []
    for c in range(min(k, len(features))):
        v = vecs[:, c]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        score = None
        for f, w, m in zip(features, v, mu):
            term = (F.col(f).cast("double") - F.lit(float(m))) * F.lit(float(w))
            score = term if score is None else score + term
        comps.append(F.struct(F.lit(c + 1).alias("component"), score.alias("score"), F.lit(float(vals[c]) / total).alias("explained_ratio")))
    return df.select(key, F.inline(F.array(*comps)))
