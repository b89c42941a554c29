"""Feature selectors.

Each selector returns a decision table with one row per candidate feature.
Every statistic is a single aggregate over the rows (or a lookup on the
per-feature moments); decisions are then taken on tables sized by the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docrisk import schema as S
from docrisk.operators.moments import complete_rows, feature_moments, label_correlation, pairwise_pearson
from docrisk.operators.shapes import running_totals, to_long, value_counts
from docrisk.session import materialize

# A value is common if more than one row in this many holds it.
COMMON = 1000


def _ordered(features: list[str]) -> DataFrame:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, pos int")


def drop_all_zero(rows: DataFrame, features: list[str] = S.FEATURES) -> DataFrame:
    """Features that are 0 in every row where they are non-null (a feature
    with only NULLs is not all zero)."""
    m = feature_moments(rows, features)
    all_zero = (F.col("n") > 0) & (F.col("zeros") == F.col("n"))
    return m.select("feature", all_zero.alias("all_zero"), (~all_zero).alias("kept"))


def drop_sparse(rows: DataFrame, caps: dict[str, float], max_zero: float = 0.99) -> DataFrame:
    """Zero share after capping at ``caps``: rows whose capped value is 0 over
    all rows (NULL counts in the denominator only); kept if <= ``max_zero``."""
    feats = list(caps)
    capped = rows.select(
        *[F.when(F.col(f) > F.lit(caps[f]), F.lit(caps[f])).otherwise(F.col(f).cast("double")).alias(f) for f in feats]
    )
    m = feature_moments(capped, feats)
    share = F.try_divide(F.col("zeros").cast("double"), F.col("rows"))
    return m.select("feature", share.alias("zero_share"), (F.coalesce(share, F.lit(0.0)) <= max_zero).alias("kept"))


def drop_constant(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values per column with NULL counted as one more value; constant
    when that is 1. Values are compared through their string form, so any type works."""
    as_text = rows.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = as_text.unpivot([], columns, "column", "value")
    distinct = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    out = distinct.groupBy("column").agg(
        (F.count("value") + F.max(F.col("value").isNull().cast("int"))).alias("n_distinct")
    )
    return out.select("column", F.col("n_distinct").cast("long"), (F.col("n_distinct") == 1).alias("constant"))


def variance_report(rows: DataFrame, features: list[str] = S.FEATURES) -> DataFrame:
    """Sample variance ascending, NULL first, ties by name; status 'zero' if
    NULL or <= 1e-9, 'low' if <= 1e-3, else 'ok'."""
    from pyspark.sql import Window

    m = feature_moments(rows, features).select("feature", F.col("var_samp").alias("variance"))
    status = (
        F.when(F.col("variance").isNull() | (F.col("variance") <= 1e-9), "zero")
        .when(F.col("variance") <= 1e-3, "low")
        .otherwise("ok")
    )
    # Variances equal in exact arithmetic can differ in the last bits; ranking on
    # 12 significant digits lets such ties fall to the feature name.
    v = F.col("variance")
    exponent = F.when(v > 0, F.floor(F.log10(v)))
    digits = F.when(v > 0, F.rint(v / F.pow(F.lit(10.0), exponent - 11))).otherwise(v)
    # A window over one row per feature (the report itself), not over data rows.
    order = Window.orderBy(v.isNotNull(), exponent.asc_nulls_first(), digits, F.col("feature"))
    return m.select("feature", "variance", status.alias("status"), F.row_number().over(order).alias("rank"))


def variance_filter(rows: DataFrame, features: list[str] = S.FEATURES, threshold: float = 0.01) -> DataFrame:
    """Population variance over non-null values; kept if > threshold (NULL is not kept)."""
    m = feature_moments(rows, features)
    return m.select("feature", F.col("var_pop").alias("variance"), F.coalesce(F.col("var_pop") > threshold, F.lit(False)).alias("kept"))


def _modes(rows: DataFrame, features: list[str], by: list[str]) -> DataFrame:
    """Per (by..., feature) over non-null values: the mode (ties to the smallest
    value), its rows, non-null rows and positives among all and mode rows."""
    long = to_long(rows, features, by + ([S.LABEL] if S.LABEL not in by else [])).filter(F.col("value").isNotNull())
    counts = long.groupBy(*by, "feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(S.LABEL) == 1).alias("pos")
    )
    return counts.groupBy(*by, "feature").agg(
        F.max(F.struct(F.col("n"), (-F.col("value")).alias("neg"), F.col("pos"))).alias("_m"),
        F.sum("n").alias("nonnull"),
        F.sum("pos").alias("pos_all"),
        F.count(F.lit(1)).alias("distinct"),
    ).select(
        *by,
        "feature",
        (-F.col("_m.neg")).alias("mode"),
        F.col("_m.n").alias("mode_n"),
        F.col("_m.pos").alias("mode_pos"),
        "nonnull",
        "pos_all",
        "distinct",
    )


def rare_signal_filter(
    rows: DataFrame,
    features: list[str] = S.FEATURES,
    majority: float = 0.99,
    skew: float = 0.6,
    min_minority: int = 10,
) -> DataFrame:
    """For near-constant features (mode share >= ``majority``): drop if fewer
    than ``min_minority`` rows hold another value, keep if their positive rate
    is >= ``skew``, else drop. Reports lift over the overall positive share."""
    modes = _modes(rows, features, [])
    base = rows.agg(F.avg((F.col(S.LABEL) == 1).cast("double"))).first()[0]
    minority = F.col("nonnull") - F.col("mode_n")
    rate = F.try_divide((F.col("pos_all") - F.col("mode_pos")).cast("double"), minority)
    out = modes.select(
        "feature",
        "mode",
        F.try_divide(F.col("mode_n").cast("double"), F.col("nonnull")).alias("mode_share"),
        minority.alias("minority"),
        rate.alias("minority_pos_rate"),
    ).filter(F.col("mode_share") >= majority)
    return out.select(
        "*",
        F.try_divide(F.col("minority_pos_rate"), F.lit(base)).alias("lift"),
        F.when(F.col("minority") < min_minority, "drop_too_few")
        .when(F.col("minority_pos_rate") >= skew, "keep")
        .otherwise("drop_weak")
        .alias("decision"),
    )


def class_constant_filter(rows: DataFrame, features: list[str] = S.FEATURES, threshold: float = 0.999) -> DataFrame:
    """Mode share per class over non-null values; dropped when both exceed the
    threshold. With a class missing nothing is dropped and its share is NULL."""
    modes = _modes(rows, features, [S.LABEL])
    share = F.try_divide(F.col("mode_n").cast("double"), F.col("nonnull"))
    per = modes.groupBy("feature").agg(
        F.max(F.when(F.col(S.LABEL) == 0, share)).alias("share_benign"),
        F.max(F.when(F.col(S.LABEL) == 1, share)).alias("share_malicious"),
        F.max(F.when(F.col(S.LABEL) == 0, F.col("mode"))).alias("m0"),
        F.max(F.when(F.col(S.LABEL) == 1, F.col("mode"))).alias("m1"),
    )
    every = _ordered(features).select("feature")
    out = every.join(per, "feature", "left")
    return out.select(
        "feature",
        "share_benign",
        "share_malicious",
        F.coalesce(F.col("m0") != F.col("m1"), F.lit(False)).alias("modes_differ"),
        F.coalesce((F.col("share_benign") > threshold) & (F.col("share_malicious") > threshold), F.lit(False)).alias("dropped"),
    )


def correlated_decisions(pairs: DataFrame, features: list[str], threshold: float = 0.9) -> DataFrame:
    """Given Pearson pairs (a, b, r), feature j is dropped if abs(r) > threshold
    with any earlier feature, dropped or not; ``because_of`` is the earliest."""
    pos = _ordered(features)
    p = (
        pairs.join(pos.withColumnRenamed("feature", "a").withColumnRenamed("pos", "pa"), "a")
        .join(pos.withColumnRenamed("feature", "b").withColumnRenamed("pos", "pb"), "b")
        .filter((F.col("pa") < F.col("pb")) & (F.abs(F.col("r")) > threshold))
    )
    first = p.groupBy(F.col("b").alias("feature")).agg(F.min_by("a", "pa").alias("because_of"))
    return pos.join(first, "feature", "left").select(
        "feature", F.col("because_of").isNotNull().alias("dropped"), "because_of", "pos"
    )


def drop_correlated(rows: DataFrame, features: list[str] = S.FEATURES, threshold: float = 0.9) -> DataFrame:
    """Pearson over complete rows; see ``correlated_decisions``."""
    pairs = pairwise_pearson(complete_rows(rows, features), features)
    return correlated_decisions(pairs, features, threshold).drop("pos")


def mid_ranks(rows: DataFrame, features: list[str]) -> DataFrame:
    """Every value replaced by its mid-rank in its column: equal values get the
    mean of their places, counted from 1. Rows come without NULLs, in any order.

    Ranks come from value counts and their running totals. Values that many rows
    share, at most ``COMMON`` in a column, are looked up in every task; the rest
    are joined by value, of which none is frequent.
    """
    numbered = materialize(rows.select(F.monotonically_increasing_id().alias("_row"), *features))
    long = to_long(numbered, features, ["_row"])
    counts = running_totals(value_counts(long), ["feature"], "value", ["n"])
    ranks = materialize(counts.select("feature", "value", "n", (F.col("n_cum") - (F.col("n") - 1) / 2).alias("rank")))
    many = F.col("n") * COMMON > numbered.count()
    found = long.join(F.broadcast(ranks.filter(many).drop("n")), ["feature", "value"], "left")
    rare = found.filter(F.col("rank").isNull()).drop("rank").join(ranks.filter(~many).drop("n"), ["feature", "value"])
    whole = found.filter(F.col("rank").isNotNull()).unionByName(rare)
    return whole.groupBy("_row").agg(*[F.max(F.when(F.col("feature") == f, F.col("rank"))).alias(f) for f in features]).drop("_row")


def spearman_pairs(rows: DataFrame, features: list[str]) -> DataFrame:
    """Spearman rank correlation (ties get mid-ranks) for every ordered pair,
    NULL for a constant column."""
    return pairwise_pearson(materialize(mid_ranks(rows, features)), features)


def drop_rank_correlated(rows: DataFrame, features: list[str] = S.FEATURES, threshold: float = 0.9) -> DataFrame:
    pairs = spearman_pairs(complete_rows(rows, features), features)
    return correlated_decisions(pairs, features, threshold).drop("pos")


def drop_weak_target(rows: DataFrame, features: list[str] = S.FEATURES, min_corr: float = 0.05) -> DataFrame:
    """r with the label over non-null rows; kept if undefined or abs(r) >= min_corr."""
    r = label_correlation(rows, features, S.LABEL)
    return r.select("feature", "r", (F.col("r").isNull() | (F.abs("r") >= min_corr)).alias("kept"))


def selection_job(
    rows: DataFrame,
    features: list[str] = S.FEATURES,
    min_variance: float = 0.01,
    max_corr: float = 0.9,
    min_target_corr: float = 0.05,
) -> DataFrame:
    """Variance filter, then correlation filter, then weak-target filter, each on
    the survivors of the last; label and key are never candidates. Rows with any
    NULL feature are dropped first. Returns (feature, stage, kept)."""
    full = complete_rows(rows, features).cache()
    var = {r["feature"]: r["variance"] for r in feature_moments(full, features).select("feature", F.col("var_pop").alias("variance")).collect()}
    step1 = [f for f in features if var.get(f) is not None and var[f] > min_variance]
    stage = {f: "variance" for f in features if f not in step1}
    step2 = step1
    if len(step1) > 1:
        dec = correlated_decisions(pairwise_pearson(full, step1), step1, max_corr).collect()
        dropped = {r["feature"] for r in dec if r["dropped"]}
        stage.update({f: "correlated" for f in dropped})
        step2 = [f for f in step1 if f not in dropped]
    if step2:
        weak = drop_weak_target(full, step2, min_target_corr).collect()
        stage.update({r["feature"]: "weak_target" for r in weak if not r["kept"]})
    full.unpersist()
    spark = rows.sparkSession
    return spark.createDataFrame(
        [(f, stage.get(f), f not in stage) for f in features], "feature string, stage string, kept boolean"
    )
