"""Evaluation of scored rows: confusion counts, reports, curves, sweeps, slices, drift.

Every function takes a table with ``label`` and ``score`` (and usually a
``model_name`` grouping column). Confusion counts are conditional counts in
one grouped aggregate; curves use exact running totals over the distinct
scores of each model, never a window over all rows of a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docrisk import schema as S
from docrisk.functions.columns import safe_ratio
from docrisk.operators.shapes import running_totals


def latest_scores(scores: DataFrame, samples: DataFrame, key: str = S.KEY) -> DataFrame:
    """For each (sample, model) the latest score (ties: larger score id), NULL
    scores dropped, with the sample's label attached and NULL labels dropped.

    The latest pick is a max over a struct: a partial aggregate, so a sample
    scored many times is reduced map-side before the shuffle.
    """
    latest = scores.groupBy(key, "model_name").agg(
        F.max(F.struct("scored_at", "score_id", "score")).alias("_l")
    ).select(key, "model_name", F.col("_l.scored_at").alias("scored_at"), F.col("_l.score").alias("score"))
    labels = samples.select(key, S.LABEL).dropDuplicates([key])
    return latest.filter(F.col("score").isNotNull()).join(labels, key).filter(F.col(S.LABEL).isNotNull())


def _counts(threshold: float):
    pred = F.col("score") >= threshold
    pos = F.col(S.LABEL) == 1
    return [
        F.count_if(~pred & ~pos).alias("tn"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(pred & pos).alias("tp"),
    ]


def confusion(scored: DataFrame, by: list[str] | None = None, threshold: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp per group at ``score >= threshold``."""
    by = by if by is not None else ["model_name"]
    return scored.groupBy(*by).agg(*_counts(threshold))


def confusion_metrics(scored: DataFrame, beta: float = 3.0, threshold: float = 0.5, by: list[str] | None = None) -> DataFrame:
    """Counts, precision, recall and F-beta; a zero denominator gives NULL."""
    c = confusion(scored, by, threshold)
    p = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    b2 = beta * beta
    fb = F.try_divide((1 + b2) * p * r, b2 * p + r)
    return c.select(*c.columns, p.alias("precision"), r.alias("recall"), fb.alias("f_beta"))


def headline_metrics(scored: DataFrame, threshold: float = 0.5, by: list[str] | None = None) -> DataFrame:
    """Counts, accuracy, precision, recall, specificity, miss rate and F1; NULL on zero denominators."""
    c = confusion(scored, by, threshold)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p = safe_ratio(tp, tp + fp)
    r = safe_ratio(tp, tp + fn)
    return c.select(
        *c.columns,
        safe_ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        p.alias("precision"),
        r.alias("recall"),
        safe_ratio(tn, tn + fp).alias("specificity"),
        safe_ratio(fn, tp + fn).alias("miss_rate"),
        F.try_divide(2 * p * r, p + r).alias("f1"),
    )


def classification_report(scored: DataFrame, threshold: float = 0.5, by: list[str] | None = None) -> DataFrame:
    """Per group: rows '0' and '1' (each class as the positive one), 'macro'
    and 'weighted' averages; zero denominators give 0.0."""
    by = by if by is not None else ["model_name"]
    c = confusion(scored, by, threshold)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))

    def z(x):
        return F.coalesce(x, F.lit(0.0))

    p1, r1 = z(safe_ratio(tp, tp + fp)), z(safe_ratio(tp, tp + fn))
    p0, r0 = z(safe_ratio(tn, tn + fn)), z(safe_ratio(tn, tn + fp))
    f1 = z(F.try_divide(2 * p1 * r1, p1 + r1))
    f0 = z(F.try_divide(2 * p0 * r0, p0 + r0))
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    rows = F.array(
        F.struct(F.lit("0").alias("row"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("row"), p1.alias("precision"), r1.alias("recall"), f1.alias("f1"), s1.alias("support")),
        F.struct(F.lit("macro").alias("row"), ((p0 + p1) / 2).alias("precision"), ((r0 + r1) / 2).alias("recall"), ((f0 + f1) / 2).alias("f1"), n.alias("support")),
        F.struct(
            F.lit("weighted").alias("row"),
            z(F.try_divide(p0 * s0 + p1 * s1, n)).alias("precision"),
            z(F.try_divide(r0 * s0 + r1 * s1, n)).alias("recall"),
            z(F.try_divide(f0 * s0 + f1 * s1, n)).alias("f1"),
            n.alias("support"),
        ),
    )
    return c.select(*by, F.inline(rows))


def _score_curve(scored: DataFrame, by: list[str]) -> DataFrame:
    """Per (group, distinct score): rows and positives at that score and the
    running totals of both over descending scores (score >= t)."""
    per = scored.groupBy(*by, "score").agg(
        F.count_if(F.col(S.LABEL) == 1).alias("pos"), F.count_if(F.col(S.LABEL) != 1).alias("neg")
    ).withColumn("_desc", -F.col("score"))
    cum = running_totals(per, by, "_desc", ["pos", "neg"])
    tot = per.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    # One row per group.
    return cum.join(F.broadcast(tot), by)


def roc_curve(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(group, threshold, fpr, tpr, auc) at every distinct score, plus a first
    row with threshold NULL at (0, 0); auc is the trapezoid area."""
    by = by if by is not None else ["model_name"]
    c = _score_curve(scored, by)
    fpr = safe_ratio(F.col("neg_cum"), F.col("N"))
    tpr = safe_ratio(F.col("pos_cum"), F.col("P"))
    fpr0 = safe_ratio(F.col("neg_cum") - F.col("neg"), F.col("N"))
    tpr0 = safe_ratio(F.col("pos_cum") - F.col("pos"), F.col("P"))
    pts = c.select(*by, F.col("score").alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"), ((fpr - fpr0) * (tpr + tpr0) / 2).alias("_area"))
    auc = pts.groupBy(*by).agg(F.sum("_area").alias("auc"))
    start = auc.select(*by, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"), "auc")
    return pts.drop("_area").join(auc, by).unionByName(start)


def precision_recall_curve(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(group, threshold, precision, recall, average_precision) at every distinct
    score; average precision sums recall steps times precision."""
    by = by if by is not None else ["model_name"]
    c = _score_curve(scored, by)
    prec = safe_ratio(F.col("pos_cum"), F.col("pos_cum") + F.col("neg_cum"))
    rec = safe_ratio(F.col("pos_cum"), F.col("P"))
    rec0 = safe_ratio(F.col("pos_cum") - F.col("pos"), F.col("P"))
    pts = c.select(*by, F.col("score").alias("threshold"), prec.alias("precision"), rec.alias("recall"), ((rec - rec0) * prec).alias("_ap"))
    ap = pts.groupBy(*by).agg(F.sum("_ap").alias("average_precision"))
    return pts.drop("_ap").join(ap, by)


SWEEP_THRESHOLDS = [0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1]


def paired_comparison(scored: DataFrame, threshold: float = 0.5, label: str = S.LABEL) -> DataFrame:
    """Every two models on the samples that both scored, one row per pair of names.

    Samples are first counted by their label and by which models scored and
    flagged them. There are few such patterns, and pairs are read from them.
    ``statistic`` is McNemar's, NULL if the two models are right on the same samples.
    """
    flags = F.array_sort(F.collect_list(F.struct(F.col("model_name").alias("model"), (F.col("score") >= threshold).alias("flag"))))
    patterns = scored.groupBy(S.KEY, label).agg(flags.alias("flags")).groupBy(label, "flags").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.flatten(F.transform("flags", lambda a, i: F.transform(F.slice("flags", i + 2, F.size("flags")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    p = patterns.select(label, "n", F.explode(pairs).alias("p"))
    bad = F.col(label) == 1
    a, b = F.col("p.a.flag") == bad, F.col("p.b.flag") == bad
    count = lambda test: F.sum(F.when(test, F.col("n")).otherwise(F.lit(0)))
    out = p.groupBy(F.col("p.a.model").alias("model_a"), F.col("p.b.model").alias("model_b")).agg(
        F.sum("n").alias("rows"), count(a & b).alias("both_right"), count(a & ~b).alias("only_a_right"), count(~a & b).alias("only_b_right"),
        count(~a & ~b).alias("both_wrong"), count(bad).alias("positives"), count(bad & a).alias("caught_a"), count(bad & b).alias("caught_b"),
    )
    gap, differ = F.col("only_a_right") - F.col("only_b_right"), F.col("only_a_right") + F.col("only_b_right")
    return out.withColumn("statistic", F.try_divide((gap * gap).cast("double"), differ))


def calibration(scored: DataFrame, bins: int = 10, label: str = S.LABEL) -> DataFrame:
    """Per model and range of scores, the mean score next to the share of malicious
    samples; ``gap`` is positive where the model overstates the danger."""
    score = F.col("score")
    number = sum((F.when(score >= k / bins, 1).otherwise(0) for k in range(1, bins)), F.lit(0))
    share = F.avg((F.col(label) == 1).cast("double"))
    return scored.filter(score.between(0, 1)).groupBy("model_name", number.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(score).alias("mean_score"), share.alias("malicious_share"), (F.avg(score) - share).alias("gap")
    )


def threshold_sweep(scored: DataFrame, thresholds: list[float] = SWEEP_THRESHOLDS, by: list[str] | None = None) -> DataFrame:
    """Confusion counts, precision (0.0 if nothing flagged), recall and F1 at each
    threshold; ``chosen`` marks the first threshold with the fewest misses."""
    by = by if by is not None else ["model_name"]
    aggs = []
    for i, t in enumerate(thresholds):
        pred = F.col("score") >= t
        pos = F.col(S.LABEL) == 1
        aggs.append(
            F.struct(
                F.lit(i).alias("pos_"),
                F.lit(float(t)).alias("threshold"),
                F.count_if(pred & pos).alias("tp"),
                F.count_if(pred & ~pos).alias("fp"),
                F.count_if(~pred & pos).alias("fn"),
                F.count_if(~pred & ~pos).alias("tn"),
            )
        )
    long = scored.groupBy(*by).agg(F.array(*aggs).alias("_s")).select(*by, F.inline("_s"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    p = F.coalesce(safe_ratio(tp, tp + fp), F.lit(0.0))
    r = safe_ratio(tp, tp + fn)
    f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    m = long.select("*", p.alias("precision"), r.alias("recall"), f1.alias("f1"))
    best = m.groupBy(*by).agg(F.min(F.struct("fn", "pos_")).alias("_b")).select(*by, F.col("_b.pos_").alias("_best"))
    return m.join(best, by).select(
        *by, "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1", (F.col("pos_") == F.col("_best")).alias("chosen")
    )


def slice_evaluation(scored: DataFrame, slices: dict[str, object], threshold: float = 0.5, by: list[str] | None = None) -> DataFrame:
    """Per group and named slice (a boolean column expression) with at least one
    row: rows, accuracy, positives and positives caught."""
    by = by if by is not None else ["model_name"]
    pred = F.col("score") >= threshold
    pos = F.col(S.LABEL) == 1
    correct = pred == pos
    aggs = []
    for name, cond in slices.items():
        aggs.append(
            F.struct(
                F.lit(name).alias("slice"),
                F.count_if(cond).alias("rows"),
                F.count_if(cond & correct).alias("_ok"),
                F.count_if(cond & pos).alias("positives"),
                F.count_if(cond & pos & pred).alias("caught"),
            )
        )
    long = scored.groupBy(*by).agg(F.array(*aggs).alias("_s")).select(*by, F.inline("_s"))
    return long.filter(F.col("rows") > 0).select(
        *by, "slice", "rows", safe_ratio(F.col("_ok"), F.col("rows")).alias("accuracy"), "positives", "caught"
    )


def monthly_drift(scored: DataFrame, month, threshold: float = 0.5, by: list[str] | None = None) -> DataFrame:
    """Per group and month: rows, flagged, flag rate, positives and recall (NULL without positives)."""
    by = by if by is not None else ["model_name"]
    pred = F.col("score") >= threshold
    pos = F.col(S.LABEL) == 1
    g = scored.withColumn("month", month).groupBy(*by, "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pred).alias("flagged"),
        F.count_if(pos).alias("positives"),
        F.count_if(pos & pred).alias("_caught"),
    )
    return g.select(
        *by, "month", "rows", "flagged", safe_ratio(F.col("flagged"), F.col("rows")).alias("flag_rate"), "positives",
        safe_ratio(F.col("_caught"), F.col("positives")).alias("recall"),
    )
