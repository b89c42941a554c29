"""Jobs that evaluate the deployed models' scores against delivered labels.

The scored rows are the latest score of each (sample, model) pair, NULL
scores and NULL labels dropped. ``*_SQL`` constants state each result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docrisk import schema as S
from docrisk.functions.columns import utc_month
from docrisk.operators import metrics
from docrisk.operators.clean import zero_count
from docrisk.plans.datasets import samples
from docrisk.plans.sqlparts import SAMPLES_CTE, with_
from docrisk.sources.tables import read_scores

SCORED_CTE = (
    "scored AS (SELECT l.sample_id, l.model_name, l.scored_at, l.score, s.label FROM ("
    "SELECT sample_id, model_name, scored_at, score FROM model_scores "
    "QUALIFY row_number() OVER (PARTITION BY sample_id, model_name ORDER BY scored_at DESC, score_id DESC) = 1) l JOIN (SELECT DISTINCT sample_id, label FROM samples) s USING (sample_id) "
    "WHERE l.score IS NOT NULL AND s.label IS NOT NULL)"
)
SCORED = with_(SAMPLES_CTE, SCORED_CTE)

_COUNTS = (
    "count(*) FILTER (WHERE score < 0.5 AND label <> 1) AS tn, count(*) FILTER (WHERE score >= 0.5 AND label <> 1) AS fp, "
    "count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp"
)


def scored_rows(spark: SparkSession, tables: str, extra: list[str] | None = None) -> DataFrame:
    s = samples(spark, tables).select(S.KEY, S.LABEL, *(extra or []))
    scored = metrics.latest_scores(read_scores(spark, tables), s.select(S.KEY, S.LABEL))
    if extra:
        scored = scored.join(s.select(S.KEY, *extra), S.KEY)
    return scored


def confusion_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Per model at threshold 0.5, with F-beta for beta 3."""
    return metrics.confusion_metrics(scored_rows(spark, tables), beta=3.0)


CONFUSION_METRICS_SQL = SCORED + (
    "SELECT model_name, tn, fp, fn, tp, p AS precision, r AS recall, CASE WHEN 9 * p + r > 0 THEN 10 * p * r / (9 * p + r) END AS f_beta FROM ("
    f"SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS p, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS r FROM (SELECT model_name, {_COUNTS} FROM scored GROUP BY model_name))"
)


def evaluate_deployed_models(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.headline_metrics(scored_rows(spark, tables))


EVALUATE_DEPLOYED_MODELS_SQL = SCORED + (
    "SELECT model_name, tn, fp, fn, tp, (tp + tn) / (tp + tn + fp + fn) AS accuracy, p AS precision, r AS recall, "
    "CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity, CASE WHEN tp + fn > 0 THEN fn / (tp + fn) END AS miss_rate, "
    "CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) END AS f1 FROM ("
    f"SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS p, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS r FROM (SELECT model_name, {_COUNTS} FROM scored GROUP BY model_name))"
)


def paired_model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Which of two deployed models is right more often on the samples that both scored."""
    scored = scored_rows(spark, tables).filter(F.col(S.LABEL).isin(0, 1) & ~F.isnan("score"))
    return metrics.paired_comparison(scored)


PAIRED_MODEL_COMPARISON_SQL = SCORED + (
    "SELECT *, CASE WHEN only_a_right + only_b_right > 0 THEN pow(only_a_right - only_b_right, 2) / (only_a_right + only_b_right) END AS statistic FROM ("
    "SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS rows, "
    + ", ".join(
        f"count(*) FILTER (WHERE (((a.score >= 0.5) = (a.label = 1)) = {x}) AND (((b.score >= 0.5) = (b.label = 1)) = {y})) AS {name}"
        for name, x, y in (("both_right", True, True), ("only_a_right", True, False), ("only_b_right", False, True), ("both_wrong", False, False))
    )
    + ", count(*) FILTER (WHERE a.label = 1) AS positives, count(*) FILTER (WHERE a.label = 1 AND a.score >= 0.5) AS caught_a, "
    "count(*) FILTER (WHERE a.label = 1 AND b.score >= 0.5) AS caught_b FROM scored a JOIN scored b ON a.sample_id = b.sample_id AND a.model_name < b.model_name "
    "WHERE a.label IN (0, 1) AND NOT isnan(a.score) AND NOT isnan(b.score) GROUP BY ALL)"
)


def calibration_report(spark: SparkSession, tables: str) -> DataFrame:
    """Whether files scored at 0.7 are malicious seven times in ten, for each deployed model."""
    return metrics.calibration(scored_rows(spark, tables).filter(F.col(S.LABEL).isin(0, 1)))


CALIBRATION_REPORT_SQL = SCORED + (
    "SELECT model_name, CAST((" + " + ".join(f"CAST(score >= {k} / 10.0::DOUBLE AS INT)" for k in range(1, 10)) + ") AS INT) AS bin, count(*) AS rows, "
    "avg(score) AS mean_score, avg(label) AS malicious_share, avg(score) - avg(label) AS gap FROM scored WHERE label IN (0, 1) AND score BETWEEN 0 AND 1 GROUP BY 1, 2"
)


def classification_report(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.classification_report(scored_rows(spark, tables))


CLASSIFICATION_REPORT_SQL = with_(SAMPLES_CTE, SCORED_CTE, f"c AS (SELECT model_name, {_COUNTS} FROM scored GROUP BY model_name)",
    "k AS (SELECT model_name, coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1, "
    "coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0, tp + fn AS s1, tn + fp AS s0 FROM c)",
    "f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0 FROM k)",
) + (
    "SELECT model_name, '0' AS row, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f UNION ALL "
    "SELECT model_name, '1', p1, r1, f1, s1 FROM f UNION ALL "
    "SELECT model_name, 'macro', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM f UNION ALL "
    "SELECT model_name, 'weighted', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1), (f0 * s0 + f1 * s1) / (s0 + s1), s0 + s1 FROM f"
)


def roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.roc_curve(scored_rows(spark, tables))


_CURVE = (
    "cv AS (SELECT model_name, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM scored GROUP BY 1, 2)",
    "cu AS (SELECT *, sum(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS pc, sum(neg) OVER (PARTITION BY model_name ORDER BY score DESC) AS nc, "
    "sum(pos) OVER (PARTITION BY model_name) AS P, sum(neg) OVER (PARTITION BY model_name) AS N FROM cv)",
)

ROC_CURVE_SQL = with_(
    SAMPLES_CTE,
    SCORED_CTE,
    *_CURVE,
    "pt AS (SELECT model_name, score AS threshold, nc / nullif(N, 0) AS fpr, pc / nullif(P, 0) AS tpr, "
    "(nc / nullif(N, 0) - (nc - neg) / nullif(N, 0)) * (pc / nullif(P, 0) + (pc - pos) / nullif(P, 0)) / 2 AS a FROM cu)",
) + (
    "SELECT model_name, threshold, fpr, tpr, sum(a) OVER (PARTITION BY model_name) AS auc FROM pt UNION ALL "
    "SELECT model_name, NULL, 0.0, 0.0, sum(a) FROM pt GROUP BY model_name"
)


def precision_recall_curve(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.precision_recall_curve(scored_rows(spark, tables))


PRECISION_RECALL_CURVE_SQL = with_(
    SAMPLES_CTE,
    SCORED_CTE,
    *_CURVE,
    "pt AS (SELECT model_name, score AS threshold, pc / (pc + nc) AS precision, pc / nullif(P, 0) AS recall, "
    "(pc / nullif(P, 0) - (pc - pos) / nullif(P, 0)) * pc / (pc + nc) AS a FROM cu)",
) + "SELECT model_name, threshold, precision, recall, sum(a) OVER (PARTITION BY model_name) AS average_precision FROM pt"


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.threshold_sweep(scored_rows(spark, tables))


THRESHOLD_SWEEP_SQL = with_(
    SAMPLES_CTE,
    SCORED_CTE,
    "t AS (SELECT * FROM (VALUES (0, 0.5), (1, 0.4), (2, 0.3), (3, 0.25), (4, 0.2), (5, 0.15), (6, 0.1)) v(pos, threshold))",
    "c AS (SELECT model_name, pos, threshold, count(*) FILTER (WHERE score >= threshold AND label = 1) AS tp, count(*) FILTER (WHERE score >= threshold AND label <> 1) AS fp, "
    "count(*) FILTER (WHERE score < threshold AND label = 1) AS fn, count(*) FILTER (WHERE score < threshold AND label <> 1) AS tn FROM scored, t GROUP BY 1, 2, 3)",
    "m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, tp / nullif(tp + fn, 0) AS recall FROM c)",
) + (
    "SELECT model_name, threshold, tp, fp, fn, tn, precision, recall, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1, "
    "row_number() OVER (PARTITION BY model_name ORDER BY fn, pos) = 1 AS chosen FROM m"
)


def slice_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and positives caught on zero-heavy, header-invalid and all scored rows."""
    scored = scored_rows(spark, tables, [*S.FEATURES]).withColumn("_zeros", zero_count(S.FEATURES))
    slices = {
        "zero_heavy": F.col("_zeros") > 15,
        "header_invalid": F.coalesce(F.col("valid_pdf_header") == 0, F.lit(False)),
        "all": F.lit(True),
    }
    return metrics.slice_evaluation(scored, slices)


_ZC = " + ".join(f"coalesce(CAST({f} = 0 AS INTEGER), 0)" for f in S.FEATURES)
SLICE_EVALUATION_SQL = with_(
    SAMPLES_CTE,
    SCORED_CTE,
    f"x AS (SELECT sc.model_name, sc.score, sc.label, ({_ZC}) > 15 AS zh, coalesce(s.valid_pdf_header = 0, false) AS hi FROM scored sc JOIN samples s USING (sample_id))",
    "sl AS (SELECT model_name, 'zero_heavy' AS slice, score, label FROM x WHERE zh UNION ALL SELECT model_name, 'header_invalid', score, label FROM x WHERE hi "
    "UNION ALL SELECT model_name, 'all', score, label FROM x)",
) + (
    "SELECT model_name, slice, count(*) AS rows, count(*) FILTER (WHERE (score >= 0.5) = (label = 1)) / count(*) AS accuracy, "
    "count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS caught FROM sl GROUP BY 1, 2"
)


def deployed_model_drift(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.monthly_drift(scored_rows(spark, tables), utc_month("scored_at"))


DEPLOYED_MODEL_DRIFT_SQL = SCORED + (
    "SELECT model_name, CAST(date_trunc('month', timezone('UTC', scored_at)) AS DATE) AS month, count(*) AS rows, count(*) FILTER (WHERE score >= 0.5) AS flagged, "
    "count(*) FILTER (WHERE score >= 0.5) / count(*) AS flag_rate, count(*) FILTER (WHERE label = 1) AS positives, "
    "count(*) FILTER (WHERE label = 1 AND score >= 0.5) / nullif(count(*) FILTER (WHERE label = 1), 0) AS recall FROM scored GROUP BY 1, 2"
)
