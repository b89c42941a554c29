"""Each job against the DuckDB statement of what it returns, on the sf0.01 tables."""

from __future__ import annotations

import pytest
from docrisk.plans import evaluation as E
from tests.oracle import compare


SCORE_CASES = [
    ("confusion_metrics", E.confusion_metrics, E.CONFUSION_METRICS_SQL, ["model_name"]),
    ("evaluate_deployed_models", E.evaluate_deployed_models, E.EVALUATE_DEPLOYED_MODELS_SQL, ["model_name"]),
    ("classification_report", E.classification_report, E.CLASSIFICATION_REPORT_SQL, ["model_name", "row"]),
    ("roc_curve", E.roc_curve, E.ROC_CURVE_SQL, ["model_name", "threshold"]),
    ("precision_recall_curve", E.precision_recall_curve, E.PRECISION_RECALL_CURVE_SQL, ["model_name", "threshold"]),
    ("threshold_sweep", E.threshold_sweep, E.THRESHOLD_SWEEP_SQL, ["model_name", "threshold"]),
    ("slice_evaluation", E.slice_evaluation, E.SLICE_EVALUATION_SQL, ["model_name", "slice"]),
    ("deployed_model_drift", E.deployed_model_drift, E.DEPLOYED_MODEL_DRIFT_SQL, ["model_name", "month"]),
]


@pytest.mark.parametrize("name,job,sql,key", SCORE_CASES, ids=[c[0] for c in SCORE_CASES])
def test_score_jobs_match_reference_sql(spark, tables, name, job, sql, key):
    compare(job(spark, tables), sql, tables, key)
