"""Model searches: how they choose settings, and what one fit tells about smaller models."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import functions as F

from docrisk import schema as S
from docrisk.operators import models as M
from docrisk.plans import tuning


def test_best_model_of_a_search_is_saved(spark, tables, tmp_path):
    path = str(tmp_path / "best")
    rows = tuning.family_search(spark, tables, trials=4, k=2, model_path=path).collect()
    best = [r for r in rows if r.is_best]
    assert len(rows) >= 4 and len(best) == 1 and best[0].f1_mean == max(r.f1_mean for r in rows) > 0.8
    assert len({(r.family, r.params) for r in rows}) == len(rows) and all(json.loads(r.params) for r in rows)
    data = M.assemble(M.log1p_columns(tuning.with_folds(spark, tables, 2, 1), S.FEATURES), S.FEATURES)
    model = DefaultParamsReader.loadParamsInstance(path, spark.sparkContext)
    assert M.scored(model, data).agg(F.avg((F.col("prediction") == F.col(S.LABEL)).cast("double"))).first()[0] == pytest.approx(best[0].accuracy_mean, abs=0.05)


def test_chosen_threshold_is_saved_with_its_model(spark, tables, tmp_path):
    row = tuning.cost_sensitive_tuning(spark, tables, fits=4, model_path=str(tmp_path)).first()
    assert 0.1 <= row.threshold <= 0.5 and 1 <= row.positive_weight <= 10
    assert row.test_recall >= 0.95
    saved = spark.read.parquet(f"{tmp_path}/threshold").first()
    assert (saved.threshold, saved.positive_weight) == (row.threshold, row.positive_weight)
    DefaultParamsReader.loadParamsInstance(f"{tmp_path}/model", spark.sparkContext)


def test_large_tables_are_fitted_in_no_more_parts_than_there_are_cores(spark, monkeypatch):
    monkeypatch.setattr(M, "ROWS_PER_PARTITION", 10)
    cores = spark.sparkContext.defaultParallelism
    data = M.fit_table(spark.range(0, 100 * cores, 1, 3 * cores))
    assert data.rdd.getNumPartitions() == cores and data.count() == 100 * cores
    assert M.fit_table(spark.range(0, 25, 1, 3 * cores)).rdd.getNumPartitions() == 2
