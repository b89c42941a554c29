"""Networks and kernel machines that are fitted by passes over blocks of rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from docrisk import schema as S
from docrisk.operators import descent
from docrisk.operators import models as M


@pytest.fixture(scope="module")
def rings(spark):
    """Made-up points; those near or far from the centre have label 1."""
    rng = random.Random(5)
    points = [(rng.gauss(0, 1.5), rng.gauss(0, 1.5)) for _ in range(3000)]
    rows = [(i, a, b, int(not 1 < a * a + b * b < 5)) for i, (a, b) in enumerate(points)]
    return spark.createDataFrame(rows, f"{S.KEY} long, a double, b double, {S.LABEL} long").repartition(7)


def test_minimum_of_a_narrow_valley():
    def valley(w: np.ndarray) -> tuple[float, np.ndarray]:
        off = w[1] - w[0] ** 2
        return (1 - w[0]) ** 2 + 100 * off**2, np.array([2 * (w[0] - 1) - 400 * w[0] * off, 200 * off])

    assert np.allclose(descent.minimise(valley, np.array([-1.2, 1.0])), [1, 1], atol=1e-3)


@pytest.mark.parametrize("fit", [M.mlp, M.kernel_svm])
def test_curved_bounds_are_learned_from_narrow_blocks(rings, fit):
    train, test = rings.filter(F.col(S.KEY) % 4 != 0), rings.filter(F.col(S.KEY) % 4 == 0)
    found = fit(train, test, ["a", "b"]).toPandas()
    assert sorted(found[S.KEY]) == list(range(0, 3000, 4))
    assert found["score"].between(0, 1).all() and (found["prediction"] == (found["score"] >= 0.5)).all()
    assert (found["prediction"] == found[S.LABEL]).mean() > 0.93
    rows, counts = descent.blocks(train, ["a", "b"])
    # A cached row takes 4 bytes a feature, however wide the model makes it in a pass.
    assert {x.dtype.itemsize * x.shape[1] for x, _ in rows.collect()} == {8} and counts.sum() == 2250
    rows.unpersist()
