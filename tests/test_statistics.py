"""Statistical tests and correlations against direct numpy evaluations on rows built here."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from docrisk.operators import moments, select


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(11)
    n = 500
    label = rng.integers(0, 2, n)
    a = rng.normal(0, 1, n) + label
    b = rng.integers(0, 4, n).astype(float)  # heavy ties
    c = np.where(rng.random(n) < 0.1, np.nan, rng.exponential(2, n))  # missing values
    d = np.full(n, 3.0)  # constant
    e = 2 * a + rng.normal(0, 0.01, n)  # nearly a copy of a
    pdf = pd.DataFrame({"k": np.arange(n), "label": label, "a": a, "b": b, "c": c, "d": d, "e": e})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "k long, label long, a double, b double, c double, d double, e double")
    return df, pdf


FEATS = ["a", "b", "c", "d", "e"]


def test_pearson_and_spearman_pairs(table):
    df, pdf = table
    feats = ["a", "b", "e"]
    full = pdf.dropna(subset=FEATS)
    pear = {(r["a"], r["b"]): r["r"] for r in moments.pairwise_pearson(moments.complete_rows(df, FEATS), feats).collect()}
    spear = {(r["a"], r["b"]): r["r"] for r in select.spearman_pairs(moments.complete_rows(df, FEATS), feats).collect()}
    ranks = full[feats].rank(method="average")
    for x in feats:
        for y in feats:
            assert math.isclose(pear[(x, y)], np.corrcoef(full[x], full[y])[0, 1], rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(spear[(x, y)], np.corrcoef(ranks[x], ranks[y])[0, 1], rel_tol=1e-9, abs_tol=1e-12)


def test_drop_correlated_keeps_the_earlier_column(table):
    df, _ = table
    out = {r["feature"]: r for r in select.drop_correlated(df, ["a", "b", "e"], 0.9).collect()}
    kept = {f for f, r in out.items() if not r["dropped"]}
    assert kept == {"a", "b"}
    assert out["e"]["because_of"] == "a"
