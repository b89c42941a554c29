"""Comparisons between feeds, quarters, models and tables against direct computations."""

from __future__ import annotations

import datetime
import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from docrisk import schema as S
from docrisk.operators import bundle as B
from docrisk.operators import extract, transform
from docrisk.plans import screening, tuning


def test_linked_hosts_equal_plain_scanner(spark):
    # Bytes made up for the test: addresses inside others, ports, user names and broken characters.
    rng = random.Random(9)
    parts = [b"http://", b"https://", b"HTTP://", b"a.b", b"A.B", b":8080", b":80", b"@", b"/", b" ", b"(", b"\\", b"\xff", b"\xc3\xa4", b"x", b"\x00", b"?", b":", b"1234", b"\n"]
    rows = [(i, b"".join(rng.choices(parts, k=rng.randint(0, 30)))) for i in range(800)]
    rows += [(len(rows) + i, rows[i][1]) for i in range(100)] + [(1000, b"http://" * 50_000), (1001, None)]
    want: dict[str, list] = {}
    for _, content in rows:
        raw, found = (content or b"").decode("utf-8", "ignore"), {}
        for start in [m.end() for m in re.finditer("(?=https?://)", raw)]:
            server = re.split(r"[\x00-\x20/\\?#()<>\[\]{}\"']", raw[raw.index("://", start) + 3 :], maxsplit=1)[0].split("@")[-1] if len(raw) < 1000 else ""
            host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in server.split(":")[0])
            if host:
                found[host] = found.get(host, False) or bool(re.match("[^:]*:[0-9]{4}", server))
        if content and len(raw) >= 1000:
            found = {"http": False}
        for host, port in found.items():
            want.setdefault(host, [0, set(), 0])
            want[host][0] += 1
            want[host][1].add(content)
            want[host][2] += port
    got = extract.linked_hosts(spark.createDataFrame(rows, "id long, content binary").repartition(4)).collect()
    assert {r.host: (r.files, r.contents, r.port_files) for r in got} == {h: (f, len(c), p) for h, (f, c, p) in want.items()}


def test_absent_columns_count_as_zero(spark, caplog):
    rng = random.Random(1)
    rows = [(i, i % 2, float(rng.randint(0, 9) + 5 * (i % 2)), float(rng.randint(0, 3)), i % 5 == 0) for i in range(200)]
    table = spark.createDataFrame(rows, f"{S.KEY} long, {S.LABEL} long, js_count double, uri_count double, is_test boolean")
    bundle, _ = screening.fit_bundle(table, ["js_count", "uri_count"], rounds=5)
    lacking = table.drop("uri_count").withColumn("other", F.lit("x")).select("other", "js_count", S.KEY)
    got = screening.score_feature_table(lacking, bundle).collect()
    assert "uri_count" in caplog.text
    assert sorted(got) == sorted(screening.score_feature_table(table.withColumn("uri_count", F.lit(0)), bundle).collect())
    assert all((r.prediction == S.VERDICT_MALICIOUS) == (r.score >= 0.5) for r in got)
    odd = spark.createDataFrame([(1, None, 2.0), (2, float("nan"), 3.0)], "id long, a double, b double")
    assert [r.features for r in transform.align_features(odd, ["b", "c", "a"], ["id"]).orderBy("id").collect()] == [[2.0, 0.0, 0.0], [3.0, 0.0, 0.0]]


def test_single_features_equal_models_fitted_on_rows(spark, tables):
    got = {r.feature: r for r in tuning.single_feature_power(spark, tables).collect()}
    rows = tuning.with_folds(spark, tables, 10, 1).select("text_length", "js_count", S.LABEL, "fold").toPandas()
    for feature in ("text_length", "js_count"):
        x, y, right = rows[feature].to_numpy(float), rows[S.LABEL].to_numpy(float), []
        for fold in range(10):
            train = (rows["fold"] != fold).to_numpy()
            z, w = (x - x[train].mean()) / x[train].std(), np.zeros(2)
            design = np.stack([np.ones(len(z)), z], axis=1)
            for _ in range(30):
                p = 1 / (1 + np.exp(-design[train] @ w))
                slope = design[train].T @ (p - y[train]) + np.array([0, w[1]])
                w -= np.linalg.solve((design[train] * (p * (1 - p))[:, None]).T @ design[train] + np.diag([1e-12, 1.0]), slope)
            right.append(np.mean((design[~train] @ w >= 0) == y[~train]))
        assert got[feature].accuracy == pytest.approx(np.mean(right), abs=1e-9)
    assert sorted(r.rank for r in got.values()) == list(range(1, 41))
