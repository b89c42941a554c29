"""Fragments for the reference SQL that states what each job returns.

The reference statements are written for DuckDB over views named after the
tables. They are assembled from the feature list so that every statement
uses the same input definitions as the Spark jobs:

- ``samples``: one row per delivery, NaN in double features as NULL;
- ``labelled``: samples with label 0 or 1;
- a long shape (row id, feature, value) built with ``LATERAL (VALUES ...)``.
"""

from __future__ import annotations

from docrisk import schema as S

OTHER_COLUMNS = ["file_path", "sha256", "source", "collected_at", "ingested_at"]


def feature_list(features: list[str] = S.FEATURES, prefix: str = "") -> str:
    return ", ".join(f"{prefix}{f}" for f in features)


def _clean(f: str) -> str:
    if f in S.DOUBLE_FEATURES:
        return f"CASE WHEN isnan({f}) THEN NULL ELSE {f} END AS {f}"
    return f


SAMPLES_CTE = (
    "samples AS (SELECT DISTINCT sample_id, "
    + ", ".join(OTHER_COLUMNS)
    + ", "
    + ", ".join(_clean(f) for f in S.FEATURES)
    + ", label FROM pdf_samples)"
)

LABELLED_CTE = "labelled AS (SELECT * FROM samples WHERE label IN (0, 1))"


def long_cte(name: str, source: str, ids: list[str], features: list[str] = S.FEATURES, expr: str = "CAST(s.{f} AS DOUBLE)") -> str:
    id_list = ", ".join(f"s.{i}" for i in ids)
    values = ", ".join(f"('{f}', {expr.format(f=f)})" for f in features)
    sep = ", " if ids else ""
    return f"{name} AS (SELECT {id_list}{sep}u.feature, u.value FROM {source} s, LATERAL (VALUES {values}) u(feature, value))"


def features_table_cte(name: str = "feats", features: list[str] = S.FEATURES) -> str:
    values = ", ".join(f"('{f}', {i})" for i, f in enumerate(features))
    return f"{name} AS (SELECT * FROM (VALUES {values}) t(feature, pos))"


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def nearest_rank_cte(name: str, source: str, group: list[str], q: float) -> str:
    g = ", ".join(group)
    return (
        f"{name} AS (SELECT {g}, value, n FROM (SELECT {g}, value, "
        f"row_number() OVER (PARTITION BY {g} ORDER BY value) - 1 AS i, count(*) OVER (PARTITION BY {g}) AS n "
        f"FROM {source} WHERE value IS NOT NULL) WHERE i = floor((n - 1) * {q} + 0.5))"
    )


def unit(key: str, seed: int | str) -> str:
    """The hash unit of ``functions.columns.hash_unit`` in DuckDB."""
    return f"(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0)"
