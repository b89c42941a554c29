"""Multi-step pipelines: the cleaned training table and the feature ranking built on it.

Every statistic is fitted on the training rows only (split by the seeded
hash of the key) and applied to all rows as literals in one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docrisk import schema as S
from docrisk.operators import prepare, select, split, tests, transform
from docrisk.plans.datasets import samples


def cleaned_tables(spark: SparkSession, tables: str, test_size: float = 0.2, q: float = 0.99, max_zero: float = 0.99):
    """(rows, decisions): the cleaned, split, capped and log1p'd rows and one
    row per feature with its cap, zero share after capping and whether it is kept.

    Steps: one row per delivery with a 0/1 label; de-duplicate on features plus
    label; hash split; drop features that are zero in every training row; fit
    nearest-rank caps on training rows; cap and log1p; drop features whose
    capped training values are zero in more than ``max_zero`` of rows.
    """
    rows = prepare.labelled(samples(spark, tables))
    rows = prepare.dedup_rows(rows).drop("copies")
    rows = split.holdout_split(rows, test_size, 42).cache()
    train = rows.filter(F.col("split") == "train")
    zero = {r["feature"]: r["all_zero"] for r in select.drop_all_zero(train).collect()}
    live = [f for f in S.FEATURES if not zero.get(f)]
    caps = {r["feature"]: r["cap"] for r in transform.fit_caps(train, live, q).collect()}
    capped = {f: c for f, c in caps.items() if c is not None}
    sparse = {r["feature"]: r for r in select.drop_sparse(train, capped, max_zero).collect()}
    kept = [f for f in live if f in sparse and sparse[f]["kept"]]
    out = rows.select(
        S.KEY, "split", S.LABEL, *[transform.capped_log1p(F.col(f), capped[f]).alias(f) for f in kept]
    )
    decisions = spark.createDataFrame(
        [
            (f, caps.get(f), sparse[f]["zero_share"] if f in sparse else None, bool(zero.get(f)), f in kept)
            for f in S.FEATURES
        ],
        "feature string, cap double, zero_share double, all_zero boolean, kept boolean",
    )
    return out, decisions


def clean_training_table(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned table: sample_id, split, label and the kept transformed features."""
    out, _ = cleaned_tables(spark, tables)
    return out


def cleaned_feature_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """After cleaning, which features best separate the two classes: the kept
    features ranked by abs point-biserial r on the transformed training rows,
    with cap and zero share."""
    out, decisions = cleaned_tables(spark, tables)
    kept = [r["feature"] for r in decisions.filter("kept").collect()]
    train = out.filter(F.col("split") == "train")
    r = tests.point_biserial(train, kept).select("feature", "r")
    ranked = decisions.filter("kept").join(r, "feature", "left")
    # One row per feature.
    order = Window.orderBy(F.abs(F.col("r")).desc_nulls_last(), F.col("feature"))
    return ranked.select("feature", "cap", "zero_share", "r", F.row_number().over(order).cast("int").alias("rank"))
