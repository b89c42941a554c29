"""Per-feature moments and correlations in one pass.

The number of scans never grows with the number of columns. Moments are one
grouped aggregate over the long shape (an in-stage ``unpivot``): the map-side
partial aggregate collapses every task's rows to one row per (group, feature)
before the shuffle, and the plan stays small however wide the table is.
Pairwise correlations use MLlib's distributed Gramian over mean-centred
vectors. All results are sized by the schema, not the data.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docrisk.operators.shapes import to_long


def feature_moments(df: DataFrame, features: list[str], by: list[str] | None = None) -> DataFrame:
    """One row per (by..., feature) over non-null values:
    ``rows`` (all rows), ``n`` (non-null), ``nulls``, ``total``, ``mean``,
    ``var_pop``, ``var_samp``, ``std_pop``, ``min``, ``max``, ``zeros``.
    """
    by = by or []
    x = F.col("value")
    return to_long(df, features, by).groupBy(*by, "feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(x).alias("n"),
        F.count_if(x.isNull()).alias("nulls"),
        F.sum(x).alias("total"),
        F.avg(x).alias("mean"),
        F.var_pop(x).alias("var_pop"),
        F.var_samp(x).alias("var_samp"),
        F.stddev_pop(x).alias("std_pop"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.count_if(x == 0).alias("zeros"),
    )


def label_correlation(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Pearson r of each feature with the label over rows where both are
    non-null: (feature, n, r). r is NULL when either side is constant there."""
    long = to_long(df.withColumn("_y", F.col(label).cast("double")), features, ["_y"])
    both = long.filter(F.col("value").isNotNull() & F.col("_y").isNotNull())
    sx, sy = F.stddev_pop("value"), F.stddev_pop("_y")
    return both.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.when((sx > 0) & (sy > 0), F.try_divide(F.covar_pop("value", "_y"), sx * sy)).alias("r"),
    )


def pairwise_pearson(df: DataFrame, features: list[str]) -> DataFrame:
    """Pearson r for every ordered pair (a, b), a = b included, over the rows
    given (callers drop rows with NULLs first). NULL when either is constant;
    r(a, a) is exactly 1 otherwise.

    Columns are centred by their means first, so the Gramian that MLlib sums
    over partitions does not lose precision on large-valued columns.
    """
    spark = df.sparkSession
    means = df.agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in features]).first()
    centred = df.select(
        *[(F.col(f).cast("double") - F.lit(means[f] if means[f] is not None else 0.0)).alias(f) for f in features]
    )
    vec = VectorAssembler(inputCols=features, outputCol="_v", handleInvalid="keep").transform(centred).select("_v")
    stds = df.agg(*[F.stddev_pop(F.col(f).cast("double")).alias(f) for f in features]).first()
    rows = []
    if means[features[0]] is not None:
        matrix = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
    else:
        matrix = None
    for i, a in enumerate(features):
        for j, b in enumerate(features):
            sa, sb = stds[a], stds[b]
            if matrix is None or not sa or not sb:
                r = None
            elif i == j:
                r = 1.0
            else:
                r = float(matrix[i, j])
                if r != r:
                    r = None
            rows.append((a, b, r))
    return spark.createDataFrame(rows, "a string, b string, r double")


def complete_rows(df: DataFrame, features: list[str]) -> DataFrame:
    """Rows with no NULL in any of the features."""
    cond = None
    for f in features:
        c = F.col(f).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond) if cond is not None else df
