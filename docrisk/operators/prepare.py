"""Row preparation shared by every audit: one row per delivery, NaN as NULL,
labelled rows, and de-duplication on feature vectors.

De-duplication is a grouped aggregate, not a window, so a hot group (one
campaign file can hold a tenth of all rows) is collapsed by the map-side
partial aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docrisk import schema as S
from docrisk.functions.columns import nan_to_null


def distinct_samples(
    df: DataFrame,
    columns: list[str] | None = None,
    key: str = S.KEY,
    features: list[str] = S.FEATURES,
) -> DataFrame:
    """One row per delivery key, with NaN in double features turned into NULL.

    Rows that share the key are exact copies, so any one of them stands for all.
    ``columns`` limits the projection before the shuffle.
    """
    if columns is not None:
        keep = [key] + [c for c in columns if c != key]
        df = df.select(*keep)
    df = df.dropDuplicates([key])
    doubles = {c for c, t in df.dtypes if t in ("double", "float")}
    return df.select(
        *[nan_to_null(c).alias(c) if (c in doubles and c in features) else F.col(c) for c in df.columns]
    )


def labelled(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Rows whose label is 0 or 1."""
    return df.filter(F.col(label).isin(0, 1))


def dedup_rows(
    df: DataFrame,
    features: list[str] = S.FEATURES,
    key: str = S.KEY,
    label: str = S.LABEL,
) -> DataFrame:
    """One row per distinct (features, label): the smallest key and the number of copies.

    Grouping treats NULL as equal to NULL, so rows that agree on every feature
    but carry different labels both survive.
    """
    return df.groupBy(*features, label).agg(
        F.min(key).alias(key), F.count(F.lit(1)).alias("copies")
    ).select(key, *features, label, "copies")


def dedup_on_features(
    df: DataFrame,
    features: list[str] = S.FEATURES,
    key: str = S.KEY,
    label: str = S.LABEL,
) -> DataFrame:
    """One row per distinct feature vector, ignoring the label.

    The kept label is that of the smallest key, which is deterministic;
    ``conflicting`` tells whether the group held both classes.
    """
    return df.groupBy(*features).agg(
        F.min(key).alias(key),
        F.min_by(label, key).alias(label),
        (F.coalesce(F.max((F.col(label) == 0).cast("int")), F.lit(0)) + F.coalesce(F.max((F.col(label) == 1).cast("int")), F.lit(0)) == 2).alias(
            "conflicting"
        ),
        F.count(F.lit(1)).alias("copies"),
    )


def zero_filled(df: DataFrame, features: list[str] = S.FEATURES) -> DataFrame:
    """Missing feature values become 0, the convention of every model input."""
    exprs = []
    for c, t in df.dtypes:
        if c in features:
            zero = F.lit(0.0) if t in ("double", "float") else F.lit(0)
            exprs.append(F.coalesce(F.col(c), zero).alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def model_rows(df: DataFrame, features: list[str] = S.FEATURES) -> DataFrame:
    """The training input of every model: one row per delivery, labels 0/1,
    de-duplicated on features plus label (smallest key kept), NULL as 0."""
    rows = labelled(distinct_samples(df, columns=[S.KEY, *features, S.LABEL], features=features))
    return zero_filled(dedup_rows(rows, features=features).drop("copies"), features)
