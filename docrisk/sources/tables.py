"""Readers for the feature, score, file and specification tables.

Every reader takes a folder (or a full path) as an argument. Parquet is the
native format; CSV feature exports are read with a header and either a given
schema or inferred types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from docrisk import schema as S


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_samples(spark: SparkSession, base: str) -> DataFrame:
    """The delivered feature rows (``pdf_samples``)."""
    return read_table(spark, base, "pdf_samples")


def read_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores given by deployed models (``model_scores``)."""
    return read_table(spark, base, "model_scores")


def read_files(spark: SparkSession, base: str) -> DataFrame:
    """Raw document files as a binary scan returns them (``pdf_files``)."""
    return read_table(spark, base, "pdf_files")


def read_feature_spec(spark: SparkSession, base: str) -> DataFrame:
    """The preprocessing specification: fate, model position and cap per feature."""
    return read_table(spark, base, "feature_spec")


def feature_record_schema(with_label: bool = True) -> T.StructType:
    """The fixed schema of an extracted feature record."""
    fields = [T.StructField("file_path", T.StringType())]
    for name in S.FEATURES:
        kind = T.DoubleType() if name in S.DOUBLE_FEATURES else T.LongType()
        fields.append(T.StructField(name, kind))
    if with_label:
        fields.append(T.StructField(S.LABEL, T.LongType()))
    return T.StructType(fields)


def read_feature_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    columns: list[str] | None = None,
    fmt: str | None = None,
) -> DataFrame:
    """A feature table from CSV (headered) or Parquet, optionally a column subset.

    Column selection is a projection, so Catalyst prunes it into the scan.
    """
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", True)
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
        df = reader.csv(path)
    else:
        df = reader.parquet(path)
    if columns:
        df = df.select(*columns)
    return df
