"""Sinks: append feature rows, quarantine failures, write verdicts.

Appends are idempotent per run only through the pending-document anti join;
callers first compute what is new, then append it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_features(rows: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append feature rows to a table (Parquet, or CSV with a header)."""
    w = rows.write.mode("append")
    if fmt == "csv":
        w.option("header", True).csv(path)
    else:
        w.parquet(path)


def quarantine_failures(rows: DataFrame, path: str, message: str = "error") -> DataFrame:
    """Write (file_path, message) of every failed row to the quarantine table and return them."""
    failed = rows.filter(F.col(message).isNotNull()).select("file_path", F.col(message).alias("message"))
    failed.write.mode("append").parquet(path)
    return failed


def write_verdicts(verdicts: DataFrame, path: str, mode: str = "append") -> None:
    """Verdicts as JSON lines with a nested ``probabilities`` struct."""
    nested = verdicts.select(
        "file",
        "prediction",
        "confidence",
        F.struct(F.col("prob_benign").alias("benign"), F.col("prob_malicious").alias("malicious")).alias("probabilities"),
        "features_extracted",
        "features_used",
        "error",
    )
    nested.write.mode(mode).json(path)
