"""Structured Streaming extraction and scoring of arriving document files.

A landing folder is read as a stream, either of raw files (``binaryFile``) or
of Parquet batches of file rows. Extraction and scoring are stateless
projections, so the only state is the file source's record of files already
processed, kept in the checkpoint folder: a restart neither repeats nor drops
a file. ``trigger(availableNow=True)`` processes everything present and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docrisk.operators import bundle as B
from docrisk.operators import extract as X
from docrisk.sources.sinks import write_verdicts

FILE_ROWS = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def file_row_stream(spark: SparkSession, landing: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """Parquet batches of file rows (file_path, modification_time, length, content)
    as a stream. ``landing`` is a folder or a single Parquet file. Parquet files are
    taken together up to ``batch_bytes``, because every batch has a fixed cost."""
    # A stream takes a single file only by a pattern; this one matches just the path.
    pattern = f"{landing[:-1]}[{landing[-1]}]"
    return spark.readStream.schema(FILE_ROWS).option("maxBytesPerTrigger", batch_bytes).parquet(pattern)


def binary_file_stream(spark: SparkSession, landing: str, files_per_batch: int = 100) -> DataFrame:
    """Raw PDF-named files of a folder as a stream, in the file-row shape.

    A binary scan skips empty files and names starting with '_' or '.';
    ``extract.scan_gaps`` over a path listing reports those.
    """
    raw = (
        spark.readStream.format("binaryFile")
        .option("pathGlobFilter", "*.[pP][dD][fF]")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing)
    )
    return raw.select(
        F.regexp_replace("path", "^file:", "").alias("file_path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def extract_stream(stream: DataFrame, out: str, quarantine: str, checkpoint: str) -> None:
    """Extract each newly arriving PDF-named file once: feature rows go to
    ``out``, failures to ``quarantine``; runs until the available files are done.

    A batch has a folder of its own, so one that is run again after a stop
    replaces what it wrote before."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = X.extract_features(X.spread(batch)).persist()
        good = F.col("error").isNull()
        rows.filter(good).drop("error").write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        failed = rows.filter(~good).select("file_path", F.col("error").alias("message"))
        failed.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        rows.unpersist()

    _run(stream, sink, checkpoint)


def score_stream(stream: DataFrame, bundle: B.Bundle, verdicts: str, failures: str, checkpoint: str) -> None:
    """Score each newly arriving PDF-named file once with the bundle: verdicts
    as nested JSON, error rows in a separate output, each batch in its own folder."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = B.verdicts(bundle, X.extract_features(X.spread(batch))).persist()
        good = F.col("error").isNull()
        write_verdicts(rows.filter(good), f"{verdicts}/batch={batch_id}", "overwrite")
        rows.filter(~good).select("file", "error").write.mode("overwrite").parquet(f"{failures}/batch={batch_id}")
        rows.unpersist()

    _run(stream, sink, checkpoint)


def _run(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Gives the PDF-named files of each batch to ``sink``."""
    pdf = stream.filter(X.is_pdf_name(F.col("file_path"))).select("file_path", "content")
    pdf.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows that the batches of a stream wrote."""
    return spark.read.parquet(path).drop("batch")


def read_verdicts(spark: SparkSession, verdicts: str, failures: str) -> DataFrame:
    """The verdict sink and the failure sink read back in the flat verdict shape."""
    schema = (
        "file string, prediction string, confidence double, probabilities struct<benign:double,malicious:double>, "
        "features_extracted int, features_used int, error string"
    )
    ok = spark.read.schema(schema).json(verdicts).select(
        "file", "prediction", "confidence", F.col("probabilities.benign").alias("prob_benign"),
        F.col("probabilities.malicious").alias("prob_malicious"), "features_extracted", "features_used", "error",
    )
    failed = spark.read.schema("file string, error string").parquet(failures)
    bad = failed.select(
        "file",
        F.lit(None).cast("string").alias("prediction"),
        F.lit(None).cast("double").alias("confidence"),
        F.lit(None).cast("double").alias("prob_benign"),
        F.lit(None).cast("double").alias("prob_malicious"),
        F.lit(None).cast("int").alias("features_extracted"),
        F.lit(None).cast("int").alias("features_used"),
        "error",
    )
    return ok.unionByName(bad)
