"""Jobs over the raw document files: per-feature extraction reports, the
pending-file and scan-coverage checks, and the corpus extraction run.

Extraction is a projection over file rows, so these jobs never shuffle
except for the anti join that finds pending files.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docrisk import schema as S
from docrisk.operators import extract as X
from docrisk.plans.datasets import samples
from docrisk.session import materialize, scratch_dir
from docrisk.sources.folders import list_files, read_contents
from docrisk.sources.sinks import append_features, quarantine_failures
from docrisk.sources.tables import read_files, read_samples, table_path
from docrisk.streaming import files as streams


def _files(spark: SparkSession, tables: str) -> DataFrame:
    return read_files(spark, tables)


def _text(spark: SparkSession, tables: str) -> DataFrame:
    return _files(spark, tables).select("file_path", X.decoded("content").alias("raw"))


def file_facts(spark: SparkSession, tables: str) -> DataFrame:
    return _files(spark, tables).select("file_path", *X.file_facts("content"))


def keyword_counts(spark: SparkSession, tables: str) -> DataFrame:
    return _text(spark, tables).select("file_path", *X.keyword_counts(F.col("raw")))


def stream_stats(spark: SparkSession, tables: str) -> DataFrame:
    return _text(spark, tables).select("file_path", *X.stream_stats(F.col("raw")))


def stream_entropy(spark: SparkSession, tables: str) -> DataFrame:
    return _text(spark, tables).select("file_path", X.stream_entropy(F.col("raw")))


def name_obfuscations(spark: SparkSession, tables: str) -> DataFrame:
    return _text(spark, tables).select("file_path", X.name_obfuscations(F.col("raw")))


def nonstandard_port(spark: SparkSession, tables: str) -> DataFrame:
    return _text(spark, tables).select("file_path", X.nonstandard_port(F.col("raw")))


def linked_hosts(spark: SparkSession, tables: str) -> DataFrame:
    """Hosts that any of the files links to, for block lists."""
    return X.linked_hosts(_files(spark, tables))


def keyword_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    return _text(spark, tables).select("file_path", X.keyword_cooccurrence(F.col("raw")))


def metadata_features(spark: SparkSession, tables: str) -> DataFrame:
    return _text(spark, tables).select("file_path", *X.metadata_features(F.col("raw")))


def structure_census(spark: SparkSession, tables: str) -> DataFrame:
    return _text(spark, tables).select("file_path", *X.structure_census(F.col("raw")))


def text_length(spark: SparkSession, tables: str) -> DataFrame:
    return _text(spark, tables).select("file_path", *X.text_length(F.col("raw")))


def pending_documents(spark: SparkSession, tables: str) -> DataFrame:
    """PDF files whose normalised path is not yet in the feature table."""
    done = read_samples(spark, tables).select("file_path")
    return X.pending_documents(_files(spark, tables).select("file_path", "length"), done)


PENDING_DOCUMENTS_SQL = (
    "SELECT file_path, length FROM pdf_files f WHERE lower(regexp_extract(file_path, '[^/]*$')) LIKE '%.pdf' "
    "AND replace(regexp_replace(file_path, '^file://', ''), '\\', '/') NOT IN "
    "(SELECT replace(regexp_replace(file_path, '^file://', ''), '\\', '/') FROM pdf_samples)"
)


def scan_coverage_report(spark: SparkSession, tables: str, quarantine_path: str | None = None) -> DataFrame:
    """PDF files a binary scan would skip; each is also written to the quarantine output."""
    gaps = X.scan_gaps(_files(spark, tables).select("file_path", "length"))
    quarantine_path = quarantine_path or scratch_dir(spark, f"skipped-{_run_id()}")
    gaps.select("file_path", F.col("reason").alias("message")).write.mode("append").parquet(quarantine_path)
    return gaps


SCAN_COVERAGE_REPORT_SQL = (
    "SELECT file_path, length, CASE WHEN length = 0 THEN 'empty' ELSE 'hidden_name' END AS reason FROM ("
    "SELECT file_path, length, regexp_extract(file_path, '[^/]*$') AS nm FROM pdf_files) "
    "WHERE lower(nm) LIKE '%.pdf' AND (length = 0 OR nm LIKE '\\_%' ESCAPE '\\' OR nm LIKE '.%')"
)


def extract_corpus(files: DataFrame, feature_table: str, quarantine: str, existing: DataFrame | None = None) -> DataFrame:
    """Extract every pending PDF-named file, append the new feature rows and
    send failures, empty files among them, to the quarantine table.

    ``existing`` is the feature table read before the run (its paths are done);
    returns the newly extracted rows.
    """
    pdf = files.filter(X.is_pdf_name(F.col("file_path")))
    todo = X.pending_documents(pdf, existing) if existing is not None else pdf
    rows = materialize(X.extract_features(X.spread(todo.select("file_path", "content"))))
    append_features(rows.filter(F.col("error").isNull()).drop("error"), feature_table)
    quarantine_failures(rows, quarantine)
    return rows


def extract_corpus_features(spark: SparkSession, tables: str) -> DataFrame:
    """The corpus extraction run over the landing files into a fresh output folder."""
    out = scratch_dir(spark, f"extract-{_run_id()}")
    files = _files(spark, tables)
    rows = extract_corpus(files, f"{out}/features", f"{out}/quarantine")
    return rows.select("file_path", *S.FEATURES, "error")


def extraction_skew_report(spark: SparkSession, tables: str, tolerance: float = 1e-6) -> DataFrame:
    """How the features extracted from files compare with those delivered for the same paths.

    Where they disagree, a model trained on delivered rows misjudges scanned files."""
    delivered = samples(spark, tables).select("file_path", F.struct(*S.FEATURES).alias("_told"))
    files = _files(spark, tables).select("file_path", "content").join(delivered.select("file_path"), "file_path", "left_semi")
    found = X.extract_features(X.spread(files)).select("file_path", F.struct(*S.FEATURES).alias("_found"))
    both = delivered.join(found, "file_path").select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"_told.{f}").cast("double").alias("told"), F.col(f"_found.{f}").cast("double").alias("found")) for f in S.FEATURES
    ]))).filter(F.col("told").isNotNull())
    off = F.col("found") - F.col("told")
    counts = both.groupBy("feature").agg(
        F.count(F.lit(1)).alias("compared"), F.count_if(F.abs(off) <= tolerance).alias("equal"), F.count_if(off < -tolerance).alias("lower"),
        F.count_if(off > tolerance).alias("higher"), F.avg("found").alias("mean_extracted"), F.avg("told").alias("mean_delivered"),
    )
    every = spark.createDataFrame([(f,) for f in S.FEATURES], "feature string")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("compared", "equal", "lower", "higher")]
    return every.join(counts, "feature", "left").select("feature", *numbers, "mean_extracted", "mean_delivered")


def resume_extraction(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Extracts the PDF-named files of a folder that have no row yet, and returns
    the whole feature table: file_path, run and the features.

    ``out`` holds the table and, in ``quarantine``, a message for each file that
    failed. Rows are only ever appended, each complete in itself, so a run that
    broke off is simply run again: it takes the files that are still missing.
    Empty files get a row of zeros. A file that cannot be read gets none, and
    the next run tries it again.
    """
    table = f"{out}/features"
    fields = [f"{f} {'double' if f in S.DOUBLE_FEATURES else 'long'}" for f in S.FEATURES]

    def so_far() -> DataFrame:
        schema = ", ".join(["file_path string", "run int", *fields])
        try:
            return spark.read.schema(schema).parquet(table)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    done = so_far()
    run = (done.agg(F.max("run")).first()[0] or 0) + 1
    files = list_files(spark, landing).filter(X.is_pdf_name(F.col("file_path")))
    # Only the contents of new files are read.
    new = materialize(files.join(done.select("file_path"), "file_path", "left_anti"))
    if new.isEmpty():
        return done
    rows = materialize(X.extract_features(read_contents(X.spread(new), landing)))
    read = F.coalesce(F.col("error") != X.UNREADABLE, F.lit(True))
    append_features(rows.filter(read).select("file_path", F.lit(run).alias("run"), *S.FEATURES), table)
    quarantine_failures(rows, f"{out}/quarantine")
    return so_far()


def extract_features_stream(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Features of the landing files as they arrive, each file once across restarts.

    ``out`` keeps results and progress: a later call with the same folder goes on
    where the last one stopped. Without it, each call starts anew."""
    out = out or scratch_dir(spark, f"extract-stream-{_run_id()}")
    arriving = streams.file_row_stream(spark, table_path(tables, "pdf_files"))
    streams.extract_stream(arriving, f"{out}/features", f"{out}/quarantine", f"{out}/progress")
    return streams.read_batches(spark, f"{out}/features")


def _run_id() -> str:
    return uuid.uuid4().hex[:12]
