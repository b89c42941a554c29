"""Train, package, import and apply the screening model.

The bundle is written under the session's shared checkpoint folder unless a
path is given; scoring reads it back, so batch and stream scoring use the
same saved preprocessing, order, threshold and extraction configuration.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docrisk import schema as S
from docrisk.functions.columns import hash_unit
from docrisk.operators import bundle as B
from docrisk.operators import extract as X
from docrisk.operators import models as M
from docrisk.operators import prepare, transform
from docrisk.plans.datasets import model_spec
from docrisk.session import materialize, scratch_dir
from docrisk.sources.sinks import write_verdicts
from docrisk.sources.tables import read_files, read_samples, table_path
from docrisk.streaming import files as streams

log = logging.getLogger(__name__)


def screening_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct deliveries with a label, de-duplicated on features plus label;
    test rows are those whose key hash falls in the last 20%."""
    rows = prepare.distinct_samples(read_samples(spark, tables))
    rows = prepare.dedup_rows(rows.filter(F.col(S.LABEL).isNotNull())).drop("copies")
    return rows.withColumn("is_test", hash_unit(S.KEY, 42) >= 0.8)


def file_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Extracted features of the PDF files whose path has one label in the feature
    table; test files are those whose content hash falls in the last 20%, so
    copies never stand on both sides."""
    path = X.normalised_path(F.col("file_path"))
    labels = read_samples(spark, tables).filter(F.col(S.LABEL).isin(0, 1)).groupBy(path.alias("_path")).agg(
        F.min(S.LABEL).alias(S.LABEL), F.max(S.LABEL).alias("_other")
    )
    files = read_files(spark, tables).filter(X.is_pdf_name(F.col("file_path"))).select("file_path", "content")
    rows = X.extract_features(X.spread(files)).filter(F.col("error").isNull()).drop("error")
    named = rows.join(labels.filter(F.col(S.LABEL) == F.col("_other")).drop("_other"), path == F.col("_path")).drop("_path")
    return named.withColumns({S.KEY: F.xxhash64("file_path"), "is_test": hash_unit(F.xxhash64(*S.FEATURES), 42) >= 0.8})


def fit_bundle(
    rows: DataFrame, feats: list[str], extractor: str = B.DELIVERED, rounds: int = 100, rate: float = 0.1, depth: int = 3
) -> tuple[B.Bundle, DataFrame]:
    """Fit the preprocessing and boosted trees on the training rows; returns the
    bundle and the scored test rows (sample_id, label, score, prediction)."""
    rows = materialize(rows)
    train = rows.filter(~F.col("is_test"))
    test = rows.filter(F.col("is_test"))
    prep = B.CapLogScale(feats).fit(train)
    tr = M.assemble(prep.transform(train, [S.KEY, S.LABEL]), feats, keep=[S.KEY, S.LABEL]).cache()
    model = M.boosted(rounds, rate, depth, 1.0, "all").fit(tr)
    tr.unpersist()
    te = M.assemble(prep.transform(test, [S.KEY, S.LABEL]), feats, keep=[S.KEY, S.LABEL])
    scored = materialize(M.scored(model, te))
    acc = scored.agg(F.avg((F.col("prediction") == F.col(S.LABEL)).cast("double"))).first()[0]
    metrics = {"test_accuracy": acc, "test_auc": B.roc_auc(scored), "test_rows": scored.count()}
    return B.Bundle(model, prep, 0.5, metrics, extractor), scored


def train_bundle(spark: SparkSession, tables: str) -> tuple[B.Bundle, DataFrame]:
    """The screening model of the delivered feature rows, and its scored test rows."""
    return fit_bundle(screening_rows(spark, tables), [f for f, _ in model_spec(spark, tables)])


def train_screening_model(spark: SparkSession, tables: str, bundle_path: str | None = None) -> DataFrame:
    """Train the 28-feature boosted screening model, save its bundle and return
    the scored test rows. The saved bundle is read back and must give the same scores."""
    bundle, scored = train_bundle(spark, tables)
    path = bundle_path or scratch_dir(spark, f"bundle-{uuid.uuid4().hex[:12]}")
    bundle.save(spark, path)
    again = B.Bundle.load(spark, path).score(screening_rows(spark, tables).filter("is_test"), S.KEY)
    differing = again.join(scored, S.KEY).filter(F.abs(F.col("prob_malicious") - F.col("score")) > 1e-9)
    if not differing.isEmpty():
        raise RuntimeError(f"the bundle saved in {path} gives other scores than the trained model")
    return scored


def score_feature_table(rows: DataFrame, bundle: B.Bundle, key: str = S.KEY) -> DataFrame:
    """Score and prediction of feature rows that were extracted elsewhere.

    The model's features are taken by name, and a column that the table lacks
    counts as 0. Those columns are named in a warning."""
    if absent := transform.absent_columns(rows, bundle.prep.features):
        log.warning("%d of the model's columns are absent and count as 0: %s", len(absent), ", ".join(absent))
    filled = rows.select(key, *[c.alias(f) for f, c in transform.aligned(rows, bundle.prep.features).items()])
    label = F.when(F.col("prob_malicious") >= bundle.threshold, S.VERDICT_MALICIOUS).otherwise(S.VERDICT_BENIGN)
    return bundle.score(filled, key).select(key, F.col("prob_malicious").alias("score"), label.alias("prediction"))


def file_bundle(spark: SparkSession, tables: str, bundle_path: str | None = None) -> B.Bundle:
    """The saved model for scoring files. Without a path, one is trained on the
    labelled files' own extracted features and saved first."""
    if bundle_path is None:
        bundle_path = scratch_dir(spark, f"bundle-{uuid.uuid4().hex[:12]}")
        feats = [f for f, _ in model_spec(spark, tables)]
        fit_bundle(file_rows(spark, tables), feats, B.EXTRACTOR)[0].save(spark, bundle_path)
    return B.Bundle.load(spark, bundle_path, B.EXTRACTOR)


def score_files(files: DataFrame, bundle: B.Bundle) -> DataFrame:
    """Verdicts for every PDF-named file row (a table or a stream)."""
    pdf = files.filter(X.is_pdf_name(F.col("file_path")))
    feats = X.extract_features(pdf.select("file_path", "content"))
    return B.verdicts(bundle, feats)


def score_documents_batch(spark: SparkSession, tables: str, bundle_path: str | None = None, out: str | None = None) -> DataFrame:
    """Score every PDF file with a saved bundle (trained from the labelled
    files when none is given), writing nested JSON verdicts and a separate failure output."""
    bundle = file_bundle(spark, tables, bundle_path)
    v = materialize(score_files(X.spread(read_files(spark, tables)), bundle))
    out = out or scratch_dir(spark, f"verdicts-{uuid.uuid4().hex[:12]}")
    write_verdicts(v.filter(F.col("error").isNull()), f"{out}/verdicts")
    v.filter(F.col("error").isNotNull()).select("file", "error").write.mode("append").parquet(f"{out}/failures")
    return v


def score_documents_stream(spark: SparkSession, tables: str, bundle_path: str | None = None, out: str | None = None) -> DataFrame:
    """Verdicts of the landing files as they arrive, each file once across restarts.

    ``out`` keeps verdicts and progress: a later call with the same folder and
    model goes on where the last one stopped. Without it, each call starts anew."""
    bundle = file_bundle(spark, tables, bundle_path)
    out = out or scratch_dir(spark, f"verdict-stream-{uuid.uuid4().hex[:12]}")
    arriving = streams.file_row_stream(spark, table_path(tables, "pdf_files"))
    streams.score_stream(arriving, bundle, f"{out}/verdicts", f"{out}/failures", f"{out}/progress")
    return streams.read_verdicts(spark, f"{out}/verdicts", f"{out}/failures")


def import_model_bundle(spark: SparkSession, tables: str, model_path: str | None = None, sample: int = 10) -> DataFrame:
    """Import a trained model: check its feature names and order against the
    28-feature specification by position, smoke-test it on sample rows before
    and after a reload, and save it as a bundle. Other names or another order raise. Returns the check table
    (position, expected, found, matches) plus the accuracy rows."""
    spec = [f for f, _ in model_spec(spark, tables)]
    bundle, _ = train_bundle(spark, tables) if model_path is None else (B.Bundle.load(spark, model_path), None)
    found = bundle.prep.features
    checks = [
        (i + 1, spec[i] if i < len(spec) else None, found[i] if i < len(found) else None)
        for i in range(max(len(spec), len(found)))
    ]
    if found != spec:
        wrong = [f"{p}: {f} instead of {e}" for p, e, f in checks if e != f]
        raise ValueError(f"the model's features do not match the specification ({'; '.join(wrong)})")
    path = scratch_dir(spark, f"imported-{uuid.uuid4().hex[:12]}")
    bundle.save(spark, path)
    reloaded = B.Bundle.load(spark, path)
    rows = screening_rows(spark, tables)
    smoke = rows.orderBy(S.KEY).limit(sample)
    acc = []
    for name, b in (("before_reload", bundle), ("after_reload", reloaded)):
        s = b.score(smoke, S.KEY).join(smoke.select(S.KEY, S.LABEL), S.KEY)
        a = s.agg(F.avg(((F.col("prob_malicious") >= b.threshold).cast("long") == F.col(S.LABEL)).cast("double"))).first()[0]
        acc.append((name, a))
    out = [(f"position_{p}", e, f, e == f, None) for p, e, f in checks] + [(n, None, None, None, a) for n, a in acc]
    return spark.createDataFrame(out, "check string, expected string, found string, matches boolean, accuracy double")
