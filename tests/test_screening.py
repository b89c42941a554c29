"""Streams across a stop, the file scoring model and trees cut at lower depths."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from docrisk import schema as S
from docrisk.operators import bundle as B
from docrisk.operators import models as M
from docrisk.plans import extraction, screening
from docrisk.streaming import files as streams


def test_batch_written_before_a_stop_is_not_repeated(spark, tmp_path):
    # Contents made up for the test.
    rows = [(f"/in/{i}.pdf", b"%PDF 1 0 obj endobj" if i % 4 else b"") for i in range(12)]
    files = spark.createDataFrame(rows, "file_path string, content binary").withColumns(
        {"modification_time": F.current_timestamp(), "length": F.length("content").cast("long")}
    )
    landing, out, progress = (str(tmp_path / x) for x in ("landing", "out", "progress"))
    files.select("file_path", "modification_time", "length", "content").repartition(3).write.parquet(landing)
    (tmp_path / "blocked").write_text("a file where the second output should go")
    with pytest.raises(StreamingQueryException):
        streams.extract_stream(streams.file_row_stream(spark, landing), out, str(tmp_path / "blocked"), progress)
    assert spark.read.parquet(out).count() > 0
    for _ in range(2):
        streams.extract_stream(streams.file_row_stream(spark, landing), out, str(tmp_path / "failed"), progress)
    good = [r[0] for r in streams.read_batches(spark, out).select("file_path").collect()]
    failed = [r[0] for r in streams.read_batches(spark, str(tmp_path / "failed")).select("file_path").collect()]
    assert sorted(good) == sorted(p for p, c in rows if c)
    assert sorted(failed) == sorted(p for p, c in rows if not c)


def test_stream_takes_small_tables_together_and_deals_their_files_to_all_cores(spark, tmp_path, monkeypatch):
    # Contents made up for the test.
    files = spark.range(64).select(
        F.format_string("/in/%d.pdf", "id").alias("file_path"), F.current_timestamp().alias("modification_time"),
        F.lit(8).cast("long").alias("length"), F.lit(b"%PDF-1.4").alias("content"),
    )
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    files.repartition(4).write.parquet(landing)
    extract, parts = streams.X.extract_features, []
    monkeypatch.setattr(streams.X, "extract_features", lambda rows: parts.append(rows.rdd.getNumPartitions()) or extract(rows))
    streams.extract_stream(streams.file_row_stream(spark, landing), out, str(tmp_path / "failed"), str(tmp_path / "progress"))
    assert parts == [spark.sparkContext.defaultParallelism]
    assert streams.read_batches(spark, out).select("file_path").distinct().count() == 64


def test_files_get_the_same_verdict_in_batch_and_stream(spark, tables, tmp_path):
    path = str(tmp_path / "bundle")
    feats = ["file_size", "js_count", "object_count", "entropy_of_streams", "title_chars"]
    feats = [f for f in feats if f in S.FEATURES]
    rows = screening.file_rows(spark, tables)
    screening.fit_bundle(rows, feats, B.EXTRACTOR, rounds=5)[0].save(spark, path)
    batch = screening.score_documents_batch(spark, tables, path)
    assert batch.exceptAll(screening.score_documents_stream(spark, tables, path)).isEmpty()
    files = spark.read.parquet(f"{tables}/pdf_files.parquet").select(F.col("file_path").alias("file"), F.md5("content").alias("content"))
    assert batch.join(files, "file").groupBy("content").agg(F.count_distinct("prob_malicious").alias("n")).filter("n > 1").isEmpty()
    with pytest.raises(ValueError, match="trained on features"):
        B.Bundle.load(spark, path, B.DELIVERED)


def test_every_file_is_extracted_or_quarantined_once(spark, tables, tmp_path):
    files = spark.read.parquet(f"{tables}/pdf_files.parquet")
    rows = extraction.extract_corpus(files, str(tmp_path / "features"), str(tmp_path / "failed"))
    written = spark.read.parquet(str(tmp_path / "features")).select("file_path").union(
        spark.read.parquet(str(tmp_path / "failed")).select("file_path")
    )
    assert written.exceptAll(rows.select("file_path")).isEmpty()
    assert written.count() == rows.count()


@pytest.mark.parametrize("criterion, leaf", [("gini", 1), ("entropy", 5)])
def test_top_of_a_deep_tree_is_the_shallow_tree(spark, tmp_path, criterion, leaf):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 4))
    y = (x[:, 0] * x[:, 1] + 0.4 * rng.normal(size=600) > 0).astype(int)
    rows = [(i, int(y[i]), *map(float, x[i])) for i in range(600)]
    data = M.assemble(spark.createDataFrame(rows, f"{S.KEY} long, {S.LABEL} long, a double, b double, c double, d double"), list("abcd"), keep=[S.KEY, S.LABEL])
    train, test = data.filter(F.col(S.KEY) % 3 != 0), data.filter(F.col(S.KEY) % 3 == 0)
    depths = [1, 2, 4, 7, 15]
    found = M.accuracy_by_depth(M.tree(15, leaf, criterion).fit(train), test, depths, str(tmp_path / "deep"))
    for depth in depths:
        scored = M.tree(depth, leaf, criterion).fit(train).transform(test)
        assert found[depth] == pytest.approx(scored.agg(F.avg((F.col("prediction") == F.col(S.LABEL)).cast("double"))).first()[0])
    sampled = M.tree(15, leaf, criterion, "sqrt").fit(train)
    right = sampled.transform(test).agg(F.avg((F.col("prediction") == F.col(S.LABEL)).cast("double"))).first()[0]
    assert M.accuracy_by_depth(sampled, test, [15], str(tmp_path / "sampled"))[15] == pytest.approx(right)
