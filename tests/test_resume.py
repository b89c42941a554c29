"""Extraction and scoring that go on where an earlier run stopped; file contents are made up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from docrisk import schema as S
from docrisk.operators import bundle as B
from docrisk.plans import extraction, screening


def test_each_run_takes_only_new_files(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    first = {"a.pdf": b"%PDF /JS", "deep/er/_b.PDF": b"%PDF", ".c.Pdf": b"", "note.txt": b"x", "d.pdf.part": b"x", "ä b/e%20.pdf": b"%PDF"}
    second = {"deep/.hidden/f.pdf": b"%PDF /JS /JS", "_g.pdf": b"%PDF"}

    def land(files: dict[str, bytes]) -> None:
        for name, content in files.items():
            os.makedirs(os.path.dirname(f"{landing}/{name}"), exist_ok=True)
            with open(f"{landing}/{name}", "wb") as f:
                f.write(content)

    def table() -> dict:
        return {r.file_path.removeprefix(f"{landing}/"): r for r in extraction.resume_extraction(spark, landing, out).collect()}

    land(first)
    found = table()
    assert set(found) == {n for n in first if n.lower().endswith(".pdf")}
    # An old file with new content keeps its row.
    land(second | {"a.pdf": b"changed"})
    found = table()
    assert {n: r.run for n, r in found.items()} == {n: 1 + (n in second) for n in (first | second) if n.lower().endswith(".pdf")}
    assert (found["a.pdf"].js_count, found["deep/.hidden/f.pdf"].js_count, found[".c.Pdf"].file_size) == (1, 2, 0)
    assert all(r[f] is not None for r in found.values() for f in S.FEATURES)
    written = sorted(os.listdir(f"{out}/features"))
    assert table() == found and sorted(os.listdir(f"{out}/features")) == written
    failed = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(os.path.basename(r.file_path), r.message) for r in failed] == [(".c.Pdf", "empty file")]


def test_streams_go_on_in_the_same_folder(spark, tables, tmp_path):
    files = spark.read.parquet(f"{tables}/pdf_files.parquet").limit(40).cache()
    base, landing = str(tmp_path), str(tmp_path / "pdf_files.parquet")
    spark.read.parquet(f"{tables}/pdf_samples.parquet").limit(400).write.parquet(f"{base}/pdf_samples.parquet")
    early = F.crc32(F.col("file_path").cast("binary")) % 2 == 0
    rows = spark.createDataFrame([(i, i % 2, float(i % 5), i % 5 == 0) for i in range(60)], f"{S.KEY} long, {S.LABEL} long, js_count double, is_test boolean")
    screening.fit_bundle(rows, ["js_count"], B.EXTRACTOR, rounds=2)[0].save(spark, f"{base}/bundle")
    for part in (early, ~early, None):
        if part is not None:
            files.filter(part).write.mode("append").parquet(landing)
        features = extraction.extract_features_stream(spark, base, f"{base}/features")
        verdicts = screening.score_documents_stream(spark, base, f"{base}/bundle", f"{base}/verdicts")
        arrived = sorted(r[0] for r in spark.read.parquet(landing).select("file_path").collect() if r[0].lower().endswith(".pdf"))
        assert sorted(r.file for r in verdicts.collect()) == arrived
        assert features.count() == features.select("file_path").distinct().count() == verdicts.filter("error IS NULL").count()
