"""Extraction of files that are broken or odd on purpose; all bytes are made up for the test."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from docrisk.operators import extract


def _run(spark, contents, columns):
    rows = [(i, bytearray(c)) for i, c in enumerate(contents)]
    df = spark.createDataFrame(rows, "id long, content binary").withColumn("text", extract.decoded("content"))
    return [r.asDict() for r in df.select("id", *columns).orderBy("id").collect()]


def test_decoder_drops_invalid_bytes_alone(spark):
    rng = random.Random(3)
    contents = [b"\xef\xbf\xbd%PDF", "ä�ß".encode() + b"\xff\xc3", b"", bytes(rng.randrange(128) for _ in range(300))]
    got = _run(spark, contents, [F.col("text")])
    assert [r["text"] for r in got] == [c.decode("utf-8", "ignore") for c in contents]


def test_long_strings_and_large_numbers(spark):
    contents = [b"(" + b"a" * 100_000 + b") Tj", b"9" * 30 + b" 0 obj endobj 7 0 obj endobj", b"[(ab(c) TJ ((( Tj"]
    got = _run(spark, contents, [*extract.text_length(F.col("text")), *extract.structure_census(F.col("text"))])
    assert got[0]["text_length"] == 100_000
    assert (got[1]["object_count"], got[1]["xref_entries"]) == (8, 1)


def test_page_text_and_metadata_of_plain_files(spark):
    contents = [
        b"[(ab\\)c) -12.5 (d]e) <00> ] TJ (f) Tj [1 (x) /N] TJ",
        b"/Info 7 0 R 17 0 obj no endobj 7 0 obj <</Title (T (a) b) /A <<1>> >>endobj trailer <</Info 7 0 R>>",
        b"/Info 7 0 R 7 0 obj >> << /Title (a endobj",
    ]
    got = _run(spark, contents, [*extract.text_length(F.col("text")), *extract.metadata_features(F.col("text"))])
    assert [r["text_length"] for r in got] == [len("ab\\)cd]ef"), 0, 0]
    assert [(r["metadata_size"], r["title_chars"]) for r in got] == [(0, 0), (len("<</Title (T (a) b) /A <<1>> >>"), len("T (a")), (0, 0)]


def test_many_openings_take_no_time(spark):
    many = 300_000
    parts = [b"[", b"(", b"[(", b"[1 ", b"[(a)", b"<", b"obj", b"5 0 obj ", b"stream", b"/Title(", b"<<", b"http://", b"/a", b"9", b" ", b"/BaseFont ", b"/Type ", b"\\("]
    contents = [b"/Info 5 0 R 5 0 obj " + p * (many // len(p)) for p in parts] + [b"/Info 5 0 R 5 0 obj " + p * (many // len(p)) + b" endobj" for p in (b"<<", b"/Title(", b">>")]
    rows = spark.createDataFrame([(str(i), bytearray(c)) for i, c in enumerate(contents)], "file_path string, content binary").repartition(8).cache()
    rows.count()
    began = time.monotonic()
    extract.extract_features(rows).write.format("noop").mode("overwrite").save()
    assert time.monotonic() - began < 60
