"""Feature extraction on small documents built here, checked against values worked out by hand."""

from __future__ import annotations

import math
from collections import Counter

from docrisk.operators import extract as X
from docrisk.plans import extraction

# A made-up minimal PDF for the test: two pages, one font used twice, an image,
# one object with two behavioural keywords, a URI with a port and an escaped name.
DOC = (
    "%PDF-1.7\n"
    "1 0 obj << /Type /Catalog /OpenAction 5 0 R /AA << >> >> endobj\n"
    "2 0 obj << /Type /Page /Font << /F1 << /BaseFont /Helvetica >> >> >> endobj\n"
    "3 0 obj << /Type /Page /Font << /F2 << /BaseFont /Helvetica >> /F3 << /BaseFont /Courier >> >> >> endobj\n"
    "4 0 obj << /Subtype /Image /Filter /FlateDecode >> stream\nabcabc\nendstream endobj\n"
    "5 0 obj << /S /URI /URI (http://example.test:8080/x) /J#61vaScript >> endobj\n"
    "6 0 obj << /Title (Hello) /Producer (t) >> endobj\n"
    "BT (Hi there) Tj [(a) 5 (bc)] TJ ET\n"
    "trailer << /Info 6 0 R >>\n"
)


def _entropy(s: str) -> float:
    counts = Counter(ord(ch) % 256 for ch in s)
    return -sum(c / len(s) * math.log2(c / len(s)) for c in counts.values())


def test_feature_record_of_a_small_document(spark):
    docs = spark.createDataFrame(
        [("C:\\in\\a.pdf", bytearray(DOC.encode())), ("/in/empty.pdf", bytearray(b"")), ("/in/junk.pdf", bytearray(b"\xff\xfe not a pdf"))],
        "file_path string, content binary",
    )
    rows = {r["file_path"]: r for r in X.extract_features(docs).collect()}
    r = rows["C:\\in\\a.pdf"]
    assert r["file_size"] == len(DOC.encode())
    assert r["valid_pdf_header"] == 1
    assert r["page_count"] == 2
    assert r["font_object_count"] == 2
    assert r["image_count"] == 1
    assert r["object_count"] == 7
    assert r["uri_count"] == 2
    assert r["openaction_count"] == 1
    assert r["aa_count"] == 1
    assert r["total_filters"] == 1
    assert r["stream_count"] == 2  # the stream opener and the one inside endstream
    assert r["endstream_count"] == 1
    assert r["average_stream_size"] == len("\nabcabc\n")
    assert math.isclose(r["entropy_of_streams"], _entropy("\nabcabc\n"), rel_tol=1e-12)
    assert r["uses_nonstandard_port"] == 1
    assert r["name_obfuscations"] == 1
    assert r["has_multiple_behavioral_keywords_in_one_object"] == 1
    assert r["title_chars"] == len("Hello")
    assert r["metadata_size"] == len("<< /Title (Hello) /Producer (t) >>")
    assert r["text_length"] == len("Hi there") + len("abc")
    assert r["used_ocr"] == 0
    assert r["error"] is None
    assert rows["/in/empty.pdf"]["error"] == "empty file"
    junk = rows["/in/junk.pdf"]
    assert junk["valid_pdf_header"] == 0 and junk["used_ocr"] == 1 and junk["text_length"] == 0


def test_occurrences_do_not_overlap(spark):
    df = spark.createDataFrame([("/JS/JS /JavaScript",)], "t string")
    assert df.select(X.occurrences(df.t, "/JS")).first()[0] == 2


def test_extracted_features_are_compared_with_delivered_ones(spark, tables):
    files = spark.read.parquet(f"{tables}/pdf_files.parquet").select("file_path", "length").toPandas().set_index("file_path")["length"]
    told = spark.read.parquet(f"{tables}/pdf_samples.parquet").select("sample_id", "file_path", "file_size").distinct().toPandas()
    told = told[told["file_path"].isin(files.index)]
    found = files[told["file_path"]].to_numpy()
    rows = {r.feature: r for r in extraction.extraction_skew_report(spark, tables).collect()}
    own = rows["file_size"]
    assert (own.compared, own.equal, own.lower, own.higher) == (
        len(told), int((found == told["file_size"]).sum()), int((found < told["file_size"]).sum()), int((found > told["file_size"]).sum())
    )
    assert len(rows) == 40 and all(r.equal + r.lower + r.higher == r.compared for r in rows.values())
