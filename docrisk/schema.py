"""Column names and presets of the PDF feature record.

Everything PDF-specific that the generic operators need lives here, so the
operators themselves take column lists as arguments.
"""

from __future__ import annotations

KEY = "sample_id"
LABEL = "label"

# The 40 extractor features in table order. Order fixes vector layout and
# decides which of two correlated columns is dropped.
FEATURES = [
    "file_size",
    "title_chars",
    "encrypted",
    "metadata_size",
    "page_count",
    "valid_pdf_header",
    "image_count",
    "text_length",
    "object_count",
    "font_object_count",
    "embedded_file_count",
    "average_embedded_file_size",
    "stream_count",
    "endstream_count",
    "average_stream_size",
    "entropy_of_streams",
    "xref_count",
    "xref_entries",
    "name_obfuscations",
    "total_filters",
    "nested_filter_objects",
    "objstm_count",
    "js_count",
    "javascript_count",
    "uri_count",
    "uses_nonstandard_port",
    "action_count",
    "aa_count",
    "openaction_count",
    "launch_count",
    "submitform_count",
    "acroform_count",
    "xfa_count",
    "jbig2decode_count",
    "colors_count",
    "richmedia_count",
    "trailer_count",
    "startxref_count",
    "has_multiple_behavioral_keywords_in_one_object",
    "used_ocr",
]

# Features stored as doubles; all others are 64-bit integers.
DOUBLE_FEATURES = [
    "average_embedded_file_size",
    "average_stream_size",
    "entropy_of_streams",
]

# Features that are never filled by the extractor and are always dropped.
ZERO_FEATURES = [
    "embedded_file_count",
    "average_embedded_file_size",
    "xref_count",
    "xref_entries",
    "submitform_count",
    "jbig2decode_count",
    "trailer_count",
    "startxref_count",
]

# Features dropped in the 28-feature model mode because they are almost always 0.
SPARSE_FEATURES = ["encrypted", "uses_nonstandard_port", "launch_count", "richmedia_count"]

# 0/1 flag features.
FLAG_FEATURES = ["encrypted", "valid_pdf_header", "uses_nonstandard_port", "used_ocr"]

# Keyword counters of the extractor: output column and the case-sensitive token it counts.
KEYWORD_COUNTS = [
    ("xref_count", "/Xref"),
    ("total_filters", "/Filter"),
    ("nested_filter_objects", "/Filter ["),
    ("objstm_count", "/ObjStm"),
    ("js_count", "/JS"),
    ("javascript_count", "/JavaScript"),
    ("uri_count", "/URI"),
    ("action_count", "/Action"),
    ("aa_count", "/AA"),
    ("openaction_count", "/OpenAction"),
    ("launch_count", "/Launch"),
    ("submitform_count", "/SubmitForm"),
    ("acroform_count", "/AcroForm"),
    ("xfa_count", "/XFA"),
    ("jbig2decode_count", "/JBig2Decode"),
    ("colors_count", "/Colors"),
    ("richmedia_count", "/RichMedia"),
    ("trailer_count", "/Trailer"),
    ("startxref_count", "/startxref"),
]

# Behavioural keywords; an object holding two or more of them is suspicious.
BEHAVIOURAL_KEYWORDS = ["/JS", "/Launch", "/URI", "/OpenAction", "/SubmitForm", "/JavaScript", "/AA"]

# Feature columns with scattered nulls that the median imputer fills.
IMPUTED_FEATURES = [
    "title_chars",
    "metadata_size",
    "page_count",
    "text_length",
    "average_stream_size",
    "entropy_of_streams",
    "used_ocr",
]

# Training rows of the time-based split are those collected before this instant (UTC).
TRAIN_CUTOFF_MICROS = 1_767_225_600_000_000  # 2026-01-01T00:00:00Z

# Number of features an extracted record carries besides the path (40 features + label slot).
FEATURES_EXTRACTED = 41

# Prediction labels of a verdict.
VERDICT_MALICIOUS = "MALICIOUS"
VERDICT_BENIGN = "BENIGN"
