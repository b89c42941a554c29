"""Static features of document files, computed from their bytes.

Every feature is a column expression over the file content, so extraction of
a whole corpus is one shuffle-free projection: tasks read file rows and emit
feature rows. Text is the content decoded as UTF-8 with invalid bytes
dropped; lengths count characters. Keywords, patterns and delimiters are
parameters with PDF defaults from ``docrisk.schema``.

Only the stream entropy needs per-character arithmetic Spark SQL lacks; it
runs as an Arrow-batched pandas UDF over the stream bodies of each file.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docrisk import schema as S

REPLACEMENT = "\ufffd"
# Stands in for replacement characters that a file really holds; not a character itself.
KEPT = "\U0010ffff\ufffe"


def decoded(content: str | Column = "content") -> Column:
    """Content as text: UTF-8 with invalid byte sequences dropped."""
    c = F.col(content) if isinstance(content, str) else content
    real, kept = F.lit(REPLACEMENT), F.lit(KEPT)
    valid = F.make_valid_utf8(F.replace(c.cast("string"), real, kept))
    return F.replace(F.replace(valid, real, F.lit("")), kept, real)


def occurrences(text: Column, token: str) -> Column:
    """Non-overlapping, case-sensitive occurrences of a literal token."""
    return ((F.length(text) - F.length(F.replace(text, F.lit(token), F.lit("")))) / F.lit(len(token))).cast("long")


def up_to_last(text: Column, closer: str) -> Column:
    """The text up to its last closer, empty without one. Nothing that the closer
    ends lies beyond, and the cut keeps lazy patterns linear on files that open
    much and never close it."""
    tail = F.length(F.substring_index(text, closer, -1))
    keep = (F.length(text) - tail).cast("int")
    return F.when(F.instr(text, closer) > 0, F.substring(text, F.lit(1), keep)).otherwise(F.lit(""))


def bodies(text: Column, opener: str, closer: str) -> Column:
    """Texts strictly between each opener and the nearest later closer,
    scanning left to right and resuming after each closer."""
    pattern = f"(?s){_quote(opener)}(.*?){_quote(closer)}"
    return F.regexp_extract_all(up_to_last(text, closer), F.lit(pattern), F.lit(1))


def _quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in s)


def file_facts(content: str = "content", magic: str = "%PDF") -> list[Column]:
    """file_size in bytes, and valid_pdf_header: the decoded first 1,024 bytes start with ``magic``."""
    head = decoded(F.substring(F.col(content), 1, 1024))
    return [
        F.coalesce(F.length(F.col(content)), F.lit(0)).cast("long").alias("file_size"),
        F.coalesce(head.startswith(magic), F.lit(False)).cast("long").alias("valid_pdf_header"),
    ]


def keyword_counts(text: Column, keywords: list[tuple[str, str]] = S.KEYWORD_COUNTS) -> list[Column]:
    return [F.coalesce(occurrences(text, kw), F.lit(0)).alias(name) for name, kw in keywords]


def stream_stats(text: Column) -> list[Column]:
    """stream and endstream counts, and the mean length of non-empty stream bodies."""
    non_empty = F.filter(bodies(text, "stream", "endstream"), lambda b: F.length(b) > 0)
    total = F.aggregate(non_empty, F.lit(0).cast("long"), lambda acc, b: acc + F.length(b))
    avg = F.when(F.size(non_empty) > 0, total / F.size(non_empty)).otherwise(F.lit(0.0))
    return [
        F.coalesce(occurrences(text, "stream"), F.lit(0)).alias("stream_count"),
        F.coalesce(occurrences(text, "endstream"), F.lit(0)).alias("endstream_count"),
        F.coalesce(avg, F.lit(0.0)).cast("double").alias("average_stream_size"),
    ]


def _entropy_bits(body: str) -> float:
    codes = np.frombuffer(body.encode("utf-32-le"), dtype=np.uint32) % 256
    counts = np.bincount(codes, minlength=256)
    p = counts[counts > 0] / codes.size
    return float(-(p * np.log2(p)).sum())


@F.pandas_udf(T.DoubleType())
def _mean_entropy(bodies_col: pd.Series) -> pd.Series:
    out = []
    for arr in bodies_col:
        if arr is None:
            out.append(0.0)
            continue
        vals = [_entropy_bits(b) for b in arr if b]
        out.append(float(sum(vals) / len(vals)) if vals else 0.0)
    return pd.Series(out)


def stream_entropy(text: Column) -> Column:
    """Unweighted mean over non-empty stream bodies of the Shannon entropy in
    bits of their characters binned by code point mod 256; 0.0 if none."""
    return _mean_entropy(bodies(text, "stream", "endstream")).alias("entropy_of_streams")


# Escaped name tokens: a '/' and ASCII letters, then one of four escapes.
NAME_ESCAPES = [
    r"/[a-zA-Z]*#\p{Nd}{2}",
    r"/[a-zA-Z]*%[0-9a-fA-F]{2}",
    r"/[a-zA-Z]*\\x[0-9a-fA-F]{2}",
    r"/[a-zA-Z]*\\[0-7]{1,3}",
]


def name_obfuscations(text: Column) -> Column:
    total = None
    for p in NAME_ESCAPES:
        c = F.regexp_count(text, F.lit(p))
        total = c if total is None else total + c
    return F.coalesce(total, F.lit(0)).cast("long").alias("name_obfuscations")


# A web address with an explicit port of at least four digits; white space is Unicode's plus U+001C-U+001F.
PORT_PATTERN = r"(?U)https?://[^:\s\x1c-\x1f]+:\p{Nd}{4}"


def nonstandard_port(text: Column) -> Column:
    return F.coalesce(text.rlike(PORT_PATTERN), F.lit(False)).cast("long").alias("uses_nonstandard_port")


# What follows each 'http://' or 'https://', inside another address too, up to a
# space, a control character or a mark that ends the server's part.
AUTHORITY_PATTERN = r"""(?=https?://([^\x00-\x20/\\?#()<>\[\]{}"']*))"""


def linked_hosts(files: DataFrame, content: str = "content") -> DataFrame:
    """Hosts that files link to: (host, files, contents, port_files).

    ``files`` counts the rows that name a host, ``contents`` their distinct
    contents, and ``port_files`` those that add a port of four digits or more.
    Hosts compare without regard to the case of A-Z.
    """
    servers = F.transform(F.regexp_extract_all(decoded(content), F.lit(AUTHORITY_PATTERN), F.lit(1)), lambda a: F.substring_index(a, "@", -1))
    host = lambda s: F.translate(F.substring_index(s, ":", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    ported = F.filter(servers, lambda s: F.rlike(s, F.lit("^[^:]*:[0-9]{4}")))
    named = [F.transform(F.array_distinct(F.transform(group, host)), lambda h: F.struct(h.alias("host"), F.lit(port).alias("port"))) for group, port in ((servers, False), (ported, True))]
    found = files.select(F.sha2(content, 256).alias("_content"), F.explode(F.concat(*named)).alias("_h")).select("_content", "_h.*").filter("host != ''")
    return found.groupBy("host").agg(
        F.count_if(~F.col("port")).alias("files"), F.count_distinct("_content").alias("contents"), F.count_if("port").alias("port_files")
    )


def keyword_cooccurrence(text: Column, keywords: list[str] = S.BEHAVIOURAL_KEYWORDS, min_hits: int = 2) -> Column:
    """Number of object bodies holding at least ``min_hits`` distinct keywords."""

    def hits(b):
        total = None
        for k in keywords:
            c = F.when(F.instr(b, k) > 0, F.lit(1)).otherwise(F.lit(0))
            total = c if total is None else total + c
        return total

    objs = bodies(text, "obj", "endobj")
    return F.coalesce(F.size(F.filter(objs, lambda b: hits(b) >= min_hits)), F.lit(0)).cast("long").alias(
        "has_multiple_behavioral_keywords_in_one_object"
    )


OBJECT_ID = r"(?<![0-9])([0-9]+)\s+[0-9]+\s+obj\b"


def structure_census(text: Column) -> list[Column]:
    """Images over pages, distinct font names, cross-reference length (largest
    object number + 1) and the number of distinct objects, read from the object syntax."""
    # A number too large for an object id is none.
    ids = F.array_compact(F.transform(F.regexp_extract_all(text, F.lit(OBJECT_ID), F.lit(1)), lambda x: x.try_cast("long")))
    fonts = F.array_distinct(F.regexp_extract_all(text, F.lit(r"/BaseFont\s*/([^\s/<>\[\]()]+)"), F.lit(1)))
    return [
        F.coalesce(F.regexp_count(text, F.lit(r"/Subtype\s*/Image\b")), F.lit(0)).cast("long").alias("image_count"),
        F.coalesce(F.size(fonts), F.lit(0)).cast("long").alias("font_object_count"),
        F.coalesce(F.array_max(ids) + 1, F.lit(0)).cast("long").alias("object_count"),
        F.coalesce(F.size(F.array_distinct(ids)), F.lit(0)).cast("long").alias("xref_entries"),
    ]


def metadata_features(text: Column) -> list[Column]:
    """encrypted, page_count, metadata_size (length of the Info dictionary) and
    title_chars (0 without a title). Copies under other names get the same values."""
    info_id = F.regexp_extract(text, r"/Info\s+([0-9]+)\s+[0-9]+\s+R", 1)
    pattern = F.concat(F.lit(r"(?s)(?<![0-9])"), info_id, F.lit(r"\s+[0-9]+\s+obj(.*?)endobj"))
    info = F.when(info_id != "", F.call_function("regexp_extract", up_to_last(text, "endobj"), pattern, F.lit(1)))
    opened = F.instr(info, "<<")
    dictionary = F.when(opened > 0, F.substring(up_to_last(info, ">>"), opened, F.length(info))).otherwise("")
    dictionary = F.when(F.length(dictionary) >= 4, dictionary).otherwise("")
    title = F.regexp_extract(up_to_last(info, ")"), r"(?s)/Title\s*\((.*?)\)", 1)
    has_info = F.coalesce(F.length(dictionary) > 0, F.lit(False))
    return [
        F.coalesce(F.instr(text, "/Encrypt") > 0, F.lit(False)).cast("long").alias("encrypted"),
        F.coalesce(F.regexp_count(text, F.lit(r"/Type\s*/Page(?![a-zA-Z])")), F.lit(0)).cast("long").alias("page_count"),
        F.when(has_info, F.length(dictionary)).otherwise(F.lit(0)).cast("long").alias("metadata_size"),
        F.when(has_info, F.length(title)).otherwise(F.lit(0)).cast("long").alias("title_chars"),
    ]


# Text-showing operators: a literal string before Tj, or the strings of an array before TJ.
# Possessive, so a long string takes no stack; an escaped parenthesis opens none.
TJ_LITERAL = r"(?<!\\)\(((?:[^()\\]++|\\.)*+)\)\s*Tj"
# An array holds strings, numbers and spaces only, so a run of opening brackets is left at once.
TJ_ARRAY = r"(?s)\[((?:[-+.0-9\s]++|\((?:[^()\\]++|\\.)*+\)|<[0-9A-Fa-f\s]*+>)*+)\]\s*+TJ"
ARRAY_STRING = r"(?<!\\)\(((?:[^()\\]++|\\.)*+)\)"


def page_text(text: Column) -> Column:
    """The concatenated text of the Tj and TJ operators."""
    singles = F.regexp_extract_all(text, F.lit(TJ_LITERAL), F.lit(1))
    arrays = F.regexp_extract_all(text, F.lit(TJ_ARRAY), F.lit(1))
    inner = F.flatten(F.transform(arrays, lambda a: F.regexp_extract_all(a, F.lit(ARRAY_STRING), F.lit(1))))
    return F.concat_ws("", F.concat(singles, inner))


def text_length(text: Column, candidates: list[Column] | None = None, ocr: Column | None = None) -> list[Column]:
    """Length of the first non-blank text among the page text and the given
    fallbacks; ``used_ocr`` is 1 when every candidate is blank and the OCR
    step is reached (its text, if given, then counts even if it is empty)."""
    options = [page_text(text), *(candidates or [])]
    blank_to_null = [F.when(F.length(F.trim(c)) > 0, c) for c in options]
    chosen = F.coalesce(*blank_to_null)
    reached_ocr = chosen.isNull()
    final = F.coalesce(chosen, ocr if ocr is not None else F.lit(""))
    return [
        F.coalesce(F.length(final), F.lit(0)).cast("long").alias("text_length"),
        reached_ocr.cast("long").alias("used_ocr"),
    ]


# The error of a file without content, as against an empty one.
UNREADABLE = "unreadable content"


def extract_features(docs: DataFrame, path: str = "file_path", content: str = "content") -> DataFrame:
    """The full feature record of every document, with zero defaults and an
    ``error`` for files that could not be read (empty content)."""
    text = decoded(content)
    t = docs.select(F.col(path).alias("file_path"), F.col(content).alias("_c"), text.alias("_t"))
    raw = F.col("_t")
    cols = [
        *file_facts("_c"),
        *metadata_features(raw),
        *structure_census(raw),
        *keyword_counts(raw),
        *stream_stats(raw),
        stream_entropy(raw),
        name_obfuscations(raw),
        nonstandard_port(raw),
        keyword_cooccurrence(raw),
        *text_length(raw),
        F.lit(0).cast("long").alias("embedded_file_count"),
        F.lit(0.0).alias("average_embedded_file_size"),
    ]
    wide = t.select("file_path", "_c", *cols)
    error = F.when(F.col("_c").isNull(), F.lit(UNREADABLE)).when(F.length("_c") == 0, F.lit("empty file"))
    return wide.select("file_path", *[F.col(f) for f in S.FEATURES], error.alias("error"))


def spread(files: DataFrame, path: str = "file_path") -> DataFrame:
    """Deals files to all cores when their table has fewer splits than that; file
    contents are small rows with much work each, so one split would keep one core busy."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(cores, path) if files.rdd.getNumPartitions() < cores else files


def is_pdf_name(path: Column) -> Column:
    """True when the file name ends in '.pdf' in any case."""
    return F.lower(F.substring_index(path, "/", -1)).endswith(".pdf")


def normalised_path(path: Column) -> Column:
    """A leading 'file://' removed and backslashes turned into '/'."""
    return F.translate(F.regexp_replace(path, r"^file://", ""), "\\", "/")


def pending_documents(files: DataFrame, done: DataFrame, path: str = "file_path") -> DataFrame:
    """PDF-named files whose normalised path is not yet in ``done``."""
    todo = files.filter(is_pdf_name(F.col(path))).withColumn("_norm", normalised_path(F.col(path)))
    seen = done.select(normalised_path(F.col(path)).alias("_norm")).distinct()
    return todo.join(seen, "_norm", "left_anti").drop("_norm")


def scan_gaps(files: DataFrame, path: str = "file_path", length: str = "length") -> DataFrame:
    """PDF-named files that a binary file scan silently skips: empty ones and
    ones whose name starts with '_' or '.'; ``reason`` says which."""
    name = F.substring_index(F.col(path), "/", -1)
    hidden = name.startswith("_") | name.startswith(".")
    empty = F.col(length) == 0
    return files.filter(is_pdf_name(F.col(path)) & (empty | hidden)).select(
        path, length, F.when(empty, "empty").otherwise("hidden_name").alias("reason")
    )

