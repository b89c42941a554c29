"""Remove passages that stand more than once in the corpus, byte by byte.

A suffix array of all texts would tell which strings repeat, but needs every
suffix at once. A difference cover needs few: of the positions of each text
only those whose number modulo ``PERIOD`` lies in the cover are named, by a hash
of the bytes that follow. For any two equal strings some offset puts both into
the cover, so a string can only repeat if a named position inside it does. Only
strings near such positions are then counted, by a hash over their full length,
one range of hashes at a time; no order of suffixes is built. Every pass reads
whole texts; between passes only hashes are kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docrisk.llm.bytehash import Spans, blocks
from docrisk.llm.keytable import KeyTable, count_keys, range_bits

LENGTH = 400
# Every difference modulo the period is one between two of these numbers.
PERIOD = 183
COVER = [0, 1, 3, 16, 23, 28, 42, 76, 82, 86, 119, 137, 154, 175]
# Bytes that two equal strings share after the offset that puts both into the cover.
NAMED = LENGTH - PERIOD + 1

PROBE = 64


def _samples(offsets: np.ndarray) -> np.ndarray:
    """Positions in the cover, counted from the start of each text, with ``NAMED`` bytes after them."""
    found = []
    for first, last in zip(offsets[:-1], offsets[1:]):
        if last - first >= LENGTH:
            starts = np.add.outer(np.arange(first, last, PERIOD), COVER).ravel()
            found.append(starts[starts + NAMED <= last])
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _near(samples: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of the strings that hold one of these named positions early enough."""
    owner = np.searchsorted(offsets, samples, "right") - 1
    first = np.maximum(samples - PERIOD + 1, offsets[owner])
    last = np.minimum(samples, offsets[owner + 1] - LENGTH) + 1
    some = first < last
    marks = np.bincount(first[some], minlength=offsets[-1] + 1) - np.bincount(last[some], minlength=offsets[-1] + 1)
    return np.flatnonzero(np.cumsum(marks))


def _repeatable(data: np.ndarray, offsets: np.ndarray, names: KeyTable) -> tuple[Spans, np.ndarray]:
    """Hashes of the texts' spans, and the starts of the strings that may repeat."""
    spans, samples = Spans(data), _samples(offsets)
    twice = names.find_each(spans.hash(samples, samples + NAMED))[:, 0] > 1
    return spans, _near(samples[twice], offsets)


def _repeated(spans: Spans, starts: np.ndarray, strings: KeyTable) -> np.ndarray:
    """Starts of repeated strings that together cover what all of them cover.

    Of two repeated strings that touch, those between add nothing, so every
    ``PROBE``-th string is looked up first, and the others only where needed.
    """

    def twice(some: np.ndarray) -> np.ndarray:
        return strings.find_each(spans.hash(some, some + LENGTH))[:, 0] > 1

    probes = starts[::PROBE]
    hit = twice(probes)
    touching = hit[:-1] & hit[1:] & (np.diff(probes) <= LENGTH)
    needed = np.repeat(~np.append(touching, False), PROBE)[: len(starts)]
    needed[::PROBE] = False
    rest = starts[needed]
    return np.concatenate([probes[hit], rest[twice(rest)]])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans,
    kept_sha256 and kept (the remaining bytes).

    Each byte is removed that lies in a string of ``LENGTH`` bytes which also
    starts anywhere else, in the same text too; all strings are judged on the
    input. Null texts count as empty, and shorter texts keep all their bytes.
    Repeated rows repeat each other, so long ones lose all.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    bits = range_bits(rows)

    def named(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, None]]:
        for _, _, data, offsets in blocks(batch.column(0)):
            samples = _samples(offsets)
            yield Spans(data).hash(samples, samples + NAMED), None

    names = count_keys(rows.select("text"), named, bits, least=2)

    def whole(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, None]]:
        for _, _, data, offsets in blocks(batch.column(0)):
            spans, starts = _repeatable(data, offsets, names)
            yield spans.hash(starts, starts + LENGTH), None

    strings = count_keys(rows.select("text"), whole, bits, least=2)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch.column("text")):
                starts = _repeated(*_repeatable(data, offsets, names), strings)
                marks = np.bincount(starts, minlength=len(data) + 1) - np.bincount(starts + LENGTH, minlength=len(data) + 1)
                gone = np.cumsum(marks[: len(data)]) > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                opens[offsets[:-1][offsets[:-1] < len(data)]] = gone[offsets[:-1][offsets[:-1] < len(data)]]
                removed, spans = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, opens))
                kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(np.diff(offsets)), pa.array(np.diff(removed)), pa.array(np.diff(spans)),
                     pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
