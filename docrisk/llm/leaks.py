"""Find benchmark passages in documents, re-parameterised ones too.

Both sides are put into a canonical form: numbers, names and units become
typed placeholders. Windows of canonical words are joined by hash. Inside a
window, a slot's pattern says where the same value stood before; a match counts
only if both patterns agree, so that one value always stands for one other.

Windows are joined word for word as well. So exact copies are found of passages
that are mostly placeholders, too, and of those shorter than a window, which
are one window of their own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docrisk.llm.bytehash import LOWER, Spans, blocks, mix, words
from docrisk.session import materialize

WINDOW = 8
# Words of its own that a window needs to be joined with placeholders.
OWN_WORDS = 5
# Share of a passage's windows that a document must hold.
MIN_SHARE = 0.5
# Size in bits of the filter of passage windows: it bounds what each worker gets.
FILTER_BITS = 24
UNITS = [
    "%", "cm", "dollars", "euros", "feet", "g", "hours", "inches", "kg", "km", "l", "lb", "litres", "m", "meters",
    "metres", "miles", "minutes", "ml", "mm", "pounds", "seconds", "years",
]

_ALNUM = np.zeros(256, bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _ALNUM[_first : _last + 1] = True
_DIGIT = np.zeros(256, np.int64)
_DIGIT[0x30:0x3A] = 1
_STOP = np.zeros(256, np.int64)
_STOP[[ord(c) for c in ".!?\n:"]] = 1
# Marks between words. They count in short windows, where "2 + 2" must not be "2.2".
_MARK = np.where(_ALNUM, 0, mix(np.arange(1, 257, dtype=np.uint64)))
_MARK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
_NUMBER, _NAME, _UNIT = np.uint64(11), np.uint64(13), np.uint64(17)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _hashes_of(terms: list[str]) -> np.ndarray:
    out = [Spans(np.frombuffer(t.encode(), np.uint8)).hash(np.array([0]), np.array([len(t.encode())]))[0] for t in terms]
    return np.array(out, np.uint64)


def template_windows(data: np.ndarray, offsets: np.ndarray, lengths: list[int] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, slot pattern) of every window of ``lengths`` words: once with
    placeholders, if enough words are its own, and once word for word, with minus
    its length as the pattern. Without ``lengths``, texts have windows of
    ``WINDOW`` words, and shorter ones a single window of all their words."""
    starts, ends, bounds = words(data, offsets, _ALNUM)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = Spans(LOWER[data]).hash(starts, ends)
    digits, stops = (np.concatenate([[0], np.cumsum(table[data])]) for table in (_DIGIT, _STOP))
    number = digits[ends] - digits[starts] == ends - starts
    opening = np.ones(len(starts), bool)
    opening[1:] = stops[starts[1:]] > stops[ends[:-1]]
    opening[bounds[bounds < len(starts)]] = True
    first, second = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    name = (first >= 65) & (first <= 90) & (second >= 97) & ~opening
    unit = np.zeros(len(starts), bool)
    unit[1:] = number[:-1] & np.isin(hashes[1:], _hashes_of(UNITS))
    slot = number | name | unit
    typed = np.where(number, _NUMBER, np.where(name, _NAME, np.where(unit, _UNIT, hashes)))
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    # How many words ago the same slot value stood in the text; 0 for a new one.
    back = np.zeros(len(starts), np.int64)
    at = np.flatnonzero(slot)
    order = at[np.lexsort((at, hashes[at], owner[at]))]
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    marks = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_MARK[data])])
    between = np.append(np.uint64(0), marks[starts[1:]] - marks[ends[:-1]])
    size = np.diff(bounds)[owner]
    found = []
    for length in lengths or range(1, WINDOW + 1):
        total = len(starts) - length + 1
        if total <= 0:
            continue
        whole = owner[:total] == owner[length - 1 :]
        if lengths is None and length < WINDOW:
            whole &= size[:total] == length
        at = np.flatnonzero(whole)
        if not len(at):
            continue
        template, literal, pattern, slots = (np.zeros(len(at), kind) for kind in (np.uint64, np.uint64, np.int64, np.int64))
        for k in range(length):
            template = mix(template + typed[at + k])
            literal = literal * _STEP + hashes[at + k]
            if k and length < WINDOW:
                literal += mix(between[at + k])
            near = back[at + k]
            pattern = pattern * (WINDOW + 1) + np.where(near <= k, near, 0)
            slots += slot[at + k]
        own = length - slots >= OWN_WORDS
        found += [(owner[at[own]], template[own], pattern[own]), (owner[at], mix(literal), np.full(len(at), -length))]
    return tuple(np.concatenate(part) for part in zip(*found))


def _windows(rows: DataFrame, held: np.ndarray | None = None, lengths: list[int] | None = None) -> DataFrame:
    """(id, template, pattern) of the windows of (id, text), or of those that the filter lets through."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch.column(1)):
                owner, template, pattern = template_windows(data, offsets, lengths)
                if held is not None:
                    bit = template >> np.uint64(64 - FILTER_BITS)
                    hit = (held[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
                    owner, template, pattern = owner[hit], template[hit], pattern[hit]
                ids = batch.column(0).slice(first, last - first).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([ids, pa.array(template.view(np.int64)), pa.array(pattern)], ["id", "template", "pattern"])

    return rows.mapInArrow(found, f"id {rows.schema[0].dataType.simpleString()}, template long, pattern long")


def find_leaks(
    docs: DataFrame, passages: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per document and passage that it holds: doc_id, item_id, n_windows
    (of the passage, found in the document), item_windows and share.

    A document holds a passage if ``MIN_SHARE`` of the passage's windows stand
    in it with placeholders; the counts are of these windows. Failing that, it
    holds the passage if as many of all its windows stand there word for word,
    and the counts are of those, so every exact copy is found. Texts without
    words match nothing; repeated rows count once.
    """
    items = materialize(_windows(passages.select(F.col(item_id), F.col(item_text))).distinct())
    short = [-r["pattern"] for r in items.filter(F.col("pattern").between(1 - WINDOW, -1)).select("pattern").distinct().collect()]
    # The filter is put together from numbers of bytes, each sent once, so its size never grows.
    place = F.shiftrightunsigned("template", 64 - FILTER_BITS)
    bits = items.select(F.shiftright(place, 3).cast("int").alias("byte"), F.pow(F.lit(2), place % 8).cast("int").alias("bit"))
    filled = bits.groupBy("byte").agg(F.bit_or("bit").alias("bits")).toArrow()
    held = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    held[filled["byte"].to_numpy()] = filled["bits"].to_numpy()
    found = _windows(docs.select(F.col(doc_id), F.col(text)), held, [*sorted(short), WINDOW]).distinct()
    both = found.withColumnRenamed("id", "doc_id").join(items.withColumnRenamed("id", "item_id"), ["template", "pattern"])
    literal = (F.col("pattern") < 0).alias("literal")
    sizes = items.groupBy(F.col("id").alias("item_id"), literal).agg(F.count(F.lit(1)).alias("item_windows"))
    counted = both.groupBy("doc_id", "item_id", literal).agg(F.count(F.lit(1)).alias("n_windows")).join(sizes, ["item_id", "literal"])
    share = F.col("n_windows") / F.col("item_windows")
    enough = counted.withColumn("share", share).filter(F.col("share") >= MIN_SHARE)
    first = F.min(F.struct("literal", "n_windows", "item_windows", "share")).alias("first")
    return enough.groupBy("doc_id", "item_id").agg(first).select("doc_id", "item_id", "first.n_windows", "first.item_windows", "first.share")
