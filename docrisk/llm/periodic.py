"""Find periodic runs of words: passages that repeat one stretch four times or more.

A run with a period of ``B`` to ``2 * B - 1`` words holds a block of ``B`` words,
starting at a multiple of ``B``, that stands again one period further on. So at
each power of two ``B``, every block is compared with all places of the window
that follows it: the sums of squared differences of their word numbers, one for
each distance, are one convolution, exact in whole numbers modulo a prime. A sum
of zero gives a distance, from which a run is extended word by word; a sum that
is a multiple of the prime by chance does no harm.

Exact tests leave few blocks to convolve and few runs to extend: all words of a
periodic block stand again within one period, and what lies inside a known run
of a shorter period starts no other one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docrisk.llm.bytehash import Spans, blocks, mix, words

MIN_WORDS = 6
MIN_REPEATS = 4
# 3 * 2**30 + 1: has roots of unity for texts of any length, and 5 generates them.
_PRIME = 3221225473
_P = np.uint64(_PRIME)
_BASE = 0x9E3779B97F4A7C15
# Numbers that are convolved at once.
_CHUNK = 1 << 18


def _powers(factor: int, count: int) -> np.ndarray:
    """Powers 0 to ``count - 1`` of a factor, modulo the prime."""
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(factor, len(out), _PRIME)) % _P])
    return out[:count]


def _transform(values: np.ndarray, root: int) -> np.ndarray:
    """Number-theoretic transform of each row; the length is a power of two."""
    rows, size = values.shape
    out, left = values.reshape(rows, size, 1), size
    while left > 1:
        left //= 2
        first, second = out[:, :left], out[:, left:]
        turned = (first + _P - second) % _P * _powers(root, left)[:, None] % _P
        out = np.stack([(first + second) % _P, turned], axis=2).reshape(rows, left, -1)
        root = root * root % _PRIME
    return out.reshape(rows, size)


def mismatches(numbers: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Sums of squared differences, modulo the prime, between the ``size`` numbers
    at each start (row) and those ``size`` to ``2 * size - 1`` places further on."""
    root = pow(5, (_PRIME - 1) // (2 * size), _PRIME)
    block, window = np.zeros((2, len(starts), 2 * size), np.uint64)
    block[:, :size] = numbers[starts[:, None] + np.arange(size)]
    window[:, :-1] = numbers[starts[:, None] + np.arange(size, 3 * size - 1)]
    # With the block turned round, the product of the transforms is a correlation.
    product = _transform(np.roll(block[:, ::-1], 1, axis=1), root) * _transform(window, root) % _P
    both = _transform(product, pow(root, -1, _PRIME))[:, :size] * np.uint64(pow(2 * size, -1, _PRIME)) % _P
    squares = np.cumsum(window * window % _P, axis=1)
    there = squares[:, size - 1 : -1].copy()
    there[:, 1:] -= squares[:, : size - 1]
    own = (block * block % _P).sum(axis=1, keepdims=True)
    return (own + there + np.uint64(2) * (_P - both)) % _P


def _extend(numbers: np.ndarray, bounds: tuple[int, int], start: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``start`` inside a text where words one period apart are equal."""
    first, last = bounds[0], bounds[1] - period
    end, begin, step = start, start, 64
    while end < last:
        other = np.flatnonzero(numbers[end : min(end + step, last)] != numbers[end + period : min(end + step, last) + period])
        if len(other):
            end += int(other[0])
            break
        end, step = min(end + step, last), step * 2
    step = 64
    while begin > first:
        back = max(begin - step, first)
        other = np.flatnonzero(numbers[back:begin] != numbers[back + period : begin + period])
        if len(other):
            begin = back + int(other[-1]) + 1
            break
        begin, step = back, step * 2
    return begin, end + period


def find_runs(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """(text, start, length, period) of every run, sorted, for texts whose words
    are ``bounds[i]:bounds[i + 1]`` of the hashes; starts count inside the text.

    A run is a stretch that its smallest period fits into ``MIN_REPEATS`` times,
    has ``MIN_WORDS`` words at least, and is not extended by a neighbouring word.
    """
    total, longest = len(hashes), int(np.diff(bounds).max(initial=0))
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # Equal words of different texts get different numbers, so no match crosses texts.
    _, numbers = np.unique(mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))), return_inverse=True)
    order = np.argsort(numbers, kind="stable")
    same = numbers[order[1:]] == numbers[order[:-1]]
    again = np.full(total, 2 * total + 2)
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    sums = power = padded = None
    known_end, found, size = np.zeros(total, np.int64), {}, 1
    while MIN_REPEATS * size <= longest:
        starts = np.arange(0, total - size + 1, size)
        starts = starts[again[: len(starts) * size].reshape(-1, size).max(axis=1) < 2 * size]
        starts = starts[known_end[starts] < np.minimum(starts + 3 * size - 1, bounds[owner[starts] + 1])]
        if len(starts) and sums is None:
            padded = np.concatenate([numbers, np.full(longest, total)]).astype(np.uint64)
            power = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(total, _BASE, np.uint64)]))
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(padded[:total]) * power[:total])])
        new = []
        for chunk in np.array_split(starts, -(-len(starts) * size // _CHUNK)) if len(starts) else []:
            row, place = np.nonzero(mismatches(padded, chunk, size) == 0)
            start, period = chunk[row], place + size
            # The first block of a run has three periods ahead of it, equal one period apart.
            some = (start + 3 * period <= bounds[owner[start] + 1]) & (known_end[start] < start + period + size)
            start, period = start[some], period[some]
            ahead = (sums[start + 2 * period] - sums[start]) * power[period] == sums[start + 3 * period] - sums[start + period]
            start, period = start[ahead], period[ahead]
            order = np.lexsort((start, period))
            start, period = start[order], period[order]
            follows = (period[1:] == period[:-1]) & (start[1:] - start[:-1] == size)
            new += zip(*(x[np.append(True, ~follows)[: len(x)]].tolist() for x in (start, period)))
        for start, period in new:
            text = int(owner[start])
            begin, end = _extend(numbers, (int(bounds[text]), int(bounds[text + 1])), start, period)
            if end - begin >= max(MIN_WORDS, MIN_REPEATS * period):
                found[begin, end] = min(period, found.get((begin, end), period))
                known_end[begin:end] = np.maximum(known_end[begin:end], end)
        size *= 2
    runs = [(int(owner[begin]), begin - int(bounds[owner[begin]]), end - begin, period) for (begin, end), period in found.items()]
    return np.array(sorted(runs, key=lambda r: (r[0], r[1], r[3])), np.int64).reshape(-1, 4)


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, runs (start, length and period in
    words, by start and period) and collapsed, the text's words without what
    repeats the first period of a run, joined by one space.

    Words are parted by ASCII white space. Null texts count as empty and have no
    runs. Texts are judged one by one, so repeated rows give equal results, and
    an empty table gives an empty one.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch.column("text")):
                starts, ends, bounds = words(data, offsets)
                runs = find_runs(Spans(data).hash(starts, ends), bounds)
                cuts = np.searchsorted(runs[:, 0], np.arange(last - first + 1))
                out = []
                for i in range(last - first):
                    own = data[offsets[i] : offsets[i + 1]].tobytes().split()
                    if cuts[i] < cuts[i + 1]:
                        kept = np.ones(len(own), bool)
                        for start, length, period in runs[cuts[i] : cuts[i + 1], 1:]:
                            kept[start + period : start + length] = False
                        own = [own[k] for k in np.flatnonzero(kept)]
                    out.append(b" ".join(own))
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], fields=list(run)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), lists, pa.array(out, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"]
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(collapsed, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
