"""Interpolated modified Kneser-Ney model of word pairs.

Spark counts words and word pairs of the training texts into sorted hash
arrays, which the workers map into memory to score texts. Pairs are made of the
numbers that words have in the table of words, so no two words are taken for
each other. A pair's probability
is its discounted count plus what the discounts freed, shared out by how many
different words each word follows; that in turn falls back on equal chances for
all words, an unknown one included.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docrisk.llm.bytehash import LOWER, Spans, blocks, mix, unmix, words
from docrisk.llm.keytable import KeyTable, count_keys, range_bits

_END = np.uint64(0x5E9D << 48 | 1)
_LOW = np.uint64(32)
_WORD = np.uint64(1 << 32)
# Numbers of words in pairs have 32 bits; the last ones stand for an unknown word and for the start.
_UNKNOWN, _START = np.uint64(2**32 - 1), np.uint64(2**32 - 2)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and one end, with bounds per text."""
    starts, ends, bounds = words(data, offsets)
    hashes = Spans(LOWER[data]).hash(starts, ends)
    return np.insert(hashes, bounds[1:], _END), bounds + np.arange(len(bounds))


def _numbered(found: np.ndarray, bounds: np.ndarray, table: KeyTable) -> tuple[np.ndarray, np.ndarray]:
    """The number of each token, and of the one before it."""
    distinct, back = np.unique(found, return_inverse=True)
    numbers = table.numbers(distinct)
    numbers = np.where(numbers > 0, numbers % _START, _UNKNOWN)[back]
    before = np.empty_like(numbers)
    before[1:] = numbers[:-1]
    before[bounds[:-1]] = _START
    return numbers, before


def _discounts(of_count: tuple[int, ...]) -> np.ndarray:
    """Discounts of counts 0, 1, 2, and 3 or more, from how many counts are 1 to 4."""
    n1, n2, n3, n4 = (max(n, 1) for n in of_count)
    y = n1 / (n1 + 2 * n2)
    raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    # Small corpora give odd counts of counts; a discount stays inside its count.
    return np.array([0.0, *(min(max(d, 0.05), i - 0.05) for i, d in enumerate(raw, 1))])


@dataclass
class WordModel:
    """Tables of words, pairs and, per word, of what follows and goes before it."""

    words: KeyTable
    pairs: KeyTable
    company: KeyTable
    followed: np.ndarray
    preceded: np.ndarray
    spare: float

    def score(self, found: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: known tokens, log10 probability by words alone, and by the model."""
        distinct, back = np.unique(found, return_inverse=True)
        counts = self.words.find(distinct)[:, 0][back]
        size, kinds = self.words.total, self.words.n_keys
        alone = np.log10((counts + 0.5) / (size + 0.5 * (kinds + 1)))
        numbers, before = _numbered(found, bounds, self.words)
        halves, back = np.unique(np.concatenate([before, numbers | _WORD]), return_inverse=True)
        company = self.company.find_each(mix(halves))
        history, ending = company[back[: len(found)]], company[back[len(found) :], 0]
        pair = self.pairs.find_each(mix(before << _LOW | numbers))[:, 0]
        links = max(self.pairs.n_keys, 1)
        lower = (ending - self.preceded[np.minimum(ending, 3)]) / links + self.spare / (kinds + 1)
        total = np.maximum(history[:, 0], 1)
        freed = np.where(history[:, 0] > 0, history[:, 1:] @ self.followed[1:] / total, 1.0)
        chance = np.maximum(pair - self.followed[np.minimum(pair, 3)], 0) / total + freed * lower
        return tuple(np.add.reduceat(x, bounds[:-1]) for x in ((counts > 0).astype(np.int64), alone, np.log10(chance)))


def fit_words(docs: DataFrame, text: str = "text") -> WordModel:
    """Counts all texts of ``docs``. A null text counts as an empty one, which is one end."""
    rows, bits = docs.select(text), range_bits(docs, text)

    def single(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, None]]:
        for _, _, data, offsets in blocks(batch.column(0)):
            yield tokens(data, offsets)[0], None

    table = count_keys(rows, single, bits)

    def paired(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, None]]:
        for _, _, data, offsets in blocks(batch.column(0)):
            numbers, before = _numbered(*tokens(data, offsets), table)
            yield mix(before << _LOW | numbers), None

    pairs = count_keys(rows, paired, bits)

    def company(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for number in batch.column(0).to_pylist():
            both, counts = unmix(np.array(pairs.part(number)[0])), pairs.values(number)[:, 0]
            follows = np.stack([counts, counts == 1, counts == 2, counts > 2], axis=1)
            yield mix(both >> _LOW), follows
            once = np.zeros_like(follows)
            once[:, 0] = 1
            yield mix(both & np.uint64(0xFFFFFFFF) | _WORD), once

    parts = docs.sparkSession.range(0, 1 << bits, 1, 1 << bits)
    beside = count_keys(parts, company, bits, width=4)
    # Of the words' own entries, how many follow one, two, three and four others.
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                ending = beside.values(number)[unmix(np.array(beside.part(number)[0])) >> _LOW > 0, 0]
                yield pa.RecordBatch.from_arrays([pa.array([int((ending == i).sum())]) for i in range(1, 5)] + [pa.array([len(ending)])], ["n1", "n2", "n3", "n4", "n"])

    sums = parts.mapInArrow(tally, "n1 long, n2 long, n3 long, n4 long, n long").groupBy().sum().first()
    n1, n2, n3, n4, n = (int(x or 0) for x in sums)
    preceded = _discounts((n1, n2, n3, n4))
    spare = (preceded[1:] @ np.array([n1, n2, n - n1 - n2])) / pairs.n_keys if pairs.n_keys else 1.0
    return WordModel(table, pairs, beside, _discounts(pairs.of_count), preceded, float(spare))


def score_texts(docs: DataFrame, model: WordModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for every row of ``docs``.

    ``base_score`` is the text's log10 probability by smoothed word counts,
    ``score`` that by the model; both count the end of the text. A null text
    counts as empty. Perplexity is ``10 ** (-score / n_tokens)``.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch.column("text"), 4 << 20):
                found, bounds = tokens(data, offsets)
                known, alone, score = model.score(found, bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(np.diff(bounds)), pa.array(known), pa.array(alone), pa.array(score)],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"],
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
