"""Quality classifier: random-indexing word vectors and a small network.

Every word has a fixed random index vector. A word's own vector is the sum of
the index vectors of its neighbours over the whole corpus, so words that stand
in like company have like vectors; no model of the texts is fitted. A text is
the mean and spread of its word vectors. A two-layer network learns from the
labelled texts, and a temperature fitted on rows that it did not see turns its
output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docrisk.llm.bytehash import Spans, blocks, mix, words
from docrisk.llm.running import uniform_hash
from docrisk.session import materialize

# Words share this many vectors by hash, so the table has a fixed size.
WORD_SLOTS = 1 << 14
SIZE = 32
# Labelled texts taken to learn from, at most.
LEARN_ROWS = 20_000
HIDDEN = 24

# Runs of letters and digits, and runs of marks, are words of their own.
_KINDS = np.full(256, 2, np.uint8)
_KINDS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _KINDS[_first : _last + 1] = 1
_AGAIN = 0


def word_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vector slot of each word and the bounds per text. A word that
    repeats the word before the last mark, or the last word, has a slot of its own."""
    starts, ends, bounds = words(data, offsets, _KINDS)
    hashes = Spans(data).hash(starts, ends)
    slots = (hashes >> np.uint64(50)).astype(np.int64)
    for back in (1, 2):
        slots[back:][hashes[back:] == hashes[:-back]] = _AGAIN
    return slots, bounds


def _neighbour_sums(slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Adds, for every word, two signed entries of each neighbour's index vector."""
    sums = np.zeros(WORD_SLOTS * SIZE)
    inner = np.ones(len(slots), bool)
    inner[bounds[bounds < len(slots)]] = False
    left = np.flatnonzero(inner) - 1
    index = mix(slots.astype(np.uint64) + np.uint64(1))
    for word, other in ((left, left + 1), (left + 1, left)):
        for shift in (0, 20):
            bits = index[other] >> np.uint64(shift)
            entry = slots[word] * SIZE + (bits & np.uint64(SIZE - 1)).astype(np.int64)
            sums += np.bincount(entry, np.where(bits >> np.uint64(10) & np.uint64(1), 1.0, -1.0), len(sums))
    return sums


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors of all word slots, summed over every text of ``docs``."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORD_SLOTS * SIZE)
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0), 4 << 20):
                total += _neighbour_sums(*word_slots(data, offsets))
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["sums"])

    parts = docs.select(text).mapInArrow(summed, "sums binary").rdd.map(lambda r: np.frombuffer(r[0], np.float32).astype(np.float64))
    # Sums meet in a tree, so no task adds up more than a few tables.
    vectors = parts.treeReduce(np.add, 3).reshape(WORD_SLOTS, SIZE) if parts.getNumPartitions() else np.zeros((WORD_SLOTS, SIZE))
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(slots: np.ndarray, bounds: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each text, its length, and the share of repeated words."""
    counts = np.diff(bounds)
    full = np.flatnonzero(counts)
    out = np.zeros((len(counts), 2 * SIZE + 2), np.float32)
    if len(full):
        found = vectors[slots]
        at = bounds[:-1][full]
        n = counts[full, None]
        mean = np.add.reduceat(found, at) / n
        square = np.add.reduceat(found * found, at) / n
        out[full, :SIZE], out[full, SIZE : 2 * SIZE] = mean, np.sqrt(np.maximum(square - mean * mean, 0))
        out[full, -1] = np.add.reduceat((slots == _AGAIN).astype(np.float32), at) / n[:, 0]
    out[:, -2] = np.log1p(counts) / 10
    return out


@dataclass
class QualityNetwork:
    """Two layers with tanh between, and the temperature of its output."""

    centre: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def output(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh(((x - self.centre) / self.scale) @ self.first[:-1] + self.first[-1])
        return hidden @ self.second[:-1] + self.second[-1]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.output(x) / self.temperature, -30, 30)))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, steps: int = 1500, seed: int = 7) -> QualityNetwork:
        """Learns from four fifths of the rows and sets the temperature on the rest."""
        rng = np.random.default_rng(seed)
        x, y = x.astype(np.float64), y.astype(np.float64)
        net = cls(x.mean(0) if len(x) else np.zeros(x.shape[1]), x.std(0) + 1e-3 if len(x) else np.ones(x.shape[1]),
                  rng.normal(0, x.shape[1] ** -0.5, (x.shape[1] + 1, HIDDEN)), np.zeros(HIDDEN + 1))
        if not len(x):
            return net
        held = np.arange(len(x)) % 5 == 4
        learn = np.flatnonzero(~held)
        moments = [np.zeros_like(p) for p in (net.first, net.second, net.first, net.second)]
        for step in range(1, steps + 1):
            rows = rng.choice(learn, min(512, len(learn)))
            scaled = (x[rows] - net.centre) / net.scale
            hidden = np.tanh(scaled @ net.first[:-1] + net.first[-1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ net.second[:-1] + net.second[-1], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, net.second[:-1]) * (1 - hidden**2)
            slopes = [np.vstack([scaled.T @ back, back.sum(0)]) + 1e-4 * net.first, np.append(hidden.T @ error, error.sum()) + 1e-4 * net.second]
            for i, weights in enumerate((net.first, net.second)):
                moments[i] = 0.9 * moments[i] + 0.1 * slopes[i]
                moments[i + 2] = 0.999 * moments[i + 2] + 0.001 * slopes[i] ** 2
                weights -= 0.01 * (moments[i] / (1 - 0.9**step)) / (np.sqrt(moments[i + 2] / (1 - 0.999**step)) + 1e-8)
        if held.any():
            raw, truth = net.output(x[held]), y[held]

            def loss(t: float) -> float:
                p = np.clip(1 / (1 + np.exp(-np.clip(raw / t, -30, 30))), 1e-9, 1 - 1e-9)
                return -(truth * np.log(p) + (1 - truth) * np.log(1 - p)).mean()

            net.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
        return net


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """(doc_id, score) for every row of ``docs``: the probability of label 1.

    ``labels`` has doc_id and the label, 0 or 1; null labels are left out, and
    up to ``LEARN_ROWS`` rows, picked by hash, are learned from. Word vectors
    come from all texts. Null and empty texts are scored as texts without words.
    """
    vectors = word_vectors(docs, text)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch.column("text")):
                x = pooled(*word_slots(data, offsets), vectors)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), pa.array([r.tobytes() for r in x], pa.binary())], ["doc_id", "x"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    texts = materialize(rows.mapInArrow(described, f"doc_id {kind}, x binary"))
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("double").alias("label")).filter("label is not null")
    total = known.count()
    picked = known.filter(uniform_hash("doc_id", F.lit("quality")) < LEARN_ROWS / max(total, 1))
    sample = texts.join(picked, "doc_id").orderBy("doc_id", "x").select("x", "label").toArrow()
    x = np.frombuffer(b"".join(sample["x"].to_pylist()), np.float32).reshape(-1, 2 * SIZE + 2)
    network = QualityNetwork.fit(x, sample["label"].to_numpy())

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column("x").to_pylist()), np.float32).reshape(-1, 2 * SIZE + 2)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(network.probability(x).astype(np.float64))], ["doc_id", "score"])

    return texts.mapInArrow(scored, f"doc_id {kind}, score double")
