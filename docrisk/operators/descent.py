"""Networks and kernel machines fitted by passes over blocks of rows.

Training rows are cut into 32-bit matrices once, which stay with the executors.
A pass sums the loss and its gradient over all blocks with NumPy; the driver only
moves the few thousand weights (L-BFGS). What a task sends depends on the model's
size, never on the rows.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docrisk import schema as S

# Rows whose layer outputs fit in a core's cache.
ROWS_AT_ONCE = 1_024
# The hinge loss is rounded off over this width, so that it has a gradient everywhere.
ROUNDED = 0.05

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float32)


def _vector(features: list[str]):
    return F.array(*[F.col(f).cast("double") for f in features]).alias("x")


def blocks(rows: DataFrame, features: list[str], label: str = S.LABEL) -> tuple[RDD, np.ndarray]:
    """Cached (matrix, labels) blocks of the rows, and the number of rows with label 0 and 1."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = _matrix(batch.column(0)), batch.column(1).to_numpy().astype(np.int8)
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()]) for p in parts], ["x", "y"])

    rows = rows.select(_vector(features), F.col(label).cast("long")).coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    found = rows.mapInArrow(packed, "x binary, y binary").rdd.map(
        lambda r: (np.frombuffer(r["x"], np.float32).reshape(-1, len(features)), np.frombuffer(r["y"], np.int8))
    )
    found = found.persist(StorageLevel.MEMORY_AND_DISK)
    return found, summed(found, lambda x, y: np.bincount(y, minlength=2), 2)


def summed(rows: RDD, of: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``of`` (matrix, labels) over all blocks."""

    def own(part: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
        total = np.zeros(size)
        for x, y in part:
            for first in range(0, len(y), ROWS_AT_ONCE):
                total += of(x[first : first + ROWS_AT_ONCE], y[first : first + ROWS_AT_ONCE])
        yield total

    return np.sum(rows.mapPartitions(own).collect(), axis=0)


def minimise(loss: Loss, start: np.ndarray, steps: int = 200, tolerance: float = 1e-4, memory: int = 10) -> np.ndarray:
    """Weights near ``start`` at which ``loss``, a value and its gradient, is small (L-BFGS).

    Ends when ten steps together lower the loss by less than this share of it."""
    at, (value, slope) = start, loss(start)
    seen, values = deque(maxlen=memory), [value]
    for _ in range(steps):
        way, back = slope.copy(), []
        for s, y in reversed(seen):
            back.append((s @ way) / (s @ y))
            way -= back[-1] * y
        way *= (seen[-1][0] @ seen[-1][1]) / (seen[-1][1] @ seen[-1][1]) if seen else 1 / max(1.0, np.linalg.norm(slope))
        for (s, y), a in zip(seen, reversed(back)):
            way += s * (a - (y @ way) / (s @ y))
        length = 1.0
        while (found := loss(at - length * way))[0] > value - 1e-4 * length * (slope @ way):
            length /= 2
            if length < 1e-4:
                return at
        moved, turned = -length * way, found[1] - slope
        if moved @ turned > 1e-10 * (turned @ turned):
            seen.append((moved, turned))
        at, (value, slope) = at + moved, found
        values.append(value)
        if len(values) > 10 and values[-11] - value < tolerance * abs(value):
            break
    return at


def scored_by(rows: DataFrame, features: list[str], score: Callable[[np.ndarray], np.ndarray], key: str = S.KEY, label: str = S.LABEL) -> DataFrame:
    """(key, label, score) of each row."""

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(2))
                found = pa.array(np.concatenate([score(x[at : at + ROWS_AT_ONCE]) for at in range(0, len(x), ROWS_AT_ONCE)]).astype(np.float64))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], [key, label, "score"])

    kinds = dict(rows.dtypes)
    return rows.select(key, label, _vector(features)).mapInArrow(told, f"`{key}` {kinds[key]}, `{label}` {kinds[label]}, score double")


# --- network ------------------------------------------------------------------


def _layers(weights: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The matrix and the offsets of each layer."""
    out, at = [], 0
    for a, b in zip(sizes, sizes[1:]):
        out.append((weights[at : at + a * b].reshape(a, b).astype(np.float32), weights[at + a * b : at + (a + 1) * b].astype(np.float32)))
        at += (a + 1) * b
    return out


def _forward(x: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """The output of each layer, that of the last one as logarithms of the class probabilities."""
    out = [x]
    for w, b in layers[:-1]:
        with np.errstate(over="ignore"):
            out.append(1 / (1 + np.exp(-(out[-1] @ w + b))))
    last = out[-1] @ layers[-1][0] + layers[-1][1]
    last -= last.max(axis=1, keepdims=True)
    return [*out, last - np.log(np.exp(last).sum(axis=1, keepdims=True))]


def network(train: DataFrame, test: DataFrame, features: list[str], hidden: tuple[int, ...] = (64, 32), seed: int = 42, steps: int = 200) -> DataFrame:
    """(key, label, score) of the test rows by a network with sigmoid ``hidden`` layers and
    a softmax output, fitted to the training rows by cross-entropy."""
    sizes = [len(features), *hidden, 2]
    rows, counts = blocks(train, features)
    n, rng = max(counts.sum(), 1), np.random.default_rng(seed)
    start = np.concatenate([rng.uniform(-2.4, 2.4, (a + 1) * b) / math.sqrt(a) for a, b in zip(sizes, sizes[1:])])

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        layers = _layers(weights, sizes)

        def of(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            out, each = _forward(x, layers), np.arange(len(y))
            missed, off, parts = -out[-1][each, y].sum(dtype=np.float64), np.exp(out[-1]), []
            off[each, y] -= 1
            for number in reversed(range(len(layers))):
                a = out[number]
                parts = [(a.T @ off).ravel(), off.sum(axis=0), *parts]
                if number:
                    off = (off @ layers[number][0].T) * a * (1 - a)
            return np.concatenate([[missed], *parts])

        found = summed(rows, of, 1 + len(weights)) / n
        return found[0], found[1:]

    layers = _layers(minimise(loss, start, steps), sizes)
    rows.unpersist()
    return scored_by(test, features, lambda x: np.exp(_forward(x, layers)[-1][:, 1]))


# --- support vector machine -----------------------------------------------------


def kernel_margins(
    train: DataFrame, features: list[str], gamma: float, C: float = 1.0, dims: int = 256, seed: int = 42, steps: int = 200
) -> Callable[[np.ndarray], np.ndarray]:
    """The margin function of a support vector machine with balanced class weights.

    Its kernel exp(-gamma |x - y|^2) is the inner product of sqrt(2/D) cos(x W + b)
    with W ~ N(0, 2 gamma), b ~ U(0, 2 pi), nearly (Rahimi and Recht 2007). These
    wide rows are made anew in each pass and never stored."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(len(features), dims)).astype(np.float32)
    b = rng.uniform(0.0, 2 * math.pi, size=dims).astype(np.float32)
    rows, counts = blocks(train, features)
    n = max(counts.sum(), 1)
    weigh = n / (2.0 * np.maximum(counts, 1))

    def wide(x: np.ndarray) -> np.ndarray:
        return np.float32(math.sqrt(2.0 / dims)) * np.cos(x @ w + b)

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        inner, offset = weights[:-1].astype(np.float32), weights[-1]

        def of(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            z, side = wide(x), np.where(y == 1, 1.0, -1.0)
            short = np.maximum(1 - side * (z @ inner + offset), 0)
            missed = np.where(short < ROUNDED, short**2 / (2 * ROUNDED), short - ROUNDED / 2)
            push = -side * weigh[y] * np.minimum(short / ROUNDED, 1)
            return np.concatenate([[weigh[y] @ missed], push.astype(np.float32) @ z, [push.sum()]])

        found = summed(rows, of, 1 + len(weights)) / n
        # Only the offset is free of the penalty 1 / (2 C n) on squared weights.
        pulled = np.append(weights[:-1], 0.0) / (C * n)
        return found[0] + pulled @ weights / 2, found[1:] + pulled

    found = minimise(loss, np.zeros(dims + 1), steps)
    rows.unpersist()
    return lambda x: wide(x) @ found[:-1].astype(np.float32) + found[-1]
