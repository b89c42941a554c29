"""Counts of 64-bit keys as sorted arrays on disk, memory-mapped by workers.

Spark counts the keys: every task sums its own, and each range of keys is
merged in a task of its own and written to the shared checkpoint folder as one
sorted array. Any worker then looks keys up in the mapped files; a table of any
size costs it only the pages that it touches. Keys reach their ranges in steps
of at most ``2 ** STEP_BITS`` ways, so that what a task sends grows with its own
keys, not with the number of ranges. The folder must be mounted at the
same path on all machines. Files are written under another name and renamed,
so a task that is run again does no harm.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docrisk.session import scratch_dir

# Text behind one range of keys, and keys that a task sums before it sends them.
RANGE_BYTES = 32 << 20
BUFFERED_KEYS = 3_000_000
STEP_BITS = 10
# Ranges that a worker keeps mapped, four files each.
OPEN_RANGES = 4096
_MANY = 255

Counted = Iterable[tuple[np.ndarray, np.ndarray | None]]


def _shared_folder(spark: SparkSession) -> str:
    url = urlparse(scratch_dir(spark, f"keys-{uuid.uuid4().hex}"))
    if url.scheme not in ("", "file"):
        raise ValueError("spark.checkpoint.dir must be a folder that all machines mount, such as file:///mnt/shared")
    return unquote(url.path)


def range_bits(docs: DataFrame, text: str = "text") -> int:
    """How many leading bits cut the keys of these texts into ranges of a size that fits a task."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    return max(0, int(size // RANGE_BYTES).bit_length())


def _pack(values: np.ndarray) -> bytes:
    # Bytes of one weight lie together: the leading ones of sorted keys compress to nothing.
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their rows of values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[at], np.add.reduceat(values[order], at, axis=0)


def _split(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The ranges, told by so many leading bits, that sorted keys lie in, and where each begins and ends."""
    parts = keys >> np.uint64(64 - bits) if bits else np.zeros(len(keys), np.uint64)
    starts = np.flatnonzero(parts[1:] != parts[:-1]) + 1
    cuts = np.concatenate([[0], starts, [len(keys)]]) if len(keys) else np.zeros(1, np.int64)
    return parts[cuts[:-1]].astype(np.int64), cuts


@dataclass
class KeyTable:
    """Where a table lies, and sums over all its keys: their number and values,
    and how many have a first value of 1, 2, 3 and 4."""

    folder: str
    bits: int
    width: int
    n_keys: int = 0
    total: int = 0
    of_count: tuple[int, ...] = (0, 0, 0, 0)
    _open: dict[int, tuple] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def part(self, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Keys, values up to 255, and the places and values of larger ones of one range."""
        if number not in self._open:
            kinds = (("keys", np.uint64), ("few", np.uint8), ("at", np.int64), ("many", np.int64))
            if len(self._open) >= OPEN_RANGES:
                self._open.pop(next(iter(self._open)))
            paths = [(f"{self.folder}/{number}.{name}", kind) for name, kind in kinds]
            self._open[number] = tuple(np.memmap(p, kind, "r") if os.path.exists(p) and os.path.getsize(p) else np.zeros(0, kind) for p, kind in paths)
        return self._open[number]

    def values(self, number: int, places: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Rows of values at these places of one range."""
        _, few, at, many = self.part(number)
        out = few.reshape(-1, self.width)[places].astype(np.int64)
        if len(at):
            rows, columns = np.nonzero(out == _MANY)
            row = rows + (places.start or 0) if isinstance(places, slice) else places[rows]
            out[rows, columns] = many[np.searchsorted(at, row * self.width + columns)]
        return out

    def _known(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each range: where the keys that it has stand among these sorted keys, and in the range."""
        numbers, cuts = _split(keys, self.bits)
        for number, first, last in zip(numbers.tolist(), cuts[:-1], cuts[1:]):
            own, known = keys[first:last], self.part(number)[0]
            if len(known):
                places = np.minimum(np.searchsorted(known, own), len(known) - 1)
                hit = np.flatnonzero(known[places] == own)
                yield number, first + hit, places[hit]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Rows of values of sorted keys; zeros for a key that the table lacks."""
        out = np.zeros((len(keys), self.width), np.int64)
        for number, at, places in self._known(keys):
            out[at] = self.values(number, places)
        return out

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """A number from 1 for each of these sorted keys, no two alike and little
        above the size of the table; 0 for a key that the table lacks."""
        out = np.zeros(len(keys), np.uint64)
        for number, at, places in self._known(keys):
            out[at] = (places << self.bits | number) + 1
        return out

    def find_each(self, keys: np.ndarray) -> np.ndarray:
        """``find`` for keys in any order."""
        order = np.argsort(keys)
        out = np.empty((len(keys), self.width), np.int64)
        out[order] = self.find(keys[order])
        return out


def count_keys(
    rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Counted], bits: int, width: int = 1, least: int = 1, step_bits: int = STEP_BITS
) -> KeyTable:
    """Sums the values of all keys that ``keys_of`` finds in ``rows``.

    ``keys_of`` gives (keys, rows of ``width`` values, or None for ones). Keys
    whose first value stays below ``least`` are left out. Keys must be evenly
    spread hashes, so that their ranges are of like size.
    """
    table = KeyTable(_shared_folder(rows.sparkSession), bits, width)

    def dealt(keys: list[np.ndarray], values: list[np.ndarray], known: int) -> dict[str, pa.Array]:
        """Sums of these keys, a row for each range of ``known`` leading bits."""
        found, sums = _summed(np.concatenate(keys), np.concatenate(values))
        parts, cuts = _split(found, known)
        spans = list(zip(cuts[:-1], cuts[1:]))
        # Sums of one task nearly always fit 32 bits; the length of a row's counts tells.
        sums = sums if len(sums) and sums.max() >> 32 else sums.astype(np.uint32)
        return {
            "part": pa.array(parts.astype(np.int32)),
            "keys": pa.array([_pack(found[a:b]) for a, b in spans], pa.binary()),
            "counts": pa.array([_pack(sums[a:b].ravel()) for a, b in spans], pa.binary()),
        }

    def unpacked(group: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
        keys, values = [_unpack(x.as_py(), np.uint64) for x in group["keys"]], []
        for found, packed in zip(keys, group["counts"]):
            kind = np.int64 if packed.as_buffer().size == 8 * width * len(found) else np.uint32
            values.append(_unpack(packed.as_buffer(), kind).reshape(-1, width).astype(np.int64))
        return keys, values

    def dealt_on(finer: int) -> Callable[[pa.Table], pa.Table]:
        return lambda group: pa.table(dealt(*unpacked(group), finer))

    known = min(bits, step_bits)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, held = [], [], 0
        for batch in batches:
            for found, counts in keys_of(batch):
                keys.append(found)
                values.append(np.ones((len(found), width), np.int64) if counts is None else counts)
                held += len(found)
                if held >= BUFFERED_KEYS:
                    full = pa.RecordBatch.from_pydict(dealt(keys, values, known))
                    keys, values, held = [], [], 0
                    yield full
        if held:
            yield pa.RecordBatch.from_pydict(dealt(keys, values, known))

    def merged(group: pa.Table) -> pa.Table:
        part = group["part"][0].as_py()
        keys, values = _summed(*map(np.concatenate, unpacked(group)))
        keep = values[:, 0] >= least
        keys, flat = keys[keep], values[keep].ravel()
        at = np.flatnonzero(flat >= _MANY)
        os.makedirs(table.folder, exist_ok=True)
        for name, array in (("keys", keys), ("few", np.minimum(flat, _MANY).astype(np.uint8)), ("at", at), ("many", flat[at])):
            path = f"{table.folder}/{part}.{name}"
            array.tofile(other := f"{path}.{uuid.uuid4().hex}")
            os.replace(other, path)
        first = flat[::width]
        return pa.table({"n": [len(keys)], "total": [int(first.sum())], **{f"of{i}": [int((first == i).sum())] for i in range(1, 5)}})

    sums_of = "part int, keys binary, counts binary"
    sent = rows.mapInArrow(mapped, sums_of)
    for reached in range(known, bits, step_bits):
        finer = min(bits, reached + step_bits)
        # A coarse range is dealt on by as many tasks as it has ranges, each with its share of the rows.
        shared = sent.withColumn("share", F.pmod(F.xxhash64("keys"), F.lit(1 << (bits - reached))))
        sent = shared.groupBy("part", "share").applyInArrow(dealt_on(finer), sums_of)
    parts = sent.groupBy("part").applyInArrow(merged, "n long, total long, of1 long, of2 long, of3 long, of4 long")
    sums = parts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in parts.columns]).first()
    table.n_keys, table.total, table.of_count = sums[0], sums[1], tuple(sums[2:])
    return table
