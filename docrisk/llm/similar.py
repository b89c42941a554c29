"""Join documents whose five-word shingles are alike, with Bayesian pruning.

Equal texts are one class from the start. Each class has a signature of MinHash
values; classes that agree in a band of values meet as candidates. A pair's
values are compared a few at a time, and the pair is dropped as soon as the
posterior probability that its similarity reaches the threshold falls below a
tolerance. What is left is verified exactly on the whole texts.

Groups of many near copies are cut into cells of bounded size, and a cell's
partners travel as one list per document, so pairs are never rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docrisk.llm.bytehash import Spans, blocks, mix, sequences, words
from docrisk.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_VALUES = 32, 5
VALUES = BANDS * BAND_VALUES
# Values compared before each test, and the posterior below which a pair is dropped.
# A pair at the threshold is dropped with a chance of 7e-9 and shares no band with
# one of 2.8e-6; both chances fall fast above it.
STEP = 32
TOLERANCE = 1e-9
# Documents of one group that meet in one cell, at most about twice this many.
CELL_ROWS = 256

_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, VALUES, dtype=np.uint64) | np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes with bounds per text. A text of one to four words is one shingle."""
    starts, ends, bounds = words(data, offsets)
    hashes = Spans(data).hash(starts, ends)
    out, at = sequences(hashes, bounds, SHINGLE_WORDS)
    few = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < SHINGLE_WORDS))
    if len(few):
        short = np.zeros(len(few), np.uint64)
        for k in range(SHINGLE_WORDS - 1):
            inside = bounds[few] + k < bounds[few + 1]
            short[inside] = mix(short[inside] + hashes[bounds[few][inside] + k])
        out = np.insert(out, at[few], short)
        at = at + np.searchsorted(few, np.arange(len(at)), "left")
    return out, at


def signatures(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(has shingles, MinHash values of one byte each) of every text."""
    found, at = shingles(data, offsets)
    full = np.flatnonzero(np.diff(at))
    out = np.zeros((len(offsets) - 1, VALUES), np.uint8)
    if len(full):
        for k, factor in enumerate(_FACTORS):
            least = np.minimum.reduceat(found * factor, at[full])
            out[full, k] = mix(least) & np.uint64(255)
    return np.diff(at) > 0, out


@lru_cache(maxsize=1)
def fewest_matches() -> list[tuple[int, int]]:
    """(values compared, matches needed) at each test: with fewer, the posterior
    probability of reaching the threshold, from a flat prior, is below the tolerance."""
    grid = (np.arange(4000) + 0.5) / 4000
    agree = grid + (1 - grid) / 256
    out = []
    for n in range(STEP, VALUES + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(agree) + (n - m) * np.log1p(-agree)
            weight = np.exp(log - log.max())
            if weight[grid >= THRESHOLD].sum() >= TOLERANCE * weight.sum():
                out.append((n, m))
                break
    return out


def _likely(values: np.ndarray, left: np.ndarray, right: np.ndarray, band: np.ndarray) -> np.ndarray:
    """Which candidate pairs survive the pruning and meet in this band first."""
    alive, matches, done = np.arange(len(left)), np.zeros(len(left), np.int64), 0
    for compared, needed in fewest_matches():
        part = slice(done, compared)
        matches = matches + (values[left[alive], part] == values[right[alive], part]).sum(axis=1)
        alive, matches, done = alive[matches >= needed], matches[matches >= needed], compared
    equal = (values[left[alive]] == values[right[alive]]).reshape(-1, BANDS, BAND_VALUES).all(axis=2)
    return alive[equal.argmax(axis=1) == band[left[alive]]]


def _by_cell(function: Callable[[pa.Table], pa.Table]) -> Callable:
    """Feeds ``function`` runs of whole cells from batches that are sorted by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = batch.column("cell").to_numpy()
            last = int(np.searchsorted(cells, cells[-1]))
            if last or (waiting and waiting[-1].column("cell")[-1].as_py() != cells[0]):
                whole = [*waiting, batch.slice(0, last)]
                yield from function(pa.Table.from_batches(whole).combine_chunks()).to_batches()
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield from function(pa.Table.from_batches(waiting).combine_chunks()).to_batches()

    return run


def _candidates(rows: pa.Table) -> pa.Table:
    """For each document of a cell, the partners that survive the pruning."""
    cell, part, band, key = (rows[c].to_numpy() for c in ("cell", "part", "band", "key"))
    values = np.frombuffer(b"".join(rows["values"].to_pylist()), np.uint8).reshape(-1, VALUES)
    within = rows["within"].to_numpy()
    lefts, rights = [], []
    open_ = np.arange(len(cell))
    for gap in range(1, len(cell)):
        open_ = open_[open_ + gap < len(cell)]
        open_ = open_[cell[open_] == cell[open_ + gap]]
        if not len(open_):
            break
        # A cell of two parts compares only across them.
        pairs = open_[within[open_] | (part[open_] != part[open_ + gap])]
        kept = pairs[_likely(values, pairs, pairs + gap, band)]
        lefts.append(kept)
        rights.append(kept + gap)
    left = np.concatenate([np.zeros(0, np.int64), *lefts])
    right = np.concatenate([np.zeros(0, np.int64), *rights])
    order = np.argsort(left, kind="stable")
    left, right = left[order], right[order]
    used = np.unique(np.concatenate([left, right]))
    lists = pa.ListArray.from_arrays(np.append(np.searchsorted(left, used), len(left)).astype(np.int32), pa.array(key[right]))
    return pa.table({"cell": cell[used], "key": key[used], "partners": lists})


def _verified(rows: pa.Table) -> pa.Table:
    """Exact links of each document of a cell: how many documents, and one to follow."""
    cell, key, copies = (rows[c].to_numpy() for c in ("cell", "key", "copies"))
    sets = []
    for _, _, data, offsets in blocks(rows["text"]):
        found, at = shingles(data, offsets)
        sets += [np.unique(found[a:b]) for a, b in zip(at[:-1], at[1:])]
    links, follow = np.zeros(len(key), np.int64), key.copy()
    partners = rows["partners"].combine_chunks()
    bounds, listed = partners.offsets.to_numpy(), partners.values.to_numpy()
    edges = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    for first, last in zip(edges, np.append(edges[1:], len(cell))):
        order = first + np.argsort(key[first:last])
        for i in range(first, last):
            others = listed[bounds[i] : bounds[i + 1]]
            if not len(others):
                continue
            js = order[np.searchsorted(key[order], others)]
            sizes = np.array([len(sets[j]) for j in js])
            joined = np.concatenate([sets[j] for j in js])
            at = np.searchsorted(sets[i], joined)
            shared = np.add.reduceat(sets[i][np.minimum(at, len(sets[i]) - 1)] == joined, np.cumsum(sizes) - sizes, dtype=np.int64)
            # In whole numbers, so that a similarity at the threshold is never lost to rounding.
            linked = js[1000 * shared >= round(1000 * THRESHOLD) * (sizes + len(sets[i]) - shared)]
            links[i] += copies[linked].sum()
            links[linked] += copies[i]
            # Linked documents, and all that followed the same keys, follow the smallest.
            met = np.unique(follow[np.append(linked, i)])
            own = follow[first:last]
            own[np.isin(own, met)] = met[0]
    return pa.table({"key": key, "links": links, "follow": follow})


def _components(edges: DataFrame) -> DataFrame:
    """(key, component) of every key in (key, follow): the smallest key that links lead to."""
    both = materialize(edges.union(edges.select("follow", "key")).distinct())
    found = materialize(both.groupBy("key").agg(F.min(F.least("key", "follow")).alias("component")))
    while True:
        near = both.join(found.withColumnRenamed("key", "follow"), "follow").groupBy("key").agg(F.min("component").alias("near"))
        stepped = found.join(near, "key").select("key", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        # The component's own component halves the way that is left.
        ahead = found.select(F.col("key").alias("next"), F.col("component").alias("ahead"))
        moved = materialize(stepped.join(ahead, "next").select("key", "old", F.least("next", "ahead").alias("component")))
        found = moved.select("key", "component")
        if moved.filter("old <> component").isEmpty():
            return found


def text_key(text: str = "text") -> Column:
    """A hash of the whole text, the same for a null text and an empty one."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def link_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id, n_links and n_copies.

    Documents are linked if the Jaccard similarity of their sets of five-word
    shingles is ``THRESHOLD`` or more. ``n_links`` counts the other documents
    linked with this one, copies included; ``n_copies`` those with the same
    text. ``class_id`` is the smallest doc_id that links lead to. Texts of one
    to four words have one shingle. A null text counts as empty; texts without
    words are linked only with texts equal to them.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_key(text).alias("key"))
    return rows.join(similar_texts(docs, doc_id, text), "key").select("doc_id", "class_id", "n_links", "n_copies")


def similar_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per distinct text, linked as in ``link_similar``: key (its
    ``text_key``), class_key, first_id, class_id, n_links and n_copies.

    ``class_key`` tells classes apart whatever the ids are: it is the same for
    all texts that links lead to, and no other class has it. ``first_id`` is the
    smallest doc_id of the text, null if it has none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole.alias("text"), text_key(text).alias("key"), F.xxhash64(F.col(doc_id)).alias("pick"))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch.column("text")):
                full, values = signatures(data, offsets)
                kept = [batch.column(c).slice(first, last - first) for c in ("doc_id", "key", "pick")]
                yield pa.RecordBatch.from_arrays([*kept, pa.array([v.tobytes() if f else None for f, v in zip(full, values)], pa.binary())], ["doc_id", "key", "pick", "values"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    classes = materialize(
        rows.mapInArrow(signed, f"doc_id {kind}, key long, pick long, values binary").groupBy("key").agg(
            F.min("doc_id").alias("first_id"), F.min("pick").alias("pick"), F.count(F.lit(1)).alias("copies"), F.first("values").alias("values")
        )
    )
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda b: F.xxhash64(b, F.substring(F.col("values"), b * BAND_VALUES + 1, F.lit(BAND_VALUES))),
    )
    banded = classes.filter("values is not null").select("key", F.posexplode(bands).alias("band", "bucket"))
    crowds = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = banded.join(crowds, "bucket").join(classes.select("key", "values"), "key")
    # A crowd of several parts meets part by part; each document goes to one cell for every part.
    parts = F.ceil(F.col("n") / CELL_ROWS).cast("int")
    split = met.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("key", F.lit("part")), F.col("parts")).cast("int"))
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = split.select(
        F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
        "part", F.col("band").cast("int").alias("band"), "key", "values", (F.col("part") == F.col("other")).alias("within"),
    )
    likely = materialize(
        cells.repartition("cell").sortWithinPartitions("cell", "key").mapInArrow(_by_cell(_candidates), "cell long, key long, partners array<long>")
    )
    needed = likely.select("key").distinct().join(classes.select("key", "pick", "copies"), "key")
    texts = rows.select("key", "pick", "text").join(needed, ["key", "pick"]).dropDuplicates(["key", "pick"]).drop("pick")
    verified = materialize(
        likely.join(texts, "key").repartition("cell").sortWithinPartitions("cell", "key").mapInArrow(_by_cell(_verified), "key long, links long, follow long")
    )
    links = verified.groupBy("key").agg(F.sum("links").alias("links"))
    joined = _components(verified.filter("links > 0").select("key", "follow")).join(classes.select("key", "first_id"), "key")
    names = joined.groupBy("component").agg(F.min("first_id").alias("class_id"))
    linked = joined.join(names, "component").select("key", "component", "class_id").join(links, "key")
    return classes.join(linked, "key", "left").select(
        "key", F.coalesce("component", "key").alias("class_key"), "first_id", F.coalesce("class_id", "first_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), (F.col("copies") - 1).alias("n_copies"),
    )
