"""Hierarchical language identification with linear support vector machines.

A text is described by hashed byte trigrams of its letters. One machine per
language family tells the family; inside it, one machine for each pair of
languages votes, so closely related languages are told apart by a boundary
made for them alone. The machines are small matrices, learned from a bounded
sample of labelled texts and applied to every whole text. How far a text may
stray from its language is learned from all labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docrisk.llm.bytehash import blocks
from docrisk.llm.running import uniform_hash
from docrisk.operators.shapes import quantiles
from docrisk.session import materialize

FAMILIES = {
    "da": "germanic", "de": "germanic", "en": "germanic", "nl": "germanic", "no": "germanic", "sv": "germanic",
    "ca": "romance", "es": "romance", "fr": "romance", "it": "romance", "pt": "romance", "ro": "romance",
    "cs": "slavic", "pl": "slavic", "ru": "slavic", "sk": "slavic", "uk": "slavic",
}
FEATURES = 1024
# Labelled texts taken per language to learn from, at most.
SAMPLE_PER_LANGUAGE = 400
UNKNOWN = "und"
# Bytes at which held-out texts are cut to learn how far texts of that length
# stray from their language; shorter texts say too little to be judged.
PIECES = (32, 64, 128, 256, 512, 1024, 4096)
# Held-out pieces that a limit needs, and how many times as far from the middle
# as the farthest hundredth of them a text may be.
FEWEST_PIECES, SLACK = 20, 2.5

_LETTERS = np.full(256, 0x20, np.uint32)
_LETTERS[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


def trigram_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of hashed trigram weights of length one for each text; texts without letters get zeros."""
    rows = len(offsets) - 1
    out = np.zeros((rows, FEATURES), np.float32)
    if len(data) < 3:
        return out
    letters = _LETTERS[data]
    grams = letters[:-2] | letters[1:-1] << np.uint32(8) | letters[2:] << np.uint32(16)
    slots = (grams * np.uint32(2654435761) >> np.uint32(32 - FEATURES.bit_length() + 1)).astype(np.int64)
    owner = np.repeat(np.arange(rows), np.diff(offsets))
    whole = (owner[:-2] == owner[2:]) & (grams != 0x202020)
    counts = np.bincount(owner[:-2][whole] * FEATURES + slots[whole], minlength=rows * FEATURES)
    out[:] = np.sqrt(counts.reshape(rows, FEATURES))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit_margin(x: np.ndarray, side: np.ndarray, penalty: float = 1e-4, steps: int = 80) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge
    loss; ``side`` is 1 or -1. Both sides weigh alike whatever their number."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    side = side.astype(np.float32)
    weight = np.where(side > 0, 0.5 / max((side > 0).sum(), 1), 0.5 / max((side < 0).sum(), 1)).astype(np.float32)
    w, ahead, pace = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32), 1.0
    for _ in range(steps):
        short = np.maximum(0, 1 - side * (x @ ahead))
        step = ahead + 0.25 * (2 * x.T @ (weight * side * short) - penalty * ahead)
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead, w, pace = step + (pace - 1) / faster * (step - w), step, faster
    return w


@dataclass
class LanguageModel:
    """Family machines (one against the rest) and pair machines inside each family."""

    families: dict[str, list[str]] = field(default_factory=dict)
    family_weights: np.ndarray | None = None
    pair_weights: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, languages: np.ndarray) -> LanguageModel:
        families: dict[str, list[str]] = {}
        for language in sorted(set(languages)):
            families.setdefault(FAMILIES.get(language, language), []).append(language)
        member = np.array([FAMILIES.get(x, x) for x in languages])
        model = cls(families)
        if families:
            model.family_weights = np.stack([fit_margin(x, np.where(member == f, 1, -1)) for f in families], axis=1)
        for group in families.values():
            for a, b in combinations(group, 2):
                two = (languages == a) | (languages == b)
                model.pair_weights[a, b] = fit_margin(x[two], np.where(languages[two] == a, 1, -1))
        return model

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(language, confidence 0 to 1) of each row."""
        names = np.full(len(x), UNKNOWN, object)
        scores = np.zeros(len(x))
        if not self.families or not len(x):
            return names, scores

        def sure(margin: np.ndarray) -> np.ndarray:
            return 1 / (1 + np.exp(-4 * np.clip(margin, -8, 8)))

        x = np.hstack([x, np.ones((len(x), 1), np.float32)])
        margins = x @ self.family_weights
        best = margins.argmax(axis=1) if len(self.families) > 1 else np.zeros(len(x), int)
        scores = sure(margins[np.arange(len(x)), best]) if len(self.families) > 1 else np.ones(len(x))
        for at, group in enumerate(self.families.values()):
            own = np.flatnonzero(best == at)
            votes, support = np.zeros((len(own), len(group))), np.ones((len(own), len(group)))
            for (i, a), (j, b) in combinations(enumerate(group), 2):
                chance = sure(x[own] @ self.pair_weights[a, b])
                votes[:, i] += chance
                votes[:, j] += 1 - chance
                support[:, i] = np.minimum(support[:, i], chance)
                support[:, j] = np.minimum(support[:, j], 1 - chance)
            pick = votes.argmax(axis=1) if len(own) else np.zeros(0, int)
            names[own] = np.array(group, object)[pick]
            scores[own] *= support[np.arange(len(own)), pick]
        return names, scores


@dataclass
class LanguageLimits:
    """How close a text must be to the trigram profile of its language: for each
    language the logarithms of its trigram shares, and a limit per length."""

    profiles: dict[str, np.ndarray]
    limits: dict[str, np.ndarray]

    def closeness(self, x: np.ndarray, languages: np.ndarray) -> np.ndarray:
        """Mean logarithm of the share that each text's trigrams have in its language."""
        out = np.zeros(len(x))
        for language, profile in self.profiles.items():
            own = languages == language
            out[own] = x[own] ** 2 @ profile
        return out

    def outside(self, x: np.ndarray, languages: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Which texts of ``sizes`` bytes are too far from the language given for them."""
        least = np.full(len(x), -np.inf)
        at = np.searchsorted(PIECES, sizes, "right")
        for language, limits in self.limits.items():
            own = languages == language
            least[own] = np.append(-np.inf, limits)[at[own]]
        return self.closeness(x, languages) < least


def fit_limits(labelled: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang") -> LanguageLimits:
    """Learns profiles from one half of all labelled texts, and limits from pieces of
    the other half. Equal texts count once; pieces whose label ``model`` contradicts are left out."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).filter("lang is not null and text is not null")
    held = F.pmod(F.xxhash64("text"), F.lit(2)) == 1

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column("lang").to_pylist(), object)
            for first, last, data, offsets in blocks(batch.column("text")):
                x = trigram_shares(data, offsets)
                for language in set(languages[first:last]):
                    own = x[(languages[first:last] == language) & x.any(axis=1)]
                    # The last number counts the texts.
                    sums[language] = sums.get(language, 0) + np.append((own.astype(np.float64) ** 2).sum(axis=0), len(own))
        yield pa.RecordBatch.from_arrays([pa.array([*sums], pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], ["lang", "sums"])

    parts = rows.filter(~held).distinct().mapInArrow(added, "lang string, sums array<double>").select("lang", F.posexplode("sums"))
    totals: dict[str, np.ndarray] = {}
    for r in parts.groupBy("lang", "pos").agg(F.sum("col").alias("sum")).collect():
        totals.setdefault(r["lang"], np.zeros(FEATURES + 1))[r["pos"]] = r["sum"]
    profiles = {k: np.log(0.95 * v[:-1] / v[-1] + 0.05 / FEATURES) for k, v in sorted(totals.items()) if v[-1]}
    found = LanguageLimits(profiles, {})

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch.column("lang").to_pylist(), object)
            for first, last, data, offsets in blocks(batch.column("text")):
                sizes = np.diff(offsets)
                within = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
                for piece in PIECES:
                    x = trigram_shares(data[within < piece], np.append(0, np.cumsum(np.minimum(sizes, piece))))
                    use = (sizes >= piece) & x.any(axis=1)
                    x, names = x[use], languages[first:last][use]
                    agreed = model.predict(x)[0] == names
                    close = found.closeness(x, names)[agreed]
                    yield pa.RecordBatch.from_arrays([pa.array(names[agreed], pa.string()), pa.array(np.full(len(close), piece, np.int32)), pa.array(close)], ["lang", "piece", "value"])

    pieces = materialize(rows.filter(held).distinct().mapInArrow(measured, "lang string, piece int, value double"))
    spread: dict[tuple[str, int], dict[float, float]] = {}
    for r in quantiles(pieces, ["lang", "piece"], [0.01, 0.5]).filter(F.col("n") >= FEWEST_PIECES).collect():
        spread.setdefault((r["lang"], r["piece"]), {})[r["q"]] = r["value"]
    for language in profiles:
        limits = np.full(len(PIECES), -np.inf)
        for i, size in enumerate(PIECES):
            if own := spread.get((language, size)):
                limits[i] = own[0.5] - SLACK * (own[0.5] - own[0.01])
            elif i:
                limits[i] = limits[i - 1]
        found.limits[language] = limits
    return found


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learns from up to ``SAMPLE_PER_LANGUAGE`` texts of each label, picked by hash; null labels are left out."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel.fit(np.zeros((0, FEATURES), np.float32), np.array([], object))
    share = F.element_at(F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, SAMPLE_PER_LANGUAGE / n)]), F.col("lang"))
    picked = rows.filter(uniform_hash("text", F.lit("language")) < share)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch.column("text")):
                x = trigram_shares(data, offsets).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r.tobytes() for r in x], pa.binary()), batch.column("lang").slice(first, last - first).cast(pa.string())], ["x", "lang"]
                )

    sample = picked.mapInArrow(described, "x binary, lang string").toArrow().sort_by([("lang", "ascending"), ("x", "ascending")])
    # Where copies share a hash, more rows than the bound may be picked; the rest is left out.
    names = np.array(sample["lang"].to_pylist(), object)
    keep = np.concatenate([np.flatnonzero(names == x)[:: -(-(names == x).sum() // (2 * SAMPLE_PER_LANGUAGE))] for x in sorted(set(names))]) if len(names) else np.zeros(0, int)
    x = np.frombuffer(b"".join(sample["x"].take(keep).to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return LanguageModel.fit(x, names[keep])


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", limits: LanguageLimits | None = None) -> DataFrame:
    """``docs`` with lang_pred and score added; columns of these names are replaced.

    A null text, or one without any letter, is ``und`` with score 0; with
    ``limits``, so is a text that is unlike its language. Repeated rows are
    judged each; an empty table gives an empty result.
    """
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    kept = docs.drop("lang_pred", "score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    names = [*kept.columns, "lang_pred", "score"]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sure = [np.zeros(0, object)], [np.zeros(0)]
            for _, _, data, offsets in blocks(batch.column(text)):
                x = trigram_shares(data, offsets)
                languages, scores = model.predict(x)
                if limits:
                    outside = limits.outside(x, languages, np.diff(offsets))
                    languages[outside], scores[outside] = UNKNOWN, 0.0
                found.append(languages)
                sure.append(scores)
            letter = batch.column(len(names) - 2).to_numpy(zero_copy_only=False).astype(bool)
            languages = pa.array(np.where(letter, np.concatenate(found), UNKNOWN), pa.string())
            scores = pa.array(np.where(letter, np.concatenate(sure), 0.0).astype(np.float64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], languages, scores], names)

    return kept.withColumn("_has_letter", has_letter).mapInArrow(judged, f"{fields}, lang_pred string, score double")
