"""Quality rules: how far a text's make-up lies from that of its language.

Two histograms describe a text: its characters by class, and how often the
commonest words of its language stand in it. Each is compared with the same
histogram over all texts of that language by the Jensen-Shannon distance. A
text is too short to be judged below a minimum length, and then passes this
rule. One with far fewer common words than its nearest language has is taken to
be in another language: only its shares of letters, digits and marks are judged,
which languages have in common. Plain counts (words, symbols, repeated lines and phrases) are returned
beside it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docrisk.session import materialize

# The commonest function words of each language: they name a text's language
# here and are the bins of its word histogram.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
}
SPACES = r"[\x20\x09-\x0D]++"
SYMBOLS = "#*$%&|<>"
# Removed one after the other, so each pass reads only what is left.
CHARACTER_CLASSES = [r"[a-z]++", r"[^\x00-\x7F]++", r"[A-Z]++", r"[.,;:!?'\"()-]++", r"[0-9]++"]

WINDOW = 5
MIN_CHARACTERS = 200
MIN_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.3
# A text of a language holds this share at least of the language's usual common words.
MIN_COMMON_SHARE = 0.5


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _windows(hashes: str) -> Column:
    """A hash of every run of ``WINDOW`` words, from a column of word hashes."""
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
    return F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))


def _twice(placed: str) -> Column:
    """Starts of the windows whose hash comes twice or more, from a column of (hash, start) in order."""
    starts = F.transform(
        placed,
        lambda p, k: F.when((F.get(placed, k - 1)["h"] == p["h"]) | (F.get(placed, k + 1)["h"] == p["h"]), p["i"]),
    )
    return F.sort_array(F.array_compact(starts))


def _covered(starts: str) -> Column:
    """Words covered by windows with these starts, in order."""
    return F.aggregate(
        F.transform(starts, lambda i, k: F.when(k > 0, F.least(i - F.get(starts, k - 1), F.lit(WINDOW))).otherwise(WINDOW)),
        F.lit(0), lambda a, b: a + b,
    ).cast("long")


def describe_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and histograms of every text; nothing is shuffled."""
    whole = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(doc_id).alias("doc_id"), whole.alias("_text"))
    split = texts.select(
        "doc_id",
        F.regexp_replace("_text", SPACES, "").alias("_solid"),
        F.array_remove(F.split("_text", SPACES), "").alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
    )
    for i, pattern in enumerate(CHARACTER_CLASSES):
        split = split.withColumn(f"_rest{i}", F.regexp_replace(f"_rest{i - 1}" if i else "_solid", pattern, ""))
    rests = [F.col("_solid"), *[F.col(f"_rest{i}") for i in range(len(CHARACTER_CLASSES))]]
    lengths = F.array(*[F.length(r).cast("double") for r in rests])
    common = sorted({w for words in COMMON_WORDS.values() for w in words})
    parts = split.select(
        "doc_id", lengths.alias("_lengths"),
        F.length(F.regexp_replace(rests[-3], f"[^{SYMBOLS}]++", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_words").cast("long").alias("n_words"),
        F.filter("_words", lambda w: w.isin(common)).alias("_common"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    # Each step is a column of its own: a lambda that reads an array must find it made.
    parts = parts.select("*", _windows("_hashes").alias("_windows"))
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    parts = parts.withColumn("_placed", F.when(some, placed)).drop("_windows", "_hashes")
    parts = parts.withColumn("_twice", _twice("_placed")).drop("_placed")
    most = F.array_max(F.array(*[
        F.struct(F.size(F.filter("_common", lambda w: w.isin(words))).alias("n"), F.lit(x).alias("language")) for x, words in COMMON_WORDS.items()
    ]))
    named = parts.withColumn("n_repeat_words", F.coalesce(_covered("_twice"), F.lit(0).cast("long"))).withColumn("_most", most)
    language = F.when(F.col("_most.n") > 0, F.col("_most.language")).otherwise("")
    # Only the words of the text's own language are counted one by one.
    known = F.lit(None)
    for x, words in COMMON_WORDS.items():
        counts = F.array(*[(F.size("_common") - F.size(F.array_remove("_common", w))).cast("double") for w in words])
        known = F.when(F.col("_most.language") == x, counts).otherwise(known)
    classes = F.array(
        *[F.get("_lengths", F.lit(i)) - F.get("_lengths", F.lit(i + 1)) for i in range(len(CHARACTER_CLASSES))],
        F.get("_lengths", F.lit(len(CHARACTER_CLASSES))),
    )
    return named.select(
        "doc_id", "n_words", F.get("_lengths", F.lit(0)).cast("long").alias("word_chars"),
        "n_symbols", "n_dup_lines", "n_repeat_words", language.alias("language"), classes.alias("characters"),
        F.concat(known, F.array(F.col("n_words") - F.col("_most.n"))).alias("words"),
    )


def _shares(counts: Column) -> Column:
    total = _total(counts)
    return F.transform(counts, lambda c: F.coalesce(F.try_divide(c, total), F.lit(0.0)))


def jensen_shannon(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two histograms given as arrays of shares."""

    def bits(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: bits(p, q) + bits(q, p))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)) / 2)


def language_references(described: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Shares of characters and common words over all texts of each language."""

    def sums(column: str, size: int) -> Column:
        return F.array(*[F.sum(F.get(column, F.lit(i))) for i in range(size)])

    bins = len(next(iter(COMMON_WORDS.values()))) + 1
    rows = described.filter(F.col("language") != "").groupBy("language").agg(
        sums("characters", len(CHARACTER_CLASSES) + 1).alias("characters"), sums("words", bins).alias("words")
    ).select("language", _shares(F.col("characters")).alias("characters"), _shares(F.col("words")).alias("words"))
    return {r["language"]: (r["characters"], r["words"]) for r in rows.collect()}


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its counts, distances and verdict.

    ``base_failed``: fewer than 10 words, or over a fifth of them in repeated
    runs of five. ``kept``: not failed, and neither distance above its limit.
    A text in no known language has an empty ``language`` and no word distance.
    Null and empty texts have 0 words and fail; repeated rows are judged alike.
    """
    described = materialize(describe_texts(docs, doc_id, text))
    references = language_references(described)

    def by_language(value, otherwise: Column) -> Column:
        return reduce(lambda out, x: F.when(F.col("language") == x, value(*references[x])).otherwise(out), references, otherwise)

    def distance(column: Column, shares: list[float]) -> Column:
        return jensen_shannon(_shares(column), F.array(*[F.lit(v) for v in shares]))

    # Small letters, other alphabets and capitals are letters in any language.
    letters = F.concat(F.array(_total(F.slice("characters", 1, 3))), F.slice("characters", 4, len(CHARACTER_CLASSES)))
    least = F.least(F.lit(1.0), F.lit(1.0), *[distance(letters, [sum(c[:3]), *c[3:]]) for c, _ in references.values()]) if references else F.lit(0.0)
    known = 1 - F.element_at(_shares(F.col("words")), -1)
    own = F.when(known >= by_language(lambda _, w: F.lit(MIN_COMMON_SHARE * (1 - w[-1])), F.lit(2.0)), F.col("language")).otherwise("")
    described = described.withColumn("language", own)
    characters = F.when(F.col("word_chars") >= MIN_CHARACTERS, by_language(lambda c, _: distance(F.col("characters"), c), least))
    words = F.when(F.col("n_words") >= MIN_WORDS, by_language(lambda _, w: distance(F.col("words"), w), F.lit(None).cast("double")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    far = F.coalesce(F.col("character_distance") > MAX_CHARACTER_DISTANCE, F.lit(False)) | F.coalesce(
        F.col("word_distance") > MAX_WORD_DISTANCE, F.lit(False)
    )
    return described.withColumns({"character_distance": characters, "word_distance": words}).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~far).alias("kept"), "language", "character_distance", "word_distance",
    )
