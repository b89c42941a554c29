"""Licence scan with a positional index of rare words.

Licence notices are templates of words. Each template has a mandatory key
phrase, and the two rarest words of the phrase in the corpus (highest inverse
document frequency) are its entries in the index. A text is looked up only by
such rare words: each place where one stands gives the template and the position
at which the template would have to start. Only starts that both words name are
followed up. The key phrase is then verified word by word, and the template's
other words are matched at their relative positions, weighted by rarity, to give
the score, which a notice needs for its label.

All work is done inside the row of a text with SQL functions, so nothing but a
small table of word frequencies is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In lower case, every ASCII character but digits and letters parts words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]++"

# (label, key phrase) of the plain names: every place of the phrase counts.
NAMES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

# (label, notice, key phrase inside the notice) of the specific licences.
NOTICES = [
    ("agpl-3.0", "gnu affero general public license", "affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "use in source and binary forms"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc0-1.0", "released under cc0 1 0 universal", "cc0 1 0"),
    ("gpl-2.0", "gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-2.0", "gnu general public license v2", "gnu general public license v2"),
    ("gpl-3.0", "gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-3.0", "gnu general public license v3", "gnu general public license v3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "modify and or distribute this software"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "person obtaining a copy of this software"),
    ("mpl-1.1", "mozilla public license 1 1", "mozilla public license 1 1"),
    ("mpl-1.1", "mozilla public license version 1 1", "mozilla public license version 1 1"),
    ("mpl-2.0", "mozilla public license 2 0", "mozilla public license 2 0"),
    ("mpl-2.0", "mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("mpl-2.0", "mozilla public license version 2 0", "mozilla public license version 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]

# Share of a notice's words, weighed by rarity, that a text must hold in place.
MIN_SHARE = 0.5
# Index entries of a template that must name the same start.
VOTES = 2


def _templates() -> list[dict]:
    rows = [{"label": label, "words": phrase.split(), "key": phrase.split(), "named": True} for label, phrase in NAMES]
    rows += [{"label": label, "words": text.split(), "key": key.split(), "named": False} for label, text, key in NOTICES]
    for row in rows:
        n = len(row["key"])
        row["key_at"] = next(i for i in range(len(row["words"])) if row["words"][i : i + n] == row["key"])
    return rows


def text_words(text: Column) -> Column:
    """The words of a text in lower case; none for a null text."""
    return F.array_remove(F.split(F.coalesce(F.lower(text), F.lit("")), BETWEEN_WORDS), "")


def word_rarity(docs: DataFrame, words: list[str], text: str = "text") -> dict[str, float]:
    """Inverse document frequency of each of a fixed list of words over all texts."""
    known = F.array(*[F.lit(w) for w in words])
    # Most texts hold none of the rare words; each text sends a word once.
    held = docs.select(F.explode(F.array_intersect(text_words(F.col(text)), known)).alias("word"))
    found = {r["word"]: r["n"] for r in held.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = docs.count()
    return {w: math.log((total + 1) / (found.get(w, 0) + 0.5)) for w in words}


def scan_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: where licence names and notices stand.

    Returns doc_id, n_words, n_base (all places of the plain names), first_word
    and last_word (their smallest and largest start, null without one),
    base_labels and labels (sorted, comma-joined, ``labels`` with the specific
    notices too), score (best share of a template found, by rarity; 0 without
    a match) and places (label and start of each verified match). A null or
    empty text has no words and no match; repeated rows are scanned each.
    """
    templates = _templates()
    rarity = word_rarity(docs, sorted({w for t in templates for w in t["words"]}), text)
    index: dict[str, list[tuple[int, int]]] = {}
    for number, t in enumerate(templates):
        for at in sorted(range(len(t["key"])), key=lambda i: (-rarity[t["key"][i]], i))[:VOTES]:
            index.setdefault(t["key"][at], []).append((number, t["key_at"] + at))

    words = F.col("_words")

    def entries(place: Column) -> Column:
        """(template, start) of every index entry of the word at ``place``."""
        word, out = F.get(words, place), F.array().cast("array<struct<template:int,start:int>>")
        for rare, postings in index.items():
            found = F.array(*[F.struct(F.lit(n).alias("template"), (place - F.lit(offset)).alias("start")) for n, offset in postings])
            out = F.when(word == rare, found).otherwise(out)
        return out

    def of_template(match: Column, value) -> Column:
        """``value(template)`` for the template that ``match`` names."""
        out = F.lit(None)
        for number, t in enumerate(templates):
            out = F.when(match["template"] == number, value(match, t)).otherwise(out)
        return out

    def has_key(match: Column, t: dict) -> Column:
        checks = [F.get(words, match["start"] + (t["key_at"] + i)) == w for i, w in enumerate(t["key"])]
        out = checks[0]
        for check in checks[1:]:
            out = out & check
        return F.coalesce(out, F.lit(False))

    def share(match: Column, t: dict) -> Column:
        total = sum(rarity[w] for w in t["words"])
        found = F.lit(0.0)
        for i, w in enumerate(t["words"]):
            found = found + F.when(F.get(words, match["start"] + i) == w, rarity[w]).otherwise(0.0)
        return F.least(found / total, F.lit(1.0))

    rare = list(index)
    texts = docs.select(F.col(doc_id).alias("doc_id"), text_words(F.col(text)).alias("_words"))
    places = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(rare), i)))
    voted = texts.select("doc_id", "_words", F.array_sort(F.flatten(F.transform(places, entries))).alias("_votes"))
    # In order, equal starts are neighbours.
    agreed = F.transform("_votes", lambda m, i: F.when(F.get("_votes", i + (VOTES - 1)) == m, m))
    looked_up = voted.select("doc_id", "_words", F.array_compact(agreed).alias("_found"))
    verified = looked_up.select(
        "doc_id", F.size("_words").cast("long").alias("n_words"),
        F.when(
            F.size("_found") > 0,
            F.transform(
                F.filter("_found", lambda m: of_template(m, has_key)),
                lambda m: F.struct(
                    of_template(m, lambda _, t: F.lit(t["label"])).alias("label"),
                    of_template(m, lambda _, t: F.lit(t["named"])).alias("named"),
                    m["start"].cast("long").alias("start"),
                    of_template(m, share).alias("share"),
                ),
            ),
        ).alias("places"),
    )
    places = F.coalesce(
        F.filter("places", lambda p: p["named"] | (p["share"] >= MIN_SHARE)), F.array().cast("array<struct<label:string,named:boolean,start:bigint,share:double>>")
    )
    named = F.filter("places", lambda p: p["named"])

    def joined(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda p: p["label"]))), ",")

    return verified.withColumn("places", places).select(
        "doc_id", "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform(named, lambda p: p["start"])).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"),
        "places",
    )
