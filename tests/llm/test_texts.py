"""Licence scan, source mix and quality rules against plain versions; all texts are made up."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from docrisk.llm.divergence import judge_quality
from docrisk.llm.licences import NAMES, NOTICES, scan_licences
from docrisk.llm.mixing import mix_sources


def test_licence_names_equal_plain_version(spark):
    rng = random.Random(12)
    parts = ["MIT", "license", "License,", "apache", "general", "public", "gnu", "x", "version 2", "Äpache", "mit\nlicense", "(Apache) License", "General-Public-License", "lesser", ""]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(400)] + [None, "", "mit license " * 5000]
    got = {r.doc_id: r for r in scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for doc_id, text in enumerate(texts):
        own = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for label, phrase in NAMES for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()]
        starts, r = [i for i, _ in places], got[doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(own), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))


def test_licences_get_only_their_own_labels(spark):
    cases = {
        "GNU Lesser General Public License version 2.1": "gpl,lgpl",
        "GNU Affero General Public License version 3": "agpl-3.0,gpl",
        "GNU General Public License, version 2": "gpl,gpl-2.0",
        "Mozilla Public License 1.1": "mpl-1.1",
        "The programs are available in source and binary forms.": "",
        "A person obtaining a copy of this software may keep it.": "",
    } | {text: None for _, text, _ in NOTICES}
    rows = [(i, f"Some words before. {text}") for i, text in enumerate(cases)]
    got = {r.doc_id: r.labels for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    own = {text: label for label, text, _ in NOTICES}
    for i, (text, labels) in enumerate(cases.items()):
        assert got[i] == labels if labels is not None else own[text] in got[i].split(","), text


@pytest.mark.parametrize("ids", ["none", "one", "own"])
def test_sources_meet_their_targets_whatever_the_ids(spark, ids):
    rng = random.Random(3)
    rows = [({"none": None, "one": 7, "own": i}[ids], " ".join(["w"] * rng.randint(1, 30) + [str(i % 900)]), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4))
    sums = mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert len(sums) == 4 and mixed.count() == 3000
    for r in sums:
        assert r.taken == pytest.approx(r.target, rel=0.1)


def test_other_languages_are_not_judged_as_known_ones(spark):
    rng = random.Random(2)
    english = "the of and to in a is that for it was on house river stone bright walks under morning garden letter number window paper".split()
    russian = "дом река камень утро сад письмо окно бумага стол город".split()
    italian = "casa fiume pietra mattina giardino lettera numero finestra carta citta la un con per come sono".split()

    def prose(own: list[str], n: int = 64) -> str:
        return ". ".join(" ".join(rng.choices(own, k=8)).capitalize() for _ in range(n // 8)) + "."

    rows = [(i, prose(english)) for i in range(200)] + [(1000, prose(russian)), (1001, prose(italian)), (1002, " ".join("#%$|" * 3 + str(rng.random()) for _ in range(64))), (1003, None), (1003, "")]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1000].kept and got[1001].kept and got[1000].language == "" and got[1000].word_distance is None
    assert not got[1002].kept and not got[1003].kept
    assert sum(got[i].kept for i in range(200)) > 195
