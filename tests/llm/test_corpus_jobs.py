"""Corpus preparation against plain Python versions, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_leaks, keep_known_languages, keep_one_of_each_class
from docrisk.llm import repeats
from docrisk.llm.bytehash import blocks
from docrisk.llm.divergence import judge_quality
from docrisk.llm.keytable import count_keys
from docrisk.llm.language import FEATURES, FEWEST_PIECES, PIECES, SLACK, fit_languages, fit_limits, identify_languages, trigram_shares
from docrisk.llm.leaks import find_leaks
from docrisk.llm.licences import scan_licences
from docrisk.llm.mixing import mix_sources
from docrisk.llm.quality import score_quality
from docrisk.llm.sharding import shard_documents
from docrisk.llm.similar import BAND_VALUES, BANDS, THRESHOLD, fewest_matches, link_similar
from docrisk.llm.wordmodel import fit_words, score_texts, tokens

SCHEMA = "doc_id long, text string, lang string, source string, size long"


def _texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, one long text, nulls and empty ones."""
    rng = random.Random(11)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sa", "vor", "pel", "ni", "dro"]

    def prose(n: int) -> str:
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))

    shared, base = prose(120), prose(150)
    near = [" ".join([*base.split()[:i], "other", *base.split()[i + 1 :]]) for i in (3, 60, 140)]
    plain = [prose(rng.randint(12, 90)) for _ in range(40)]
    return [
        *plain, base, base, *near, f"{prose(30)} {shared}", f"{shared} {prose(20)}", shared + " " + shared,
        prose(6000), "a b", "a b", "one\n\ttwo  ", "", "", None, None, "äé ñ " * 30, "\U0001f600",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 7 else None, -1) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_repeats_equal_plain_version(docs):
    texts = [(t or "").encode() for t in _texts()]
    seen = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    got = _rows(repeats.remove_repeats(docs))
    for doc_id, text in enumerate(texts):
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if text else 0
        row = got[doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), len(text) - len(kept), spans)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_cover_has_every_difference():
    assert {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.PERIOD))


def test_links_equal_plain_version(docs):
    texts = _texts()
    words = [(t or "").split() for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set() for w in words]
    got = _rows(link_similar(docs))
    for i, a in enumerate(sets):
        linked = [j for j, b in enumerate(sets) if j != i and ((texts[i] or "") == (texts[j] or "") or (a and 5 * len(a & b) >= 4 * len(a | b)))]
        assert got[i].n_links == len(linked)
        assert all(got[j].class_id == got[i].class_id for j in linked)


def test_pruning_loses_fewer_links_than_banding():
    agree = THRESHOLD + (1 - THRESHOLD) / 256
    alive, done = np.ones(1), 0
    for compared, needed in fewest_matches():
        for _ in range(compared - done):
            alive = np.append(alive * (1 - agree), 0) + np.append(0, alive * agree)
        alive[:needed], done = 0, compared
    assert 1 - alive.sum() < 0.1 * (1 - agree**BAND_VALUES) ** BANDS


def test_documents_without_an_id_of_their_own_stay(spark, tmp_path):
    # Made-up texts: near copies, and unrelated ones with a shared id or none.
    plain, base = _texts()[:4], _texts()[40]
    rows = [(None, plain[0]), (None, plain[1]), (5, plain[2]), (5, plain[3]), (5, plain[3]), (5, base), (2, base + " more"), (None, base)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = keep_one_of_each_class(spark, docs, "")
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame([*rows[:4], rows[6]], docs.schema).collect()))
    spark.createDataFrame([(1, plain[1]), (2, plain[2])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = drop_benchmark_leaks(spark, kept, str(tmp_path)).collect()
    assert {r.text for r in left} == {plain[0], plain[3], base + " more"} and len(left) == 3


def test_word_model_is_a_distribution(docs):
    model = fit_words(docs)
    got = _rows(score_texts(docs, model))
    split = {i: [*(t or "").lower().split(), None] for i, t in enumerate(_texts())}
    counts = Counter(w for row in split.values() for w in row)
    total, kinds = sum(counts.values()), len(counts)
    for i, row in split.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in row)
        assert got[i].n_tokens == len(row) and got[i].base_score == pytest.approx(base)
    # At the start of a text, the chances of all words, an unknown one and the end sum to one.
    opening = 0.0
    for word in [*[w for w in counts if w], "unknown-word", ""]:
        data = np.frombuffer(word.encode(), np.uint8)
        opening += 10 ** model.score(tokens(data, np.array([0, len(data)]))[0][:1], np.array([0, 1]))[2][0]
    assert opening == pytest.approx(1.0, abs=1e-6)


def _plain_discounts(counts) -> list[float]:
    n1, n2, n3, n4 = (max(sum(c == i for c in counts), 1) for i in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    return [0.0, *(min(max(d, 0.05), i - 0.05) for i, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3)))]


def test_word_model_equals_a_plain_one(spark):
    # Made-up texts over few words, so that all counts of pairs occur.
    rng = random.Random(11)
    texts = [" ".join(rng.choices("a b c d e f g h".split(), range(8, 0, -1), k=rng.randrange(1, 12))) for _ in range(60)]
    learned = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = [*texts[:5], "", "h h h", "a new word a", None]
    got = _rows(score_texts(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), fit_words(learned)))

    def steps(text: str | None) -> list[tuple[str, str]]:
        row = ["<", *(text or "").split(), ">"]
        return list(zip(row, row[1:]))

    pairs = Counter(p for t in texts for p in steps(t))
    before, after = Counter(w for _, w in pairs), Counter()
    for (v, _), n in pairs.items():
        after[v] += n
    cut, cut_before = _plain_discounts(pairs.values()), _plain_discounts(before.values())
    spare = sum(cut_before[min(n, 3)] for n in before.values()) / len(pairs)
    for i, text in enumerate(asked):
        score = 0.0
        for v, w in steps(text):
            lower = (before[w] - cut_before[min(before[w], 3)]) / len(pairs) + spare / (len(before) + 1)
            freed = sum(cut[min(n, 3)] for (u, _), n in pairs.items() if u == v) / after[v] if after[v] else 1.0
            score += math.log10((pairs[v, w] - cut[min(pairs[v, w], 3)]) / max(after[v], 1) + freed * lower)
        assert got[i].score == pytest.approx(score)


def test_keys_dealt_in_steps_are_counted_once(spark):
    keys = np.random.default_rng(3).integers(0, 1 << 64, 4000, np.uint64)
    rows = spark.range(0, 12_000, 1, 5)

    def found(batch):
        yield keys[batch.column(0).to_numpy() ** 2 % 4000], None

    want = Counter(keys[np.arange(12_000) ** 2 % 4000].tolist())
    asked = np.sort(keys)
    for step_bits in (2, 10):
        table = count_keys(rows, found, 5, step_bits=step_bits)
        assert table.find(asked)[:, 0].tolist() == [want[k] for k in asked.tolist()]
        numbers = table.numbers(asked)
        assert (table.n_keys, table.total) == (len(want), 12_000) and len(np.unique(numbers[numbers > 0])) == len(want)


def test_shards_are_even_and_whole(docs, spark):
    hot = spark.range(901).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("t"), F.col("id") % 250)).alias("text"))
    for table in (docs, hot):
        rows = shard_documents(table, rounds=3).collect()
        slots: dict[int, list[int]] = {}
        for r in rows:
            slots.setdefault(r.shard, []).append(r.slot)
        sizes = [len(v) for v in slots.values()]
        assert len(rows) == table.count() and len(slots) == 16 and max(sizes) - min(sizes) <= 1
        assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_mix_meets_targets(spark):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 9).cast("int")).alias("text"),
        F.when(F.col("id") % 10 > 0, F.concat(F.lit("s"), F.col("id") % 4)).alias("source"),
    )
    got = mix_sources(rows).groupBy("source", "source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    assert sum(r.target for r in got) == pytest.approx(sum(r.source_size for r in got))
    assert all(abs(r.taken - r.target) < 0.05 * r.target + 20 and r.most <= 3 and r.target <= 3 * r.source_size + 1e-6 for r in got)


def test_licences_and_leaks(spark):
    passage = "Tom paid 12 dollars for the seven red apples that grew behind the old stone mill near town"
    texts = ["Released under the MIT License. mit license", "Apache\n  License, Version 2.0", "no licence here", None, "before. " + passage + " after",
             "Well then Ann paid 99 dollars for the seven red apples that grew behind the old stone mill near town"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = _rows(scan_licences(docs))
    assert [(got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) for i in range(4)] == [
        (2, 3, 5, "mit"), (1, 0, 0, "apache"), (0, None, None, ""), (0, None, None, "")
    ]
    items = spark.createDataFrame([(7, passage), (8, None), (9, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(4, 7), (5, 7)}


def test_exact_copies_of_every_passage_are_found(spark):
    # Made-up passages: short ones, sums, a table of numbers, a list of names.
    passages = ["What is the capital of France?", "2 + 2 = ?", "Compute 17 + 25 - 4 * 3 + 12 / 6 - 8 + 90", "1 2 3 5 8 13 21 34 55 89 144",
                "invite Ann Bob Cleo Dan Eve Finn Gus Hal and Ida", "Which of these seven words is a verb"]
    texts = [*(f"Question {p} And so on" for p in passages), *passages, "version 2.2 of it", "What is the capital of Spain?", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    n = len(passages)
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {*((i, i % n) for i in range(2 * n)), (2 * n + 1, 0)}


def test_models_on_held_out_rows(spark):
    # Made-up languages of two families, and texts of marks as the low quality.
    rng = random.Random(5)
    parts = {"en": ["the", "and", "wh", "ing"], "de": ["der", "und", "sch", "keit"], "fr": ["les", "eau", "qu", "ment"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=2)) + ("###" if i % 4 == 0 else "") for _ in range(30)), lang, i % 4 > 0) for i, lang in enumerate(list(parts) * 60)]
    docs = spark.createDataFrame([(i, t, x, int(q)) for i, t, x, q in rows], "doc_id long, text string, lang string, quality int")
    learn = F.col("doc_id") % 5 > 0
    found = identify_languages(docs, fit_languages(docs.filter(learn))).filter(~learn).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    scored = _rows(score_quality(docs, docs.filter(learn).select("doc_id", "quality")))
    assert np.mean([(scored[i].score > 0.5) == q for i, _, _, q in rows if i % 5 == 0]) > 0.9


def test_texts_in_a_language_without_labels_are_dropped(spark):
    # Made-up languages: two families of two, and a fifth one that no label names.
    rng = random.Random(7)
    parts = {"en": ["the", "and", "wh", "ing"], "de": ["der", "und", "sch", "keit"], "fr": ["les", "eau", "qu", "ment"],
             "es": ["los", "cion", "ado", "que"], None: ["szy", "prz", "owa", "nik"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(40)), lang) for i, lang in enumerate(list(parts) * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = Counter(r.lang for r in keep_known_languages(spark, docs, "").collect())
    assert kept[None] == 0 and all(kept[lang] >= 99 for lang in parts if lang)


def test_odd_and_empty_tables(docs, nothing, spark):
    assert identify_languages(docs, fit_languages(docs)).filter("text is null or text = ''").select("lang_pred").distinct().collect()[0][0] == "und"
    assert judge_quality(docs).count() == docs.count()
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        scan_licences(nothing), find_leaks(docs, items), shard_documents(nothing), repeats.remove_repeats(nothing), score_quality(nothing, labels),
        judge_quality(nothing), link_similar(nothing), identify_languages(nothing, fit_languages(nothing)), mix_sources(nothing), score_texts(nothing, fit_words(nothing)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_language_limits_come_from_all_labelled_texts(spark):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("aeklmnorst", k=rng.randint(2, 7))) for _ in range(rng.randint(4, 30))) for _ in range(2000)]
    df = spark.createDataFrame([(t, "en") for t in texts + texts[:50]], "text string, lang string")
    model = fit_languages(df)
    found = fit_limits(df, model)

    def shares(some: list[str]) -> np.ndarray:
        return np.concatenate([trigram_shares(data, offsets) for _, _, data, offsets in blocks(pa.array(some))])

    halves = {r["text"]: r["held"] for r in df.distinct().select("text", (F.pmod(F.xxhash64("text"), F.lit(2)) == 1).alias("held")).collect()}
    profile = np.log(0.95 * (shares([t for t, held in halves.items() if not held]).astype(float) ** 2).mean(axis=0) + 0.05 / FEATURES)
    assert np.allclose(found.profiles["en"], profile, atol=1e-6)
    for piece, limit in zip(PIECES, found.limits["en"]):
        cut = [t[:piece] for t, held in halves.items() if held and len(t) >= piece]
        if len(cut) >= FEWEST_PIECES:
            low, middle = np.quantile(shares(cut) ** 2 @ profile, [0.01, 0.5])
            assert limit == pytest.approx(middle - SLACK * (middle - low), abs=1e-5)
    assert found.limits["en"][0] > -np.inf
