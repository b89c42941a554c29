"""Jobs over a folder of tables: each reads its whole table and returns one row per result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docrisk.llm.divergence import judge_quality
from docrisk.llm.language import fit_languages, identify_languages
from docrisk.llm.leaks import find_leaks
from docrisk.llm.licences import scan_licences
from docrisk.llm.mixing import mix_sources
from docrisk.llm.periodic import collapse_runs
from docrisk.llm.quality import score_quality
from docrisk.llm.repeats import remove_repeats
from docrisk.llm.sharding import shard_documents
from docrisk.llm.similar import link_similar
from docrisk.llm.urlfilter import ALLOW, BLOCK, judge_urls
from docrisk.llm.wordmodel import fit_words, score_texts

# Sites and sections that are taken or left whatever their pages look like.
URL_RULES = [(BLOCK, "net/"), (ALLOW, "example.net/en/"), (BLOCK, "example.com/de/"), (ALLOW, "org/fr/")]


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Licence names and notices in every document."""
    return scan_licences(_documents(spark, tables)).drop("places")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages that stand in documents, with other numbers or names too."""
    return find_leaks(_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 16 shards whose row counts are one apart at most, equal texts together."""
    sharded = shard_documents(_documents(spark, tables))
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "group_size",
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality probability of every document; a fifth of the documents is held out from learning."""
    docs = _documents(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet").filter(_fold(5) != 0)
    return score_quality(docs, labels).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of every document and its distance from its language's usual make-up."""
    return judge_quality(_documents(spark, tables))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near copies of every document, by class and number of links."""
    return link_similar(_documents(spark, tables))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = _documents(spark, tables).select("doc_id", "text", "lang")
    model = fit_languages(docs.filter(_fold(4) != 2))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mix_sources(_documents(spark, tables)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the passages that stand elsewhere too."""
    found = remove_repeats(_documents(spark, tables))
    # A cut may part the bytes of a character.
    return found.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document; a fifth of the documents is held out from learning."""
    docs = _documents(spark, tables).select("doc_id", "text")
    model = fit_words(docs.filter(_fold(5) != 1))
    return score_texts(docs, model).select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.words.total).cast("long").alias("train_tokens"), "base_score", "score",
    )


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page may be taken, by its address."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"), URL_RULES)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs in every document, the one that repeats most, and
    hashes of all runs and of the text without repetitions."""
    found = collapse_runs(docs)
    repeats = F.transform("runs", lambda r: F.struct((r.length / r.period).alias("share"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length")))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    best = F.col("_best")
    return found.withColumn("_best", F.array_max(repeats)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-best.start).alias("start"), best.length.alias("length"), (-best.period).alias("period"),
        F.expr("1000 * _best.length div -_best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
