"""Prepares a training corpus from raw documents, stage by stage.

Every stage takes the documents that the one before kept and returns documents
again; the last adds their shards. Each result is written and read back, so a
stage that is lost starts from files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docrisk.llm.language import UNKNOWN, fit_languages, fit_limits, identify_languages
from docrisk.llm.leaks import find_leaks
from docrisk.llm.mixing import mix_sources
from docrisk.llm.sharding import shard_documents
from docrisk.llm.similar import similar_texts, text_key
from docrisk.session import scratch_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents without letters and those in no language that the labels know."""
    model = fit_languages(docs)
    found = identify_languages(docs, model, limits=fit_limits(docs, model))
    return found.filter(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of copies and near copies.

    Groups are told apart by their texts, so documents without an id, or with
    the id of an unrelated one, are kept like any other.
    """
    order = F.struct(F.col("first_id").isNull(), "first_id", "key")
    first = similar_texts(docs).groupBy("class_key").agg(F.min(order).alias("first")).select("first.*")
    first = first.select(F.xxhash64("key", "first_id").alias("_row"))
    kept = docs.withColumn("_row", F.xxhash64(text_key(), "doc_id")).join(first, "_row", "left_semi")
    return kept.dropDuplicates(["_row"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that hold a benchmark passage, whatever their id."""
    keyed = docs.withColumn("_key", text_key())
    leaks = find_leaks(keyed, spark.read.parquet(f"{tables}/benchmark.parquet"), doc_id="_key")
    return keyed.join(leaks.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(*docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Takes every document as often as the mix of sources asks for, 0 to 3 times."""
    mixed = mix_sources(docs).filter("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Shard and slot of every document of the mix."""
    return shard_documents(docs)


STAGES = [
    ("identify languages", keep_known_languages),
    ("join near copies", keep_one_of_each_class),
    ("remove benchmark passages", drop_benchmark_leaks),
    ("mix sources", mix_by_weight),
    ("assign shards", assign_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents table and returns the last one's result."""
    folder = scratch_dir(spark, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
