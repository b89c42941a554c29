"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled documents. A document's virtual finish
time is the number of words its source has sent so far, divided by the
source's target. All documents are put into one order by that time, and the
order is cut when the budget is spent, so that every source is served in
proportion to its target. A source may be sent up to ``repeats`` times.

Within a source the shuffled order is a hash of the document, so where the cut
falls is one hash value per source and pass: the decision is a small table of
sources, and texts are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docrisk.llm.running import ROWS_PER_RANGE, running_sum, uniform_hash
from docrisk.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
REPEATS = 3
BROADCAST_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in code-point order, null last, take the weights in turn. They
    share the sum of all sizes by weight; no target exceeds ``repeats`` times
    the source's size, and what is cut off is shared again by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weight = reduce(lambda out, i: F.when(turn == i, weights[i]).otherwise(out), range(len(weights)), F.lit(0.0))
    most = F.col("source_size") * float(repeats)
    weighed = sizes.withColumn("weight", weight).withColumn("most", most).withColumn("level", F.col("most") / F.col("weight"))
    # With sources in order of the level at which they are full, the common
    # level is the first one that the sources after it can carry.
    filling = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(filling), F.lit(0.0))
    leveled = weighed.withColumn("common", left / rest)
    common = F.min(F.when(F.col("common") <= F.col("level"), F.struct("level", "common"))).over(everything)["common"]
    return leveled.withColumn("common", common).select(
        "source", "source_size", F.least("most", F.col("common") * F.col("weight")).alias("target")
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = REPEATS,
    doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """``docs`` with size, source_size, target and copies added.

    ``copies`` is how often the mix takes the document, 0 to ``repeats``. Null
    texts have size 0; a null source is a source of its own. Rows that share an
    id are told apart by their texts, and those without an id by their place in
    the input too; rows equal in id and text are decided alike. Columns of
    ``docs`` with these names are replaced. The result is the same in every run.
    """
    added = ["size", "source_size", "target", "copies"]
    place = uniform_hash(
        F.col(doc_id), F.xxhash64(F.col(text)), F.when(F.col(doc_id).isNull(), F.monotonically_increasing_id()), F.lit("mix")
    )
    sized = docs.select(F.col(source).alias("source"), place.alias("place"), word_count(F.col(text)).alias("size"))
    sized = materialize(sized)
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = materialize(source_targets(sizes, weights, repeats))
    ranges = max(1, -(-sized.count() // ROWS_PER_RANGE))

    def same(left: DataFrame, right: DataFrame) -> Column:
        return left["source"].eqNullSafe(right["source"])

    few = targets.count() <= BROADCAST_SOURCES

    def with_target(rows: DataFrame, table: DataFrame) -> DataFrame:
        table = F.broadcast(table) if few else table
        return rows.join(table, same(rows, table), "left").drop(table["source"])

    sent = running_sum(sized, ["source"], "place", "size", ranges, ["size"])
    passes = with_target(sent, targets).filter(F.col("target") > 0).withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))
    )
    finish = (F.col("turn") * F.col("source_size") + F.col("size_cum")) / F.col("target")
    queued = materialize(passes.select("source", "place", "turn", "size", finish.alias("finish")))
    budget = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    served = running_sum(queued, [], "finish", "size", ranges, ["place", "turn"])
    last = served.filter(F.col("size_cum") <= budget).agg(F.max("finish")).first()[0]
    # Of each source and pass, every document up to one place in the shuffle is taken.
    taken = queued.filter(F.col("finish") <= F.lit(last)) if last is not None else queued.limit(0)
    cuts = taken.groupBy("source").agg(
        *[F.max(F.when(F.col("turn") == t, F.col("place"))).alias(f"_cut{t}") for t in range(repeats)]
    )
    table = targets.join(cuts, same(targets, cuts), "left").drop(cuts["source"])
    table = materialize(table.withColumnRenamed("source", "_source"))
    table = F.broadcast(table) if few else table
    kept = docs.drop(*added)
    copies = reduce(lambda a, b: a + b, [F.coalesce((F.col("_place") <= F.col(f"_cut{t}")).cast("int"), F.lit(0)) for t in range(repeats)])
    return (
        kept.withColumn("size", word_count(F.col(text))).withColumn("_place", place)
        .join(table, kept[source].eqNullSafe(F.col("_source")), "left")
        .withColumn("copies", copies)
        .select(*kept.columns, *added)
    )
