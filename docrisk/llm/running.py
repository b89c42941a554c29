"""Running sums that never put a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 20_000


def uniform_hash(*columns: str | Column) -> Column:
    """A repeatable value in [0, 1) for each row: the order of a seeded shuffle."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def running_sum(
    df: DataFrame, group: list[str], position: str, value: str, ranges: int, order: list[str] | None = None
) -> DataFrame:
    """Adds ``<value>_cum``: the inclusive running sum of ``value`` over
    ascending ``position`` (then ``order``) within ``group``.

    ``df`` is read twice, so callers write it first. ``position`` is a
    non-negative double. Rows are cut into ranges of width
    ``1 / ranges``; a sum runs inside each (group, range) and the totals of the
    earlier ranges, one row each, are added. Rows that tie in ``position`` and
    ``order`` may stand in either order.
    """
    cut = df.withColumn("_range", F.floor(F.col(position) * F.lit(float(ranges))).cast("long"))
    # A null group gets a key of its own, so that plain equality joins it.
    named = cut.withColumn("_group", F.xxhash64(*[x for g in group for x in (F.col(g), F.col(g).isNull())]) if group else F.lit(0))
    totals = named.groupBy("_group", "_range").agg(F.sum(value).alias("_total"))
    # One row per range of about ROWS_PER_RANGE rows, so this window stays small.
    before = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_group", "_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    own = Window.partitionBy("_group", "_range").orderBy(position, *(order or [])).rowsBetween(Window.unboundedPreceding, 0)
    return (
        named.withColumn("_own", F.sum(value).over(own))
        .join(offsets, ["_group", "_range"])
        .withColumn(f"{value}_cum", F.col("_own") + F.col("_offset"))
        .drop("_own", "_offset", "_group", "_range")
    )
