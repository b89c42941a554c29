"""Splitting, sampling and weighting by a seeded hash of the key.

Assignments depend only on the key, so they are stable across runs,
partitionings and added rows. Ranking rows within a class (for exact
stratified shares, folds and per-class samples) never uses a window over a
whole class: the hash unit is uniform in [0, 1), so rows are cut into
equal-width unit ranges, numbered inside each (class, range), and the
broadcast counts of the preceding ranges are added. The numbering is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docrisk import schema as S
from docrisk.functions.columns import hash_unit

DEFAULT_RANGES = 256


def holdout_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, key: str = S.KEY) -> DataFrame:
    """Adds ``split``: 'test' when the key's hash unit is below ``test_size``."""
    return df.withColumn("split", F.when(hash_unit(key, seed) < test_size, "test").otherwise("train"))


def rank_within(
    df: DataFrame, group: list[str], seed: int | str, key: str = S.KEY, ranges: int = DEFAULT_RANGES, name: str = "rank"
) -> DataFrame:
    """Adds ``name``: the 0-based position of each row within its group when
    ordered by (hash unit, key), and ``<name>_of``: the group's size."""
    u = hash_unit(key, seed)
    t = df.withColumn("_u", u).withColumn("_r", F.least(F.floor(F.col("_u") * ranges).cast("int"), F.lit(ranges - 1)))
    inside = Window.partitionBy(*group, "_r").orderBy("_u", key)
    t = t.withColumn("_in", F.row_number().over(inside) - 1)
    sizes = t.groupBy(*group, "_r").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*group).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(*group)
    # One row per (group, range): at most groups x ranges rows.
    offsets = sizes.select(
        *group, "_r", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"), F.sum("_c").over(every).alias(f"{name}_of")
    )
    out = t.join(F.broadcast(offsets), [*group, "_r"])
    return out.withColumn(name, (F.col("_off") + F.col("_in")).cast("long")).drop("_u", "_r", "_in", "_off")


def stratified_split(df: DataFrame, test_size: float = 0.3, seed: int = 42, key: str = S.KEY, label: str = S.LABEL) -> DataFrame:
    """Adds ``split``: within each class the first ceil(test_size x class rows)
    rows by (hash unit, key) are 'test'."""
    r = rank_within(df, [label], seed, key)
    test = F.col("rank") < F.ceil(F.col("rank_of") * F.lit(test_size))
    return r.withColumn("split", F.when(test, "test").otherwise("train")).drop("rank", "rank_of")


def assign_folds(
    df: DataFrame, k: int = 5, repeats: int = 1, stratify: bool = True, key: str = S.KEY, label: str = S.LABEL, seed: int | None = None
) -> DataFrame:
    """Rows (key, repeat, fold) for each repeat r = 1..repeats. With
    ``stratify`` the fold is the row's position within its class (by the
    hash unit of seed r) modulo k; otherwise the position over all rows."""
    out = None
    for r in range(1, repeats + 1):
        s = seed if seed is not None else r
        grouped = rank_within(df, [label] if stratify else [], s, key)
        f = grouped.select(key, F.lit(r).alias("repeat"), (F.col("rank") % k).cast("int").alias("fold"))
        out = f if out is None else out.unionByName(f)
    return out


def sample_per_class(df: DataFrame, n: int = 2000, seed: int = 42, key: str = S.KEY, label: str = S.LABEL) -> DataFrame:
    """At most ``n`` rows per class without replacement: the first n by (hash unit, key)."""
    return rank_within(df, [label], seed, key).filter(F.col("rank") < n).drop("rank", "rank_of")


def class_weights(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Adds ``weight`` = rows / (2 x rows of the row's class), so each class sums to rows / 2."""
    counts = {r[label]: r["c"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("c")).collect()}
    n = sum(counts.values())
    w = None
    for c, m in counts.items():
        e = F.when(F.col(label) == F.lit(c), F.lit(n / (2.0 * m)))
        w = e if w is None else w.when(F.col(label) == F.lit(c), F.lit(n / (2.0 * m)))
    return df.withColumn("weight", w if w is not None else F.lit(None).cast("double"))
