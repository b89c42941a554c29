"""The three shapes most audits are built from, and exact order statistics.

- **long**: one row per (row id, feature, value double), via ``unpivot``.
- **counts**: rows per (feature, value[, label]) — a grouped aggregate whose
  map-side combine shrinks low-cardinality features to a handful of rows.
- **running totals**: exact cumulative sums over a value order within a
  group, computed in two levels so no window ever holds a whole group: values
  are cut into ranges by approximate quantiles, a running sum is taken inside
  each (group, range), and broadcast range offsets are added. The ranges only
  balance the work; the result does not depend on them.

Exact quantiles (nearest-rank or linearly interpolated) are lookups on the
running totals, so even a feature with billions of distinct values never has
to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 64


def to_long(df: DataFrame, features: list[str], ids: list[str]) -> DataFrame:
    """(ids..., feature, value) with every feature cast to double."""
    wide = df.select(*ids, *[F.col(f).cast("double").alias(f) for f in features])
    return wide.unpivot(ids, features, "feature", "value")


def value_counts(long: DataFrame, by: list[str] | None = None, keep_nulls: bool = False) -> DataFrame:
    """Rows per (feature, value, *by) as ``n``; NULL values dropped unless asked."""
    by = by or []
    src = long if keep_nulls else long.filter(F.col("value").isNotNull())
    return src.groupBy("feature", "value", *by).agg(F.count(F.lit(1)).alias("n"))


def running_totals(
    df: DataFrame,
    group: list[str],
    order: str,
    sums: list[str],
    ranges: int = DEFAULT_RANGES,
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """Adds ``<s>_cum``: the inclusive running sum of each column in ``sums``
    over ascending ``order`` (then ``tiebreak``) within ``group``. The ordering
    must be unique within a group (as ``order`` is on counts). Ranges are cut
    on ``order`` alone, so equal values share a range. Exact; never a
    single-partition window.
    """
    tiebreak = tiebreak or []
    probs = [i / ranges for i in range(1, ranges)]
    bounds = df.groupBy(*group).agg(F.percentile_approx(order, probs, 1000).alias("_bounds"))
    # One small array per group: its size is bounded by the number of groups.
    banded = df.join(F.broadcast(bounds), group, "left").withColumn(
        "_range", F.coalesce(F.size(F.filter("_bounds", lambda b: b < F.col(order))), F.lit(0))
    ).drop("_bounds")
    within = Window.partitionBy(*group, "_range").orderBy(order, *tiebreak).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inner = banded.select(
        "*", *[F.sum(s).over(within).alias(f"_in_{s}") for s in sums]
    )
    totals = banded.groupBy(*group, "_range").agg(*[F.sum(s).alias(f"_tot_{s}") for s in sums])
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group, "_range", *[F.coalesce(F.sum(f"_tot_{s}").over(before), F.lit(0)).alias(f"_off_{s}") for s in sums]
    )
    # Offsets have one row per (group, range): bounded by groups x ranges.
    out = inner.join(F.broadcast(offsets), [*group, "_range"], "left")
    return out.select(
        *[c for c in df.columns],
        *[(F.col(f"_off_{s}") + F.col(f"_in_{s}")).alias(f"{s}_cum") for s in sums],
    )


def quantiles(
    long: DataFrame,
    group: list[str],
    probs: list[float],
    method: str = "linear",
    ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    """Exact quantiles of ``value`` per group over non-null values.

    ``method='nearest'`` takes the sorted value at zero-based index
    ``floor((n - 1) q + 0.5)``; ``'linear'`` interpolates between the values at
    ``floor((n - 1) q)`` and ``ceil((n - 1) q)``. Returns (group..., q, value, n).
    """
    counts = long.filter(F.col("value").isNotNull()).groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n"))
    cum = running_totals(counts, group, "value", ["n"], ranges)
    totals = counts.groupBy(*group).agg(F.sum("n").alias("total"))
    qs = F.array(*[F.lit(float(p)) for p in probs])
    targets = totals.select(*group, "total", F.explode(qs).alias("q"))
    pos = (F.col("total") - 1) * F.col("q")
    if method == "nearest":
        targets = targets.select(*group, "total", "q", F.floor(pos + 0.5).cast("long").alias("lo"), F.lit(0.0).alias("frac"))
        targets = targets.withColumn("hi", F.col("lo"))
    elif method == "linear":
        targets = targets.select(
            *group, "total", "q",
            F.floor(pos).cast("long").alias("lo"),
            F.ceil(pos).cast("long").alias("hi"),
            (pos - F.floor(pos)).alias("frac"),
        )
    else:
        raise ValueError(f"unknown quantile method {method!r}")
    picks = targets.select(
        *[F.col(g).alias(f"_p_{g}") for g in group],
        F.col("q").alias("_p_q"),
        F.explode(F.array(F.struct(F.lit("lo").alias("side"), F.col("lo").alias("idx")),
                          F.struct(F.lit("hi").alias("side"), F.col("hi").alias("idx")))).alias("_p"),
    ).select("*", F.col("_p.side").alias("_p_side"), F.col("_p.idx").alias("_p_idx")).drop("_p")
    # Targets are groups x quantiles x 2 rows: safe to broadcast.
    cond = [F.col(g).eqNullSafe(F.col(f"_p_{g}")) for g in group] + [
        (F.col("n_cum") - F.col("n")) <= F.col("_p_idx"),
        F.col("_p_idx") < F.col("n_cum"),
    ]
    hit = cum.join(F.broadcast(picks), cond, "inner").select(
        *[F.col(f"_p_{g}").alias(g) for g in group], F.col("_p_q").alias("q"), F.col("_p_side").alias("side"), "value"
    )
    pivoted = hit.groupBy(*group, "q").agg(
        F.max(F.when(F.col("side") == "lo", F.col("value"))).alias("v_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("value"))).alias("v_hi"),
    )
    out = pivoted.join(targets.select(*group, "q", "frac", "total"), [*group, "q"], "inner")
    return out.select(
        *group, "q",
        (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("value"),
        F.col("total").alias("n"),
    )
