"""Column builders shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def nan_to_null(name: str) -> Column:
    """A double column with NaN turned into NULL, so both mean 'missing'."""
    c = F.col(name)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def hash_unit(key: str | Column, seed: int | str) -> Column:
    """A repeatable number in [0, 1) from a key: the first 8 hex digits of
    ``md5('<seed>:<key>')`` read as an integer and divided by 2^32.

    It depends only on the key, so assignments survive repartitioning and
    added rows, and the same value is easy to compute in any SQL engine.
    """
    text = F.concat(F.lit(f"{seed}:"), col_or(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when the denominator is 0 or NULL (no ANSI error)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def micros(ts: str | Column) -> Column:
    """Microseconds since the epoch; comparisons on it ignore the session time zone."""
    return F.unix_micros(col_or(ts))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp, independent of the session time zone."""
    day = F.floor(F.unix_micros(col_or(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")
