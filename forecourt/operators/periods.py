"""Gaps-and-islands operators for validity intervals.

A keyed, day-ordered series of observations is cut into periods of stable
values: each row looks at the previous observation of its key, a change flag
marks the rows that start a period, and a running sum of the flags numbers the
periods.  All three share one window specification, so Spark sorts each key's
rows once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: str):
    """The window over one key's observations in ``order``."""
    return Window.partitionBy(*keys).orderBy(F.col(order).asc())


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Adds each value as it was at the key's previous observation (NULL on the first)."""
    w = series_window(keys, order)
    names = list(names) if names is not None else [f"prev_{v}" for v in values]
    return df.withColumns({n: F.lag(F.col(v)).over(w) for v, n in zip(values, names)})


def change_flag(
    values: Sequence[str],
    previous: Sequence[str],
    anchor_previous: str | None = None,
    null_safe: bool = False,
    first_row: Column | None = None,
) -> Column:
    """1 when a new period starts, else 0.

    Default rule: the previous anchor value is NULL (which also holds on the first
    row), or some value differs from its previous value with both non-NULL.
    ``null_safe``: the first row (``first_row``), or some value differs with NULL
    counting as different from any value and equal to NULL.
    """
    if null_safe:
        cond = first_row if first_row is not None else F.lit(False)
        for v, p in zip(values, previous):
            cond = cond | ~F.col(v).eqNullSafe(F.col(p))
    else:
        cond = F.col(anchor_previous).isNull()
        for v, p in zip(values, previous):
            cond = cond | (F.col(v).isNotNull() & F.col(p).isNotNull() & (F.col(v) != F.col(p)))
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def number_periods(df: DataFrame, keys: Sequence[str], order: str, flags: dict[str, str]) -> DataFrame:
    """Running sum of each flag column over the key's rows up to the current one."""
    w = series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({out: F.sum(F.col(flag).cast("bigint")).over(w) for flag, out in flags.items()})


def collapse_periods(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    period: str,
    day: str,
) -> DataFrame:
    """One row per key, period number and values (NULLs grouped together), with
    the first and last day of each."""
    return df.groupBy(*keys, period, *values).agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day")
    )
