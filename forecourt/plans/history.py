"""Daily snapshots, change flags and the price history with validity intervals.

Plan shape: one hash aggregation keeps the last loaded row per site and day
(combined map-side, so a placeholder site id shared by many stations does not
pile up in one task), one exchange by site feeds a single sorted window that
computes previous prices, both change flags and both period numbers, and the
final grouping by site, period and prices reuses that partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.prices import pence_to_pounds
from forecourt.operators.latest import latest_per_key
from forecourt.operators.periods import change_flag, collapse_periods, number_periods, with_previous
from forecourt.schemas import GRADES, HISTORY_COLUMNS, STAGED_PRICES

PREVIOUS = [f"prev_{g}" for g in GRADES]

# Tie order among rows of one site and day loaded at the same time.
SNAPSHOT_TIE_BREAK = [
    *STAGED_PRICES,
    "retailer_brand",
    "station_name",
    "address",
    "postcode",
    "latitude",
    "longitude",
]


def latest_snapshot(staged: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """One staged row per key and ``extraction_date``: the last loaded, ties to the
    smallest prices and then attributes, NULLs last."""
    keys = list(keys)
    ties = [c for c in SNAPSHOT_TIE_BREAK if c in staged.columns and c not in keys]
    return latest_per_key(staged, [*keys, "extraction_date"], ["loaded_at_utc"], ties)


def latest_prices(staged: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """The kept prices per key and day (last loaded, ties to the smallest prices).

    Only the key, day, load time and the four prices are read, so the wide text
    columns (names, addresses) never leave the scan.  Rows that tie on load time
    and all four prices give the same prices whichever wins.
    """
    keys = list(keys)
    narrow = staged.select(*keys, "extraction_date", "loaded_at_utc", *STAGED_PRICES)
    return latest_snapshot(narrow, keys).select(*keys, "extraction_date", *STAGED_PRICES)


def greatest_day(staged: DataFrame) -> dt.date | None:
    """The latest snapshot day in the input (one-row aggregate, read as a literal)."""
    return staged.agg(F.max("extraction_date")).first()[0]


def change_flags(snapshot: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Adds previous prices, ``is_first`` (the key's first observation), both change
    flags and both running period numbers, all over one window per key."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col("extraction_date").asc())
    df = with_previous(snapshot, keys, "extraction_date", STAGED_PRICES, PREVIOUS)
    df = df.withColumn("is_first", F.row_number().over(w) == F.lit(1))
    df = df.withColumns(
        {
            "is_new_period": change_flag(STAGED_PRICES, PREVIOUS, anchor_previous="prev_e10"),
            "is_new_period_null_safe": change_flag(
                STAGED_PRICES, PREVIOUS, null_safe=True, first_row=F.col("is_first")
            ),
        }
    )
    return number_periods(
        df,
        keys,
        "extraction_date",
        {"is_new_period": "period_id", "is_new_period_null_safe": "period_id_null_safe"},
    )


def price_history(
    staged: DataFrame,
    as_of: dt.date | None = None,
    null_safe: bool = False,
    keys: Sequence[str] = ("site_id",),
) -> DataFrame:
    """SCD2 history: one row per run of stable prices per key, in pence and pounds.

    Default rule: a period starts when the previous observation's E10 is NULL or a
    price differs with both values present, and rows are grouped by period number
    and prices, so periods can overlap.  ``null_safe``: a price appearing or
    disappearing also starts a period, so periods are disjoint.
    ``valid_to`` is the last day observed, NULL when that is ``as_of`` (default:
    the latest day in the input).
    """
    keys = list(keys)
    if as_of is None:
        as_of = greatest_day(staged)
    snapshot = latest_prices(staged, keys)
    flagged = with_previous(snapshot, keys, "extraction_date", STAGED_PRICES, PREVIOUS)
    if null_safe:
        first_row = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.col("extraction_date").asc())
        ) == F.lit(1)
        flag = change_flag(STAGED_PRICES, PREVIOUS, null_safe=True, first_row=first_row)
    else:
        flag = change_flag(STAGED_PRICES, PREVIOUS, anchor_previous="prev_e10")
    flagged = number_periods(flagged.withColumn("flag", flag), keys, "extraction_date", {"flag": "period"})
    periods = collapse_periods(flagged, keys, STAGED_PRICES, "period", "extraction_date")
    return history_rows(periods, as_of, keys)


def history_rows(periods: DataFrame, as_of: dt.date | None, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Collapsed periods to the published history columns."""
    cols = [F.col(k) for k in keys]
    for g in GRADES:
        cols.append(F.col(f"price_{g}").alias(f"price_{g}_pence"))
        cols.append(pence_to_pounds(f"price_{g}").alias(f"price_{g}_gbp"))
    cols.append(F.col("first_day").alias("valid_from"))
    cols.append(open_end(F.col("last_day"), as_of).alias("valid_to"))
    out = periods.select(*cols)
    return out.select(*keys, *HISTORY_COLUMNS[1:])


def open_end(last_seen: Column, as_of: dt.date) -> Column:
    """``valid_to``: NULL when the period was last seen on ``as_of``, else that day."""
    return F.when(last_seen == F.lit(as_of).cast("date"), F.lit(None).cast("date")).otherwise(last_seen)


def open_rows(history: DataFrame) -> DataFrame:
    """Rows whose period is still open (``valid_to`` NULL)."""
    return history.where(F.col("valid_to").isNull())


def valid_on(history: DataFrame, day: dt.date) -> DataFrame:
    """History rows valid on ``day``: started on or before it, not ended before it."""
    d = F.lit(day).cast("date")
    return history.where((F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (F.col("valid_to") >= d)))


def overlaps(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Pairs of periods of one site whose covered days intersect.

    A period covers ``valid_from`` through ``valid_to`` (or ``as_of`` when open).
    Two periods of a site with ``a.valid_from < b.valid_from`` intersect exactly
    when ``b.valid_from`` is one of the days ``a`` covers, so each period's days
    are joined on ``(site_id, day)`` to the periods starting on that day.  Every
    overlapping pair is produced once, and no pair that does not overlap is ever
    formed.
    """
    end = F.coalesce(F.col("valid_to"), F.lit(as_of).cast("date"))
    covered = history.select(
        "site_id",
        F.col("valid_from").alias("valid_from_a"),
        F.col("valid_to").alias("valid_to_a"),
        F.explode(F.when(end > F.col("valid_from"), F.sequence(F.date_add("valid_from", 1), end))).alias("day"),
    )
    starts = history.select(
        F.col("site_id").alias("site_b"),
        F.col("valid_from").alias("valid_from_b"),
        F.col("valid_to").alias("valid_to_b"),
    )
    joined = covered.join(
        starts,
        covered["site_id"].eqNullSafe(starts["site_b"]) & (covered["day"] == starts["valid_from_b"]),
        "inner",
    )
    return joined.select("site_id", "valid_from_a", "valid_to_a", "valid_from_b", "valid_to_b")


def sites_with_several_open_rows(history: DataFrame) -> DataFrame:
    """Sites (NULL as one site) with two or more open periods, and the span of their starts."""
    return (
        open_rows(history)
        .groupBy("site_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("open_rows"),
            F.min("valid_from").alias("first_open_from"),
            F.max("valid_from").alias("last_open_from"),
        )
        .where(F.col("open_rows") >= 2)
    )


def stale_prices(current: DataFrame, stations: DataFrame, latest: dt.date | None, days: int) -> DataFrame:
    """Open rows of a history whose prices have stood for more than ``days`` days before ``latest``."""
    unchanged = F.datediff(F.lit(latest).cast("date"), F.col("valid_from")).cast("int")
    old = current.withColumn("days_unchanged", unchanged).where(F.col("days_unchanged") > days)
    brands = stations.select(F.col("site_id").alias("station"), "retailer_brand")
    prices = ["price_e10_pence", "price_b7_pence", "price_e5_pence", "price_sdv_pence"]
    return old.join(brands, F.col("site_id").eqNullSafe(F.col("station")), "left").select(
        "site_id", "retailer_brand", *prices, "valid_from", "days_unchanged"
    )
