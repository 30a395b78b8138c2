"""Typing and auditing the raw text rows.

``stage`` is a single projection: no row is added or removed, nothing is
shuffled, and the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import day_from_key
from forecourt.functions.prices import (
    coordinate_from_text,
    failed_number_text,
    out_of_range,
    price_from_text,
)
from forecourt.schemas import GRADES, RAW_COLUMNS, RAW_LENGTH_LIMITS, STAGED_COLUMNS

# Columns read as numbers, in the order failures are reported.
NUMERIC_RAW_COLUMNS = ["latitude", "longitude", "price_b7", "price_e10", "price_e5", "price_sdv"]

# Bounds of a plausible E10 price in pence used by the audit flag.
AUDIT_LOW, AUDIT_HIGH = 100, 250


def stage(raw: DataFrame, strict: bool = False, numeric_zero: bool = False) -> DataFrame:
    """Raw text rows to typed rows, one for one.

    * prices: NULL for NULL or exactly ``'0'``; else trimmed text read as
      ``decimal(12,4)``; text that is not a number is NULL, or an error when
      ``strict``.  ``numeric_zero`` also nulls every price equal to zero.
    * coordinates: trimmed text read as double, same rule without the sentinel.
    * ``extraction_date`` from ``yyyy_MM_dd``; ``loaded_at_utc`` is ``processed_at``.
    """
    cols: dict[str, Column] = {
        "site_id": F.col("site_id"),
        "retailer_brand": F.col("brand"),
        "station_name": F.col("station_name"),
        "address": F.col("address"),
        "postcode": F.col("postcode"),
        "latitude": coordinate_from_text("latitude", strict=strict, name="latitude"),
        "longitude": coordinate_from_text("longitude", strict=strict, name="longitude"),
    }
    for grade in GRADES:
        cols[f"price_{grade}"] = price_from_text(
            f"price_{grade}", strict=strict, numeric_zero=numeric_zero, name=f"price_{grade}"
        )
    cols["extraction_date"] = day_from_key("extracted_date")
    cols["loaded_at_utc"] = F.col("processed_at").cast("timestamp_ntz")
    return raw.select(*[cols[c].alias(c) for c in STAGED_COLUMNS])


def audit(staged: DataFrame, low: float = AUDIT_LOW, high: float = AUDIT_HIGH) -> DataFrame:
    """Adds ``is_suspicious_price``: E10 strictly outside ``[low, high]``; NULL is not suspicious."""
    return staged.withColumn("is_suspicious_price", out_of_range("price_e10", low, high))


def parse_failures(raw: DataFrame) -> DataFrame:
    """Raw rows whose price or coordinate text cannot be read as a number.

    ``failed_columns`` names the failing columns in ``NUMERIC_RAW_COLUMNS`` order.
    These are exactly the rows that make ``stage(strict=True)`` fail.
    """
    checks = [
        F.when(failed_number_text(c, sentinel=None if c in ("latitude", "longitude") else "0"), F.lit(c))
        for c in NUMERIC_RAW_COLUMNS
    ]
    failed = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return raw.select(*RAW_COLUMNS, failed.alias("failed_columns")).where(F.size("failed_columns") > 0)


def length_violations(raw: DataFrame, limits: dict[str, int] = RAW_LENGTH_LIMITS) -> DataFrame:
    """Raw rows with text longer (in characters) than the declared column lengths."""
    checks = [F.when(F.char_length(c) > F.lit(limits[c]), F.lit(c)) for c in RAW_COLUMNS if c in limits]
    over = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return raw.select(*RAW_COLUMNS, over.alias("over_limit")).where(F.size("over_limit") > 0)


def within_lengths(raw: DataFrame, limits: dict[str, int] = RAW_LENGTH_LIMITS) -> Column:
    """True when no text column of the row exceeds its declared length."""
    cond = F.lit(True)
    for c, n in limits.items():
        cond = cond & (F.col(c).isNull() | (F.char_length(c) <= F.lit(n)))
    return cond
