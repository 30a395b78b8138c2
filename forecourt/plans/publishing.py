"""Publishing prices station by station, each from its newest snapshot that passes the checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.quality import missing, outside
from forecourt.plans.quality import E10_HIGH, E10_LOW
from forecourt.schemas import STAGED_PRICES
from forecourt.sources.parts import PartedTables

PUBLISHED, QUARANTINE = "prices", "quarantine"
PUBLISHED_SCHEMA = (
    "site_id string, retailer_brand string, " + ", ".join(f"{c}_pence decimal(12,4)" for c in STAGED_PRICES) + ", published_day date, held_back bigint"
)


def failed_check(price: str = "price_e10") -> Column:
    """The check that a snapshot fails, or NULL when it may be published."""
    return F.when(missing("site_id"), F.lit("not_null site_id")).when(outside(price, E10_LOW, E10_HIGH), F.lit(f"accepted_range {price}"))


def publishable(snapshots: DataFrame) -> DataFrame:
    """Per site, the prices of its newest passing snapshot and how many later ones were held back.

    ``snapshots`` has one row per site and day, with ``failed_check``.  Sites that never
    passed are left out.
    """
    passed = F.col("failed_check").isNull()
    row = F.struct("extraction_date", "retailer_brand", *STAGED_PRICES)
    best = snapshots.groupBy("site_id").agg(F.max(F.when(passed, row)).alias("best"), F.collect_list(F.when(~passed, F.col("extraction_date"))).alias("failed"))
    held_back = F.size(F.filter("failed", lambda day: day > F.col("best.extraction_date"))).cast("bigint")
    prices = [F.col(f"best.{c}").alias(f"{c}_pence") for c in STAGED_PRICES]
    return best.where(F.col("best").isNotNull()).select(
        "site_id", "best.retailer_brand", *prices, F.col("best.extraction_date").alias("published_day"), held_back.alias("held_back")
    )


def publish_prices(snapshots: DataFrame, tables: PartedTables) -> int:
    """Publishes from one snapshot per site and day; returns how many snapshots failed.

    Failing snapshots go to the quarantine, each with the check it failed.  Both tables are
    replaced in one step, so readers see all of the old prices or all of the new ones.
    """
    checked = snapshots.withColumn("failed_check", failed_check())
    held = checked.where(F.col("failed_check").isNotNull())
    tables.replace(QUARANTINE, held, "site_id")
    tables.replace(PUBLISHED, publishable(checked), "site_id")
    tables.publish()
    return tables.read(QUARANTINE, held.schema).count()
