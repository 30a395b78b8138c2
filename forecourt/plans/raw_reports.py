"""Reports on the append-only raw table: loads, repeats, late loads, shared site ids.

Counts of distinct values per group are computed in two aggregation levels
(first per group and value, then per group, combined map-side) so that a large
group - one retailer's load, a placeholder site id - is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import day_from_key
from forecourt.schemas import RAW_COLUMNS

LOAD = ["brand", "extracted_date", "processed_at"]


def load_inventory(raw: DataFrame) -> DataFrame:
    """One row per load (retailer, day, load time) with row, site and NULL-site counts
    and the load's number among the loads of its retailer and day."""
    per_site = raw.groupBy(*LOAD, "site_id").agg(F.count(F.lit(1)).alias("rows"))
    loads = per_site.groupBy(*LOAD).agg(
        F.sum("rows").alias("row_count"),
        F.count("site_id").alias("site_count"),
        F.coalesce(F.sum(F.when(F.col("site_id").isNull(), F.col("rows"))), F.lit(0)).alias("null_site_rows"),
    )
    w = Window.partitionBy("brand", "extracted_date").orderBy(F.col("processed_at").asc())
    return loads.select(
        *LOAD,
        F.col("row_count").cast("bigint"),
        F.col("site_count").cast("bigint"),
        F.col("null_site_rows").cast("bigint"),
        F.row_number().over(w).cast("int").alias("load_number"),
    )


def exact_duplicates(raw: DataFrame) -> DataFrame:
    """Distinct raw rows (all 13 columns, NULL equal to NULL) occurring at least twice."""
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*RAW_COLUMNS, F.col("copies").cast("bigint"))
    )


def deduplicated(raw: DataFrame) -> DataFrame:
    """Raw rows without exact repeats; loads that differ in ``processed_at`` all stay."""
    return raw.select(*RAW_COLUMNS).distinct()


def duplicate_loads(raw: DataFrame) -> DataFrame:
    """Stations delivered more than once for one retailer and day, with the number
    of rows and of distinct loads behind them."""
    keys = ["brand", "site_id", "extracted_date"]
    per_load = raw.groupBy(*keys, "processed_at").agg(F.count(F.lit(1)).alias("rows"))
    groups = per_load.groupBy(*keys).agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.count("processed_at").cast("bigint").alias("load_count"),
    )
    return groups.where(F.col("row_count") > 1)


def late_loads(raw: DataFrame) -> DataFrame:
    """Loads whose load day is after their snapshot day, with the delay and row count."""
    loads = raw.groupBy(*LOAD).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    day = day_from_key("extracted_date")
    late = F.datediff(F.to_date("processed_at"), day)
    return loads.select(
        "brand",
        day.alias("extraction_date"),
        "processed_at",
        late.cast("int").alias("days_late"),
        "row_count",
    ).where(F.col("days_late") >= 1)


def site_ids_across_brands(raw: DataFrame) -> DataFrame:
    """Site ids delivered by two or more retailers, with the retailers and the span."""
    per_brand = (
        raw.where(F.col("site_id").isNotNull())
        .groupBy("site_id", "brand")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(day_from_key("extracted_date")).alias("first_day"),
            F.max(day_from_key("extracted_date")).alias("last_day"),
        )
    )
    # One row per (site id, retailer): a site's list is bounded by the number of retailers.
    sites = per_brand.groupBy("site_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("brand_count"),
        F.sort_array(F.collect_list("brand")).alias("brands"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("rows").cast("bigint").alias("row_count"),
    )
    return sites.where(F.col("brand_count") >= 2)


def approximate_station_counts(staged: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL site ids per day and retailer."""
    return staged.groupBy("extraction_date", "retailer_brand").agg(
        F.approx_count_distinct("site_id", rsd=relative_error).cast("bigint").alias("approx_station_count")
    )
