"""Streaming daily brand averages, late loads included.

One stateful aggregation per day and retailer keeps exact decimal sums, value
counts and the number of distinct stations.  Distinct stations are counted by a
streaming de-duplication of (day, retailer, site id) that feeds the same
aggregation, so the state is one row per group plus one key per station-day,
and no group's station list is ever held in one row.  No watermark is set: a
load however late updates its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.prices import exact_mean, exact_mean_pounds
from forecourt.plans.staging import stage
from forecourt.schemas import AVERAGES_COLUMNS, MEAN_TYPE, POUNDS_TYPE
from forecourt.streaming.changelog import read_latest, write_changes

KEYS = ["extraction_date", "retailer_brand"]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("extraction_date", T.DateType()),
        T.StructField("retailer_brand", T.StringType()),
        T.StructField("avg_price_e10_pence", MEAN_TYPE),
        T.StructField("avg_price_e10_gbp", POUNDS_TYPE),
        T.StructField("avg_price_b7_pence", MEAN_TYPE),
        T.StructField("avg_price_b7_gbp", POUNDS_TYPE),
        T.StructField("station_count", T.LongType()),
    ]
)


def running_totals(raw: DataFrame) -> DataFrame:
    """The stateful aggregation: sums, counts and new-station counts per group."""
    staged = stage(raw)
    rows = staged.select(*KEYS, "price_e10", "price_b7", F.lit(0).alias("new_station"))
    stations = (
        staged.where(F.col("site_id").isNotNull())
        .dropDuplicates([*KEYS, "site_id"])
        .select(
            *KEYS,
            F.lit(None).cast("decimal(12,4)").alias("price_e10"),
            F.lit(None).cast("decimal(12,4)").alias("price_b7"),
            F.lit(1).alias("new_station"),
        )
    )
    return rows.unionByName(stations).groupBy(*KEYS).agg(
        F.sum("price_e10").alias("s_e10"),
        F.count("price_e10").alias("n_e10"),
        F.sum("price_b7").alias("s_b7"),
        F.count("price_b7").alias("n_b7"),
        F.sum("new_station").alias("station_count"),
    )


def report_rows(totals: DataFrame) -> DataFrame:
    """Running totals to report rows (exact means, rounded once)."""
    return totals.select(
        *KEYS,
        exact_mean(F.col("s_e10"), F.col("n_e10")).alias("avg_price_e10_pence"),
        exact_mean_pounds(F.col("s_e10"), F.col("n_e10")).alias("avg_price_e10_gbp"),
        exact_mean(F.col("s_b7"), F.col("n_b7")).alias("avg_price_b7_pence"),
        exact_mean_pounds(F.col("s_b7"), F.col("n_b7")).alias("avg_price_b7_gbp"),
        F.col("station_count").cast("bigint"),
    )


def start_brand_averages(raw: DataFrame, report_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps the report at ``report_path`` up to date with every micro-batch."""
    def _apply(changed: DataFrame, batch_id: int) -> None:
        write_changes(report_rows(changed), report_path, batch_id)

    writer = running_totals(raw).writeStream.outputMode("update").foreachBatch(_apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The report as of the last committed micro-batch, newest day first."""
    report = read_latest(spark, report_path, REPORT_SCHEMA, KEYS)
    return report.select(*AVERAGES_COLUMNS).orderBy(
        F.col("extraction_date").desc_nulls_last(), F.col("avg_price_e10_pence").asc_nulls_last()
    )
