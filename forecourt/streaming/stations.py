"""Streaming station dimension: each micro-batch merges the latest attributes per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.latest import order_struct
from forecourt.plans.incremental import STATION_SCHEMA
from forecourt.plans.staging import stage
from forecourt.schemas import STATION_ATTRIBUTES
from forecourt.streaming.changelog import read_latest, write_changes


def latest_attributes(raw: DataFrame) -> DataFrame:
    """Stateful aggregation keeping, per site id, the row a full rebuild would keep:
    greatest load time, ties to the smallest attributes, NULLs last.  The state
    is one row per site, and the order does not depend on arrival order, so late
    rows are merged, never dropped."""
    staged = stage(raw).select("site_id", *STATION_ATTRIBUTES, "loaded_at_utc")
    rank = order_struct(staged, ["loaded_at_utc"], STATION_ATTRIBUTES)
    best = F.min(F.struct(rank.alias("o"), F.struct(*STATION_ATTRIBUTES, "loaded_at_utc").alias("r")))
    agg = staged.groupBy("site_id").agg(best.alias("b"))
    return agg.select(
        "site_id",
        *[F.col(f"b.r.{c}").alias(c) for c in STATION_ATTRIBUTES],
        F.col("b.r.loaded_at_utc").alias("last_updated_at"),
    )


def start_station_dimension(raw: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merges each micro-batch's changed stations into the table at ``table_path``."""
    writer = (
        latest_attributes(raw)
        .writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch_id: write_changes(changed, table_path, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stations(spark: SparkSession, table_path: str) -> DataFrame:
    """The station table as of the last committed micro-batch."""
    return read_latest(spark, table_path, STATION_SCHEMA, ["site_id"])
