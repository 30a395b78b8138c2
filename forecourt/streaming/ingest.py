"""Streaming feed ingest: each arriving fetched document is flattened and appended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from forecourt.plans.feeds import flatten, skipped_documents


def start_feed_ingest(
    feeds: DataFrame,
    raw_path: str,
    skipped_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Appends the stations of every arriving valid document to ``raw_path``
    (partitioned by day) and lists documents giving no rows at ``skipped_path``.

    Every arrival is a load, so re-fetches are appended too.  Both outputs are
    Spark file sinks with their own checkpoints: a restart resumes after the last
    committed micro-batch, neither losing nor repeating documents.
    """
    rows = flatten(feeds)
    skipped = skipped_documents(feeds)

    def _start(df, path, name, partition_by=()):
        writer = df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}").outputMode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start(path)

    return [_start(rows, raw_path, "rows", ["extracted_date"]), _start(skipped, skipped_path, "skipped")]
