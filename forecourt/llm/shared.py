"""Tables kept between the steps of one job, in storage that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from forecourt.session import new_run_folder

# Shuffle files go as soon as the table is written, and Python gets texts in small batches.
_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Sets ``wanted`` on the session, and what was there before at the end."""
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` below the session's checkpoint directory and reads it back.

    This cuts the lineage: later steps neither recompute ``df`` nor depend on the
    executors that computed it.
    """
    path = new_run_folder(df.sparkSession, "llm", name)
    with _settings(df.sparkSession, _WRITING):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def buckets(spark: SparkSession) -> int:
    """How many buckets packed rows are dealt to: the session's shuffle partitions,
    which grow with the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
