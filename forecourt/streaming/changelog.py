"""Per-micro-batch changelog tables.

A stateful streaming aggregation in update mode emits, for each micro-batch,
the full current value of every key that changed.  ``write_changes`` stores
those rows in the partition ``batch_id=<id>`` (replacing it when the batch is
replayed), and ``read_latest`` returns, per key, the row of the latest batch:
the table as of the last committed batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.operators.latest import latest_per_key

BATCH = "batch_id"


def write_changes(df: DataFrame, path: str, batch_id: int) -> None:
    """Stores one micro-batch's changed rows; idempotent per ``batch_id``."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest micro-batch (NULL keys form one key)."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    rows = spark.read.schema(full).parquet(path)
    return latest_per_key(rows, list(keys), [BATCH]).select(*schema.names)
