"""Reading input tables and writing results.

Results are Parquet directories.  ``replace_table`` overwrites a table in full
and returns it as read back, so callers see exactly what was stored;
``write_partitions`` replaces only the partitions present in the data (dynamic
partition overwrite); ``append_table`` appends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder`` as ``<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Names a result that is recomputed on every read (a temporary view)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replaces the table at ``path`` in full and returns it as stored."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replaces only the partitions of ``path`` that ``df`` has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Appends ``df`` to the table at ``path``."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable table (a written Parquet directory)."""
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")) or bool(
        fs.listStatus(hadoop_path)
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """A few rows, in no particular order, for a quick look at a result."""
    return df.limit(n)
