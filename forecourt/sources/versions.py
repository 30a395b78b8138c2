"""Tables replaced by writing a new snapshot beside the old one.

Plain Parquet cannot be overwritten while it is being read, and a merge reads
the table it changes.  A table kept here is a folder of numbered snapshots
``v00000001``, ``v00000002``, ...; a snapshot counts once its ``_SUCCESS`` marker
exists, and readers take the highest complete one.  A job that stops half-way
leaves an incomplete snapshot that readers ignore and the next write of the
same number replaces, so rerunning a step is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, root: str) -> int:
    """Number of the latest complete snapshot under ``root``; 0 when there is none."""
    jvm = spark._jvm
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return 0
    best = 0
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(PREFIX) and name[len(PREFIX):].isdigit():
            n = int(name[len(PREFIX):])
            if n > best and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                best = n
    return best


def version_path(root: str, n: int) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{n:08d}"


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """The latest complete snapshot, or None when the table has none yet."""
    n = current_version(spark, root)
    if n == 0:
        return None
    return spark.read.schema(schema).parquet(version_path(root, n))


def write_next(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Writes ``df`` as the next snapshot and returns it as stored."""
    spark = df.sparkSession
    path = version_path(root, current_version(spark, root) + 1)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
