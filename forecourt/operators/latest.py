"""Latest row per key.

``latest_per_key`` keeps, for every key, the row that is greatest by one ordering
column and, among ties, smallest by a list of tie-break columns (ascending, NULLs
last).  The choice is a total order on the row, so the same row wins under any
partitioning and any batching of the input.

It is a single grouped ``min`` over a struct that encodes that order, rather than
a ``row_number`` window: the aggregation combines rows map-side before the
shuffle, so a key that holds a large share of all rows (a placeholder site id,
say) reaches the reducer as one row per map task instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ORDER = "__order"
_PAYLOAD = "__row"


def _descending_key(schema: T.StructType, column: str) -> list[Column]:
    """Struct fields that sort ``column`` descending with NULLs last under ``min``."""
    dtype = schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.TimestampNTZType):
        value = F.expr("timestamp_ntz'1970-01-01 00:00:00'") - c  # local times compare as written, in any session zone
    elif isinstance(dtype, T.TimestampType):
        value = -F.unix_micros(c)
    elif isinstance(dtype, T.DateType):
        value = -F.unix_date(c)
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.DoubleType, T.FloatType)):
        value = -c
    else:
        raise TypeError(f"cannot order {column} of type {dtype} descending")
    return [c.isNull(), value]


def order_struct(df: DataFrame, descending: Sequence[str], ascending: Sequence[str]) -> Column:
    """A struct whose natural order is: ``descending`` columns greatest first,
    then ``ascending`` columns smallest first, NULLs last everywhere."""
    fields: list[Column] = []
    schema = df.schema
    for column in descending:
        fields.extend(_descending_key(schema, column))
    for column in ascending:
        fields.extend([F.col(column).isNull(), F.col(column)])
    return F.struct(*[f.alias(f"k{i}") for i, f in enumerate(fields)])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[str],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """One row per ``keys``: greatest by ``newest_first``, ties to the smallest ``tie_break``.

    All columns of the winning row are returned, in the input's column order.
    NULL keys form one group each, as in ``GROUP BY``.
    """
    columns = df.columns
    others = [c for c in columns if c not in keys]
    rank = order_struct(df, newest_first, tie_break)
    packed = F.struct(rank.alias(_ORDER), F.struct(*others).alias(_PAYLOAD))
    best = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    out = [F.col(c) if c in keys else F.col(f"__best.{_PAYLOAD}.{c}").alias(c) for c in columns]
    return best.select(*out)
