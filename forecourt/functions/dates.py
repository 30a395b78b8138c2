"""Snapshot-day keys: feeds and raw rows name their day as ``yyyy_MM_dd`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_KEY_FORMAT = "yyyy_MM_dd"


def day_from_key(c: Column | str) -> Column:
    """``yyyy_MM_dd`` text to a date; text of another shape gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(c, DAY_KEY_FORMAT)


def day_key(c: Column | str) -> Column:
    """A date as ``yyyy_MM_dd`` text, the form used in archive keys and raw rows."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, DAY_KEY_FORMAT)
