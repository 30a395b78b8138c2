"""Moving old raw rows to a long-term table, so that daily jobs read a small one."""

from __future__ import annotations

from forecourt.sources.parts import DayTables

RAW, LONG_TERM = "raw", "long_term"
KEPT_DAYS = 30


def archive_old(tables: DayTables, kept_days: int = KEPT_DAYS) -> int:
    """Moves each day more than ``kept_days`` before the latest one from ``raw`` to ``long_term``.

    The latest day is that of both tables together; when rows were loaded plays no part, so
    a late load of an old day is moved by the next run.  Rows without a readable day stay.
    Returns the number of days moved.  Both tables change in one step: a run that stops
    before it has moved nothing, and a second run finds nothing to move.
    """
    days = [int(day) for name in (RAW, LONG_TERM) for day in tables.tables.get(name, {}) if int(day) != tables.NO_DAY]
    latest = max(days, default=0)
    old = [day for day in map(int, tables.tables.get(RAW, {})) if tables.NO_DAY != day < latest - kept_days]
    if old:
        tables.move(RAW, LONG_TERM, old)
        tables.publish()
    return len(old)
