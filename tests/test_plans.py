"""Physical plans: no Python evaluation, no shuffle where none is needed, and
the expected number of exchanges where one is."""

import datetime as dt

from forecourt.plans.history import price_history
from forecourt.plans.staging import audit, stage
from forecourt.sources.tables import read_table
from tests.conftest import data_folder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> int:
    return sum(1 for line in text.splitlines() if "Exchange" in line and "ReusedExchange" not in line and "BroadcastExchange" not in line)


def raw(spark):
    return read_table(spark, data_folder("sf0.01"), "raw_fuel_prices")


def test_staging_and_audit_do_not_shuffle(spark):
    text = plan(audit(stage(raw(spark))))
    assert exchanges(text) == 0
    assert not any(n in text for n in PYTHON_NODES)


def test_history_shuffles_twice_and_reads_only_prices(spark):
    df = price_history(stage(raw(spark)), as_of=dt.date(2026, 1, 4))
    text = plan(df)
    assert exchanges(text) == 2, text
    assert not any(n in text for n in PYTHON_NODES)
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "address" not in scan and "station_name" not in scan
