"""Feed documents of unusual shapes; all of them are made up for the tests."""

import datetime as dt

from forecourt.operators.latest import latest_per_key
from forecourt.plans.history import open_rows, price_history, stale_prices
from forecourt.plans.staging import stage

from .rows import day


def feeds(spark, *payloads):
    at = dt.datetime(2025, 1, 1, 9)
    rows = [(k, "B", "2025_01_01", f"B/{k}", at, payload) for k, payload in enumerate(payloads)]
    return spark.createDataFrame(rows, "fetch_id long, brand string, extracted_date string, object_key string, fetched_at timestamp_ntz, payload string")


def test_latest_load_does_not_depend_on_the_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:  # the clocks go forward at 01:00 that night
        rows = [("S", dt.datetime(2025, 3, 30, 1, 30), "early"), ("S", dt.datetime(2025, 3, 30, 2, 10), "late")]
        frame = spark.createDataFrame(rows, "k string, at timestamp_ntz, v string")
        assert latest_per_key(frame, ["k"], ["at"]).first().v == "late"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
