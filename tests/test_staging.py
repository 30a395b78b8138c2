"""Typing raw text: sentinel, exact decimals, dates, the audit flag and strictness."""

import decimal

import pytest

from forecourt.plans.staging import audit, length_violations, parse_failures, stage
from tests.rows import raw_frame, raw_row


def e10_values(spark, texts, **kw):
    rows = [raw_row(e10=t) for t in texts]
    return [r.price_e10 for r in stage(raw_frame(spark, rows), **kw).collect()]


def test_sentinel_is_compared_as_text(spark):
    got = e10_values(spark, ["0", "0.0", "138.8", " 139.9", None, "n/a", "", "1399.0", "1.399"])
    assert got == [
        None,
        decimal.Decimal("0.0000"),
        decimal.Decimal("138.8000"),
        decimal.Decimal("139.9000"),
        None,
        None,
        None,
        decimal.Decimal("1399.0000"),
        decimal.Decimal("1.3990"),
    ]


def test_numeric_zero_nulls_every_zero(spark):
    got = e10_values(spark, ["0", "0.0", " 0", "00", "140"], numeric_zero=True)
    assert got == [None, None, None, None, decimal.Decimal("140.0000")]


def test_strict_staging_fails_on_bad_text(spark):
    with pytest.raises(Exception):
        stage(raw_frame(spark, [raw_row(e10="n/a")]), strict=True).collect()
    with pytest.raises(Exception):
        stage(raw_frame(spark, [raw_row(latitude="")]), strict=True).collect()
    ok = stage(raw_frame(spark, [raw_row(e10="0"), raw_row(e10=None)]), strict=True).collect()
    assert [r.price_e10 for r in ok] == [None, None]


def test_audit_flag_bounds(spark):
    rows = [raw_row(e10=t) for t in ["99.9", "100", "250", "250.1", "0"]]
    got = [r.is_suspicious_price for r in audit(stage(raw_frame(spark, rows))).collect()]
    assert got == [True, False, False, True, False]


def test_parse_failures_name_columns_in_order(spark):
    rows = [raw_row(e10="n/a", latitude="", b7=" 139.9"), raw_row()]
    got = parse_failures(raw_frame(spark, rows)).collect()
    assert [r.failed_columns for r in got] == [["latitude", "price_e10"]]


def test_length_violations_count_characters(spark):
    rows = [raw_row(postcode="é" * 20), raw_row(postcode="é" * 21), raw_row(brand="b" * 51)]
    got = [r.over_limit for r in length_violations(raw_frame(spark, rows)).collect()]
    assert got == [["postcode"], ["brand"]]


def test_dates_and_load_times(spark):
    r = stage(raw_frame(spark, [raw_row(n=3)])).collect()[0]
    assert r.extraction_date.isoformat() == "2025-01-03"
    assert r.loaded_at_utc.hour == 9
