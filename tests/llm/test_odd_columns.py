"""Clashing column names and limits.  The texts and numbers are made up for the test."""

import pytest

from forecourt.llm import licenses, personal_data


def test_masking_keeps_columns_with_any_name(spark):
    rows = [(1, "mail a@b.example now", 7, "x"), (2, None, 8, "y"), (3, "plain", None, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, _id int, _spans string")
    found = sorted(map(tuple, personal_data.masked(texts).collect()))
    assert found == [(1, "mail <EMAIL> now", 7, "x"), *rows[1:]]


def test_short_notices_do_not_count_towards_the_limit(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MOST_NOTICES", 3)
    notice = "you may use this work for any purpose you like"
    short = [(f"short-{k}", "too short") for k in range(8)]
    schema = "license_id string, text string"
    documents = spark.createDataFrame([(1, f"Here {notice} indeed")], "doc_id long, text string")
    found = licenses.license_matches(documents, spark.createDataFrame([*short, ("own", notice)], schema)).collect()
    assert [tuple(r)[:2] for r in found] == [(1, "own")]
    with pytest.raises(ValueError, match="more than 3"):
        licenses.license_matches(documents, spark.createDataFrame([(f"own-{k}", f"{notice} {k}") for k in range(4)], schema))
