"""Hand-worked price-history cases over four days, with day 4 as the latest day."""

import datetime as dt

import pytest

from forecourt.plans.history import overlaps, price_history
from forecourt.plans.staging import stage
from tests.rows import day, raw_frame, raw_row


def periods(spark, rows, null_safe=False):
    hist = price_history(stage(raw_frame(spark, rows)), null_safe=null_safe)
    return sorted(
        (r.valid_from.day, r.valid_to.day if r.valid_to else None, r.price_e10_pence, r.price_b7_pence)
        for r in hist.collect()
    )


def spans(ps):
    return [(a, b) for a, b, *_ in ps]


def series(e10=None, b7=None, days=(1, 2, 3, 4)):
    out = []
    for i, n in enumerate(days):
        out.append(raw_row(n=n, e10=(e10[i] if e10 else "140"), b7=(b7[i] if b7 else "145")))
    return out


CASES = [
    ("steady", series(e10=["140"] * 4), [(1, None)], [(1, None)]),
    ("change and return", series(e10=["140", "141", "141", "140"]), [(1, 1), (2, 3), (4, None)], [(1, 1), (2, 3), (4, None)]),
    ("gap", series(e10=["140", "140"], days=(1, 4)), [(1, None)], [(1, None)]),
    ("vanished", series(e10=["140", "140", "140"], days=(1, 2, 4))[:2] + [raw_row(site="OTHER", n=4)], [(1, 2)], [(1, 2)]),
    ("no e10", series(e10=["0"] * 4), [(1, 1), (2, 2), (3, 3), (4, None)], [(1, None)]),
    ("e10 dropout", series(e10=["140", "0", "140", "140"]), [(1, 1), (2, 2), (3, None)], [(1, 1), (2, 2), (3, None)]),
    ("b7 dropout", series(b7=["145", "0", "145", "145"]), [(1, None), (2, 2)], [(1, 1), (2, 2), (3, None)]),
]


@pytest.mark.parametrize("name,rows,default,null_safe", CASES, ids=[c[0] for c in CASES])
def test_history_cases(spark, name, rows, default, null_safe):
    got = periods(spark, rows)
    got_ns = periods(spark, rows, null_safe=True)
    if name == "vanished":
        got = [p for p in got if p[2] is not None and p[0] == 1]
        got_ns = [p for p in got_ns if p[2] is not None and p[0] == 1]
    assert sorted(spans(got)) == sorted(default)
    assert sorted(spans(got_ns)) == sorted(null_safe)


def test_reload_keeps_last_loaded_row(spark):
    d4 = day(4)
    rows = [
        raw_row(n=4, e10="140", at=dt.datetime.combine(d4, dt.time(9))),
        raw_row(n=4, e10="142", at=dt.datetime.combine(d4, dt.time(10))),
    ]
    got = periods(spark, rows)
    assert got == [(4, None, pytest.approx(142), pytest.approx(145))]


def test_same_load_time_ties_go_to_smallest_prices(spark):
    rows = [raw_row(n=1, e10="141"), raw_row(n=1, e10="140")]
    for parts in (1, 3):
        df = stage(raw_frame(spark, rows).repartition(parts))
        got = [r.price_e10_pence for r in price_history(df).collect()]
        assert [float(x) for x in got] == [140.0]


def test_null_site_ids_form_one_site(spark):
    rows = [raw_row(site=None, n=1, e10="140"), raw_row(site=None, n=2, e10="150")]
    got = price_history(stage(raw_frame(spark, rows))).collect()
    assert sorted((r.site_id, r.valid_from.day) for r in got) == [(None, 1), (None, 2)]


def test_pounds_round_half_away_from_zero(spark):
    rows = [raw_row(n=1, e10="138.8", b7="100.5", e5="138.4", sdv="0")]
    r = price_history(stage(raw_frame(spark, rows))).collect()[0]
    assert (str(r.price_e10_gbp), str(r.price_b7_gbp), str(r.price_e5_gbp), r.price_sdv_gbp) == ("1.39", "1.01", "1.38", None)


def test_overlaps_are_found_once(spark):
    rows = series(b7=["145", "0", "145", "145"])
    staged = stage(raw_frame(spark, rows))
    hist = price_history(staged)
    pairs = [(r.valid_from_a.day, r.valid_from_b.day) for r in overlaps(hist, day(4)).collect()]
    assert pairs == [(1, 2)]
