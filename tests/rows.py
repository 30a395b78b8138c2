"""Small raw tables built by the tests."""

from __future__ import annotations

import datetime as dt

from forecourt.schemas import RAW_SCHEMA

DAY1 = dt.date(2025, 1, 1)


def day(n: int) -> dt.date:
    return DAY1 + dt.timedelta(days=n - 1)


def raw_row(site="S1", n=1, e10="140", b7="145", e5="0", sdv="0", brand="B", at=None, name="Station", **kw):
    """One raw row for snapshot day ``n``, loaded at 09:00 that day unless ``at`` is given."""
    d = day(n)
    loaded = at or dt.datetime.combine(d, dt.time(9))
    row = {
        "brand": brand,
        "site_id": site,
        "station_name": name,
        "address": kw.get("address", "1 High Street"),
        "postcode": kw.get("postcode", "AB1 2CD"),
        "latitude": kw.get("latitude", "51.5"),
        "longitude": kw.get("longitude", "-0.1"),
        "price_b7": b7,
        "price_e10": e10,
        "price_e5": e5,
        "price_sdv": sdv,
        "extracted_date": d.strftime("%Y_%m_%d"),
        "processed_at": loaded,
    }
    return tuple(row[f.name] for f in RAW_SCHEMA.fields)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
