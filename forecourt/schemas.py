"""Column lists and types of the raw, staged and mart tables."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_TYPE = T.DecimalType(12, 4)
POUNDS_TYPE = T.DecimalType(10, 2)
MEAN_TYPE = T.DecimalType(16, 8)

# The four fuel grades read from a feed, in raw column order (diesel, E10 petrol,
# E5 petrol, super diesel).
GRADES_RAW_ORDER = ["b7", "e10", "e5", "sdv"]
# The same grades in the order the staged and mart tables use.
GRADES = ["e10", "b7", "e5", "sdv"]

RAW_COLUMNS = [
    "brand",
    "site_id",
    "station_name",
    "address",
    "postcode",
    "latitude",
    "longitude",
    "price_b7",
    "price_e10",
    "price_e5",
    "price_sdv",
    "extracted_date",
    "processed_at",
]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_COLUMNS[:-1]]
    + [T.StructField("processed_at", T.TimestampNTZType())]
)

# Declared text lengths of the raw table, in characters; a bounded-length store
# rejects longer values.
RAW_LENGTH_LIMITS = {
    "brand": 50,
    "site_id": 100,
    "station_name": 255,
    "address": 255,
    "postcode": 20,
    "latitude": 255,
    "longitude": 255,
    "price_b7": 255,
    "price_e10": 255,
    "price_e5": 255,
    "price_sdv": 255,
    "extracted_date": 255,
}

STAGED_COLUMNS = [
    "site_id",
    "retailer_brand",
    "station_name",
    "address",
    "postcode",
    "latitude",
    "longitude",
    "price_e10",
    "price_b7",
    "price_e5",
    "price_sdv",
    "extraction_date",
    "loaded_at_utc",
]

STAGED_PRICES = [f"price_{g}" for g in GRADES]
STATION_ATTRIBUTES = ["retailer_brand", "station_name", "address", "postcode", "latitude", "longitude"]

STATION_COLUMNS = ["site_id", *STATION_ATTRIBUTES, "last_updated_at"]

HISTORY_PRICE_COLUMNS = [c for g in GRADES for c in (f"price_{g}_pence", f"price_{g}_gbp")]
HISTORY_COLUMNS = ["site_id", *HISTORY_PRICE_COLUMNS, "valid_from", "valid_to"]

AVERAGES_COLUMNS = [
    "extraction_date",
    "retailer_brand",
    "avg_price_e10_pence",
    "avg_price_e10_gbp",
    "avg_price_b7_pence",
    "avg_price_b7_gbp",
    "station_count",
]

FEED_COLUMNS = ["fetch_id", "brand", "extracted_date", "object_key", "fetched_at", "payload"]

# Key of the station list inside a feed document, matched ignoring case.
STATIONS_KEY = "stations"

# Station fields lifted from a feed element, as (raw column, path inside the element).
FEED_STATION_FIELDS = [
    ("site_id", "site_id"),
    ("station_name", "brand"),
    ("address", "address"),
    ("postcode", "postcode"),
    ("latitude", "location.latitude"),
    ("longitude", "location.longitude"),
]

FEED_ELEMENT_SCHEMA = (
    "struct<site_id:string, brand:string, address:string, postcode:string, "
    "location:struct<latitude:string, longitude:string>, prices:map<string,string>>"
)
