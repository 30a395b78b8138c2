"""Stations near each other, found by cells of a grid in space.

Stations are put on a sphere and space is cut into cubes as wide as the search distance.
Two stations that close lie in the same or in touching cubes, also at the poles and the
date line, so each station is joined by equality to the 27 cubes around its own, and the
great-circle distance then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.prices import out_of_range

EARTH_KM = 6371.0
NEAR_KM = 10.0


def located(stations: DataFrame) -> DataFrame:
    """The rows with a site id and a latitude and longitude that exist on Earth."""
    return stations.where(F.col("site_id").isNotNull() & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance; the same in both directions to the last bit."""
    half = F.pow(F.sin(F.radians(latitude - other_latitude) / 2), 2)
    across = F.pow(F.sin(F.radians(longitude - other_longitude) / 2), 2)
    chord = half + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * across
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _cell(km: float) -> list[Column]:
    """The cube that a station lies in, as three whole numbers."""
    north, east = F.radians("latitude"), F.radians("longitude")
    places = (F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north))
    return [F.floor(place * EARTH_KM / km).alias(name) for place, name in zip(places, "xyz")]


def near_pairs(stations: DataFrame, others: DataFrame, km: float = NEAR_KM) -> DataFrame:
    """Each station with each of ``others`` at most ``km`` away, itself included, and ``distance_km``.

    Both need ``latitude`` and ``longitude``; the other columns must have different names,
    and the coordinates of ``others`` are not returned.
    """
    around = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    cells = others.select("*", *_cell(km)).withColumnsRenamed({"latitude": "other_latitude", "longitude": "other_longitude"})
    for axis in "xyz":
        cells = cells.withColumn("step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    apart = distance_km(F.col("latitude"), F.col("longitude"), F.col("other_latitude"), F.col("other_longitude"))
    pairs = stations.select("*", *_cell(km)).join(cells, ["x", "y", "z"]).withColumn("distance_km", apart)
    kept = [c for c in others.columns if c not in ("latitude", "longitude")]
    return pairs.where(F.col("distance_km") <= km).select(*stations.columns, *kept, "distance_km")


def cheapest_nearby(priced: DataFrame, km: float = NEAR_KM, low: float = 100, high: float = 250) -> DataFrame:
    """Per station, how many others are near, the cheapest of them by E10 price and the saving there.

    Only stations with a price in ``[low, high]`` and a place on Earth count.  Ties go to the
    nearer station, then to the smaller site id.  The saving is negative when all near ones
    are dearer.  Every station also meets itself, so those without others stay in the result.
    """
    price = F.col("price_e10_pence")
    usable = located(priced).where(price.isNotNull() & ~out_of_range(price, low, high))
    stations = usable.select("site_id", "retailer_brand", "price_e10_pence", "latitude", "longitude")
    others = stations.withColumnsRenamed({"site_id": "other_id", "retailer_brand": "other_brand", "price_e10_pence": "other_price"})
    different = F.col("site_id") != F.col("other_id")
    best = F.struct("other_price", "distance_km", "other_id", "other_brand")
    found = near_pairs(stations, others, km).groupBy("site_id", "retailer_brand", "price_e10_pence").agg(
        F.count_if(different).alias("nearby_count"), F.min(F.when(different, best)).alias("best")
    )
    return found.select(
        "site_id", "retailer_brand", "price_e10_pence", "nearby_count",
        F.col("best.other_id").alias("cheapest_site_id"), F.col("best.other_brand").alias("cheapest_retailer_brand"),
        F.col("best.other_price").alias("cheapest_price_e10_pence"), F.col("best.distance_km"),
        (price - F.col("best.other_price")).cast("decimal(12,4)").alias("saving_pence"),
    )
