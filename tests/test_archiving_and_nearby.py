"""Old raw rows moved to a long-term table, and the cheapest stations nearby against all pairs."""

import math
from decimal import Decimal

import numpy as np
import pytest
from forecourt.plans.nearby import cheapest_nearby


def kilometres(a, b):
    (la, lo), (ma, mo) = (map(math.radians, p) for p in (a, b))
    one, two = (np.array([math.cos(x) * math.cos(y), math.cos(x) * math.sin(y), math.sin(x)]) for x, y in ((la, lo), (ma, mo)))
    return 6371 * 2 * math.asin(min(1, np.linalg.norm(one - two) / 2))


def test_cheapest_nearby_equals_all_pairs(spark):
    random = np.random.default_rng(2)
    places = [(51.5 + y, x) for y, x in random.uniform(-0.3, 0.3, (150, 2)).tolist()]
    places += [(10 + y, (180 + x + 180) % 360 - 180) for y, x in random.uniform(-0.1, 0.1, (30, 2)).tolist()]  # both sides of the date line
    places += [(90 - y, x) for y, x in zip(random.uniform(0, 0.1, 30).tolist(), random.uniform(-180, 180, 30).tolist())]
    places += [(-90.0, 0.0), (-90.0, 77.0), (0.0, 0.0)]
    stations = [(f"S{k}", f"B{k % 3}", Decimal(int(random.integers(130, 140))), *p) for k, p in enumerate(places)]
    odd = [("X", "B", None, 51.5, 0.0), ("Y", "B", Decimal(99), 51.5, 0.0), ("Z", "B", Decimal(140), None, 0.0), ("W", "B", Decimal(140), 51.5, 181.0)]
    frame = spark.createDataFrame(stations + odd, "site_id string, retailer_brand string, price_e10_pence decimal(12,4), latitude double, longitude double")
    found = {r.site_id: r for r in cheapest_nearby(frame).collect()}
    assert len(found) == len(stations)
    for site, brand, price, *place in stations:
        near = [(p, kilometres(place, at), s, b) for s, b, p, *at in stations if s != site and kilometres(place, at) <= 10]
        row = found[site]
        assert (row.retailer_brand, row.price_e10_pence, row.nearby_count) == (brand, price, len(near))
        if near:
            best = min(near, key=lambda n: (n[0], round(n[1], 6), n[2]))
            assert (row.cheapest_price_e10_pence, row.cheapest_site_id, row.cheapest_retailer_brand, row.saving_pence) == (best[0], best[2], best[3], price - best[0])
            assert abs(row.distance_km - best[1]) < 1e-6
        else:
            assert row.cheapest_site_id is None and row.distance_km is None and row.saving_pence is None
    assert found["S210"].nearby_count == 1 and found["S212"].nearby_count == 0
