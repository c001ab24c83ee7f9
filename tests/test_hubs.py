"""Warehouse sites, against trying every single move of a hub."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from shopledger.operators import hubs
from shopledger.plans import queries as Q
from shopledger.sources.schemas import ORDER_HEADERS

DAY = dt.date(2024, 3, 1)


def _orders(spark, places):
    return spark.createDataFrame([(i, None, DAY, dt.datetime(2024, 3, 1), None, None, None, None, *p) for i, p in enumerate(places)], ORDER_HEADERS)


def _way(a, b):
    """Great-circle distances by the angle between unit vectors."""
    def unit(p):
        lat, lon = np.radians(np.asarray(p, float).reshape(-1, 2)).T
        return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1)
    x, y = unit(a), unit(b)
    return 6371 * 2 * np.arcsin(np.minimum(1, np.sqrt(np.maximum(0, ((x[:, None] - y) ** 2).sum(-1))) / 2))


def _check(found, places):
    """Counts and distances are right, and no move of one hub to an order gains over a hundredth."""
    sites = [(r.lat, r.lon) for r in found]
    to_hubs = _way(places, sites)
    assert [r.hub for r in found] == list(range(1, len(found) + 1)) and sum(r.order_count for r in found) == len(places)
    assert [r.order_count for r in found] == np.bincount(to_hubs.argmin(1), minlength=len(found)).tolist()
    assert [r.order_count for r in found] == sorted((r.order_count for r in found), reverse=True)
    total = to_hubs.min(1).sum()
    assert np.isclose(sum(r.order_count * r.mean_distance_km for r in found), total, rtol=1e-6, atol=1e-3)
    new, n = np.unique(places, axis=0, return_counts=True)
    to_hubs = _way(new, sites)
    for some in np.array_split(new, max(1, len(new) // 500)):
        to_new = _way(new, some)
        for k in range(len(sites)):
            others = np.delete(to_hubs, k, axis=1).min(1)
            assert (n @ np.minimum(to_new, others[:, None])).min() >= 0.99 * total


def test_hubs_of_the_tables(spark, sf0001, sf001):
    for folder in (sf0001, sf001):
        rows = Q._t(spark, folder, "order_headers").select("shipping_lat", "shipping_lon").collect()
        places = [tuple(r) for r in rows if None not in tuple(r) and abs(r[0]) <= 90 and abs(r[1]) <= 180]
        found = sorted(Q.delivery_hub_locations(spark, folder).collect())
        assert len(found) == 10 and found == sorted(Q.delivery_hub_locations(spark, folder).collect())
        _check(found, np.array(places))


def test_hubs_on_a_coarse_grid(spark, monkeypatch):
    draw = np.random.default_rng(2)
    towns = np.stack([draw.uniform(-80, 80, 40), draw.uniform(-180, 180, 40)], 1)
    places = towns[draw.integers(0, 40, 4000)] + draw.normal(0, 0.2, (4000, 2))
    places = places[np.abs(places[:, 1]) <= 180]
    monkeypatch.setattr(hubs, "POINTS", 500)
    orders = _orders(spark, places.tolist())
    assert hubs.order_points(orders.selectExpr("shipping_lat AS lat", "shipping_lon AS lon")).count() <= 550
    _check(sorted(hubs.delivery_hubs(orders).collect()), places)


@pytest.mark.parametrize("few", [0, 1, 10])
def test_few_places_are_the_hubs(spark, few):
    places = [(float(k), 10.0 * k) for k in range(few)]
    odd = [(None, 1.0), (1.0, None), (91.0, 0.0), (0.0, -181.0), (float("nan"), 0.0)]
    found = sorted(hubs.delivery_hubs(_orders(spark, places * 2 + places[:1] + odd)).collect())
    assert sorted((r.lat, r.lon) for r in found) == places and all(r.mean_distance_km < 1e-6 for r in found)
    assert [r.order_count for r in found] == [3, *[2] * (few - 1)][:few]
