"""Sites for warehouses that keep the way from orders to the nearest one short."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RADIUS_KM = 6371.0
#: Hubs to choose.
HUBS = 10
#: About so many points at most stand for all orders while sites are chosen.
POINTS = 3000
#: Cells per degree that may be tried, from a tenth of one on.
FINENESS = [0.1 * 2**k for k in range(18)]
#: A hub moves if that shortens all ways together by more than this share.
GAIN = 1e-4


def distance_km(lat: Column, lon: Column, to_lat: float, to_lon: float) -> Column:
    """Great-circle distance to a fixed place."""
    across = F.sin(F.radians(lat - to_lat) / 2) ** 2
    along = F.sin(F.radians(lon - to_lon) / 2) ** 2 * F.cos(F.radians(lat)) * float(np.cos(np.radians(to_lat)))
    return F.asin(F.sqrt(F.least(F.lit(1.0), across + along))) * (2 * RADIUS_KM)


def _distances(points: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(points.T)
    half = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat)[:, None] * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    return 2 * RADIUS_KM * np.arcsin(np.sqrt(np.minimum(1, half)))


def order_points(places: DataFrame) -> DataFrame:
    """At most about ``POINTS`` points (``lat``, ``lon``, ``orders``) that stand for all orders.

    These are the places themselves if they are few, or else the mean places of the orders
    in each cell of the finest grid that has few enough cells in use.
    """
    cells = {str(k): [F.floor(F.col(c) * scale) for c in ("lat", "lon")] for k, scale in enumerate(FINENESS)} | {"all": [F.col("lat"), F.col("lon")]}
    used = places.agg(*[F.approx_count_distinct(F.struct(*cell), 0.02).alias(name) for name, cell in cells.items()]).first()
    cell = cells[next((name for name in reversed(cells) if used[name] <= POINTS), "0")]
    # Whole numbers add up to the same sum in any order, so the same orders give the same points.
    means = [(F.sum(F.round(F.col(c) * 1e7).cast("decimal(20,0)")).cast("double") / F.count(F.lit(1)) / 1e7).alias(c) for c in ("lat", "lon")]
    return places.groupBy(*[c.alias(f"_{i}") for i, c in enumerate(cell)]).agg(*means, F.count(F.lit(1)).alias("orders")).drop("_0", "_1")


def choose_sites(points: np.ndarray, orders: np.ndarray, hubs: int = HUBS) -> np.ndarray:
    """Indices of the points that serve as hubs.

    Starts from the points that help most one after the other, then moves single hubs as
    long as a move to any other point shortens the ways noticeably.
    """
    way = _distances(points)
    chosen = [int(np.argmin(orders @ way))]
    while len(chosen) < min(hubs, len(points)):
        nearest = way[:, chosen].min(axis=1)
        cost = orders @ np.minimum(way, nearest[:, None])
        cost[chosen] = np.inf
        chosen.append(int(np.argmin(cost)))
    while 1 < len(chosen) < len(points):
        to_hubs = way[:, chosen]
        hub = to_hubs.argmin(axis=1)
        first, second = np.partition(to_hubs, 1, axis=1)[:, :2].T
        with_new = orders @ np.minimum(way, first[:, None])
        # Without its hub, an order goes to the second nearest or to the new one.
        moved = [
            with_new + orders[mine] @ (np.minimum(way[mine], second[mine, None]) - np.minimum(way[mine], first[mine, None]))
            for mine in (np.flatnonzero(hub == k) for k in range(len(chosen)))
        ]
        left, new = np.unravel_index(np.argmin(moved), (len(chosen), len(points)))
        if moved[left][new] >= (1 - GAIN) * (orders @ first):
            break
        chosen[left] = int(new)
    return np.array(chosen)


def delivery_hubs(orders: DataFrame) -> DataFrame:
    """Ten hubs for all orders with a valid shipping place: site, orders and their mean distance.

    Each order goes to its nearest hub. With ten or fewer distinct places, these are the
    hubs. Sites are chosen on a bounded number of points; distances are those of all orders.
    """
    places = orders.select(F.col("shipping_lat").alias("lat"), F.col("shipping_lon").alias("lon")).where("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")
    few = places.distinct().limit(HUBS + 1).collect()
    if len(few) <= HUBS:
        sites = sorted(map(tuple, few))
    else:
        found = order_points(places).toPandas().sort_values(["lat", "lon"])
        points = found[["lat", "lon"]].to_numpy(float)
        sites = sorted(map(tuple, points[choose_sites(points, found["orders"].to_numpy(float))].tolist()))
    ways = [F.struct(distance_km(F.col("lat"), F.col("lon"), *site).alias("km"), F.lit(site[0]).alias("lat"), F.lit(site[1]).alias("lon")) for site in sites]
    nowhere = F.struct(F.lit(0.0).alias("km"), F.lit(0.0).alias("lat"), F.lit(0.0).alias("lon"))
    served = places.select(F.array_min(F.array(*ways or [nowhere])).alias("way")).groupBy("way.lat", "way.lon")
    totals = served.agg(F.count(F.lit(1)).alias("order_count"), F.avg("way.km").alias("mean_distance_km"))
    hubs = F.array_sort(F.collect_list(F.struct((-F.col("order_count")).alias("_rank"), "lat", "lon", "order_count", "mean_distance_km")))
    ranked = totals.agg(hubs.alias("hubs")).select(F.posexplode("hubs").alias("at", "h"))
    return ranked.select((F.col("at") + 1).alias("hub"), "h.lat", "h.lon", "h.order_count", "h.mean_distance_km")
