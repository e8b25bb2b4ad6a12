"""Each customer's nearest tower on the globe.

Places become points on the unit sphere, and towers are gathered in nested
cubes around it.  For every customer the search goes from large cubes to
small ones and keeps those that can still hold the nearest tower: a cube
farther away than another's farthest corner is left out.  Few cubes remain
per customer, however many towers a city has, so no customer is compared
with all towers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371
CUBE_BITS = (3, 6, 9, 12, 15)     # halvings of the sphere's width per step: from 1,600 km to 400 m
AXES = ("x", "y", "z")


def located(rows: DataFrame) -> DataFrame:
    """Rows with usable coordinates, and their point on the unit sphere."""
    lat, lon = F.radians("Latitude"), F.radians("Longitude")
    usable = ("Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180 "
              "AND NOT (Latitude = 0 AND Longitude = 0)")
    return (rows.filter(usable).withColumn("x", F.cos(lat) * F.cos(lon)).withColumn("y", F.cos(lat) * F.sin(lon))
            .withColumn("z", F.sin(lat)))


def _cube(bits: int) -> Column:
    """The number of the cube of 2^-bits the sphere's width that holds a point."""
    steps = [F.least(F.floor((F.col(a) + 1) / 2 * (1 << bits)), F.lit((1 << bits) - 1)) for a in AXES]
    return reduce(lambda whole, step: whole * (1 << bits) + step, steps)


def _total(parts) -> Column:
    return reduce(lambda a, b: a + b, parts)


def distance_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Great-circle distance by the haversine formula."""
    def half_sine(a, b):
        return F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    h = half_sine(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half_sine(lon, other_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def nearest_tower(customers: DataFrame, towers: DataFrame) -> DataFrame:
    """``CustomerID``, ``TowerID`` and ``DistanceKm`` of the nearest tower, the least id among equals.

    Both inputs come from ``located``.  Empty when there is no tower.
    """
    open_cubes = customers.select("CustomerID", *AXES, F.lit(0).cast("bigint").alias("cube"))
    outer = F.lit(0).cast("bigint")
    for bits in CUBE_BITS:
        cubes = towers.groupBy(outer.alias("cube"), _cube(bits).alias("inner")).agg(
            *[F.min(a).alias(f"{a}0") for a in AXES], *[F.max(a).alias(f"{a}1") for a in AXES])
        if bits == CUBE_BITS[0]:
            # At most 512 cubes: every customer starts from a list of them.
            listed = cubes.agg(F.collect_list(F.struct(*cubes.columns))).scalar()
            paired = open_cubes.drop("cube").withColumn("cubes", listed).select("CustomerID", *AXES, F.inline("cubes"))
        else:
            paired = open_cubes.join(cubes, "cube")
        near = _total(F.pow(F.greatest(F.col(f"{a}0") - F.col(a), F.col(a) - F.col(f"{a}1"), F.lit(0.0)), 2)
                      for a in AXES)
        far = _total(F.pow(F.greatest(F.abs(F.col(a) - F.col(f"{a}0")), F.abs(F.col(a) - F.col(f"{a}1"))), 2)
                     for a in AXES)
        bound = F.min("far").over(Window.partitionBy("CustomerID"))
        open_cubes = (paired.select("CustomerID", *AXES, F.col("inner").alias("cube"), near.alias("near"),
                                    far.alias("far"))
                      .withColumn("bound", bound)
                      # The margin (20 cm) keeps towers that only rounding sets apart.
                      .filter(F.col("near") <= F.col("bound") * (1 + 1e-9) + 1e-15)
                      .select("CustomerID", *AXES, "cube"))
        outer = _cube(bits)
    sites = towers.select(outer.alias("cube"), "TowerID", F.col("Latitude").alias("lat"), F.col("Longitude").alias("lon"))
    places = customers.select("CustomerID", "Latitude", "Longitude")
    found = (open_cubes.select("CustomerID", "cube").join(places, "CustomerID").join(sites, "cube")
             .select("CustomerID", F.struct(distance_km("Latitude", "Longitude", "lat", "lon").alias("DistanceKm"),
                                            "TowerID").alias("site")))
    return found.groupBy("CustomerID").agg(F.min("site").alias("site")).select("CustomerID", "site.*")


def coverage_by_distance(locations: DataFrame, towers: DataFrame) -> DataFrame:
    """Nearest operating tower and nearest 5G tower of every located customer."""
    customers = located(locations)
    sites = located(towers.filter("TowerID IS NOT NULL AND TowerName IS NOT NULL AND Status = 'Active'"))
    nearest = nearest_tower(customers, sites)
    nearest_5g = nearest_tower(customers, sites.filter("Coverage5G")).select(
        "CustomerID", F.col("TowerID").alias("Tower5GID"), F.col("DistanceKm").alias("Distance5GKm"))
    return (customers.select("CustomerID").join(nearest, "CustomerID", "left").join(nearest_5g, "CustomerID", "left")
            .select("CustomerID", "TowerID", "DistanceKm", "Tower5GID", "Distance5GKm"))
