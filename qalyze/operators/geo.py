"""Coordinates for doctor locations.

The gazetteer lists candidate coordinates per city name with a rank (1 = best). A city's
coordinates are those of its best candidate: smallest rank, then smallest latitude, then
smallest longitude.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalyze.functions.text import normalize_city
from qalyze.operators.corpus import qa_by_location

MAX_MAP_POINTS = 500
EARTH_RADIUS_KM = 6371.0


def best_candidates(gazetteer: DataFrame, normalize: bool = False) -> DataFrame:
    """One row per (optionally normalized) city with its best candidate's coordinates."""
    city = normalize_city(F.col("city")) if normalize else F.col("city")
    ranked = gazetteer.select(city.alias("city"), "rank", "latitude", "longitude")
    best = F.min_by(F.struct("latitude", "longitude"), F.struct("rank", "latitude", "longitude"))
    return ranked.groupBy("city").agg(best.alias("_best")).select("city", "_best.latitude", "_best.longitude")


def geocode_locations(qa: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Every distinct normalized non-NULL location with coordinates (NULL when unknown).

    Both sides are reduced to one row per city before the join. No side is forced to broadcast:
    adaptive execution turns the join into a broadcast join at runtime only when a side's
    measured size is under the broadcast threshold, and keeps a shuffle join otherwise.
    """
    cities = (qa.filter(F.col("location").isNotNull())
              .select(normalize_city(F.col("location")).alias("city")).distinct())
    return cities.join(best_candidates(gazetteer, normalize=True), "city", "left")


def top_city_points(qa: DataFrame, gazetteer: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest locations with coordinates and a 'city: n medici' label.

    The top-k (at most 500 rows) is taken before the join, so the join's preserved side is
    bounded by k; the gazetteer side is first reduced to one candidate per city, and adaptive
    execution picks the join strategy from its measured size.
    """
    if not 1 <= k <= MAX_MAP_POINTS:
        raise ValueError(f"k must be between 1 and {MAX_MAP_POINTS}")
    top = qa_by_location(qa).orderBy(F.desc("answers"), F.asc("location")).limit(k)
    coords = best_candidates(gazetteer).withColumnRenamed("city", "location")
    joined = top.join(coords, "location", "left")
    return (joined.select("location", "answers", "latitude", "longitude",
                          F.format_string("%s: %d medici", F.col("location"), F.col("answers")).alias("label"))
            .orderBy(F.desc("answers"), F.asc("location")))


def places_within(places: DataFrame, others: DataFrame, km: float) -> DataFrame:
    """Pairs of places at most ``km`` apart on the surface: (place, other, distance_km).

    Both tables hold (city, latitude, longitude). Points are put on the unit sphere and into cubes whose edge is the
    greatest distance, as a straight line, so a match lies in the same cube or one that touches it. Only those are
    joined. Cubes work at the poles and across the 180th meridian too.
    """
    edge = max(2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2), 1e-9) * (1 + 1e-9)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    position = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}

    def in_cubes(table: DataFrame, name: str, reach: int) -> DataFrame:
        placed = table.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
            F.col("city").alias(name), F.struct(*[value.alias(c) for c, value in position.items()]).alias(f"at_{name}"))
        for c in "xyz":
            cube = F.floor(F.col(f"at_{name}.{c}") / edge)
            placed = placed.withColumn(f"cube_{c}", F.explode(F.sequence(cube - reach, cube + reach)))
        return placed

    pairs = in_cubes(places, "place", 1).join(in_cubes(others, "other", 0), ["cube_x", "cube_y", "cube_z"])
    line = F.sqrt(sum((F.col(f"at_place.{c}") - F.col(f"at_other.{c}")) ** 2 for c in "xyz"))
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.least(line / 2, F.lit(1.0)))
    return pairs.select("place", "other", distance.alias("distance_km")).where(F.col("distance_km") <= km)


def doctors_near_cities(qa: DataFrame, gazetteer: DataFrame, km: float = 50.0) -> DataFrame:
    """Doctors within ``km`` of every gazetteer city: (city, doctor, location, distance_km).

    Distances are found between distinct places first, so each is measured once however many doctors live there.
    """
    cities = best_candidates(gazetteer, normalize=True)
    doctors = qa.where("doctor IS NOT NULL AND location IS NOT NULL").select(
        normalize_city(F.col("location")).alias("location"), "doctor").distinct()
    homes = doctors.select(F.col("location").alias("city")).distinct().join(cities, "city")
    near = places_within(cities, homes, km)
    return near.join(doctors, near["other"] == doctors["location"]).select(
        F.col("place").alias("city"), "doctor", "location", "distance_km")
