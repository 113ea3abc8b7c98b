"""Geospatial nearest-neighbour join from a large set of points to a set of sites."""

from math import ceil, radians

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanhouse.operators.joins import skew_safe_join

EARTH_RADIUS_KM = 6371
_AXES = "lon", "lat"
_CELL_DEGREES = 0.05
# Upper bound on the distance from a grid cell's centre to any point in the cell.
_CELL_REACH_KM = radians(_CELL_DEGREES) * EARTH_RADIUS_KM
_SITES_PER_BLOCK = 10_000


def distance_km(start: Column, end: Column) -> Column:
    """Return the great-circle (haversine) distance between two ``lon``/``lat`` structs."""
    hav_lon, hav_lat = (
        F.sin(F.radians(start[axis] - end[axis]) / 2) ** 2 for axis in _AXES
    )
    haversine = (
        hav_lat
        + F.cos(F.radians(start["lat"])) * F.cos(F.radians(end["lat"])) * hav_lon
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(haversine), F.lit(1.0)))


def with_nearest_site(
    points: DataFrame, position: Column, sites: DataFrame
) -> DataFrame:
    """Add the nearest ``site`` struct and its ``distance_km``; both are null for a null position.

    ``sites`` must have ``lon`` and ``lat``, and its first column breaks ties. Only non-empty grid
    cells are compared with the sites, block by block. Each point is then compared with the few
    candidate sites that could be nearest to any point in its cell, so the result is exact at any
    distance.
    """

    def cell_centre(axis: str) -> Column:
        centre = (F.floor(position[axis] / _CELL_DEGREES) + 0.5) * _CELL_DEGREES
        return (F.least(centre, F.lit(90.0)) if axis == "lat" else centre).alias(axis)

    def compute_distances(origin: Column) -> Column:
        def with_distance(site: Column) -> Column:
            return F.struct(
                distance_km(origin, site).alias("distance_km"), site.alias("site")
            )

        return F.transform("sites", with_distance)

    binned = points.withColumn(
        "cell", F.when(position.isNotNull(), F.struct(*map(cell_centre, _AXES)))
    )
    num_blocks = max(ceil(sites.count() / _SITES_PER_BLOCK), 1)
    block_id = F.pmod(F.hash(sites.columns[0]), F.lit(num_blocks)).alias("block")
    blocks = sites.groupBy(block_id).agg(
        F.collect_list(F.struct(*sites.columns)).alias("sites")
    )
    cells = binned.select("cell").dropna().distinct()
    cells = cells.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    sites_in_range = F.filter(
        "measured", lambda entry: entry["distance_km"] <= F.col("limit")
    )
    candidates = (
        skew_safe_join(cells, blocks, ["block"], "inner")
        .withColumn("measured", compute_distances(F.col("cell")))
        .withColumn("limit", F.array_min("measured.distance_km") + 2 * _CELL_REACH_KM)
        .select("cell", "limit", F.inline(sites_in_range))
        .withColumn("limit", F.min("limit").over(Window.partitionBy("cell")))
        .where("distance_km <= limit")
        .groupBy("cell")
        .agg(F.collect_list("site").alias("sites"))
    )
    best_match = F.array_min(compute_distances(position))
    nearest = skew_safe_join(binned, candidates, ["cell"]).withColumn(
        "best", best_match
    )
    return nearest.select(*points.columns, "best.site", "best.distance_km")
