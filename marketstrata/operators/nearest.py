"""Exact nearest-neighbour search from locations to sites on the globe, without a cross join.

Sites are indexed in a hierarchical grid where each cell has 8 x 8 children. Each location traverses the
grid top-down, pruning cells that cannot contain a site closer than the best one found so far.
The grid depth adapts to the densest cluster of sites, so neither dense cities nor remote locations
produce many candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstrata.functions.geo import great_circle_km, unit_vector
from marketstrata.operators.frames import named, explode_rows
from marketstrata.operators.joins import lookup_join
from marketstrata.storage.scratch import materialize_with_metrics

_AXES = ("x", "y", "z")
_SPLITS = 8
_MAX_DEPTH = 10
SITES_PER_LEAF = 64

# Keep cells that tie with the best distance within rounding error (6 mm on the Earth's surface).
_DISTANCE_TOLERANCE = 1e-9


def _grid_cell_id(level: int, bbox: dict[str, float]) -> Column:
    """Compute the site's cell ID at ``level`` in a grid over the sites' bounding box."""
    cells_per_side = _SPLITS**level
    extent = max(bbox["north"] - bbox["south"], bbox["east"] - bbox["west"]) or 1.0
    row, column = (
        F.least(
            F.floor((F.col(coord_col) - bbox[edge]) / extent * cells_per_side),
            F.lit(cells_per_side - 1),
        )
        for coord_col, edge in (("site_lat", "south"), ("site_lng", "west"))
    )
    return row * cells_per_side + column


def _build_grid_index(sites: DataFrame, bbox: dict[str, float]) -> DataFrame:
    """Return the parent, site count, 3D bounding box and a representative site for each level and cell."""
    levels = range(1, _MAX_DEPTH + 1)
    site_cells = sites.select(
        *named(unit_vector("site_lat", "site_lng")),
        explode_rows(
            {
                "level": level,
                "parent": _grid_cell_id(level - 1, bbox),
                "cell": _grid_cell_id(level, bbox),
            }
            for level in levels
        ),
    )
    return site_cells.groupBy("level", "parent", "cell").agg(
        F.count("*").alias("sites"),
        F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
        F.min(F.struct(*_AXES)).alias("witness"),
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))


def _prune_candidates(candidates: DataFrame, output_cols: list[str]) -> DataFrame:
    """Drop cells whose bounding box is farther from the location than its nearest representative site."""
    low = F.col("low")
    high = F.col("high")
    representative = F.col("witness")
    lower_bound = _euclidean_norm(
        [F.greatest(low[a] - F.col(a), F.col(a) - high[a], F.lit(0.0)) for a in _AXES]
    )
    upper_bound = F.min(
        _euclidean_norm([representative[a] - F.col(a) for a in _AXES])
    ).over(Window.partitionBy("location"))
    return (
        candidates.withColumn(
            "_in_reach", lower_bound <= upper_bound + _DISTANCE_TOLERANCE
        )
        .filter("_in_reach")
        .select(*output_cols)
    )


def nearest_sites(
    locations: DataFrame, sites: DataFrame, sites_per_leaf: int = SITES_PER_LEAF
) -> DataFrame:
    """Return the nearest ``site`` and its ``distance_km`` for each ``location``, breaking ties by lowest site ID.

    Both inputs have three columns: a unique ID, latitude and longitude. The result is empty if there are no sites.
    """
    sites, bbox = materialize_with_metrics(
        sites.toDF("site", "site_lat", "site_lng")
        .groupBy("site_lat", "site_lng")
        .agg(F.min("site").alias("site")),
        south=F.min("site_lat"),
        north=F.max("site_lat"),
        west=F.min("site_lng"),
        east=F.max("site_lng"),
    )
    bbox = {edge: degrees or 0.0 for edge, degrees in bbox.items()}
    cells, metrics = materialize_with_metrics(
        _build_grid_index(sites, bbox),
        last_crowded=F.max(F.when(F.col("sites") > sites_per_leaf, F.col("level"))),
    )
    leaf_level = min((metrics["last_crowded"] or 0) + 1, _MAX_DEPTH)

    top_level_cells = F.explode(F.sequence(F.lit(0), F.lit(_SPLITS**2 - 1)))
    candidates = locations.toDF("location", "lat", "lng").withColumns(
        unit_vector("lat", "lng")
    )
    candidates = candidates.withColumn("cell", top_level_cells)
    candidates = _prune_candidates(
        lookup_join(candidates, cells.filter("level = 1"), "cell", "inner"),
        candidates.columns,
    )
    for level in range(2, leaf_level + 1):
        parents = candidates.withColumnRenamed("cell", "parent")
        candidates = _prune_candidates(
            lookup_join(
                parents, cells.filter(F.col("level") == level), "parent", "inner"
            ),
            candidates.columns,
        )

    distance = great_circle_km("lat", "lng", "site_lat", "site_lng").alias(
        "distance_km"
    )
    return (
        lookup_join(
            candidates,
            sites.withColumn("cell", _grid_cell_id(leaf_level, bbox)),
            "cell",
            "inner",
        )
        .groupBy("location")
        .agg(F.min(F.struct(distance, "site")).alias("nearest"))
        .select("location", "nearest.site", "nearest.distance_km")
    )
