"""Geospatial analytics: customer locations, distance to the nearest seller and delivery hub placement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.jobs import job
from marketstrata.models.access import open_models
from marketstrata.models.staging import points_in_country
from marketstrata.operators.clustering import weighted_kmeans
from marketstrata.operators.geometric_median import geometric_medians
from marketstrata.operators.joins import lookup_join
from marketstrata.operators.nearest import nearest_sites
from marketstrata.sources.declarations import GEOLOCATION
from marketstrata.sources.inputs import read_input
from marketstrata.storage.scratch import materialize

DEFAULT_NUM_HUBS = 10
# Maximum distance in degrees (about 2 km) between a hub and the centroid of the demand it serves.
_HUB_TOLERANCE = 0.02


def _get_geocoded_prefixes(dimension: DataFrame, role: str) -> DataFrame:
    """Return the prefix, latitude, longitude and row count for each geocoded zip prefix in a dimension table."""
    location_cols = [f"{role}_zip_code_prefix", f"{role}_lat", f"{role}_lng"]
    return (
        dimension.filter(F.isnotnull(f"{role}_lat"))
        .groupBy(*location_cols)
        .agg(F.count("*").alias(f"{role}s"))
    )


def find_nearest_sellers(dim_customers: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Find the nearest seller zip prefix and its distance for each customer zip prefix."""
    demand = materialize(_get_geocoded_prefixes(dim_customers, "customer"))
    supply = _get_geocoded_prefixes(dim_sellers, "seller")
    customer_prefix = demand.columns[0]
    seller_prefix = supply.columns[0]
    nearest = nearest_sites(demand.drop("customers"), supply.drop("sellers"))
    matched = lookup_join(
        demand,
        nearest.toDF(customer_prefix, seller_prefix, "distance_km"),
        customer_prefix,
    )
    return lookup_join(matched, supply, seller_prefix).select(
        customer_prefix, "customers", seller_prefix, "distance_km", "sellers"
    )


def assign_hubs(
    dim_customers: DataFrame, num_hubs: int = DEFAULT_NUM_HUBS
) -> DataFrame:
    """Assign each zip prefix to one of ``num_hubs`` hubs using k-means weighted by customer count."""
    demand = _get_geocoded_prefixes(dim_customers, "customer").toDF(
        "zip_code_prefix", "x", "y", "weight"
    )
    return (
        weighted_kmeans(demand, num_hubs, _HUB_TOLERANCE)
        .select("zip_code_prefix", "weight", "cluster", "centre_x", "centre_y")
        .toDF("zip_code_prefix", "customers", "hub_id", "hub_lat", "hub_lng")
    )


@job
def nearest_seller_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distance from each customer zip prefix to the nearest seller, to identify underserved areas."""
    models = open_models(spark, data_dir)
    return find_nearest_sellers(models.dim_customers(), models.dim_sellers())


@job
def delivery_hub_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place ten delivery hubs close to customers and assign each zip prefix to a hub."""
    return assign_hubs(open_models(spark, data_dir).dim_customers())


@job
def zip_median_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric median of each zip prefix's points, which is more robust to outliers than the mean."""
    points = points_in_country(read_input(spark, data_dir, GEOLOCATION.raw_table))
    return geometric_medians(
        points.dropna(subset="zip_code_prefix"), "zip_code_prefix", "lat", "lng"
    )
