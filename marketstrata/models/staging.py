"""The staging layer: one cleaned and typed view per source, without joins.

Staging keeps every row, including duplicates and null keys, and casts unparseable values to null. Only
geolocation is aggregated, to one row per zip prefix. Queries reference their input as ``{raw_table}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketstrata.jobs import job
from marketstrata.sources import declarations as sources
from marketstrata.sources.declarations import GEOLOCATION, Source
from marketstrata.sources.inputs import read_input

# The country's bounding box in degrees (inclusive).
SOUTH, NORTH = -33.75, 5.27
WEST, EAST = -73.99, -28.85


def is_in_country(lat: str, lng: str) -> str:
    """Build a SQL predicate for points inside the bounding box; null if the result depends on a null coordinate."""
    return f"{lat} BETWEEN {SOUTH} AND {NORTH} AND {lng} BETWEEN {WEST} AND {EAST}"


_PREFIX, _LAT, _LNG, _CITY, _STATE = (field.sql for field in GEOLOCATION.fields)

# stack() blocks predicate pushdown through the casts, which would parse each coordinate three times.
_TYPED_POINTS_QUERY = f"""
    SELECT stack(1, {_PREFIX}, double({_LAT}), double({_LNG})) AS (zip_code_prefix, lat, lng),
           {_CITY} AS city, {_STATE} AS state
    FROM {{raw_geolocation}}
"""
_POINTS_IN_COUNTRY_QUERY = (
    f"SELECT * FROM ({_TYPED_POINTS_QUERY}) WHERE {is_in_country('lat', 'lng')}"
)

# Whole microdegrees sum exactly, so the mean is deterministic regardless of partitioning.
_POINT_SUMS_SQL = "count(*) AS points, sum(rint(lat * 1e6)) AS lat_sum, sum(rint(lng * 1e6)) AS lng_sum"
_CENTROID_SQL = "sum(lat_sum) / (sum(points) * 1e6) AS lat, sum(lng_sum) / (sum(points) * 1e6) AS lng"

# Find the most frequent city and state by counting, because mode() would hold all spellings for a
# prefix in one task's memory. Both grouping sets cover every point, which leaves the mean unchanged.
_DEDUPLICATED_GEOLOCATION_QUERY = f"""
    WITH spellings AS (
        SELECT zip_code_prefix, city, state, {_POINT_SUMS_SQL}
        FROM ({_POINTS_IN_COUNTRY_QUERY})
        GROUP BY zip_code_prefix, city, state
    ), votes AS (
        SELECT zip_code_prefix, city, state,
               sum(points) AS points, sum(lat_sum) AS lat_sum, sum(lng_sum) AS lng_sum
        FROM spellings
        GROUP BY GROUPING SETS ((zip_code_prefix, city), (zip_code_prefix, state))
    )
    SELECT zip_code_prefix, {_CENTROID_SQL},
           min_by(city, (-points, city)) FILTER (WHERE city IS NOT NULL) AS city,
           min_by(state, (-points, state)) FILTER (WHERE state IS NOT NULL) AS state
    FROM votes
    GROUP BY zip_code_prefix
"""


def _build_select_exprs(source: Source) -> list[str]:
    return [f"{field.sql} AS {field.staged_name}" for field in source.fields]


def build_view_query(source: Source) -> str:
    """Build the query that defines a source's staging view."""
    if source is GEOLOCATION:
        return _DEDUPLICATED_GEOLOCATION_QUERY
    return (
        f"SELECT {', '.join(_build_select_exprs(source))} FROM {{{source.raw_table}}}"
    )


def clean_and_cast_rows(
    source: Source, raw_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Clean and cast the source's columns in a batch or streaming DataFrame."""
    return raw_df.selectExpr(*_build_select_exprs(source), *passthrough_columns)


def stage(source: Source, raw_df: DataFrame) -> DataFrame:
    """Apply a source's staging transformation to ``raw_df``."""
    if source is GEOLOCATION:
        return raw_df.sparkSession.sql(
            _DEDUPLICATED_GEOLOCATION_QUERY, raw_geolocation=raw_df
        )
    return clean_and_cast_rows(source, raw_df)


def clean_and_cast_geolocation(raw_geolocation: DataFrame) -> DataFrame:
    """Clean and cast all geolocation rows."""
    return raw_geolocation.sparkSession.sql(
        _TYPED_POINTS_QUERY, raw_geolocation=raw_geolocation
    )


def points_in_country(raw_geolocation: DataFrame) -> DataFrame:
    """Return the typed geolocation rows inside the bounding box, before aggregation."""
    return raw_geolocation.sparkSession.sql(
        _POINTS_IN_COUNTRY_QUERY, raw_geolocation=raw_geolocation
    )


def compute_zip_centroids(raw_geolocation: DataFrame) -> DataFrame:
    """Compute the staged centroid of each zip prefix, without reading or aggregating city and state."""
    sums_query = f"SELECT zip_code_prefix, {_POINT_SUMS_SQL} FROM ({_POINTS_IN_COUNTRY_QUERY}) GROUP BY zip_code_prefix"
    query = f"SELECT zip_code_prefix, {_CENTROID_SQL} FROM ({sums_query}) GROUP BY zip_code_prefix"
    return raw_geolocation.sparkSession.sql(query, raw_geolocation=raw_geolocation)


def _read_and_stage(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    return stage(source, read_input(spark, data_dir, source.raw_table))


@job
def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage orders, trimming the status and casting the five timestamps."""
    return _read_and_stage(spark, data_dir, sources.ORDERS)


@job
def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customers with both ids, an integer zip prefix and a trimmed address."""
    return _read_and_stage(spark, data_dir, sources.CUSTOMERS)


@job
def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage order lines, casting the shipping deadline, price and freight. The line number remains a string."""
    return _read_and_stage(spark, data_dir, sources.ORDER_ITEMS)


@job
def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage payments, trimming the payment type and casting the installments and value."""
    return _read_and_stage(spark, data_dir, sources.ORDER_PAYMENTS)


@job
def stg_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage reviews, casting the score and timestamps. Comments are trimmed but not truncated."""
    return _read_and_stage(spark, data_dir, sources.ORDER_REVIEWS)


@job
def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage products, trimming the category, casting seven measures to integers and fixing misspelt column names."""
    return _read_and_stage(spark, data_dir, sources.PRODUCTS)


@job
def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage sellers with an integer zip prefix and a trimmed address."""
    return _read_and_stage(spark, data_dir, sources.SELLERS)


@job
def stg_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate in-country points to one row per zip prefix, with the centroid and most frequent city and state."""
    return _read_and_stage(spark, data_dir, sources.GEOLOCATION)


@job
def stg_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage category names and their English translations, trimming both."""
    return _read_and_stage(spark, data_dir, sources.CATEGORY_TRANSLATION)
