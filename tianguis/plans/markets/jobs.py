"""Market analysis jobs. Each takes a Spark session and the path to the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tianguis.plans.markets import (
    districts,
    reach,
    sampling,
    structure,
    territories,
    trends,
)
from tianguis.sources.tables import Tables


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up market sizes for drill-down: country, state and municipality by sector and activity."""
    return structure.build_market_rollup(Tables(spark, data_dir).directory)


def location_quotients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute location quotients to show which activities each municipality specialises in."""
    return structure.compute_location_quotients(Tables(spark, data_dir).directory)


def activity_colocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which activities tend to co-occur in a postal area."""
    return structure.compute_colocation_lift(Tables(spark, data_dir).directory)


def similar_postal_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar postal areas to each one, to help replicate a successful location."""
    return structure.find_similar_areas(Tables(spark, data_dir).directory)


def opening_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly registration trends for each state and sector."""
    return trends.compute_opening_trends(Tables(spark, data_dir).directory)


def forecast_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's registrations in each state and sector."""
    return trends.forecast_registrations(Tables(spark, data_dir).directory)


def catchment_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the businesses of each activity within 10 km of every postal code."""
    tables = Tables(spark, data_dir)
    return reach.activity_counts(tables.directory, tables.catalog)


def opportunity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most under-represented activities in each postal code's catchment."""
    tables = Tables(spark, data_dir)
    return reach.find_market_gaps(tables.directory, tables.catalog)


def approx_catchment_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct business names and owners within 10 km of every postal code."""
    tables = Tables(spark, data_dir)
    return reach.estimate_distinct_names_and_owners(tables.directory, tables.catalog)


def select_store_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten postal codes for new stores that together cover as many businesses as possible."""
    tables = Tables(spark, data_dir)
    return reach.store_sites(tables.directory, tables.catalog)


def market_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postal codes whose 1 km buffers intersect into regions, across state borders."""
    tables = Tables(spark, data_dir)
    return reach.cluster_postal_regions(tables.directory, tables.catalog)


def balanced_sales_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each state's postal codes into four compact territories with roughly equal business counts."""
    tables = Tables(spark, data_dir)
    return territories.assign_sales_territories(tables.directory, tables.catalog)


def leisure_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense, arbitrarily shaped districts of restaurants, bars, lodging and recreation."""
    return districts.find_leisure_districts(Tables(spark, data_dir).directory)


def field_survey_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 1% sample stratified by state and sector, with sampling weights."""
    return sampling.stratified_sample(Tables(spark, data_dir).directory)
