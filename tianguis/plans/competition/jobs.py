"""Competition jobs. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tianguis.plans.competition import chains, rivals
from tianguis.sources.tables import Tables


def nearest_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest rivals within 20 km of every establishment."""
    return rivals.nearest(Tables(spark, data_dir).directory)


def rivals_within_1km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rivals and same-owner outlets within 1 km of every establishment."""
    return rivals.count_nearby_competition(Tables(spark, data_dir).directory)


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure market concentration by owner for each activity and state."""
    return rivals.compute_concentration(Tables(spark, data_dir).directory)


def chain_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify chains and summarize their size and geographic coverage."""
    return chains.compute_footprints(Tables(spark, data_dir).directory)


def chain_rivalry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of chains that share local markets, and measure their overlap."""
    return chains.compute_market_overlap(Tables(spark, data_dir).directory)


def chain_white_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend for each chain the five least competitive municipalities where it has no outlets."""
    return chains.find_expansion_markets(Tables(spark, data_dir).directory)


def chain_depot_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the depot site for each chain and state that minimizes the total distance to its outlets."""
    return chains.find_depot_sites(Tables(spark, data_dir).directory)
