"""Data quality jobs. Each takes a Spark session and the path to the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tianguis.plans.quality import audits, duplicates, repairs
from tianguis.sources.tables import Tables


def directory_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, by state, the data quality issues that exclude establishments from searches, maps and charts."""
    tables = Tables(spark, data_dir)
    return audits.audit_directory(tables.directory, tables.catalog)


def postal_catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the postal codes that cause join fan-out, lack a centroid or are ambiguous."""
    tables = Tables(spark, data_dir)
    return audits.audit_catalog(tables.directory, tables.catalog)


def coordinate_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the establishments whose stored coordinates do not match their geometry, with the likely cause."""
    return audits.find_coordinate_mismatches(Tables(spark, data_dir).directory)


def centroid_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each establishment's distance from its postal code centroid."""
    tables = Tables(spark, data_dir)
    return audits.compute_centroid_offsets(tables.directory, tables.catalog).drop(
        "cve_ent"
    )


def approx_offset_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-state quantiles of the distance from establishments to their postal code centroid."""
    tables = Tables(spark, data_dir)
    return audits.estimate_offset_quantiles(
        audits.compute_centroid_offsets(tables.directory, tables.catalog)
    )


def repair_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the nearest postal code to establishments that searches miss because theirs is invalid or unlisted."""
    tables = Tables(spark, data_dir)
    return repairs.find_nearest_postal_codes(tables.directory, tables.catalog)


def derive_missing_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a centroid for each postal code in the directory that has none in the catalogue."""
    tables = Tables(spark, data_dir)
    return repairs.estimate_missing_centroids(tables.directory, tables.catalog)


def duplicate_listing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of records that are likely duplicate listings of the same place."""
    return duplicates.find_duplicate_pairs(Tables(spark, data_dir).directory)


def resolve_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate listings transitively and map every record to its canonical place id."""
    return duplicates.resolve_duplicates(Tables(spark, data_dir).directory)
