"""Dashboard jobs. Each takes a SparkSession and the path to the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tianguis.operators.staging import unique_output_path
from tianguis.plans.dashboard import panels
from tianguis.sources.tables import Tables


def businesses_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses by state."""
    tables = Tables(spark, data_dir)
    return panels.count_by_state(
        panels.counts(tables.directory, "cve_ent"), tables.catalog
    )


def top_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common business activities nationwide."""
    return panels.get_top_activities(
        panels.counts(Tables(spark, data_dir).directory, "codigo_act", "nombre_act")
    )


def employee_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of employees across states from the staff bands."""
    return panels.count_by_staff_band(
        panels.counts(Tables(spark, data_dir).directory, "cve_ent", "size_band")
    )


def new_businesses_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses by registration year."""
    return panels.count_by_year(
        panels.counts(Tables(spark, data_dir).directory, "year")
    )


def postal_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the typed postal catalog."""
    return panels.preview(Tables(spark, data_dir).catalog)


def refresh_dashboard(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish all five panels under ``out``, overwriting the previous versions."""
    tables = Tables(spark, data_dir)
    return panels.refresh(
        tables.directory, tables.catalog, out or unique_output_path(spark, "dashboard")
    )
