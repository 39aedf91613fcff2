"""Aggregations for the dashboard panels."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.functions.text import map_values
from tianguis.operators.ranking import weighted_mode, top_k_by_count
from tianguis.operators.staging import stage
from tianguis.plans.common import count_establishments
from tianguis.sources.catalog import cast_catalog_keys
from tianguis.sources.published import publish

COUNT_COLUMN = "n_establishments"


def counts(directory: DataFrame, *dimensions: str) -> DataFrame:
    """Count establishments by any of ``cve_ent``, ``codigo_act``, ``nombre_act``, ``size_band`` and ``year``.

    The charts accept these counts at their own grain or a finer one, so a single scan can feed them all.
    """
    size_band = F.when(
        F.col("per_ocu").isin(*fields.STAFF_BANDS), F.col("per_ocu")
    ).otherwise("unknown")
    enriched = directory.withColumns(
        {"size_band": size_band, "year": fields.registration_year()}
    )
    return count_establishments(enriched, *dimensions)


def _sum_counts(counts_df: DataFrame, *dimensions: str) -> DataFrame:
    return counts_df.groupBy(*dimensions).agg(F.sum(COUNT_COLUMN).alias(COUNT_COLUMN))


def count_by_state(counts_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each state's establishment count, national share and most frequent name in the catalog."""
    state_names = (
        cast_catalog_keys(catalog)
        .groupBy(F.col("state").alias("cve_ent"), "d_estado")
        .count()
        .groupBy("cve_ent")
        .agg(weighted_mode("d_estado", "count").alias("state_name"))
    )
    state_counts = _sum_counts(counts_df, "cve_ent")
    share = F.col(COUNT_COLUMN) / state_counts.agg(F.sum(COUNT_COLUMN)).scalar()
    return state_counts.join(state_names, "cve_ent", "left").select(
        "cve_ent", "state_name", COUNT_COLUMN, share.alias("share")
    )


def get_top_activities(counts_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` activities by establishment count, each with its most frequent description."""
    activities = (
        _sum_counts(
            counts_df.filter(F.col("codigo_act").isNotNull()),
            "codigo_act",
            "nombre_act",
        )
        .groupBy("codigo_act")
        .agg(
            weighted_mode("nombre_act", COUNT_COLUMN).alias("nombre_act"),
            F.sum(COUNT_COLUMN).alias(COUNT_COLUMN),
        )
    )
    return top_k_by_count(activities, "codigo_act", COUNT_COLUMN, k, "activity_rank")


def count_by_staff_band(counts_df: DataFrame) -> DataFrame:
    """Count establishments by state and staff band, with the implied minimum and maximum headcount."""
    band_min = map_values(
        "size_band", {band: limit for band, (limit, _) in fields.STAFF_BANDS.items()}
    )
    band_max = map_values(
        "size_band", {band: limit for band, (_, limit) in fields.STAFF_BANDS.items()}
    )
    return _sum_counts(counts_df, "cve_ent", "size_band").withColumns(
        {
            "min_employees": F.col(COUNT_COLUMN) * band_min,
            "max_employees": F.col(COUNT_COLUMN) * band_max,
        }
    )


def count_by_year(counts_df: DataFrame) -> DataFrame:
    """Count establishments by registration year, grouping missing years under null."""
    return _sum_counts(counts_df, "year")


def preview(catalog: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of the typed catalog in a deterministic order."""
    columns = ["postal_code", "latitud", "longitud", "state", "d_asenta"]
    return (
        cast_catalog_keys(catalog)
        .select(*columns)
        .orderBy(*map(F.asc_nulls_last, columns))
        .limit(n)
    )


def refresh(directory: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Publish one table per panel under ``out`` from a single scan, and return their row counts and totals."""
    counts_df = stage(
        counts(directory, "cve_ent", "codigo_act", "nombre_act", "size_band", "year")
    ).frame
    panels = {
        "businesses_by_state": count_by_state(counts_df, catalog),
        "top_activities": get_top_activities(counts_df),
        "employee_distribution": count_by_staff_band(counts_df),
        "new_businesses_by_year": count_by_year(counts_df),
        "postal_preview": preview(catalog),
    }

    def publish_panel(name: str) -> DataFrame:
        table = publish(panels[name], f"{out}/{name}")
        total = (
            F.coalesce(F.sum(COUNT_COLUMN), F.lit(0))
            if COUNT_COLUMN in table.columns
            else F.lit(None).cast("long")
        )
        return table.agg(
            F.lit(name).alias("panel"),
            F.count("*").alias("n_rows"),
            total.alias(COUNT_COLUMN),
        )

    return reduce(DataFrame.union, map(publish_panel, panels))
