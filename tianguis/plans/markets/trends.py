"""Yearly registration trends and forecasts by state and sector."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.operators.staging import stage
from tianguis.plans.common import count_establishments, filter_with_activity

MARKET_KEYS = ["cve_ent", "sector"]


def _count_yearly_registrations(directory: DataFrame) -> DataFrame:
    with_year = filter_with_activity(directory).filter(
        fields.registration_year().isNotNull()
    )
    return count_establishments(
        with_year, "cve_ent", fields.sector_code(), fields.registration_year()
    )


def _build_time_series(yearly_counts: DataFrame) -> DataFrame:
    """Return one row per market with a map from year to count. Four-digit years bound the map's size."""
    entries = F.collect_list(F.struct("year", "n_establishments"))
    return yearly_counts.groupBy(*MARKET_KEYS).agg(
        F.map_from_entries(entries).alias("series")
    )


def _count_for_year(year_col: str) -> Column:
    return F.coalesce(F.try_element_at("series", F.col(year_col)), F.lit(0))


def compute_opening_trends(directory: DataFrame) -> DataFrame:
    """Compute each market's yearly count, running total and growth, zero-filling gaps between its first and last year."""
    years = F.map_keys("series")
    market_window = Window.partitionBy(*MARKET_KEYS).orderBy("year")
    previous_count = F.lag("n_new").over(market_window)
    return (
        _build_time_series(_count_yearly_registrations(directory))
        .withColumn(
            "year", F.explode(F.sequence(F.array_min(years), F.array_max(years)))
        )
        .select(*MARKET_KEYS, "year", _count_for_year("year").alias("n_new"))
        .withColumn("n_cumulative", F.sum("n_new").over(market_window))
        .withColumn(
            "growth", F.try_divide(F.col("n_new") - previous_count, previous_count)
        )
    )


def forecast_registrations(directory: DataFrame) -> DataFrame:
    """Forecast next year's registrations with Theil-Sen regression, which is robust to census-year spikes."""
    yearly_counts = stage(
        _count_yearly_registrations(directory), years=F.collect_set("year")
    )
    observed_year = F.explode(
        F.lit(sorted(yearly_counts.facts["years"])).cast("array<int>")
    )
    next_year = max(yearly_counts.facts["years"], default=0) + 1
    points = _build_time_series(yearly_counts.frame).withColumn("year", observed_year)
    pair_slope = (_count_for_year("later") - _count_for_year("year")) / (
        F.col("later") - F.col("year")
    )
    slopes = (
        points.withColumn("later", observed_year)
        .groupBy(*MARKET_KEYS)
        .agg(
            F.coalesce(
                F.median(F.when(F.col("later") > F.col("year"), pair_slope)), F.lit(0.0)
            ).alias("slope")
        )
    )
    forecast = F.median(
        _count_for_year("year") + F.col("slope") * (next_year - F.col("year"))
    )
    return (
        points.join(slopes, MARKET_KEYS)
        .groupBy(*MARKET_KEYS, "slope")
        .agg(
            F.lit(next_year).alias("forecast_year"),
            F.round(F.greatest(forecast, F.lit(0.0)), 6).alias("forecast"),
        )
        .withColumn("slope", F.round("slope", 6))
    )
