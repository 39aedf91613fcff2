"""Streaming jobs that process all available input and return their result table.

``feed`` is the input folder for Parquet files; if omitted, the log or updates in ``data_dir`` are
replayed. ``out`` holds the tables and the checkpoint, so reusing the same ``out`` resumes the job.
To run continuously, instantiate the job's class and call ``start`` with a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from tianguis.operators.staging import unique_output_path
from tianguis.plans.search.jobs import build_market_search
from tianguis.sources.tables import Tables
from tianguis.streaming.searches import HourlyDemand, SearchAnswers, SearchSessions
from tianguis.streaming.updates import CompetitorAlerts, DirectoryUpserts, MarketCounts


def stream_search_answers(
    spark: SparkSession, data_dir: str, feed: str | None = None, out: str | None = None
) -> DataFrame:
    """Answer each incoming search call exactly once."""
    tables = Tables(spark, data_dir)
    job = SearchAnswers(
        tables.directory, tables.catalog, out or unique_output_path(spark, "answers")
    )
    return job.catch_up(feed) if feed else job.replay(tables.log)


def stream_hourly_search_demand(
    spark: SparkSession, data_dir: str, feed: str | None = None, out: str | None = None
) -> DataFrame:
    """Count incoming searches per hour and state, with a separate count for late-arriving calls."""
    tables = Tables(spark, data_dir)
    job = HourlyDemand(tables.catalog, out or unique_output_path(spark, "demand"))
    return job.catch_up(feed) if feed else job.replay(tables.log)


def stream_search_sessions(
    spark: SparkSession, data_dir: str, feed: str | None = None, out: str | None = None
) -> DataFrame:
    """Sessionize each visitor's calls as they arrive."""
    job = SearchSessions(spark, out or unique_output_path(spark, "sessions"))
    return job.catch_up(feed) if feed else job.replay(Tables(spark, data_dir).log)


def stream_directory_upserts(
    spark: SparkSession, data_dir: str, feed: str | None = None, out: str | None = None
) -> DataFrame:
    """Upsert incoming updates into the stored directory, handling out-of-order arrival."""
    tables = Tables(spark, data_dir)
    job = DirectoryUpserts(
        tables.directory, out or unique_output_path(spark, "directory")
    )
    current_df = job.catch_up(feed) if feed else job.replay(tables.updates)
    return current_df.select(
        "estab_id",
        "nom_estab",
        "codigo_act",
        "per_ocu",
        "cod_postal",
        "cve_ent",
        "last_update_id",
    )


def stream_competitor_alerts(
    spark: SparkSession, data_dir: str, feed: str | None = None, out: str | None = None
) -> DataFrame:
    """Emit an alert when a matching or competing business opens in a saved search's catchment area."""
    job = CompetitorAlerts(
        build_market_search(spark, data_dir), out or unique_output_path(spark, "alerts")
    )
    return job.catch_up(feed) if feed else job.replay(Tables(spark, data_dir).updates)


def stream_market_counts(
    spark: SparkSession, data_dir: str, feed: str | None = None, out: str | None = None
) -> DataFrame:
    """Incrementally update counts by state and sector as businesses open, close, relocate or change sector."""
    tables = Tables(spark, data_dir)
    job = MarketCounts(tables.directory, out or unique_output_path(spark, "counts"))
    return job.catch_up(feed) if feed else job.replay(tables.updates)
