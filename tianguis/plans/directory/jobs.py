"""Directory jobs. Each takes a SparkSession and the path to the input tables; ``out`` is the output path.

``out`` may be ``data_dir`` itself, in which case every job that reads that path sees the updated directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tianguis.operators.points import with_point
from tianguis.operators.staging import unique_output_path
from tianguis.plans.directory import editions, history
from tianguis.plans.search.market import MarketSearch
from tianguis.sources.download import (
    count_line_outcomes,
    build_directory_records,
    parse_lines,
)
from tianguis.sources.download_files import read_download_files
from tianguis.sources.published import publish
from tianguis.sources.schemas import RECORD_FIELDS
from tianguis.sources.store import DirectoryStore
from tianguis.sources.tables import Tables


def ingest_directory_download(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest the bulk CSV as a typed, georeferenced directory partitioned by state, quarantining invalid lines."""
    out = out or unique_output_path(spark, "edition")
    ingested = editions.ingest(
        editions.validate_download(Tables(spark, data_dir).download, out), out
    )
    return with_point(ingested).select(*RECORD_FIELDS, "x", "y")


def ingest_download_files(spark: SparkSession, csv_folder: str, out: str) -> DataFrame:
    """Ingest downloaded CSV files as the directory table under ``out``, and return the outcome of every line."""
    lines = editions.validate_download(read_download_files(spark, csv_folder), out)
    outcomes = editions.trace_line_outcomes(
        lines, with_point(editions.ingest(lines, out))
    )
    return outcomes.select(
        "file_name", "line_number", "outcome", *RECORD_FIELDS, "x", "y"
    )


def audit_directory_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of the bulk download by file and outcome: loaded, superseded, skipped or rejected."""
    return count_line_outcomes(parse_lines(Tables(spark, data_dir).download))


def edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the businesses added, removed or changed in the download relative to the directory."""
    tables = Tables(spark, data_dir)
    return editions.detect_changes(
        tables.directory, build_directory_records(parse_lines(tables.download))
    )


def _build_refreshed_store(tables: Tables, out: str | None) -> DirectoryStore:
    out = out or unique_output_path(tables.spark, "directory")
    store = DirectoryStore(tables.spark, out).initialize(tables.directory)
    store.replace_states(
        build_directory_records(editions.validate_download(tables.download, out))
    )
    return store


def replace_downloaded_states(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite the downloaded states in the stored directory, leaving the other states in place."""
    store = _build_refreshed_store(Tables(spark, data_dir), out)
    return store.read().select(
        "estab_id",
        "source",
        "cve_ent",
        "nom_estab",
        "codigo_act",
        "per_ocu",
        "cod_postal",
        "latitud",
        "longitud",
    )


def merge_directory_updates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge openings, changes and closures into the stored directory, and return it."""
    tables = Tables(spark, data_dir)
    store = DirectoryStore(spark, out or unique_output_path(spark, "directory"))
    store.merge_updates(tables.updates, start=tables.directory)
    columns = [
        "estab_id",
        "nom_estab",
        "raz_social",
        "codigo_act",
        "per_ocu",
        "cod_postal",
        "cve_ent",
        "fecha_alta",
    ]
    return with_point(store.read()).select(*columns, "x", "y", "last_update_id")


def search_current_directory(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply the download and then the updates to the stored directory, and run the saved searches against it."""
    tables = Tables(spark, data_dir)
    store = _build_refreshed_store(tables, out)
    store.merge_updates(tables.updates)
    hits = MarketSearch(tables.requests, tables.catalog, store.read()).hits()
    columns = [
        "clee",
        "nom_estab",
        "codigo_act",
        "nombre_act",
        "cod_postal",
        "cve_ent",
        "latitud",
        "longitud",
    ]
    return hits.select("request_id", "winner", "role", "estab_id", "source", *columns)


def establishment_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the version history of every establishment."""
    tables = Tables(spark, data_dir)
    return publish(
        history.build_history(tables.directory, tables.updates),
        out or unique_output_path(spark, "history"),
    )


def directory_as_of(
    spark: SparkSession, data_dir: str, moment: str = "2025-07-01"
) -> DataFrame:
    """Return a point-in-time snapshot of the directory for historical market analysis."""
    tables = Tables(spark, data_dir)
    return history.snapshot_as_of(tables.directory, tables.updates, moment)
