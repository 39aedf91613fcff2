"""Postal catalogue ingestion: CSV reading, type casting and postal code location lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tianguis.functions.geodesy import is_valid_lat_lon
from tianguis.functions.text import parse_code, empty_to_null
from tianguis.sources import schemas
from tianguis.sources.exports import read_csv
from tianguis.sources.published import publish

TEXT_COLUMNS = ("d_asenta", "d_tipo_asenta", "d_mnpio", "d_estado", "d_zona")


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalogue in its source format: UTF-8 CSV with a header."""
    return read_csv(spark, path, schemas.POSTAL_CATALOG)


def cast_catalog_keys(catalog: DataFrame) -> DataFrame:
    """Cast the catalogue's keys to integers. Unparseable keys become null; no rows are dropped."""
    return catalog.select(
        parse_code("d_codigo").alias("postal_code"),
        parse_code("c_estado").alias("state"),
        parse_code("c_mnpio").alias("municipality"),
        *TEXT_COLUMNS,
        "latitud",
        "longitud",
    )


def load_catalog_csv(spark: SparkSession, csv_path: str, output_path: str) -> DataFrame:
    """Load the catalogue's CSV file into a typed table under ``output_path`` and return that table."""
    typed = cast_catalog_keys(read_catalog_csv(spark, csv_path))
    return publish(
        typed.withColumns({name: empty_to_null(name) for name in TEXT_COLUMNS}),
        output_path,
    )


def get_centroids(catalog: DataFrame) -> DataFrame:
    """Return the catalogue rows with valid coordinates, including duplicates."""
    return (
        cast_catalog_keys(catalog)
        .filter(is_valid_lat_lon())
        .select("postal_code", "state", "latitud", "longitud")
    )


def get_origins(catalog: DataFrame) -> DataFrame:
    """Return each postal code's origin: its minimum centroid, ordered by latitude and then longitude."""
    min_centroid = F.min(F.struct("latitud", "longitud"))
    return (
        get_centroids(catalog)
        .filter(F.col("postal_code").isNotNull())
        .groupBy("postal_code")
        .agg(
            min_centroid["latitud"].alias("origin_lat"),
            min_centroid["longitud"].alias("origin_lon"),
        )
    )


def get_listed_codes(catalog: DataFrame) -> DataFrame:
    """Return one row per postal code in the catalogue, with its ``states`` and a ``has_origin`` flag."""
    return (
        cast_catalog_keys(catalog)
        .filter(F.col("postal_code").isNotNull())
        .groupBy("postal_code")
        .agg(
            F.collect_set("state").alias("states"),
            (F.count_if(is_valid_lat_lon()) > 0).alias("has_origin"),
        )
    )
