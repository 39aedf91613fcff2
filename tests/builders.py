"""Builders for small test tables. All names, owners and email addresses in the tests are synthetic."""

import struct
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tianguis.sources import schemas

SCHEMAS = {
    "establishments": schemas.ESTABLISHMENTS,
    "postal_catalog": schemas.POSTAL_CATALOG,
    "search_requests": schemas.SEARCH_REQUESTS,
    "search_log": schemas.SEARCH_LOG,
    "directory_updates": schemas.DIRECTORY_UPDATES,
    "directory_download": schemas.DIRECTORY_DOWNLOAD,
}

# The same reference point in degrees and in the national projected coordinate system.
LAT, LON = 19.4, -99.15
X, Y = 2798476.04, 825424.91

START_TIME = datetime(2025, 3, 9)


def timestamp_at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def make_wkb_point(x: float, y: float, little_endian: bool = True) -> bytes:
    return struct.pack("<BIdd" if little_endian else ">BIdd", little_endian, 1, x, y)


def make_establishment(
    estab_id,
    name="Tienda",
    activity="460110",
    postal="01000",
    state=9,
    east=0.0,
    north=0.0,
    **overrides,
) -> dict:
    record = {
        "estab_id": estab_id,
        "nom_estab": name,
        "codigo_act": activity,
        "cod_postal": postal,
        "cve_ent": state,
    }
    return {
        **record,
        "latitud": LAT,
        "longitud": LON,
        "geometry": make_wkb_point(X + east, Y + north),
        **overrides,
    }


def make_settlement(postal_code, lat=LAT, lon=LON, state="09", **overrides) -> dict:
    return {
        "d_codigo": postal_code,
        "latitud": lat,
        "longitud": lon,
        "c_estado": state,
        **overrides,
    }


def request(request_id, postal_code, radius, term) -> dict:
    return {
        "request_id": request_id,
        "codigo_postal": postal_code,
        "radio": radius,
        "actividad_to_search": term,
    }


def make_log_entry(
    log_id, minute, path="/get_actividades/01000/10/cafe", visitor=1, delay=0.0
) -> dict:
    timestamps = {
        "requested_at": timestamp_at(minute),
        "received_at": timestamp_at(minute + delay),
    }
    return {"log_id": log_id, "visitor_id": visitor, "url_path": path, **timestamps}


def update(update_id, estab_id, change_type, minute, **overrides) -> dict:
    change = {"update_id": update_id, "estab_id": estab_id, "change_type": change_type}
    timestamps = {
        "changed_at": timestamp_at(minute),
        "received_at": timestamp_at(update_id),
    }
    if change_type == "close":
        return {**change, **timestamps, **overrides}
    return {
        "geometry_wkt": f"POINT ({X} {Y})",
        **change,
        **timestamps,
        **make_establishment(estab_id, **overrides),
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_parquet_file(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every table to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_parquet_file(
            data_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)


def corrupt_parquet_files(*directories: Path) -> None:
    """Overwrite the Parquet part files under the given directories with invalid bytes so that reads fail."""
    files = [
        file for directory in directories for file in directory.rglob("part-*.parquet")
    ]
    assert files
    for file in files:
        file.write_bytes(b"?" * file.stat().st_size)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
