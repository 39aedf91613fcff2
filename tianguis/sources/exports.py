"""File exports for downstream consumers. Each run writes to a new folder, so it never overwrites another."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tianguis.sources.files import Folder

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

_EXPORT_PREFIX = "export-"
_COMPLETION_MARKER = "_COMPLETE"


def _list_export_names(spark: SparkSession, root: str) -> list[str]:
    return [
        name
        for name in Folder(spark, root).names()
        if name.partition(_EXPORT_PREFIX)[2].isdecimal()
    ]


@contextmanager
def create_export(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a new path under ``root``, which becomes the current export if the block exits without an error."""
    numbers = (
        int(name.partition(_EXPORT_PREFIX)[2])
        for name in _list_export_names(spark, root)
    )
    path = f"{root}/{_EXPORT_PREFIX}{max(numbers, default=0) + 1:08d}"
    yield path
    Folder(spark, path).publish_text(_COMPLETION_MARKER, "")


def get_current_export_path(spark: SparkSession, root: str) -> str | None:
    """Return the path of the latest completed export under ``root``, or None if there is none."""
    paths = (f"{root}/{name}" for name in reversed(_list_export_names(spark, root)))
    return next(
        (path for path in paths if Folder(spark, path).has(_COMPLETION_MARKER)), None
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files, each with a header."""
    df.write.options(header=True, quoteAll=True, **CSV_DIALECT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the schema's columns from UTF-8 CSV files with a header. Values may span lines.

    Columns are matched by header name, regardless of order or case. Extra columns are ignored, and a
    missing column raises an error.
    """
    # Set lineSep explicitly: if Spark auto-detects CRLF, it also rewrites line endings inside quoted values.
    options = {
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        "lineSep": "\n",
        **CSV_DIALECT,
    }
    header = spark.read.options(**options).csv(path).columns
    names = [raw_name.strip().lower() for raw_name in header]
    types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    file_fields = [
        StructField(raw_name, types.get(name, StringType()))
        for raw_name, name in zip(header, names)
    ]
    df = (
        spark.read.schema(StructType(file_fields))
        .options(**options)
        .csv(path)
        .toDF(*names)
    )
    if header[-1].endswith("\r") and file_fields[-1].dataType == StringType():
        df = df.withColumn(names[-1], F.regexp_replace(df[len(names) - 1], r"\r\z", ""))
    return df.select(*types)
