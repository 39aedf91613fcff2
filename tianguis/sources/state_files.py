"""The directory's file-per-state layout: ``09.parquet``, ``15_1.parquet``, ``15_2.parquet`` and so on."""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tianguis.sources import schemas
from tianguis.sources.files import Folder
from tianguis.sources.published import publish

# The only state that is split across two datasets.
SPLIT_STATE = 15
SPLIT_STATE_DATASETS = ("15_1.parquet", "15_2.parquet")

_DATASET_NAME_PATTERN = r"(-?[0-9]+)(?:_[0-9]+)?\.parquet"


def dataset_names(state: Column) -> Column:
    """Return the array of dataset names for a state."""
    single_dataset = F.array(F.format_string("%02d.parquet", state))
    return F.when(state == SPLIT_STATE, F.lit(list(SPLIT_STATE_DATASETS))).otherwise(
        single_dataset
    )


def read_state_files(
    spark: SparkSession, root: str, states: Collection[int] | None = None
) -> DataFrame:
    """Read the given states (all by default) in a single scan of only their datasets.

    The datasets do not store the state, so ``cve_ent`` is derived from their names. A state without a
    dataset yields no rows.
    """
    matches = filter(
        None,
        (
            re.fullmatch(_DATASET_NAME_PATTERN, name)
            for name in Folder(spark, root).names()
        ),
    )
    paths = [
        f"{root}/{match[0]}"
        for match in matches
        if states is None or int(match[1]) in states
    ]
    state = F.regexp_extract(
        "_metadata.file_path", rf".*/{_DATASET_NAME_PATTERN}(?:/[^/]+)?\z", 1
    )
    return (
        spark.read.schema(schemas.ESTABLISHMENTS)
        .parquet(*paths)
        .withColumn("cve_ent", state.cast("int"))
    )


def combine_state_files(spark: SparkSession, root: str, output_path: str) -> DataFrame:
    """Publish all datasets as one table partitioned by state, and return summary statistics per state."""
    combined = publish(
        read_state_files(spark, root), output_path, partition_by="cve_ent"
    )
    return combined.groupBy("cve_ent").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("estab_id").alias("n_establishments"),
        F.count("geometry").alias("n_located_rows"),
        F.min("estab_id").alias("min_estab_id"),
        F.max("estab_id").alias("max_estab_id"),
    )
