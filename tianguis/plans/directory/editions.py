"""Ingestion and change detection for bulk editions of the directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.functions.text import empty_to_null
from tianguis.operators.staging import stage
from tianguis.sources.download import (
    build_directory_records,
    get_rejected_lines,
    parse_lines,
    with_outcomes,
)
from tianguis.sources.published import publish

COMPARED_TEXT = ("nom_estab", "raz_social", "codigo_act", "per_ocu", "cod_postal")
COMPARED_NUMBERS = ("cve_ent", "latitud", "longitud")


def validate_download(download: DataFrame, out: str) -> DataFrame:
    """Sort the lines of a download and return them. The bad ones are published as ``<out>/rejected_lines``."""
    # Parse once, and retain the raw text only for lines with a problem.
    lines = parse_lines(download).withColumn(
        "raw_line", F.when(F.col("problem").isNotNull(), F.col("raw_line"))
    )
    lines = stage(lines).frame
    publish(get_rejected_lines(lines), f"{out}/rejected_lines")
    return lines


def ingest(lines: DataFrame, out: str) -> DataFrame:
    """Publish validated lines as the directory table under ``out``, partitioned by state, and return it."""
    return publish(
        build_directory_records(lines),
        f"{out}/establishments.parquet",
        partition_by="cve_ent",
    )


def trace_line_outcomes(lines: DataFrame, directory: DataFrame) -> DataFrame:
    """Return each validated line with its ``outcome`` and, if it was loaded, its ingested directory record."""
    outcomes = stage(with_outcomes(lines)).frame
    not_loaded = outcomes.filter(F.col("estab_id").isNull())
    return outcomes.join(directory, "estab_id").unionByName(
        not_loaded, allowMissingColumns=True
    )


def _comparison_struct() -> Column:
    return F.struct(
        *(empty_to_null(name).alias(name) for name in COMPARED_TEXT), *COMPARED_NUMBERS
    )


def detect_changes(directory: DataFrame, edition: DataFrame) -> DataFrame:
    """Return the establishments that an edition adds, removes or changes, with the changed fields.

    An edition covers only some states, so establishments in other states are never marked as removed.
    """
    incoming = stage(
        edition.select("estab_id", _comparison_struct().alias("new")),
        states=F.collect_set("new.cve_ent"),
    )
    is_covered = F.col("cve_ent").isin(incoming.facts["states"])
    incoming_ids = incoming.broadcast_if_small(incoming.frame.select("estab_id"))
    in_scope = directory.filter(is_covered).unionByName(
        directory.filter(~is_covered).join(incoming_ids, "estab_id", "left_semi")
    )
    existing = in_scope.select("estab_id", *COMPARED_TEXT, *COMPARED_NUMBERS).distinct()

    old, new = F.col("old"), F.col("new")
    changed_fields = F.concat_ws(
        ",",
        *(
            F.when(~old[name].eqNullSafe(new[name]), name)
            for name in COMPARED_TEXT + COMPARED_NUMBERS
        ),
    )
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(changed_fields != "", "changed")
    )
    return (
        existing.select("estab_id", _comparison_struct().alias("old"))
        .join(incoming.frame, "estab_id", "full")
        .select(
            "estab_id",
            change_type.alias("change"),
            F.when(change_type == "changed", changed_fields).alias("changed_fields"),
            F.coalesce(new["cve_ent"], old["cve_ent"]).alias("cve_ent"),
        )
        .filter(F.col("change").isNotNull())
    )
