"""SCD Type 2 history of the directory. Most establishments never change, so they skip sorting and numbering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.operators.ranking import with_running_total
from tianguis.operators.staging import stage_lookup
from tianguis.plans.common import establishments
from tianguis.sources.updates import is_closure, get_valid_updates

HISTORY_FIELDS = ["nom_estab", "codigo_act", "per_ocu", "cod_postal", "cve_ent"]


def _versions(directory: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the stored records with no valid update, and all versions of the updated establishments."""
    changes = get_valid_updates(updates).select(
        "estab_id",
        "change_type",
        "update_id",
        F.col("changed_at").alias("valid_from"),
        *(F.when(~is_closure(), F.col(name)).alias(name) for name in HISTORY_FIELDS),
    )
    updated_ids = stage_lookup(changes.select("estab_id").distinct())
    unchanged, initial_versions = (
        establishments(
            directory.join(updated_ids, "estab_id", how),
            F.lit("stored").alias("change_type"),
            *HISTORY_FIELDS,
        )
        for how in ("left_anti", "left_semi")
    )
    return unchanged.withColumn("version", F.lit(1)), changes.distinct().unionByName(
        initial_versions, allowMissingColumns=True
    )


def build_history(directory: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the numbered versions of every establishment with their validity intervals.

    The stored record comes first and has a null ``valid_from``. The latest version has a null ``valid_to``.
    """
    unchanged, versions = _versions(directory, updates)
    order_by = ["valid_from", "update_id"]
    numbered = with_running_total(
        versions, ["estab_id"], order_by, F.lit(1), "version", lead="valid_from"
    )
    return numbered.unionByName(unchanged, allowMissingColumns=True).select(
        "estab_id",
        F.col("version").cast("int"),
        "change_type",
        "update_id",
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        *HISTORY_FIELDS,
        (F.col("next_valid_from").isNull() & ~is_closure()).alias("is_current"),
    )


def snapshot_as_of(directory: DataFrame, updates: DataFrame, as_of: str) -> DataFrame:
    """Return the establishments open at ``as_of``, each with the :func:`build_history` ``version`` valid then."""
    updates_to_date = updates.filter(
        F.col("changed_at") <= F.lit(as_of).cast("timestamp_ntz")
    )
    unchanged, versions = _versions(directory, updates_to_date)
    latest_record = F.max(
        F.struct("valid_from", "update_id", "change_type", *HISTORY_FIELDS)
    ).alias("last")
    latest_versions = versions.groupBy("estab_id").agg(
        F.count("*").cast("int").alias("version"), latest_record
    )
    still_open = latest_versions.select("estab_id", "version", "last.*").filter(
        ~is_closure()
    )
    columns = ["estab_id", "version", *HISTORY_FIELDS]
    return unchanged.select(*columns).union(still_open.select(*columns))
