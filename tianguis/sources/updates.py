"""The change feed of openings, modifications and closures. Events may be late, duplicated or out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.operators.ranking import first_per_group

CHANGE_TYPES = ("open", "modify", "close")


def is_closure() -> Column:
    """Return whether an update closes its establishment. The other two change types carry a full record."""
    return F.col("change_type") == "close"


def _rejection_reason() -> Column:
    return (
        F.when(F.col("estab_id").isNull(), "missing_establishment")
        .when(F.col("changed_at").isNull(), "missing_time")
        .when(
            F.col("change_type").isNull() | ~F.col("change_type").isin(*CHANGE_TYPES),
            "unknown_change_type",
        )
        .when(F.col("cve_ent").isNull() & ~is_closure(), "missing_state")
    )


def get_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that pass validation."""
    return updates.filter(_rejection_reason().isNull())


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct updates that fail validation, with the rejection ``reason``."""
    return (
        updates.withColumn("reason", _rejection_reason())
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update per establishment by event time, regardless of arrival time."""
    return first_per_group(
        get_valid_updates(updates),
        ["estab_id"],
        [F.desc("changed_at"), F.desc("update_id")],
    )
