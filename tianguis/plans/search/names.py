"""Filter the directory to searchable rows and match business names against search terms."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.operators.staging import with_computed
from tianguis.operators.text_match import WILDCARD, MatchRule, texts_containing

# The empty needle matches every name, so its counts cover both matches and competitors.
ANY_NAME = ""


def filter_by_states(directory: DataFrame, states: Collection[int]) -> DataFrame:
    """Filter to the given states. The predicate is pushed down to prune partitions and row groups."""
    return directory.filter(F.col("cve_ent").isin(sorted(states)))


def filter_searchable(directory: DataFrame) -> DataFrame:
    """Keep the rows eligible for votes and results: those with a geometry, a name and an activity."""
    return directory.filter(
        "geometry IS NOT NULL AND nom_estab IS NOT NULL AND codigo_act IS NOT NULL"
    )


def explode_with_any_name(needle: Column | str) -> Column:
    """Explode into two rows: one with the given needle and one with :data:`ANY_NAME`."""
    return F.explode(F.array(needle, F.lit(ANY_NAME))).alias("needle")


def find_name_matches(
    directory: DataFrame, needles: DataFrame, rule: MatchRule = WILDCARD
) -> DataFrame:
    """Return each searchable row once per distinct ``needle`` that its name contains."""
    normalized = with_computed(
        filter_searchable(directory), name=rule.normalize("nom_estab")
    )
    return texts_containing(normalized, "name", needles, rule)


def count_term_matches(
    directory: DataFrame,
    needles: DataFrame,
    rule: MatchRule = WILDCARD,
    distinct: bool = False,
) -> DataFrame:
    """Count the rows whose name contains each needle (``n_rows``), by postal code, state and activity.

    These counts are enough to compute the result size of any search for these terms. ``distinct``
    also adds ``n_establishments``, at the cost of shuffling the IDs.
    """
    aggregations = [F.count("*").alias("n_rows")]
    if distinct:
        aggregations.append(F.count_distinct("estab_id").alias("n_establishments"))
    with_postal_code = with_computed(directory, postal_code=fields.postal_code())
    return (
        find_name_matches(with_postal_code, needles, rule)
        .groupBy("needle", "postal_code", "cve_ent", "codigo_act")
        .agg(*aggregations)
    )
