"""Chain analysis. A chain is an owner with at least two establishments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.operators.cooccurrence import co_occurrence
from tianguis.operators.geometric_median import geometric_medians
from tianguis.operators.points import filter_valid_points
from tianguis.operators.ranking import weighted_mode, top_k
from tianguis.operators.staging import stage_lookup, stage
from tianguis.plans.common import count_establishments, establishments

MIN_OUTLETS = 2
MUNICIPALITY = ["cve_ent", "cve_mun"]


def _establishments_with_owner(
    directory: DataFrame, *columns: Column | str
) -> DataFrame:
    return establishments(
        directory.filter(F.trim("raz_social") != ""),
        fields.normalized_owner(),
        *columns
    )


def compute_footprints(directory: DataFrame) -> DataFrame:
    """Compute each chain's outlet count, geographic coverage, main activity and first registration year."""
    dimensions = ["cve_ent", "postal_code", "codigo_act"]
    return (
        _establishments_with_owner(
            directory,
            "cve_ent",
            fields.postal_code(),
            "codigo_act",
            fields.registration_year(),
        )
        .groupingSets(
            [["owner", dimension] for dimension in dimensions], "owner", *dimensions
        )
        .agg(F.count("*").alias("n"), F.min("year").alias("year"))
        .groupBy("owner")
        .agg(
            F.sum(F.when(F.col("cve_ent").isNotNull(), F.col("n"))).alias("n_outlets"),
            F.count("cve_ent").alias("n_states"),
            F.count("postal_code").alias("n_postal_codes"),
            weighted_mode("codigo_act", "n").alias("main_activity"),
            F.min("year").alias("first_year"),
        )
        .filter(F.col("n_outlets") >= MIN_OUTLETS)
    )


def _count_outlets_by_market(directory: DataFrame) -> DataFrame:
    """Return the ``count`` of each owner's outlets per municipality and activity."""
    outlets = _establishments_with_owner(directory, *MUNICIPALITY, "codigo_act")
    return stage(outlets.groupBy("owner", *MUNICIPALITY, "codigo_act").count()).frame


def _identify_chains(outlet_counts: DataFrame) -> DataFrame:
    """Return the owners that qualify as chains, with their ``main_activity``."""
    return (
        outlet_counts.groupBy("owner", "codigo_act")
        .agg(F.sum("count").alias("n"))
        .groupBy("owner")
        .agg(
            F.sum("n").alias("n_outlets"),
            weighted_mode("codigo_act", "n").alias("main_activity"),
        )
        .filter(F.col("n_outlets") >= MIN_OUTLETS)
        .drop("n_outlets")
    )


def compute_market_overlap(directory: DataFrame) -> DataFrame:
    """Return the pairs of chains that share a market (activity and municipality), with their Jaccard ``overlap``."""
    outlet_counts = _count_outlets_by_market(directory)
    chain_markets = outlet_counts.dropna().join(
        stage_lookup(_identify_chains(outlet_counts)), "owner", "left_semi"
    )
    return co_occurrence(
        chain_markets, "owner", "cve_mun", within=["cve_ent", "codigo_act"]
    ).select(
        F.col("a").alias("owner_a"),
        F.col("b").alias("owner_b"),
        F.col("n_both").alias("n_shared"),
        (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias(
            "overlap"
        ),
    )


def find_expansion_markets(directory: DataFrame, k: int = 5) -> DataFrame:
    """Find each chain's top ``k`` new municipalities in states where it operates, by establishments per rival.

    Municipalities are ranked once per state and activity. A chain already present in m of them
    only needs the top m + k as candidates.
    """
    outlet_counts = _count_outlets_by_market(directory)
    market_keys = ["cve_ent", "codigo_act"]
    chains = stage_lookup(
        _identify_chains(outlet_counts)
        .dropna()
        .withColumnRenamed("main_activity", "codigo_act")
    )
    chain_states = stage(
        outlet_counts.groupBy("owner", "cve_ent")
        .agg(F.count_distinct("cve_mun").alias("n_entered"))
        .join(chains, "owner")
    ).frame

    valid_df = directory.filter(F.col("cve_mun").isNotNull())
    activity_counts = stage(
        count_establishments(valid_df, *MUNICIPALITY, "codigo_act")
    ).frame
    municipality_totals = activity_counts.groupBy(*MUNICIPALITY).agg(
        F.sum("n_establishments").alias("n_establishments")
    )
    order_by = [F.desc("score"), *MUNICIPALITY]
    ranked = (
        chain_states.select(*market_keys)
        .distinct()
        .join(municipality_totals, "cve_ent")
        .join(
            activity_counts.withColumnRenamed("n_establishments", "n_rivals"),
            [*MUNICIPALITY, "codigo_act"],
            "left",
        )
        .fillna(0, ["n_rivals"])
        .withColumn("score", F.col("n_establishments") / (F.col("n_rivals") + 1))
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*market_keys).orderBy(*order_by)),
        )
    )
    candidates = (
        chain_states.withColumn(
            "place", F.explode(F.sequence(F.lit(1), F.col("n_entered").cast("int") + k))
        )
        .join(stage_lookup(ranked), [*market_keys, "place"])
        .join(outlet_counts, ["owner", *MUNICIPALITY], "left_anti")
    )
    return top_k(candidates, ["owner"], order_by, k, "site_rank").select(
        "owner", "site_rank", *MUNICIPALITY, "n_establishments", "n_rivals", "score"
    )


def find_depot_sites(directory: DataFrame) -> DataFrame:
    """Find the location per owner and state that minimizes the total distance to its outlets, to within 0.1%."""
    depots = geometric_medians(
        filter_valid_points(
            _establishments_with_owner(directory, "cve_ent", "geometry")
        ),
        ["owner", "cve_ent"],
        MIN_OUTLETS,
    )
    return depots.toDF(
        "owner", "cve_ent", "n_outlets", "depot_x", "depot_y", "total_distance_m"
    )
