"""Search outputs: result listings, activity rankings, market share, nearest neighbors and contact lists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.functions.geodesy import is_valid_lat_lon, unit_vector
from tianguis.operators.box_tree import BoxTree
from tianguis.operators.points import (
    filter_valid_points,
    with_lat_lon,
    with_point,
    with_wkt,
)
from tianguis.operators.radius_join import broadcast_radius_join
from tianguis.operators.ranking import weighted_mode, weighted_mode_count, top_k
from tianguis.plans.search.market import (
    COUNT_COLUMNS,
    VOTE_KEYS,
    MarketSearch,
    role_counts,
)
from tianguis.plans.search.requests import filter_accepted, with_validation_status
from tianguis.plans.search.single import SingleSearch

SLIDER_RADII_KM = range(1, 21)


def list_search_results(search: MarketSearch | SingleSearch) -> DataFrame:
    """List each request's matches and competitors, including duplicates, with geometry columns for mapping."""
    hits = (
        search.hits().transform(with_point).transform(with_wkt).transform(with_lat_lon)
    )
    return hits.select(
        "request_id",
        "role",
        "estab_id",
        "clee",
        "nom_estab",
        "codigo_act",
        "nombre_act",
        "latitud",
        "longitud",
        F.lit(1).alias("n_businesses"),
        "cod_postal",
        "wkt",
        "geom_lat",
        "geom_lon",
    )


def run_single_search(
    directory: DataFrame,
    catalog: DataFrame,
    postal_code: str,
    radius: str,
    term: str,
    role: str,
) -> DataFrame:
    """Run one search and return the rows with the given ``role`` ('match' or 'competitor').

    Raises ``ValueError`` for invalid parameters. An unknown postal code or term gives an empty result.
    """
    search = SingleSearch(directory, catalog, postal_code, radius, term)
    if search.request.status == "invalid":
        raise ValueError(
            "A search needs a postal code of digits, a radius of at least 0 km and a term, "
            f"not {postal_code!r}, {radius!r} and {term!r}."
        )
    return (
        list_search_results(search)
        .filter(F.col("role") == role)
        .drop("request_id", "role")
    )


def rank_activities(search: MarketSearch) -> DataFrame:
    """Rank each request's candidate activities by votes; rank 1 is the winner."""
    rank_window = Window.partitionBy("request_id").orderBy(
        F.desc("votes"), "codigo_act"
    )
    return search.votes().select(
        "request_id",
        "codigo_act",
        "votes",
        F.row_number().over(rank_window).alias("activity_rank"),
    )


def sweep_radii(
    requests: DataFrame,
    catalog: DataFrame,
    directory: DataFrame,
    radii_km: range = SLIDER_RADII_KM,
) -> DataFrame:
    """Count the results of each accepted search at every radius in ``radii_km``, recomputing the winner for each."""
    requests_by_radius = (
        filter_accepted(with_validation_status(requests, catalog))
        .select(*requests.columns)
        .withColumn("radio", F.explode(F.lit([str(radius) for radius in radii_km])))
    )
    return (
        MarketSearch(requests_by_radius, catalog, directory)
        .sizes(distinct=True)
        .select(
            "request_id",
            F.col("radius_km").cast("int"),
            "n_postal_codes",
            F.size("states").cast("long").alias("n_states"),
            "winner",
            *COUNT_COLUMNS,
        )
    )


def compute_market_share(search: MarketSearch) -> DataFrame:
    """Compute the share of matching outlets and the largest competing owner for each request with a winner."""
    competitor_owner = F.when(
        F.col("role") == "competitor", fields.normalized_owner()
    ).alias("owner")
    totals = (
        search.establishments("role", competitor_owner)
        .groupBy("request_id", "owner")
        .agg(*role_counts())
        .groupBy("request_id")
        .agg(
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
            weighted_mode("owner", "n_competitors").alias("top_owner"),
            weighted_mode_count("owner", "n_competitors").alias("top_owner_outlets"),
        )
    )
    share = F.try_divide("n_matches", F.col("n_matches") + F.col("n_competitors"))
    return (
        filter_accepted(search.outcomes())
        .join(totals, "request_id", "left")
        .fillna(0, [*COUNT_COLUMNS, "top_owner_outlets"])
        .select(
            "request_id",
            "winner",
            *COUNT_COLUMNS,
            share.alias("match_share"),
            "top_owner",
            "top_owner_outlets",
        )
    )


def find_nearest_competitors(search: MarketSearch) -> DataFrame:
    """Find the nearest competitor in the same request for each match with a valid point, with no distance limit."""
    establishments = filter_valid_points(search.establishments("role", "geometry"))
    points = establishments.select(
        "request_id",
        F.col("estab_id").alias("id"),
        "x",
        "y",
        F.col("role").alias("side"),
    )
    tree = BoxTree(points, ["request_id"])
    is_match = F.col("side") == "match"
    return (
        tree.points.filter(is_match)
        .join(tree.nearest(1, among=is_match), ["request_id", "id"], "left")
        .select(
            "request_id",
            F.col("id").alias("estab_id"),
            F.col("other_id").alias("competitor_id"),
            "distance_m",
        )
    )


def _build_search_circles(requests: DataFrame, *columns: str) -> DataFrame:
    origin = unit_vector("origin_lat", "origin_lon").alias("centre")
    return filter_accepted(requests).select("request_id", "radius_km", origin, *columns)


def find_true_radius_hits(search: MarketSearch) -> DataFrame:
    """Search by establishment coordinates, flagging the hits that the postal code search also returns."""
    places = search.directory.filter(
        is_valid_lat_lon() & F.col("nom_estab").isNotNull()
    ).select(
        "estab_id",
        "nom_estab",
        "codigo_act",
        "cod_postal",
        "cve_ent",
        F.col("geometry").isNotNull().alias("located"),
        unit_vector().alias("place"),
    )
    circles = _build_search_circles(search.outcomes(), "winner", *VOTE_KEYS, "pattern")
    is_searchable = F.col("located") & F.array_contains("states", F.col("cve_ent"))
    within_radius = broadcast_radius_join(
        circles, search.under_winners(places), on=["winner"]
    ).select(
        "request_id",
        "estab_id",
        search.role(),
        "distance_km",
        fields.postal_code(),
        is_searchable.alias("reachable"),
    )
    target_codes = search.targets.broadcast_if_small().select(
        "request_id", "postal_code", "winner"
    )
    in_postal_result = F.col("reachable") & F.col("winner").isNotNull()
    return (
        within_radius.distinct()
        .join(target_codes, ["request_id", "postal_code"], "left")
        .select(
            "request_id",
            "estab_id",
            "role",
            "distance_km",
            in_postal_result.alias("in_postal_result"),
        )
    )


def find_leisure_places(
    validated: DataFrame, directory: DataFrame, max_per_activity: int = 5
) -> DataFrame:
    """Find the nearest recreation, food and lodging places per activity within each request's radius."""
    places = directory.filter(fields.is_leisure() & is_valid_lat_lon())
    places = places.select(
        "estab_id", "codigo_act", "nom_estab", "latitud", "longitud"
    ).distinct()
    within_radius = broadcast_radius_join(
        _build_search_circles(validated), places.withColumn("place", unit_vector())
    )
    nearest = top_k(
        within_radius,
        ["request_id", "codigo_act"],
        ["distance_km", "estab_id"],
        max_per_activity,
        "place_rank",
    )
    return nearest.select(
        "request_id", "codigo_act", "place_rank", "estab_id", "nom_estab", "distance_km"
    )


def build_contact_lists(search: MarketSearch) -> DataFrame:
    """Deduplicate valid email addresses per request, keeping the establishment with the lowest ID for each."""
    first_establishment = F.min(F.struct("estab_id", "nom_estab"))
    return (
        search.establishments(fields.normalized_email(), "nom_estab")
        .filter(F.col("email").isNotNull())
        .groupBy("request_id", "email")
        .agg(
            F.count("*").alias("n_establishments"),
            first_establishment["estab_id"].alias("estab_id"),
            first_establishment["nom_estab"].alias("nom_estab"),
        )
    )
