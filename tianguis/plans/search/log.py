"""Web log analysis: parsing, search replay, unmet demand and audience estimates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.functions.sketches import distinct_sketch, estimate_union
from tianguis.functions.text import map_values, percent_decode
from tianguis.operators.joins import join_lookup
from tianguis.operators.staging import Staged, with_computed
from tianguis.plans.search.market import COUNT_COLUMNS, CountSource, MarketSearch
from tianguis.plans.search.requests import RAW_INPUT_COLUMNS

# Site routes. The search path is followed by three segments: postal code, radius and term.
SEARCH_PATH = "/get_actividades"
PAGE_ROUTES = {"/": "home", "/dashboard": "dashboard", "/contacto": "contact"}

ANSWER_COLUMNS = ["status", "winner", "votes", "n_catchment_rows", *COUNT_COLUMNS]


def parse_calls(log: DataFrame, *extra_columns: Column) -> DataFrame:
    """Deduplicate logged calls and extract the ``route`` and, for searches, the three raw parameters."""
    calls = log.select(
        "log_id", "visitor_id", "requested_at", *extra_columns, "url_path"
    ).distinct()
    decoded = with_computed(
        calls, path=percent_decode(F.substring_index("url_path", "?", 1))
    )
    path = F.col("path")
    is_search = path.rlike(rf"\A{SEARCH_PATH}(/[^/]++){{3}}\z")
    segments = F.when(is_search, F.split(path, "/"))
    return decoded.select(
        *calls.drop("url_path").columns,
        F.coalesce(
            F.when(is_search, "search"), map_values(path, PAGE_ROUTES), F.lit("other")
        ).alias("route"),
        *(
            F.get(segments, index).alias(name)
            for index, name in enumerate(RAW_INPUT_COLUMNS, start=2)
        ),
    )


def parse_search_calls(log: DataFrame, *extra_columns: Column) -> DataFrame:
    """Parse the log and keep only the search calls."""
    return parse_calls(log, *extra_columns).filter(F.col("route") == "search")


def answer_search_calls(
    calls: Staged,
    catalog: DataFrame,
    directory: DataFrame,
    counts_of: CountSource | None = None,
) -> DataFrame:
    """Add the outcome and result counts to each search call. Identical searches are evaluated once.

    ``counts_of`` optionally supplies precomputed term counts for the directory.
    """
    search = MarketSearch(
        calls.frame.select(*RAW_INPUT_COLUMNS).distinct(), catalog, directory
    )
    answers = search.sizes(counts_of=counts_of).select(
        *RAW_INPUT_COLUMNS, "origin_code", *ANSWER_COLUMNS
    )
    return join_lookup(
        calls.frame, calls.derive_or_stage(answers, growth=2), RAW_INPUT_COLUMNS
    )


def find_unmet_demand(answered_calls: DataFrame) -> DataFrame:
    """Return the postal codes and terms for which at least one accepted search had no matches."""
    is_unmet = F.col("n_matches") == 0
    return (
        answered_calls.filter(F.col("status").isin("ok", "no_match"))
        .groupBy(
            F.col("origin_code").alias("postal_code"),
            F.upper("actividad_to_search").alias("term"),
        )
        .agg(
            F.count("*").alias("n_searches"),
            F.count_if(is_unmet).alias("n_unmet"),
            F.count_distinct(F.when(is_unmet, F.col("visitor_id"))).alias("n_visitors"),
        )
        .filter(F.col("n_unmet") > 0)
    )


def estimate_term_audiences(log: DataFrame) -> DataFrame:
    """Count searches and estimate distinct visitors per term, by week and overall (null ``week_start``).

    The overall estimate merges the weekly sketches, so the log is read only once.
    """
    day = F.col("requested_at").cast("date")
    weekly = (
        parse_search_calls(
            log.filter(
                F.col("visitor_id").isNotNull() & F.col("requested_at").isNotNull()
            )
        )
        .groupBy(
            F.upper("actividad_to_search").alias("term"),
            F.date_sub(day, F.weekday(day)).alias("week"),
        )
        .agg(
            F.count("*").alias("n_searches"),
            distinct_sketch("visitor_id").alias("visitors"),
        )
    )
    return (
        weekly.withColumn("week_start", F.explode(F.array("week", F.lit(None))))
        .groupBy("term", "week_start")
        .agg(
            F.sum("n_searches").alias("n_searches"),
            estimate_union("visitors").alias("approx_visitors"),
        )
    )
