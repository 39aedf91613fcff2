"""Search jobs. Each takes a SparkSession and an input data folder; ``out`` is the output path.

``directory`` overrides where the business directory is read from, e.g. the ``out`` of a job that keeps it up to date.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tianguis.operators.staging import unique_output_path, stage
from tianguis.operators.text_match import ACCENT_INSENSITIVE, LITERAL
from tianguis.plans.search import log, requests, results
from tianguis.plans.search.market import MarketSearch
from tianguis.sources.exports import create_export, write_csv
from tianguis.sources.tables import Tables


def build_market_search(
    spark: SparkSession, data_dir: str, directory: str | None = None, **options
) -> MarketSearch:
    """Build a ``MarketSearch`` for the requests table in ``data_dir``."""
    tables = Tables(spark, data_dir, directory)
    return MarketSearch(tables.requests, tables.catalog, tables.directory, **options)


def load_validated_requests(tables: Tables) -> DataFrame:
    """Load the requests table and validate it against the postal catalog."""
    return requests.with_validation_status(tables.requests, tables.catalog)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw requests, apply the default radius and look up the origin of each search."""
    postal_code = F.col("origin_code").alias("postal_code")
    validated = load_validated_requests(Tables(spark, data_dir))
    return validated.select(
        "request_id",
        postal_code,
        "radius_km",
        "term",
        "status",
        "origin_lat",
        "origin_lon",
    )


def lookup_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the catalog rows for the postal code of each valid request."""
    tables = Tables(spark, data_dir)
    return requests.catalog_rows(load_validated_requests(tables), tables.catalog)


def request_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the catalog rows within the radius of each request, with their distance."""
    tables = Tables(spark, data_dir)
    return requests.find_request_catchments(
        load_validated_requests(tables), tables.catalog
    )


def catchment_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the states in each request's catchment and the state files it requires."""
    return requests.get_catchment_states(request_catchments(spark, data_dir))


def activity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank activities by how many business names match each request's term in its catchment states."""
    return results.rank_activities(build_market_search(spark, data_dir))


def dominant_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winning activity for each request, or a status explaining why there is none."""
    return (
        build_market_search(spark, data_dir)
        .outcomes()
        .select("request_id", "status", "winner", "votes")
    )


def market_search(
    spark: SparkSession, data_dir: str, directory: str | None = None
) -> DataFrame:
    """Find the matching businesses and their competitors for a batch of requests."""
    return results.list_search_results(build_market_search(spark, data_dir, directory))


def find_businesses(
    spark: SparkSession,
    data_dir: str,
    postal_code: str = "01000",
    radius: str = "10",
    term: str = "cafe",
    directory: str | None = None,
) -> DataFrame:
    """Find the businesses near a postal code whose name and activity match a term."""
    tables = Tables(spark, data_dir, directory)
    return results.run_single_search(
        tables.directory, tables.catalog, postal_code, radius, term, "match"
    )


def find_competitors(
    spark: SparkSession,
    data_dir: str,
    postal_code: str = "01000",
    radius: str = "10",
    term: str = "cafe",
    directory: str | None = None,
) -> DataFrame:
    """Find the businesses near a postal code that match a term by activity but not by name."""
    tables = Tables(spark, data_dir, directory)
    return results.run_single_search(
        tables.directory, tables.catalog, postal_code, radius, term, "competitor"
    )


def literal_distinct_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search without wildcards, deduplicating businesses in both the vote and the results."""
    search = build_market_search(spark, data_dir, rule=LITERAL, copies_vote=False)
    return search.establishments(
        "role", "winner", "nom_estab", "codigo_act", "cod_postal"
    )


def accent_blind_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an accent-insensitive search, so accented spellings of 'cafe' are matches rather than competitors."""
    search = build_market_search(
        spark, data_dir, rule=ACCENT_INSENSITIVE, copies_vote=False
    )
    return search.establishments("role", "winner", "nom_estab")


def true_radius_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search by business coordinates and show which results the postal code search misses."""
    return results.find_true_radius_hits(build_market_search(spark, data_dir))


def radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each search changes as its radius grows from 1 to 20 km."""
    tables = Tables(spark, data_dir)
    return results.sweep_radii(tables.requests, tables.catalog, tables.directory)


def search_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each search's share of outlets matching the term and its largest competing owner."""
    return results.compute_market_share(build_market_search(spark, data_dir))


def nearest_competitor_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest competitor of each matching business."""
    return results.find_nearest_competitors(build_market_search(spark, data_dir))


def leisure_places_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five leisure places per activity that are nearest to each search origin."""
    tables = Tables(spark, data_dir)
    return results.find_leisure_places(
        load_validated_requests(tables), tables.directory
    )


def marketing_contact_lists(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export a deduplicated mailing list for each search, as Parquet and CSV."""
    with create_export(spark, out or unique_output_path(spark, "contacts")) as path:
        results.build_contact_lists(build_market_search(spark, data_dir)).write.parquet(
            f"{path}/table"
        )
        contacts = spark.read.parquet(f"{path}/table")
        write_csv(contacts.sortWithinPartitions("request_id", "email"), f"{path}/csv")
    return contacts


def parse_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the web log into routes and raw search parameters."""
    return log.parse_calls(Tables(spark, data_dir).log)


def _answer_logged_searches(tables: Tables) -> DataFrame:
    return log.answer_search_calls(
        stage(log.parse_search_calls(tables.log)), tables.catalog, tables.directory
    )


def replay_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each logged search against the directory and return its outcome and result counts."""
    return _answer_logged_searches(Tables(spark, data_dir)).select(
        "log_id", *log.ANSWER_COLUMNS
    )


def unmet_search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the postal codes and terms for which logged searches return no matches."""
    return log.find_unmet_demand(_answer_logged_searches(Tables(spark, data_dir)))


def approx_term_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per search term, by week and overall."""
    return log.estimate_term_audiences(Tables(spark, data_dir).log)
