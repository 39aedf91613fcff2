"""GeoJSON export of search matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.operators.points import with_lat_lon, with_point
from tianguis.operators.staging import Staged, stage, with_computed
from tianguis.plans.search.market import MarketSearch
from tianguis.plans.search.requests import filter_accepted
from tianguis.sources.documents import write_document_files
from tianguis.sources.exports import KEEP_NULLS_OPTIONS

_COLLECTION_START = '{"type":"FeatureCollection","features":['
_COLLECTION_END = "]}"
_READ_BACK_SCHEMA = "geometry struct<coordinates: array<double>>, properties struct<CVEGEO: string, nom_estab: string>"


def _finite_or_null(name: str) -> Column:
    return F.when(F.abs(name) < float("inf"), F.col(name)).alias(name)


def build_match_features(search: MarketSearch) -> DataFrame:
    """Serialize each request's matches to a JSON ``feature`` column, keeping duplicates."""
    point = F.struct(
        F.lit("Point").alias("type"),
        F.array("geom_lon", "geom_lat").alias("coordinates"),
    )
    # The choropleth layer binds to these property names.
    properties = F.struct(
        F.col("clee").alias("CVEGEO"),
        "nom_estab",
        "codigo_act",
        "nombre_act",
        _finite_or_null("latitud"),
        _finite_or_null("longitud"),
        F.lit(1).alias("n_Comercios"),
        "cod_postal",
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        properties.alias("properties"),
        F.when(F.col("x").isNotNull(), point).alias("geometry"),
    )
    matches = with_lat_lon(with_point(search.hits().filter(F.col("role") == "match")))
    return matches.select(
        "request_id",
        "estab_id",
        F.to_json(feature, KEEP_NULLS_OPTIONS).alias("feature"),
    )


def write_collections(requests: DataFrame, features: Staged, path: str) -> None:
    """Write each request's FeatureCollection as a single file under ``request_id=<id>``, even if large or empty."""
    body = features.frame.selectExpr(
        "request_id", "1 AS section", "estab_id AS item", "feature AS text"
    )
    envelope_parts = F.create_map(
        F.lit(0), F.lit(_COLLECTION_START), F.lit(2), F.lit(_COLLECTION_END)
    )
    envelopes = requests.select(
        "request_id", F.explode(envelope_parts).alias("section", "text")
    )
    write_document_files(
        features.derive(body.unionByName(envelopes, allowMissingColumns=True)), path
    )


def export_matches(search: MarketSearch, path: str) -> DataFrame:
    """Write the collections, and return every exported feature with its key fields parsed back from the JSON."""
    features = stage(build_match_features(search))
    write_collections(filter_accepted(search.requests), features, path)
    parsed = with_computed(
        features.frame, parsed=F.from_json("feature", _READ_BACK_SCHEMA)
    )
    return parsed.select(
        "request_id",
        "estab_id",
        F.col("parsed.properties.CVEGEO").alias("clee"),
        "parsed.properties.nom_estab",
        F.get("parsed.geometry.coordinates", 0).alias("geom_lon"),
        F.get("parsed.geometry.coordinates", 1).alias("geom_lat"),
        "feature",
    )
