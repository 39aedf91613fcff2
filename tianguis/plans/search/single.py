"""Single-request search with the same semantics as ``market``, but without the batching overhead.

The origin, states and winning activity are constants here, so they become plain filters that are
pushed down to the scans. Only the catchment is staged.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.functions.geodesy import geodesic_km, unit_vector
from tianguis.operators.joins import join_lookup
from tianguis.operators.staging import Staged, stage, with_computed
from tianguis.operators.text_match import WILDCARD, matches
from tianguis.plans.search.names import filter_by_states, filter_searchable
from tianguis.plans.search.requests import (
    with_validation_status,
    create_single_row_df,
    create_single_request,
)
from tianguis.sources.catalog import get_centroids


class SingleSearch:
    """A ``MarketSearch`` equivalent for one request (``request_id`` 0). Invalid input sets the status without raising."""

    def __init__(
        self,
        directory: DataFrame,
        catalog: DataFrame,
        postal_code: str,
        radius: str,
        term: str,
    ):
        self.catalog, self._directory = catalog, directory
        validated = with_validation_status(
            create_single_request(directory.sparkSession, postal_code, radius, term),
            catalog,
        )
        self.request: Row = validated.first()
        self._values = {
            field.name: F.lit(self.request[field.name]).cast(field.dataType)
            for field in validated.schema
        }
        self.requests = create_single_row_df(directory.sparkSession, **self._values)

    def catchment(self) -> DataFrame:
        """Return the catalog rows within the radius."""
        return self._catchment.frame

    @property
    def status(self) -> str:
        """The final status: 'ok', 'invalid', 'unknown_postal_code', or 'no_match' if no name matches the term."""
        return (
            "no_match"
            if self.request.status == "ok" and self._winner is None
            else self.request.status
        )

    def outcomes(self) -> DataFrame:
        """Return the request with its final ``status`` and ``winner``."""
        return self.requests.withColumns(
            {"status": F.lit(self.status), "winner": F.lit(self._winner).cast("string")}
        )

    def hits(self) -> DataFrame:
        """Return the directory rows found and their ``role``, once per catchment row with their postal code."""
        candidates = self._nearby().filter(
            F.col("codigo_act").contains(F.lit(self._winner).cast("string"))
        )
        catchment_codes = self._catchment.derive(
            self.catchment().select("request_id", "postal_code")
        )
        joined = join_lookup(
            with_computed(candidates, postal_code=fields.postal_code()),
            catchment_codes,
            ["postal_code"],
        )
        return joined.withColumn(
            "role", F.when(self._name_matches(), "match").otherwise("competitor")
        )

    @cached_property
    def _catchment(self) -> Staged:
        # A rejected request has a null origin, so its catchment is empty.
        origin = unit_vector(self._values["origin_lat"], self._values["origin_lon"])
        centroids = with_computed(
            get_centroids(self.catalog),
            request_id=F.lit(0).cast("long"),
            a=origin,
            b=unit_vector(),
        )
        within_radius = centroids.filter(
            geodesic_km(F.col("a"), F.col("b")) <= self._values["radius_km"]
        )
        return stage(within_radius.drop("a", "b"), states=F.collect_set("state"))

    @cached_property
    def _winner(self) -> str | None:
        votes = (
            self._nearby().filter(self._name_matches()).groupBy("codigo_act").count()
        )
        top_activity = votes.orderBy(F.desc("count"), "codigo_act").first()
        return top_activity and top_activity.codigo_act

    def _nearby(self) -> DataFrame:
        return filter_searchable(
            filter_by_states(self._directory, self._catchment.facts["states"])
        )

    def _name_matches(self) -> Column:
        needle = WILDCARD.normalize(self._values["term"])
        return matches(
            WILDCARD.normalize("nom_estab"), needle, WILDCARD.pattern(needle)
        )
