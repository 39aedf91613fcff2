"""Batch market search, evaluating any number of requests in two scans of the directory.

1. A request's **catchment** is the catalog rows whose centroid lies within its radius.
   Establishments are assigned to a catchment by postal code, not by their own coordinates.
2. Across all **states** that overlap the catchment, each establishment whose name contains the
   term counts as a vote for its activity. The **winner** is the activity with the most votes.
3. The result is the establishments in the catchment whose activity code contains the winning code.
   Each is a **match** if its name contains the term, otherwise a **competitor**.

Only rows with a geometry and a name are considered. Work is shared across requests: one catchment
per origin and radius, one pass over the names for all terms, and one vote per term and set of
states. Neither scan shuffles the directory as long as the requests are small enough to broadcast.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.operators.joins import join_on_array_elements, join_lookup
from tianguis.operators.ranking import weighted_mode
from tianguis.operators.staging import (
    Staged,
    stage_lookup,
    repartition_across_cores,
    stage,
    with_computed,
)
from tianguis.operators.text_match import WILDCARD, MatchRule, matches, with_substrings
from tianguis.plans.search.names import (
    ANY_NAME,
    explode_with_any_name,
    filter_by_states,
    find_name_matches,
    filter_searchable,
    count_term_matches,
)
from tianguis.plans.search.requests import (
    filter_accepted,
    find_catchments,
    with_validation_status,
    find_request_catchments,
)
from tianguis.sources.catalog import get_origins

# Requests share a catchment by AREA_KEYS, a vote by VOTE_KEYS, and per-postal-code counts by
# MATCH_KEYS. A needle is a search term normalized for matching.
AREA_KEYS = ["origin_code", "radius_km"]
VOTE_KEYS = ["needle", "states"]
MATCH_KEYS = ["winner", "needle"]
# Catchments around the same origin are nested, so the origin and row count uniquely identify one.
CATCHMENT_KEYS = ["origin_code", "n_catchment_rows"]

COUNT_COLUMNS = ["n_matches", "n_competitors"]

# Takes the requested (needle, cve_ent) pairs and returns their term counts. cve_ent is the state code.
CountSource = Callable[[DataFrame], DataFrame]


def role_counts() -> list[Column]:
    """Return aggregate expressions that count the rows of each role."""
    return [
        F.count_if(F.col("role") == role).alias(name)
        for role, name in zip(("match", "competitor"), COUNT_COLUMNS)
    ]


class MarketSearch:
    """A batch of searches whose intermediate results are computed lazily and cached.

    ``requests`` needs the three raw input columns, plus a ``request_id`` if results are to be listed.
    With ``copies_vote``, duplicate directory rows each count as a vote.
    """

    def __init__(
        self,
        requests: DataFrame,
        catalog: DataFrame,
        directory: DataFrame,
        rule: MatchRule = WILDCARD,
        copies_vote: bool = True,
    ):
        self.catalog = catalog
        self.directory = directory
        self._typed_requests = requests
        self._rule = rule
        self._copies_vote = copies_vote

    @property
    def requests(self) -> DataFrame:
        """All requests with their validation status and normalized term (``needle``)."""
        return self._requests.frame

    def catchment(self) -> DataFrame:
        """Return the catalog rows within the radius of each request."""
        return find_request_catchments(self.requests, self.catalog)

    def votes(self) -> DataFrame:
        """Return the ``votes`` per accepted request and ``codigo_act``, omitting activities with none."""
        return join_lookup(
            self._located, stage(self._ballots(self._state_votes())), VOTE_KEYS
        )

    def outcomes(self) -> DataFrame:
        """Return every request with its ``winner`` and ``votes``; accepted ones with no votes become 'no_match'."""
        return self._outcomes.frame

    def hits(self) -> DataFrame:
        """Return the directory rows found by each request, once per catchment row with their postal code."""
        return self._meet(
            filter_searchable(self._touched_states()), self._targets(F.col("codes"))
        )

    def establishments(self, *columns: Column | str) -> DataFrame:
        """Return the distinct establishments found by each request, with the given columns of :meth:`hits`."""
        classified = self.classify(filter_searchable(self._touched_states()))
        return classified.select("request_id", "estab_id", *columns).distinct()

    def classify(self, records: DataFrame) -> DataFrame:
        """Join records to every request whose catchment and winner they match, and add their ``role``."""
        return self._meet(records, self.targets)

    @cached_property
    def targets(self) -> Staged:
        """One row per request and distinct ``postal_code`` to search for its ``winner``."""
        return self._targets(F.array_distinct("codes"))

    def role(self) -> Column:
        """Return a column that labels a record joined to an outcome as 'match' or 'competitor'."""
        is_match = matches(
            self._rule.normalize("nom_estab"), F.col("needle"), F.col("pattern")
        )
        return F.when(is_match, "match").otherwise("competitor").alias("role")

    def under_winners(self, records: DataFrame) -> DataFrame:
        """Explode each record's activity code into candidate substrings, as the ``winner`` join key."""
        return with_substrings(
            records, "codigo_act", self._outcomes.facts["widths"], "winner"
        )

    def sizes(
        self, distinct: bool = False, counts_of: CountSource | None = None
    ) -> DataFrame:
        """Return :meth:`outcomes` with ``n_matches`` and ``n_competitors``, in one scan and without listing hits.

        The directory is pre-aggregated with :func:`count_term_matches`, so the cost of a request does
        not depend on its result size. With ``counts_of``, the directory is not read at all.
        ``distinct`` counts establishments instead of hits.
        """
        if counts_of:
            requested = filter_accepted(self._located).select(
                "states", explode_with_any_name("needle")
            )
            term_counts = counts_of(
                requested.select(
                    "needle", F.explode("states").alias("cve_ent")
                ).distinct()
            )
        else:
            needles = filter_accepted(self.requests).select(
                explode_with_any_name("needle")
            )
            needs_distinct = distinct or not self._copies_vote
            term_counts = count_term_matches(
                self._touched_states(), needles, self._rule, needs_distinct
            )
        counts = stage(term_counts, longest=F.max(F.length("codigo_act")))
        votes = F.sum("n_rows" if self._copies_vote else "n_establishments").alias(
            "votes"
        )
        outcomes = self._decide(
            counts.frame.groupBy("needle", "cve_ent", "codigo_act").agg(votes)
        )

        totals = self._catchment_totals(outcomes, counts, distinct)
        joined = join_lookup(
            outcomes.frame, totals, [*CATCHMENT_KEYS, "needle"], "left"
        )
        return joined.fillna(0, COUNT_COLUMNS).select(
            *outcomes.frame.columns, *COUNT_COLUMNS
        )

    def _catchment_totals(
        self, outcomes: Staged, counts: Staged, distinct: bool
    ) -> Staged:
        """Count matches and competitors per distinct catchment and requested needle."""
        count_column = F.col("n_establishments" if distinct else "n_rows")
        searches = stage(
            filter_accepted(outcomes.frame)
            .select(*CATCHMENT_KEYS, "states", *MATCH_KEYS)
            .distinct()
        )
        lookup_keys = searches.derive_or_stage(
            searches.frame.select("winner", explode_with_any_name("needle")).distinct(),
            growth=2,
        )
        # Catchments only contain catalog postal codes, so the catalog bounds the lookup size per winner and needle.
        in_catalog = counts.frame.join(
            stage_lookup(get_origins(self.catalog).select("postal_code")),
            "postal_code",
            "left_semi",
        )
        widths = outcomes.facts["widths"]
        relevant_counts = join_lookup(
            with_substrings(in_catalog, "codigo_act", widths, "winner"),
            lookup_keys,
            MATCH_KEYS,
        )
        # Each count row is repeated once per winner that its activity code contains.
        max_fanout = sum(
            max(counts.facts["longest"] - width + 1, 1) for width in widths
        )
        relevant_counts = counts.derive(
            relevant_counts.select("postal_code", *MATCH_KEYS, "cve_ent", count_column),
            growth=max_fanout or 1,
        )
        # Each search needs two sums: side 0 for matching names and side 1 for all names.
        sides = F.posexplode(F.array("needle", F.lit(ANY_NAME))).alias("side", "needle")
        search_sides = searches.frame.select(
            *CATCHMENT_KEYS, "states", "winner", F.col("needle").alias("asked"), sides
        )
        match_count, total_count = (
            F.sum(F.when(F.col("side") == side, count_column).otherwise(0))
            for side in (0, 1)
        )
        with self._join_in_reach(search_sides, relevant_counts, distinct) as joined:
            totals = (
                joined.filter(F.array_contains("states", F.col("cve_ent")))
                .groupBy(*CATCHMENT_KEYS, F.col("asked").alias("needle"))
                .agg(
                    match_count.alias("n_matches"),
                    (total_count - match_count).alias("n_competitors"),
                )
            )
            return stage(totals)

    def _join_in_reach(
        self, searches: DataFrame, counts: Staged, distinct: bool
    ) -> AbstractContextManager[DataFrame]:
        """Join each search to its catchment's postal code counts. Broadcastable code lists are not shuffled."""
        codes_by_origin = self._surroundings
        nearest_codes = F.slice("codes", 1, F.col("n_catchment_rows").cast("int"))
        codes = (F.array_distinct(nearest_codes) if distinct else nearest_codes).alias(
            "postal_code"
        )

        def with_postal_codes(df: DataFrame) -> DataFrame:
            return join_lookup(df, codes_by_origin, ["origin_code"]).select(
                *df.columns, codes
            )

        if codes_by_origin.is_small():
            return join_on_array_elements(
                searches, counts, MATCH_KEYS, "postal_code", add_lists=with_postal_codes
            )
        return join_on_array_elements(
            with_postal_codes(searches), counts, MATCH_KEYS, "postal_code"
        )

    @cached_property
    def _requests(self) -> Staged:
        validated = with_validation_status(self._typed_requests, self.catalog)
        return stage(validated.withColumn("needle", self._rule.normalize("term")))

    @cached_property
    def _areas(self) -> Staged:
        """Catchment ``states`` and ``codes`` per distinct origin and radius. The catalog size bounds both arrays."""
        circles = repartition_across_cores(
            filter_accepted(self.requests)
            .select(*AREA_KEYS, "origin_lat", "origin_lon")
            .distinct(),
            *AREA_KEYS
        )
        areas = (
            find_catchments(circles, self.catalog)
            .groupBy(*AREA_KEYS)
            .agg(
                F.sort_array(F.collect_set("state")).alias("states"),
                F.collect_list("postal_code").alias("codes"),
                F.count("*").alias("n_catchment_rows"),
            )
            .withColumn(
                "n_postal_codes", F.size(F.array_distinct("codes")).cast("long")
            )
        )
        return stage(areas, states=F.array_distinct(F.flatten(F.collect_set("states"))))

    @cached_property
    def _surroundings(self) -> Staged:
        """The ``codes`` of each origin's largest catchment, sorted by distance so smaller catchments are prefixes."""
        by_origin = filter_accepted(self.requests).groupBy(
            "origin_code", "origin_lat", "origin_lon"
        )
        circles = repartition_across_cores(
            by_origin.agg(F.max("radius_km").alias("radius_km")), "origin_code"
        )
        codes = F.sort_array(F.collect_list(F.struct("distance_km", "postal_code")))[
            "postal_code"
        ]
        return stage(
            find_catchments(circles, self.catalog)
            .groupBy("origin_code")
            .agg(codes.alias("codes"))
        )

    @cached_property
    def _located(self) -> DataFrame:
        """All requests, with the catchment states and size added to the accepted ones."""
        areas = self._areas.frame.drop("codes").withColumn("status", F.lit("ok"))
        return join_lookup(
            self.requests,
            self._areas.derive_or_stage(areas),
            [*AREA_KEYS, "status"],
            "left",
        )

    def _touched_states(self) -> DataFrame:
        return filter_by_states(self.directory, self._areas.facts["states"])

    def _state_votes(self) -> DataFrame:
        votes = F.count("*") if self._copies_vote else F.count_distinct("estab_id")
        name_matches = find_name_matches(
            self._touched_states(), filter_accepted(self.requests), self._rule
        )
        return name_matches.groupBy("needle", "cve_ent", "codigo_act").agg(
            votes.alias("votes")
        )

    def _ballots(self, state_votes: DataFrame) -> DataFrame:
        """Sum the per-state votes by term, set of states and activity."""
        return (
            filter_accepted(self._located)
            .select(*VOTE_KEYS)
            .distinct()
            .withColumn("cve_ent", F.explode("states"))
            .join(state_votes, ["needle", "cve_ent"])
            .groupBy(*VOTE_KEYS, "codigo_act")
            .agg(F.sum("votes").alias("votes"))
        )

    def _decide(self, state_votes: DataFrame) -> Staged:
        """Compute and stage the outcomes, recording winning code lengths as ``widths`` for :meth:`under_winners`."""
        winners = (
            self._ballots(state_votes)
            .groupBy(*VOTE_KEYS)
            .agg(
                weighted_mode("codigo_act", "votes").alias("winner"),
                F.max("votes").alias("votes"),
            )
        )
        is_unmatched = (F.col("status") == "ok") & F.col("winner").isNull()
        outcomes = (
            join_lookup(
                self._located,
                self._requests.derive_or_stage(winners, growth=2),
                VOTE_KEYS,
                "left",
            )
            .withColumn(
                "status", F.when(is_unmatched, "no_match").otherwise(F.col("status"))
            )
            .withColumn("pattern", self._rule.pattern(F.col("needle")))
            .fillna(0, ["votes", "n_catchment_rows", "n_postal_codes"])
        )
        return stage(outcomes, widths=F.collect_set(F.length("winner")))

    @cached_property
    def _outcomes(self) -> Staged:
        return self._decide(self._state_votes())

    def _targets(self, codes: Column) -> Staged:
        resolved_requests = join_lookup(
            filter_accepted(self.outcomes()).drop("states"), self._areas, AREA_KEYS
        )
        return stage(
            resolved_requests.select(
                "request_id",
                F.explode(codes).alias("postal_code"),
                "winner",
                *VOTE_KEYS,
                "pattern"
            )
        )

    def _meet(self, records: DataFrame, targets: Staged) -> DataFrame:
        candidates = self.under_winners(records)
        if self._outcomes.is_small():
            # Most records match no winning activity, so filter them out before parsing postal codes.
            candidates = candidates.join(
                F.broadcast(self.outcomes().select("winner")), "winner", "left_semi"
            )
        keyed = with_computed(candidates, postal_code=fields.postal_code())
        return (
            join_lookup(keyed, targets, ["postal_code", "winner"])
            .filter(F.array_contains("states", F.col("cve_ent")))
            .select(
                "request_id", self.role(), "winner", "postal_code", *records.columns
            )
        )
