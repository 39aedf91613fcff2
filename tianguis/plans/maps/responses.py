"""The response to a search: its status, origin, catalogue rows and marker lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.functions.text import map_values
from tianguis.operators.ranking import with_running_total
from tianguis.operators.staging import stage
from tianguis.plans.maps.layers import business_markers, origin_title, postal_markers
from tianguis.plans.search.market import MarketSearch
from tianguis.plans.search.requests import catalog_rows
from tianguis.plans.search.single import SingleSearch
from tianguis.sources.documents import write_document_lines
from tianguis.sources.exports import KEEP_NULLS_OPTIONS

# The lists of a response in their order: the layer of each, and what the document calls it.
LIST_FIELD_BY_LAYER = {
    "catalog": "catalog_rows",
    "match": "matches",
    "competitor": "competitors",
    "postal": "postal_markers",
}
HEADER_COLUMNS = ["request_id", "status", "radio", "origin_lat", "origin_lon"]


def _marker_entries(search: MarketSearch | SingleSearch) -> DataFrame:
    markers = business_markers(search).union(postal_markers(search.catchment()))
    marker = F.struct("lat", F.col("lon").alias("lng"), "title", "label")
    return markers.select("request_id", "layer", marker.alias("marker"))


class Responses:
    """The responses to all requests of a search, failed ones too, kept as one row per list entry."""

    def __init__(self, search: MarketSearch | SingleSearch):
        self._search = search
        place = F.struct(
            "postal_code",
            F.col("latitud").alias("lat"),
            F.col("longitud").alias("lng"),
            "state",
        )
        own_rows = catalog_rows(search.requests, search.catalog)
        own_rows = own_rows.select(
            "request_id", F.lit("catalog").alias("layer"), place.alias("place")
        )
        self._entries = stage(
            _marker_entries(search).unionByName(own_rows, allowMissingColumns=True)
        )

    def fragments(self) -> DataFrame:
        """The JSON documents, in the form that ``sources.documents`` writes. Odd sections are the lists."""
        first, *others = (f',"{name}":[' for name in LIST_FIELD_BY_LAYER.values())
        head = F.regexp_replace(
            F.to_json(F.struct(*HEADER_COLUMNS), KEEP_NULLS_OPTIONS), r"\}\z", first
        )
        between = F.array(
            head, *(F.lit(f"]{opening}") for opening in others), F.lit("]}")
        )
        frames = self._search.outcomes().select(
            "request_id", F.posexplode(between).alias("number", "text")
        )
        entries = self._entries.frame.select(
            "request_id",
            map_values(
                "layer",
                {
                    layer: 2 * number + 1
                    for number, layer in enumerate(LIST_FIELD_BY_LAYER)
                },
            ).alias("section"),
            F.struct("place", "marker").alias("item"),
            F.coalesce(
                F.to_json("place", KEEP_NULLS_OPTIONS),
                F.to_json("marker", KEEP_NULLS_OPTIONS),
            ).alias("text"),
        )
        frames = frames.select(
            "request_id", (2 * F.col("number")).alias("section"), "text"
        )
        return entries.unionByName(frames, allowMissingColumns=True)

    def write(self, path: str) -> None:
        """Write one JSON document per line. It may be of any length, as no list is ever gathered in a row."""
        write_document_lines(self._entries.derive(self.fragments(), growth=2), path)

    def nested(self) -> DataFrame:
        """One row per response, with arrays. That suits what a browser can draw; see also ``response_pages``."""

        def gathered(layer: str) -> Column:
            entry = F.when(
                F.col("layer") == layer,
                F.col("place" if layer == "catalog" else "marker"),
            )
            return F.sort_array(F.collect_list(entry)).alias(LIST_FIELD_BY_LAYER[layer])

        lists = self._entries.frame.groupBy("request_id").agg(
            *map(gathered, LIST_FIELD_BY_LAYER)
        )
        filled = (
            F.coalesce(name, F.array()).alias(name)
            for name in LIST_FIELD_BY_LAYER.values()
        )
        return (
            self._search.outcomes()
            .join(lists.hint("merge"), "request_id", "left")
            .select(*HEADER_COLUMNS, *filled)
        )

    def flat(self) -> DataFrame:
        """A 'search' row with each request's circle, and a row per list entry, told apart by ``section``."""
        located = F.col("origin_lat").isNotNull()
        circles = self._search.requests.select(
            "request_id",
            F.lit("search").alias("section"),
            F.col("origin_lat").alias("lat"),
            F.col("origin_lon").alias("lng"),
            F.when(located, origin_title()).alias("title"),
            F.when(located, F.col("radius_km") * 1000).alias("radius_m"),
        )
        entries = self._entries.frame.select(
            "request_id",
            F.col("layer").alias("section"),
            *(
                F.coalesce(f"place.{axis}", f"marker.{axis}").alias(axis)
                for axis in ("lat", "lng")
            ),
            *("marker.title", "marker.label", "place.postal_code", "place.state"),
        )
        return entries.unionByName(circles, allowMissingColumns=True)


def paginate_responses(search: MarketSearch, page_size: int = 100) -> DataFrame:
    """The sorted marker lists of the responses, cut into pages from 1, so that no row outgrows a page."""
    listing = ["request_id", "layer"]
    counted = _marker_entries(search).groupBy(*listing, "marker").count()
    # The copies of a marker fill the places after "before" up to "last", and may run over several pages.
    last = F.col("last")
    before = F.col("last") - F.col("count")
    page = F.col("page")
    on_page = F.least(last, page * page_size) - F.greatest(
        before, (page - 1) * page_size
    )
    entries = F.flatten(F.collect_list(F.array_repeat("marker", on_page.cast("int"))))
    return (
        with_running_total(counted, listing, ["marker"], F.col("count"), "last")
        .withColumn(
            "page",
            F.explode(
                F.sequence(F.floor(before / page_size) + 1, F.ceil(last / page_size))
            ),
        )
        .groupBy(*listing, "page")
        .agg(F.sort_array(entries).alias("markers"))
    )
