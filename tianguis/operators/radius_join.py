"""Join circles of any radius to the places inside them, as an equi-join on grid cells.

The grid is defined on the x and z axes of the unit vectors. Dropping an axis never increases a
distance, so no pair is missed, and neither the poles nor the antimeridian need special handling.
There are several grid resolutions. Each circle uses the one on which it covers a few cells, and
each place is indexed once per grid, so the join produces no duplicate pairs.
"""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.functions.geodesy import POLAR_RADIUS_KM, chord_squared, geodesic_km
from tianguis.operators.staging import stage, with_computed

FINEST_CELL_KM = 2.5
CELL_GROWTH = 4
GRIDS = range(7)
MAX_CELLS_PER_CIRCLE = 36

# A cell id packs the grid level, the column index and the row index.
_AXIS_CELLS = 1 << 16


def grid_for(radius_km: float) -> int:
    """Return the finest grid whose cells are at least half the radius wide."""
    scale = max(radius_km / (2 * FINEST_CELL_KM), 1)
    return min(math.ceil(math.log(scale, CELL_GROWTH)), GRIDS[-1])


def _best_grid(grids: Collection[int]) -> Column:
    *finer, coarsest = sorted(grids)
    cases = (
        F.when(F.col("radius_km") <= 2 * FINEST_CELL_KM * CELL_GROWTH**grid, grid)
        for grid in finer
    )
    return F.coalesce(*cases, F.lit(coarsest))


def _angular_radius() -> Column:
    return F.least(F.col("radius_km") / POLAR_RADIUS_KM, F.lit(2.0)) + 1e-12


def _cell_index(coordinate: Column) -> Column:
    cell_size = (
        FINEST_CELL_KM
        / POLAR_RADIUS_KM
        * F.lit([CELL_GROWTH**grid for grid in GRIDS])[F.col("_grid")]
    )
    return F.floor(coordinate / cell_size)


def _cell_id(column_index: Column, row_index: Column) -> Column:
    return (
        F.col("_grid").cast("long") * _AXIS_CELLS + column_index
    ) * _AXIS_CELLS + row_index


def _circle_cells(circles: DataFrame, grids: Collection[int]) -> DataFrame:
    def explode_cell_indices(axis: str) -> Column:
        centre = F.col("centre")[axis]
        return F.explode(
            F.sequence(
                _cell_index(centre - _angular_radius()),
                _cell_index(centre + _angular_radius()),
            )
        )

    return (
        with_computed(circles, centre=F.col("centre"), _grid=_best_grid(grids))
        .withColumn("_column", explode_cell_indices("x"))
        .withColumn("_row", explode_cell_indices("z"))
        .select(
            *circles.columns, _cell_id(F.col("_column"), F.col("_row")).alias("_cell")
        )
    )


def _place_cells(places: DataFrame, grids: Collection[int]) -> DataFrame:
    return (
        with_computed(places, place=F.col("place"))
        .withColumn("_grid", F.explode(F.lit(list(grids))))
        .select(
            *places.columns,
            _cell_id(
                _cell_index(F.col("place.x")), _cell_index(F.col("place.z"))
            ).alias("_cell")
        )
    )


def _filter_within_radius(candidates: DataFrame) -> DataFrame:
    centre, place = F.col("centre"), F.col("place")
    prefiltered = candidates.filter(
        chord_squared(centre, place) <= F.pow(_angular_radius(), 2)
    )
    distances = with_computed(prefiltered, distance_km=geodesic_km(centre, place))
    return distances.filter(F.col("distance_km") <= F.col("radius_km")).drop(
        "_cell", "centre", "place"
    )


def join_places_in_circles(
    circles: DataFrame, places: DataFrame, grids: Collection[int] = GRIDS
) -> DataFrame:
    """Join each circle to the places inside it, and add their ``distance_km``.

    ``circles`` has a unit vector ``centre`` and a ``radius_km``; ``places`` has a unit vector
    ``place``. Other columns pass through. Use this when ``places`` is a fixed-size table, such as
    a postal catalogue; Spark broadcasts it if its files are small. If all radii are similar,
    ``grids`` can be narrowed with :func:`grid_for`.
    """
    return _filter_within_radius(
        _circle_cells(circles, grids).join(_place_cells(places, grids), "_cell")
    )


def broadcast_radius_join(
    circles: DataFrame, places: DataFrame, on: Collection[str] = ()
) -> DataFrame:
    """Like :func:`join_places_in_circles`, for when ``circles`` is the smaller side. Scans ``places`` once.

    ``on`` lists additional equi-join keys.
    """
    staged = stage(circles, grids=F.collect_set(_best_grid(GRIDS)))
    grids = staged.facts["grids"] or [0]
    circle_index = staged.broadcast_if_small(
        _circle_cells(staged.frame, grids), growth=MAX_CELLS_PER_CIRCLE
    )
    return _filter_within_radius(
        _place_cells(places, grids).join(circle_index, ["_cell", *on])
    )
