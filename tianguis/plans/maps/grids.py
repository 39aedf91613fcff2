"""Grid aggregations of the directory: web map tiles and a heat map."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.functions.geodesy import is_valid_lat_lon
from tianguis.operators.points import filter_valid_points
from tianguis.plans.common import (
    count_establishments,
    establishments,
    filter_with_activity,
)

INITIAL_ZOOM = 12
MERCATOR_MAX_LATITUDE = 85


def tile_counts(directory: DataFrame, max_zoom: int = INITIAL_ZOOM) -> DataFrame:
    """Return the establishment count and mean position for each Web Mercator tile up to ``max_zoom``.

    Only the highest zoom level is aggregated from the directory. Lower levels are rolled up from its tiles.
    """
    tiles_per_axis = 2**max_zoom
    tile_x = F.least(
        F.floor((F.col("longitud") + 180) / 360 * tiles_per_axis),
        F.lit(tiles_per_axis - 1),
    )
    tile_y = F.floor(
        (1 - F.atanh(F.sin(F.radians("latitud"))) / math.pi) / 2 * tiles_per_axis
    )
    in_bounds = directory.filter(
        is_valid_lat_lon() & (F.abs("latitud") <= MERCATOR_MAX_LATITUDE)
    )
    return (
        establishments(in_bounds, "latitud", "longitud")
        .groupBy(tile_x.cast("int").alias("tile_x"), tile_y.cast("int").alias("tile_y"))
        .agg(
            F.count("*").alias("n"),
            F.sum("latitud").alias("lat"),
            F.sum("longitud").alias("lon"),
        )
        .withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
        .groupBy(
            "zoom",
            F.expr(f"shiftright(tile_x, {max_zoom} - zoom)").alias("tile_x"),
            F.expr(f"shiftright(tile_y, {max_zoom} - zoom)").alias("tile_y"),
        )
        .agg(
            F.sum("n").alias("n_establishments"),
            (F.sum("lat") / F.sum("n")).alias("lat"),
            (F.sum("lon") / F.sum("n")).alias("lon"),
        )
    )


def compute_density(directory: DataFrame, cell_size_m: float = 1000.0) -> DataFrame:
    """Count each sector's establishments per grid cell and 3 x 3 neighbourhood, and flag local maxima.

    Each cell's count is exploded to its neighbouring cells to avoid a self-join.
    """
    cell_keys = [
        F.floor(F.col(axis) / cell_size_m).cast("int").alias(f"cell_{axis}")
        for axis in "xy"
    ]
    offsets = F.explode(F.lit([-1, 0, 1]))
    count = F.col("n_establishments")
    centre_count = F.max(F.when((F.col("dx") == 0) & (F.col("dy") == 0), count))
    return (
        count_establishments(
            filter_valid_points(filter_with_activity(directory)),
            fields.sector_code(),
            *cell_keys,
        )
        .withColumn("dx", offsets)
        .withColumn("dy", offsets)
        .groupBy(
            "sector",
            *(
                (F.col(f"cell_{axis}") + F.col(f"d{axis}")).alias(f"cell_{axis}")
                for axis in "xy"
            ),
        )
        .agg(
            centre_count.alias("n_establishments"),
            F.sum(count).alias("n_block"),
            (centre_count == F.max(count)).alias("is_peak"),
        )
        .filter(count.isNotNull())
    )
