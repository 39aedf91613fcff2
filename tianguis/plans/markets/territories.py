"""Sales territories of roughly equal workload, built by recursive bisection of each state."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.functions.geometry import planar_distance
from tianguis.functions.lambert import project_in_country
from tianguis.plans.common import count_establishments
from tianguis.sources.catalog import cast_catalog_keys


def _locate_postal_codes(catalog: DataFrame) -> DataFrame:
    """Return one point per code, in its lowest state. Forward-fill, then back-fill, missing centroids in code order."""
    x, y = project_in_country(F.col("latitud"), F.col("longitud"))
    point = F.when(x.isNotNull(), F.struct(x.alias("x"), y.alias("y")))
    state_window = Window.partitionBy("state")
    forward_fill, back_fill = (
        F.last("point", True).over(state_window.orderBy(order("postal_code")))
        for order in (F.asc, F.desc)
    )
    return (
        cast_catalog_keys(catalog)
        .groupBy("postal_code")
        .agg(F.min("state").alias("state"), F.min(point).alias("point"))
        .dropna(subset=["postal_code", "state"])
        .withColumn("point", F.coalesce(forward_fill, back_fill))
        .select("state", "postal_code", "point.*")
        .fillna(0.0, ["x", "y"])
    )


def _bisect_territories(codes: DataFrame) -> DataFrame:
    """Bisect each territory across its principal axis, splitting the load in proportion to each side's ``n_parts``."""
    territory_window = Window.partitionBy("state", "territory")
    variance_diff = F.var_pop("x").over(territory_window) - F.var_pop("y").over(
        territory_window
    )
    axis_angle = F.round(
        F.atan2(2 * F.covar_pop("x", "y").over(territory_window), variance_diff) / 2, 6
    )
    axis_window = territory_window.orderBy(
        F.col("x") * F.cos("axis") + F.col("y") * F.sin("axis"), "postal_code"
    )

    load = F.col("n_establishments")
    n_parts = F.col("n_parts")
    n_first = (n_parts / 2).cast("int")
    exceeds_target = (F.sum(load).over(axis_window) - load / 2) * n_parts > F.sum(
        load
    ).over(territory_window) * n_first
    # Each side needs at least one postal code for every territory it will be split into.
    row_num = F.row_number().over(axis_window)
    reserved_for_second = (
        F.count("*").over(territory_window) - row_num < n_parts - n_first
    )
    is_second = F.col("second")
    return (
        codes.withColumn("axis", axis_angle)
        .withColumn(
            "second",
            (row_num > n_first)
            & (exceeds_target | reserved_for_second | (n_first == 0)),
        )
        .withColumns(
            {
                "territory": F.col("territory")
                + F.when(is_second, n_first).otherwise(0),
                "n_parts": F.when(is_second, n_parts - n_first).otherwise(n_first),
            }
        )
        .select(*codes.columns)
    )


def assign_sales_territories(
    directory: DataFrame, catalog: DataFrame, per_state: int = 4
) -> DataFrame:
    """Assign every listed postal code to a ``territory``, numbered from 1 within its state.

    Straight-line splits produce convex regions, so territories are contiguous and never interleave,
    and splitting across the principal axis keeps them compact. A split misses its target by at most
    half a postal code's load. The windows hold one row per postal code, regardless of directory size.
    """
    codes = (
        _locate_postal_codes(catalog)
        .join(
            count_establishments(directory, fields.postal_code()), "postal_code", "left"
        )
        .fillna(0, ["n_establishments"])
        .withColumns({"territory": F.lit(1), "n_parts": F.lit(per_state)})
    )
    for _ in range(math.ceil(math.log2(per_state))):
        codes = _bisect_territories(codes)
    territory_window = Window.partitionBy("state", "territory")
    dx, dy = (F.col(axis) - F.avg(axis).over(territory_window) for axis in "xy")
    return codes.select(
        "state",
        "territory",
        "postal_code",
        "n_establishments",
        F.sum("n_establishments")
        .over(territory_window)
        .alias("territory_establishments"),
        F.round(planar_distance(dx, dy) / 1000, 3).alias("km_from_centre"),
    )
