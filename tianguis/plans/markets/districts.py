"""Dense districts of leisure establishments, using grid-based DBSCAN (Ester et al., 1996; Gunawan, 2013)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.operators.components import connected_components
from tianguis.operators.joins import join_lookup
from tianguis.operators.points import filter_valid_points
from tianguis.operators.proximity import CellClusters, find_pairs_within_radius
from tianguis.operators.staging import stage
from tianguis.plans.common import establishments


def find_dense_clusters(
    points: DataFrame, radius_m: float, min_points: int
) -> DataFrame:
    """Label each point (``id``, ``x``, ``y``) with its ``kind`` ('core', 'border' or 'isolated') and ``cluster``.

    A core point has at least ``min_points`` within the radius, itself included. A cluster's id is
    its lowest core point id, and a border point is assigned to the lowest cluster id within the radius.

    All points in a cell cluster of at least ``min_points`` are core points, with no distance check.
    Only points in smaller cell clusters, whose density is bounded, need a neighbour search, and
    connected components runs on cell clusters. The cost therefore stays linear in dense areas.
    """
    cell_clusters = CellClusters(points, [], radius_m)
    dense_cells = cell_clusters.summary.filter(F.col("n") >= min_points).select(
        "clump", F.lit(True).alias("crowded")
    )
    members = join_lookup(cell_clusters.members, stage(dense_cells), ["clump"], "left")
    all_points = members.select("id", "x", "y")
    sparse_points = stage(
        find_pairs_within_radius(
            members.filter(F.col("crowded").isNull()).select(*all_points.columns),
            all_points,
            radius_m,
        )
        .groupBy("a.id", "a.x", "a.y")
        .agg((F.count("*") >= min_points).alias("is_core"))
    ).frame

    core_points = (
        members.filter("crowded")
        .select(*all_points.columns)
        .union(sparse_points.filter("is_core").drop("is_core"))
    )
    core_cells = CellClusters(core_points, [], radius_m)
    components = connected_components(
        core_cells.links(core_cells.neighbours())
    ).withColumnRenamed("node", "clump")
    labelled = join_lookup(core_cells.members, stage(components), ["clump"], "left")
    clustered = stage(
        labelled.select(
            "id", "x", "y", F.coalesce("component", "clump").alias("cluster")
        )
    ).frame

    non_core = sparse_points.filter(~F.col("is_core"))
    border_points = (
        find_pairs_within_radius(non_core, clustered, radius_m)
        .groupBy("a.id")
        .agg(F.min("b.cluster").alias("cluster"))
    )
    kind = F.when(F.col("cluster").isNull(), "isolated").otherwise("border")
    return clustered.select("id", F.lit("core").alias("kind"), "cluster").union(
        non_core.join(border_points, "id", "left").select("id", kind, "cluster")
    )


def find_leisure_districts(
    directory: DataFrame, radius_m: float = 100.0, min_places: int = 5
) -> DataFrame:
    """Return the DBSCAN kind and district of each recreation, food and lodging establishment with a valid point."""
    leisure_places = filter_valid_points(
        establishments(directory.filter(fields.is_leisure()), "geometry")
    )
    points = leisure_places.select(F.col("estab_id").alias("id"), "x", "y")
    return find_dense_clusters(points, radius_m, min_places).toDF(
        "estab_id", "kind", "district_id"
    )
