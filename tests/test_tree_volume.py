"""Check how the box tree's task size and shuffle volume scale with the number of points."""

import numpy as np
from pyspark.sql import functions as F

from tests.builders import frame, make_establishment, collect_sorted_tuples
from tests.shuffles import record_shuffles, total_bytes
from tianguis.operators import box_tree
from tianguis.operators.box_tree import BoxTree
from tianguis.operators.staging import task_count
from tianguis.plans.competition.rivals import count_nearby_competition


def test_task_count_scales_with_point_count(spark, monkeypatch):
    monkeypatch.setattr(box_tree, "POINTS_PER_TASK", 200, raising=False)
    n_tasks = 3 * task_count(spark)
    original_conf = spark.conf.getAll
    n, key = 200 * n_tasks, F.col("id")
    points_df = spark.range(n).withColumns(
        {"kind": key % 2, "x": key * 5.0, "y": key * 0.0, "side": key}
    )
    with record_shuffles() as shuffles:
        nearest = collect_sorted_tuples(
            BoxTree(points_df, ["kind"]).nearest(1), "id", "other_id", "distance_m"
        )
    assert nearest == [(a, a - 2 if a > 1 else a + 2, 10.0) for a in range(n)]
    assert {shuffle.n_tasks for shuffle in shuffles if shuffle.n_bytes > 24 * n} == {
        n_tasks
    }
    assert spark.conf.getAll == original_conf


def test_competitor_count_shuffle_bytes_per_row_do_not_grow_with_density(
    spark, as_if_large
):
    def measure_shuffle_bytes_per_row(n):
        points = np.random.default_rng(n).uniform(0, 3000, (n, 2))
        rows = [
            make_establishment(key, east=east, north=north)
            for key, (east, north) in enumerate(points)
        ]
        with record_shuffles() as shuffles:
            counts = collect_sorted_tuples(
                count_nearby_competition(frame(spark, "establishments", rows))
            )
        assert counts == [
            (key, (np.hypot(*(points - point).T) <= 1000).sum() - 1, 0)
            for key, point in enumerate(points)
        ]
        return total_bytes(shuffles) / n

    assert measure_shuffle_bytes_per_row(8000) < 1.2 * measure_shuffle_bytes_per_row(
        1000
    )
