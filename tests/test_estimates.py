"""Tests that compare approximate results with exact values."""

import math
from collections import defaultdict

import pytest

from tests.builders import frame, make_establishment, collect_sorted_tuples
from tests.compare import run_sql
from tianguis.crosscheck import expand_sql_references, get_job_sql
from tianguis.plans.competition.jobs import chain_depot_sites
from tianguis.plans.markets.jobs import approx_catchment_owners
from tianguis.plans.quality.jobs import approx_offset_quantiles
from tianguis.plans.search.jobs import approx_term_audiences
from tianguis.plans.vocabulary.jobs import approx_frequent_names
from tianguis.plans.vocabulary.names import find_frequent_names


@pytest.fixture(params=["awkward_tables", "large_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def assert_close_counts(approx_counts, exact_counts):
    assert approx_counts.keys() == exact_counts.keys()
    errors = [
        (abs(approx_counts[key] - exact), exact) for key, exact in exact_counts.items()
    ]
    assert all(
        error <= max(0.15 * exact, 5) if exact else error == 0
        for error, exact in errors
    )
    assert sum(error <= max(0.05 * exact, 2) for error, exact in errors) >= 0.95 * len(
        errors
    )


def test_catchment_name_and_owner_counts_are_within_tolerance(spark, data_dir):
    approx_rows = approx_catchment_owners(spark, data_dir).collect()
    exact_rows = query_exact_rows(get_job_sql("exact_catchment_owners"), data_dir)
    for col_index in (1, 2):
        assert_close_counts(
            *(
                {row[0]: row[col_index] for row in rows}
                for rows in (approx_rows, exact_rows)
            )
        )


def test_term_audiences_are_within_tolerance(spark, data_dir):
    approx_rows = approx_term_audiences(spark, data_dir).collect()
    exact_rows = query_exact_rows(get_job_sql("exact_term_audiences"), data_dir)
    assert_close_counts(
        *({row[:3]: row[3] for row in rows} for rows in (approx_rows, exact_rows))
    )


def test_offset_quantiles_are_within_rank_tolerance(spark, data_dir):
    offsets = defaultdict(list)
    sql = "SELECT cve_ent, distance_km FROM $centroid_offsets JOIN $directory_once USING (estab_id) ORDER BY ALL"
    for state, distance in query_exact_rows(expand_sql_references(sql), data_dir):
        offsets[state].append(distance)
    approx_rows = approx_offset_quantiles(spark, data_dir).collect()
    assert {row[0]: row[1] for row in approx_rows} == {
        state: len(values) for state, values in offsets.items()
    }
    for state, n, *estimates in approx_rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n), n)
            assert (
                offsets[state][min_rank - 1] * (1 - 1e-4)
                <= estimate
                <= offsets[state][max_rank - 1] * (1 + 1e-4)
            )


def test_frequent_names_include_all_heavy_hitters_with_exact_counts(spark, data_dir):
    exact_counts = dict(query_exact_rows(get_job_sql("exact_name_counts"), data_dir))
    total = sum(exact_counts.values())
    actual = dict(approx_frequent_names(spark, data_dir).collect())
    assert actual.keys() >= {
        name for name, n in exact_counts.items() if n >= total / 1000
    }
    assert all(n == exact_counts[name] >= total / 2000 for name, n in actual.items())


def test_duplicate_rows_do_not_inflate_name_frequency(spark):
    rows = [
        make_establishment(estab_id, f"Tienda {estab_id}") for estab_id in range(180)
    ] + [make_establishment(estab_id, " Café") for estab_id in range(180, 200)]
    assert collect_sorted_tuples(
        find_frequent_names(
            frame(spark, "establishments", rows + rows[:1] * 500), one_in=10
        )
    ) == [("CAFE", 20)]


def test_depot_total_distance_is_accurate_and_no_worse_than_any_outlet(spark, data_dir):
    outlets = defaultdict(list)
    sql = "SELECT owner, cve_ent, x, y FROM $directory_once JOIN $directory_points USING (estab_id) WHERE owner <> ''"
    for owner, state, *point in query_exact_rows(expand_sql_references(sql), data_dir):
        outlets[owner, state].append(point)
    depot_rows = chain_depot_sites(spark, data_dir).collect()
    assert sorted(row[:3] for row in depot_rows) == sorted(
        (*key, len(locations))
        for key, locations in outlets.items()
        if len(locations) > 1
    )
    for owner, state, _, *depot, total_distance in depot_rows:
        points = outlets[owner, state]
        assert total_distance == pytest.approx(
            sum(math.dist(depot, point) for point in points)
        )
        assert total_distance <= 1.001 * min(
            sum(math.dist(site, point) for point in points) for site in points
        )
