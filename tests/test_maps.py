import itertools
import json
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests.builders import (
    LAT,
    LON,
    X,
    Y,
    frame,
    make_settlement,
    make_establishment,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows, run_sql
from tianguis.crosscheck import expand_sql_references
from tianguis.operators.staging import stage
from tianguis.plans.maps import geojson, jobs, outlines
from tianguis.sources.exports import get_current_export_path
from tianguis.sources.tables import Tables


def parse_strict_json(text):
    return json.loads(
        text, parse_constant=lambda name: pytest.fail(f"{name} is not JSON")
    )


def read_feature_collections(export_dir):
    return {
        int(entry.name.removeprefix("request_id=")): [
            file.read_text() for file in sorted(entry.glob("part-*"))
        ]
        for entry in export_dir.glob("request_id=*")
    }


def test_geojson_export(spark, awkward_tables, tmp_path):
    result_df = jobs.export_match_geojson(spark, awkward_tables, str(tmp_path / "out"))
    matches_sql = """
        SELECT request_id, estab_id, clee, nom_estab, geom_lon, geom_lat FROM $market_search WHERE role = 'match'
    """
    assert_same_rows(
        result_df.drop("feature"),
        run_sql(expand_sql_references(matches_sql), awkward_tables),
    )

    valid_ids = run_sql(
        expand_sql_references("FROM $validate_requests WHERE status = 'ok'"),
        awkward_tables,
    )["request_id"]
    expected = {request_id: Counter() for request_id in valid_ids.to_pylist()}
    records = {
        row["estab_id"]: row
        for row in run_sql("FROM establishments", awkward_tables).to_pylist()
    }
    for row in result_df.collect():
        record = records[row.estab_id]
        properties = {
            name: record[name]
            for name in ("nom_estab", "codigo_act", "nombre_act", "cod_postal")
        }
        lat_lon = {
            name: record[name] if math.isfinite(record[name] or 0) else None
            for name in ("latitud", "longitud")
        }
        assert parse_strict_json(row.feature) == {
            "type": "Feature",
            "properties": {
                "CVEGEO": record["clee"],
                "n_Comercios": 1,
                **properties,
                **lat_lon,
            },
            "geometry": row.geom_lon
            and {"type": "Point", "coordinates": [row.geom_lon, row.geom_lat]},
        }
        expected[row.request_id][repr(parse_strict_json(row.feature))] += 1

    export_dir = Path(get_current_export_path(spark, str(tmp_path / "out")))
    documents = {
        key: parse_strict_json(text)
        for key, (text,) in read_feature_collections(export_dir).items()
    }
    assert {document["type"] for document in documents.values()} == {
        "FeatureCollection"
    }
    assert {
        key: Counter(map(repr, document["features"]))
        for key, document in documents.items()
    } == expected
    assert Counter() in expected.values()


def test_feature_collection_spanning_tasks_is_written_as_one_valid_file(
    spark, as_if_large, configure, tmp_path
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.files.maxRecordsPerFile": "3",
        }
    )
    rows = [(1, key, json.dumps(key)) for key in range(300)] * 2 + [(2, 7, "7")]
    features = stage(
        spark.createDataFrame(rows, "request_id long, estab_id long, feature string")
    )
    geojson.write_collections(
        spark.range(3).toDF("request_id"), features, str(tmp_path / "out")
    )
    actual = {
        key: parse_strict_json(text)["features"]
        for key, (text,) in read_feature_collections(tmp_path / "out").items()
    }
    assert actual == {0: [], 1: sorted([*range(300)] * 2), 2: [7]}


def signed_edge_distances(ring, points):
    """Return each point's distance in metres to each edge of an anticlockwise convex ring, positive inside."""
    edges = np.diff(ring)
    return (
        (np.asarray(points)[None, :] - ring[:-1, None])
        * (edges.conj() / np.abs(edges))[:, None]
    ).imag


@pytest.fixture(scope="module")
def neighbourhoods(spark):
    rng = random.Random(0)
    centres = {
        code: (rng.uniform(0, 6000), rng.uniform(0, 6000)) for code in range(1, 26)
    }
    locations = [
        (code, rng.gauss(x, 150), rng.gauss(y, 150))
        for code, (x, y) in centres.items()
        for _ in range(40)
    ]
    rows = [
        make_establishment(key, postal=str(code), east=east, north=north)
        for key, (code, east, north) in enumerate(locations)
    ]
    edge_cases = [
        make_establishment(-1, postal="1", east=400_000),
        make_establishment(-2, postal="S/N"),
        make_establishment(-3, postal="777"),
        make_establishment(-4, geometry=None),
    ]
    catalog = [make_settlement(str(code), lat=None) for code in centres]
    # Postal codes with no establishments: two share a centroid, and one has no usable coordinates.
    catalog += [
        make_settlement("90", lat=20.0),
        make_settlement("91", lat=20.0),
        make_settlement("92", lat=0.0, lon=0.0),
    ]
    return (
        locations,
        frame(spark, "establishments", rows + rows[:50] + edge_cases),
        frame(spark, "postal_catalog", catalog),
    )


def test_outlines_contain_most_establishments_and_do_not_overlap(neighbourhoods):
    locations, directory_df, catalog_df = neighbourhoods
    rows = outlines.build_projected_outlines(directory_df, catalog_df).collect()
    assert {row.postal_code: row[1:5] for row in rows} == {
        **dict.fromkeys(range(2, 26), (True, 40, 0, 0)),
        **dict.fromkeys((90, 91), (True, 0, 0, 0)),
        **{
            1: (True, 40, 1, 0),
            777: (False, 1, 0, 0),
            1000: (False, 0, 0, 1),
            None: (False, 0, 0, 1),
        },
    }
    rings = {
        row.postal_code: np.array([complex(*vertex) for vertex in row.ring])
        for row in rows
        if row.ring
    }
    assert set(rings) == {*range(1, 26), 90, 91, 777}
    for ring in rings.values():
        assert ring[0] == ring[-1] and signed_edge_distances(ring, ring).min() > -1e-3
    for a, b in itertools.combinations(rings.values(), 2):
        assert (
            min(
                signed_edge_distances(a, b).max(axis=1).min(),
                signed_edge_distances(b, a).max(axis=1).min(),
            )
            < 1e-3
        )
    is_inside = [
        signed_edge_distances(rings[code], [complex(X + east, Y + north)]).min() >= 0
        for code, east, north in locations
    ]
    assert np.mean(is_inside) > 0.9


def test_large_rural_outline_is_clipped_only_by_neighbouring_town(spark):
    rural_points = [
        (east, north)
        for east in range(0, 20_001, 2500)
        for north in range(0, 20_001, 2500)
    ]
    rows = [
        make_establishment(key, postal="1", east=east, north=north)
        for key, (east, north) in enumerate(rural_points)
    ]
    rows += [
        make_establishment(-1, postal="1", east=400_000),
        make_establishment(-2, postal="2", east=19_000, north=19_000),
    ]
    outlines_df = outlines.build_projected_outlines(
        frame(spark, "establishments", rows), frame(spark, "postal_catalog", [])
    )
    rural, town = outlines_df.sort("postal_code").collect()
    assert (rural.n_establishments, rural.n_strays) == (81, 1)
    rural_ring, town_ring = (
        np.array([complex(*vertex) for vertex in row.ring]) for row in (rural, town)
    )
    assert (
        signed_edge_distances(
            rural_ring, [complex(X, Y), complex(X + 20_000, Y), complex(X, Y + 20_000)]
        ).min()
        > 0
    )
    assert signed_edge_distances(rural_ring, town_ring).max(axis=1).min() < 1e-3


def test_outlines_account_for_every_establishment(spark, small_tables):
    total_df = jobs.postal_area_outlines(spark, small_tables).selectExpr(
        "sum(n_establishments + n_strays + n_unplaced)"
    )
    assert collect_sorted_tuples(total_df) == [
        (Tables(spark, small_tables).directory.select("estab_id").distinct().count(),)
    ]


def test_outlines_are_closed_wkt_polygons_in_lon_lat(spark):
    directory_df = frame(spark, "establishments", [make_establishment(1)])
    (row,) = outlines.build_outlines(
        directory_df, frame(spark, "postal_catalog", [make_settlement("01000")])
    ).collect()
    pairs = row.wkt.removeprefix("POLYGON ((").removesuffix("))").split(",")
    vertices = [tuple(map(float, pair.split())) for pair in pairs]
    assert vertices[0] == vertices[-1]
    assert np.mean(vertices[1:], axis=0) == pytest.approx((LON, LAT), abs=1e-5)
    assert row.area_km2 == pytest.approx(
        math.pi * (outlines.MARGIN_M / 1000) ** 2, rel=0.02
    )
