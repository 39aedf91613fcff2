import math
import random
import struct
from urllib.parse import unquote_to_bytes

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import vincenty_km
from tests.builders import make_wkb_point
from tianguis.functions.geometry import to_wkb, to_wkt
from tianguis.functions.lambert import NATIONAL_PROJECTION, LambertConic
from tianguis.functions.text import (
    parse_code,
    parse_number,
    fold_case_and_accents,
    percent_decode,
    words,
)
from tianguis.operators.points import with_distance, with_point, with_text_point

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
coordinates = st.floats(-1e8, 1e8)

SNYDER_EXAMPLE_PROJECTION = LambertConic(
    6378206.4, 1 - math.sqrt(1 - 0.00676866), parallels=(33, 45), origin=(23, -96)
)


def apply_to_texts(spark, function, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", function("text")).collect())


def test_parse_code_accepts_only_one_to_nine_ascii_digits(spark):
    invalid = dict.fromkeys(
        ["S/N", "1000.0", "+1", "-1", "1 0", "1234567890", "１", "1\n", "\t1", "", None]
    )
    expected = {
        "01000": 1000,
        " 1000 ": 1000,
        "0": 0,
        "999999999": 999999999,
        **invalid,
    }
    assert apply_to_texts(spark, parse_code, expected) == expected


def test_parse_number_accepts_only_plain_decimals(spark):
    invalid = dict.fromkeys(
        ["7,5", "NaN", "Infinity", "1e3", ".5", "5.", "+5", "5d", "", None]
    )
    expected = {"2.5": 2.5, " -1 ": -1.0, "007": 7.0, **invalid}
    assert apply_to_texts(spark, parse_number, expected) == expected


def test_text_normalization_and_tokenization(spark):
    expected = {
        "Café": "CAFE",
        "Cafe\u0301": "CAFE",
        "cigüeña": "CIGUENA",
        "straße": "STRASSE",
        "à": "À",
        None: None,
    }
    assert apply_to_texts(spark, fold_case_and_accents, expected) == expected
    assert apply_to_texts(spark, words, ["D'Ana 24h, ¡Ñu!"]) == {
        "D'Ana 24h, ¡Ñu!": ["D", "ANA", "24H", "NU"]
    }


def test_percent_decode_matches_standard_library(spark):
    def reference_decode(text):
        try:
            return unquote_to_bytes(text).decode()
        except UnicodeDecodeError:
            return None

    rng = random.Random(0)
    fragments = "% + a é \ufffd 🌮 2 5 %25 %2f %C3 %a9 %EF %BF %BD %ef%bf%bd %F0%9F %8C%AE %ED%A0%80 %C0%AF %00 %-1".split()
    texts = {"".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in range(5000)}
    assert apply_to_texts(spark, percent_decode, texts) == {
        text: reference_decode(text) for text in texts
    }


def compute_distances(spark, pairs):
    df = spark.createDataFrame(
        pairs, "lat1 double, lon1 double, lat2 double, lon2 double"
    )
    return [
        row.distance_km
        for row in with_distance(df, ("lat1", "lon1"), ("lat2", "lon2")).collect()
    ]


def test_distance_from_flinders_peak_to_buninyong_matches_published_value(spark):
    endpoints = (-(37 + 57 / 60 + 3.72030 / 3600), 144 + 25 / 60 + 29.52440 / 3600)
    endpoints += (-(37 + 39 / 60 + 10.15610 / 3600), 143 + 55 / 60 + 35.38390 / 3600)
    assert compute_distances(spark, [endpoints]) == [pytest.approx(54.972271, abs=1e-6)]


@pytest.mark.parametrize(
    ("degrees", "error"), [(0.2, 1e-9), (1, 1e-8), (19, 1e-6), (80, 2e-5)]
)
def test_distance_matches_vincenty_within_tolerance(spark, degrees, error):
    rng = random.Random(degrees)
    starts = [(rng.uniform(-89, 89), rng.uniform(-100, 100)) for _ in range(2000)]
    pairs = [
        (*start, *(angle + rng.uniform(-degrees, degrees) for angle in start))
        for start in starts
    ]
    pairs = [pair for pair in pairs if abs(pair[2]) <= 90]
    assert compute_distances(spark, pairs) == pytest.approx(
        [vincenty_km(*pair) for pair in pairs], rel=error
    )


def test_distance_handles_antipodal_identical_and_invalid_points(spark):
    antipodal_pairs = [
        (lat, 10.0, -lat, -170.0) for lat in (0.0, 12.3, 45.0, 67.8, 90.0)
    ]
    assert compute_distances(spark, antipodal_pairs) == pytest.approx(
        [20003.93] * 5, rel=0.002
    )
    edge_cases = [
        (19.4, -99.15, 19.4, -99.15),
        (91.0, 0.0, 0.0, 0.0),
        (None, 0.0, 0.0, 0.0),
        (0.0, 0.0, math.nan, 0.0),
    ]
    assert compute_distances(spark, edge_cases) == [0.0, None, None, None]


@pytest.mark.parametrize(
    ("plane", "degrees", "metres"),
    [
        (SNYDER_EXAMPLE_PROJECTION, (35, -75), (1894410.9, 1564649.5)),
        (NATIONAL_PROJECTION, (12, -102), (2500000, 0)),
        (NATIONAL_PROJECTION, (19.4, -99.15), (2798476.0422, 825424.9133)),
        (NATIONAL_PROJECTION, (32.5, -117), (1082993.3087, 2344558.8565)),
    ],
)
def test_projection_of_known_points(spark, plane, degrees, metres):
    x, y = plane.to_plane(*(F.lit(float(value)) for value in degrees))
    row = spark.range(1).select(x, y, *plane.to_degrees(x, y)).first()
    assert row[:2] == pytest.approx(metres, abs=0.1)
    assert row[2:] == pytest.approx(degrees, abs=1e-9)


@few_examples
@given(st.lists(st.tuples(coordinates, coordinates), min_size=50, max_size=200))
def test_wkb_encoding_and_decoding_are_lossless(spark, points):
    rows = [
        (x, y, make_wkb_point(x, y, little_endian))
        for x, y in points
        for little_endian in (True, False)
    ]
    decoded_df = with_point(
        spark.createDataFrame(rows, "a double, b double, geometry binary")
    )
    for row in decoded_df.withColumn(
        "encoded", to_wkb(F.col("a"), F.col("b"))
    ).collect():
        assert (row.x, row.y) == (row.a, row.b)
        assert struct.unpack(">BIdd", row.encoded) == (0, 1, row.a, row.b)


def test_invalid_wkb_points_decode_to_null(spark):
    line_string = struct.pack("<BIdd", 1, 2, 1, 1)
    geometries = [
        None,
        b"",
        make_wkb_point(1, 1)[:20],
        make_wkb_point(1, 1) + b"\0",
        line_string,
    ]
    geometries += [
        make_wkb_point(math.nan, 1),
        make_wkb_point(1, -math.inf),
        make_wkb_point(1, 1e9),
    ]
    decoded_df = with_point(
        spark.createDataFrame([(wkb,) for wkb in geometries], "geometry binary")
    )
    assert {(row.x, row.y) for row in decoded_df.collect()} == {(None, None)}


def test_wkt_rounding_matches_printf(spark):
    rng = random.Random(0)
    points = [
        (round(rng.uniform(-1e8, 1e8), 3), round(rng.uniform(1, 4e6), 3))
        for _ in range(3000)
    ]
    points += [(0.0, 1e8), (0.999, -0.5), (12345678.9, -99.996)]
    wkt_df = spark.createDataFrame(points, "x double, y double").select(
        to_wkt(F.col("x"), F.col("y"))
    )
    assert [row[0] for row in wkt_df.collect()] == [
        f"POINT ({x:.2f} {y:.2f})" for x, y in points
    ]


def test_wkt_points_are_parsed_strictly(spark):
    invalid = [
        "POINT EMPTY",
        "POINT (1, 2)",
        "POINT (1 2 3)",
        "POINT (1 2",
        "MULTIPOINT ((1 2))",
        "POINT (1e9 2)",
    ]
    expected = {"POINT (1.5 -2)": (1.5, -2.0), " point( +2.5E+06  8e5 ) ": (2.5e6, 8e5)}
    expected |= dict.fromkeys(
        [*invalid, "POINT\t(1 2)", "POINT (1 2)\n", "", None], (None, None)
    )
    parsed_df = with_text_point(
        spark.createDataFrame([(text,) for text in expected], "geometry_wkt string")
    )
    assert {row.geometry_wkt: (row.x, row.y) for row in parsed_df.collect()} == expected
