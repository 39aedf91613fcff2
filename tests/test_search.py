"""Test the search rules on a dataset small enough to verify by hand."""

import csv
import json
from pathlib import Path

import pytest

from tests.builders import (
    LAT,
    LON,
    frame,
    request,
    make_settlement,
    make_establishment,
    collect_sorted_tuples,
    write_tables,
)
from tianguis.operators.staging import BROADCAST_LIMIT_SETTING
from tianguis.operators.text_match import ACCENT_INSENSITIVE, LITERAL
from tianguis.plans.maps.jobs import (
    answer_search,
    export_match_geojson,
    search_responses,
)
from tianguis.plans.maps.responses import Responses
from tianguis.plans.search import jobs, results
from tianguis.plans.search.market import MarketSearch
from tianguis.plans.search.requests import with_validation_status, create_single_request
from tianguis.sources.exports import get_current_export_path, write_csv
from tianguis.sources.tables import Tables

CATALOG = [
    make_settlement("01000"),
    make_settlement("01000", lat=19.402),
    make_settlement("53000", lat=19.45, state="15"),
    # 9.985 km from the origin on the ellipsoid, but 10.030 km on a sphere.
    make_settlement("53100", lat=19.4902, state="15"),
    # 10.010 km from the origin on the ellipsoid, but 9.995 km on a sphere.
    make_settlement("09000", lon=-99.0547),
    make_settlement("54700", lat=19.7, state="15"),
    make_settlement("44100", lat=20.67, lon=-103.35, state="14"),
    make_settlement("02000", lat=None, lon=None),
]

# All establishments use the origin's coordinates; the search locates them by postal code only.
CAFE, CYBER = "722515", "561432"
DIRECTORY = [
    make_establishment(1, "Cafe Luna", CAFE, "01000", 9),
    make_establishment(2, 'CAFE D\'ANA:\n"CENTRO"', CAFE, "53000", 15),
    make_establishment(3, "Jugos Sol", CAFE, "53100", 15),
    make_establishment(4, "Cibercafe Uno", CYBER, "01000", 9),
    make_establishment(5, "Cibercafe Dos", CYBER, "53000", 15),
    make_establishment(6, "Cibercafe Tres", CYBER, "53000", 15),
    make_establishment(7, "Cafe Norte", CAFE, "54700", 15),
    make_establishment(8, "cafe oriente", CAFE, "09000", 9),
    make_establishment(9, "Café Río", CAFE, "01000", 9),
    make_establishment(10, None, CAFE, "01000", 9),
    make_establishment(11, "Cafe Sin Punto", CAFE, "01000", 9, geometry=None),
    make_establishment(12, "Cafe Sin Codigo", CAFE, "S/N", 9),
    make_establishment(13, "Cafe Occidente", CAFE, "44100", 14),
    make_establishment(14, "Papeleria Sol", CYBER, "53000", 15),
    make_establishment(15, "Te Verde", CAFE + "0", "53000", 15),
    make_establishment(16, "Bazar", None, "53000", 15),
]

# Each case holds: (postal code, radius, term), (status, winner, votes), match IDs, competitor IDs.
CASES = {
    "whole states vote": (
        ("01000", "10", "cafe"),
        ("ok", CAFE, 5),
        [1, 1, 2],
        [3, 9, 9, 15],
    ),
    "blank radius is 10 km": (
        (" 1000", " ", "CAFE"),
        ("ok", CAFE, 5),
        [1, 1, 2],
        [3, 9, 9, 15],
    ),
    "underscore is a wildcard": (
        ("01000", "10", "caf_"),
        ("ok", CAFE, 6),
        [1, 1, 2, 9, 9],
        [3, 15],
    ),
    "radius 0 keeps the origin": (("01000", "0", "cafe"), ("ok", CAFE, 3), [1], [9]),
    "lowest code wins a tie": (
        ("01000", "10", "sol"),
        ("ok", CYBER, 1),
        [14],
        [4, 4, 5, 6],
    ),
    "competitors without a match": (
        ("01000", "10", "norte"),
        ("ok", CAFE, 1),
        [],
        [1, 1, 2, 3, 9, 9, 15],
    ),
    "a null activity cannot win": (
        ("01000", "10", "bazar"),
        ("no_match", None, 0),
        [],
        [],
    ),
    "backslash is ordinary": (("01000", "10", "a\\b"), ("no_match", None, 0), [], []),
    "unlisted code": (
        ("99999", "10", "cafe"),
        ("unknown_postal_code", None, 0),
        [],
        [],
    ),
    "code without a centroid": (
        ("02000", "10", "cafe"),
        ("unknown_postal_code", None, 0),
        [],
        [],
    ),
    "negative radius": (("01000", "-1", "cafe"), ("invalid", None, 0), [], []),
    "empty term": (("01000", "10", ""), ("invalid", None, 0), [], []),
}
REQUEST_IDS = {name: request_id for request_id, name in enumerate(CASES)}
REQUESTS = [request(REQUEST_IDS[name], *case[0]) for name, case in CASES.items()]


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("town")
    return write_tables(
        data_dir,
        establishments=DIRECTORY,
        postal_catalog=CATALOG,
        search_requests=REQUESTS,
    )


@pytest.fixture(scope="module")
def answers(spark, town):
    search = jobs.build_market_search(spark, town)
    return {
        row.request_id: row for row in search.sizes().collect()
    }, results.list_search_results(search).collect()


@pytest.mark.parametrize("name", CASES)
def test_search_returns_expected_results(answers, name):
    _, expected_outcome, match_ids, competitor_ids = CASES[name]
    summaries, result_rows = answers
    summary = summaries[REQUEST_IDS[name]]
    assert (summary.status, summary.winner, summary.votes) == expected_outcome
    assert (summary.n_matches, summary.n_competitors) == (
        len(match_ids),
        len(competitor_ids),
    )
    case_rows = [row for row in result_rows if row.request_id == REQUEST_IDS[name]]
    assert sorted(row.estab_id for row in case_rows if row.role == "match") == match_ids
    assert (
        sorted(row.estab_id for row in case_rows if row.role == "competitor")
        == competitor_ids
    )


def test_single_search_matches_batch_results(spark, town):
    assert collect_sorted_tuples(
        jobs.find_businesses(spark, town, "01000", "10", "sol"), "estab_id"
    ) == [(14,)]
    assert collect_sorted_tuples(
        jobs.find_competitors(spark, town, "01000", "0", "cafe"), "estab_id"
    ) == [(9,)]
    assert jobs.find_businesses(spark, town, "99999", "10", "cafe").count() == 0
    with pytest.raises(ValueError, match="diez"):
        jobs.find_businesses(spark, town, "01000", "diez", "cafe")


def search_matching_ids(spark, establishments, term, **options):
    requests_df = frame(spark, "search_requests", [request(1, "01000", "10", term)])
    catalog_df = frame(spark, "postal_catalog", CATALOG)
    search = MarketSearch(
        requests_df,
        catalog_df,
        frame(spark, "establishments", establishments),
        **options,
    )
    return sorted(
        row.estab_id
        for row in search.establishments("role").collect()
        if row.role == "match"
    )


def test_literal_and_accent_insensitive_matching(spark):
    assert search_matching_ids(spark, DIRECTORY, "caf_", rule=LITERAL) == []
    assert search_matching_ids(
        spark, DIRECTORY, "cafe\u0301", rule=ACCENT_INSENSITIVE
    ) == [1, 2, 9]


def test_duplicates_affect_activity_vote_unless_excluded(spark):
    with_duplicates = DIRECTORY + [DIRECTORY[3]] * 5
    assert search_matching_ids(spark, with_duplicates, "cafe") == [4, 5, 6]
    assert search_matching_ids(spark, with_duplicates, "cafe", copies_vote=False) == [
        1,
        2,
    ]


def test_search_prunes_state_partitions(spark, town, tmp_path):
    tables = Tables(spark, town)
    tables.directory.write.partitionBy("cve_ent").parquet(
        str(tmp_path / "establishments.parquet")
    )
    tables.catalog.write.parquet(str(tmp_path / "postal_catalog.parquet"))
    # Add a corrupt file for a state outside the search area, so reading it would fail the test.
    (tmp_path / "establishments.parquet" / "cve_ent=14" / "broken.parquet").write_text(
        "not Parquet"
    )
    assert collect_sorted_tuples(
        jobs.find_businesses(spark, str(tmp_path)), "estab_id"
    ) == [(1,), (1,), (2,)]


def test_search_reads_raw_source_files(spark, town, tmp_path):
    tables = Tables(spark, town)
    write_csv(tables.catalog, str(tmp_path / "postal_catalog.csv"))
    dataset_filters = {
        "09": "cve_ent = 9",
        "15_1": "cve_ent = 15 AND estab_id < 5",
        "15_2": "cve_ent = 15 AND estab_id >= 5",
    }
    for name, predicate in dataset_filters.items():
        tables.directory.filter(predicate).drop("cve_ent").write.parquet(
            str(tmp_path / "state_files" / f"{name}.parquet")
        )
    # Add a corrupt file for a state outside the search area, so reading it would fail the test.
    (tmp_path / "state_files" / "14.parquet").write_text("not Parquet")
    assert collect_sorted_tuples(
        jobs.find_competitors(spark, str(tmp_path)), "estab_id"
    ) == [(3,), (9,), (9,), (15,)]


def test_market_search_scans_establishments_without_shuffle(spark, town, capsys):
    jobs.market_search(spark, town).explain("formatted")
    plan = capsys.readouterr().out
    assert "In(cve_ent, [15,9])" in plan
    assert not any(
        token in plan
        for token in (
            "hashpartitioning",
            "Python",
            "NestedLoop",
            "Cartesian",
            "raz_social",
        )
    )


def test_single_request_catalog_lookup_avoids_nested_loop_join(spark, town, capsys):
    with_validation_status(
        create_single_request(spark, "01000", "10", "cafe"), Tables(spark, town).catalog
    ).explain()
    assert "NestedLoop" not in capsys.readouterr().out


def read_exported_documents(spark, output_dir):
    files = Path(get_current_export_path(spark, str(output_dir))).glob("part-*")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


@pytest.fixture(scope="module")
def responses(spark, town):
    return {
        row.request_id: row.asDict(recursive=True)
        for row in search_responses(spark, town).collect()
    }


@pytest.mark.parametrize("name", CASES)
def test_answer_search_matches_batch_response(spark, town, responses, tmp_path, name):
    expected = responses[REQUEST_IDS[name]]
    rows = answer_search(spark, town, *CASES[name][0], out=str(tmp_path)).collect()
    assert read_exported_documents(spark, tmp_path) == [{**expected, "request_id": 0}]
    assert {row.status for row in rows} == {expected["status"]}
    assert [row.lat for row in rows if row.section == "search"] == [
        expected["origin_lat"]
    ]
    assert sorted(row.title for row in rows if row.section == "match") == [
        marker["title"] for marker in expected["matches"]
    ]


def test_answer_search_checkpoints_twice(spark, town, monkeypatch):
    df_class, calls = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: calls.append(df) or original_checkpoint(df)
    )
    answer_search(spark, town).collect()
    assert len(calls) == 2


def test_response_fragments_avoid_collect_aggregations(spark, town, capsys):
    Responses(jobs.build_market_search(spark, town)).fragments().explain()
    assert "collect_" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "job", [search_responses, export_match_geojson, jobs.marketing_contact_lists]
)
def test_failed_commit_keeps_previous_export_and_rerun_succeeds(
    spark, town, tmp_path, stop_at_commit, job
):
    output_dir = str(tmp_path)
    n_rows = job(spark, town, output_dir).count()
    first_export_path = get_current_export_path(spark, output_dir)
    stop_at_commit(1)
    with pytest.raises(RuntimeError, match="on purpose"):
        job(spark, town, output_dir)
    assert get_current_export_path(spark, output_dir) == first_export_path
    assert (
        job(spark, town, output_dir).count() == n_rows
        and get_current_export_path(spark, output_dir) > first_export_path
    )


@pytest.mark.parametrize("limit", ["0", "1000000"], ids=["glued", "small"])
def test_responses_are_valid_json_documents(
    spark, town, responses, configure, tmp_path, limit
):
    configure(
        {
            BROADCAST_LIMIT_SETTING: limit,
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        }
    )
    search_responses(spark, town, str(tmp_path))
    records = read_exported_documents(spark, tmp_path)
    documents = {document["request_id"]: document for document in records}
    assert len(records) == len(CASES) and documents == responses

    cafe_doc = documents[REQUEST_IDS["whole states vote"]]
    assert cafe_doc["matches"][0] == {
        "lat": LAT,
        "lng": LON,
        "title": DIRECTORY[1]["nom_estab"],
        "label": "53000",
    }
    assert [marker["title"] for marker in cafe_doc["postal_markers"]] == [
        "CP 1000",
        "CP 1000",
        "CP 53000",
        "CP 53100",
    ]
    no_centroid_doc = documents[REQUEST_IDS["code without a centroid"]]
    assert no_centroid_doc["catalog_rows"] == [
        {"postal_code": 2000, "lat": None, "lng": None, "state": 9}
    ]
    invalid_doc = documents[REQUEST_IDS["empty term"]]
    assert [
        invalid_doc[name]
        for name in ("origin_lat", "catalog_rows", "matches", "postal_markers")
    ] == [None, [], [], []]


def test_contact_lists_are_written_as_csv(spark, awkward_tables, tmp_path):
    result_df = jobs.marketing_contact_lists(spark, awkward_tables, str(tmp_path))
    csv_rows = []
    for file in Path(get_current_export_path(spark, str(tmp_path))).glob("csv/*.csv"):
        with file.open(newline="") as csv_file:
            csv_rows += [
                tuple(row[name] for name in result_df.columns)
                for row in csv.DictReader(csv_file)
            ]
    expected = [
        tuple("" if value is None else str(value) for value in row)
        for row in result_df.collect()
    ]
    assert csv_rows and sorted(csv_rows) == sorted(expected)
