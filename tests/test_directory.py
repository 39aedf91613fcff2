"""Tests for jobs that maintain tables: written output, untouched partitions and failure recovery."""

from pathlib import Path

import pytest

from tests.builders import (
    frame,
    make_settlement,
    make_establishment,
    corrupt_parquet_files,
    collect_sorted_tuples,
    update,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql
from tianguis.crosscheck import expand_sql_references, get_job_sql
from tianguis.plans.dashboard.jobs import refresh_dashboard
from tianguis.plans.directory.jobs import directory_as_of, ingest_directory_download
from tianguis.plans.search.results import run_single_search
from tianguis.sources.published import PublishedTable
from tianguis.sources.store import DirectoryStore
from tianguis.sources.tables import Tables

STORED_ROWS = [
    make_establishment(1, state=1),
    make_establishment(1, state=1),
    make_establishment(2, state=2),
    make_establishment(3, state=2),
    make_establishment(4, state=3),
    make_establishment(5, state=4),
]
UPDATES = [
    update(1, 1, "modify", 20, name="Moved", state=2),
    update(2, 1, "modify", 10, name="Older", state=1),
    update(3, 2, "close", 10),
    update(4, 9, "open", 10, name="New", state=9),
    update(5, None, "open", 10),
    update(6, 3, "review", 10),
    update(7, 3, "modify", 10, state=None),
    {**update(8, 3, "close", 10), "changed_at": None},
]
EXPECTED_MERGED_ROWS = [
    (1, 2, "Moved"),
    (3, 2, "Tienda"),
    (4, 3, "Tienda"),
    (5, 4, "Tienda"),
    (9, 9, "New"),
]


@pytest.fixture
def store(spark, tmp_path):
    return DirectoryStore(spark, str(tmp_path)).initialize(
        frame(spark, "establishments", STORED_ROWS)
    )


def read_store_rows(store):
    return collect_sorted_tuples(store.read(), "estab_id", "cve_ent", "nom_estab")


def list_state_partitions(store):
    return [path for path in store.folders() if "cve_ent=" in path]


def get_unchanged_states(store, partitions_before):
    return {
        path.rpartition("=")[2]
        for path in list_state_partitions(store)
        if path in partitions_before
    }


@pytest.mark.parametrize("commit", [1, 2, 3, 4, 5])
def test_merge_can_be_retried_after_failure_at_any_commit(
    spark, store, stop_at_commit, commit
):
    updates_df = frame(spark, "directory_updates", UPDATES * 2)
    partitions_before = list_state_partitions(store)
    stop_at_commit(commit)
    with pytest.raises(RuntimeError, match="on purpose"):
        store.merge_updates(updates_df)
    store.merge_updates(updates_df)
    assert read_store_rows(store) == EXPECTED_MERGED_ROWS
    assert get_unchanged_states(store, partitions_before) == {"3", "4"}
    assert collect_sorted_tuples(store.quarantine.read(), "update_id", "reason") == [
        (5, "missing_establishment"),
        (6, "unknown_change_type"),
        (7, "missing_state"),
        (8, "missing_time"),
    ]


@pytest.mark.parametrize("commit", [2, 3])
def test_initial_merge_commits_state_partitions_once_across_retries(
    spark, tmp_path, stop_at_commit, commit
):
    store = DirectoryStore(spark, str(tmp_path))
    merge_args = frame(spark, "directory_updates", UPDATES * 2), frame(
        spark, "establishments", STORED_ROWS
    )
    stop_at_commit(commit)
    with pytest.raises(RuntimeError, match="on purpose"):
        store.merge_updates(*merge_args)
    for _ in range(2):
        store.merge_updates(*merge_args)
        assert (read_store_rows(store), store.quarantine.read().count()) == (
            EXPECTED_MERGED_ROWS,
            4,
        )
        assert len(list(tmp_path.glob("states/_versions/*.json"))) == 1


def test_pending_updates_are_visible_to_all_readers_with_partition_pruning(
    spark, store, tmp_path
):
    store.merge_updates(frame(spark, "directory_updates", UPDATES))
    corrupt_parquet_files(
        *(
            Path(path)
            for path in list_state_partitions(store)
            if not path.endswith("=9")
        )
    )
    late_updates = [
        update(30, 8, "open", 0, name="Waiting"),
        update(31, 1, "modify", 5, name="Too old"),
    ]
    store.add_updates(frame(spark, "directory_updates", late_updates))
    for directory_df in (store.read(), Tables(spark, str(tmp_path)).directory):
        assert collect_sorted_tuples(
            directory_df.filter("cve_ent = 9"), "nom_estab"
        ) == [("New",), ("Waiting",)]


def test_as_of_filter_is_pushed_down_to_updates_scan(
    spark, configure, tmp_path, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    directory_as_of(
        spark,
        write_tables(tmp_path, establishments=STORED_ROWS, directory_updates=UPDATES),
    ).explain()
    plan = capsys.readouterr().out
    assert "LessThanOrEqual(changed_at" in plan and "Window" not in plan


def test_stale_updates_do_not_overwrite_or_reopen_establishments(spark, store):
    store.merge_updates(frame(spark, "directory_updates", UPDATES))
    partitions_before = list_state_partitions(store)
    store.merge_updates(
        frame(
            spark,
            "directory_updates",
            [update(20, 1, "close", 15), update(21, 2, "open", 5)],
        )
    )
    assert (read_store_rows(store), list_state_partitions(store)) == (
        EXPECTED_MERGED_ROWS,
        partitions_before,
    )
    store.add_updates(
        frame(
            spark,
            "directory_updates",
            [update(22, 2, "open", 10, name="Back", state=4)],
        )
    )
    assert (read_store_rows(store), list_state_partitions(store)) == (
        sorted([*EXPECTED_MERGED_ROWS, (2, 4, "Back")]),
        partitions_before,
    )


def test_store_is_searchable_after_merge(spark, store):
    store.merge_updates(frame(spark, "directory_updates", UPDATES))
    result_df = run_single_search(
        store.read(),
        frame(spark, "postal_catalog", [make_settlement("01000")]),
        "01000",
        "1",
        "new",
        "match",
    )
    assert collect_sorted_tuples(result_df, "estab_id", "wkt") == [
        (9, "POINT (2798476.04 825424.91)")
    ]


def test_replace_states_overwrites_only_affected_partitions(
    spark, store, stop_at_commit
):
    snapshot_df = frame(
        spark,
        "establishments",
        [
            make_establishment(2, "Renamed", state=2),
            make_establishment(4, "Moved", state=2),
        ],
    )
    partitions_before = list_state_partitions(store)
    stop_at_commit(1)
    with pytest.raises(RuntimeError, match="on purpose"):
        store.replace_states(snapshot_df)
    assert store.read().count() == 5

    store.replace_states(snapshot_df)
    assert read_store_rows(store) == [
        (1, 1, "Tienda"),
        (2, 2, "Renamed"),
        (4, 2, "Moved"),
        (5, 4, "Tienda"),
    ]
    assert get_unchanged_states(store, partitions_before) == {"1", "4"}
    partitions_before = list_state_partitions(store)
    store.replace_states(snapshot_df)
    assert list_state_partitions(store) == partitions_before


def test_ingest_quarantines_invalid_lines_and_can_be_retried(
    spark, awkward_tables, tmp_path, stop_at_commit
):
    stop_at_commit(2)
    with pytest.raises(RuntimeError, match="on purpose"):
        ingest_directory_download(spark, awkward_tables, str(tmp_path))
    ingested_df = ingest_directory_download(spark, awkward_tables, str(tmp_path))
    assert_same_rows(
        ingested_df, run_sql(get_job_sql("ingest_directory_download"), awkward_tables)
    )
    partitions = PublishedTable(spark, f"{tmp_path}/establishments.parquet").folders()
    assert [path.rpartition("/")[2] for path in partitions] == [
        "cve_ent=15",
        "cve_ent=3",
    ]
    assert collect_sorted_tuples(
        Tables(spark, str(tmp_path)).directory, "estab_id"
    ) == collect_sorted_tuples(ingested_df, "estab_id")
    rejected_sql = """
        SELECT line_id, file_name, raw_line, problem AS reason
        FROM $sorted_lines WHERE problem NOT IN ('blank', 'header')
    """
    quarantined_df = PublishedTable(spark, f"{tmp_path}/rejected_lines").read()
    assert_same_rows(
        quarantined_df, run_sql(expand_sql_references(rejected_sql), awkward_tables)
    )


def test_dashboard_refresh_publishes_all_panels_after_retry(
    spark, awkward_tables, tmp_path, stop_at_commit
):
    stop_at_commit(3)
    with pytest.raises(RuntimeError, match="on purpose"):
        refresh_dashboard(spark, awkward_tables, str(tmp_path))
    panels = refresh_dashboard(spark, awkward_tables, str(tmp_path)).collect()
    assert len({panel.panel for panel in panels}) == 5
    for name, n_rows, n_establishments in panels:
        expected = run_sql(get_job_sql(name), awkward_tables)
        assert_same_rows(PublishedTable(spark, f"{tmp_path}/{name}").read(), expected)
        expected_total = (
            None
            if name == "postal_preview"
            else sum(expected["n_establishments"].to_pylist())
        )
        assert (n_rows, n_establishments) == (len(expected), expected_total)
