"""Test failure recovery by stopping each streaming job at every commit of its second micro-batch and resuming it."""

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    timestamp_at,
    make_log_entry,
    frame,
    request,
    make_settlement,
    make_establishment,
    corrupt_parquet_files,
    collect_sorted_tuples,
    update,
    write_parquet_file,
)
from tianguis.plans.search.market import MarketSearch
from tianguis.sources.published import PublishedTable
from tianguis.streaming import updates
from tianguis.streaming.searches import HourlyDemand, SearchAnswers, SearchSessions
from tianguis.streaming.updates import CompetitorAlerts, DirectoryUpserts, MarketCounts

# Tables are partitioned by week; the next week starts this many minutes after the tests' base timestamp.
NEXT_WEEK_START_MINUTE = 4 * 24 * 60
MINUTES_PER_WEEK = 7 * 24 * 60


@pytest.fixture
def directory(spark):
    rows = [
        make_establishment(1, "Cafe Uno", "720515"),
        make_establishment(2, "Jugos", "720515"),
        make_establishment(3, state=15),
        make_establishment(3, state=15),
    ]
    return frame(spark, "establishments", rows)


@pytest.fixture
def catalog(spark):
    return frame(spark, "postal_catalog", [make_settlement("01000")])


@pytest.fixture
def stop_and_resume(tmp_path, stop_at_commit):
    def run(make_job, table_name, batches, commit):
        source_dir = tmp_path / "feed"
        output_dir = str(tmp_path / "out")

        def write_batch(index):
            write_parquet_file(
                source_dir / f"{index}.parquet", table_name, batches[index]
            )
            os.utime(source_dir / f"{index}.parquet", (index + 1, index + 1))

        write_batch(0)
        initial_df = make_job(output_dir).catch_up(str(source_dir))
        for index in range(1, len(batches)):
            write_batch(index)
        stop_at_commit(commit)
        with pytest.raises(StreamingQueryException, match="on purpose"):
            make_job(output_dir).catch_up(str(source_dir), files_per_batch=1)
        return initial_df, make_job(output_dir).catch_up(
            str(source_dir), files_per_batch=1
        )

    return run


@pytest.mark.parametrize("commit", [1, 2])
def test_search_answers_recover_after_failure(
    directory, catalog, stop_and_resume, commit
):
    batches = [
        [make_log_entry(1, 0), make_log_entry(1, 0), make_log_entry(2, 0, "/")],
        [make_log_entry(1, 0), make_log_entry(3, -9999, "/get_actividades/1000/1/%")],
    ]
    make_job = partial(SearchAnswers, directory, catalog)
    initial_df, final_df = stop_and_resume(make_job, "search_log", batches, commit)
    assert collect_sorted_tuples(initial_df) == [(1, "ok", "720515", 1, 1, 1, 1)]
    assert collect_sorted_tuples(final_df) == [
        *collect_sorted_tuples(initial_df),
        (3, "ok", "720515", 2, 1, 2, 0),
    ]


def test_cached_terms_do_not_rescan_directory(spark, directory, catalog, tmp_path):
    def make_search_log(first_id, radius):
        paths = (f"/get_actividades/01000/{radius}/{term}" for term in ("cafe", "zzz"))
        return frame(
            spark,
            "search_log",
            [
                make_log_entry(log_id, 0, path)
                for log_id, path in enumerate(paths, first_id)
            ],
        )

    SearchAnswers(directory, catalog, str(tmp_path)).handle(make_search_log(1, 10), 0)
    unreadable_df = directory.filter(
        F.raise_error(F.lit("the directory was read")).isNull()
    )
    job = SearchAnswers(unreadable_df, catalog, str(tmp_path))
    job.handle(make_search_log(3, 5), 1)
    assert collect_sorted_tuples(job.read(), "log_id", "status") == [
        (1, "ok"),
        (2, "no_match"),
        (3, "ok"),
        (4, "no_match"),
    ]


def test_new_terms_scan_only_state_partitions_of_valid_searches(
    spark, directory, catalog, tmp_path
):
    directory.write.partitionBy("cve_ent").parquet(str(tmp_path / "directory"))
    job = SearchAnswers(
        spark.read.parquet(str(tmp_path / "directory")), catalog, str(tmp_path / "out")
    )
    corrupt_parquet_files(tmp_path / "directory" / "cve_ent=15")
    job.handle(frame(spark, "search_log", [make_log_entry(1, 0)]), 0)
    corrupt_parquet_files(tmp_path / "directory")
    job.handle(
        frame(
            spark,
            "search_log",
            [make_log_entry(2, 0, "/get_actividades/01000/-1/jugo")],
        ),
        1,
    )
    assert collect_sorted_tuples(job.read(), "log_id", "status") == [
        (1, "ok"),
        (2, "invalid"),
    ]


@pytest.mark.parametrize("rollup", [HourlyDemand, SearchSessions])
def test_late_event_does_not_rewrite_other_week_partitions(
    spark, catalog, tmp_path, rollup
):
    job = rollup(catalog if rollup is HourlyDemand else spark, str(tmp_path))
    job.handle(
        frame(
            spark,
            "search_log",
            [make_log_entry(week, week * MINUTES_PER_WEEK) for week in range(5)],
        ),
        0,
    )
    tables = [
        PublishedTable(spark, str(tmp_path / name)) for name in ("details", "summary")
    ]
    folders_before = [table.folders() for table in tables]
    job.handle(frame(spark, "search_log", [make_log_entry(9, MINUTES_PER_WEEK + 5)]), 1)
    assert [
        len({*old_folders} & {*table.folders()})
        for old_folders, table in zip(folders_before, tables)
    ] == [4, 4]
    assert collect_sorted_tuples(job.read(), "n_searches") == [
        (1,),
        (1,),
        (1,),
        (1,),
        (2,),
    ]


def test_late_event_merges_into_multi_week_session(spark, tmp_path):
    job = SearchSessions(spark, str(tmp_path))
    job.handle(
        frame(spark, "search_log", [make_log_entry(n, 28 * n) for n in range(1080)]), 0
    )
    job.handle(frame(spark, "search_log", [make_log_entry(-1, 7)]), 1)
    job.handle(frame(spark, "search_log", [make_log_entry(-2, -29)]), 2)
    assert collect_sorted_tuples(job.read(), "first_at", "last_at", "n_calls") == [
        (timestamp_at(-29), timestamp_at(3 * MINUTES_PER_WEEK - 28), 1082)
    ]


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_hourly_demand_recovers_after_failure(catalog, stop_and_resume, commit):
    # The third hour of this day falls in a daylight saving time gap in the session time zone.
    batches = [
        [
            make_log_entry(1, 125),
            make_log_entry(2, 130, delay=60),
            make_log_entry(3, NEXT_WEEK_START_MINUTE),
        ],
        [
            make_log_entry(1, 125),
            make_log_entry(4, 179, delay=61),
            make_log_entry(5, 150),
            make_log_entry(6, 10, "/get_actividades/777/1/x"),
        ],
        [make_log_entry(4, 179, delay=61)],
    ]
    initial_df, final_df = stop_and_resume(
        partial(HourlyDemand, catalog), "search_log", batches, commit
    )
    assert collect_sorted_tuples(initial_df) == [
        (timestamp_at(120), 9, 2, 1, 0),
        (timestamp_at(NEXT_WEEK_START_MINUTE), 9, 1, 1, 0),
    ]
    assert collect_sorted_tuples(final_df) == [
        (timestamp_at(0), None, 1, 1, 0),
        (timestamp_at(120), 9, 3, 1, 1),
        (timestamp_at(NEXT_WEEK_START_MINUTE), 9, 1, 1, 0),
    ]


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_late_event_merges_sessions_across_week_boundary(
    spark, stop_and_resume, commit
):
    batches = [
        [
            make_log_entry(1, NEXT_WEEK_START_MINUTE - 10),
            make_log_entry(2, NEXT_WEEK_START_MINUTE + 20, "/"),
            make_log_entry(3, 0),
            make_log_entry(4, NEXT_WEEK_START_MINUTE, visitor=2),
        ],
        [
            make_log_entry(1, NEXT_WEEK_START_MINUTE - 10),
            make_log_entry(5, NEXT_WEEK_START_MINUTE + 15, "/get_actividades/1/1/CAFE"),
        ],
        [
            make_log_entry(6, NEXT_WEEK_START_MINUTE + 49, "/get_actividades/1/1/te"),
            make_log_entry(7, NEXT_WEEK_START_MINUTE + 50, visitor=None),
        ],
    ]
    initial_df, final_df = stop_and_resume(
        partial(SearchSessions, spark), "search_log", batches, commit
    )
    assert initial_df.count() == 4
    assert collect_sorted_tuples(final_df) == [
        (1, timestamp_at(0), timestamp_at(0), 1, 1, 1),
        (
            1,
            timestamp_at(NEXT_WEEK_START_MINUTE - 10),
            timestamp_at(NEXT_WEEK_START_MINUTE + 49),
            4,
            3,
            2,
        ),
        (
            2,
            timestamp_at(NEXT_WEEK_START_MINUTE),
            timestamp_at(NEXT_WEEK_START_MINUTE),
            1,
            1,
            1,
        ),
    ]


UPDATE_BATCHES = [
    [
        update(1, 1, "close", 50),
        update(2, 2, "modify", 10, state=15),
        update(3, None, "open", 0),
    ],
    [
        update(4, 1, "open", 40, name="Cafe Dos", activity="720515"),
        update(3, None, "open", 0),
        update(5, 3, "close", 0),
    ],
    [
        update(6, 2, "modify", 20, activity="720111"),
        update(7, 8, "open", 0, name="Té", activity="7205150"),
    ],
]


@pytest.mark.parametrize(
    ("commit", "fold_share"), [(1, 0), (3, 0), (4, 0), (5, 0), (2, 100)]
)
def test_upserts_recover_after_failure(directory, stop_and_resume, commit, fold_share):
    jobs = []

    def make_job(output_dir):
        jobs.append(DirectoryUpserts(directory, output_dir, fold_share))
        return jobs[-1]

    initial_df, final_df = stop_and_resume(
        make_job, "directory_updates", UPDATE_BATCHES, commit
    )
    assert collect_sorted_tuples(
        initial_df, "estab_id", "cve_ent", "last_update_id"
    ) == [(2, 15, 2), (3, 15, None)]
    assert collect_sorted_tuples(final_df, "estab_id", "cve_ent", "last_update_id") == [
        (2, 9, 6),
        (8, 9, 7),
    ]
    assert collect_sorted_tuples(jobs[-1].store.quarantine.read(), "update_id") == [
        (3,)
    ]
    assert jobs[-1].store.n_waiting == 0


@pytest.mark.parametrize("commit", [1, 2])
def test_market_counts_recover_after_failure(directory, stop_and_resume, commit):
    initial_df, final_df = stop_and_resume(
        partial(MarketCounts, directory), "directory_updates", UPDATE_BATCHES, commit
    )
    assert collect_sorted_tuples(initial_df) == [
        (9, "72", 2, 0, 0, 2),
        (15, "46", 1, 2, 1, 0),
    ]
    assert collect_sorted_tuples(final_df) == [
        (9, "72", 2, 2, 1, 1),
        (15, "46", 1, 0, 0, 1),
    ]


def test_market_counts_read_and_compact_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(updates, "FOLDERS_PER_PART", 2)
    frame(
        spark, "establishments", [make_establishment(key) for key in range(40)]
    ).write.parquet(str(tmp_path / "directory"))
    job = MarketCounts(
        spark.read.parquet(str(tmp_path / "directory")), str(tmp_path), ids_per_part=10
    )
    history_table = PublishedTable(spark, str(tmp_path / "stories"))
    affected_partitions = [history_table.read().filter("estab_id = 7").first().part]
    corrupt_parquet_files(
        tmp_path / "directory",
        *map(
            Path,
            {*history_table.folders()} - {*history_table.folders(affected_partitions)},
        ),
    )
    for batch_id, (minute, state) in enumerate([(10, 1), (30, 2), (20, 3)]):
        job.handle(
            frame(
                spark,
                "directory_updates",
                [update(batch_id, 7, "modify", minute, state=state)],
            ),
            batch_id,
        )
    assert collect_sorted_tuples(job.read()) == [
        (2, "46", 0, 1, 1, 0),
        (9, "46", 40, 39, 0, 1),
    ]
    assert len(history_table.folders(affected_partitions)) == 2


def test_competitor_alerts_recover_after_failure(
    spark, directory, catalog, stop_and_resume
):
    requests_df = frame(
        spark,
        "search_requests",
        [request(1, "01000", "5", "cafe"), request(2, "01000", "5", "zzz")],
    )
    search = MarketSearch(requests_df, catalog, directory)
    initial_df, final_df = stop_and_resume(
        partial(CompetitorAlerts, search), "directory_updates", UPDATE_BATCHES * 2, 1
    )
    assert collect_sorted_tuples(initial_df) == []
    assert collect_sorted_tuples(final_df) == [
        (1, 4, 1, "match", "Cafe Dos", timestamp_at(40)),
        (1, 7, 8, "competitor", "Té", timestamp_at(0)),
    ]


def test_running_query_processes_new_files(spark, tmp_path):
    write_parquet_file(
        tmp_path / "feed" / "0.parquet", "search_log", [make_log_entry(1, 0)]
    )
    write_parquet_file(tmp_path / "1.parquet", "search_log", [make_log_entry(2, 5)])
    job = SearchSessions(spark, str(tmp_path / "out"))
    query = job.start(str(tmp_path / "feed"), every="1 second")
    try:
        query.processAllAvailable()
        assert collect_sorted_tuples(job.read(), "n_calls") == [(1,)]
        (tmp_path / "1.parquet").rename(tmp_path / "feed" / "1.parquet")
        # The first call may return after a file listing that started before the new file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_sorted_tuples(job.read(), "n_calls") == [(2,)]
    finally:
        query.stop()
