"""Check that the store shuffles the full directory once, to partition by state, and then only rows that may change."""

from tests.builders import frame, make_establishment, collect_sorted_tuples, update
from tests.shuffles import record_shuffles, total_bytes
from tianguis.sources.store import DirectoryStore

LONG_NAME = "Tienda" * 200
STORED_ROWS = [
    make_establishment(key, LONG_NAME, state=key % 4 + 1) for key in range(2000)
]
NAME_BYTES = len(STORED_ROWS) * len(LONG_NAME)


def test_initial_load_shuffles_records_once(spark, tmp_path):
    edge_case_rows = [
        STORED_ROWS[0],
        make_establishment(1, "Same id"),
        make_establishment(None),
        make_establishment(None),
    ]
    with record_shuffles() as shuffles:
        store = DirectoryStore(spark, str(tmp_path)).initialize(
            frame(spark, "establishments", STORED_ROWS + edge_case_rows)
        )
    assert total_bytes(shuffles) < 1.5 * NAME_BYTES
    assert [key for (key,) in collect_sorted_tuples(store.read(), "estab_id")] == [
        None,
        *sorted([1, *range(2000)]),
    ]


def test_refresh_does_not_shuffle_unchanged_records(spark, as_if_large, tmp_path):
    store = DirectoryStore(spark, str(tmp_path)).initialize(
        frame(spark, "establishments", STORED_ROWS)
    )
    updates = [
        update(1, 2, "close", 0),
        update(2, 3, "modify", 0, name="Updated", state=2),
    ]
    with record_shuffles() as shuffles:
        store.replace_states(
            frame(spark, "establishments", [make_establishment(1, "Moved", state=1)])
        )
        store.merge_updates(frame(spark, "directory_updates", updates))
    assert total_bytes(shuffles) < 0.25 * NAME_BYTES
    unchanged_rows = [
        (key, key % 4 + 1, LONG_NAME) for key in range(4, 2000) if key % 4
    ]
    assert collect_sorted_tuples(store.read(), "estab_id", "cve_ent", "nom_estab") == [
        (1, 1, "Moved"),
        (3, 2, "Updated"),
        *unchanged_rows,
    ]

    store.replace_states(
        frame(spark, "establishments", [make_establishment(1, "Renamed", state=1)])
    )
    assert collect_sorted_tuples(store.read().filter("cve_ent = 1"), "nom_estab") == [
        ("Renamed",)
    ]
