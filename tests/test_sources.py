import csv
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.builders import (
    make_arrow_table,
    frame,
    make_establishment,
    collect_sorted_tuples,
)
from tianguis.sources.catalog import load_catalog_csv
from tianguis.sources.download import build_directory_records, parse_lines
from tianguis.sources.download_files import read_download_files
from tianguis.sources.exports import write_csv
from tianguis.sources.files import Folder
from tianguis.sources.published import PublishedTable
from tianguis.sources.state_files import combine_state_files, read_state_files


def make_csv_edge_cases(n):
    """Generate random strings with quotes, delimiters, newlines and other CSV edge cases."""
    rng = random.Random(0)
    return [
        "".join(rng.choices('a""",, \\\n\r\té#;\'🌮', k=rng.randint(0, 6)))
        for _ in range(n)
    ]


def test_catalog_csv_preserves_special_characters(spark, tmp_path):
    names = make_csv_edge_cases(2000)
    with (tmp_path / "catalog.csv").open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(frame(spark, "postal_catalog", []).columns)
        for code, name in enumerate(names):
            writer.writerow(
                [f"{code:05d} ", name, "", "", "", "09", "ND", "", 19.4, ""]
            )
    catalog_df = load_catalog_csv(
        spark, str(tmp_path / "catalog.csv"), str(tmp_path / "typed")
    )
    assert collect_sorted_tuples(
        catalog_df,
        "postal_code",
        "d_asenta",
        "state",
        "municipality",
        "latitud",
        "longitud",
    ) == [(code, name or None, 9, None, 19.4, None) for code, name in enumerate(names)]


def test_catalog_columns_are_resolved_by_header_name(spark, tmp_path):
    header = "\ufeffLatitud,Longitud,extra,d_codigo,d_asenta,d_tipo_asenta,D_mnpio,d_estado,c_estado,c_mnpio,d_zona"
    (tmp_path / "catalog.csv").write_bytes(
        f"{header}\r\n19.4,-99.1,x,01000,a,b,c,d,09,003,Rural\r\n".encode()
    )
    catalog_df = load_catalog_csv(
        spark, str(tmp_path / "catalog.csv"), str(tmp_path / "typed")
    )
    assert collect_sorted_tuples(catalog_df) == [
        (1000, 9, 3, "a", "b", "c", "d", "Rural", 19.4, -99.1)
    ]


def test_catalog_csv_round_trip(spark, tmp_path):
    names = make_csv_edge_cases(2000)
    rows = [
        {"d_codigo": str(code), "d_asenta": name} for code, name in enumerate(names)
    ] + [{}]
    write_csv(frame(spark, "postal_catalog", rows), str(tmp_path / "csv"))
    catalog_df = load_catalog_csv(spark, str(tmp_path / "csv"), str(tmp_path / "typed"))
    expected = [
        (None, None),
        *((code, name or None) for code, name in enumerate(names)),
    ]
    assert collect_sorted_tuples(catalog_df, "postal_code", "d_asenta") == expected


def test_export_does_not_overwrite_existing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_csv(spark.range(1), str(tmp_path))


def parse_download_lines(spark, lines):
    rows = [
        {"line_id": line_id, "file_name": "09.csv", "raw_line": line}
        for line_id, line in enumerate(lines)
    ]
    return parse_lines(frame(spark, "directory_download", rows))


def test_download_fields_are_unquoted_losslessly(spark):
    names = [*make_csv_edge_cases(3000), '"' * 3000, "x" * 100_000]

    def encode_field(text):
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set('",\r\n') or len(text) % 2
            else text
        )

    lines = [
        f"{key},,{encode_field(name)},{encode_field(name[::-1])},,,,,9,,,,,{encode_field(name)}"
        for key, name in enumerate(names)
    ]
    assert collect_sorted_tuples(
        build_directory_records(parse_download_lines(spark, lines)),
        "estab_id",
        "nom_estab",
        "raz_social",
        "fecha_alta",
    ) == [
        (key, name or None, name[::-1] or None, name or None)
        for key, name in enumerate(names)
    ]


def test_download_lines_report_first_validation_error(spark):
    expected = {
        None: "blank",
        "  ": "blank",
        "\ufeffestab_id,clee": "header",
        "x,,,,,,,,99,,,,": "malformed",
        "1,,,,,,,,9,,,,,,": "malformed",
        '1,,"LA "PIÑA",,,,,,9,,,,,': "malformed",
        '1,,5" NAILS,,,,,,9,,,,,': "malformed",
        "1,,two\nlines,,,,,,9,,,,,": "malformed",
        '1,,"two\nlines",,,,,,9,,,,,': None,
        "1.00E+10,,,,,,,,99,,,,,": "bad_id",
        " 1,,,,,,,,9,,,,,": "bad_id",
        "1,,,,,,,,33,,,,,": "bad_state",
        "1,,,,,,,,,,,,,": "bad_state",
        '"1",,,,,,,, 09,,,,,': None,
    }
    assert (
        dict(
            parse_download_lines(spark, expected)
            .select("raw_line", "problem")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize("block_bytes", ["128m", "61"])
def test_line_numbers_are_independent_of_input_splits(
    spark, configure, tmp_path, block_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    (tmp_path / "15 1.csv").write_bytes(
        "".join(f"line {number}\r\n" for number in range(1, 101)).encode()
    )
    (tmp_path / "03%2Fa.csv").write_bytes('\ufeffñ\n\n"a\rb"'.encode())
    expected = [
        ("03/a.csv", number, text)
        for number, text in enumerate(["ñ", "", '"a', 'b"'], 1)
    ]
    expected += [("15 1.csv", number, f"line {number}") for number in range(1, 101)]
    assert collect_sorted_tuples(read_download_files(spark, str(tmp_path))) == [
        (i, *line) for i, line in enumerate(expected, 1)
    ]


def test_state_is_inferred_from_file_name(spark, tmp_path):
    datasets = {
        "09": [
            make_establishment(1),
            make_establishment(1),
            make_establishment(2, geometry=None),
        ],
        "15_1": [make_establishment(3, state=15)],
        "15_2": [make_establishment(4, state=15)],
    }
    root = tmp_path / "2024.parquet"
    for name, rows in datasets.items():
        frame(spark, "establishments", rows).drop("cve_ent").write.parquet(
            str(root / f"{name}.parquet")
        )
    datasets["01"] = [make_establishment(5, state=1)]
    pq.write_table(
        make_arrow_table("establishments", datasets["01"]).drop_columns("cve_ent"),
        root / "01.parquet",
    )

    expected_df = frame(
        spark, "establishments", [row for rows in datasets.values() for row in rows]
    )
    assert collect_sorted_tuples(
        read_state_files(spark, str(root))
    ) == collect_sorted_tuples(expected_df)
    filtered_df = read_state_files(spark, str(root), [15, 20])
    assert collect_sorted_tuples(filtered_df, "estab_id", "cve_ent") == [
        (3, 15),
        (4, 15),
    ]
    assert all("/15_" in file for file in filtered_df.inputFiles())
    assert read_state_files(spark, str(root), []).count() == 0
    totals_df = combine_state_files(spark, str(root), str(tmp_path / "combined"))
    assert collect_sorted_tuples(totals_df) == [
        (1, 1, 1, 1, 5, 5),
        (9, 3, 2, 2, 1, 2),
        (15, 2, 2, 2, 3, 4),
    ]


@pytest.fixture
def table(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "table"), partition_by="part")
    table.write(
        spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "part int, value string"),
        edition=1,
    )
    return table


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(table):
    snapshot_df = table.read()
    folders = table.folders()
    table.replace(
        {1, 2}, snapshot_df.filter("part = 1").withColumn("value", F.lit("new"))
    )
    assert collect_sorted_tuples(table.read()) == [(1, "new"), (3, "c")]
    assert folders[2] in table.folders()
    assert collect_sorted_tuples(snapshot_df) == [(1, "a"), (2, "b"), (3, "c")]


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="stopped"):
        table.write(
            table.read().withColumn(
                "value", F.raise_error(F.lit("stopped")).cast("string")
            ),
            edition=2,
        )
    assert (table.read().count(), table.notes()) == (3, {"edition": 1})


def test_append_new_is_idempotent(spark, table):
    for _ in range(2):
        table.append_new(
            spark.createDataFrame([(3, "c"), (1, "d")], "part int, value string"),
            "value",
        )
    assert collect_sorted_tuples(table.read(), "value") == [
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]


def test_conflicting_commit_of_same_version_is_rejected(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        PublishedTable(spark, str(tmp_path)).read()


def test_publishing_over_unrelated_files_raises(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(FileExistsError):
        PublishedTable(spark, str(tmp_path / "plain")).write(spark.range(1))
