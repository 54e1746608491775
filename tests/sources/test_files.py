import gzip
import json
from datetime import datetime

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from gleanery.sources import csv_files
from gleanery.sources.csv_files import (
    append_csv_history,
    scan_csv,
    scan_csv_positional,
    scan_csv_history,
    write_csv,
)
from gleanery.sources.ordered_csv import scan_ordered_csv
from gleanery.sources.parquet_files import list_months, scan_month_range, scan_or_empty
from gleanery.sources.text_files import scan_key_values, scan_text, write_text
from tests.support import (
    assert_rows_equal,
    list_part_files,
    collect_tuples,
    read_output_csv,
    read_output_lines,
)

EDGE_CASE_STRINGS = [
    "누수 🚗",
    "a\r\nb",
    "\r",
    "\n",
    " x ",
    "#x",
    '"',
    '""',
    'a\\"',
    "\\",
    "a,b",
    "\ufeffx",
    "\0",
    "null",
    "y" * 300_000,
]


def test_csv_round_trips_values_and_writes_bom_to_each_file(spark, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    schema = "first string, at timestamp_ntz, last string"
    rows = [(value, timestamp, value) for value in EDGE_CASE_STRINGS]
    write_csv(
        spark.createDataFrame([*rows, ("", None, None)], schema),
        str(tmp_path),
        bom=True,
    )
    assert_rows_equal(
        scan_csv(spark, str(tmp_path), schema, "utf-8-sig"), [*rows, (None, None, None)]
    )
    assert len(list_part_files(tmp_path)) > 1
    assert all(
        part.read_bytes().startswith(b"\xef\xbb\xbffirst,at,last\n")
        for part in list_part_files(tmp_path)
    )
    assert [row["last"] for row in read_output_csv(tmp_path)] == [
        *EDGE_CASE_STRINGS,
        "",
    ]


def test_single_file_export_overwrites_and_enforces_row_limit(
    spark, tmp_path, monkeypatch
):
    write_csv(spark.range(50), str(tmp_path))
    write_csv(spark.range(20).orderBy(desc("id")), str(tmp_path), single_file=True)
    monkeypatch.setattr(csv_files, "SINGLE_FILE_ROWS", 20)
    with pytest.raises(ValueError):
        write_csv(spark.range(21), str(tmp_path), single_file=True)
    assert read_output_lines(tmp_path) == ["id", *map(str, range(19, -1, -1))]


def test_infers_schema_of_spreadsheet_export(spark, tmp_path):
    (tmp_path / "sheet.csv").write_bytes('\ufeffname,size\r\n"a\nb",2\r\n'.encode())
    df = scan_csv(spark, str(tmp_path))
    assert (df.dtypes, collect_tuples(df)) == (
        [("name", "string"), ("size", "int")],
        [("a\nb", 2)],
    )


def test_selects_columns_by_position_from_latin_1_csv(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '"4","x","caf\xe9\r""!"" ","extra"\n"","y",""\n"n/a","z","\xa0"\n'.encode(
            "latin-1"
        )
    )
    df = scan_csv_positional(
        spark, str(tmp_path), {2: "text string", 0: "code int"}, "latin-1"
    )
    assert collect_tuples(df) == [('café\r"!" ', 4), (None, None), ("\xa0", None)]


def test_csv_history_matches_columns_by_name_and_is_append_only(spark, tmp_path):
    history_dir = tmp_path / "history"
    schema = "id bigint, title string, url string"
    assert scan_csv_history(spark, str(history_dir), schema).isEmpty()
    history_dir.mkdir()
    (history_dir / "old.csv").write_text("\ufefftitle,id\nfirst,1\n")
    for title in ("second", "third"):
        append_csv_history(
            spark.createDataFrame([("u", title)], "url string, title string"),
            str(history_dir),
        )
    (history_dir / "_temporary").mkdir()
    (history_dir / "_temporary" / "part-0.csv").write_text(
        "title\nof an interrupted write\n"
    )
    assert_rows_equal(
        scan_csv_history(spark, str(history_dir), schema),
        [(1, "first", None), (None, "second", "u"), (None, "third", "u")],
    )
    assert (history_dir / "old.csv").read_text() == "\ufefftitle,id\nfirst,1\n"


def test_records_are_numbered_in_file_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text('note,stop\n"two\nlines",9\n,3\n')
    (tmp_path / "b.csv").write_text(
        "note,stop\n" + "".join(f",{stop}\n" for stop in range(500, 0, -1))
    )
    assert_rows_equal(
        scan_ordered_csv(spark, str(tmp_path), "stop int"),
        enumerate([9, 3, *range(500, 0, -1)], 1),
    )
    assert scan_ordered_csv(spark, str(tmp_path / "missing.csv"), "stop int").isEmpty()


def test_text_is_read_from_nested_and_gzipped_files(spark, tmp_path):
    (tmp_path / "toys").mkdir()
    (tmp_path / "toys" / "a.csv.gz").write_bytes(gzip.compress(b"one\r\ntwo\n"))
    (tmp_path / "b.txt").write_text("three")
    assert_rows_equal(scan_text(spark, str(tmp_path)), [("one",), ("two",), ("three",)])


def test_sorted_text_stays_sorted_across_files(spark, tmp_path, as_if_large):
    write_text(
        spark.range(300).selectExpr("md5(string(id)) AS key", "id"),
        str(tmp_path),
        order=["key"],
    )
    assert len(list_part_files(tmp_path)) > 1 and read_output_lines(tmp_path) == sorted(
        read_output_lines(tmp_path)
    )
    assert scan_key_values(spark, str(tmp_path)).count() == 300


def test_scan_or_empty_allows_missing_path_but_raises_on_corrupt_file(spark, tmp_path):
    assert scan_or_empty(spark, str(tmp_path / "table"), "id bigint").dtypes == [
        ("id", "bigint")
    ]
    (tmp_path / "table").write_text("not Parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        scan_or_empty(spark, str(tmp_path / "table"), "id bigint").collect()


def test_scan_month_range_reads_only_files_in_range(spark, tmp_path):
    for row_count, month in enumerate(["2023-12", "2024-01", "2024-02"]):
        spark.range(row_count).write.parquet(str(tmp_path / f"t_{month}"))
    (tmp_path / "t_2023-11").write_text("not Parquet")
    df = scan_month_range(
        spark, str(tmp_path), "t_{month}", "2023-12", "2024-02", "id bigint"
    )
    assert_rows_equal(df, [(0, "2024-01"), (0, "2024-02"), (1, "2024-02")])
    with pytest.raises(FileNotFoundError, match="2024-03"):
        scan_month_range(
            spark, str(tmp_path), "t_{month}", "2024-02", "2024-03", "id bigint"
        )


@pytest.mark.parametrize(
    "start, end",
    [("2024-02", "2024-01"), ("2024-1", "2024-02"), ("2024-01", "2024-13")],
)
def test_rejects_empty_or_malformed_month_range(start, end):
    with pytest.raises(ValueError):
        list_months(start, end)


def test_csv_without_multiline_values_is_split_across_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    path = tmp_path / "large.csv"
    rows = [(number, 'é,"') for number in range(2000)]
    path.write_bytes(
        "".join(f'{number},"é,"""\n' for number, _ in rows).encode("latin-1")
    )
    with_header_df = scan_csv(
        spark, str(path), "id int, text string", "latin-1", multi_line=False
    )
    positional_df = scan_csv_positional(
        spark, str(path), {0: "id int", 1: "text string"}, "latin-1", multi_line=False
    )
    for df, expected in ((with_header_df, rows[1:]), (positional_df, rows)):
        assert_rows_equal(df, expected)
        assert df.select(spark_partition_id()).distinct().count() > 3
