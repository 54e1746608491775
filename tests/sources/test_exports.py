import pytest
from pyspark.errors import PySparkException

from gleanery.plans.taxi.queries import taxi_cleaning_audit
from gleanery.sources import exports
from gleanery.sources.csv_files import write_csv
from gleanery.sources.exports import write_parquet
from gleanery.sources.text_files import write_text
from tests.plans.test_taxi import make_trip
from tests.support import (
    assert_rows_equal,
    list_part_files,
    collect_tuples,
    read_output_lines,
)


@pytest.mark.parametrize("write", [write_csv, write_parquet, write_text])
def test_failure_on_last_row_preserves_previous_export(spark, tmp_path, write):
    write(spark.range(5), str(tmp_path))
    files_before = {part: part.read_bytes() for part in list_part_files(tmp_path)}
    with pytest.raises(PySparkException, match="a bad record"):
        write(
            spark.range(40).selectExpr(
                "if(id < 39, id, raise_error('a bad record')) AS id"
            ),
            str(tmp_path),
        )
    assert (
        files_before
        and {part: part.read_bytes() for part in list_part_files(tmp_path)}
        == files_before
    )
    write(spark.range(0), str(tmp_path))
    assert not files_before.keys() & set(list_part_files(tmp_path))


def test_export_can_overwrite_its_own_input(spark, tmp_path):
    initial_df = write_parquet(spark.range(3), str(tmp_path))
    assert_rows_equal(
        write_parquet(initial_df.selectExpr("id + 10 AS id"), str(tmp_path)),
        [(10,), (11,), (12,)],
    )


def test_overwrite_preserves_sort_order_across_files(spark, tmp_path, as_if_large):
    for row_count in (3, 500):
        write_text(
            spark.range(row_count).selectExpr("id * 7 % 500 AS id"),
            str(tmp_path),
            order=["id"],
        )
    assert len(list_part_files(tmp_path)) > 1 and read_output_lines(tmp_path) == [
        str(number) for number in range(500)
    ]


def test_initial_export_skips_checkpoint(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        exports, "checkpoint", lambda _: pytest.fail("there is nothing to protect")
    )
    assert write_parquet(spark.range(3), str(tmp_path)).count() == 3


def test_counts_observed_during_write_are_unchanged_on_overwrite(spark, land, tmp_path):
    tables = land(
        taxi_trips=[make_trip("2024-01-05 18:10"), make_trip("2024-01-05 18:10", 0)]
    )
    initial_audit = collect_tuples(taxi_cleaning_audit(spark, tables, str(tmp_path)))
    assert len(initial_audit) == 2
    assert_rows_equal(taxi_cleaning_audit(spark, tables, str(tmp_path)), initial_audit)
