import os
import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from gleanery.sources import versions
from gleanery.sources.change_log import ChangeLogTable
from gleanery.sources.keyed_table import KeyedTable
from tests.support import assert_rows_equal, corrupt_file, list_part_files

SCHEMA = "id bigint, version bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.fixture
def keyed(tmp_path):
    return KeyedTable(str(tmp_path), SCHEMA, ("id",), "id div 10", 64)


def test_upsert_keeps_highest_version_and_is_idempotent(spark, keyed, rows):
    keyed.upsert(rows())
    assert keyed.read(spark).isEmpty()
    for changes in [rows((1, 5), (2, 5)), rows((1, 4), (2, 6), (2, 7), (3, 1))] * 2:
        keyed.upsert(changes, keep_greatest=["version"])
    assert_rows_equal(keyed.read(spark), [(1, 5), (2, 7), (3, 1)])


def test_upsert_reads_only_affected_buckets_and_rewrites_each_once(
    spark, keyed, rows, tmp_path
):
    keyed.upsert(rows((1, 5), (2, 5), (500, 5)))
    files_by_row_count = {
        pq.read_metadata(part).num_rows: part for part in list_part_files(tmp_path)
    }
    original_bytes = files_by_row_count[1].read_bytes()
    corrupt_file(files_by_row_count[1])
    keyed.upsert(rows((1, 4)))
    files_by_row_count[1].write_bytes(original_bytes)
    (new_file,) = set(list_part_files(tmp_path)) - set(files_by_row_count.values())
    assert len(files_by_row_count) == 2 and pq.read_metadata(new_file).num_rows == 2
    assert_rows_equal(keyed.read(spark), [(1, 4), (2, 5), (500, 5)])


@pytest.mark.parametrize("stored", [[], [(1, 1), (2, 1), (500, 1)]])
def test_upsert_is_atomic_when_interrupted_after_partial_write(
    spark, keyed, rows, tmp_path, monkeypatch, stored
):
    keyed.upsert(rows(*stored))
    files_before = set(list_part_files(tmp_path))
    changes = [(2, 2), (500, 2)]

    def fail_after_partial_write(*_):
        min(set(list_part_files(tmp_path)) - files_before).unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versions, "_publish", fail_after_partial_write)
        keyed.upsert(rows(*changes))
    reopened_table = replace(keyed)
    assert_rows_equal(reopened_table.read(spark), stored)
    reopened_table.upsert(rows((3, 1)))
    assert_rows_equal(reopened_table.read(spark), [*stored, (3, 1)])
    reopened_table.upsert(rows(*changes))
    assert_rows_equal(
        reopened_table.read(spark), dict([*stored, (3, 1), *changes]).items()
    )


def test_upsert_keeps_previous_snapshot_readable_and_retains_two_versions_per_bucket(
    spark, keyed, rows, tmp_path
):
    keyed.upsert(rows((1, 0), (500, 0)))
    for version in range(4):
        snapshot_df = keyed.read(spark)
        keyed.upsert(snapshot_df.selectExpr("id", "version + 1 AS version"))
        assert_rows_equal(snapshot_df, [(1, version), (500, version)])
    assert_rows_equal(keyed.read(spark), [(1, 4), (500, 4)])
    assert len(list_part_files(tmp_path)) == 4


def test_upsert_shuffles_existing_rows_once_and_deduplicates_skewed_key_first(
    spark, keyed, rows, monkeypatch
):
    keyed.upsert(rows((1, 5), (2, 5)))
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    keyed.upsert(
        spark.range(100_000).selectExpr("1L AS id", "id AS version"),
        keep_greatest=["version"],
    )
    (plan,) = plans
    assert re.findall(r"(?<=Exchange )\w+|Union", plan) == [
        "rangepartitioning",
        "Union",
        "hashpartitioning",
    ]
    assert_rows_equal(keyed.read(spark), [(1, 99_999), (2, 5)])


def test_change_log_writes_only_batch_rows_and_compacts_periodically(
    spark, rows, tmp_path
):
    change_log = ChangeLogTable(str(tmp_path), SCHEMA, ("id",), max_changes=6)
    expected = dict.fromkeys(range(100), 0)
    assert change_log.read(spark).isEmpty()
    change_log.apply(rows(*expected.items()), 0)
    rows_written = []
    for batch_id in range(1, 21):
        files_before, expected[batch_id % 9] = set(list_part_files(tmp_path)), batch_id
        change_log.apply(
            spark.range(1, numPartitions=1).selectExpr(
                f"{batch_id % 9}L AS id", f"{batch_id}L AS version"
            ),
            batch_id,
        )
        rows_written.append(
            sum(
                pq.read_metadata(part).num_rows
                for part in set(list_part_files(tmp_path)) - files_before
            )
        )
    assert (
        rows_written == [100 if batch_id % 7 == 6 else 1 for batch_id in range(1, 21)]
        and len(list(tmp_path.iterdir())) == 8
    )
    assert_rows_equal(change_log.read(spark), expected.items())


def test_change_log_batch_requires_commit_marker_and_replay_is_idempotent(
    spark, rows, tmp_path
):
    change_log = ChangeLogTable(str(tmp_path), SCHEMA, ("id",), max_changes=1)
    change_log.apply(rows((1, 0), (2, 0)), 0)
    change_log.apply(rows((1, 1)), 1)
    (commit_marker,) = tmp_path.glob("snapshot-*/_batch")
    commit_marker.unlink()
    assert_rows_equal(change_log.read(spark), [(1, 0), (2, 0)])
    for _ in range(2):
        change_log.apply(rows((1, 1)), 1)
    assert_rows_equal(change_log.read(spark), [(1, 1), (2, 0)])
    with pytest.raises(ValueError, match="another stream"):
        change_log.apply(rows(), 0)


def test_versioned_writer_expires_only_its_own_versions_and_only_after_publishing(
    spark, tmp_path
):
    location = str(tmp_path / "report")

    def get_superseded_numbers():
        return [
            version.number
            for version in versions.list_superseded_versions(spark, location)
        ]

    with versions.new_version(spark, location) as previous_run_dir:
        spark.range(1).write.parquet(previous_run_dir)
    writer = versions.VersionedWriter(location, keep=2)
    for row_count in range(2, 6):
        with writer.next_version(spark) as version_dir:
            spark.range(row_count).write.parquet(version_dir)
    assert get_superseded_numbers() == [1, 4]
    with pytest.raises(OSError), writer.next_version(spark):
        raise OSError("the disk is full")
    assert get_superseded_numbers() == [1, 4]
    assert versions.scan_current_version(spark, location).count() == 5
    with pytest.raises(ValueError):
        versions.VersionedWriter(location, keep=0)
