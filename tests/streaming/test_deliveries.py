import os
from dataclasses import replace
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from gleanery.streaming import deliveries
from gleanery.streaming.deliveries import ParquetSource, deliver
from gleanery.streaming.inbox import await_queries
from tests.support import assert_rows_equal, corrupt_file, list_part_files


class LandingHarness:
    """Manage a Parquet source table of IDs and the streaming inbox it is delivered to."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder / "a table"
        self.inbox = str(folder / "inbox")
        self.source = ParquetSource(str(self.folder), "id bigint")
        self._clock = count(1_700_000_000)
        self.folder.mkdir()

    def write(self, name, ids):
        path = self.folder / name
        path.parent.mkdir(exist_ok=True)
        pq.write_table(pa.table({"id": pa.array(ids, pa.int64())}), path)
        os.utime(path, (next(self._clock),) * 2)
        return path

    def deliver(self):
        """Run a delivery and return all IDs in the inbox, sorted."""
        deliver(self.spark, self.source, self.inbox)
        return sorted(
            row_id
            for part in list_part_files(self.inbox)
            for row_id in pq.read_table(part)["id"].to_pylist()
        )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingHarness(spark, tmp_path)


def test_delivers_rows_exactly_once_in_requested_number_of_batches(
    spark, landing, tmp_path
):
    batch_sizes = []
    for file_index in range(2):
        landing.write(
            f"{file_index}.parquet", range(45 * file_index, 45 * file_index + 45)
        )
    for _ in range(2):
        batch_config = deliver(spark, landing.source, landing.inbox, batches=3)
        stream_df = batch_config.read(spark, landing.inbox, "id bigint")
        writer = stream_df.writeStream.foreachBatch(
            lambda df, _: batch_sizes.append(df.count())
        )
        await_queries([batch_config.start(spark, writer, str(tmp_path / "checkpoint"))])
    assert batch_sizes == [30, 30, 30]


@pytest.mark.parametrize("id_column", [None, "id"])
def test_incremental_delivery_reads_only_new_file_without_shuffle(
    landing, monkeypatch, id_column
):
    landing.source = replace(landing.source, id_column=id_column)
    source_files = [
        landing.write(f"{number}.parquet", [number]) for number in range(40)
    ]
    assert landing.deliver() == list(range(40))
    inbox_files = list_part_files(landing.inbox)
    plans = {}
    original_write = DataFrameWriter.parquet
    for path in source_files + inbox_files:
        corrupt_file(path)

    def spy_write(writer, path, **options):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    deliver(landing.spark, landing.source, landing.inbox)
    assert not plans
    landing.write("new [1] {a,b} 100%.parquet", [40])
    deliver(landing.spark, landing.source, landing.inbox)
    (new_file,) = set(list_part_files(landing.inbox)) - set(inbox_files)
    assert pq.read_table(new_file)["id"].to_pylist() == [40]
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans.values())


@pytest.mark.parametrize("id_column", [None, "id"])
def test_rewritten_or_compacted_files_deliver_only_new_rows(landing, id_column):
    landing.source = replace(landing.source, id_column=id_column)
    files = {
        name: landing.write(name, ids)
        for name, ids in {"a": [1], "b": [2], "untouched": [3]}.items()
    }
    landing.deliver()
    corrupt_file(files["untouched"])
    landing.write("a", [1, 4])
    assert landing.deliver() == [1, 2, 3, 4]
    files["a"].unlink()
    files["b"].unlink()
    assert landing.deliver() == [1, 2, 3, 4]
    landing.write("compacted", [1, 2, 4, 5])
    assert landing.deliver() == [1, 2, 3, 4, 5]


def test_preserves_duplicate_counts_without_id_column(landing):
    first_file = landing.write("first", [7, 7])
    second_file = landing.write("second", [7])
    assert landing.deliver() == [7] * 3
    landing.write("first", [7] * 3)
    assert landing.deliver() == [7] * 4
    first_file.unlink()
    second_file.unlink()
    landing.write("left", [7, 7])
    landing.write("right", [7, 7])
    assert landing.deliver() == [7] * 4
    landing.write("left", [7] * 4)
    assert landing.deliver() == [7] * 6


def test_rows_differing_only_in_null_position_are_distinct(spark, tmp_path):
    source = ParquetSource(str(tmp_path / "table.parquet"), "a bigint, b bigint")
    inbox = str(tmp_path / "inbox")
    for rows in ([(1, None), (2, 2)], [(None, 1), (2, 2), (3, 3)]):
        pq.write_table(pa.table(dict(zip("ab", zip(*rows)))), source.path)
        deliver(spark, source, inbox)
    delivered_df = spark.read.schema(source.schema).parquet(
        inbox, recursiveFileLookup=True
    )
    assert_rows_equal(delivered_df, [(1, None), (None, 1), (2, 2), (3, 3)])


@pytest.mark.parametrize("earlier_deliveries", [0, 1])
def test_interrupted_delivery_is_recovered_on_next_run(landing, earlier_deliveries):
    for _ in range(earlier_deliveries):
        landing.write("earlier", [5])
        landing.deliver()
    files_before = list_part_files(landing.folder.parent)
    landing.write("interrupted", [5, 5, 6, 7])
    landing.deliver()
    _, inbox_file, ledger_file = (
        part
        for part in list_part_files(landing.folder.parent)
        if part not in files_before
    )
    inbox_file.unlink()
    ledger_file.with_name("_batch").unlink()
    landing.write("later", [5])
    assert (
        landing.deliver()
        == landing.deliver()
        == [5] * (3 + earlier_deliveries) + [6, 7]
    )


def test_source_filter_can_reference_partition_column(landing):
    landing.source = ParquetSource(
        str(landing.folder), "site string, id bigint", "id", "site = 'wanted'"
    )
    landing.write("site=other/a", [1])
    assert landing.deliver() == []
    landing.write("site=wanted/a", [2])
    landing.write("site=other/a", [1, 3])
    assert landing.deliver() == [2]


def test_ledger_compaction_bounds_file_count_and_retains_history(landing, monkeypatch):
    monkeypatch.setattr(deliveries, "UNMERGED_DELIVERIES", 2)
    for number in range(9):
        source_file = landing.write(f"{number}.parquet", [number])
        assert landing.deliver() == list(range(number + 1))
        corrupt_file(source_file)
    assert len(list_part_files(f"{landing.inbox}_ledger")) == 4
    landing.write("0.parquet", [0, 9])
    assert landing.deliver() == list(range(10))
