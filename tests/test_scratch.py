from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col

from gleanery import parallel, scratch
from gleanery.parallel import spread, run_concurrently
from gleanery.scratch import IterationStateTable, materialize, new_scratch_path
from tests.support import get_final_plan


def make_mock_session(master, conf):
    context = SimpleNamespace(
        master=master, applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = make_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(cluster_session, "job").startswith(
        "hdfs:///shared/gleanery-app-1/job-"
    )
    assert new_scratch_path(cluster_session, "job") != new_scratch_path(
        cluster_session, "job"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_mock_session(master, {}), "job")


def test_materialized_plan_is_a_file_scan_without_shuffle(spark):
    plan = get_final_plan(materialize(spark.range(10).distinct()))
    assert "FileScan parquet" in plan and "Exchange" not in plan


def test_iteration_state_table_keeps_only_latest_version(spark):
    state = IterationStateTable()
    first_df = state.save(spark.range(3))
    first_file = Path(urlsplit(first_df.inputFiles()[0]).path)
    assert state.save(first_df.union(first_df)).count() == 6
    assert not first_file.exists()


def test_only_small_inputs_are_repartitioned(spark, monkeypatch):
    df = materialize(spark.range(0, 10_000, 1, 1))
    assert "Exchange" in get_final_plan(spread(df, 1000))
    monkeypatch.setattr(parallel, "SMALL_INPUT_BYTES_PER_CORE", 10)
    assert spread(df, 1000) is df


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_materialize_with_count_returns_row_count_or_weighted_count(spark):
    assert scratch.materialize_with_count(spark.range(5))[1] == 5
    assert scratch.materialize_with_count(spark.range(5), col("id"))[1] == 10
    assert (
        scratch.materialize_with_count(spark.range(5).distinct().where("id > 9"))[1]
        == 0
    )


def test_temporary_table_is_deleted_on_failure(spark):
    with pytest.raises(InterruptedError), scratch.temporary(spark.range(3)) as df:
        table_dir = Path(urlsplit(df.inputFiles()[0]).path).parent
        assert df.count() == 3
        raise InterruptedError
    assert not table_dir.exists()


def test_shuffle_cleanup_stays_enabled_until_outermost_exit_unless_explicitly_disabled(
    spark, configure
):
    with scratch.releasing_shuffles(spark):
        with scratch.releasing_shuffles(spark):
            pass
        assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING, None) is None
    configure({scratch.SHUFFLE_CLEANUP_SETTING: "false"})
    with scratch.releasing_shuffles(spark):
        assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING) == "false"
