"""Test each stream with out-of-order data and a simulated crash between writing a batch and committing it."""

from datetime import date, datetime
from itertools import count
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from gleanery.operators.geocoding import build_geocode_lookup
from gleanery.scratch import new_scratch_path
from gleanery.sources.landing import SCHEMAS, get_table_path
from gleanery.streaming import incident_alerts, post_trend, queries, totals
from gleanery.streaming.inbox import MicroBatchConfig, await_queries
from tests.plans.test_forums import post
from tests.plans.test_incidents import geocodes, make_results_page, row
from tests.plans.test_taxi import make_trip
from tests.support import assert_rows_equal, with_row_numbers, collect_tuples


@pytest.fixture
def feed(land, tmp_path):
    """Return a runner that calls ``start(inbox, checkpoint)`` after each delivery and replays all but the last batch."""
    inbox = tmp_path / "inbox"
    checkpoint = tmp_path / "checkpoint"
    batch_ids = count()
    inbox.mkdir()

    def run(table, deliveries, start):
        for delivery, batch_id in zip(deliveries, batch_ids):
            for commit in checkpoint.rglob(f"commits/*{batch_id - 1}*"):
                commit.unlink()
            Path(get_table_path(land(**{table: delivery}), table)).rename(
                inbox / f"{batch_id}.parquet"
            )
            await_queries(start(str(inbox), str(checkpoint)))

    return run


def list_scratch_dirs(spark):
    """Return only this application's scratch tables and checkpoints, since others may share the same root directory."""
    scratch_dir = Path(urlsplit(new_scratch_path(spark, "any")).path).parent
    return {
        *scratch_dir.glob("*"),
        *Path(urlsplit(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*"),
    }


def test_taxi_demand(spark, feed, tmp_path):
    table = totals.get_demand_table(str(tmp_path / "demand"))
    deliveries = [
        [make_trip("2024-01-05 18:10"), make_trip("2088-01-01 00:00")],
        [make_trip("2024-01-05 18:50", 20), make_trip("2024-01-05", 0)],
    ]
    feed(
        "taxi_trips",
        deliveries,
        lambda inbox, checkpoint: totals.start_taxi_demand(
            spark, inbox, table, checkpoint
        ),
    )
    assert_rows_equal(
        table.read(spark),
        [
            (datetime(2024, 1, 5, 18), 2, 15.0, 2.0),
            (datetime(2088, 1, 1), 1, 10.0, 2.0),
        ],
    )


def test_product_ratings(spark, feed, tmp_path):
    table = totals.get_product_table(str(tmp_path / "products"))
    lines = [
        ["u,a,5,1", "u,a,5,1", "u,b,1,1", 'u,"unclosed'],
        ["user,product,rating,time", "u,a,2,1"],
    ]
    deliveries = [
        [{"dataset": "products", "line": line} for line in delivery]
        for delivery in lines
    ]
    deliveries[0].append({"dataset": "movies", "line": "u,a,1,1"})
    feed(
        "file_lines",
        deliveries,
        lambda inbox, checkpoint: totals.start_product_ratings(
            spark, inbox, table, checkpoint
        ),
    )
    assert_rows_equal(table.read(spark), [("a", 3, 4.0), ("b", 1, 1.0)])


def test_post_trend(spark, feed, tmp_path):
    history_dir = str(tmp_path / "history")
    trend_dir = str(tmp_path / "trend")
    deliveries = [
        [post("2024.02.01"), post("undated")],
        [post("2023.11.01"), post("2023.11.01")],
    ]
    feed(
        "forum_posts",
        deliveries,
        lambda inbox, checkpoint: post_trend.start_post_trend(
            spark, inbox, history_dir, trend_dir, checkpoint
        ),
    )
    expected = [
        ("forum_a", date(2023, 11, 1), 2, 2),
        ("forum_a", date(2024, 2, 1), 1, 3),
    ]
    assert_rows_equal(post_trend.read_trend(spark, trend_dir), expected)
    assert spark.read.parquet(history_dir).count() == 4


def inject_write_failure(transform):
    return lambda *args: transform(*args).withColumn(
        "fault", raise_error("the disk is full").cast("int")
    )


def test_failed_refresh_preserves_previous_trend_and_recovers_on_restart(
    spark, land, tmp_path, monkeypatch
):
    posts = with_row_numbers([post("2024.02.01"), post("2023.11.01")])
    initial_tables = land(forum_posts=posts[:1])
    updated_tables = land(forum_posts=posts)
    output_dir = str(tmp_path)
    snapshot_df = queries.forum_trend_stream(
        spark, initial_tables, output_dir, batches=1
    )
    expected_before = [("forum_a", date(2024, 2, 1), 1, 1)]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the disk is full"
    ):
        patch.setattr(
            post_trend,
            "cumulative_trend",
            inject_write_failure(post_trend.cumulative_trend),
        )
        queries.forum_trend_stream(spark, updated_tables, output_dir, batches=1)
    assert_rows_equal(
        post_trend.read_trend(spark, f"{output_dir}/trend"), expected_before
    )
    expected_after = [
        ("forum_a", date(2023, 11, 1), 1, 1),
        ("forum_a", date(2024, 2, 1), 1, 2),
    ]
    assert_rows_equal(
        queries.forum_trend_stream(spark, updated_tables, output_dir, batches=1),
        expected_after,
    )
    assert_rows_equal(snapshot_df, expected_before)


def test_incident_alerts(spark, feed, tmp_path):
    table = incident_alerts.get_alert_table(str(tmp_path / "alerts"))
    homes = spark.createDataFrame(
        [(7, 0.0, 180.0)], ["house_id", "latitude", "longitude"]
    )
    locations = {"here": (0, -180), "near": (0.001, 180), "far": (1, 180)}
    geocode_rows = geocodes(
        *[(f"{name}, Town, State", position) for name, position in locations.items()]
    )
    geocode_lookup = build_geocode_lookup(
        spark.createDataFrame(geocode_rows, SCHEMAS["geocodes"])
    )
    reports = [
        [(1, "near"), (2, "here"), (3, "far"), ("N/A", "here")],
        [(1, "here"), (2, "near"), (4, "here"), (4, "here")],
    ]
    deliveries = [
        [
            make_results_page(
                "day=2024-01-05",
                *(row(number, address=address) for number, address in page),
            )
        ]
        for page in reports
    ]

    def start(inbox, checkpoint):
        return incident_alerts.start_incident_alerts(
            spark, inbox, homes, geocode_lookup, table, checkpoint
        )

    dirs_before = list_scratch_dirs(spark)
    feed("crawl_pages", deliveries, start)
    expected_homes_and_lookup_dirs = 2 * len(deliveries)
    assert len(list_scratch_dirs(spark) - dirs_before) == expected_homes_and_lookup_dirs
    assert_rows_equal(table.read(spark), [(7, 1, 0.0), (7, 2, 0.0), (7, 4, 0.0)])


def test_query_failure_stops_other_running_queries(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    batch_config = MicroBatchConfig(every="1 second")
    spark.range(2).write.parquet(inbox)
    stream_df = batch_config.read(spark, inbox, "id bigint")
    healthy_query = batch_config.start(
        spark, stream_df.writeStream.format("noop"), str(tmp_path / "healthy")
    )
    failing_query = batch_config.start(
        spark,
        stream_df.writeStream.foreachBatch(lambda *_: 1 / 0),
        str(tmp_path / "failing"),
    )
    with pytest.raises(StreamingQueryException):
        await_queries([healthy_query, failing_query])
    assert not healthy_query.isActive
