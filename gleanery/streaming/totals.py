"""Running aggregates per key. Spark's state store holds the aggregates, and each batch upserts the changed keys."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions.times import floor_time
from gleanery.plans.ratings.lines import select_valid_ratings, validate_product_lines
from gleanery.plans.ratings.summaries import rating_summary
from gleanery.plans.taxi.trips import PICKUP_COL, filter_valid_trips
from gleanery.sources.change_log import ChangeLogTable
from gleanery.sources.keyed_table import KeyedTable
from gleanery.sources.landing import SCHEMAS
from gleanery.streaming.inbox import ROCKSDB_STATE_STORE_CONF, MicroBatchConfig


def get_demand_table(location: str, buckets: int = 16) -> KeyedTable:
    """Return the demand table, keyed by hour. It is bucketed by year, so each bucket stays small."""
    schema = "hour_start timestamp_ntz, trip_count bigint, mean_minutes double, mean_miles double"
    return KeyedTable(location, schema, ("hour_start",), "year(hour_start)", buckets)


def get_product_table(location: str) -> ChangeLogTable:
    """Return the ratings table, keyed by product. Updates span the key space, so they are logged instead of merged."""
    return ChangeLogTable(
        location, "prod_id string, ratings bigint, mean_rating double", ("prod_id",)
    )


def start_taxi_demand(
    spark: SparkSession,
    inbox: str,
    table: KeyedTable,
    checkpoint: str,
    batch_config: MicroBatchConfig = MicroBatchConfig(),
) -> list[StreamingQuery]:
    """Maintain the count, mean duration and mean distance of valid trips per calendar hour."""
    trips_df = filter_valid_trips(
        batch_config.read(spark, inbox, SCHEMAS["taxi_trips"])
    )
    hourly_demand_df = trips_df.groupBy(
        floor_time(col(PICKUP_COL), seconds=3600).alias("hour_start")
    ).agg(
        count("*").alias("trip_count"),
        avg("minutes").alias("mean_minutes"),
        avg("trip_distance").alias("mean_miles"),
    )
    writer = hourly_demand_df.writeStream.outputMode("update").foreachBatch(
        lambda updates_df, _: table.upsert(updates_df)
    )
    return [batch_config.start(spark, writer, checkpoint)]


def start_product_ratings(
    spark: SparkSession,
    inbox: str,
    table: ChangeLogTable,
    checkpoint: str,
    batch_config: MicroBatchConfig = MicroBatchConfig(),
) -> list[StreamingQuery]:
    """Maintain each product's rating count and mean rating, skipping invalid lines."""
    lines_df = (
        batch_config.read(spark, inbox, SCHEMAS["file_lines"])
        .where("dataset = 'products'")
        .select("line")
    )
    summary_df = rating_summary(select_valid_ratings(validate_product_lines(lines_df)))
    writer = summary_df.writeStream.outputMode("update").foreachBatch(table.apply)
    return [batch_config.start(spark, writer, checkpoint, ROCKSDB_STATE_STORE_CONF)]
