"""Schemas and readers for the raw tables that collectors write to the landing directory as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

SCHEMAS = {
    "bus_stops": "row_no bigint, path_id bigint, school_id bigint, address string, latitude double, longitude double",
    "cars": """row_no bigint, car_name string, mpg double, cyl bigint, disp double, hp bigint, drat double,
        wt double, qsec double, vs bigint, am bigint, gear bigint, carb bigint""",
    "continent_countries": "row_no bigint, edition int, continent string, country string",
    "crawl_pages": "fetch_id bigint, site string, url string, fetched_at timestamp_ntz, html string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "file_lines": "line_id bigint, dataset string, file_name string, line string",
    "forum_posts": """row_no bigint, forum string, collected_at timestamp_ntz, date_text string, time_text string,
        title string, body string, comments string""",
    "geocodes": "request_id bigint, address string, requested_at timestamp_ntz, response string",
    "news_pages": "fetch_id bigint, site string, url string, fetched_at timestamp_ntz, html string",
    "pages": "page_id bigint, url string, html string",
    "places": """row_no bigint, kind string, place_id bigint, place_name string, address string, latitude double,
        longitude double""",
    "road_edges": "src bigint, dst bigint, edge_key bigint, length_m double",
    "road_nodes": "node_id bigint, latitude double, longitude double",
    "taxi_trips": """file_month string, vendorid int, tpep_pickup_datetime timestamp_ntz,
        tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, trip_distance double, store_and_fwd_flag string,
        pulocationid bigint, dolocationid bigint, payment_type int, fare_amount double, tip_amount double,
        congestion_surcharge double, total_amount double""",
    "tweets": """row_no bigint, sentiment bigint, tweet_id bigint, posted_text string, query_flag string,
        user_name string, tweet_text string""",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_fetches(spark: SparkSession, data_dir: str, *sites: str) -> DataFrame:
    """Read all page fetch attempts for the given sites. Failed attempts have null ``html``."""
    return read_table(spark, data_dir, "crawl_pages").where(col("site").isin(*sites))


def read_lines(spark: SparkSession, data_dir: str, *datasets: str) -> DataFrame:
    """Read the raw text file lines for the given datasets."""
    return read_table(spark, data_dir, "file_lines").where(
        col("dataset").isin(*datasets)
    )
