"""Storage for collected posts: the CSV history and tables with consecutive ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_if, lit, when

from gleanery.operators.ranking import assign_ids
from gleanery.parallel import run_concurrently
from gleanery.plans.forums.posts import with_post_date
from gleanery.scratch import materialize
from gleanery.sources.catalog import Table, append_table, create_table, replace_table
from gleanery.sources.csv_files import (
    append_csv_history,
    scan_csv,
    scan_csv_history,
    write_csv,
)
from gleanery.sources.landing import SCHEMAS

HISTORY_SCHEMA = "row_no bigint, post_url string, title string, date_text string, body string, comments string"
POST_SCHEMA = """post_id bigint, row_no bigint, forum string, post_date date, time_text string, title string,
    body string, comments string"""


def get_post_table(location: str) -> Table:
    return Table.at(location, POST_SCHEMA, key=("post_id",))


def get_incremental_post_table(location: str) -> Table:
    """Return a post table with a ``load_no`` column that records which batch inserted each row."""
    return Table.at(location, f"{POST_SCHEMA}, load_no int", key=("post_id",))


def scan_collected_posts(spark: SparkSession, path: str) -> DataFrame:
    return scan_csv(spark, path, SCHEMAS["forum_posts"])


def append_to_history(new_posts: DataFrame, folder: str) -> DataFrame:
    """Append posts to a forum's CSV history, which need not exist yet, and return the full history."""
    new_posts = materialize(new_posts)
    if not new_posts.isEmpty():
        append_csv_history(new_posts, folder)
    return scan_csv_history(new_posts.sparkSession, folder, HISTORY_SCHEMA)


def _assign_post_ids(posts: DataFrame, first_id: int = 1) -> DataFrame:
    return assign_ids(
        with_post_date(posts),
        [asc_nulls_last("post_date"), "row_no"],
        "post_id",
        first_id,
    )


def load_posts(
    spark: SparkSession, collected_path: str, output_path: str, table: Table
) -> DataFrame:
    """Parse post dates, assign ids in date order (nulls last), write the posts as CSV and rebuild the table."""
    posts = _assign_post_ids(
        scan_collected_posts(spark, collected_path).drop("collected_at")
    ).drop("date_text")
    loaded_df, _ = run_concurrently(
        spark,
        lambda: replace_table(posts, table, recreate=True),
        lambda: write_csv(posts.orderBy("post_id"), output_path, bom=True),
    )
    return loaded_df


def append_batch(batch_df: DataFrame, load_no: int, table: Table) -> DataFrame:
    """Append a batch to a :func:`get_incremental_post_table` table, continuing its id sequence, and return the table.

    The append is idempotent: a batch's ids depend only on its rows and on earlier loads. Replaying it after a complete
    or interrupted load produces the same ids, and only the rows missing from the table are inserted.
    """
    existing_df = create_table(batch_df.sparkSession, table)
    is_current_load = col("load_no") == load_no
    max_previous_id, loaded_count = existing_df.agg(
        F.max(when(col("load_no") < load_no, col("post_id"))), count_if(is_current_load)
    ).first()
    posts = _assign_post_ids(batch_df, (max_previous_id or 0) + 1).withColumn(
        "load_no", lit(load_no)
    )
    if loaded_count:
        posts = posts.join(
            existing_df.where(is_current_load), ["post_id", "row_no"], "left_anti"
        )
    return append_table(posts, table)
