"""Helpers for reading and preparing a corpus and its related tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    min_by,
    struct,
)

from gleanery.operators.joins import semi_join_ids, anti_join_ids
from gleanery.parallel import spread
from gleanery.scratch import materialize, materialize_with_count
from gleanery.session import configure_arrow_batch_size
from gleanery.sources import landing

SCHEMAS = {
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "documents": landing.SCHEMAS["documents"],
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": landing.SCHEMAS["pages"],
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        landing.get_table_path(data_dir, name)
    )


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and any extra columns from rows with a non-null ID."""
    docs_with_id = docs.where(col("doc_id").isNotNull())
    return docs_with_id.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text"), *extra_columns
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few megabytes (possibly one row group) across cores. Other inputs are not shuffled."""
    return spread(df, bytes_per_task=256 << 10, small_per_core=4 << 20)


def prepare_for_python_workers(texts: DataFrame) -> DataFrame:
    """Configure the Arrow batch size and repartition small inputs ahead of a Python stage."""
    configure_arrow_batch_size(texts.sparkSession)
    return repartition_small_input(texts)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the minimum text for each non-null ``doc_id``. Only rows with duplicate IDs are shuffled."""
    docs_with_id = docs.where(col("doc_id").isNotNull())
    duplicate_ids, num_duplicate_ids = materialize_with_count(
        docs_with_id.groupBy("doc_id").count().where("count > 1")
    )
    if not num_duplicate_ids:
        return docs_with_id
    min_text_row = min_by(struct("*"), struct("text")).alias("row")
    deduplicated = materialize(
        semi_join_ids(docs_with_id, duplicate_ids, "doc_id")
        .groupBy("doc_id")
        .agg(min_text_row)
        .select("row.*")
    )
    return anti_join_ids(docs_with_id, duplicate_ids, "doc_id").unionByName(
        deduplicated
    )


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or appears in the materialized table ``excluded_ids``."""
    return anti_join_ids(docs.where(col("doc_id").isNotNull()), excluded_ids, "doc_id")


def assign_fold(num_folds: int) -> Column:
    """Assign each document a fold from 0 to ``num_folds - 1``: the CRC-32 of its ID string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string")) % num_folds
