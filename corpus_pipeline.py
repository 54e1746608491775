"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the table directory. All but the last return
the columns of ``documents`` and drop any others, whatever their names. An empty input gives an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from gleanery.cli import main
from gleanery.llm.corpus import DOCUMENT_COLUMNS, read_table
from gleanery.llm.decontamination import drop_contaminated
from gleanery.llm.language_id import filter_identified_documents, train_language_filters
from gleanery.llm.near_duplicates import drop_near_duplicates
from gleanery.llm.packing import pack_documents
from gleanery.llm.queries import TOKENIZER
from gleanery.llm.secret_scan import learn_formats, redact_secrets
from gleanery.llm.tokens import Encoder, resolve_tokenizer_path
from gleanery.scratch import IterationStateTable

# Shorter benchmark items, such as "yes" or "none of the above", are common phrases and do not count as contamination.
MIN_BENCHMARK_ITEM_TOKENS = 5


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language filters on the labelled documents and drop texts that match no language.

    Null, empty and letterless texts are dropped. A null ``lang`` is filled in, and duplicate rows are kept.
    Long texts are classified without truncation.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_identified_documents(docs, train_language_filters(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate cluster.

    Null and empty texts are duplicates of each other, and rows with a null id are dropped. For duplicate ids, the row
    with the minimum text is used. Long texts are compared without truncation.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table under ``sf_dir``.

    Null and empty texts are kept, as are uncontaminated duplicate rows. Rows with a null id are dropped.
    Long texts are searched without truncation.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), benchmark, MIN_BENCHMARK_ITEM_TOKENS
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` for the modified texts.

    No rows are dropped. Null and empty texts pass through unchanged, duplicate rows are each redacted, and long texts
    are scanned without truncation.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    redacted = redact_secrets(
        docs.withColumn("original", xxhash64("text")), learn_formats(docs)
    )
    n_chars = when(xxhash64("text") == col("original"), col("n_chars")).otherwise(
        length("text")
    )
    return redacted.withColumn("n_chars", n_chars).drop("original")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence.

    A null or empty text yields only the end token, duplicate rows are each packed, and rows with a null id are dropped.
    Long texts are split into as many chunks as needed.
    """
    return pack_documents(
        docs, Encoder(spark, resolve_tokenizer_path(TOKENIZER), end_id=0)
    ).placement


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table under ``sf_dir``.

    Each stage's output is written as Parquet, read by the next stage, and deleted once that stage has written its own.
    The shared directory therefore holds at most two copies of the corpus, instead of one per stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    state_table = IterationStateTable()
    for _, stage in STAGES:
        docs = state_table.save(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs=[run])
