"""Queries that apply the corpus operators to the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from gleanery.llm.block_search import quantize, search
from gleanery.llm.chat import ChatTemplate, format_conversations
from gleanery.llm.collocations import top_collocations, score_collocations
from gleanery.llm.conversation_repair import (
    build_edit_log,
    repair_conversations,
    explode_repaired_turns,
)
from gleanery.llm.corpus import (
    assign_fold,
    prepare_for_python_workers,
    read_table,
    select_texts,
)
from gleanery.llm.decontamination import find_overlaps
from gleanery.llm.interpolated_lm import score_documents
from gleanery.llm.language_id import detect_language, train_language_filters
from gleanery.llm.near_duplicates import find_duplicate_classes
from gleanery.llm.packing import pack_documents
from gleanery.llm.phrase_counts import count_phrases
from gleanery.llm.secret_scan import (
    LEARNED_KIND,
    RULES,
    learn_formats,
    find_secret_spans,
)
from gleanery.llm.token_store import read_token_store, write_token_store
from gleanery.llm.tokens import Encoder, resolve_tokenizer_path
from gleanery.llm.url_filter import classify_urls, parse_rules, create_rule_table
from gleanery.llm.warc import resolve_page_payloads, read_archives, write_archives
from gleanery.scratch import materialize, new_scratch_path
from gleanery.sources.exports import write_parquet
from gleanery.sources.text_files import scan_text

TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    "block net/",
    "allow example.net/en/",
    "block example.com/de/",
    "allow org/fr/",
)


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Score every document with an interpolated n-gram model trained on six of seven folds."""
    result = score_documents(
        read_table(spark, data_dir, "documents"), assign_fold(7) != 2, order
    )
    held_out = (~col("training")).alias("held_out")
    train_tokens = lit(result.totals.tokens).cast("bigint").alias("train_tokens")
    score_columns = "base_score", "score", "deleted_score"
    return result.scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, *score_columns
    )


def page_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, using revisit records for duplicate payloads, and list the archive contents."""
    archive_dir = out_dir or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return resolve_page_payloads(
        materialize(read_archives(spark, archive_dir, payloads=False))
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Assign every document to a class of exact and near duplicates."""
    return find_duplicate_classes(read_table(spark, data_dir, "documents"), threshold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on the labels of four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(5) == 0
    filters = train_language_filters(docs.where(~held_out))
    predictions = prepare_for_python_workers(select_texts(docs)).select(
        "doc_id", detect_language(spark, filters).alias("found")
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = TOKENIZER,
    end_id: int = 0,
    capacity: int = 2048,
) -> DataFrame:
    """Pack all document pieces into as few training sequences as possible, with an optimality certificate."""
    docs = read_table(spark, data_dir, "documents")
    encoder = Encoder(spark, resolve_tokenizer_path(tokenizer), end_id)
    return pack_documents(docs, encoder, capacity, with_ids=False).certified()


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in every document.

    ``spans`` lists all findings as ``kind:start:end``. ``base_sha256`` hashes only the rule-based findings, so it does
    not depend on the learned formats. A rule's span covers the full match, so an assignment starts at its key name.
    """

    def filter_by_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    texts = select_texts(read_table(spark, data_dir, "documents"))
    secret_spans = find_secret_spans(learn_formats(texts), whole_matches=True)
    scanned = prepare_for_python_workers(texts).select(
        "doc_id", secret_spans.alias("spans")
    )
    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(rule.kind)).cast("bigint").alias(f"n_{rule.kind}")
            for rule in RULES
        ),
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != LEARNED_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_overlaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List every document passage that matches benchmark text, allowing for a few changed words.

    Benchmark items that share a passage are reported as one ``item_group``. If ``group_items`` is greater than 1, rows
    without a ``doc_id`` list the group's items, and the document overlaps each of them. If ``out_dir`` is set, the
    group memberships are also written there.
    """
    overlaps = find_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    if out_dir:
        overlaps.members.write.parquet(f"{out_dir}/item_groups")
    return overlaps.with_members()


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each embedding whose id is a multiple of ``query_step``."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 1024).alias("vector")
    )
    return search(
        vectors, vectors.where(col("vec_id") % query_step == 0), k, skip_own_id=True
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation for training, with a loss flag per segment, and validate its turn order."""
    return format_conversations(
        read_table(spark, data_dir, "conversations"), ChatTemplate()
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: str = TOKENIZER,
    end_id: int = 2,
) -> DataFrame:
    """Write every document's token ids to a compressed store, and list the stored documents with checksums."""
    store_dir = out_dir or new_scratch_path(spark, "tokens")
    encoder = Encoder(spark, resolve_tokenizer_path(tokenizer), end_id)
    write_token_store(read_table(spark, data_dir, "documents"), store_dir, encoder)
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: tuple[str, ...] = URL_RULES,
    rule_files: str | None = None,
    canonical: bool = False,
) -> DataFrame:
    """Allow or block each page by the longest rule that matches its URL. Unmatched pages are allowed.

    ``rule_files`` is a file or directory with any number of additional rules, one per line. With ``canonical``, URLs
    are canonicalized so that ports, percent-encoding and dot segments cannot bypass a rule.
    """
    rules_df = create_rule_table(spark, rules)
    rules_df = (
        rules_df.union(parse_rules(scan_text(spark, rule_files)))
        if rule_files
        else rules_df
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, rules_df, canonical=canonical).drop("url")


def phrase_collocations(
    spark: SparkSession,
    data_dir: str,
    min_count: int = 10,
    max_words: int = 3,
    per_language: int = 2000,
) -> DataFrame:
    """Rank each language's frequent phrases by collocation strength."""
    counts = count_phrases(
        read_table(spark, data_dir, "documents"), min_count, max_words
    )
    return top_collocations(score_collocations(counts), per_language)


def repaired_conversations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair the role order of every conversation with minimum-cost edits, and return the resulting turns.

    If ``out_dir`` is set, an edit log with each row's fault and edit is written there.
    """
    repaired = repair_conversations(read_table(spark, data_dir, "conversations"))
    if out_dir:
        repaired = materialize(repaired)
        write_parquet(build_edit_log(repaired), f"{out_dir}/edits")
    return explode_repaired_turns(repaired)
