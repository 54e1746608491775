"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its n-grams. All filters share the same slots, and each slot holds one bit per
language, so ANDing the slots probed for an n-gram gives a bitmask of the languages that contain it. Hits are counted
per text and language and corrected for each filter's false positive rate. The highest-scoring language is selected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, desc, struct

from gleanery.llm.batches import (
    rechunk_batches,
    mix64,
    lengths_to_offsets,
    offsets_to_run_indices,
    release_memory,
    slice_by_bytes,
    split_words,
)
from gleanery.llm.corpus import prepare_for_python_workers, sanitize_text
from gleanery.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
NUM_PROBES = 3

_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters. Bit ``i`` of each ``masks`` row and ``false_positive_rates[i]`` map to ``languages[i]``."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    sizes: tuple[int, ...]


def train_language_filters(
    docs: DataFrame,
    sizes: Sequence[int] = (1, 3, 4, 5),
    min_share: float = 1e-6,
    max_frequency_ratio: float = 4.0,
    slots: int = 1 << 21,
) -> LanguageFilters:
    """Train one Bloom filter per language from rows that have both ``text`` and ``lang``. Rows are not deduplicated.

    N-grams of the given ``sizes`` are extracted from lowercased runs of letters, padded with a space on each side. In a
    large corpus every language includes foreign quotations, so the presence of an n-gram alone is uninformative. An
    n-gram is added to a language's filter only if its relative frequency is at least ``min_share`` and no other
    language uses it more than ``max_frequency_ratio`` times as often. A filter therefore has at most ``1 / min_share``
    entries, and the model takes ``slots`` bits for each of up to ``MAX_LANGUAGES`` languages, regardless of corpus size.
    """
    labeled_docs = prepare_for_python_workers(
        docs.where(col("lang").isNotNull()).select(
            "lang", sanitize_text().alias("text")
        )
    )
    partial_counts = labeled_docs.mapInArrow(
        partial(_count_ngrams, sizes=tuple(sizes)),
        "lang string, ngram bigint, n bigint",
    )
    counts = materialize(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = [
        row.lang
        for row in totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")

    frequencies = counts.join(broadcast(totals), "lang").withColumn(
        "share", col("n") / col("total")
    )
    selected_ngrams = (
        frequencies.where(col("share") >= min_share)
        .withColumn("highest", F.max("share").over(Window.partitionBy("ngram")))
        .where(col("share") * max_frequency_ratio >= col("highest"))
        .select("lang", "ngram")
    )
    filters = selected_ngrams.groupBy("lang").applyInArrow(
        lambda group: _build_bloom_filter(group, slots), "lang string, bits binary"
    )
    masks = np.zeros((slots, -(-len(languages) // 8)), np.uint8)
    fp_rates = np.zeros(len(languages))
    for language, packed_bits in filters.collect():
        lang_index = languages.index(language)
        bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8), count=slots)
        masks[:, lang_index // 8] |= bits << (lang_index % 8)
        fp_rates[lang_index] = bits.mean() ** NUM_PROBES
    return LanguageFilters(tuple(languages), masks, fp_rates, tuple(sizes))


def detect_language(
    spark: SparkSession, filters: LanguageFilters, text: Column | str = "text"
) -> Column:
    """Return a struct column with the detected ``lang`` and its ``score``.

    The score is the estimated fraction of the full text's n-grams that the language contains. Ties are broken in favor
    of the language with more training text. The result is ``und`` with a score of 0 if the text is null or has no
    letters, or if the filters contain no languages.
    """
    broadcast_masks = spark.sparkContext.broadcast(filters.masks)
    languages = filters.languages
    fp_rates = filters.false_positive_rates
    sizes = filters.sizes

    def detect_language_udf(texts: pa.Array) -> pa.Array:
        release_memory()
        local_filters = LanguageFilters(
            languages, broadcast_masks.value, fp_rates, sizes
        )
        return pa.concat_arrays(
            [
                _detect_language_batch(texts[row_slice], local_filters)
                for row_slice in slice_by_bytes(texts, _CHUNK_BYTES)
            ]
        )

    # Mark the UDF as nondeterministic so Spark does not evaluate it twice when filtering on its result.
    return arrow_udf(
        detect_language_udf, "lang string, score double"
    ).asNondeterministic()(sanitize_text(text))


def filter_identified_documents(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.3
) -> DataFrame:
    """Keep rows detected as a trained language with at least ``min_score``, filling null ``lang`` values with the result.

    Null and empty texts are dropped, duplicate rows are kept or dropped together, and all other columns pass through.
    Empty input returns no rows. If the filters contain no languages, only texts without letters are dropped.
    """
    if not filters.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    detection = detect_language(docs.sparkSession, filters).alias("found")
    scored_docs = prepare_for_python_workers(docs).select(
        struct("*").alias("row"), detection
    )
    identified_docs = scored_docs.where(
        (col("found.lang") != UNDETERMINED) & (col("found.score") >= min_score)
    )
    labeled_row = col("row").withField("lang", coalesce("row.lang", "found.lang"))
    return identified_docs.select(labeled_row.alias("row")).select("row.*")


def compute_containment_scores(texts: pa.Array, filters: LanguageFilters) -> np.ndarray:
    """Estimate, for each text and language, the fraction of the text's n-grams that the language contains.

    Each filter has a known false positive rate ``f``. The observed hit rate ``h`` is corrected to
    ``(h - f) / (1 - f)`` so that scores are not biased toward more saturated filters.
    """
    words = split_words(pc.utf8_lower(texts))
    count_per_word = partial(np.bincount, minlength=len(words.vocabulary))
    hits = np.zeros((len(filters.languages), len(words.vocabulary)))
    ngram_counts = np.zeros(len(words.vocabulary))
    for hashes, word_indices in _hash_ngrams(words.vocabulary, filters.sizes):
        probed_masks = [
            filters.masks.take(slot_indices, axis=0)
            for slot_indices in _probe_slots(hashes, len(filters.masks))
        ]
        masks = np.bitwise_and.reduce(probed_masks)
        ngram_counts += count_per_word(word_indices)
        for lang_index in range(len(filters.languages)):
            hits[lang_index] += count_per_word(
                word_indices, (masks[:, lang_index // 8] >> (lang_index % 8)) & 1
            )

    doc_indices = offsets_to_run_indices(words.offsets)
    *hits, ngram_counts = (
        np.bincount(doc_indices, per_word[words.codes], len(texts))
        for per_word in (*hits, ngram_counts)
    )
    fp_rates = filters.false_positive_rates
    hit_rates = (
        np.reshape(hits, (len(fp_rates), len(texts))).T
        / np.maximum(ngram_counts, 1)[:, None]
    )
    return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)


def _detect_language_batch(texts: pa.Array, filters: LanguageFilters) -> pa.Array:
    # Append a zero-score column for "undetermined". argmax selects it only if there are no languages.
    scores = np.pad(compute_containment_scores(texts, filters), [(0, 0), (0, 1)])
    has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    best_indices = np.where(has_letter, scores.argmax(axis=1), len(filters.languages))
    labels = pa.array([*filters.languages, UNDETERMINED]).take(best_indices)
    return pa.StructArray.from_arrays(
        [labels, scores[np.arange(len(texts)), best_indices]], ["lang", "score"]
    )


def _hash_ngrams(
    words: pa.Array, sizes: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the hashes of all n-grams in ``words`` and the index of each n-gram's source word."""
    letters = pc.replace_substring_regex(words, r"[^\p{L}\p{M}]+", " ")
    code_points = np.frombuffer(
        f" {' '.join(letters.to_numpy(zero_copy_only=False))} ".encode("utf-32-le"),
        "<u4",
    )
    word_indices = offsets_to_run_indices(
        lengths_to_offsets(pc.utf8_length(letters).to_numpy() + 1)
    )
    is_letter = code_points != ord(" ")
    hashes = mix64(code_points.astype(np.uint64))
    is_valid = is_letter
    is_within_word = np.ones(len(code_points) - 1, bool)
    for size in range(1, max(sizes) + 1):
        if size == 2:
            is_valid = is_letter[:-1] | is_letter[1:]
        elif size > 2:
            is_valid = is_within_word = is_within_word[:-1] & is_letter[size - 2 : -1]
        if size > 1:
            hashes = mix64(hashes[:-1] ^ code_points[size - 1 :])
        if size in sizes:
            positions = np.flatnonzero(is_valid)
            yield hashes[positions], word_indices[positions]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], sizes: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, _CHUNK_BYTES):
        for language in pc.unique(chunk["lang"]):
            words = split_words(
                pc.utf8_lower(chunk["text"].filter(pc.equal(chunk["lang"], language)))
            )
            word_counts = np.bincount(words.codes)
            for hashes, word_indices in _hash_ngrams(words.vocabulary, sizes):
                codes, ngrams = pd.factorize(hashes.view(np.int64))
                counts = np.bincount(codes, word_counts[word_indices]).astype(np.int64)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "ngram": ngrams,
                        "n": counts,
                    }
                )


def _probe_slots(hashes: np.ndarray, slots: int) -> Iterator[np.ndarray]:
    """Yield the slot indices for each probe, using double hashing on the two 32-bit halves of each hash."""
    probe_hash = hashes.astype(np.uint32)
    step = (hashes >> np.uint64(32)).astype(np.uint32)
    for _ in range(NUM_PROBES):
        yield (probe_hash.astype(np.int64) * slots) >> 32
        probe_hash += step


def _build_bloom_filter(ngrams: pa.Table, slots: int) -> pa.Table:
    bits = np.zeros(slots, bool)
    for slot_indices in _probe_slots(ngrams["ngram"].to_numpy().view(np.uint64), slots):
        bits[slot_indices] = True
    return pa.table({"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]})
