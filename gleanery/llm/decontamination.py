"""Detect benchmark contamination in training documents using spaced seeds, which tolerate word substitutions.

A mask such as ``1111101`` selects the tokens at its ones, so a substitution at a zero does not change the hash. The
masks slide over benchmark items and documents, and the two sides are joined on the resulting hashes. The masks are
lossless: wherever the substitutions fall in a window, at least one mask avoids them all. Items shorter than a window
use masks selected for their length.

The windows around each hit are then verified without pairwise comparison, because thousands of items and documents may
share a preamble. Identical windows are deduplicated, then hashed once for each combination of positions that may
differ. Two windows match if and only if they share one of these variants. Items that share a variant form a group, and
documents are linked to groups, so row counts and work scale with documents plus items rather than their product.

On the document side, seeds and variants are prefiltered with a fixed-size Bloom filter, so only the hits are shuffled.
Tokens, seeds and variants are 64-bit hashes. Only built-in Spark functions are used.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_repeat,
    bit_or,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    explode_outer,
    expr,
    get,
    lag,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    transform,
    when,
    xxhash64,
)

from gleanery.llm.corpus import (
    repartition_small_input,
    select_texts,
    sanitize_text,
    exclude_documents,
)
from gleanery.operators.joins import join_dimension
from gleanery.parallel import get_full_parallelism
from gleanery.scratch import materialize

# Six ones per mask is the maximum seed weight for a pair that is lossless for two substitutions in 13 tokens.
SEED_MASKS = ("1111101", "11010000111")
BLOOM_FILTER_WORDS = 1 << 20
# Scripts written without spaces between words. These are tokenized one character at a time.
UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")

_WORD_CHARS = r"\p{L}\p{M}\p{N}"
_UNSPACED_CHARS = "".join(rf"\p{{Is{script}}}" for script in UNSPACED_SCRIPTS)
# List the most common characters first so that they skip the Unicode script lookup.
_TOKEN_PATTERN = f"[a-z0-9[{_WORD_CHARS}&&[^{_UNSPACED_CHARS}]]]+|[{_WORD_CHARS}]"
_ITEM_GROUP_COLUMNS = ["item_group", "group_items", "item_id", "width"]


class Overlaps(NamedTuple):
    """``passages`` links documents to item groups, and ``members`` maps each ``item_group`` to its ``item_id`` values."""

    passages: DataFrame
    members: DataFrame

    def with_members(self) -> DataFrame:
        """Union the passages with one membership row (null ``doc_id``) for each item in a multi-item group.

        Membership rows populate only ``item_id``, ``item_group`` and ``group_items``. A passage applies to every item
        in its group, and identifies the item directly if there is only one. Each group is listed once, regardless of
        how many documents match it.
        """
        members = materialize(self.members)
        multi_item_groups = (
            members.groupBy("item_group")
            .agg(F.count("*").alias("group_items"))
            .where(col("group_items") > 1)
        )
        return self.passages.unionByName(
            join_dimension(members, multi_item_groups, "item_group", "inner"),
            allowMissingColumns=True,
        )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    substitutions: int = 2,
    masks: Sequence[str] = SEED_MASKS,
    filter_words: int = BLOOM_FILTER_WORDS,
) -> Overlaps:
    """Find every passage in which a document overlaps a benchmark item (``item_id``, ``text``).

    An overlap is ``window`` consecutive tokens that differ in at most ``substitutions`` positions. A shorter item is
    treated as a single window, with the allowed substitutions scaled proportionally and rounded down: by default, one
    for items of 7 to 12 tokens. Tokens are lowercased runs of letters and digits, or single characters of the
    ``UNSPACED_SCRIPTS``.

    A passage is a run of overlapping windows that a document shares with one item group. Its columns are ``doc_id``,
    ``item_id`` (the lowest in the group), ``doc_start`` (token offset), ``length``, ``windows``, ``item_tokens``
    (length of the group's shortest item), ``item_group`` and ``group_items`` (group size). Items of any length are
    matched, so use ``item_tokens`` to filter out chance matches. Join the passages to the members to get every
    overlapping document-item pair.

    Text with no tokens, including null or empty text, matches nothing. Long texts are searched in full, duplicate rows
    on either side have no effect, extra columns are ignored, and the result is empty if either input is empty.
    ``filter_words`` caps the number of rows in each broadcast Bloom filter, with capacity for about five hashes per
    row. Beyond that, more false positives reach the join, but the result is unchanged.
    """
    if not 0 <= substitutions < window or not is_lossless(masks, window, substitutions):
        raise ValueError("these masks can miss an overlap")
    items = (
        repartition_small_input(benchmark)
        .select("item_id", _padded_token_hashes(sanitize_text(), window))
        .distinct()
    )
    num_tokens = F.size("tokens") - 2 * (window - 1)
    items = materialize(
        items.withColumns(
            {"item_tokens": num_tokens, "width": least(num_tokens, lit(window))}
        )
    )
    widths = sorted({window, *items.agg(collect_set("width")).first()[0]} - {0})
    substitutions_by_width = {
        width: substitutions * width // window for width in widths
    }
    masks_by_width = {
        width: select_seed_masks(width, substitutions_by_width[width], masks)
        for width in widths
    }
    all_masks = sorted(
        {mask for width_masks in masks_by_width.values() for mask in width_masks}
    )

    mask_indices = _lookup_by_width(
        {
            width: [all_masks.index(mask) for mask in width_masks]
            for width, width_masks in masks_by_width.items()
        }
    )
    item_seeds = _generate_seeds(items, all_masks, window).where(
        array_contains(mask_indices, col("mask"))
    )
    tokenized = repartition_small_input(select_texts(docs)).select(
        "doc_id", _padded_token_hashes(col("text"), window)
    )
    distinct_item_seeds = materialize(item_seeds.select("seed", "width").distinct())
    doc_seeds = _bloom_prefilter(
        _generate_seeds(tokenized, all_masks, window),
        distinct_item_seeds,
        "seed",
        filter_words,
    )
    doc_hits = materialize(
        join_dimension(
            _add_token_context(doc_seeds, window), distinct_item_seeds, "seed", "inner"
        )
    )
    hit_seeds = doc_hits.select("seed").distinct()
    item_hits = join_dimension(
        _add_token_context(item_seeds, window), hit_seeds, "seed", "left_semi"
    )
    doc_windows, item_windows = (
        _expand_windows(hits, all_masks, window) for hits in (doc_hits, item_hits)
    )
    return _verify_overlaps(
        doc_windows, item_windows, substitutions_by_width, filter_words
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_item_tokens: int = 1, **options
) -> DataFrame:
    """Drop the documents flagged by :func:`find_overlaps`. The remaining rows are not deduplicated.

    Increase ``min_item_tokens`` if the benchmark has items short enough to match by chance.
    """
    passages = find_overlaps(docs, benchmark, **options).passages
    return exclude_documents(
        docs, materialize(passages.where(col("item_tokens") >= min_item_tokens))
    )


def select_seed_masks(
    width: int, substitutions: int, preferred: Sequence[str]
) -> tuple[str, ...]:
    """Select lossless masks for a window. Use the smallest sufficient subset of ``preferred``, since documents are
    hashed with those anyway. Otherwise use the highest-weight mask that is one run of ones, or two equal runs split by a zero.
    """
    candidates = [
        subset
        for size in range(len(preferred))
        for subset in combinations(preferred, size + 1)
    ]
    fallback_masks = [
        mask
        for run_length in range(1, width + 1)
        for mask in ("1" * run_length, "1" * run_length + "0" + "1" * run_length)
    ]
    candidates += [
        (mask,) for mask in sorted(fallback_masks, key=lambda mask: -mask.count("1"))
    ]
    return next(
        candidate
        for candidate in candidates
        if is_lossless(candidate, width, substitutions)
    )


def is_lossless(masks: Sequence[str], window: int, substitutions: int) -> bool:
    """Check that for every set of substituted positions, some mask fits in the window with its ones avoiding them."""
    placements = [
        {start + offset for offset in _mask_positions(mask)}
        for mask in masks
        for start in range(window - len(mask) + 1)
    ]
    return all(
        any(positions.isdisjoint(substituted) for positions in placements)
        for substituted in combinations(range(window), substitutions)
    )


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


def _lookup_by_width(values: Mapping[int, Sequence]) -> Column:
    """Build an expression that looks up the (possibly nested) integer array for each row's ``width``."""

    def to_sql_literal(value: int | Sequence) -> str:
        return (
            str(value)
            if isinstance(value, int)
            else f"array({', '.join(map(to_sql_literal, value))})"
        )

    return expr(
        f"map({', '.join(f'{width}, {to_sql_literal(value)}' for width, value in values.items())})[width]"
    )


def _padded_token_hashes(text: Column, window: int) -> Column:
    """Hash the tokens of a text and pad both ends with nulls so that every window around a token stays in bounds."""
    hashes = transform(
        regexp_extract_all(lower(text), lit(_TOKEN_PATTERN), 0),
        lambda token: xxhash64(token),
    )
    padding = array_repeat(lit(None).cast("bigint"), window - 1)
    return concat(padding, hashes, padding).alias("tokens")


def _generate_seeds(texts: DataFrame, masks: Sequence[str], window: int) -> DataFrame:
    """Return one ``seed`` row per token position (``place``) and index of a ``mask`` that fits at that position."""

    def hash_seed(mask_index: int, mask: str) -> Column:
        selected_tokens = [
            get("tokens", col("place") + (window - 1 + offset))
            for offset in _mask_positions(mask)
        ]
        return when(
            selected_tokens[-1].isNotNull(), xxhash64(lit(mask_index), *selected_tokens)
        )

    # explode_outer stops Spark from inferring a filter on the array size, which would tokenize each text again.
    positions = explode_outer(
        sequence(lit(0), F.size("tokens") - 2 * (window - 1))
    ).alias("place")
    seeds = posexplode(
        array(*(hash_seed(mask_index, mask) for mask_index, mask in enumerate(masks)))
    ).alias("mask", "seed")
    return (
        texts.select("*", positions).select("*", seeds).where(col("seed").isNotNull())
    )


def _bloom_prefilter(
    df: DataFrame, build_side: DataFrame, key: str, filter_words: int
) -> DataFrame:
    """Keep the rows whose ``key`` hash may be in ``build_side``. Each hash sets three bits in one Bloom filter word."""
    word_index = pmod(key, lit(filter_words)).alias("word")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    bloom_filter = broadcast(
        build_side.groupBy(word_index).agg(bit_or(bitmask).alias("bits"))
    )
    candidates = (
        df.select("*", word_index)
        .join(bloom_filter, "word")
        .where(col("bits").bitwiseAND(bitmask) == bitmask)
    )
    return candidates.drop("word", "bits")


def _add_token_context(seeds: DataFrame, window: int) -> DataFrame:
    return seeds.withColumn(
        "around", F.slice("tokens", col("place") + 1, 2 * window - 1)
    ).drop("tokens")


def _expand_windows(hits: DataFrame, masks: Sequence[str], window: int) -> DataFrame:
    """Explode each hit into every window that contains it, with its ``start``, ``tokens`` and ``content`` hash."""
    max_offset = col("width") - lit([len(mask) for mask in masks])[col("mask")]
    tokens = F.slice("around", window - col("back"), col("width"))
    return (
        hits.withColumn("back", explode(sequence(lit(0), max_offset)))
        .withColumns({"start": col("place") - col("back"), "tokens": tokens})
        .where(
            (col("start") >= 0)
            & get("around", window - 2 - col("back") + col("width")).isNotNull()
        )
        .withColumn("content", xxhash64("tokens"))
    )


def _generate_variants(
    windows: DataFrame, substitutions_by_width: Mapping[int, int]
) -> DataFrame:
    """Return one row per distinct window and combination of wildcard positions, hashing the rest as ``variant``."""
    distinct_windows = windows.distinct().repartition(
        get_full_parallelism(windows.sparkSession), *windows.columns
    )
    positional_hashes = transform(
        "tokens", lambda token, position: xxhash64("width", position, token)
    )
    window_hash = aggregate(
        "parts", lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    wildcard_positions = _lookup_by_width(
        {
            width: list(combinations(range(width), count))
            for width, count in substitutions_by_width.items()
        }
    )
    wildcard_hashes = [
        coalesce(get("parts", get("places", n)), lit(0))
        for n in range(max(substitutions_by_width.values()))
    ]
    return (
        distinct_windows.withColumn("parts", positional_hashes)
        .withColumn("whole", window_hash)
        .withColumn("places", explode(wildcard_positions))
        .withColumn(
            "variant",
            reduce(lambda acc, x: acc.bitwiseXOR(x), wildcard_hashes, col("whole")),
        )
        .drop("tokens", "parts", "whole", "places")
    )


def _verify_overlaps(
    doc_windows: DataFrame,
    item_windows: DataFrame,
    substitutions_by_width: Mapping[int, int],
    filter_words: int,
) -> Overlaps:
    min_item_tokens = F.min("item_tokens").alias("item_tokens")
    item_variants = _generate_variants(
        item_windows.select("item_id", "item_tokens", "width", "tokens"),
        substitutions_by_width,
    )
    item_variants = materialize(
        item_variants.groupBy("variant", "width", "item_id").agg(min_item_tokens)
    )
    item_groups = item_variants.groupBy("variant", "width").agg(
        bit_xor(xxhash64("width", "item_id")).alias("item_group"),
        F.count("*").alias("group_items"),
        F.min("item_id").alias("item_id"),
        min_item_tokens,
    )
    doc_variants = _generate_variants(
        doc_windows.select("content", "width", "tokens"), substitutions_by_width
    ).drop("width")
    shared_variants = join_dimension(
        _bloom_prefilter(doc_variants, item_variants, "variant", filter_words),
        item_groups,
        "variant",
        "inner",
    )
    matches = materialize(
        shared_variants.groupBy("content", *_ITEM_GROUP_COLUMNS).agg(
            min_item_tokens, F.min("variant").alias("variant")
        )
    )
    representative_variants = matches.groupBy("item_group").agg(
        F.min("variant").alias("variant")
    )
    members = join_dimension(
        item_variants, representative_variants, "variant", "inner"
    ).select("item_group", "item_id")

    matched_windows = join_dimension(
        doc_windows.select("doc_id", "start", "content").distinct(),
        matches,
        "content",
        "inner",
    )
    window_spec = Window.partitionBy("doc_id", "item_group").orderBy("start")
    is_new_passage = col("start") - lag("start").over(window_spec) >= col("width")
    passages = (
        matched_windows.withColumn(
            "passage", count_if(is_new_passage).over(window_spec)
        )
        .groupBy("doc_id", *_ITEM_GROUP_COLUMNS, "passage")
        .agg(
            F.min("start").alias("doc_start"),
            (F.max("start") - F.min("start") + col("width")).alias("length"),
            F.count("*").alias("windows"),
            min_item_tokens,
        )
        .select(
            "doc_id",
            "item_id",
            "doc_start",
            "length",
            "windows",
            "item_tokens",
            "item_group",
            "group_items",
        )
    )
    return Overlaps(passages, members)
