"""Frequent phrase mining with dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is partitioned into shards, which are scanned round-robin. Unigrams are counted from the start. Each shard is
followed by a stop, at which a longer phrase becomes active if both its subphrases (without its first word, and without
its last) have reached the threshold. It is then counted for one full cycle, starting with the next shard. Phrases of
all lengths are therefore counted concurrently, without waiting for the shorter ones to finish.

Counters are stored in a table that Spark shuffles by phrase (see :mod:`~gleanery.llm.packed_counters`). A counter that
completes its cycle below the threshold is pruned. Scans look up active phrases in a bounded-size :class:`Schedule`,
which may activate a phrase earlier than necessary but always counts it for exactly one cycle.

Phrases are keyed by a 64-bit hash of their language and words. Only frequent phrases are resolved back to text.
"""

import string
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from gleanery.llm.batches import rechunk_batches, hash_strings, mix64, split_words
from gleanery.llm.blocks import StoredBlocks, store_blocks
from gleanery.llm.corpus import prepare_for_python_workers, sanitize_text
from gleanery.llm.language_id import UNDETERMINED
from gleanery.llm.ngram_counts import compress_ints, decompress_ints
from gleanery.llm.packed_counters import (
    PACKED_SCHEMA,
    merge_counters,
    count_keys,
    select_frequent,
)
from gleanery.scratch import IterationStateTable, materialize, releasing_shuffles
from gleanery.sources.parquet_files import create_empty_df

NUM_SHARDS = 3
BLOCK_BYTES = 8 << 20
SCHEDULE_CELLS = 1 << 25
# Phrases never span any of these characters.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"

_BREAK_TOKEN = "."
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}{PHRASE_DELIMITERS}".encode(),
    f"{string.ascii_lowercase}{_BREAK_TOKEN * len(PHRASE_DELIMITERS)}".encode(),
)
_UNSET_STOP = 255
_BITMAP_BITS = 1 << 15
_BLOCK_SCHEMA = (
    "lang string, words bigint, vocabulary binary, hashes binary, codes binary"
)


class PhraseCounts(NamedTuple):
    """``phrases`` has columns ``lang``, ``phrase``, ``size`` (in words) and ``n`` (the count). ``totals`` has the total
    number of ``words`` per ``lang``."""

    phrases: DataFrame
    totals: DataFrame


class Schedule:
    """A Bloom filter that tracks when each phrase became frequent. Each cell holds the stop at which it was first set.

    A phrase hashes to two cells, and a lookup returns the later of their stops. The result is never later than the
    true stop, and never changes once both cells are set.
    """

    def __init__(self, cells: int) -> None:
        self.stops = np.full(1 << (cells - 1).bit_length(), _UNSET_STOP, np.uint8)

    def record(self, frequent_df: DataFrame, stop: int) -> bool:
        """Set the cells for each ``key`` and return whether any was new. Collects bitmaps to bound driver memory."""
        key_halves = explode(array("key", shiftright("key", 32))).alias("half")
        cells = frequent_df.select(key_halves).select(
            col("half").bitwiseAND(len(self.stops) - 1).alias("cell")
        )
        bit = col("cell") % _BITMAP_BITS
        for offset, bitmap in (
            cells.groupBy(col("cell") - bit).agg(bitmap_construct_agg(bit)).collect()
        ):
            indices = offset + np.flatnonzero(
                np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little").view(
                    bool
                )
            )
            self.stops[indices] = np.minimum(self.stops[indices], stop)
        return stop in self.stops

    @staticmethod
    def frequent_from(stops: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return np.maximum(
            stops.take(keys & (len(stops) - 1)),
            stops.take((keys >> 32) & (len(stops) - 1)),
        )


def count_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    shards: int = NUM_SHARDS,
    schedule_cells: int = SCHEDULE_CELLS,
    block_bytes: int = BLOCK_BYTES,
) -> PhraseCounts:
    """Count the phrases of 1 to ``max_words`` words that occur at least ``min_count`` times in ``text``, per ``lang``.

    A-Z is lowercased, and texts are split into segments at ``PHRASE_DELIMITERS`` and into words at spaces and tabs.
    Phrases never span segments, and overlapping occurrences are all counted. A null ``lang`` is treated as ``und`` and
    a null text as empty. Texts are never truncated. Duplicate rows are each counted, with or without an id. Other
    columns are ignored, and an empty table yields no phrases. The last three parameters affect only performance.
    """
    if (
        min(min_count, max_words, shards, schedule_cells) < 1
        or max_words * shards >= _UNSET_STOP
    ):
        raise ValueError(
            f"all parameters must be positive, and max_words times shards below {_UNSET_STOP}"
        )
    lang = coalesce(make_valid_utf8("lang"), lit(UNDETERMINED))
    texts = prepare_for_python_workers(
        docs.select(lang.alias("lang"), sanitize_text().alias("text"))
    )
    blocks_df = texts.mapInArrow(
        partial(_make_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
    )
    shard = pmod(xxhash64(monotonically_increasing_id()), shards)
    blocks = store_blocks(
        blocks_df.withColumn("shard", shard), col("words") + 1, "shard"
    )
    schedule = Schedule(min(schedule_cells, 4 * blocks.tokens + 1))
    with releasing_shuffles(docs.sparkSession):
        counters = _scan_shards(blocks, schedule, min_count, max_words, shards)
        cogrouped = blocks.by_block(blocks.rows).cogroup(blocks.by_block(counters))
        phrases = materialize(
            cogrouped.applyInArrow(
                _resolve_phrase_text, "lang string, phrase string, size int, n bigint"
            )
        )
    return PhraseCounts(
        phrases, blocks.rows.groupBy("lang").agg(F.sum("words").alias("words"))
    )


def _scan_shards(
    blocks: StoredBlocks,
    schedule: Schedule,
    min_count: int,
    max_words: int,
    shards: int,
) -> DataFrame:
    """Scan shards round-robin until no phrase is active, and return the counters that reached ``min_count``."""
    spark = blocks.rows.sparkSession
    buckets = blocks.tasks
    state = IterationStateTable()
    counters = create_empty_df(spark, PACKED_SCHEMA)
    stop = last_activation = 0
    while stop < last_activation + shards:
        broadcast_stops = spark.sparkContext.broadcast(schedule.stops)
        shard_df = blocks.rows.where(col("shard") == stop % shards).select(
            "block", "hashes", "codes"
        )
        count_active = partial(
            _count_active_phrases,
            stops=broadcast_stops,
            max_words=max_words,
            stop=stop,
            shards=shards,
            buckets=buckets,
        )
        counters = state.save(
            merge_counters(
                counters.union(shard_df.mapInArrow(count_active, PACKED_SCHEMA)),
                buckets,
                min_count,
                stop,
            )
        )
        broadcast_stops.destroy()
        stop += 1
        if schedule.record(
            select_frequent(counters.where(col("size") < max_words)), stop
        ):
            last_activation = stop
    return select_frequent(counters)


def _make_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode texts into single-language blocks, with words as vocabulary indices and delimiters as 0."""
    for chunk in rechunk_batches(batches, block_bytes):
        for lang in pc.unique(chunk["lang"]):
            texts = (
                chunk["text"]
                .filter(pc.equal(chunk["lang"], lang))
                .cast(pa.large_binary())
                .to_pylist()
            )
            normalized = (
                b"\n".join([b"", *texts])
                .translate(_NORMALIZATION_TABLE)
                .replace(_BREAK_TOKEN.encode(), f" {_BREAK_TOKEN} ".encode())
            )
            words = split_words(
                pa.array([normalized], pa.large_binary()).view(pa.large_string())
            )
            hashes = hash_strings(words.vocabulary) ^ mix64(
                hash_strings(pa.array([lang]))
            )
            vocabulary_list = pa.LargeListArray.from_arrays(
                [0, len(hashes)], words.vocabulary
            )
            block = {
                "lang": lang.as_py(),
                "words": np.count_nonzero(words.codes),
                "vocabulary": pc.binary_join(
                    vocabulary_list, pa.scalar(" ", pa.large_string())
                )[0]
                .as_buffer()
                .to_pybytes(),
                "hashes": hashes.tobytes(),
                "codes": compress_ints(words.codes),
            }
            yield pa.RecordBatch.from_pylist([block])


def _decode_block(block: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(block["hashes"][0].as_buffer(), np.int64), decompress_ints(
        block["codes"][0].as_py()
    )


def _extend_phrase_keys(keys: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    return mix64(keys.view(np.uint64)).view(np.int64) ^ next_word_hashes


def _count_active_phrases(
    batches: Iterator[pa.RecordBatch],
    stops: Broadcast,
    max_words: int,
    stop: int,
    shards: int,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Count the active phrases in each block, pre-aggregating to one counter per phrase per block."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        hashes, codes = _decode_block(block)
        # Track the end position, key and activation stop of each activated phrase of the current length.
        ends = np.flatnonzero(codes)
        keys = hashes[codes[ends]]
        activated_at = np.zeros(len(ends), np.uint8)
        for size in range(1, max_words + 1):
            if size > 1:
                frequent_from = partial(Schedule.frequent_from, stops.value)
                frequent_at = (
                    frequent_from(hashes)[codes[ends]]
                    if size == 2
                    else frequent_from(keys)
                )
                activated_at = np.maximum(frequent_at, activated_at)
                activated_at = np.maximum(activated_at[:-1], activated_at[1:])
                prefix_indices = np.flatnonzero(
                    (activated_at <= stop) & (np.diff(ends) == 1)
                )
                ends = ends[prefix_indices + 1]
                activated_at = activated_at[prefix_indices]
                keys = _extend_phrase_keys(keys[prefix_indices], hashes[codes[ends]])
            for start in range(max(0, stop - shards + 1), stop + 1):
                if len(active_keys := keys[activated_at == start]):
                    yield count_keys(
                        active_keys,
                        size,
                        start + shards - 1,
                        block["block"][0].as_py(),
                        buckets,
                    )


def _resolve_phrase_text(block: pa.Table, counters: pa.Table) -> pa.Table:
    """Recover the phrase text for the counters that reference this block as containing their phrase."""
    hashes, codes = _decode_block(block)
    vocabulary = pc.split_pattern(block["vocabulary"].cast(pa.string()), " ")[0].values
    counters = counters.sort_by("size")
    keys = hashes[codes]
    phrases = []
    sizes = counters["size"].to_numpy()
    for size in range(1, sizes.max(initial=0) + 1):
        keys = (
            _extend_phrase_keys(keys[:-1], hashes[codes[size - 1 :]])
            if size > 1
            else keys
        )
        target_keys = counters["key"].filter(sizes == size).combine_chunks()
        matches, starts = pc.index_in(keys, target_keys), np.zeros(
            len(target_keys), np.int64
        )
        starts[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        phrases.append(
            pc.binary_join_element_wise(
                *(vocabulary.take(codes[starts + n]) for n in range(size)), " "
            )
        )
    text_columns = {
        "lang": pa.repeat(block["lang"][0], len(counters)),
        "phrase": pa.chunked_array(phrases, pa.string()),
    }
    return pa.table(text_columns | {"size": counters["size"], "n": counters["n"]})
