"""Look up the training-set counts of the n-grams ending at each token of a corpus.

The count table grows with the corpus, so it is neither collected nor broadcast. The corpus is stored as blocks of
whole documents. Each block sends its distinct n-grams and local training counts to hash-partitioned shards, and each
shard responds with the global totals. A frequent n-gram is shuffled only once per block, which avoids skew. Each
(block, shard) pair is packed into one row, at about 9 bytes per n-gram. More shards mean shorter rows, down to one
n-gram per row as in a plain join, so no step iterates over these rows in Python.

N-grams are identified by 64-bit hashes. Counts are not pruned.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrays_zip, coalesce, inline, lit

from gleanery.llm.batches import (
    to_binary_array,
    from_binary_array,
    rechunk_batches,
    hash_strings,
    mix64,
    lengths_to_offsets,
    offsets_to_run_indices,
    positions_in_runs,
    split_words,
)
from gleanery.llm.blocks import StoredBlocks, store_blocks
from gleanery.llm.corpus import prepare_for_python_workers, select_texts
from gleanery.scratch import materialize

BLOCK_BYTES = 6 << 20
SHARDS_PER_TASK = 2

# Words never contain whitespace, so a newline is a safe end-of-text marker.
_END_TOKEN = "\n"
_BLOCK_SCHEMA = "doc_ids array<bigint>, training array<boolean>, lengths array<bigint>, vocabulary binary, codes binary"


class TrainingTotals(NamedTuple):
    """Number of documents, tokens and distinct tokens in the training set."""

    documents: int
    tokens: int
    distinct: int


class CountedCorpus(NamedTuple):
    """Stored ``blocks`` and their count responses (``answers``). Cogroup by block and call :func:`iter_token_counts`."""

    blocks: StoredBlocks
    answers: DataFrame
    totals: TrainingTotals


def count_ngrams(
    docs: DataFrame, training: Column, order: int, block_bytes: int = BLOCK_BYTES
) -> CountedCorpus:
    """Look up training counts for all n-grams of up to ``order`` tokens (lowercased words plus an end-of-text marker)."""
    texts = prepare_for_python_workers(
        select_texts(docs, coalesce(training, lit(False)).alias("training"))
    )
    block_rows = texts.mapInArrow(
        partial(_make_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
    )
    blocks = store_blocks(
        block_rows, aggregate("lengths", lit(0).cast("bigint"), lambda acc, x: acc + x)
    )
    training_docs = blocks.rows.select(inline(arrays_zip("training", "lengths"))).where(
        "training"
    )
    num_docs, num_tokens = training_docs.selectExpr(
        "count(*)", "coalesce(sum(lengths), 0)"
    ).first()

    responses = []
    for size in range(1, order + 1):
        build_requests = partial(
            _build_count_requests, size=size, shards=SHARDS_PER_TASK * blocks.tasks
        )
        requests = blocks.rows.mapInArrow(
            build_requests, "shard int, block bigint, keys binary, counts binary"
        )
        # Shards are equal in size, so assigning them round-robin keeps the tasks balanced.
        by_shard = requests.repartitionById(blocks.tasks, "shard").groupBy("shard")
        totals = by_shard.applyInArrow(
            _answer_count_requests,
            "shard int, block bigint, totals binary, seen bigint",
        )
        responses.append(materialize(totals).withColumn("size", lit(size)))
    vocab_size = responses[0].agg(F.sum("seen")).first()[0] or 0
    return CountedCorpus(
        blocks,
        reduce(DataFrame.union, responses).drop("seen"),
        TrainingTotals(num_docs, num_tokens, vocab_size),
    )


def iter_token_counts(
    block: pa.Table, responses: pa.Table, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the training-set and within-document counts of each token's n-gram, in ascending order of n-gram size."""
    offsets = lengths_to_offsets(block["lengths"][0].values.to_numpy())
    doc_indices = offsets_to_run_indices(offsets)
    responses = responses.sort_by("shard")
    sizes = responses["size"].to_numpy()
    for size, keys in enumerate(_ngram_keys(block, offsets, order), 1):
        totals = from_varints(responses["totals"].filter(sizes == size))
        ngram_codes = np.unique(keys, return_inverse=True)[1]
        doc_ngram_codes = pd.factorize(ngram_codes * len(offsets) + doc_indices)[0]
        yield totals[ngram_codes], np.bincount(doc_ngram_codes)[doc_ngram_codes]


def compress_ints(values: np.ndarray) -> bytes:
    """Compress mostly small non-negative integers by splitting them into byte planes and applying Zstandard."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def decompress_ints(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        compressed[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        value_bytes[:, byte_index] = plane
    return value_bytes.view("<i8").ravel()


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode runs of non-negative integers as ``binary`` varints: 7 bits per byte, with the high bit marking the last."""
    byte_offsets = lengths_to_offsets(np.maximum(1, (np.frexp(values)[1] + 6) // 7))
    data = (
        (
            np.repeat(values, np.diff(byte_offsets))
            >> (7 * positions_in_runs(byte_offsets))
        )
        & 127
    ).astype(np.uint8)
    data[byte_offsets[1:] - 1] |= 128
    return to_binary_array(data, byte_offsets[offsets])


def from_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    data = from_binary_array(column, np.uint8)[0]
    byte_offsets = np.append(0, np.flatnonzero(data >= 128) + 1)
    return np.diff(
        lengths_to_offsets(
            (data & 127).astype(np.int64) << (7 * positions_in_runs(byte_offsets))
        )[byte_offsets]
    )


def _make_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, block_bytes):
        words = split_words(pc.ascii_lower(chunk["text"]))
        vocabulary = np.append(
            hash_strings(words.vocabulary), hash_strings(pa.array([_END_TOKEN]))
        )
        block = {
            "doc_ids": chunk["doc_id"].to_numpy(),
            "training": chunk["training"].to_pylist(),
            "lengths": np.diff(words.offsets) + 1,
            "vocabulary": vocabulary.tobytes(),
            "codes": compress_ints(
                np.insert(words.codes, words.offsets[1:], len(vocabulary) - 1)
            ),
        }
        yield pa.RecordBatch.from_pylist([block])


def _ngram_keys(
    block: pa.Table | pa.RecordBatch, offsets: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield the hash of the n-gram ending at each token, by ascending size. Contexts never cross document boundaries."""
    keys = token_hashes = np.frombuffer(block["vocabulary"][0].as_buffer(), np.uint64)[
        decompress_ints(block["codes"][0].as_py())
    ]
    yield keys
    for _ in range(1, order):
        contexts = np.roll(keys, 1)
        contexts[offsets[:-1]] = 0
        keys = mix64(contexts) ^ token_hashes
        yield keys


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], size: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        lengths = block["lengths"][0].values.to_numpy()
        *_, keys = _ngram_keys(block, lengths_to_offsets(lengths), size)
        is_training = np.repeat(block["training"][0].as_py(), lengths)
        training_keys = np.sort(keys[is_training])
        keys = np.sort(keys)
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
        counts = np.diff(
            np.searchsorted(training_keys, keys), append=len(training_keys)
        )
        # Each shard owns a contiguous hash range, so responses sorted by shard align with the sorted keys.
        shard_ids = (
            ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
        ).astype(np.int32)
        offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))
        yield pa.record_batch(
            {
                "shard": shard_ids[offsets[:-1]],
                "block": pa.repeat(block["block"][0], len(offsets) - 1),
                "keys": to_binary_array(keys, offsets),
                "counts": to_varints(counts, offsets),
            }
        )


def _answer_count_requests(asked: pa.Table) -> pa.Table:
    keys, offsets = from_binary_array(asked["keys"], np.uint64)
    ngram_codes = pd.factorize(keys)[0]
    totals = np.bincount(ngram_codes, from_varints(asked["counts"])).astype(np.int64)
    # The first row also carries the number of distinct training n-grams in this shard.
    distinct_counts = np.pad([np.count_nonzero(totals)], (0, len(asked) - 1))
    encoded_totals = to_varints(totals[ngram_codes], offsets)
    return pa.table(
        {
            "shard": asked["shard"],
            "block": asked["block"],
            "totals": encoded_totals,
            "seen": distinct_counts,
        }
    )
