"""Arrow and NumPy helpers for tasks that process text in batches."""

import gc
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20


def slice_by_bytes(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of about ``max_bytes`` each to bound a task's peak memory. Texts are never split."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.flatnonzero(np.diff(byte_offsets // max_bytes, prepend=-1))
    return [
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    ]


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Concatenate and split batches at row boundaries so that each holds about ``max_bytes`` of ``text``."""
    # Workers are reused across tasks, and the previous task's models are only freed by garbage collection.
    gc.collect()
    remainder = []
    for batch in filter(len, batches):
        release_memory()
        combined = pa.concat_batches([*remainder, batch])
        *full_chunks, last_chunk = (
            combined[row_slice]
            for row_slice in slice_by_bytes(combined["text"], max_bytes)
        )
        yield from full_chunks
        remainder = [last_chunk]
    yield from remainder
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Otherwise each allocator retains its peak allocation from earlier tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_runs(offsets: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the words, so each distinct word is processed once."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    is_word = pc.binary_length(words).to_numpy() > 0
    if not is_word.all():
        words = words.filter(is_word)
        offsets = lengths_to_offsets(is_word)[offsets]
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert runs of 64-bit hashes to an ``array<bigint>`` column."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values.view(np.int64)
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert runs of numbers to a ``binary`` column of their raw bytes, without copying the values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a binary column. The inverse of :func:`to_binary_array`."""
    large_binary = column.cast(pa.large_binary())
    array = (
        large_binary.combine_chunks()
        if isinstance(large_binary, pa.ChunkedArray)
        else large_binary
    )
    item_size = np.dtype(dtype).itemsize
    _, byte_offsets, data = array.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(array) + 1, 8 * array.offset
    )
    offsets = (byte_offsets - byte_offsets[0]) // item_size
    return np.frombuffer(data or b"", dtype, offsets[-1], byte_offsets[0]), offsets
