"""On-disk storage for token ids, compressed per document with a shared Zstandard dictionary.

Short documents have too little context to compress well on their own, and compressing documents together prevents
random access. A dictionary trained on serialized id arrays supplies that context. A store is a directory containing:

``dictionary``
    The raw dictionary bytes. Empty if the corpus was too small to train one.
``shard-NNNNN.tokens``
    A range of documents in ascending id order: a header with the token id width and the dictionary's SHA-256, one frame
    per document, an index of each document's id, frame location and token count, and a footer with the index offset.
``manifest``
    A Parquet table with one row per shard. It is written last, so its presence marks the store as complete.
"""

import hashlib
import struct
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    count,
    exists,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from gleanery.llm.archive_files import (
    make_compressor,
    make_decompressor,
    open_file,
    train_dictionary,
    create_empty_folder,
    write_file,
)
from gleanery.llm.batches import to_binary_array, rechunk_batches, lengths_to_offsets
from gleanery.llm.corpus import select_texts
from gleanery.llm.tokens import ID_DTYPE, Encoder
from gleanery.parallel import get_full_parallelism
from gleanery.session import configure_arrow_batch_size
from gleanery.sources.storage import qualify_path

MAGIC = b"GLTOKEN1"
HEADER, FOOTER = "<8sB32s", "<q8s"
INDEX_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("offset", "<i8"), ("size", "<i4"), ("n_tokens", "<i4")]
)

_HEADER_BYTES = struct.calcsize(HEADER)
_FOOTER_BYTES = struct.calcsize(FOOTER)
_TOKENS_PER_READ = 1 << 20
_MANIFEST_SCHEMA = "shard int, first_id bigint, last_id bigint, documents bigint, tokens bigint, bytes bigint"


class CorruptStoreError(ValueError):
    """A shard is damaged, or was written with another dictionary."""


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    dictionary_bytes: int = 112_640,
    sample_slices: int = 2000,
    slice_length: int = 2048,
    level: int = 3,
    shard_documents: int = 250_000,
) -> DataFrame:
    """Tokenize all documents into a new store and return its manifest.

    Writes one shard per shuffle partition, or more if needed to limit each to about ``shard_documents`` documents. This
    bounds the index that a writer or reader holds in memory, regardless of the session configuration.

    The dictionary is trained on the token ids of at most ``sample_slices`` slices of ``slice_length`` characters,
    sampled by hash from documents of all lengths. It affects only file size. A null or empty text is stored as just the
    end id. Rows with duplicate ids are all stored, ordered by text. Each text is one frame regardless of length, other
    columns are ignored, and an empty table produces a store with no shards.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    num_docs, num_distinct_ids = texts.agg(
        count("*"), approx_count_distinct("doc_id")
    ).first()
    configure_arrow_batch_size(spark)
    folder, stored_type = create_empty_folder(spark, folder), np.dtype(
        "<u2" if encoder.largest_id < 1 << 16 else "<u4"
    )
    serialize = partial(_serialize, encoder=encoder, stored_type=stored_type)
    sample_df = _sample_text_slices(
        texts, num_distinct_ids, sample_slices, slice_length
    )
    samples = (
        sample_df.mapInArrow(serialize, "doc_id bigint, ids binary")
        .toArrow()["ids"]
        .to_pylist()
    )
    dictionary = train_dictionary(samples, dictionary_bytes)
    write_file(f"{folder}/dictionary", [dictionary])

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_shard(
            serialize(batches), folder, stored_type.itemsize, dictionary, level
        )

    min_shards = -(-num_docs // shard_documents)
    has_enough_partitions = min_shards <= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = (
        texts.repartitionByRange("doc_id")
        if has_enough_partitions
        else texts.repartitionByRange(min_shards, "doc_id")
    )
    shards = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_shard, _MANIFEST_SCHEMA
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    first_token = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    shards.withColumn("first_token", first_token).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for each stored document.

    ``ids`` holds little-endian uint32 values. If ``doc_ids`` is given, only shards that may contain them are opened,
    and only their frames are fetched. Corrupt data raises :class:`CorruptStoreError` or a Zstandard error.
    """
    shards = spark.read.parquet(f"{folder}/manifest")
    if doc_ids is not None:
        requested_ids = lit(list(doc_ids)).cast("array<bigint>")
        shards = shards.where(
            exists(
                requested_ids,
                lambda doc_id: doc_id.between(col("first_id"), col("last_id")),
            )
        )
    read_shards = partial(
        _read_shards, folder=qualify_path(spark, folder), doc_ids=doc_ids
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return (
        shards.select("shard", "first_token")
        .repartition(get_full_parallelism(spark))
        .mapInArrow(read_shards, schema)
    )


def _sample_text_slices(
    texts: DataFrame, num_distinct_ids: int, num_slices: int, slice_length: int
) -> DataFrame:
    """Sample slices from as many documents as possible. If there are few, take several evenly spaced slices of each."""
    # Downsample during the scan so that all tasks combined emit only a small multiple of the sample size.
    id_hash = xxhash64("doc_id")
    downsample_factor = max(1, num_distinct_ids // (4 * num_slices))
    slices_per_doc = -(-num_slices // max(1, num_distinct_ids))
    stride = greatest(ceil(length("text") / slices_per_doc), lit(slice_length)).cast(
        "int"
    )
    starts = explode(sequence(lit(1), greatest(length("text"), lit(1)), stride))
    sampled = texts.where(pmod(id_hash, downsample_factor) == 0).withColumn(
        "start", starts
    )
    sliced = sampled.withColumn(
        "text", substring("text", col("start"), slice_length)
    ).distinct()
    return sliced.orderBy(xxhash64("doc_id", "start"), "text").limit(num_slices)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:05d}.tokens"


def _serialize(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, stored_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches):
        ids, offsets = encoder.encode(chunk["text"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "ids": to_binary_array(ids.astype(stored_type), offsets),
            }
        )


def _write_shard(
    serialized: Iterator[pa.RecordBatch],
    folder: str,
    width: int,
    dictionary: bytes,
    level: int,
) -> Iterator[pa.RecordBatch]:
    first_batch = next(serialized, None)
    if first_batch is None:
        return
    compress = make_compressor(dictionary, level).compress
    index = []

    def iter_shard_bytes() -> Iterator[bytes]:
        yield struct.pack(HEADER, MAGIC, width, hashlib.sha256(dictionary).digest())
        offset = _HEADER_BYTES
        for batch in chain([first_batch], serialized):
            entries = []
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), batch["ids"].to_pylist()
            ):
                yield (frame := compress(ids))
                entries.append((doc_id, offset, len(frame), len(ids) // width))
                offset += len(frame)
            index.append(np.array(entries, INDEX_DTYPE))
        yield from (entries.tobytes() for entries in index)
        yield struct.pack(FOOTER, offset, MAGIC)

    shard = TaskContext.get().partitionId()
    file_size = write_file(_shard_path(folder, shard), iter_shard_bytes())
    entries = np.concatenate(index)
    yield pa.record_batch(
        {
            "shard": pa.array([shard], pa.int32()),
            "first_id": [int(entries["doc_id"][0])],
            "last_id": [int(entries["doc_id"][-1])],
            "documents": [len(entries)],
            "tokens": [int(entries["n_tokens"].sum())],
            "bytes": [file_size],
        }
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str, doc_ids: Sequence[int] | None
) -> Iterator[pa.RecordBatch]:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        path = _shard_path(folder, shard["shard"])
        with open_file(f"{folder}/dictionary") as file:
            dictionary = file.read()
        with open_file(path) as file:
            width, index = _read_index(file, path, dictionary)
            decompress = make_decompressor(dictionary).decompress
            starts = shard["first_token"] + lengths_to_offsets(index["n_tokens"])[:-1]
            rows = (
                np.arange(len(index))
                if doc_ids is None
                else np.flatnonzero(np.isin(index["doc_id"], doc_ids))
            )
            # Coalesce adjacent frames into a single read.
            split_points = (
                np.flatnonzero(
                    (np.diff(rows) > 1)
                    | (np.diff(starts[rows] // _TOKENS_PER_READ) > 0)
                )
                + 1
            )
            for run in np.split(rows, split_points) if len(rows) else []:
                entries = index[run]
                frame_offsets, token_counts = lengths_to_offsets(
                    entries["size"]
                ), entries["n_tokens"].astype(np.int64)
                frames = memoryview(
                    file.read_at(frame_offsets[-1], entries["offset"][0])
                )
                buffers = [
                    decompress(frames[begin:end])
                    for begin, end in pairwise(frame_offsets)
                ]
                if not np.array_equal(
                    [len(buffer) for buffer in buffers], token_counts * width
                ):
                    raise CorruptStoreError(
                        f"the index of {path} does not match its frames"
                    )
                ids = to_binary_array(
                    np.frombuffer(b"".join(buffers), f"<u{width}").astype(ID_DTYPE),
                    lengths_to_offsets(token_counts),
                )
                doc_id = entries["doc_id"].copy()
                yield pa.record_batch(
                    {
                        "doc_id": doc_id,
                        "start": starts[run],
                        "n_tokens": token_counts,
                        "ids": ids,
                    }
                )


def _read_index(
    file: pa.NativeFile, path: str, dictionary: bytes
) -> tuple[int, np.ndarray]:
    index_end = file.size() - _FOOTER_BYTES
    if index_end < _HEADER_BYTES:
        raise CorruptStoreError(f"{path} is not a complete shard")
    header_magic, width, dictionary_hash = struct.unpack(
        HEADER, file.read_at(_HEADER_BYTES, 0)
    )
    index_start, footer_magic = struct.unpack(
        FOOTER, file.read_at(_FOOTER_BYTES, index_end)
    )
    if (
        header_magic != MAGIC
        or footer_magic != MAGIC
        or not _HEADER_BYTES <= index_start <= index_end
        or (index_end - index_start) % INDEX_DTYPE.itemsize
    ):
        raise CorruptStoreError(f"{path} is not a complete shard")
    if dictionary_hash != hashlib.sha256(dictionary).digest():
        raise CorruptStoreError(f"{path} was written with another dictionary")
    return width, np.frombuffer(
        file.read_at(index_end - index_start, index_start), INDEX_DTYPE
    )
