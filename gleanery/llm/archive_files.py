"""Compressed file I/O performed directly in Spark tasks, on any file system that PyArrow supports."""

import re
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
import zstandard
from pyspark.sql import SparkSession

from gleanery.sources.storage import find_first_file, ensure_directory


def create_empty_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its absolute path. If it already contains files, raise instead of clearing it."""
    if find_first_file(spark, path):
        raise FileExistsError(f"{path} is not empty")
    return ensure_directory(spark, path)


def open_file(path: str) -> pa.NativeFile:
    filesystem, location = _resolve_filesystem(path)
    return filesystem.open_input_file(location)


def write_file(path: str, chunks: Iterable[bytes]) -> int:
    """Write to a hidden temporary file, move it into place, and return its size in bytes.

    A failed task leaves no visible partial file, and a retry overwrites any output from the previous attempt.
    """
    filesystem, location = _resolve_filesystem(path)
    directory, _, name = location.rpartition("/")
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        size = sum(map(stream.write, chunks))
    filesystem.move(temp_path, location)
    return size


def train_dictionary(samples: Sequence[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary of at most ``size`` bytes. Return empty bytes if there are too few samples."""
    size = min(size, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(size, list(samples), k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def make_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames include the content size, a checksum and the dictionary id."""
    return zstandard.ZstdCompressor(
        level, _load_dictionary(dictionary), write_checksum=True
    )


def make_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(_load_dictionary(dictionary))


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _resolve_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
    )
