"""Versioned directories whose contents are replaced atomically.

Each version is written to its own subdirectory and published through a commit marker in ``_versions``. The marker
is named after the version number and contains the subdirectory name. The highest number is the current version.
Readers see either the old files or the new ones, and a read that started before a commit can still finish.

Until the first version is published, the contents are the files directly in the root directory.
"""

import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gleanery.sources.storage import (
    exists,
    get_fs_and_path,
    read_first_line,
    write_line,
)


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer publishes the same version number first."""


class Version(NamedTuple):
    number: int
    folder: str


def get_current_version(spark: SparkSession, location: str) -> Version:
    """Return the latest published version. Numbers are contiguous, so binary search avoids a directory listing."""
    published, unpublished = 0, 1
    while exists(spark, _mark(location, unpublished)):
        published = unpublished
        unpublished = 2 * unpublished
    while unpublished - published > 1:
        mid = (published + unpublished) // 2
        if exists(spark, _mark(location, mid)):
            published = mid
        else:
            unpublished = mid
    return _resolve_version(spark, location, published)


def scan_current_version(spark: SparkSession, location: str) -> DataFrame:
    """Read the current version's Parquet files. The scan stays pinned to that version after later commits."""
    return spark.read.parquet(get_current_version(spark, location).folder)


def list_superseded_versions(spark: SparkSession, location: str) -> list[Version]:
    """List the previous versions whose directories still exist, oldest first.

    Expiring them is left to the table owner, since retention depends on how long the table's readers run.
    """
    previous_versions = (
        _resolve_version(spark, location, number)
        for number in range(1, get_current_version(spark, location).number)
    )
    return [version for version in previous_versions if exists(spark, version.folder)]


@contextmanager
def new_version(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a new version's directory path and publish it on exit. If the block raises, the directory is deleted."""
    number = get_current_version(spark, location).number + 1
    dir_name = f"version-{number:06d}-{uuid.uuid4().hex[:12]}"
    try:
        yield f"{location}/{dir_name}"
    except BaseException:
        _delete_owned_dir(spark, f"{location}/{dir_name}")
        raise
    if not _publish(spark, location, number, dir_name):
        _delete_owned_dir(spark, f"{location}/{dir_name}")
        raise ConcurrentWriteError(
            f"version {number} of {location} was published by another writer"
        )


class VersionedWriter:
    """Publish successive versions of a directory, such as a streaming report refreshed after each micro-batch.

    Only the last ``keep`` versions published by this instance are retained, so a reader must finish before ``keep``
    newer versions are published. Versions from other writers and earlier runs are never deleted.
    """

    def __init__(self, location: str, keep: int) -> None:
        if keep < 1:
            raise ValueError("at least the current version must be kept")
        self._location = location
        self._keep = keep
        self._published = deque()

    @contextmanager
    def next_version(self, spark: SparkSession) -> Iterator[str]:
        """Like :func:`new_version`, but also apply retention once the new version is successfully published."""
        with new_version(spark, self._location) as version_dir:
            yield version_dir
        self._published.append(version_dir)
        if len(self._published) > self._keep:
            _delete_owned_dir(spark, self._published.popleft())


def _publish(spark: SparkSession, location: str, number: int, name: str) -> bool:
    """Rename a fully written commit marker into place. Return False if another writer committed first."""
    staging_path = f"{location}/{name}/_mark"
    write_line(spark, staging_path, name)
    fs, marker_path = get_fs_and_path(spark, _mark(location, number))
    fs.mkdirs(marker_path.getParent())
    if not fs.exists(marker_path):
        fs.rename(get_fs_and_path(spark, staging_path)[1], marker_path)
    return read_first_line(spark, _mark(location, number)) == name


def _mark(location: str, number: int) -> str:
    return f"{location}/_versions/{number}"


def _resolve_version(spark: SparkSession, location: str, number: int) -> Version:
    return Version(
        number,
        (
            f"{location}/{read_first_line(spark, _mark(location, number))}"
            if number
            else location
        ),
    )


def _delete_owned_dir(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, own_folder)
    fs.delete(hadoop_path, True)
