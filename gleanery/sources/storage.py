"""Path and file utilities backed by the same Hadoop FileSystem that Spark uses."""

from typing import Any

from pyspark.sql import SparkSession

BOM = "\ufeff"


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def ensure_directory(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def list_subdirectories(spark: SparkSession, folder: str) -> list[str]:
    """List the immediate subdirectories of ``folder``, excluding hidden ones such as Spark's staging directories."""
    fs, glob_pattern = get_fs_and_path(spark, f"{folder}/[^_.]*")
    return sorted(
        status.getPath().toString()
        for status in fs.globStatus(glob_pattern)
        if status.isDirectory()
    )


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files under ``folder`` recursively, using the content summary to avoid fetching a file listing."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount()


def find_first_file(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` if it is a file, otherwise a file directly inside it. Hidden and empty files are ignored."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    files = fs.listFiles(hadoop_path, False)
    while files.hasNext():
        status = files.next()
        if status.getLen() and not status.getPath().getName().startswith(("_", ".")):
            return status.getPath().toString()
    return None


def read_first_line(spark: SparkSession, path: str, encoding: str = "UTF-8") -> str:
    """Read the first line of an uncompressed file, stripping any byte order mark."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(
        java_io.InputStreamReader(fs.open(hadoop_path), encoding)
    )
    try:
        return (reader.readLine() or "").removeprefix(BOM)
    finally:
        reader.close()


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a single-line metadata file, overwriting any existing file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(f"{line}\n".encode())
    finally:
        stream.close()
