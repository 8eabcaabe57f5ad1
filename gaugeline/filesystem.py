"""File operations not covered by the DataFrame API, for any file system Spark is configured to use."""

import errno
import uuid
from collections.abc import Callable
from contextlib import closing

import pyarrow.fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Non-retryable errors caused by the path itself.
_PERMANENT_ERRNOS = (errno.ELOOP, errno.ENAMETOOLONG, errno.ENOENT, errno.ENOTDIR)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the location's absolute path without scheme, host or trailing slash."""
    return _resolve_hadoop_path(spark, location)[1].toUri().getPath().rstrip("/")


def get_root_uri(spark: SparkSession, location: str) -> str:
    """Return the root URI of the location's file system, with a trailing slash."""
    return _resolve_hadoop_path(spark, location)[1].toUri().resolve("/").toString()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(path) or not fs.rename(temp_path, path):
        fs.delete(temp_path, False)
        raise (FileExistsError if fs.exists(path) else OSError)(
            f"Could not create {location}"
        )


def create_temp_dir(spark: SparkSession, location: str) -> Callable[[], None]:
    """Create a directory that is deleted on application exit, and return a callback to delete it earlier."""
    fs, path = _resolve_hadoop_path(spark, location)
    if fs.exists(path):
        raise FileExistsError(location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)

    def cleanup() -> None:
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    return cleanup


def to_arrow_location(spark: SparkSession, location: str) -> str:
    """Convert a Spark location to an absolute local path or an Arrow-compatible URI."""
    uri = _resolve_hadoop_path(spark, location)[1].toUri()
    scheme, rest = uri.toASCIIString().split(":", 1)
    return (
        uri.getPath()
        if scheme == "file"
        else f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
    )


def get_arrow_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a location produced by ``to_arrow_location``."""
    is_local = location.startswith("/")
    fs, path = (
        (pyarrow.fs.LocalFileSystem(), location)
        if is_local
        else pyarrow.fs.FileSystem.from_uri(location)
    )
    return fs, path.rstrip("/")


def get_task_filesystem(
    spark: SparkSession, location: str
) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path that Python tasks use to access a Spark location."""
    return get_arrow_filesystem(to_arrow_location(spark, location))


def is_mounted(fs: pyarrow.fs.FileSystem) -> bool:
    """Return whether the file system is local, so files can be opened by path for random-access reads and writes."""
    return isinstance(fs, pyarrow.fs.LocalFileSystem)


def list_files_recursive(
    fs: pyarrow.fs.FileSystem, path: str
) -> list[pyarrow.fs.FileInfo]:
    """List all files under ``path`` recursively. A file path returns that file; a missing path, an empty list."""
    if (info := fs.get_file_info(path)).is_file:
        return [info]
    entries = fs.get_file_info(
        pyarrow.fs.FileSelector(path, allow_not_found=True, recursive=True)
    )
    return [entry for entry in entries if entry.is_file]


def is_safe_relative_path(path: str) -> bool:
    """Return whether a path is free of directory traversal (``..``) and null bytes."""
    return ".." not in path.split("/") and "\0" not in path


def open_under_base(
    fs: pyarrow.fs.FileSystem, base: str, path: str
) -> pyarrow.NativeFile | None:
    """Open an absolute path in a task with ``base`` as the root. Return None if it escapes ``base`` or is not a file."""
    try:
        if (
            path.startswith("/")
            and is_safe_relative_path(path)
            and fs.get_file_info(base + path).is_file
        ):
            return fs.open_input_file(base + path)
    except OSError as error:
        if error.errno not in _PERMANENT_ERRNOS:
            raise
    return None
