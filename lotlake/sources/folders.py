"""Utilities for folders and small files on any file system that Spark supports."""

import re
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

# One file or folder, or a list of them.
Paths = str | list[str]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark ignores (`_` or `.` prefix)."""
    file_system, path = _resolve(spark, folder)
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def full_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, for use outside Spark."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toUri().toString()


def escape_glob_path(location: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def list_files(spark: SparkSession, *locations: str) -> DataFrame:
    """List non-empty files with their `path`, `length` and `content` (read only if selected)."""
    return spark.read.format("binaryFile").load(
        list(locations), recursiveFileLookup=True
    )


def read_bytes(spark: SparkSession, file: str, limit: int | None = None) -> bytes:
    """Read a small file in full, or the first `limit` bytes of any file."""
    file_system, path = _resolve(spark, file)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readNBytes(limit) if limit else stream.readAllBytes())


def create_file_atomically(spark: SparkSession, file: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_file = f"{file.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    file_system, path = _resolve(spark, temp_file)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)
    move(spark, temp_file, file)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, raising `FileExistsError` if the target already exists."""
    (file_system, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not (
        file_system.mkdirs(target_path.getParent())
        and file_system.rename(source_path, target_path)
    ):
        raise OSError(f"{source} couldn't be moved to {target}")


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted recursively on application exit."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def _resolve(spark: SparkSession, location: str) -> tuple:
    """Return a location's Hadoop `FileSystem` and `Path`, which PySpark has no public API for."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
