"""Helpers for directory listings and small control files on Hadoop-compatible file systems."""

import re
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession

# Folders created by this run, which it is therefore allowed to delete.
_own_folders: set[str] = set()


class FileEntry(NamedTuple):
    """A file or folder in a listing."""

    path: str
    is_folder: bool

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so Spark readers match it literally."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)


class StorageUsage(NamedTuple):
    """File count and total size in bytes."""

    files: int
    bytes: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List a folder's direct children, sorted by name. A missing folder returns an empty list.

    Names that start with '_' or '.' are skipped, consistent with Spark's readers.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = (
        FileEntry(status.getPath().toString(), status.isDirectory())
        for status in fs.listStatus(hadoop_path)
    )
    return sorted(entry for entry in entries if not entry.name.startswith(("_", ".")))


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last glob match by name, without fetching the other matches from the JVM."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def usage(spark: SparkSession, *paths: str) -> StorageUsage:
    """Return the recursive file count and total size of the paths, ignoring missing paths."""
    resolved_paths = (_resolve_hadoop_path(spark, path) for path in paths)
    summaries = [
        fs.getContentSummary(path) for fs, path in resolved_paths if fs.exists(path)
    ]
    return StorageUsage(
        sum(s.getFileCount() for s in summaries), sum(s.getLength() for s in summaries)
    )


def register_owned_folders(folders: Iterable[str]) -> None:
    """Register newly created folders as owned by this run."""
    _own_folders.update(folders)


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a folder if this run created it; otherwise leave it in place and return False."""
    if folder not in _own_folders:
        return False
    _own_folders.remove(folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.delete(hadoop_path, True)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. Raise if the target already exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


def hidden_sibling_path(spark: SparkSession, path: str, purpose: str) -> str:
    """Return a unique sibling path, prefixed with an underscore so that readers ignore it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    parent, _, name = fs.makeQualified(hadoop_path).toString().rpartition("/")
    return f"{parent}/_{purpose}-{name.replace('=', '-')}-{uuid.uuid4().hex}"


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file or folder to a new path, staging it so no partial copy is visible."""
    staging_path = hidden_sibling_path(spark, target, "draft")
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    copy_args = *_resolve_hadoop_path(spark, source), *_resolve_hadoop_path(
        spark, staging_path
    )
    file_util.copy(*copy_args, False, spark._jsc.hadoopConfiguration())
    rename(spark, staging_path, target)


def replace_with_backup(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, backing up any existing target to a ``_replaced-*`` sibling.

    If the move fails or is interrupted, the backup is restored.
    """
    backup_path = hidden_sibling_path(spark, target, "replaced")
    try:
        if exists(spark, target):
            rename(spark, target, backup_path)
        rename(spark, source, target)
    finally:
        if not exists(spark, target) and exists(spark, backup_path):
            rename(spark, backup_path, target)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent folders as needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str, last: int | None = None) -> bytes:
    """Read a small file, or only the ``last`` bytes of a file of any size."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        if last is not None:
            stream.seek(max(0, fs.getFileStatus(hadoop_path).getLen() - last))
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
