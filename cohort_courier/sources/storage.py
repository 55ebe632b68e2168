"""Folder and small-file operations on any file system the cluster is configured for.

Table data never passes through this module; Spark tasks read and write it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

_DATA_FILE_GLOB = "[!_.]*"


class PathSummary(NamedTuple):
    """The recursive size and file count of a path, and the modification time of the path itself."""

    byte_count: int
    file_count: int
    modified: int


class Storage:
    """Wrapper around a Spark session's Hadoop file systems, using the session's credentials."""

    def __init__(self, spark: SparkSession) -> None:
        self._context = spark.sparkContext
        self._path = self._hadoop_class("Path")
        self._local_system = self._hadoop_class("LocalFileSystem")._java_lang_class
        self._configuration = self._context._jsc.hadoopConfiguration()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def is_mounted(self, path: str) -> bool:
        """Return whether the path is on a locally mounted file system, such as a network share."""
        return self.qualified(path).startswith("file:")

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def names(self, folder: str, pattern: str = _DATA_FILE_GLOB) -> list[str]:
        """Return the sorted names in a folder that match a glob. The default excludes Spark's marker files."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        statuses = fs.listStatus(hadoop_path, self._hadoop_class("GlobFilter")(pattern))
        return sorted(status.getPath().getName() for status in statuses)

    def summary(self, path: str) -> PathSummary | None:
        """The totals of a file or folder, added up by the file system; None if there is no such path."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        totals = fs.getContentSummary(hadoop_path)
        return PathSummary(
            totals.getLength(),
            totals.getFileCount(),
            fs.getFileStatus(hadoop_path).getModificationTime(),
        )

    @contextmanager
    def scratch_folder(self, parent: str, keep: bool = False) -> Iterator[str]:
        """Create a temporary folder and delete it on exit, unless `keep` is set.

        This is the only place where the library deletes anything.
        """
        path = f"{parent}/scratch-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"cannot create {path}")
        try:
            yield path
        finally:
            if not keep:
                fs.delete(hadoop_path, True)

    def read_bytes(self, path: str) -> bytes | None:
        """Return the content of a small file, or None if it does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def read_text(self, path: str) -> str | None:
        content = self.read_bytes(path)
        return None if content is None else content.decode()

    def first_line(self, path: str) -> str:
        """Return a file's text up to its first line feed."""
        fs, hadoop_path = self._locate(path)
        buffer = b""
        with closing(fs.open(hadoop_path)) as stream:
            while b"\n" not in buffer and (block := bytes(stream.readNBytes(4096))):
                buffer += block
        return buffer.partition(b"\n")[0].decode(errors="replace")

    def write_text(self, path: str, text: str) -> None:
        """Write a small file atomically, so readers never see a partial write."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())
        self.put_in_place(temp_path, path)

    def put_in_place(self, temp_path: str, path: str) -> None:
        """Rename a completed file to its final path, overwriting an existing file but never a folder."""
        fs, target = self._locate(path)
        if fs.isDirectory(target):
            raise IsADirectoryError(path)
        if fs.exists(target) and not self.is_mounted(path):
            rename_options = self._hadoop_class("Options$Rename")
            file_context = self._hadoop_class("FileContext").getFileContext(
                fs.getUri(), self._configuration
            )
            file_context.rename(
                self._path(temp_path),
                target,
                self._array(rename_options, [rename_options.OVERWRITE]),
            )
        elif not fs.rename(self._path(temp_path), target):
            raise OSError(f"cannot write {path}")

    def move_files(self, folder: str, target: str) -> None:
        """Move a folder's files, except Spark's marker files, into `target`. Fail if a name already exists there."""
        fs, hadoop_path = self._locate(target)
        fs.mkdirs(hadoop_path)
        for name in self.names(folder):
            if self.exists(f"{target}/{name}") or not fs.rename(
                self._path(folder, name), self._path(target, name)
            ):
                raise OSError(f"cannot move {folder}/{name} to {target}")

    def can_concatenate(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")

    def concatenate(self, folder: str) -> str:
        """Merge a folder's files in name order with the file system's native concat, and return the new path."""
        fs, hadoop_path = self._locate(folder)
        statuses = fs.listStatus(
            hadoop_path, self._hadoop_class("GlobFilter")(_DATA_FILE_GLOB)
        )
        part_paths = sorted(
            (status.getPath() for status in statuses if status.getLen()),
            key=lambda part: part.getName(),
        )
        merged_path = self._path(hadoop_path, "whole")
        fs.create(merged_path, False).close()
        fs.concat(merged_path, self._array(self._path, part_paths))
        return merged_path.toString()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._configuration)
        if self._local_system.isInstance(fs):
            # RawLocalFileSystem writes no hidden checksum files, which would go stale when a task rewrites a file.
            fs = fs.getRawFileSystem()
        return fs, hadoop_path

    def _hadoop_class(self, name: str):
        return getattr(self._context._jvm, f"org.apache.hadoop.fs.{name}")

    def _array(self, java_class, items: list):
        array = self._context._gateway.new_array(java_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array
