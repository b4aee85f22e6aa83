"""File operations on the cluster's shared storage, for the driver and for executor tasks."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class SharedPath:
    """A path on any Hadoop-compatible file system that Spark can read and write."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        """Return the fully qualified path, including its scheme, which resolves the same way on every node."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create this file with the given text. Raises if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(str(self))


class TemporaryFolder(SharedPath):
    """A uniquely named temporary directory that is deleted on application exit, if not before."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, f"{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def keep(self) -> None:
        """Cancel deletion on exit. The directory can still be deleted with ``discard``."""
        self._fs.cancelDeleteOnExit(self._path)

    def discard(self) -> None:
        self.keep()
        self._fs.delete(self._path, True)


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def sanitize_path_component(name: str) -> str:
    """Escape a data value for use as a single path component, preventing path traversal."""
    return (
        re.sub(r"^\.|[%/\\:\x00-\x1f]", lambda match: f"%{ord(match[0]):02X}", name)
        or "%"
    )


def list_files_in_task(
    folder: str, recursive: bool = False, hidden: bool = False
) -> list[tuple[str, arrow_fs.FileInfo]]:
    """List (path, file info) pairs sorted by path, including dotfiles only if ``hidden``. Safe to call in tasks."""
    filesystem, location = _task_filesystem(folder)
    entries = filesystem.get_file_info(
        arrow_fs.FileSelector(location, allow_not_found=True, recursive=recursive)
    )
    files = (
        entry
        for entry in entries
        if entry.is_file and (hidden or not entry.base_name.startswith("."))
    )
    return [
        (folder + file.path.removeprefix(location), file)
        for file in sorted(files, key=lambda file: file.path)
    ]


def commit_file(temp_path: str, path: str) -> None:
    """Move a completed file to its final path, overwriting any existing file."""
    filesystem, location = _task_filesystem(path)
    filesystem.create_dir(posixpath.dirname(location))
    filesystem.move(_task_filesystem(temp_path)[1], location)


def read_in_task(path: str) -> bytes:
    """Read a file's bytes from inside a task."""
    filesystem, location = _task_filesystem(path)
    with filesystem.open_input_stream(location, compression=None) as stream:
        return stream.read()


def open_in_task(path: str) -> pa.NativeFile:
    """Open a file for random-access reads from inside a task."""
    filesystem, location = _task_filesystem(path)
    return filesystem.open_input_file(location)


@contextmanager
def create_in_task(path: str, staging_dir: str) -> Iterator[pa.NativeFile]:
    """Write a file from inside a task.

    Each task attempt writes to its own temporary file in ``staging_dir`` and moves it to ``path`` only once it is
    complete, so a failed or speculative attempt never exposes a partial file.

    The driver must create ``staging_dir`` first. A task that can't see it raises rather than write to its local disk.
    """
    filesystem, location = _task_filesystem(path)
    _, temp_path = _task_filesystem(f"{staging_dir}/{uuid.uuid4().hex}")
    if filesystem.type_name == "local" and not posixpath.isdir(
        posixpath.dirname(temp_path)
    ):
        raise FileNotFoundError(
            f"{staging_dir} is not on storage that all executors share"
        )
    filesystem.create_dir(posixpath.dirname(location))
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        filesystem.move(temp_path, location)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def _task_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    scheme, authority, location = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), location
    filesystem, root = arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + location
