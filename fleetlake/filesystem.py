"""File system utilities for files and directories that are not read or written as tables.

The driver uses the same Hadoop file system as Spark itself, while executor tasks use
Arrow's file systems.
"""

from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import SparkSession

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def join_path(root: str, *parts: str) -> str:
    """Join path parts with single slashes; empty parts are skipped."""
    return "/".join([root.rstrip("/"), *(part.strip("/") for part in parts if part)])


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._store = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, with its scheme and without a trailing slash."""
        return self._store.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        return bool(self._store.globStatus(self._path(pattern)))

    def folders(self, path: str) -> list[str]:
        """Return the sorted names of the immediate subdirectories of ``path``."""
        statuses = self._store.listStatus(self._path(path))
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def make_folder(self, path: str) -> None:
        self._store.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._store.deleteOnExit(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        target_path = self._path(target)
        if self._store.exists(target_path):
            raise FileExistsError(target)
        self._store.mkdirs(target_path.getParent())
        if not self._store.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file atomically, using a temporary file and a rename."""
        temp_path = f"{path}.draft"
        stream = self._store.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_text(self, path: str) -> str:
        stream = self._store.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def make_filesystem_factory(
    spark: SparkSession, root: str
) -> Callable[[], tuple[fs.FileSystem, str]]:
    """Build a factory that returns the Arrow file system and base path (ending in "/") of ``root``.

    The factory is serialized with the task, so executors do not need this package installed.
    """
    scheme, _, path = FileSystem(spark, root).qualified(root).partition(":")
    authority = ""
    if path.startswith("//"):
        authority, _, path = path[2:].partition("/")
    filesystem_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    root_dir = f"/{path.strip('/')}/".replace("//", "/")

    def open_filesystem() -> tuple[fs.FileSystem, str]:
        filesystem, base_path = fs.FileSystem.from_uri(filesystem_uri)
        return filesystem, base_path.rstrip("/") + root_dir

    return open_filesystem
