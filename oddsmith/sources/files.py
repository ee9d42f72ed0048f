"""Small-file I/O on any file system that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._folder = self._path(folder)
        self._system = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str | None = None) -> bool:
        """Return whether the directory exists or, if ``name`` is given, whether that entry does."""
        return self._system.exists(
            self._path(self._folder, name) if name else self._folder
        )

    def names(self) -> list[str]:
        """Return the sorted names of direct children; empty if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._folder)
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` rather than overwrite one."""
        temp_path = self._path(self._folder, f"_draft-{uuid.uuid4().hex}")
        target_path = self._path(self._folder, name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._system.makeQualified(self._folder).toString()

    def uri(self) -> str:
        """Return the fully qualified URI, as required by readers outside the JVM."""
        return self._system.makeQualified(self._folder).toUri().toString()

    def remove(self) -> None:
        """Delete the directory recursively. Use only for scratch data this application created."""
        self._system.delete(self._folder, True)

    def remove_at_exit(self) -> None:
        """Delete the directory on application exit. Use only for newly created scratch data."""
        self._system.deleteOnExit(self._folder)
