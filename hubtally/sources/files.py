"""Helpers for small files and directories on any file system accessible to the session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def holds(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._files.exists(self._locate(name))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in `subdir`, or an empty list if it doesn't exist."""
        path = self._locate(subdir)
        if not self._files.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(path)
        )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        final_path = self._locate(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def create(self, name: str) -> None:
        """Create a subdirectory if it doesn't exist."""
        self._files.mkdirs(self._locate(name))

    def move(self, src: str, dst: str) -> None:
        """Rename a file or subdirectory."""
        if not self._files.rename(self._locate(src), self._locate(dst)):
            raise OSError(f"can't move {self.path}/{src} to {dst}")

    def remove(self, name: str) -> None:
        """Recursively delete a path. Use only for paths the caller created in this run."""
        path = self._locate(name)
        self._files.cancelDeleteOnExit(path)
        self._files.delete(path, True)

    def remove_at_exit(self, name: str) -> None:
        """Mark a path for deletion on application exit. Use only for paths the caller created in this run."""
        self._files.deleteOnExit(self._locate(name))

    def _locate(self, name: str):
        return self._to_path(f"{self.path}/{name}")
