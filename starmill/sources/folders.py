"""Lightweight metadata operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed with the session's Hadoop configuration. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        root = self._path(path)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(root)
        self.uri = self._root.toString()

    def _child(self, name: str):
        return self._path(self._root, name)

    def resolve(self, name: str) -> str:
        """Resolve a relative name to a URI. Absolute URIs are returned unchanged."""
        return name if ":/" in name else f"{self.uri}/{name}"

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._root)

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._fs.exists(self._child(name))

    def names(self, name: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it is missing."""
        entries = self._fs.listStatus(self._child(name)) if self.exists(name) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if the target already exists."""
        temp_path = self._child(f"_{uuid.uuid4().hex}.pending")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.exists(target_path) and self._fs.rename(temp_path, target_path):
            return True
        self._fs.delete(temp_path, False)
        return False

    def make_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its URI."""
        temp_dir = self._child(name)
        if self._fs.exists(temp_dir):
            raise FileExistsError(temp_dir.toString())
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()
