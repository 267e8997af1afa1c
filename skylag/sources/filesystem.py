"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed via the Hadoop FileSystem API with the session's config and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        input_path = self._hadoop_path(path)
        self._files = input_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(input_path)

    @property
    def path(self) -> str:
        """The fully qualified path, including the scheme, for Spark readers and writers."""
        return self._path.toString().rstrip("/")

    @property
    def uri(self) -> str:
        """The percent-encoded path, in the same format as ``_metadata.file_path``."""
        return self._hadoop_path(self._path.toString()).toUri().toString().rstrip("/")

    @property
    def arrow_uri(self) -> str:
        """The URI for ``pyarrow.fs.FileSystem.from_uri``, for tasks that open files directly."""
        uri = (
            self._hadoop_path(self._path.toString()).toUri().toASCIIString().rstrip("/")
        )
        return uri.replace("s3a:", "s3:", 1) if uri.startswith("s3a:") else uri

    def enclosing(self) -> Folder:
        """Return this directory, or the nearest existing parent if the path is a file or glob."""
        path = self._path
        while not self._files.isDirectory(path) and not path.isRoot():
            path = path.getParent()
        return Folder(self._spark, path.toString())

    def walk(self) -> Iterator[str]:
        """Recursively yield every file path, including hidden files, one directory at a time.

        The root path may also be a file or a glob.
        """
        if self._files.exists(self._path):
            return self._walk([self._files.getFileStatus(self._path)])
        matches = self._files.globStatus(self._path)
        if not matches:
            raise FileNotFoundError(self.path)
        return self._walk(matches)

    def contains(self, name: str) -> bool:
        """Return whether a file or subdirectory called ``name`` exists in this directory."""
        return self._files.exists(self._hadoop_path(self._path, name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file or subdirectory."""
        return self._files.getContentSummary(
            self._hadoop_path(self._path, name)
        ).getLength()

    def read(self, name: str) -> str:
        """Read a small file in this directory as text."""
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        """Read a small file in this directory as bytes."""
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        temp_path = self._hadoop_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()
        target_path = self._hadoop_path(self._path, name)
        if self.contains(name) or not self._files.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def _walk(self, statuses) -> Iterator[str]:
        entries = sorted(
            (status.getPath().toString(), status.isDirectory()) for status in statuses
        )
        for path, is_dir in entries:
            if is_dir:
                yield from self._walk(self._files.listStatus(self._hadoop_path(path)))
            else:
                yield path
