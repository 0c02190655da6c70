"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import PurePosixPath
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory, identified by a local path or a URI such as ``hdfs://`` or ``s3a://``.

    PySpark has no file system API, so all calls to the Hadoop FileSystem API go through this class.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def address(self) -> str:
        """The fully qualified path, including its scheme, which resolves identically on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def children(self) -> Iterator[str]:
        """Yield the entry names in this directory, or nothing if it does not exist."""
        if self.exists():
            yield from (
                status.getPath().getName()
                for status in self._file_system.listStatus(self._hadoop_path)
            )

    def file_versions(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield the URI, size and modification time of each file at this path or glob."""
        pending = list(self._file_system.globStatus(self._hadoop_path) or [])
        while pending:
            status = pending.pop()
            if status.isDirectory():
                pending += self._file_system.listStatus(status.getPath())
            else:
                yield status.getPath().toString(), status.getLen(), status.getModificationTime()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path or glob."""
        matches = self._file_system.globStatus(self._hadoop_path) or []
        return sum(
            self._file_system.getContentSummary(status.getPath()).getLength()
            for status in matches
        )

    def parquet_schema(self) -> str:
        """Return the native Parquet schema from the file footer, including types Spark does not support."""
        reader_cls = self.spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
        footer = reader_cls.readFooter(
            self.spark._jsc.hadoopConfiguration(), self._hadoop_path
        )
        return footer.getFileMetaData().getSchema().toString()

    def holds_any(self, uris: Iterable[str]) -> bool:
        """Return whether any URI, in ``DataFrame.inputFiles`` format, is at or under this path."""
        base_uri = urlsplit(
            self._file_system.makeQualified(self._hadoop_path).toUri().toString()
        )
        return any(
            (file_uri.scheme, file_uri.netloc) == (base_uri.scheme, base_uri.netloc)
            and PurePosixPath(file_uri.path).is_relative_to(base_uri.path)
            for file_uri in map(urlsplit, uris)
        )

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
