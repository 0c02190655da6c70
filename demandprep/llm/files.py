"""Streaming I/O for custom file formats from within Spark tasks.

Tasks access files through Arrow filesystems: a shared mount, HDFS, S3, GCS or Azure.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from demandprep.errors import InputError
from demandprep.sources.storage import Location


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its full URI. Raise `InputError` if it is not empty."""
    output_dir = Location(spark, path)
    if any(output_dir.children()):
        raise InputError(f"refusing to write into {path}, which is not empty")
    output_dir.make_folder()
    return output_dir.address


def partition_file_name(suffix: str) -> str:
    """Return the current task's file name. Names are stable across retries and sort in partition order."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def published(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed attempt leaves only a hidden file."""
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_input_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
