"""Binary file I/O for tasks, in a directory shared by all executors."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from courseloom.sources.files import resolve_hadoop_path


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, defaulting to the scheme and host that Spark would use."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified URI. Raises `FileExistsError` if the path exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    return full_uri(spark, path)


def _resolve(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to `uri`, so a failed or retried task leaves no partial file there."""
    file_system, path = _resolve(uri)
    temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)


class MappedFolder:
    """A fully written shared directory whose files are memory-mapped by the workers.

    A locally mounted directory is mapped in place. For any other file system, Spark downloads it once per
    machine. Either way, a machine's workers share one copy in the page cache instead of loading it onto their heaps.
    """

    def __init__(self, spark: SparkSession, uri: str):
        parsed_uri = urlparse(uri)
        self._path = unquote(parsed_uri.path)
        self._mounted = parsed_uri.scheme == "file"
        self._maps: dict[str, np.ndarray] = {}
        if not self._mounted:
            spark.sparkContext.addFile(uri, recursive=True)

    def __getstate__(self) -> dict:
        return {**vars(self), "_maps": {}}

    def __getitem__(self, name: str) -> np.ndarray:
        """Return a file as a memory-mapped array of unsigned 64-bit integers."""
        if name not in self._maps:
            folder = (
                self._path
                if self._mounted
                else SparkFiles.get(posixpath.basename(self._path))
            )
            with pa.memory_map(f"{folder}/{name}") as file:
                self._maps[name] = np.frombuffer(file.read_buffer(), "<u8")
        return self._maps[name]
