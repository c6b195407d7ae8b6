"""Directory operations on any Hadoop-compatible file system: local disk, HDFS or an object store."""

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_HEAD_BYTES = 1 << 15


class Folder:
    """A directory accessed through the session's Hadoop configuration. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_type(self._path, name)

    def qualified(self) -> str:
        """Return the fully qualified path, for readers that do not know the session's default file system."""
        return self._files.makeQualified(self._path).toString()

    def contains(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with this name."""
        return self._files.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names_descending(self, pattern: str = "*") -> Iterator[str]:
        """Iterate over the names matching a glob pattern in descending order, fetching each lazily from the JVM."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return (
            statuses[index].getPath().getName()
            for index in reversed(range(len(statuses)))
        )

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_child(self, name: str) -> str:
        """Create a subdirectory if it does not exist, and return its path."""
        self._files.mkdirs(self._child(name))
        return f"{self.location}/{name}"

    def make_temporary_child(self, prefix: str) -> tuple[str, Callable[[], None]]:
        """Create a unique subdirectory, deleted on application exit. Return its path and an early cleanup function."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        location = self.make_child(name)
        child_path = self._child(name)
        self._files.deleteOnExit(child_path)

        def cleanup() -> None:
            self._files.delete(child_path, True)
            self._files.cancelDeleteOnExit(child_path)

        return location, cleanup


def group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group non-empty text files by header line, including its line ending. Only the start of each file is read."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path_type = getattr(jvm, "org.apache.hadoop.fs.Path")
    uri_type = getattr(jvm, "java.net.URI")
    codec_factory = getattr(
        jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(hadoop_conf)

    def read_header(uri: str) -> tuple[str, str]:
        file = path_type(uri_type(uri))
        stream = file.getFileSystem(hadoop_conf).open(file)
        codec = codec_factory.getCodec(file)
        try:
            head_bytes = bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(
                    _HEAD_BYTES
                )
            )
        finally:
            stream.close()
        return (
            "".join(
                head_bytes.decode("utf-8-sig", "replace")
                .lstrip("\r\n")
                .partition("\n")[:2]
            ),
            file.toString(),
        )

    files = spark.read.text(path).inputFiles()
    files_by_header = {}
    with ThreadPoolExecutor(min(len(files) // 100 + 1, 64)) as pool:
        for header, file in pool.map(read_header, files):
            if header:
                files_by_header.setdefault(header, []).append(file)
    return files_by_header
