"""File I/O for tasks on shared storage: a mounted directory, HDFS or an object store."""

import contextlib
import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator

from pyarrow.fs import FileSystem


def resolve_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow file system and path."""
    if location.startswith("file:"):
        location = "/" + location.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def write_file(folder: str, suffix: str, chunks: Iterable[bytes]) -> str:
    """Write a content-addressed file and return its name.

    Data is written to a temporary file and renamed once complete, so a failed, retried or duplicate task can neither
    leave a partial file under a final name nor change a file that is in use.
    """
    fs, path = resolve_location(folder)
    fs.create_dir(path)
    temp_path = f"{path}/_{uuid.uuid4().hex}.open"
    digest = hashlib.sha256()
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
            digest.update(chunk)
    name = digest.hexdigest()[:32] + suffix
    fs.move(temp_path, f"{path}/{name}")
    return name


@contextlib.contextmanager
def range_reader(folder: str) -> Iterator[Callable[[str, int, int], bytes]]:
    """Yield a function that reads ``length`` bytes at ``offset`` from a named file, keeping the last file open."""
    fs, path = resolve_location(folder)
    open_files = {}

    def close():
        while open_files:
            open_files.popitem()[1].close()

    def read(name: str, offset: int, length: int) -> bytes:
        if name not in open_files:
            close()
            open_files[name] = fs.open_input_file(f"{path}/{name}")
        return open_files[name].read_at(length, offset)

    try:
        yield read
    finally:
        close()
