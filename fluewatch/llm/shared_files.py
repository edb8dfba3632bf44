"""Task-side file I/O for formats Spark does not support, on any file system available to PyArrow."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow.fs import FileSystem

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3"} | {
    scheme: scheme for scheme in ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")
}


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to a PyArrow URI. Jobs call this up front to fail fast on an unsupported file system."""
    scheme, _, rest = uri.partition(":")
    if scheme not in _SCHEMES:
        raise ValueError(
            f"tasks cannot open files under {scheme}: use one of {', '.join(sorted(_SCHEMES))}"
        )
    return f"{_SCHEMES[scheme]}:{rest}"


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(to_arrow_uri(uri))
    return file_system.open_input_file(path)


@contextmanager
def whole_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file and move it to `uri` on success, so task retries replace the whole file."""
    file_system, path = FileSystem.from_uri(to_arrow_uri(uri))
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)
