"""Executor-side file I/O on shared storage: streaming writes and byte-range reads."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Open an output stream for a fully qualified Hadoop URI. Writes to a hidden file and renames it on success."""
    file_system, path = _resolve_filesystem(uri)
    parent_dir, _, file_name = path.rpartition("/")
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        f"{parent_dir}/_{file_name}.open", compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(f"{parent_dir}/_{file_name}.open", path)


def read_range(uri: str, offset: int = 0, length: int | None = None) -> bytes:
    """Read ``length`` bytes (default: to EOF) from ``offset`` in one request. Raises ``EOFError`` on a short read."""
    file_system, path = _resolve_filesystem(uri)
    with file_system.open_input_file(path) as source:
        expected_length = source.size() - offset if length is None else length
        data = source.read_at(expected_length, offset)
    if len(data) != expected_length:
        raise EOFError(f"{uri} ends before byte {offset + expected_length}")
    return data
