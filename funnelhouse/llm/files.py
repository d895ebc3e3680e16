"""Binary file I/O by path or URI, for tasks that write or seek in formats Spark cannot read."""

import os
import posixpath
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    if not urlsplit(location).scheme:
        return FileSystem.from_uri(os.path.abspath(location))
    return FileSystem.from_uri(quote(location, safe=":/@"))


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def read_bytes(location: str) -> bytes:
    """Read the entire contents of a small file."""
    with open_file(location) as file:
        return file.read()


def create_file(location: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    filesystem, path = _resolve_filesystem(location)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)
