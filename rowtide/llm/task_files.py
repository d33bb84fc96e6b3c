"""File I/O inside tasks for formats that Spark has no writer for, on any file system that Arrow supports."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


@contextmanager
def created(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed or retried task cannot corrupt the output."""
    file_system, path = _resolve_location(location)
    directory, _, name = path.rpartition("/")
    temp_path = f"{directory}/.{name}.{uuid4().hex}"
    file_system.create_dir(directory)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def opened(location: str) -> pa.NativeFile:
    """Open a file for random access. Files on a mounted file system are memory-mapped, so `read_buffer` is zero-copy."""
    file_system, path = _resolve_location(location)
    return (
        pa.memory_map(path)
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file(path)
    )


def _resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to (file system, path) using Hadoop conventions: no URL escaping, and `s3a` means S3."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", location)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe=":/@"))
