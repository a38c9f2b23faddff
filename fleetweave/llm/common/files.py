"""Streaming binary file I/O for tasks on a shared file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem

from fleetweave.storage.files import to_arrow_uri

_BUFFER_BYTES = 1 << 20


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = FileSystem.from_uri(to_arrow_uri(uri))
    return filesystem.open_input_file(path)


@contextmanager
def create_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``name`` on success.

    A failed task leaves at most a hidden temporary file. Writes must be idempotent: every attempt
    of a task must produce the same content.
    """
    filesystem, folder = FileSystem.from_uri(folder_uri)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    filesystem.move(temp_path, f"{folder}/{name}")
