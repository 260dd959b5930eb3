"""Files that tasks write and read themselves, in a folder shared by all executors."""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or absolute path, and the path on it; ``file:/x`` is what Hadoop writes for ``file:///x``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def open_to_read(uri: str) -> pa.NativeFile:
    """A file with random access, memory-mapped where the file system allows it."""
    system, path = locate(uri)
    return pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)
