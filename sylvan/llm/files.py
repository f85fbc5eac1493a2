"""Files that tasks write and read themselves, in any store that Arrow can open.

Names are unique for each attempt of a task, so a task that runs again never touches the
file of another attempt.  A table of written files, made by the tasks that succeeded, says
which files count.
"""

from __future__ import annotations

import posixpath
import uuid

import pyarrow as pa
from pyarrow import fs


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def create(folder: str, stem: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Open a new file in ``folder``; returns its full path and the open file."""
    name = f"{stem}-{uuid.uuid4().hex}{suffix}"
    store, inner = _open_store(folder)
    store.create_dir(inner, recursive=True)
    return posixpath.join(folder, name), store.open_output_stream(posixpath.join(inner, name), compression=None)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access; files on a local or mounted disk are memory-mapped."""
    store, inner = _open_store(path)
    return pa.memory_map(inner) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(inner)


def remove(path: str) -> None:
    """Delete a file that this task made with ``create``."""
    store, inner = _open_store(path)
    store.delete_file(inner)
