"""Streaming file I/O from Spark tasks on any filesystem that PyArrow supports."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

BUFFER_BYTES = 1 << 20
# Map Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def open_file(path: str) -> pa.NativeFile:
    """Open a Spark-style path for random-access reading."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def publishing(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``path`` once the write completes.

    If the executor is lost, the attempt leaves at most a hidden file, which readers ignore.
    """
    filesystem, fs_path = _resolve_filesystem(path)
    parent_dir, filename = posixpath.split(fs_path)
    filesystem.create_dir(parent_dir)
    temp_path = posixpath.join(parent_dir, f".{filename}.{uuid.uuid4().hex}")
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, host, fs_path = re.fullmatch(
        r"(?:(\w+):(?://([^/]*))?)?(.*)", path, re.S
    ).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), fs_path
    return fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}://{host}{quote(fs_path)}"
    )
