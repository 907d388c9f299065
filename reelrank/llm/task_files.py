"""Files on shared storage as tasks see them, for formats that need ranges of bytes."""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import BinaryIO
from urllib.parse import urlsplit
from uuid import uuid4

from pyarrow import ArrowException, fs

# Reads that follow each other closely are served by one request of this size.
_READ_AHEAD_BYTES = 1 << 20
# Hadoop's names for stores that Arrow knows by another.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def require_supported_filesystem(uri: str) -> None:
    """Fail before any task starts if Arrow, through which tasks open files, lacks this store."""
    try:
        _resolve_uri(uri)
    except (ArrowException, OSError) as reason:
        raise ValueError(
            f"tasks cannot open {uri}; use a shared file system, HDFS, S3 or GCS ({reason})"
        ) from reason


def open_for_range_reads(uri: str) -> BinaryIO:
    """A seekable view of the file at ``uri`` that fetches only what is read."""
    store, path = _resolve_uri(uri)
    return io.BufferedReader(store.open_input_file(path), _READ_AHEAD_BYTES)


@contextmanager
def create_whole(uri: str) -> Iterator[BinaryIO]:
    """A stream whose file appears at ``uri`` only once it is complete.

    Until then it has a hidden name of its own, so a task that is lost or runs twice does no harm.
    """
    store, path = _resolve_uri(uri)
    unfinished = f"{path.rpartition('/')[0]}/_unfinished-{uuid4().hex}"
    with store.open_output_stream(
        unfinished, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    store.move(unfinished, path)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and the path within it, for a full URI in Hadoop's unescaped form."""
    scheme, host = urlsplit(uri)[:2]
    store, root = _get_filesystem(_ARROW_SCHEMES.get(scheme, scheme), host)
    return store, root + uri.removeprefix(f"{scheme}:").removeprefix(f"//{host}")


@cache
def _get_filesystem(scheme: str, host: str) -> tuple[fs.FileSystem, str]:
    store, root = fs.FileSystem.from_uri(f"{scheme}://{host}/")
    return store, root.rstrip("/")
