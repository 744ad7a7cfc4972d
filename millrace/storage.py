"""File access that works on both the driver and executors, with any Arrow file system."""

from __future__ import annotations

import json
import os
import posixpath
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from typing import Any, BinaryIO

from pyarrow import fs

CHUNK_BYTES = 1 << 20
DRAFT_PREFIX = ".draft-"

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+]*):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)


@cache
def _open_store(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/")


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    uri = _URI.fullmatch(location)
    store = (uri["scheme"], uri["authority"] or "") if uri else ("file", "")
    filesystem, root = _open_store(*store)
    return filesystem, root + absolute_path(location)


def absolute_path(location: str) -> str:
    """Return the absolute path of a location, without its scheme and host."""
    uri = _URI.fullmatch(location)
    return uri["path"].rstrip("/") if uri else os.path.abspath(location)


def join(folder: str, *names: str) -> str:
    """Join ``names`` onto ``folder``, rejecting path traversal since names often come from data."""
    for name in names:
        if name.startswith("/") or ".." in name.split("/"):
            raise ValueError(f"{name!r} is not a path below {folder!r}")
    return posixpath.join(folder, *names)


def unique_name() -> str:
    return uuid.uuid4().hex


def _get_file_type(location: str) -> fs.FileType:
    filesystem, path = _resolve(location)
    return filesystem.get_file_info(path).type


def exists(location: str) -> bool:
    return _get_file_type(location) != fs.FileType.NotFound


def is_file(location: str) -> bool:
    return _get_file_type(location) == fs.FileType.File


def make_folder(location: str) -> str:
    filesystem, path = _resolve(location)
    filesystem.create_dir(path)
    return location


class RunScopedFolder:
    """A new folder under ``parent``. Only this run writes to it, so it is safe to delete."""

    def __init__(self, parent: str) -> None:
        self.location = make_folder(join(parent, f"millrace-{unique_name()}"))

    def remove(self, *names: str) -> None:
        """Delete a subfolder, or the entire folder if no names are given."""
        filesystem, path = _resolve(join(self.location, *names))
        filesystem.delete_dir(path)


def list_folder(folder: str, recursive: bool = False) -> dict[str, fs.FileInfo]:
    """Return a folder's entries keyed by relative path, or an empty dict if it does not exist."""
    filesystem, path = _resolve(folder)
    entries = filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    )
    return {entry.path[len(path) + 1 :]: entry for entry in entries}


def file_sizes(location: str) -> Iterator[int]:
    """Yield the size of a file, or of each data file under a folder, listing subfolders lazily."""
    filesystem, path = _resolve(location)
    if is_file(location):
        yield filesystem.get_file_info(path).size
        return
    for name, entry in list_folder(location).items():
        if not _is_hidden(name):
            yield from (
                [entry.size] if entry.is_file else file_sizes(join(location, name))
            )


def list_data_files(folder: str) -> dict[str, fs.FileInfo]:
    """Recursively list the files Spark would read, excluding markers, checksums and temp files."""
    return {
        name: entry
        for name, entry in list_folder(folder, recursive=True).items()
        if entry.is_file and not any(map(_is_hidden, name.split("/")))
    }


def require_empty(folder: str) -> None:
    if next(file_sizes(folder), None) is not None:
        raise FileExistsError(f"{folder} is not empty")


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def open_file(location: str) -> BinaryIO:
    filesystem, path = _resolve(location)
    return filesystem.open_input_file(path)


def read_chunks(source: BinaryIO) -> Iterator[bytes]:
    while chunk := source.read(CHUNK_BYTES):
        yield chunk


def read_bytes(location: str) -> bytes:
    with open_file(location) as source:
        return source.read()


def read_json(location: str) -> Any:
    return json.loads(read_bytes(location))


@contextmanager
def create_file(location: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it to ``location`` on success.

    Each attempt uses its own hidden temporary file, so a retried or speculative task cannot
    corrupt another attempt's output.
    """
    filesystem, path = _resolve(location)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = posixpath.join(folder, DRAFT_PREFIX + unique_name())
    target = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with target:
            yield target
        filesystem.move(temp_path, path)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise


def write_bytes(location: str, content: bytes) -> str:
    with create_file(location) as target:
        target.write(content)
    return location


def write_json(location: str, value: Any) -> str:
    return write_bytes(location, json.dumps(value).encode())


@dataclass(frozen=True)
class Journal:
    """An append-only log of small JSON files, numbered consecutively from 1.

    Concurrent writers are not supported.
    """

    location: str

    def last(self) -> int:
        """Return the entry count by exponential search, as listing slows down as the log grows."""
        upper_bound = 1
        while exists(self._file(upper_bound)):
            upper_bound *= 2
        numbers = range(1, upper_bound)
        return bisect_left(
            numbers, True, upper_bound // 2, key=lambda n: not exists(self._file(n))
        )

    def read(self, number: int) -> Any:
        return read_json(self._file(number))

    def write(self, number: int, entry: Any) -> None:
        if exists(self._file(number)):
            raise RuntimeError(f"another writer changed {self.location}")
        write_json(self._file(number), entry)

    def _file(self, number: int) -> str:
        return join(self.location, f"{number:010d}.json")


def modified_millis(location: str) -> int:
    filesystem, path = _resolve(location)
    return filesystem.get_file_info(path).mtime_ns // 1_000_000


def move(source: str, target: str) -> None:
    filesystem, source_path = _resolve(source)
    _, target_path = _resolve(target)
    filesystem.create_dir(posixpath.dirname(target_path))
    filesystem.move(source_path, target_path)


def is_local(location: str) -> bool:
    return isinstance(_resolve(location)[0], fs.LocalFileSystem)


def set_modified(location: str, epoch_micros: int) -> None:
    if not is_local(location):
        raise OSError(
            f"modification times can be set only on mounted storage, not on {location}"
        )
    os.utime(absolute_path(location), ns=(epoch_micros * 1000, epoch_micros * 1000))
