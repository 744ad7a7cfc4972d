"""Whole-file compression in bounded memory."""

from __future__ import annotations

import bz2
import gzip
import shutil
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from typing import Any, BinaryIO

from millrace.storage import CHUNK_BYTES, read_chunks

_GZIP_WBITS = 16 + zlib.MAX_WBITS

# Supported output codecs and their file extensions.
EXTENSIONS = {"gzip": ".gz", "bzip2": ".bz2", "deflate": ".deflate", "zip": ".zip"}

_COMPRESSORS = {
    "gzip": partial(zlib.compressobj, wbits=_GZIP_WBITS),
    "bzip2": bz2.BZ2Compressor,
    "deflate": zlib.compressobj,
}


def compress(source: BinaryIO, target: BinaryIO, codec: str, name: str) -> None:
    """Compress ``source`` into ``target``. A zip archive gets a single entry called ``name``."""
    if codec == "zip":
        with (
            zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive,
            archive.open(name, "w", force_zip64=True) as entry,
        ):
            shutil.copyfileobj(source, entry, CHUNK_BYTES)
        return
    compressor = _COMPRESSORS[codec]()
    target.writelines(map(compressor.compress, read_chunks(source)))
    target.write(compressor.flush())


def _decompress_deflate(source: BinaryIO) -> Iterator[bytes]:
    decompressor = zlib.decompressobj()
    while not decompressor.eof:
        compressed = decompressor.unconsumed_tail or source.read(CHUNK_BYTES)
        decompressed = decompressor.decompress(compressed, CHUNK_BYTES)
        if not compressed and not decompressed and not decompressor.eof:
            raise EOFError("the compressed data ends early")
        yield decompressed
    if decompressor.unused_data or source.read(1):
        raise ValueError("other bytes follow the compressed data")


def _decompress_bzip2(source: BinaryIO) -> Iterator[bytes]:
    """Decompress every stream in a file. Python's reader would ignore a corrupt later stream."""
    compressed = source.read(CHUNK_BYTES)
    while compressed:
        decompressor = bz2.BZ2Decompressor()
        while not decompressor.eof:
            if decompressor.needs_input and not (
                compressed := compressed or source.read(CHUNK_BYTES)
            ):
                raise EOFError("the compressed data ends early")
            yield decompressor.decompress(compressed, CHUNK_BYTES)
            compressed = b""
        compressed = decompressor.unused_data or source.read(CHUNK_BYTES)


def _decompress_zip(source: BinaryIO) -> Iterator[bytes]:
    with zipfile.ZipFile(source) as archive:
        for entry in archive.infolist():
            yield from read_chunks(archive.open(entry))


# Supported input codecs, keyed by file extension.
DECOMPRESSORS = {
    ".gz": lambda source: read_chunks(gzip.GzipFile(fileobj=source, mode="rb")),
    ".bz2": _decompress_bzip2,
    ".deflate": _decompress_deflate,
    ".zip": _decompress_zip,
}


class CorruptFileError(ValueError):
    """Raised when a file is truncated or invalid for its codec."""


class _ErrorTrackingFile:
    """File wrapper that records storage errors, since codecs raise ``OSError`` for bad data too."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self.error: OSError | None = None

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._source.read(size)
        except OSError as error:
            self.error = error
            raise

    def __getattr__(self, name: str) -> Any:
        return getattr(self._source, name)


def decompress(source: BinaryIO, extension: str) -> Iterator[bytes]:
    """Yield the decompressed content of a file in chunks.

    Raises ``CorruptFileError``, possibly mid-iteration, if any part of the file is invalid.
    Storage errors propagate unchanged, because a retry may succeed.
    """
    if not source.read(1):
        raise CorruptFileError("the file is empty")
    source.seek(0)
    tracked_source = _ErrorTrackingFile(source)
    try:
        yield from DECOMPRESSORS[extension](tracked_source)
    except MemoryError:
        raise
    except Exception as error:
        raise tracked_source.error or CorruptFileError(str(error)) from None
