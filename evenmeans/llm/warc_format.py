"""Executor-side streaming I/O for WARC 1.1 records, holding at most one chunk in memory."""

import gzip
import io
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

MAX_HEADER_BYTES = 16 << 20

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 4


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and a path within it."""
    scheme, _, location = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )


class RecordWriter:
    """Writes each record as a separate gzip member so that other tools can seek to it."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream

    def begin(
        self, headers: Mapping[str, object], http_headers: bytes, payload_bytes: int
    ) -> None:
        """Start a record, omitting headers whose value is None."""
        fields = {**headers, "Content-Length": len(http_headers) + payload_bytes}
        lines = (
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        )
        self._member = zlib.compressobj(_GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
        self.write(f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + http_headers)

    def write(self, chunk: bytes) -> None:
        self._stream.write(self._member.compress(chunk))

    def end(self) -> None:
        self._stream.write(self._member.compress(b"\r\n\r\n") + self._member.flush())


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open a plain or gzipped archive as an uncompressed byte stream."""
    file_system, location = resolve_file_system(path)
    with io.BufferedReader(
        file_system.open_input_stream(location, None), 1 << 20
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Return the next record's headers keyed by lowercase name, or None at EOF."""
    while (version := stream.readline(MAX_HEADER_BYTES)).isspace():
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"a record begins with {version[:40]!r}")
    headers = {}
    name = ""
    remaining = MAX_HEADER_BYTES
    while (line := stream.readline(remaining)) not in (b"\r\n", b"\n"):
        if not line.endswith(b"\n"):
            raise ValueError("a record's headers do not end")
        remaining -= len(line)
        value = line.decode(errors="replace")
        if value[0] in " \t":
            value = f"{headers.get(name, '')} {value.lstrip()}"
        else:
            name, _, value = value.partition(":")
            name = name.lower()
        headers[name] = value.strip()
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record does not state its length")
    return headers


def _skip_http_headers(stream: BinaryIO, remaining: int) -> int:
    """Skip a content block's leading HTTP headers and return the number of bytes remaining."""
    at_line_start = True
    while remaining and (line := stream.readline(min(remaining, MAX_HEADER_BYTES))):
        remaining -= len(line)
        if at_line_start and line in (b"\r\n", b"\n"):
            break
        at_line_start = line.endswith(b"\n")
    return remaining


def iter_payload_chunks(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """Yield `(headers, chunk, is_last)` for each payload chunk of each record.

    An empty payload yields one empty chunk. HTTP bodies are returned as stored, without decoding
    any transfer encoding.
    """
    while (headers := _read_headers(stream)) is not None:
        remaining = int(headers["content-length"])
        if headers.get("content-type", "").startswith("application/http"):
            remaining = _skip_http_headers(stream, remaining)
        is_last = False
        while not is_last:
            chunk = stream.read(min(remaining, chunk_bytes))
            if len(chunk) < min(remaining, chunk_bytes):
                raise ValueError("the archive ends inside a record")
            remaining -= len(chunk)
            is_last = not remaining
            yield headers, chunk, is_last
