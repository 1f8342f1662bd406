"""Access archive files from executors and find the gzip members that start in a byte range."""

import io
import zlib
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

from pyarrow import fs

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_SIGNATURE = b"WARC/"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 2**13
_BUFFER_BYTES = 2**20
# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BYTES = 65535


class GzipMember(NamedTuple):
    """A gzip member's byte offsets and decompressed record. ``content`` is None if corrupt."""

    start: int
    end: int
    content: bytes | None


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)


def compress_record(record: bytes) -> bytes:
    """Compress a record into a standalone gzip member."""
    return zlib.compress(record, wbits=_GZIP_WBITS)


def read_members_in_range(
    path: str, size: int, start: int, end: int
) -> Iterator[GzipMember]:
    """Yield the gzip members of a byte range. Ranges covering a file yield each member once.

    A range owns the members that start inside it. The first is found by scanning for the gzip magic
    bytes. A candidate is trusted only if consecutive valid members run from it to the end of the
    file, or for longer than a stored deflate block. This rules out archives embedded in a record's
    payload. The few members just before a corrupt region cannot pass this check, so they belong to
    the range that reaches them by reading sequentially, which also reports the corruption.
    """
    file_system, fs_path = resolve_file_system(path)
    with io.BufferedReader(file_system.open_input_file(fs_path), _BUFFER_BYTES) as file:
        position = _find_next_magic(file, start, end) if start else 0
        while position < end:
            chain = _MemberChain(file, size, position)
            if position and not chain.is_trusted():
                position = _find_next_magic(file, position + 1, end)
                continue
            while chain.position < end or not chain.is_trusted():
                if not (member := chain.take()):
                    yield GzipMember(chain.position, chain.position, None)
                    break
                yield member
            position = _find_next_magic(file, chain.position + 1, end)


class _MemberChain:
    """A lookahead reader over the consecutive valid members starting at ``position``."""

    def __init__(self, file: io.BufferedReader, size: int, position: int):
        self.position = self._reached = position
        self._file, self._size = file, size
        self._ahead: deque[GzipMember] = deque()

    def take(self) -> GzipMember | None:
        """Consume and return the next member, or None if no valid member starts here."""
        if not self._ahead and not self._extend():
            return None
        self.position = self._ahead[0].end
        return self._ahead.popleft()

    def is_trusted(self) -> bool:
        """Return whether the remaining chain reaches EOF or is too long to be inside a payload."""
        while self._reached < min(self._size, self.position + _MAX_STORED_BYTES + 1):
            if not self._extend():
                return False
        return True

    def _extend(self) -> bool:
        if member := _read_member_at(self._file, self._reached):
            self._ahead.append(member)
            self._reached = member.end
        return member is not None


def _find_next_magic(file: io.BufferedReader, start: int, end: int) -> int:
    """Return the offset of the next gzip magic bytes, or ``end`` if none start in the range."""
    for position in range(start, end, _CHUNK_BYTES):
        file.seek(position)
        if (
            offset := file.read(_CHUNK_BYTES + len(_GZIP_MAGIC) - 1).find(_GZIP_MAGIC)
        ) >= 0:
            return min(position + offset, end)
    return end


def _read_member_at(file: io.BufferedReader, start: int) -> GzipMember | None:
    """Read the member at ``start``; return None unless it has a WARC header and valid checksum."""
    file.seek(start)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        chunk = file.read(_CHUNK_BYTES)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            return None
        if not chunk or not _WARC_SIGNATURE.startswith(content[: len(_WARC_SIGNATURE)]):
            return None
    if b"\r\n\r\n" not in content:
        return None
    return GzipMember(
        start, file.tell() - len(decompressor.unused_data), bytes(content)
    )
