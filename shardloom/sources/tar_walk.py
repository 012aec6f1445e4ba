"""Walk a tar archive, or one byte range of it, inside a task."""

from __future__ import annotations

import bz2
import gzip
import io
import lzma
import tarfile
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import BinaryIO, NamedTuple

_MAX_CACHED_HEADERS = 100_000
_CORRUPTION_ERRORS = (
    tarfile.TarError,
    EOFError,
    ValueError,
    gzip.BadGzipFile,
    zlib.error,
    lzma.LZMAError,
)
_DECOMPRESSORS = (gzip.GzipFile, bz2.BZ2File, lzma.LZMAFile)

# A name, and the content if the member is a regular file.
Member = tuple[str, bytes | None]


class UnreadableArchiveError(Exception):
    """The message is one of zero_bytes, not_a_tar and cut_or_damaged."""


class RangeCount(NamedTuple):
    """Where a range's members start, how many there are, and if they end where the next start."""

    start: int
    n_members: int
    fits: bool


class MemberLocation(NamedTuple):
    """Where a member lies in the uncompressed archive. Only a regular file has a content."""

    name: str
    header_offset: int
    content_offset: int | None
    n_bytes: int | None
    compressed: bool


def read_validated_archive(file: BinaryIO) -> Iterator[Member]:
    """Check an archive, compressed or not, to its end, and only then give its members."""
    return _members(*_walk_archive(file))


def read_member_range(file: BinaryIO, start: int, n_members: int) -> Iterator[Member]:
    """Some consecutive members of an uncompressed archive."""
    return _members(*_walk_member_range(file, start, n_members))


def read_member_at(file: BinaryIO, header_offset: int) -> Member | tuple[None, None]:
    """The member at an offset of an uncompressed archive, if there is one."""
    try:
        return next(read_member_range(file, header_offset, 1), (None, None))
    except _CORRUPTION_ERRORS:
        return None, None


def locate_members(
    file: BinaryIO, start: int, n_members: int | None
) -> Iterator[MemberLocation]:
    """The places of a run of members, or without ``n_members`` of a whole, checked archive."""
    is_whole = n_members is None
    archive, headers = (
        _walk_archive(file) if is_whole else _walk_member_range(file, start, n_members)
    )
    compressed = isinstance(archive.fileobj, _DECOMPRESSORS)

    def place_of(header: tarfile.TarInfo) -> MemberLocation:
        content = (header.offset_data, header.size) if header.isreg() else (None, None)
        return MemberLocation(header.name, header.offset, *content, compressed)

    return map(place_of, headers)


def open_decompressed(file: BinaryIO) -> BinaryIO:
    """The plain bytes of a compressed archive. Seeking backwards in them starts all over."""
    return _open_tar_any_compression(file).fileobj


def _walk_archive(file: BinaryIO) -> tuple[tarfile.TarFile, Iterable[tarfile.TarInfo]]:
    archive = None
    try:
        archive = _open_tar_any_compression(file)
        headers = deque(_iter_headers(archive), maxlen=_MAX_CACHED_HEADERS)
    except (*_CORRUPTION_ERRORS, OSError) as error:
        # Only bzip2 reports damage as a plain OSError. A failing store must fail the task.
        if (
            not isinstance(error, _CORRUPTION_ERRORS)
            and str(error) != "Invalid data stream"
        ):
            raise
        unopened = "not_a_tar" if file.seek(0, io.SEEK_END) else "zero_bytes"
        raise UnreadableArchiveError(
            unopened if archive is None else "cut_or_damaged"
        ) from error
    if len(headers) < _MAX_CACHED_HEADERS:
        return archive, headers
    archive = _open_tar_any_compression(file)
    return archive, _iter_headers(archive)


def _walk_member_range(
    file: BinaryIO, start: int, n_members: int
) -> tuple[tarfile.TarFile, Iterable[tarfile.TarInfo]]:
    archive = _open_tar(file, start)
    return archive, islice(_iter_headers(archive), n_members)


def count_members_in_range(file: BinaryIO, offset: int, range_bytes: int) -> RangeCount:
    """Count the members of one byte range, without reading what comes before it."""
    size = file.seek(0, io.SEEK_END)
    try:
        _open_tar(file)
        start, end = (
            _find_member_boundary(file, at, size)
            for at in (offset, offset + range_bytes)
        )
        if start >= end:
            return RangeCount(start, 0, fits=start == end)
        archive, n_members = _open_tar(file, start), 0
        for _ in _iter_headers(archive):
            n_members += 1
            if end <= archive.offset and end < size:
                break
        return RangeCount(start, n_members, fits=end in (archive.offset, size))
    except _CORRUPTION_ERRORS:
        return RangeCount(0, 0, fits=False)


def _open_tar(file: BinaryIO, offset: int = 0, mode: str = "r:") -> tarfile.TarFile:
    file.seek(offset)
    return tarfile.open(fileobj=file, mode=mode, encoding="utf-8", errors="replace")


def _open_tar_any_compression(file: BinaryIO) -> tarfile.TarFile:
    try:
        return _open_tar(file)
    except tarfile.ReadError:
        return _open_tar(file, mode="r:*")


def _iter_headers(archive: tarfile.TarFile) -> Iterator[tarfile.TarInfo]:
    """Walk an archive. Where ``tarfile`` would stop in silence at a broken header, this raises."""
    while (header := archive.next()) is not None:
        archive.members.clear()
        yield header
    archive.fileobj.seek(archive.offset)
    if archive.fileobj.read(tarfile.BLOCKSIZE).strip(b"\0"):
        raise tarfile.ReadError("cut or damaged header")


def _members(
    archive: tarfile.TarFile, headers: Iterable[tarfile.TarInfo]
) -> Iterator[Member]:
    for header in headers:
        yield header.name, (
            archive.extractfile(header).read() if header.isreg() else None
        )


def _find_member_boundary(file: BinaryIO, offset: int, size: int) -> int:
    """The end of the first member with a header from ``offset`` on, or else the file's size.

    Its end is taken because its start is in doubt: extended headers may precede the one found.
    """
    if offset == 0:
        return 0
    for position in range(
        offset + -offset % tarfile.BLOCKSIZE, size, tarfile.BLOCKSIZE
    ):
        try:
            archive = _open_tar(file, position)
        except _CORRUPTION_ERRORS:
            continue
        if archive.offset > position:
            return min(archive.offset, size)
    return size
