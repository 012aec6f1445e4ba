"""Executor-side helpers that read tar members by indexed offset and track the bytes read."""

from __future__ import annotations

import io
import tarfile
from collections.abc import Iterator
from contextlib import suppress
from itertools import chain
from typing import NamedTuple

import pyarrow as pa

from shardloom.runtime import storage
from shardloom.runtime.batches import Batches, iter_rows
from shardloom.sources import tar_walk
from shardloom.sources.tar_reader import BUFFER_BYTES, to_record_batches

FETCHED_MEMBER_SCHEMA = (
    "shard string, member_pos bigint, member_name string, is_file boolean, content binary, "
    "bytes_read bigint"
)
_FETCHED_MEMBER_TYPES = (
    pa.string(),
    pa.int64(),
    pa.string(),
    pa.bool_(),
    pa.binary(),
    pa.int64(),
)


class StaleOffsetsError(Exception):
    """Raised when a shard has changed since it was indexed."""


class _FetchedMember(NamedTuple):
    shard: str
    member_pos: int
    member_name: str
    is_file: bool
    content: bytes | None
    bytes_read: int


class _ByteCountingFile(io.RawIOBase):
    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._n_bytes = file, 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        n_bytes = self._file.readinto(buffer)
        self._n_bytes += n_bytes
        return n_bytes

    def take_count(self) -> int:
        """Return the number of bytes read since the last call and reset the counter."""
        n_bytes, self._n_bytes = self._n_bytes, 0
        return n_bytes


def fetch_indexed_members(
    folder: str, shard: str, signature: str, entries: Batches
) -> Batches:
    """Fetch a shard's members for the given index entries, which must be sorted by position."""
    location = storage.join(folder, shard)
    first_batch = next(entries)
    stale_error = StaleOffsetsError(
        f"{location} has changed since it was indexed; build the index again"
    )
    columns = ["member_pos", "member_name", "header_offset"]

    def iter_members() -> Iterator[_FetchedMember]:
        with storage.open_read(location) as source:
            if storage.stamp(location) != signature:
                raise stale_error
            byte_counter = _ByteCountingFile(source)
            file = io.BufferedReader(
                byte_counter, _choose_read_ahead_bytes(first_batch)
            )
            stream = (
                tar_walk.open_decompressed(file)
                if first_batch["compressed"][0].as_py()
                else file
            )
            for position, name, offset in iter_rows(
                batch.select(columns) for batch in chain([first_batch], entries)
            ):
                actual_name, content = tar_walk.read_member_at(stream, offset)
                if actual_name != name:
                    raise stale_error
                yield _FetchedMember(
                    shard,
                    position,
                    name,
                    content is not None,
                    content,
                    byte_counter.take_count(),
                )

    return to_record_batches(iter_members(), _FETCHED_MEMBER_TYPES)


def fetch_all_members(folder: str, shard: str) -> Batches:
    """Fetch all members of a shard without an index. An unreadable archive yields no rows."""

    def iter_members() -> Iterator[_FetchedMember]:
        location = storage.join(folder, shard)
        with storage.open_read(location) as source, suppress(
            tar_walk.UnreadableArchiveError
        ):
            byte_counter = _ByteCountingFile(source)
            members = tar_walk.read_validated_archive(
                io.BufferedReader(byte_counter, BUFFER_BYTES)
            )
            for position, (name, content) in enumerate(members):
                yield _FetchedMember(
                    shard,
                    position,
                    name,
                    content is not None,
                    content,
                    byte_counter.take_count(),
                )

    return to_record_batches(iter_members(), _FETCHED_MEMBER_TYPES)


def _choose_read_ahead_bytes(entries: pa.RecordBatch) -> int:
    """Choose a buffer size, reading ahead only for compressed shards or contiguous members."""
    if entries["compressed"][0].as_py():
        return BUFFER_BYTES
    positions, offsets = (
        entries[name].to_numpy() for name in ("member_pos", "header_offset")
    )
    span_bytes = (
        offsets[-1] - offsets[0] if positions[-1] - positions[0] < len(positions) else 0
    )
    return int(min(max(span_bytes // 8, tarfile.BLOCKSIZE), BUFFER_BYTES))
