"""Write rows as uncompressed tar shards.

Members have a fixed modification time and owner, so the output is byte-for-byte reproducible.
"""

from __future__ import annotations

import tarfile

from pyspark.sql import DataFrame

from shardloom.runtime.storage import Location
from shardloom.sources.segmented_files import (
    SEGMENT_ROWS,
    partition_into_segments,
    write_files,
)

END_OF_ARCHIVE = bytes(2 * tarfile.BLOCKSIZE)

_BLANK_HEADER = tarfile.TarInfo().tobuf(tarfile.GNU_FORMAT)
_SIZE_FIELD = slice(124, 135)
_CHECKSUM_FIELD = slice(148, 154)
_BASE_HEADER_CHECKSUM = int(_BLANK_HEADER[_CHECKSUM_FIELD], 8) - sum(
    _BLANK_HEADER[_SIZE_FIELD]
)


def write_tar_shards(
    members: DataFrame,
    folder: Location,
    shards: DataFrame | None = None,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Write one tar file per ``shard`` and return the shard and n_members of each.

    Each row's member_name and content are written in member_pos order; positions may have gaps.
    Every ``shard`` in ``shards`` is written, as an empty archive if it has no members.
    """
    members = members.select("shard", "member_pos", "member_name", "content")
    return write_tar_segments(
        partition_into_segments(members, "shard", "member_pos", segment_rows),
        folder,
        shards,
    )


def write_tar_segments(
    segments: DataFrame, folder: Location, shards: DataFrame | None = None
) -> DataFrame:
    """Like ``write_tar_shards``, but skip the shuffle for rows already partitioned by segment."""
    written_files = write_files(
        segments.select("shard", "segment", "member_pos", "member_name", "content"),
        folder,
        encode_member,
        END_OF_ARCHIVE,
        expected=None if shards is None else shards.select("shard"),
    )
    return written_files.toDF("shard", "n_members")


def encode_member(name: str, content: bytes | None) -> bytes:
    content = content or b""
    return (
        build_member_header(name, len(content))
        + content
        + bytes(-len(content) % tarfile.BLOCKSIZE)
    )


def build_member_header(name: str, size: int) -> bytes:
    """Build the same header that ``tarfile`` writes for a regular file.

    Building headers with ``tarfile`` dominates the cost of writing small members. When the name
    fits its field, a fast path writes the name, size and checksum into a blank header instead.
    """
    encoded_name = name.encode()
    if len(encoded_name) > tarfile.LENGTH_NAME:
        header = tarfile.TarInfo(name)
        header.size = size
        return header.tobuf(tarfile.GNU_FORMAT, "utf-8")
    buffer = bytearray(_BLANK_HEADER)
    octal_size = b"%011o" % size
    buffer[: len(encoded_name)] = encoded_name
    buffer[_SIZE_FIELD] = octal_size
    buffer[_CHECKSUM_FIELD] = b"%06o" % (
        _BASE_HEADER_CHECKSUM + sum(encoded_name) + sum(octal_size)
    )
    return bytes(buffer)
