"""Read the members of tar shards into a DataFrame.

A scan has the columns shard, member_pos, member_name, is_file, content and fault. Reads are
all-or-nothing per archive: an unreadable archive yields a single row with only shard and fault set.

Small archives are read by one task each. To avoid stragglers, large archives are split into byte
ranges, and each task locates the first header in its range. The splits are used only if every
range ends exactly where the next begins. Otherwise, and for compressed archives, which are not
splittable, one task streams the archive in bounded memory.
"""

from __future__ import annotations

import fnmatch
import io
import tarfile
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    expr,
    inline,
    isnull,
    struct,
    when,
)

from shardloom.functions.names import SHARD_GLOB
from shardloom.runtime import storage
from shardloom.runtime.batches import Batches, rows_to_batches, map_batches, iter_rows
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import checkpoint, estimate_task_count
from shardloom.sources import tar_walk

RANGE_BYTES = 16 << 20
BUFFER_BYTES = 1 << 20

_MAX_UNSPLIT_RANGES = 64
_BATCH_BYTES = 2 << 20
# An input split: n_members members from a byte offset, or the whole archive if n_members is null.
_SPLIT_SCHEMA = "shard string, start bigint, first_pos bigint, n_members bigint"
_MEMBER_SCHEMA = (
    "shard string, member_pos bigint, member_name string, is_file boolean, content binary, "
    "fault string"
)
_MEMBER_TYPES = (
    pa.string(),
    pa.int64(),
    pa.string(),
    pa.bool_(),
    pa.binary(),
    pa.string(),
)


class _Member(NamedTuple):
    shard: str
    member_pos: int | None = None
    member_name: str | None = None
    is_file: bool | None = None
    content: bytes | None = None
    fault: str | None = None


class ShardListing(NamedTuple):
    """A folder of shards, with each shard's name and size in bytes."""

    folder: str
    shards: list[tuple[str, int]]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.shards, "shard string, n_bytes bigint")


def list_shards(path: Location, glob: str = SHARD_GLOB) -> ShardListing:
    """List the files in ``path`` that match ``glob``, or ``path`` itself if it is a file."""
    file_info = storage.stat(path)
    if file_info is None:
        raise FileNotFoundError(f"no such file or folder: {path}")
    if not file_info.is_dir:
        return ShardListing(storage.parent(path), [(file_info.name, file_info.n_bytes)])
    matches = [
        (entry.name, entry.n_bytes)
        for entry in storage.list_directory(path)
        if not entry.is_dir and fnmatch.fnmatchcase(entry.name, glob)
    ]
    return ShardListing(storage.qualify(path), matches)


def get_shard_signatures(folder: Location) -> dict[str, str]:
    """Return the signature (``storage.stamp``) of each shard in a folder, keyed by name."""
    signatures = storage.stamps(folder)
    return {
        name: signatures[name]
        for name in signatures
        if fnmatch.fnmatchcase(name, SHARD_GLOB)
    }


def resolve_input_shards(path: Location) -> ShardListing:
    """Resolve a job's input path, which must be a tar file or a folder with at least one shard."""
    listing = list_shards(path)
    if not listing.shards:
        raise FileNotFoundError(f"no {SHARD_GLOB} in {path}")
    if not listing.shards[0][0].endswith(".tar"):
        raise ValueError(f"not a .tar file: {path}")
    return listing


def scan_tar_shards(
    spark: SparkSession,
    path: Location,
    glob: str = SHARD_GLOB,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Scan one archive, or all archives in a folder that match ``glob``."""
    return read_archives(spark, list_shards(path, glob), range_bytes)


def read_archives(
    spark: SparkSession, listing: ShardListing, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Scan the listed archives."""
    splits_df = plan_splits(spark, listing, range_bytes)
    return map_batches(
        splits_df, partial(_read_splits, folder=listing.folder), _MEMBER_SCHEMA
    )


def plan_splits(
    spark: SparkSession, listing: ShardListing, range_bytes: int
) -> DataFrame:
    """Plan input splits. Splitting needs an extra pass, so only oversized archives are split."""
    half_task_bytes = sum(n_bytes for _, n_bytes in listing.shards) // (
        2 * estimate_task_count(spark)
    )
    split_threshold = max(
        range_bytes, min(half_task_bytes, _MAX_UNSPLIT_RANGES * range_bytes)
    )
    splits_df = _plan_whole_archive_splits(
        spark, [shard for shard in listing.shards if shard[1] <= split_threshold]
    )
    oversized = listing._replace(
        shards=[shard for shard in listing.shards if shard[1] > split_threshold]
    )
    if oversized.shards:
        splits_df = splits_df.unionByName(
            _plan_range_splits(spark, oversized, range_bytes)
        )
    return splits_df


def unpack_archives(archives_df: DataFrame) -> DataFrame:
    """Extract members from a DataFrame of archives with ``shard`` and ``content`` columns."""

    def unpack(batches: Batches) -> Batches:
        return to_record_batches(
            member
            for shard, content in iter_rows(batches)
            for member in _read_archive_members(shard, io.BytesIO(content))
        )

    return map_batches(archives_df.select("shard", "content"), unpack, _MEMBER_SCHEMA)


def fail_on_corrupt_archives(members_df: DataFrame) -> DataFrame:
    """Drop the ``fault`` column and add an assertion that fails the job on a corrupt archive."""
    if "fault" not in members_df.columns:
        return members_df
    assertion = expr("assert_true(fault IS NULL, shard || ': ' || fault)")
    # Make every column depend on the assertion so downstream filters cannot hide an error row.
    columns = [name for name in members_df.columns if name != "fault"]
    return members_df.select(inline(array(when(isnull(assertion), struct(columns)))))


def _plan_whole_archive_splits(
    spark: SparkSession, shards: list[tuple[str, int]]
) -> DataFrame:
    """Plan one split per archive, assigned round-robin by size to balance bytes across tasks."""
    num_tasks = max(
        min(
            estimate_task_count(spark, sum(n_bytes for _, n_bytes in shards)),
            len(shards),
        ),
        1,
    )
    sorted_shards = sorted(shards, key=lambda shard: -shard[1])
    splits = [
        (name, 0, 0, None)
        for task in range(num_tasks)
        for name, _ in sorted_shards[task::num_tasks]
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(splits, num_tasks), _SPLIT_SCHEMA
    )


def _plan_range_splits(
    spark: SparkSession, listing: ShardListing, range_bytes: int
) -> DataFrame:
    """Plan one split per range of members, or a single split for an unsplittable archive."""
    num_tasks = estimate_task_count(
        spark, sum(n_bytes for _, n_bytes in listing.shards)
    )
    ranges_df = listing.to_frame(spark).selectExpr(
        "shard", f"explode(sequence(0L, n_bytes - 1, {range_bytes}L)) AS offset"
    )
    counts_df = map_batches(
        ranges_df.repartition(num_tasks),
        partial(
            _count_members_per_range, folder=listing.folder, range_bytes=range_bytes
        ),
        "shard string, offset bigint, start bigint, n_members bigint, fits boolean",
    )
    shard_window = Window.partitionBy("shard")
    cumulative_members = F.sum("n_members").over(shard_window.orderBy("offset"))
    return checkpoint(
        counts_df.withColumn("first_pos", cumulative_members - col("n_members"))
        .withColumn("all_fit", bool_and("fits").over(shard_window))
        .filter("if(all_fit, n_members > 0, offset = 0)")
        .selectExpr(
            "shard", "start", "first_pos", "if(all_fit, n_members, NULL) AS n_members"
        )
    ).repartition(num_tasks)


def open_shard(folder: str, shard: str) -> BinaryIO:
    return io.BufferedReader(
        storage.open_read(storage.join(folder, shard)), BUFFER_BYTES
    )


def _count_members_per_range(
    batches: Batches, folder: str, range_bytes: int
) -> Batches:
    def count_members(shard: str, offset: int) -> dict:
        with open_shard(folder, shard) as file:
            range_stats = tar_walk.count_members_in_range(file, offset, range_bytes)
        return {"shard": shard, "offset": offset, **range_stats._asdict()}

    return rows_to_batches(count_members(*row) for row in iter_rows(batches))


def _enumerate_members(
    shard: str, members: Iterable[tar_walk.Member], first_pos: int
) -> Iterator[_Member]:
    for position, (name, content) in enumerate(members, first_pos):
        yield _Member(shard, position, name, content is not None, content)


def _read_archive_members(shard: str, file: BinaryIO) -> Iterable[_Member]:
    try:
        return _enumerate_members(shard, tar_walk.read_validated_archive(file), 0)
    except tar_walk.UnreadableArchiveError as error:
        return [_Member(shard, fault=str(error))]


def _read_splits(batches: Batches, folder: str) -> Batches:
    def iter_members() -> Iterator[_Member]:
        for shard, start, first_pos, n_members in iter_rows(batches):
            with open_shard(folder, shard) as file:
                if n_members is None:
                    yield from _read_archive_members(shard, file)
                else:
                    members = tar_walk.read_member_range(file, start, n_members)
                    yield from _enumerate_members(shard, members, first_pos)

    return to_record_batches(iter_members())


def to_record_batches(
    members: Iterator[tuple], types: Sequence[pa.DataType] = _MEMBER_TYPES
) -> Batches:
    """Convert named tuples to Arrow batches, bounded by ``content`` size plus per-row overhead."""
    while True:
        rows, n_bytes = [], 0
        for member in members:
            rows.append(member)
            n_bytes += tarfile.BLOCKSIZE + len(getattr(member, "content", None) or b"")
            if n_bytes >= _BATCH_BYTES:
                break
        if not rows:
            return
        yield pa.record_batch(list(map(pa.array, zip(*rows), types)), rows[0]._fields)
