"""A persistent index of member offsets within tar shards.

The tasks that scan the archives write index entries to files of bounded size. A small catalog
records the shards and position ranges in each file, along with each source tar's signature
(``stamp``). Offsets are used only while the tar's signature still matches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lit, zeroifnull

from shardloom.operators.skew import lookup
from shardloom.runtime import storage
from shardloom.runtime.batches import (
    Batches,
    coalesce_batches,
    group_batches_by_key,
    map_batches,
    iter_rows,
)
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import (
    checkpoint,
    new_scratch_location,
    ship_package,
    estimate_task_count,
)
from shardloom.sources import tar_reader, tar_walk
from shardloom.sources.tables import create_file_signatures_df, write_table
from shardloom.sources.tar_fetch import FETCHED_MEMBER_SCHEMA, fetch_indexed_members
from shardloom.sources.tar_source import SETTINGS_FILE, TarMemberDataSource

ENTRIES_PER_FILE = 1 << 15

# A run is a contiguous range of members scanned by one task, identified by its first position.
_ENTRY_SCHEMA = (
    "shard string, run bigint, member_pos bigint, member_name string, header_offset bigint, "
    "content_offset bigint, n_bytes bigint, compressed boolean, fault string"
)
_TEXT, _NUMBER = pa.string(), pa.int64()
_ENTRY_TYPES = (
    _TEXT,
    _NUMBER,
    _NUMBER,
    _TEXT,
    _NUMBER,
    _NUMBER,
    _NUMBER,
    pa.bool_(),
    _TEXT,
)
_CATALOG_SCHEMA = (
    "shard string, stamp string, sweep string, file string, first_pos bigint, last_pos bigint, "
    "fault string"
)


class _IndexEntry(NamedTuple):
    shard: str
    run: int
    member_pos: int | None = None
    member_name: str | None = None
    header_offset: int | None = None
    content_offset: int | None = None
    n_bytes: int | None = None
    compressed: bool | None = None
    fault: str | None = None


class FetchResult(NamedTuple):
    """Fetched members, with the number of tar files and bytes read."""

    members: DataFrame
    n_files: int
    n_bytes: int


@dataclass(frozen=True)
class MemberIndex:
    """An index of the tar shards in ``shards_dir``, stored in ``folder``."""

    folder: str
    shards_dir: str
    catalog: DataFrame

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        shards_dir: Location,
        folder: Location,
        range_bytes: int = tar_reader.RANGE_BYTES,
    ) -> MemberIndex:
        """Incrementally index every ``data*.tar``, reusing existing entries for unchanged shards.

        The new index state is committed atomically at the end.
        """
        build_id = uuid.uuid4().hex
        settings_path = storage.join(folder, SETTINGS_FILE)
        # Capture signatures first so that a shard replaced during the scan is detected as changed.
        signatures = tar_reader.get_shard_signatures(shards_dir)
        unchanged_df = None
        if storage.stat(settings_path):
            signatures_df = create_file_signatures_df(spark, signatures, "shard")
            unchanged_df = cls.load(spark, folder).catalog.join(
                signatures_df, signatures_df.columns, "left_semi"
            )
            for row in unchanged_df.select("shard").distinct().collect():
                del signatures[row.shard]

        listing = tar_reader.list_shards(shards_dir)
        pending = listing._replace(
            shards=[shard for shard in listing.shards if shard[0] in signatures]
        )
        splits_df = tar_reader.plan_splits(spark, pending, range_bytes)
        entries_df = map_batches(
            splits_df, partial(_index_splits, folder=pending.folder), _ENTRY_SCHEMA
        )
        entries_subdir = f"entries/sweep={build_id}"
        writer = entries_df.write.option("maxRecordsPerFile", ENTRIES_PER_FILE)
        writer.parquet(storage.join(folder, entries_subdir))

        catalog_df = (
            spark.read.schema(_ENTRY_SCHEMA)
            .parquet(storage.join(folder, entries_subdir))
            .groupBy(
                "shard",
                "run",
                expr(f"'{entries_subdir}/' || _metadata.file_name AS file"),
            )
            .agg(F.min("member_pos"), F.max("member_pos"), F.max("fault"))
            .drop("run")
            .toDF("shard", "file", "first_pos", "last_pos", "fault")
            .join(
                create_file_signatures_df(spark, signatures, "shard"), "shard", "right"
            )
            .withColumn("sweep", lit(build_id))
        )
        settings = {"shards": listing.folder, "catalog": f"catalogs/{build_id}"}
        catalog_df = (
            catalog_df if unchanged_df is None else catalog_df.unionByName(unchanged_df)
        )
        write_table(catalog_df, storage.join(folder, settings["catalog"]))
        storage.write_json(settings_path, settings)
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: Location) -> MemberIndex:
        settings = storage.read_json(storage.join(folder, SETTINGS_FILE))
        catalog_df = spark.read.schema(_CATALOG_SCHEMA).parquet(
            storage.join(folder, settings["catalog"])
        )
        return cls(storage.qualify(folder), settings["shards"], catalog_df)

    def entries(self) -> DataFrame:
        """Return one row per member with shard, member_pos, member_name and its shard's n_members.

        content_offset is the byte offset of the content in the uncompressed tar, and n_bytes is
        the content size. Both are null unless the member is a regular file.
        """
        by_shard = self.catalog.filter("fault IS NULL").groupBy(
            "shard", "sweep", "stamp"
        )
        member_counts_df = checkpoint(
            by_shard.agg(expr("max(last_pos) + 1 AS n_members"))
        )
        reader = self.catalog.sparkSession.read.schema(f"{_ENTRY_SCHEMA}, sweep string")
        entries_df = reader.parquet(storage.join(self.folder, "entries"))
        return lookup(entries_df, member_counts_df, ["shard", "sweep"]).drop(
            "sweep", "run", "fault"
        )

    def unreadable(self) -> DataFrame:
        """Return the ``shard`` and ``fault`` of each archive that could not be indexed."""
        return self.catalog.filter("fault IS NOT NULL").select("shard", "fault")

    def fetch(self, condition: Column | str) -> FetchResult:
        """Read only the members whose ``entries`` rows match an arbitrary ``condition``.

        A compressed tar must still be decompressed up to its last matching member. The fetch
        fails if a matching shard was replaced after it was indexed.
        """
        folder = self.shards_dir
        matched_df = checkpoint(self.entries().filter(condition))
        num_tasks = estimate_task_count(
            matched_df.sparkSession, matched_df.agg(F.sum("n_bytes")).first()[0] or 0
        )
        range_id = expr(
            f"if(compressed, 0, header_offset div {tar_reader.RANGE_BYTES})"
        )
        matched_df = matched_df.repartition(num_tasks, "shard", range_id)

        def read_members(batches: Batches) -> Batches:
            for key, entries in group_batches_by_key(batches, ["shard", "stamp"]):
                yield from fetch_indexed_members(folder, *key, entries)

        sorted_df = matched_df.sortWithinPartitions("shard", "member_pos")
        members_df = checkpoint(
            map_batches(
                sorted_df,
                lambda batches: coalesce_batches(read_members(batches)),
                FETCHED_MEMBER_SCHEMA,
            )
        )
        read_metrics = members_df.agg(
            count_distinct("shard"), zeroifnull(F.sum("bytes_read"))
        ).first()
        return FetchResult(members_df.drop("bytes_read"), *read_metrics)

    def table(self) -> DataFrame:
        """Return the current members of all shards, with the ``bytes_read`` to fetch each.

        Comparisons of shard, member_pos and member_name with literals are pushed down to skip
        files and bytes, so this enables Python data source filter pushdown on the session. If the
        DataFrame is scanned with different filters, only the filters common to all scans are
        pushed down, so call this method again for each set of filters.
        """
        spark = self.catalog.sparkSession
        ship_package(spark)
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
        spark.dataSource.register(TarMemberDataSource)
        filter_state_path = new_scratch_location(spark, "pushed-filters")
        members_df = spark.read.format(TarMemberDataSource.name()).load(
            self.folder, note=filter_state_path
        )
        # Force replanning: an unfiltered scan would reuse the previous scan's reader.
        return members_df.filter("shard IS NOT NULL")


def _index_splits(batches: Batches, folder: str) -> Batches:
    def iter_entries() -> Iterator[_IndexEntry]:
        for shard, start, first_pos, n_members in iter_rows(batches):
            with tar_reader.open_shard(folder, shard) as file:
                try:
                    member_locations = tar_walk.locate_members(file, start, n_members)
                except tar_walk.UnreadableArchiveError as error:
                    yield _IndexEntry(shard, first_pos, fault=str(error))
                    continue
                for position, member_location in enumerate(member_locations, first_pos):
                    yield _IndexEntry(shard, first_pos, position, *member_location)

    return tar_reader.to_record_batches(iter_entries(), _ENTRY_TYPES)
