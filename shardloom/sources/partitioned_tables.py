"""Partition-level overwrite for Parquet tables, so a rerun replaces only its own partitions.

The tables use Spark's standard layout, so any reader can load them with partition pruning. Spark's
dynamic partition overwrite deletes the whole partition directory, including unrelated files, and
leaves stale data in partitions with no new rows. This module numbers the part files instead: new
files replace those with the same number, and higher-numbered files are truncated to zero rows.

Each task writes the rows it already holds, so no data is shuffled and a large partition is written
in parallel by all tasks that hold its rows. Files are published only after all have been staged.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shardloom.runtime import storage
from shardloom.runtime.batches import (
    Batches,
    rows_to_batches,
    coalesce_batches,
    group_batches_by_key,
    map_batches,
    iter_rows,
    use_small_batches,
)
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import checkpoint, estimate_task_count
from shardloom.sources.segmented_files import StagingArea, staged

_PART_FILE_PATTERN = re.compile(r"part-(\d{5,})\.parquet")
# Characters that Spark expects to be escaped in partition directory names.
_RESERVED_CHARS_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\[\\\]^{]""")
_ROW_GROUP_ROWS = 1 << 20
# A task holds three copies of a row group in memory: buffered, concatenated and encoded.
_ROW_GROUP_BYTES = 8 << 20


def overwrite_partitions(
    df: DataFrame,
    folder: Location,
    tables: Mapping[str, Sequence[str]],
    partitions: DataFrame,
) -> None:
    """Write the specified columns of ``df`` to each of ``tables`` in ``folder`` in a single pass.

    The only column of ``partitions`` is the partition column, a non-null, non-empty string.
    Partitions present in ``partitions`` or ``df`` are overwritten; all others are unchanged. Each
    run of consecutive rows with the same value becomes a file, so cluster ``df`` by that column.
    An interrupted write leaves a mix of old and new files until it is rerun.
    """
    (partition_column,) = partitions.columns
    data_columns = {
        table: [name for name in names if name != partition_column]
        for table, names in tables.items()
    }
    required_columns = sorted(
        {name for names in data_columns.values() for name in names}
    )
    with staged(folder, b"") as staging:
        df = df.select(col(partition_column).alias("_partition"), *required_columns)
        _PartitionOverwriter(staging, data_columns, partition_column).run(
            df, partitions
        )


def overwrite_table(df: DataFrame, folder: Location, table: str) -> None:
    """Overwrite an entire unpartitioned table in the same way as ``overwrite_partitions``."""
    dummy_partition = lit("").alias("_partition")
    first_part_path = storage.join(folder, table, _format_part_name(0))
    if storage.stat(first_part_path) is None:
        # Write an empty file so that readers can infer the schema even if there are no rows.
        storage.write_parquet(first_part_path, df.limit(0).toArrow())
    with staged(folder, b"") as staging:
        overwriter = _PartitionOverwriter(staging, {table: df.columns}, column=None)
        overwriter.run(
            df.select(dummy_partition, "*"),
            df.sparkSession.range(0, 1, 1, 1).select(dummy_partition),
        )


@dataclass(frozen=True)
class _PartitionOverwriter:
    staging: StagingArea
    tables: Mapping[str, Sequence[str]]
    column: str | None

    def run(self, df: DataFrame, partitions: DataFrame) -> None:
        for table in self.tables:
            storage.create_directory(storage.join(self.staging.folder, table))
        write_results = map_batches(
            df, self._write_all, "partition string, draft string"
        )
        with use_small_batches(df.sparkSession):
            staged_files = checkpoint(write_results)
        # A sentinel row (null draft) ends each partition and gets the first unused part number.
        sentinels = (
            staged_files.select("partition")
            .union(partitions)
            .withColumn("draft", lit(None))
        )
        part_number_expr = (
            "row_number() OVER (PARTITION BY partition ORDER BY draft NULLS LAST) - 1"
        )
        files = (
            staged_files.union(sentinels)
            .repartition("partition")
            .distinct()
            .selectExpr("*", part_number_expr)
        )
        files = files.repartition(
            estimate_task_count(df.sparkSession), "partition", "draft"
        )
        map_batches(files, self._publish_all, "nothing int").collect()

    def _write_all(self, batches: Batches) -> Batches:
        return rows_to_batches(
            {
                "partition": partition_value,
                "draft": self._write_drafts(partition_batches),
            }
            for (partition_value,), partition_batches in group_batches_by_key(
                batches, ["_partition"]
            )
        )

    def _write_drafts(self, batches: Batches) -> str:
        staging_prefix = storage.join(self.staging.staging, uuid.uuid4().hex)
        writers = {}
        with ExitStack() as stack:
            for batch in coalesce_batches(batches, _ROW_GROUP_ROWS, _ROW_GROUP_BYTES):
                for table, columns in self.tables.items():
                    row_group = batch.select(columns)
                    if table not in writers:
                        sink = stack.enter_context(
                            storage.open_write(f"{staging_prefix}-{table}")
                        )
                        writers[table] = stack.enter_context(
                            pq.ParquetWriter(sink, row_group.schema)
                        )
                    writers[table].write_batch(row_group)
        return staging_prefix

    def _publish_all(self, batches: Batches) -> Batches:
        for partition_value, staging_prefix, part_number in iter_rows(batches):
            escaped = _RESERVED_CHARS_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", partition_value
            )
            for table in self.tables:
                partition_path = (
                    f"{table}/{self.column}={escaped}" if self.column else table
                )
                folder = storage.join(self.staging.folder, partition_path)
                if staging_prefix is None:
                    _truncate_stale_parts(part_number, folder)
                else:
                    storage.create_directory(folder)
                    self.staging.publish(
                        f"{partition_path}/{_format_part_name(part_number)}",
                        f"{staging_prefix}-{table}",
                    )
        return iter(())


def _format_part_name(part_number: int) -> str:
    return f"part-{part_number:05d}.parquet"


def _truncate_stale_parts(first_stale_part: int, folder: str) -> None:
    for entry in storage.list_directory(folder, missing_ok=True):
        if (match := _PART_FILE_PATTERN.fullmatch(entry.name)) and int(
            match[1]
        ) >= first_stale_part:
            location = storage.join(folder, entry.name)
            with storage.open_read(location) as file:
                footer = pq.read_metadata(file)
            if footer.num_rows:
                storage.write_parquet(
                    location, footer.schema.to_arrow_schema().empty_table()
                )
