"""Write named files from ordered rows in parallel, committing each file atomically.

Spark's writers generate their own file names and write each file from a single task. This module
splits a file's rows into segments, writes the segments to a staging folder next to the output, and
renames each file into place once it is complete. Every step is idempotent, so tasks can be
retried, and the output folder never contains a partial or temporary file.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lag, lead

from shardloom.runtime import storage
from shardloom.runtime.batches import Batches, rows_to_batches, map_batches, iter_rows
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import checkpoint, estimate_task_count

SEGMENT_ROWS = 8192
STAGED_SEGMENT_SCHEMA = (
    "file string, segment bigint, draft string, n_bytes bigint, n_rows bigint"
)

_COPY_BYTES = 8 << 20
_BUFFER_BYTES = 256 << 10


def partition_into_segments(
    df: DataFrame,
    file_col: str,
    position_col: str,
    rows_per_segment: int = SEGMENT_ROWS,
    num_tasks: int | None = None,
) -> DataFrame:
    """Add a ``segment`` column, repartition by file and segment, and sort within partitions."""
    df = df.withColumn("segment", expr(f"{position_col} div {rows_per_segment}"))
    df = (
        df.repartition(num_tasks, file_col, "segment")
        if num_tasks
        else df.repartition(file_col, "segment")
    )
    return df.sortWithinPartitions(file_col, position_col)


def write_files(
    segments_df: DataFrame,
    folder: Location,
    encode: Callable[..., bytes],
    trailer: bytes = b"",
    expected: DataFrame | None = None,
) -> DataFrame:
    """Write the files and return the ``file`` name and ``n_rows`` of each.

    The first three columns of ``segments_df`` are the file name, segment number and row position.
    Each segment's rows must be contiguous and sorted, as produced by ``partition_into_segments``,
    or the job fails. ``encode`` serializes the remaining columns of a row to bytes, and ``trailer``
    is appended to each file. Files listed in the single column of ``expected`` are written even if
    they have no rows. Existing files with the same name are overwritten; others are left untouched.
    """

    def encode_rows(file_name: str, rows: Iterator[tuple]) -> Iterator[bytes]:
        last_position = -math.inf
        for _, _, position, *values in rows:
            if position <= last_position:
                raise ValueError(
                    f"position {position} of {file_name} is repeated or out of order"
                )
            last_position = position
            yield encode(*values)

    def stage_segments(batches: Batches) -> Batches:
        return rows_to_batches(
            staging.write_draft(file_name, segment, encode_rows(file_name, rows))
            for (file_name, segment), rows in groupby(
                iter_rows(batches), itemgetter(0, 1)
            )
        )

    with staged(folder, trailer) as staging:
        return staging.assemble(
            checkpoint(map_batches(segments_df, stage_segments, STAGED_SEGMENT_SCHEMA)),
            expected,
        )


@contextmanager
def staged(folder: Location, trailer: bytes) -> Iterator[StagingArea]:
    """Yield a temporary staging area next to ``folder`` and clean it up on exit."""
    folder = storage.qualify(folder)
    storage.create_directory(folder)
    with storage.temporary_folder(f"{folder}.staging") as staging_dir:
        yield StagingArea(
            folder, staging_dir, trailer, storage.mounted_path(folder) is not None
        )


def _with_segment_offsets(staged_df: DataFrame) -> DataFrame:
    """Compute each segment's byte offset in its output file, excluding single-segment files."""
    file_window = Window.partitionBy("file").orderBy("segment")
    return (
        staged_df.withColumn(
            "offset", F.sum("n_bytes").over(file_window) - col("n_bytes")
        )
        .withColumn("is_first", lag("segment").over(file_window).isNull())
        .withColumn("is_last", lead("segment").over(file_window).isNull())
        .filter("NOT (is_first AND is_last)")
        .select("file", "draft", "offset", "n_bytes", "is_last")
    )


def _iter_staged_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield ``(path, n_bytes, n_rows)`` for each staged segment in one file's sorted rows."""
    last_segment = None
    for file_name, segment, *segment_info in rows:
        if segment is not None:
            if segment == last_segment:
                raise ValueError(
                    f"the rows of segment {segment} of {file_name} did not lie together"
                )
            last_segment = segment
            yield tuple(segment_info)


def _read_staged_segment(segment_path: str, n_bytes: int) -> Iterator[bytes]:
    with storage.open_read(segment_path) as source:
        if source.size() < n_bytes:
            raise OSError(f"{segment_path} has lost some of its bytes")
        for start in range(0, n_bytes, _COPY_BYTES):
            yield source.read_at(min(_COPY_BYTES, n_bytes - start), start)


@dataclass(frozen=True)
class StagingArea:
    """Temporary storage where tasks stage segments and commit them as output files.

    A staged segment (``draft``) ends with the trailer, so a single-segment file can be committed
    as is. Multiple segments are concatenated: in parallel on a mounted file system, with each task
    writing at its own offset, or sequentially on stores that allow only one writer per file.
    """

    folder: str
    staging: str
    trailer: bytes
    joins_in_parallel: bool

    def write_draft(
        self, file_name: str, segment: int, encoded_rows: Iterator[bytes]
    ) -> dict:
        """Stage one segment and return its ``STAGED_SEGMENT_SCHEMA`` row. Runs on executors."""
        segment_path = storage.join(self.staging, uuid.uuid4().hex)
        n_bytes = 0
        n_rows = 0
        with pa.BufferedOutputStream(
            storage.open_write(segment_path), _BUFFER_BYTES
        ) as sink:
            for n_rows, encoded_row in enumerate(encoded_rows, 1):
                n_bytes += sink.write(encoded_row)
            sink.write(self.trailer)
        return dict(
            file=file_name,
            segment=segment,
            draft=segment_path,
            n_bytes=n_bytes,
            n_rows=n_rows,
        )

    def publish(self, file_name: str, staged_path: str) -> None:
        """Commit a complete staged file by renaming it to its output path. Runs on executors."""
        if {"", ".", ".."} & set(file_name.split("/")):
            raise ValueError(
                f"{file_name!r} does not name a file inside the output folder"
            )
        target_path = storage.join(self.folder, file_name)
        try:
            storage.rename(staged_path, target_path)
        except FileNotFoundError:
            # An earlier attempt of this task may have committed the file already.
            if storage.stat(target_path) is None or storage.stat(self.staging) is None:
                raise

    def publish_if_last(
        self, segment_info: dict, segment_weight: int, total_weight: int
    ) -> bool:
        """Write a completion marker for a segment and commit its file if all segments are done.

        Runs on executors. The task that finds the recorded weights summing to ``total_weight``
        concatenates the segments and returns True. If two tasks finish concurrently, both write
        the same bytes.
        """
        markers_dir = f"{self._joined(segment_info['file'])}.notes"
        name = segment_info["draft"].rpartition("/")[2]
        marker_name = f"{segment_info['segment']} {segment_weight} {segment_info['n_bytes']} {name}"
        storage.create_directory(markers_dir)
        storage.open_write(storage.join(markers_dir, marker_name)).close()
        markers = (entry.name.split() for entry in storage.list_directory(markers_dir))
        completed = {
            int(segment): (int(weight), int(size), name)
            for segment, weight, size, name in markers
        }
        weights, sizes, names = zip(
            *(completed[segment] for segment in sorted(completed))
        )
        if sum(weights) != total_weight:
            return False
        segments = [
            (storage.join(self.staging, name), size, 0)
            for name, size in zip(names, sizes)
        ]
        self.publish(segment_info["file"], self._copy_in_turn(iter(segments))[0])
        return True

    def assemble(
        self, staged_df: DataFrame, expected: DataFrame | None = None
    ) -> DataFrame:
        """Concatenate and commit staged segments, returning ``file`` and ``n_rows`` per file.

        ``staged_df`` must already be materialized.
        """
        num_tasks = estimate_task_count(staged_df.sparkSession)
        if (
            self.joins_in_parallel
            and staged_df.agg(bool_or(col("segment") != 0)).first()[0]
        ):
            offsets_df = _with_segment_offsets(staged_df).repartition(
                num_tasks, "file", "offset"
            )
            map_batches(offsets_df, self._copy_all_into_place, "file string").count()
        if expected is not None:
            staged_df = staged_df.unionByName(
                expected.toDF("file"), allowMissingColumns=True
            )
        sorted_df = staged_df.repartition(num_tasks, "file").sortWithinPartitions(
            "file", "segment"
        )
        return checkpoint(
            map_batches(sorted_df, self._finish_all, "file string, n_rows bigint")
        )

    def _copy_all_into_place(self, batches: Batches) -> Batches:
        return rows_to_batches(
            self._copy_into_place(*row) for row in iter_rows(batches)
        )

    def _finish_all(self, batches: Batches) -> Batches:
        rows_by_file = groupby(iter_rows(batches), itemgetter(0))
        return rows_to_batches(
            self._finish(file_name, rows) for file_name, rows in rows_by_file
        )

    def _joined(self, file_name: str) -> str:
        return storage.join(self.staging, sha256(file_name.encode()).hexdigest())

    def _copy_into_place(
        self,
        file_name: str,
        segment_path: str,
        offset: int,
        n_bytes: int,
        is_last: bool,
    ) -> dict:
        # Synchronous writes keep network file systems from caching a page that two tasks share.
        flags = os.O_WRONLY | os.O_CREAT | os.O_DSYNC
        with open(
            os.open(storage.mounted_path(self._joined(file_name)), flags, 0o666), "wb"
        ) as sink:
            sink.seek(offset)
            sink.writelines(
                _read_staged_segment(
                    segment_path, n_bytes + (len(self.trailer) if is_last else 0)
                )
            )
        return {"file": file_name}

    def _copy_in_turn(self, segments: Iterator[tuple]) -> tuple[str, int]:
        merged_path = storage.join(self.staging, uuid.uuid4().hex)
        total_rows = 0
        with storage.open_write(merged_path) as sink:
            for segment_path, n_bytes, n_rows in segments:
                sink.writelines(_read_staged_segment(segment_path, n_bytes))
                total_rows += n_rows
            sink.write(self.trailer)
        return merged_path, total_rows

    def _finish(self, file_name: str, rows: Iterator[tuple]) -> dict:
        remaining = _iter_staged_segments(rows)
        first_two = list(islice(remaining, 2))
        segments = chain(first_two, remaining)
        if len(first_two) == 1:
            staged_path, _, n_rows = first_two[0]
        elif first_two and self.joins_in_parallel:
            staged_path, n_rows = self._joined(file_name), sum(
                n_rows for _, _, n_rows in segments
            )
        else:
            staged_path, n_rows = self._copy_in_turn(segments)
        self.publish(file_name, staged_path)
        return {"file": file_name, "n_rows": n_rows}
