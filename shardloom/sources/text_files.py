"""Read the text files in a dump as numbered lines.

Spark's text source has no line numbers, skips names starting with ``_`` or ``.``, strips
byte-order marks and accepts invalid UTF-8, any of which would change article numbers. This module
reads and validates small files in a single pass. Large files are split into line-aligned chunks
that any task can read. The first pass validates each chunk and counts its lines, and the second
pass uses those counts to determine each chunk's first line number.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    split,
)

from shardloom.runtime import storage
from shardloom.runtime.batches import (
    Batches,
    rows_to_batches,
    coalesce_batches,
    map_batches,
    iter_rows,
)
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import checkpoint, estimate_task_count

CHUNK_BYTES = 8 << 20

_LINE_ENDING_PATTERN = re.compile(rb"\r\n|\r|\n")
_SEEK_BYTES = 64 << 10
_CHUNK_SCHEMA = (
    "file_path string, start bigint, n_bytes bigint, n_lines bigint, readable boolean"
)
_LINE_SCHEMA = "file_path string, line_no bigint, raw_line string, terminated boolean"
_LINE_TYPES = pa.schema(
    dict(
        file_path=pa.string(),
        line_no=pa.int64(),
        raw_line=pa.string(),
        terminated=pa.bool_(),
    )
)


@dataclass(frozen=True)
class TextScan:
    """The result of reading text files. Lines end at CRLF, CR, LF or the end of the file.

    ``lines`` has file_path, line_no (zero-based), raw_line (without its line ending) and
    terminated (whether it had one). ``unreadable`` has the file_path of each file that is not
    valid UTF-8; these files produce no lines. ``rows`` combines both in a single pass, with each
    unreadable file as one row whose line columns are null.
    """

    lines: DataFrame
    unreadable: DataFrame
    rows: DataFrame


def list_root(spark: SparkSession, root: Location) -> DataFrame:
    """List the entry_name, is_dir and n_bytes of each top-level entry in a dump."""
    schema = "entry_name string, is_dir boolean, n_bytes bigint"
    return spark.createDataFrame(storage.list_directory(root), schema)


def list_files(
    subfolders: DataFrame, root: Location, recursive: bool = False
) -> DataFrame:
    """List the file_path and n_bytes of the files in each ``subfolder``, on the executors."""
    list_fn = partial(_list_subfolders, root=storage.qualify(root), recursive=recursive)
    n_tasks = estimate_task_count(subfolders.sparkSession)
    subfolder_names = subfolders.select("subfolder").repartition(n_tasks, "subfolder")
    return map_batches(subfolder_names, list_fn, "file_path string, n_bytes bigint")


def list_tree(spark: SparkSession, root: Location) -> DataFrame:
    """Recursively list the file_path and n_bytes of every file under a dump's root."""
    entries = list_root(spark, root)
    subfolders = entries.filter("is_dir").selectExpr("entry_name AS subfolder")
    root_files = entries.filter("NOT is_dir").selectExpr(
        "entry_name AS file_path", "n_bytes"
    )
    return root_files.unionByName(list_files(subfolders, root, recursive=True))


def is_dump_file(file_path: str = "file_path") -> Column:
    """Check whether a relative path matches SUBFOLDER/FILE. Other files are not part of a dump."""
    return size(split(file_path, "/")) == 2


def split_file_path(df: DataFrame) -> DataFrame:
    """Replace the file_path column of dump files with subfolder and file_name columns."""
    return df.selectExpr(
        "substring_index(file_path, '/', 1) AS subfolder",
        "substring_index(file_path, '/', -1) AS file_name",
        "* EXCEPT (file_path)",
    )


def scan_jsonl_tree(
    spark: SparkSession, root: Location, chunk_bytes: int = CHUNK_BYTES
) -> TextScan:
    """Read every file directly inside a subfolder of ``root``, regardless of its name."""
    subfolders = (
        list_root(spark, root).filter("is_dir").selectExpr("entry_name AS subfolder")
    )
    return read_text_files(list_files(subfolders, root), root, chunk_bytes)


def read_text_files(
    files: DataFrame, root: Location, chunk_bytes: int = CHUNK_BYTES
) -> TextScan:
    """Read the listed files, scaling parallelism to total size and splitting large files."""
    spark, root = files.sparkSession, storage.qualify(root)
    non_empty_files = checkpoint(files.filter("n_bytes > 0"))
    total_bytes, max_file_bytes = non_empty_files.agg(
        F.sum("n_bytes"), F.max("n_bytes")
    ).first()
    n_tasks = estimate_task_count(spark, total_bytes or 0)

    def compute_chunk_stats(ranges: DataFrame) -> DataFrame:
        repartitioned = ranges.select("file_path", "start").repartition(
            n_tasks, "file_path", "start"
        )
        return map_batches(
            repartitioned,
            lambda batches: _measure_chunks(batches, root, chunk_bytes),
            _CHUNK_SCHEMA,
        )

    chunks = non_empty_files.filter(col("n_bytes") <= chunk_bytes).selectExpr(
        "file_path",
        "0L AS start",
        "n_bytes",
        "0L AS first_line",
        "boolean(NULL) AS readable",
    )
    unreadable = compute_chunk_stats(chunks).filter("NOT readable").select("file_path")
    if (max_file_bytes or 0) > chunk_bytes:
        offsets = expr(f"explode(sequence(0L, n_bytes - 1, {chunk_bytes}L))")
        large_file_ranges = non_empty_files.filter(
            col("n_bytes") > chunk_bytes
        ).withColumn("start", offsets)
        large_file_chunks = checkpoint(
            _with_first_line_numbers(compute_chunk_stats(large_file_ranges))
        )
        chunks = chunks.union(large_file_chunks.select(chunks.columns))
        unreadable = unreadable.union(
            large_file_chunks.filter("NOT readable").select("file_path")
        )
    repartitioned = chunks.repartition(n_tasks, "file_path", "start")
    rows = map_batches(
        repartitioned,
        lambda batches: coalesce_batches(_read_chunks(batches, root)),
        _LINE_SCHEMA,
    )
    return TextScan(rows.filter("line_no IS NOT NULL"), unreadable, rows)


def _with_first_line_numbers(chunk_stats: DataFrame) -> DataFrame:
    """Add first_line to each chunk. If any chunk is unreadable, keep only its file's first one."""
    file_window = Window.partitionBy("file_path")
    cumulative_lines = F.sum("n_lines").over(file_window.orderBy("start"))
    return (
        chunk_stats.filter("n_bytes > 0")
        .withColumn("first_line", cumulative_lines - col("n_lines"))
        .withColumn("readable", bool_and("readable").over(file_window))
        .filter("readable OR start = 0")
    )


def split_text_files(files: DataFrame) -> TextScan:
    """Split (file_path, content) rows into lines. Null content is treated as an empty file."""
    texts = files.selectExpr(
        "file_path", "coalesce(CAST(content AS string), '') AS text"
    )
    lines_with_endings = regexp_extract_all(
        "text", lit(r"(?!\z)[^\r\n]*+(?:\r\n?|\n)?"), 0
    )
    lines = (
        texts.filter("is_valid_utf8(text)")
        .select("file_path", posexplode(lines_with_endings).alias("line_no", "line"))
        .selectExpr(
            "file_path",
            "CAST(line_no AS bigint) AS line_no",
            r"trim(TRAILING '\r\n' FROM line) AS raw_line",
            r"endswith(line, '\n') OR endswith(line, '\r') AS terminated",
        )
    )
    unreadable = texts.filter("NOT is_valid_utf8(text)").select("file_path")
    return TextScan(
        lines, unreadable, lines.unionByName(unreadable, allowMissingColumns=True)
    )


def _list_subfolders(batches: Batches, root: str, recursive: bool) -> Batches:
    return rows_to_batches(
        {"file_path": f"{subfolder}/{entry.name}", "n_bytes": entry.n_bytes}
        for (subfolder,) in iter_rows(batches)
        for entry in storage.list_directory(storage.join(root, subfolder), recursive)
        if not entry.is_dir
    )


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 0
    file_size = file.size()
    for position in range(offset - 1, file_size, _SEEK_BYTES):
        # Read one extra byte so that a CRLF spanning the buffer boundary is matched in full.
        line_ending = _LINE_ENDING_PATTERN.search(
            file.read_at(_SEEK_BYTES + 1, position)
        )
        if line_ending and line_ending.start() < _SEEK_BYTES:
            return position + line_ending.end()
    return file_size


def _is_utf8(content: bytes) -> bool:
    try:
        content.decode()
    except UnicodeDecodeError:
        return False
    return True


def _measure_chunks(batches: Batches, root: str, chunk_bytes: int) -> Batches:
    def measure_chunk(file_path: str, offset: int) -> dict:
        with storage.open_read(storage.join(root, file_path)) as file:
            start = _find_line_start(file, offset)
            content = file.read_at(
                _find_line_start(file, offset + chunk_bytes) - start, start
            )
        return {
            "file_path": file_path,
            "start": start,
            "n_bytes": len(content),
            "n_lines": len(content.splitlines()),
            "readable": _is_utf8(content),
        }

    return rows_to_batches(measure_chunk(*row) for row in iter_rows(batches))


def _read_chunks(batches: Batches, root: str) -> Batches:
    for file_path, start, n_bytes, first_line, readable in iter_rows(batches):
        with storage.open_read(storage.join(root, file_path)) as file:
            content = file.read_at(n_bytes, start)
        if not (_is_utf8(content) if readable is None else readable):
            yield pa.RecordBatch.from_pylist([{"file_path": file_path}], _LINE_TYPES)
            continue
        lines = content.splitlines()
        terminated = np.ones(len(lines), dtype=bool)
        terminated[-1] = content.endswith((b"\r", b"\n"))
        yield pa.record_batch(
            {
                "file_path": pa.repeat(file_path, len(lines)),
                "line_no": np.arange(first_line, first_line + len(lines)),
                "raw_line": pa.array(lines, pa.string()),
                "terminated": terminated,
            }
        )
