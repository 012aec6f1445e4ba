"""File system access that works on both the driver and the executors.

A location is a URI in the form Spark accepts (``hdfs://``, ``s3a://``, ``gs://``, ``file:``).
As in Spark, a plain path resolves against the session's default file system, ``fs.defaultFS``. If
that is the local file system, the path must be mounted at the same place on every node.
"""

from __future__ import annotations

import json
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import cache
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import SparkContext

Location = str | os.PathLike

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]*):(?://(?P<host>[^/]*))?(?P<path>/.*|)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_claimed: set[str] = set()


class Entry(NamedTuple):
    """A file or directory; ``name`` is relative to the directory that was listed."""

    name: str
    is_dir: bool
    n_bytes: int


def qualify(location: Location) -> str:
    """Return the location as an absolute URI, so that Spark and Arrow resolve it identically."""
    location = os.fspath(location)
    uri = _URI_PATTERN.fullmatch(location)
    if uri and uri["scheme"] != "file":
        return location.rstrip("/")
    working_dir = (
        None if uri else _get_remote_working_dir(SparkContext._active_spark_context)
    )
    if working_dir:
        path = posixpath.normpath(posixpath.join(working_dir["path"], location))
        return f"{working_dir['scheme']}://{working_dir['host'] or ''}{path}".rstrip(
            "/"
        )
    return "file:" + os.path.abspath(uri["path"] if uri else location)


def _get_remote_working_dir(context: SparkContext | None) -> re.Match | None:
    """Return the default file system's working directory, or None if local or on an executor."""
    if context is None:
        return None
    hadoop_conf = context._jsc.hadoopConfiguration()
    if hadoop_conf.get("fs.defaultFS").startswith("file:"):
        return None
    default_fs = context._jvm.org.apache.hadoop.fs.FileSystem.get(hadoop_conf)
    return _URI_PATTERN.fullmatch(default_fs.getWorkingDirectory().toString())


def join(folder: Location, *names: str) -> str:
    return "/".join((qualify(folder), *names))


def parent(location: Location) -> str:
    return qualify(location).rpartition("/")[0]


def mounted_path(location: Location) -> str | None:
    """Return the local file system path of a location, or None if it is in remote storage."""
    uri = qualify(location)
    return uri.removeprefix("file:") if uri.startswith("file:") else None


def is_same_location(first: Location, second: Location) -> bool:
    """Return whether two locations resolve to the same path, following local symbolic links."""
    paths = mounted_path(first), mounted_path(second)
    if all(paths):
        return os.path.realpath(paths[0]) == os.path.realpath(paths[1])
    return qualify(first) == qualify(second)


@cache
def _get_file_system(scheme: str, host: str | None) -> tuple[pafs.FileSystem, str]:
    if scheme == "file":
        return pafs.LocalFileSystem(), ""
    fs, root = pafs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host or ''}/"
    )
    return fs, root.rstrip("/")


def _resolve_location(location: Location) -> tuple[pafs.FileSystem, str]:
    uri = _URI_PATTERN.fullmatch(qualify(location))
    fs, root = _get_file_system(uri["scheme"], uri["host"])
    return fs, root + uri["path"]


def _to_entry(name: str, info: pafs.FileInfo) -> Entry:
    return Entry(name, info.type == pafs.FileType.Directory, info.size or 0)


def stat(location: Location) -> Entry | None:
    """Return the file or directory entry at a location, or None if it does not exist."""
    fs, path = _resolve_location(location)
    info = fs.get_file_info(path)
    return (
        None if info.type == pafs.FileType.NotFound else _to_entry(info.base_name, info)
    )


def list_directory(
    folder: Location, recursive: bool = False, missing_ok: bool = False
) -> list[Entry]:
    """List a directory sorted by name, including hidden files that Spark's file sources skip."""
    fs, path = _resolve_location(folder)
    # Avoid a race: Arrow fails if another task creates a missing directory during the listing.
    if missing_ok and stat(folder) is None:
        return []
    file_infos = fs.get_file_info(pafs.FileSelector(path, missing_ok, recursive))
    return sorted(
        _to_entry(info.path[len(path) :].lstrip("/"), info) for info in file_infos
    )


def _format_file_signature(info: pafs.FileInfo) -> str:
    return f"{info.size}@{info.mtime_ns}"


def stamp(location: Location) -> str:
    """Return a file's signature (size and modification time), used to detect replacement."""
    fs, path = _resolve_location(location)
    return _format_file_signature(fs.get_file_info(path))


def stamps(folder: Location) -> dict[str, str]:
    """Return the signature (see ``stamp``) of each file in a directory, keyed by file name."""
    fs, path = _resolve_location(folder)
    file_infos = fs.get_file_info(pafs.FileSelector(path))
    return {
        info.base_name: _format_file_signature(info)
        for info in file_infos
        if info.is_file
    }


def create_directory(folder: Location) -> None:
    fs, path = _resolve_location(folder)
    fs.create_dir(path)


@contextmanager
def temporary_folder(prefix: Location) -> Iterator[str]:
    """Create a uniquely named directory and delete it on exit."""
    folder = f"{qualify(prefix)}-{uuid.uuid4().hex}"
    fs, path = _resolve_location(folder)
    fs.create_dir(path)
    try:
        yield folder
    finally:
        # Cancelled tasks may still be writing here; a cleanup error must not mask the job's error.
        with suppress(OSError):
            fs.delete_dir(path)


def reserve_location(location: Location) -> str:
    """Reserve an unused location for a file or directory that this process is about to write."""
    if stat(location):
        raise FileExistsError(f"{location} already exists")
    _claimed.add(qualify(location))
    return qualify(location)


def delete_if_reserved(location: Location) -> bool:
    """Delete a location only if it or its parent is reserved, and return whether it was deleted."""
    if _claimed.isdisjoint((qualify(location), parent(location))):
        return False
    fs, path = _resolve_location(location)
    delete = fs.delete_file if fs.get_file_info(path).is_file else fs.delete_dir
    delete(path)
    _claimed.discard(qualify(location))
    return True


def open_read(location: Location) -> pa.NativeFile:
    fs, path = _resolve_location(location)
    return fs.open_input_file(path)


def open_write(location: Location) -> pa.NativeFile:
    fs, path = _resolve_location(location)
    return fs.open_output_stream(path, compression=None)


def rename(source: Location, target: Location) -> None:
    """Move a file within one file system, overwriting any existing file at the target."""
    fs, path = _resolve_location(source)
    fs.move(path, _resolve_location(target)[1])


def read_bytes(location: Location) -> bytes:
    with open_read(location) as file:
        return file.read()


def write_bytes(location: Location, content: bytes) -> None:
    """Write a small file atomically, using a temporary file and a rename."""
    create_directory(parent(location))
    temp_path = join(parent(location), f"_draft-{uuid.uuid4().hex}")
    with open_write(temp_path) as file:
        file.write(content)
    rename(temp_path, location)


def read_json(location: Location) -> Any:
    return json.loads(read_bytes(location))


def write_json(location: Location, value: Any) -> None:
    write_bytes(location, json.dumps(value).encode())


def read_parquet(location: Location) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(read_bytes(location))).read()


def iter_parquet_batches(folder: Location, batch_size: int) -> Iterator[pa.RecordBatch]:
    """Yield record batches from a Parquet table written by Spark."""
    for entry in list_directory(folder):
        if entry.name.endswith(".parquet"):
            with open_read(join(folder, entry.name)) as file:
                yield from pq.ParquetFile(file).iter_batches(
                    batch_size, use_threads=False
                )


def write_parquet(location: Location, table: pa.Table) -> None:
    """Write a small table, such as model parameters, to one Parquet file without a Spark job."""
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer, use_dictionary=False, compression="none")
    write_bytes(location, buffer.getvalue())
