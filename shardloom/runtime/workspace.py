"""Session utilities: shared scratch space, checkpoints and shipping this package to executors."""

from __future__ import annotations

import atexit
import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import cache
from pathlib import Path

from pyspark import SparkContext, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from shardloom.runtime import storage

TASK_BYTES = 128 << 20

_CHECKPOINT_COMPRESSION = 8
_CLEAN_CHECKPOINTS = "spark.cleaner.referenceTracking.cleanCheckpoints"
_PACKAGE_DIR = Path(__file__).parents[1]
_temp_dir_stack = ExitStack()
atexit.register(_temp_dir_stack.close)


def get_shared_dir(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return _set_checkpoint_dir(context, configured_dir)
    if context.getCheckpointDir():
        return context.getCheckpointDir()
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _set_checkpoint_dir(
        context, _create_temp_dir(f"file:{tempfile.gettempdir()}")
    )


@cache
def _set_checkpoint_dir(context: SparkContext, folder: str) -> str:
    context.setCheckpointDir(folder)
    return context.getCheckpointDir()


@cache
def _create_temp_dir(parent: str) -> str:
    return _temp_dir_stack.enter_context(
        storage.temporary_folder(storage.join(parent, "shardloom"))
    )


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique location in the shared directory that is cleaned up on process exit."""
    return storage.join(
        _create_temp_dir(get_shared_dir(spark)), f"{label}-{uuid.uuid4().hex}"
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss.

    Spark deletes the files once no DataFrame references them, unless the session disables cleanup.
    """
    get_shared_dir(frame.sparkSession)
    # Spark reads this at checkpoint time from the SparkContext conf, which has no public setter.
    frame.sparkSession.sparkContext._conf.setIfMissing(_CLEAN_CHECKPOINTS, "true")
    return frame.checkpoint()


def checkpoint_preserving_partitioning(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitioning and sort order for the planner.

    Subsequent joins and aggregations on the partition key then avoid shuffling its rows.
    """
    # Disable AQE because an adaptive plan does not report its output partitioning.
    with session_settings(frame.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint(frame)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str], overrule: bool = True
) -> Iterator[None]:
    """Temporarily apply session settings. If ``overrule`` is False, skip keys already set."""
    with ExitStack() as restore_stack:
        for key, value in settings.items():
            if (previous_value := spark.conf.get(key, None)) is None:
                restore_stack.callback(spark.conf.unset, key)
            elif overrule:
                restore_stack.callback(spark.conf.set, key, previous_value)
            else:
                continue
            spark.conf.set(key, value)
        yield


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and coalesce it to a partition count based on its size.

    A plain checkpoint keeps all of its original partitions, with a task for each, however small.
    """
    checkpointed_df = checkpoint(frame)
    folder = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    n_bytes = sum(file.n_bytes for file in storage.list_directory(folder))
    return checkpointed_df.coalesce(
        estimate_task_count(frame.sparkSession, n_bytes * _CHECKPOINT_COMPRESSION)
    )


@contextmanager
def stored(frame: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Store a DataFrame as a temporary Parquet table in the shared directory, deleted on exit."""
    spark = frame.sparkSession
    with storage.temporary_folder(
        storage.join(get_shared_dir(spark), "table")
    ) as folder:
        location = storage.join(folder, "rows")
        frame.write.parquet(location, partitionBy=partition_by or None)
        yield spark.read.schema(frame.schema).parquet(location)


@contextmanager
def rolling_table() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stores one iteration's DataFrame, then deletes the previous one."""
    with ExitStack() as stack:

        def replace(frame: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(stored(frame))

        yield replace


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    frame.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield frame
    finally:
        frame.unpersist()


def estimate_task_count(spark: SparkSession, n_bytes: int = 0) -> int:
    """Return a task count that uses every core and limits each task to roughly ``TASK_BYTES``."""
    return max(spark.sparkContext.defaultParallelism, n_bytes // TASK_BYTES)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    _add_package_archive(spark.sparkContext, get_shared_dir(spark))


@cache
def _add_package_archive(context: SparkContext, folder: str) -> None:
    if not _PACKAGE_DIR.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    location = storage.join(
        _create_temp_dir(folder), f"shardloom-{uuid.uuid4().hex}.zip"
    )
    storage.write_bytes(location, buffer.getvalue())
    context.addPyFile(location)
