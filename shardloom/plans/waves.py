"""Process the shards of a long-running job in bounded groups, called waves.

Each wave publishes its shards before the next one starts. This limits a job's shuffle and cache
usage, as well as the work lost in a crash.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Container
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from shardloom.runtime import storage
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import checkpoint, ship_package, estimate_task_count

# Keeps a wave's list of shard names small enough to broadcast.
MAX_SHARDS_PER_WAVE = 100_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOptions:
    """Options that control how a job processes its shards.

    With ``resume``, shards whose output exists are skipped; otherwise they are overwritten. No new
    wave starts after ``time_limit`` seconds, and a later run can resume. A wave is full at
    ``shards_per_wave`` shards, or once its input reaches ``bytes_per_core`` for every core.
    """

    resume: bool = False
    shards_per_wave: int = 10_000
    time_limit: float = math.inf
    bytes_per_core: int = 256 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.shards_per_wave <= MAX_SHARDS_PER_WAVE:
            raise ValueError(
                f"shards_per_wave must lie between 1 and {MAX_SHARDS_PER_WAVE}"
            )


DEFAULT_RUN_OPTIONS = RunOptions()


@dataclass(frozen=True)
class Wave:
    """Metadata for up to ``MAX_SHARDS_PER_WAVE`` shards, as both an Arrow table and a DataFrame."""

    rows: pa.Table
    shards: DataFrame

    def part_of(self, df: DataFrame, join_key: str) -> DataFrame:
        """Return the rows of ``df`` that match one of this wave's shards on ``join_key``."""
        # The range filter is redundant, but predicate pushdown lets the scan skip other waves' files.
        bounds = pc.min_max(self.rows[join_key]).as_py()
        in_range = df.filter(col(join_key).between(bounds["min"], bounds["max"]))
        return in_range.join(broadcast(self.shards), join_key, "left_semi")


def get_reports_dir(output_dir: Location) -> str:
    """Return the sibling directory for quarantine and logs, so ``output_dir`` holds only shards."""
    return f"{storage.qualify(output_dir)}_reports"


def run_in_waves(
    shards: DataFrame,
    output_dir: Location,
    output_name: Column,
    options: RunOptions,
    process_wave: Callable[[Wave], DataFrame],
    outdated: Container[str] = (),
) -> DataFrame:
    """Split ``shards`` into waves, call ``process_wave`` on each in turn, and union the results.

    Each row has a ``shard`` and its input size, ``n_bytes``. A shard is considered complete if its
    ``output_name`` file exists in ``output_dir`` and is not listed in ``outdated``.
    """
    spark = shards.sparkSession
    start_time = time.monotonic()
    if options.resume:
        shards = _find_pending_shards(
            shards, storage.qualify(output_dir), output_name, outdated
        )
    summaries = []
    for wave_no in count(1):
        candidates = (
            shards.orderBy("shard").limit(options.shards_per_wave + 1).toArrow()
        )
        within_budget = np.cumsum(
            candidates["n_bytes"]
        ) < options.bytes_per_core * estimate_task_count(spark)
        wave_size = min(int(within_budget.sum()) + 1, options.shards_per_wave)
        wave = candidates[:wave_size]
        remaining = candidates[wave_size:]
        summaries.append(process_wave(Wave(wave, spark.createDataFrame(wave))))
        elapsed = time.monotonic() - start_time
        _log.info(
            "%s: wave %d of %d shards done at %.0f s",
            output_dir,
            wave_no,
            len(wave),
            elapsed,
        )
        if not len(remaining):
            break
        if elapsed >= options.time_limit:
            _log.warning("%s: stopped at the time limit; resume to finish", output_dir)
            break
        if wave_no == 1:
            shards = checkpoint(shards)
        shards = shards.filter(col("shard") >= remaining["shard"][0].as_py())
    return reduce(DataFrame.unionByName, summaries)


def _find_pending_shards(
    shards: DataFrame, folder: str, output_name: Column, outdated: Container[str]
) -> DataFrame:
    """Return the shards whose output is missing or outdated.

    Tasks check each expected file directly, so other files in the folder add no cost.
    """
    ship_package(shards.sparkSession)

    @arrow_udf("boolean")
    def is_pending(names: pa.Array) -> pa.Array:
        return pa.array(
            [
                n in outdated or not storage.stat(storage.join(folder, n))
                for n in names.to_pylist()
            ]
        )

    return shards.filter(is_pending(output_name))
