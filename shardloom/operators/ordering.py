"""Row numbers and running totals that avoid shuffling a whole group or table to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from shardloom.functions import ColumnOrName, array_literal
from shardloom.operators.skew import lookup
from shardloom.runtime.workspace import checkpoint

BLOCK_ROWS = 8192


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    block_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    totals: Mapping[str, ColumnOrName],
    group_size: str | None = None,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each entry in ``totals``.

    ``block_cols`` split a group into consecutive blocks of bounded size, and ``order`` sorts the
    rows within a block. Each block is summed independently and offset by the total of the
    preceding blocks, so a group can use one task per block. If set, ``group_size`` names an extra
    column holding the group's row count. Group and block columns must not be null.
    """
    block_key = [*group_cols, *block_cols]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*block_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_exprs = [F.sum(value).alias(name) for name, value in totals.items()]
    window_exprs = [
        zeroifnull(F.sum(name).over(preceding_window)).alias(f"_before_{name}")
        for name in totals
    ]
    if group_size:
        window_exprs.append(
            F.sum("_n").over(Window.partitionBy(*group_cols)).alias(group_size)
        )
    block_offsets = (
        df.groupBy(block_key)
        .agg(count("*").alias("_n"), *sum_exprs)
        .select(*block_key, *window_exprs)
    )

    running_window = (
        Window.partitionBy(*block_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col(f"_before_{name}") + zeroifnull(F.sum(value).over(running_window))
        for name, value in totals.items()
    }
    # The join and the window use the same keys, so they share a single shuffle.
    joined_df = df.join(block_offsets.hint("shuffle_hash"), block_key)
    return joined_df.withColumns(running_totals).drop(
        *(f"_before_{name}" for name in totals)
    )


def number_rows_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    output_col: str,
    block_rows: int = BLOCK_ROWS,
    tasks: int | None = None,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Number each group's rows from 0. The last ``order`` column must be an integer position.

    Rows are first counted per block of positions. Consecutive blocks are then merged into segments
    of fewer than ``2 * block_rows`` rows, each numbered by one task. The result includes the
    ``segment`` column and is partitioned by segment and sorted within each, so it can be written
    directly. If ``tasks`` is set, segments are range partitioned into that many partitions.
    ``then_by`` breaks ties.
    """
    *leading_cols, position_col = order
    block_key = [*group_cols, *leading_cols, "_block"]
    df = df.withColumn("_block", expr(f"{position_col} div {block_rows}"))
    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(*leading_cols, "_block")
    )
    segment_window = Window.partitionBy(*group_cols, "segment")
    segments = checkpoint(
        df.groupBy(block_key)
        .count()
        .withColumn("_first", running_count - col("count"))
        .withColumn("segment", expr(f"_first div {block_rows}"))
        .select(
            *block_key, "segment", F.min("_first").over(segment_window).alias("_first")
        )
    )
    row_number = (
        col("_first")
        + F.row_number().over(segment_window.orderBy(*order, *then_by))
        - 1
    )
    df = lookup(df, segments, block_key)
    if tasks:
        df = df.repartitionByRange(tasks, *group_cols, "segment")
    return df.withColumn(output_col, row_number).drop("_block", "_first")


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> tuple[DataFrame, int]:
    """Number all rows from 0 and return them with the row count. ``order`` must have no ties.

    Rows are sorted into range partitions and checkpointed to keep the boundaries stable. Only each
    partition's first ID and row count are collected. The result preserves the partition order.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min(output_col), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total_rows = 0
    for partition_id, first_id, n_rows in partition_stats:
        offsets[partition_id] = total_rows - first_id
        total_rows += n_rows
    row_number = col(output_col) + get(
        array_literal(offsets, "array<bigint>"), "_range"
    )
    return sorted_df.withColumn(output_col, row_number).drop("_range"), total_rows
