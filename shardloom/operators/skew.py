"""Skew-resistant joins and per-group top-k selection for data with hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from shardloom.functions import ColumnOrName
from shardloom.runtime.workspace import checkpoint, ship_package

BROADCAST_BYTES_SETTING = "spark.shardloom.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 << 20
_SALT_BUCKETS = 256


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def _size_sql(column: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's size in bytes. Arrays must hold numeric data."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({column}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _size_sql(f"{column}.{f.name}", f.dataType) for f in data_type
        )
    if isinstance(data_type, ArrayType):
        element = data_type.elementType
        element_bytes = 16 + 8 * len(element) if isinstance(element, StructType) else 8
        return f"24L + {element_bytes}L * coalesce(array_size({column}), 0)"
    return "8L"


def _row_size_sql(table: DataFrame) -> str:
    return " + ".join(_size_sql(field.name, field.dataType) for field in table.schema)


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a materialized table's estimated size fits the broadcast budget."""
    n_bytes = table.selectExpr(f"sum({_row_size_sql(table)})").first()[0] or 0
    return n_bytes <= get_broadcast_budget(table.sparkSession)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    frequency: str | None = None,
    store_rows: bool = False,
) -> DataFrame:
    """Inner or left join ``rows`` to a lookup ``table`` that has one row per join key.

    The whole table is broadcast if it fits the budget. Otherwise each key gets a share of the
    budget proportional to its frequency in ``rows``, and is broadcast if its entry fits that
    share. The broadcast thus stays within budget, rows with hot keys are never shuffled, and the
    sort-merge join handles only rare keys.

    ``frequency`` may name a table column with precomputed row counts per key. The table is read
    more than once, so it should be materialized or cheap to compute. The same applies to ``rows``
    if the table exceeds the budget; set ``store_rows`` to checkpoint them first in that case.
    """
    on = list(on)
    if fits_broadcast(table):
        return rows.join(broadcast(table), on, how)

    if store_rows:
        rows = checkpoint(rows)
    if frequency is None:
        key_counts = rows.groupBy(on).agg(count("*").alias("_n"))
        table_with_counts = checkpoint(key_counts.join(table.hint("merge"), on, how))
    else:
        table_with_counts = table.withColumn("_n", col(frequency))
    n_rows = table_with_counts.selectExpr("sum(_n)").first()[0] or 1
    budget = get_broadcast_budget(rows.sparkSession)
    is_hot_key = expr(f"_n / {n_rows} * {budget} >= {_row_size_sql(table)}")
    hot_entries = table_with_counts.filter(is_hot_key).drop("_n")
    rare_entries = table_with_counts.filter(~is_hot_key).drop("_n")
    rare_key_rows = rows.join(broadcast(hot_entries.select(on)), on, "left_anti")
    return rows.join(broadcast(hot_entries), on).unionByName(
        rare_key_rows.join(rare_entries.hint("merge"), on, how)
    )


def fetch(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join a typically small set of rows, such as search hits, to a large lookup table.

    If the rows fit the budget they are broadcast, which avoids shuffling the table. Otherwise
    this falls back to ``lookup``.
    """
    rows = checkpoint(rows)
    if fits_broadcast(rows):
        return broadcast(rows).join(table, list(on))
    return lookup(rows, table, on)


def top_k(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits every group to ``k`` rows per task before the shuffle, but only for ``k`` up to
    windowGroupLimitThreshold. Above that, groups are salted and limited per salt bucket first.
    """

    def limit_per_group(df: DataFrame, *salt: ColumnOrName) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols, *salt).orderBy(*order)
        )
        return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")

    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = limit_per_group(rows, xxhash64(*rows.columns) % _SALT_BUCKETS)
    return limit_per_group(rows)


def cogroup_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Cogroup queries and candidates by ``cell`` and apply ``func`` to tiles of bounded size.

    A large cell is hash-partitioned by query_id and doc_id into a grid, so each of its query and
    candidate pairs falls in exactly one tile. A tile has at most about ``tile_rows`` rows per side.
    """
    ship_package(queries.sparkSession)
    tagged_cells = queries.selectExpr("cell", "true AS is_query").unionByName(
        candidates.selectExpr("cell", "false AS is_query")
    )
    grid = checkpoint(
        tagged_cells.groupBy("cell")
        .agg(
            expr(f"ceil(count_if(is_query) / {tile_rows}) AS _rows"),
            expr(f"ceil(count_if(NOT is_query) / {tile_rows}) AS _columns"),
        )
        .filter("_rows > 0 AND _columns > 0")
    )
    tiled_queries = lookup(queries, grid, ["cell"]).selectExpr(
        *queries.columns,
        "pmod(xxhash64(cell, query_id), _rows) AS _row",
        "explode(sequence(0L, _columns - 1)) AS _column",
    )
    tiled_candidates = lookup(candidates, grid, ["cell"]).selectExpr(
        *candidates.columns,
        "explode(sequence(0L, _rows - 1)) AS _row",
        "pmod(xxhash64(cell, doc_id), _columns) AS _column",
    )
    # toDF assigns new attribute ids, avoiding ambiguity if both sides share a source DataFrame.
    tiled_candidates = tiled_candidates.toDF(*tiled_candidates.columns)
    tile_key = ("cell", "_row", "_column")
    tiles = tiled_queries.groupBy(*tile_key).cogroup(
        tiled_candidates.groupBy(*tile_key)
    )
    return tiles.applyInArrow(func, schema)
