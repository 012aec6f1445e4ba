"""A Spark data source with filter pushdown for an indexed folder of tar shards.

At planning time, shard filters prune the folder listing and position filters prune the index
catalog. Each task then applies all filters to one file of index entries and reads only the
matching members from the tars. Shards that are new or were replaced since indexing fall back to a
full scan, so the result always matches a full scan with the same filters applied.
"""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import datasource as ds

from shardloom.runtime import storage
from shardloom.runtime.batches import (
    Batches,
    coalesce_batches,
    group_batches_by_key,
    iter_rows,
)
from shardloom.sources.tar_fetch import (
    FETCHED_MEMBER_SCHEMA,
    fetch_all_members,
    fetch_indexed_members,
)
from shardloom.sources.tar_reader import get_shard_signatures

SETTINGS_FILE = "index.json"

_CATALOG_ROWS = 1 << 16
_INDEXED_COLUMNS = {("shard",), ("member_pos",), ("member_name",)}
_COMPARISON_OPERATORS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: pc.Expression.isin,
    ds.StringStartsWith: pc.starts_with,
    ds.StringEndsWith: pc.ends_with,
    ds.StringContains: pc.match_substring,
}


class TarMemberDataSource(ds.DataSource):
    """Data source for the members of indexed tar shards.

    The ``path`` option is the index folder. The ``note`` option is the location of a state file
    that tracks pushed filters and must be exclusive to this data source instance.
    """

    @classmethod
    def name(cls) -> str:
        return "tar_members"

    def schema(self) -> str:
        return FETCHED_MEMBER_SCHEMA

    def reader(self, schema: object) -> TarMemberReader:
        return TarMemberReader(self.options["path"], self.options["note"])


@dataclass
class _ShardPartition(ds.InputPartition):
    """Shard signatures and their index entries file, which is None if a full scan is needed."""

    stamps: dict[str, str]
    entries: str | None


class TarMemberReader(ds.DataSourceReader):
    def __init__(self, index_folder: str, note: str) -> None:
        self._index, self._note = index_folder, note
        self._settings = storage.read_json(storage.join(index_folder, SETTINGS_FILE))
        self._filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        """Push down filters common to every scan of this table; return all for Spark to reapply.

        When a query scans the same table twice, Spark runs both scans with the last reader it
        planned, so that reader must not skip rows that an earlier scan needs.
        """
        supported = {
            repr(condition): condition
            for condition in filters
            if _to_arrow_expression(condition) is not None
        }
        previous_keys = (
            storage.read_json(self._note) if storage.stat(self._note) else supported
        )
        self._filters = [supported[key] for key in previous_keys if key in supported]
        storage.write_json(self._note, list(map(repr, self._filters)))
        return filters

    def partitions(self) -> list[_ShardPartition]:
        signatures = get_shard_signatures(self._settings["shards"])
        shard_filters = [
            condition
            for condition in self._filters
            if _get_filter_column(condition) == "shard"
        ]
        shard_names = _apply_filters(
            pa.table({"shard": pa.array(list(signatures), pa.string())}), shard_filters
        )
        matched_shards = {
            shard: signatures[shard] for shard in shard_names["shard"].to_pylist()
        }
        min_pos, max_pos = _get_position_bounds(self._filters)

        unindexed_shards = dict(matched_shards)
        shards_by_file = defaultdict(dict)
        for shard, signature, file, first_pos, last_pos in self._catalog():
            if matched_shards.get(shard) == signature:
                unindexed_shards.pop(shard, None)
                if (
                    first_pos is not None
                    and first_pos <= max_pos
                    and min_pos <= last_pos
                ):
                    shards_by_file[file][shard] = signature
        full_scans = [
            _ShardPartition({shard: signature}, None)
            for shard, signature in unindexed_shards.items()
        ]
        return [
            _ShardPartition(shards, file) for file, shards in shards_by_file.items()
        ] + full_scans

    def read(self, partition: _ShardPartition | None) -> Batches:
        return coalesce_batches(self._members(partition)) if partition else iter(())

    def _members(self, partition: _ShardPartition) -> Batches:
        folder = self._settings["shards"]
        if partition.entries is None:
            for batch in fetch_all_members(folder, *partition.stamps):
                yield from _apply_filters(pa.table(batch), self._filters).to_batches()
            return
        valid_entry_filters = ds.In(("shard",), tuple(partition.stamps)), ds.IsNotNull(
            ("member_pos",)
        )
        entries = storage.read_parquet(storage.join(self._index, partition.entries))
        entries = _apply_filters(entries, [*valid_entry_filters, *self._filters])
        sorted_entries = entries.sort_by(
            [("shard", "ascending"), ("member_pos", "ascending")]
        )
        for (shard,), shard_entries in group_batches_by_key(
            iter(sorted_entries.to_batches()), ["shard"]
        ):
            yield from fetch_indexed_members(
                folder, shard, partition.stamps[shard], shard_entries
            )

    def _catalog(self) -> Iterator[tuple]:
        columns = ["shard", "stamp", "file", "first_pos", "last_pos"]
        catalog_path = storage.join(self._index, self._settings["catalog"])
        return iter_rows(
            batch.select(columns)
            for batch in storage.iter_parquet_batches(catalog_path, _CATALOG_ROWS)
        )


def _to_arrow_expression(condition: ds.Filter) -> pc.Expression | None:
    """Convert a Spark filter to an Arrow expression, or return None if it cannot be pushed down."""
    if isinstance(condition, ds.Not):
        child_expr = _to_arrow_expression(condition.child)
        return None if child_expr is None else ~child_expr
    if condition.attribute not in _INDEXED_COLUMNS:
        return None
    column = pc.field(*condition.attribute)
    if isinstance(condition, ds.IsNotNull):
        return column.is_valid()
    if type(condition) not in _COMPARISON_OPERATORS or None in _get_filter_values(
        condition
    ):
        return None
    return _COMPARISON_OPERATORS[type(condition)](column, condition.value)


def _get_filter_values(condition: ds.Filter) -> tuple:
    return condition.value if isinstance(condition, ds.In) else (condition.value,)


def _get_filter_column(condition: ds.Filter) -> str:
    return (
        _get_filter_column(condition.child)
        if isinstance(condition, ds.Not)
        else condition.attribute[0]
    )


def _apply_filters(table: pa.Table, filters: list[ds.Filter]) -> pa.Table:
    return (
        table.filter(reduce(operator.and_, map(_to_arrow_expression, filters)))
        if filters
        else table
    )


def _get_position_bounds(filters: list[ds.Filter]) -> tuple[float, float]:
    """Return inclusive lower and upper bounds on the ``member_pos`` values that can match."""
    min_pos, max_pos = -math.inf, math.inf
    for condition in filters:
        if _get_filter_column(condition) == "member_pos":
            if isinstance(
                condition, (ds.EqualTo, ds.In, ds.GreaterThan, ds.GreaterThanOrEqual)
            ):
                min_pos = max(min_pos, min(_get_filter_values(condition)))
            if isinstance(
                condition, (ds.EqualTo, ds.In, ds.LessThan, ds.LessThanOrEqual)
            ):
                max_pos = min(max_pos, max(_get_filter_values(condition)))
    return min_pos, max_pos
