"""Row placement by weighted rendezvous hashing over regions, racks and shards (Weil et al., 2006).

At each level of the tree, every child is scored from the row's key and its own name and weight,
and the highest score is selected. Shards therefore fill in proportion to their weights. When a
weight changes, rows move only into or out of the affected subtrees, never between their siblings.
Adding a shard in a new region moves rows only to that shard. Adding one to an existing rack
increases the weights of its rack and region, whose other shards then receive rows as well.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    get,
    lit,
    ln,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from shardloom.functions import ColumnOrName, array_literal, evaluate_once
from shardloom.llm.columns import let, named_struct
from shardloom.llm.joins import unique_column_name
from shardloom.operators.ordering import with_running_totals
from shardloom.runtime.storage import Location
from shardloom.sources.tables import write_table

_LEVELS = ("region", "rack", "number")
_TREE_TYPE = """array<struct<name: string, weight: double, children:
                array<struct<name: string, weight: double, children:
                array<struct<name: int, weight: double>>>>>>"""
_FRACTION_BITS = 53


@dataclass(frozen=True)
class Shard:
    """A leaf of the placement tree. A shard with zero weight receives no rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_layout(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Create equally weighted shards, assigned sequentially to racks and regions."""
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            number,
            f"region-{number // shards_per_region}",
            f"rack-{number // shards_per_rack}",
        )
        for number in range(n_shards)
    ]


def _build_subtrees(shards: Sequence[Shard], levels: Sequence[str]) -> list[dict]:
    get_name, nodes = attrgetter(levels[0]), []
    for name, members in groupby(sorted(shards, key=get_name), get_name):
        members = list(members)
        nodes.append(
            {"name": name, "weight": math.fsum(shard.weight for shard in members)}
        )
        if levels[1:]:
            nodes[-1]["children"] = _build_subtrees(members, levels[1:])
    return nodes


def shard_placement(
    key: ColumnOrName, shards: Sequence[Shard], seed: int = 0
) -> Column:
    """Return a key's region, rack and shard as a struct. Null is a valid key."""
    if len({shard.number for shard in shards}) < len(shards):
        raise ValueError("shard numbers must differ")
    active_shards = [shard for shard in shards if shard.weight]
    if not active_shards or not all(
        0 < shard.weight < math.inf for shard in active_shards
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def select_node(nodes: Column, level: str) -> Column:
        def score_node(node: Column, index: Column) -> Column:
            node_hash = xxhash64(lit(seed), key, lit(level), node["name"])
            uniform = (
                shiftrightunsigned(node_hash, 64 - _FRACTION_BITS) + 1
            ) / 2**_FRACTION_BITS
            return named_struct(draw=ln(uniform) / node["weight"], index=index)

        return get(nodes, array_max(transform(nodes, score_node))["index"])

    def place_in_rack(region: Column, rack: Column) -> Column:
        shard = select_node(rack["children"], "shard")
        return named_struct(
            region=region["name"], rack=rack["name"], shard=shard["name"]
        )

    return let(
        select_node(
            array_literal(_build_subtrees(active_shards, _LEVELS), _TREE_TYPE), "region"
        ),
        lambda region: let(
            select_node(region["children"], "rack"),
            lambda rack: place_in_rack(region, rack),
        ),
    )


def assign_shards(
    docs: DataFrame,
    shards: Sequence[Shard],
    key: ColumnOrName = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add each row's region, rack, shard and ``slot``, its zero-based row number in the shard.

    Rows with equal keys share a shard, so ``key="text"`` co-locates duplicates. Slots are ordered
    by a seeded hash of doc_id; rows with equal or null doc_ids get adjacent slots in arbitrary
    order. Each shard is numbered in parallel buckets, so no single task processes a whole shard.

    Input columns named region, rack, shard or slot are replaced. Others pass through regardless
    of their contents. Empty input produces empty output.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_hash = xxhash64(lit(seed), "doc_id")
    with_placement = docs.select(
        struct("*").alias("row"),
        id_hash.alias("draw"),
        shiftright(id_hash, 64 - max(n_partitions.bit_length(), 8)).alias("piece"),
        shard_placement(key, shards, seed).alias("place"),
    )
    flattened = with_placement.withColumn("place", evaluate_once(col("place"))).select(
        "*", "place.*"
    )
    numbered = with_running_totals(
        flattened, ["shard"], ["piece"], ["draw"], {"n": lit(1)}
    )
    row = col("row")
    for name in ("region", "rack", "shard"):
        row = row.withField(name, col(name))
    return numbered.select(row.withField("slot", col("n") - 1).alias("row")).select(
        "row.*"
    )


def write_shards(
    docs: DataFrame,
    shards: Sequence[Shard],
    folder: Location,
    key: ColumnOrName = "doc_id",
    seed: int = 0,
    run_rows: int = 100_000,
) -> DataFrame:
    """Write and return a new Parquet table partitioned by region, rack and shard.

    Each file contains sorted runs of ``run_rows`` consecutive slots.
    """
    assigned = assign_shards(docs, shards, key, seed)
    run_col = unique_column_name(assigned, "run")
    partitioned = assigned.withColumn(
        run_col, expr(f"slot div {run_rows}")
    ).repartition("shard", run_col)
    ordered = partitioned.drop(run_col).sortWithinPartitions(
        "region", "rack", "shard", "slot"
    )
    return write_table(ordered, folder, "region", "rack", "shard")
