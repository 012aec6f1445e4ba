from __future__ import annotations

import math
import struct
import zlib
from collections import Counter
from dataclasses import replace

import pytest
from xxhash import xxh64_intdigest

from shardloom.llm import queries
from shardloom.llm.sharding import (
    Shard,
    assign_shards,
    even_layout,
    shard_placement,
    write_shards,
)
from tests.llm import support
from tests.llm.support import create_documents_df

N_KEYS = 40_000


def collect_shard_assignments(spark, *layouts):
    columns = (
        shard_placement("id", shards).alias(f"p{i}") for i, shards in enumerate(layouts)
    )
    return list(
        zip(*spark.range(N_KEYS).select(*columns).toArrow().to_pydict().values())
    )


def assert_slots_have_no_gaps(rows):
    sizes = Counter(row.shard for row in rows)
    expected = [(shard, slot) for shard, size in sizes.items() for slot in range(size)]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected)


def test_adding_shard_moves_sample_rows_only_to_new_shard(spark, sample_tables):
    texts = dict(support.read_sample_rows(sample_tables, "documents", "doc_id", "text"))
    rows = queries.hash_tree_shards(spark, sample_tables).collect()

    assert sorted(row[:3] for row in rows) == [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for i, text in sorted(texts.items())
    ]
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
    assert_slots_have_no_gaps(rows)


def reference_shard_assignment(key, shards):
    def compute_hash_score(level, name):
        hash_value = 42
        packed = struct.pack("<i", name) if level == "shard" else name.encode()
        for part in (
            struct.pack("<i", 0),
            struct.pack("<q", key),
            level.encode(),
            packed,
        ):
            hash_value = xxh64_intdigest(part, hash_value)
        return math.log(((hash_value >> 11) + 1) / 2**53)

    assignment = {}
    for level, field in {"region": "region", "rack": "rack", "shard": "number"}.items():
        weights = Counter()
        for shard in shards:
            weights[getattr(shard, field)] += shard.weight
        assignment[level] = max(
            +weights, key=lambda name: compute_hash_score(level, name) / weights[name]
        )
        shards = [
            shard for shard in shards if getattr(shard, field) == assignment[level]
        ]
    return assignment


def test_shard_assignments_match_reference(spark):
    shards = [
        replace(shard, weight=shard.number % 5 / 2) for shard in even_layout(23, 3, 3)
    ]
    expected = [(reference_shard_assignment(key, shards),) for key in range(N_KEYS)]
    assert collect_shard_assignments(spark, shards) == expected


def test_shard_sizes_are_proportional_to_weights(spark):
    shards = [
        replace(shard, weight=shard.number % 4) for shard in even_layout(11, 3, 2)
    ]
    counts = Counter(
        assignment["shard"]
        for (assignment,) in collect_shard_assignments(spark, shards)
    )
    total = sum(shard.weight for shard in shards)
    for shard in shards:
        assert counts[shard.number] == pytest.approx(
            N_KEYS * shard.weight / total, rel=0.06
        )


def test_rows_move_only_to_subtrees_with_increased_weight(spark):
    before = even_layout(27, 3, 3)
    after = [
        replace(shard, weight=4) if shard.number == 13 else shard for shard in before
    ]
    reweighted_path = {"region": "region-1", "rack": "rack-4", "shard": 13}

    moves = [
        (old, new)
        for old, new in collect_shard_assignments(spark, before, after)
        if old != new
    ]

    assert 0 < len(moves) < 0.2 * N_KEYS
    for old, new in moves:
        first_changed_level = next(
            level for level in reweighted_path if old[level] != new[level]
        )
        assert new[first_changed_level] == reweighted_path[first_changed_level]


def test_write_shards_preserves_edge_case_rows_and_colocates_duplicates(
    spark, tmp_path
):
    rows = support.make_edge_case_documents() + [(100 + i, "copy") for i in range(300)]
    written_df = write_shards(
        create_documents_df(spark, rows), even_layout(5, 2), tmp_path / "out", "text"
    )
    result = written_df.collect()

    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert len({(row.text, row.shard) for row in result}) == len(
        {text for _, text in rows}
    )
    assert list((tmp_path / "out").glob("region=*/rack=*/shard=*/*.parquet"))
    assert_slots_have_no_gaps(result)
    support.assert_columns_preserved(result[0], "shard", "slot")


def test_empty_input_returns_no_rows(spark):
    assert not assign_shards(create_documents_df(spark, []), even_layout(3)).collect()


@pytest.mark.parametrize(
    "shards",
    [[], [Shard(0, "a", "b", 0)], [Shard(0, "a", "b", -1)], [Shard(0, "a", "b")] * 2],
)
def test_rejects_invalid_shard_layouts(shards):
    with pytest.raises(ValueError):
        shard_placement("id", shards)
