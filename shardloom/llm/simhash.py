"""Near-duplicate detection with SimHash (Charikar, 2002) and an inverted index on fingerprint bytes.

Two fingerprints at Hamming distance d match in at least 8 - d of their 8 byte positions. The index
has one posting list per (position, byte value). Pairs that co-occur in enough posting lists become
candidates, which are then verified against the exact distance.

A corpus-wide posting list would hold 1/256 of all fingerprints, so the index is partitioned into
cells. For any matching pair, one half of the fingerprint contains at least half of the shared
bytes. Each combination of that many byte positions within a half is an anchor, and a cell holds the
fingerprints with the same bytes at one anchor. This partitioning introduces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shardloom.llm.columns import named_struct, text_bytes
from shardloom.llm.components import connected_components, build_star_edges
from shardloom.llm.joins import (
    unique_column_name,
    with_group_aggregates,
    with_lookup_column,
)
from shardloom.llm.udfs import make_elementwise_udf
from shardloom.operators.skew import lookup
from shardloom.runtime.batches import Batches, map_batches
from shardloom.runtime.workspace import materialize, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_N_BYTES = 8
_HASH_BATCH_SIZE = (1 << 16) - 1
_CHUNK_ROWS = 512
_PAIR_BATCH_SIZE = 1 << 18


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. A text shorter
    than a shingle is treated as a single shingle, and a text with no words returns zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's doc_id, fingerprint and component_id (its component's minimum doc_id).

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Texts with no words
    have fingerprint zero and are matched normally. Rows with a null doc_id are also matched, but
    never supply the component_id. Null texts are treated as empty, long texts are not truncated,
    and duplicate rows are preserved. Other columns are dropped, and empty input returns no rows.
    """
    fingerprinted = materialize(
        docs.select("doc_id", _fingerprint(docs, shingle_words))
    )
    labeled = with_group_aggregates(
        _with_root(fingerprinted, max_distance),
        ["root"],
        F.min("doc_id").alias("component_id"),
    )
    return labeled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each near-duplicate group to the single row with the smallest doc_id.

    Null doc_ids sort last. Ties between rows with the same doc_id and text are broken arbitrarily.
    All columns are preserved. Rows are selected using fingerprints, so texts without duplicates
    are not shuffled.
    """
    row_key = named_struct(
        no_id=isnull("doc_id"), doc_id=col("doc_id"), text=xxhash64("text")
    )
    fingerprinted = materialize(
        docs.select(row_key.alias("identity"), _fingerprint(docs, shingle_words))
    )
    group_aggs = F.min("identity").alias("first"), count("*").alias("n")
    with_roots = _with_root(fingerprinted, max_distance)
    keep_flags = materialize(
        with_group_aggregates(with_roots, ["root"], *group_aggs, having="n > 1")
        .groupBy(col("identity").alias("key"), expr("identity = first AS value"))
        .count()
        .filter("NOT value OR count > 1")
    )
    dedup_col = unique_column_name(docs, "fate")
    flagged = with_lookup_column(docs, dedup_col, row_key, keep_flags)
    unique_docs = flagged.filter(isnull(dedup_col)).drop(dedup_col)
    if keep_flags.filter("value").isEmpty():
        return unique_docs
    exact_duplicates = flagged.filter(dedup_col).withColumn(dedup_col, row_key)
    return unique_docs.union(
        exact_duplicates.dropDuplicates([dedup_col]).drop(dedup_col)
    )


def _fingerprint(docs: DataFrame, shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    simhash_udf = make_elementwise_udf(
        docs.sparkSession, partial(simhash, shingle_words=shingle_words), "bigint"
    )
    return simhash_udf(text_bytes("text")).alias("fingerprint")


def _with_root(df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``root``, the minimum fingerprint in each row's connected component.

    Fingerprints are deduplicated before the similarity search.
    """
    with stored(df.select("fingerprint").distinct()) as fingerprints:
        roots = connected_components(
            link_similar_fingerprints(fingerprints, max_distance)
        )
    with_roots = lookup(df, roots.toDF("fingerprint", "root"), ["fingerprint"], "left")
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, piece_rows: int = _CHUNK_ROWS
) -> DataFrame:
    """Build similarity edges between distinct fingerprints.

    The edges form the same connected components as the set of all pairs within ``max_distance``.
    Large cells are split into chunks of about ``piece_rows`` rows, and each pair of chunks forms a
    tile. Candidate pairs are counted within tiles and never materialized as rows. The edges chosen
    for a component can vary between task attempts, so they must be materialized before a shuffle.
    """
    if not 0 <= max_distance < _N_BYTES:
        raise ValueError(f"max_distance must be between 0 and {_N_BYTES - 1}")
    anchors = array(*(lit(mask).cast("bigint") for mask in _anchor_masks(max_distance)))
    entries = fingerprints.withColumn("anchor", explode(anchors)).withColumn(
        "cell", expr("fingerprint & anchor")
    )
    candidates = with_group_aggregates(
        entries, ["anchor", "cell"], count("*").alias("n"), having="n > 1"
    )
    n_chunks = f"ceil(n / {piece_rows})"
    tiles = (
        candidates.selectExpr(
            "*",
            f"pmod(xxhash64(fingerprint), {n_chunks}) AS piece",
            f"explode(sequence(0L, {n_chunks} - 1)) AS other",
        )
        .groupBy("anchor", "cell", least("piece", "other"), greatest("piece", "other"))
        .agg(collect_list("fingerprint").alias("members"))
    )

    def build_edges(batches: Batches) -> Batches:
        for tile_batch in _iter_tile_batches(batches):
            left, right = _count_filter(tile_batch, _N_BYTES - max_distance)
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                [*build_star_edges(left[is_match], right[is_match])], ["a", "b"]
            )

    return map_batches(
        tiles.select("anchor", "members"), build_edges, "a bigint, b bigint"
    )


def _anchor_masks(max_distance: int) -> list[int]:
    """Return the anchor bitmasks. Each leaves at least one shared byte for the posting lists."""
    min_shared = _N_BYTES - max_distance
    halves = range(_N_BYTES // 2), range(_N_BYTES // 2, _N_BYTES)
    masks = {
        int.from_bytes(
            [255 * (pos in positions) for pos in range(_N_BYTES)], "little", signed=True
        )
        for half in halves
        for positions in combinations(half, min((min_shared + 1) // 2, min_shared - 1))
    }
    return sorted(masks)


def _iter_tile_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        slice_ids = np.cumsum(sizes * sizes // 2) // _PAIR_BATCH_SIZE
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


def _count_filter(
    tiles: pa.RecordBatch, min_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint pairs within each tile that share at least ``min_shared`` bytes."""
    members = tiles["members"].flatten().to_numpy()
    tile_ids = np.repeat(np.arange(len(tiles)), tiles["members"].value_lengths())
    anchors = tiles["anchor"].to_numpy()[tile_ids]
    pair_keys = []
    for shift in range(0, 8 * _N_BYTES, 8):
        postings = np.flatnonzero(anchors >> shift & 255 == 0)
        first, second = _posting_list_pairs(
            tile_ids[postings] << 8 | members[postings] >> shift & 255
        )
        pair_keys.append(postings[first] * len(members) + postings[second])
    unique_keys, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    left, right = np.divmod(unique_keys, len(members))
    is_candidate = (
        counts + np.bitwise_count(anchors[left].view(np.uint64)) // 8 >= min_shared
    )
    return members[left[is_candidate]], members[right[is_candidate]]


def _posting_list_pairs(list_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs i < j that belong to the same posting list."""
    order = np.argsort(list_ids, kind="stable")
    positions = np.arange(len(order))
    n_following = (
        np.searchsorted(list_ids[order], list_ids[order], side="right") - positions - 1
    )
    first = np.repeat(positions, n_following)
    offsets = (
        np.arange(len(first))
        - np.repeat(np.cumsum(n_following) - n_following, n_following)
        + 1
    )
    return order[first], order[first + offsets]
