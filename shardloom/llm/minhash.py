"""Near-duplicate detection by Jaccard similarity of shingles, using HyperMinHash.

Exact duplicates are searched only once. Texts whose sketches match on a band of registers share an
LSH bucket. Pairs in a bucket are compared by sketch first. The texts are shuffled for an exact
comparison only if the estimated similarity is near or above the threshold.

Large buckets are not expanded into all pairs. The first pass compares texts only with their bucket
leaders, which merges a large cluster of near duplicates in linear time. The second pass takes
buckets that still span several components and compares each text outside the largest component
with all others. Two texts in a bucket are therefore always compared unless already connected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    sha2,
    unhex,
)

from shardloom.llm.columns import sanitize_text, text_bytes
from shardloom.llm.components import connected_components, build_star_edges
from shardloom.llm.hyperminhash import N_BUCKETS, REGISTER, Sketches, sketch
from shardloom.llm.joins import salted_join, sift, with_group_aggregates
from shardloom.llm.shingles import Shingles
from shardloom.llm.udfs import make_batch_udf
from shardloom.runtime.batches import Batches, map_groups
from shardloom.runtime.workspace import materialize, stored

# Probability that a pair exactly at the threshold shares no band. It drops steeply above that.
FALSE_NEGATIVE_RATE = 1e-5

# A pair is pruned only if its estimate is this many standard errors below the threshold.
_ERROR_TOLERANCE = 5
_MAX_LEADER_ATTEMPTS = 3
# Bytes of text per tile slot; longer texts occupy multiple slots.
_SLOT_BYTES = 8 << 10
_TILE_COLUMNS = ["cell", "row", "column"]
_CANDIDATES_SCHEMA = "cell bigint, row bigint, column bigint, node bigint, key binary, partners array<bigint>"


def similar_text_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, tile_slots: int = 512
) -> DataFrame:
    """Cluster near duplicates, returning doc_id, n_shingles, component_id and ``kept`` per row.

    Shingles are the distinct ASCII-lowercased n-grams of ``shingle_words`` words; a shorter text
    forms a single shingle. Texts match if their Jaccard similarity is at least ``percent`` / 100.
    component_id is the smallest doc_id in the connected component, and rows with that ID are
    marked as kept. Comparisons run in tiles of about ``tile_slots`` short texts per side.

    Null texts and texts without words have no shingles and never match, even with each other.
    Long texts are not truncated. Duplicate rows each get a result. Rows with a null doc_id match
    normally, but never supply a component_id and are not marked as kept. All other columns are
    dropped regardless of name, and empty input returns no rows.
    """
    matcher = _SimilarityMatcher(shingle_words, percent)
    sketch_udf = make_batch_udf(
        docs.sparkSession, matcher.sketch, "n_shingles bigint, registers binary"
    )
    slots = expr(
        f"int(least(ceil(octet_length(text) / {_SLOT_BYTES}), {tile_slots})) AS slots"
    )
    sketches = docs.select(
        "doc_id", _text_hash(), slots, sketch_udf(sanitize_text("text")).alias("sketch")
    )
    with stored(sketches.select("doc_id", "key", "slots", "sketch.*")) as rows:
        distinct = rows.filter("n_shingles > 0").drop("doc_id").dropDuplicates(["key"])
        with stored(
            distinct.withColumn("node", monotonically_increasing_id())
        ) as texts:
            roots = _NearDuplicateSearch(docs, texts, matcher, tile_slots).roots()
            return materialize(
                _with_component_id(
                    rows, _with_component(texts.select("key", "node"), roots)
                )
            )


def _text_hash() -> Column:
    """Return the text's SHA-256 hash, truncated to 16 bytes."""
    return unhex(sha2(text_bytes("text"), 256).substr(1, 32)).alias("key")


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's component as ``group``. No join skew: a node has at most one row per band."""
    joined = rows.join(roots.hint("merge"), "node", "left")
    return joined.withColumn("group", coalesce("root", "node")).drop("root")


def _with_component_id(rows: DataFrame, groups: DataFrame) -> DataFrame:
    rows = rows.select("doc_id", "n_shingles", "key")
    grouped = materialize(salted_join(rows, groups, ["key"]).drop("key", "node"))
    clustered = with_group_aggregates(
        grouped, ["group"], F.min("doc_id").alias("component_id")
    )
    empty_docs = rows.filter("n_shingles = 0").selectExpr(
        "* EXCEPT (key)", "doc_id AS component_id"
    )
    labeled = empty_docs.unionByName(clustered.drop("group"))
    return labeled.withColumn("kept", expr("coalesce(doc_id = component_id, false)"))


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Two-pass LSH search for connected components of near duplicates.

    ``texts`` has one row per distinct text: key, node, slots, n_shingles and registers.
    """

    docs: DataFrame
    texts: DataFrame
    likeness: _SimilarityMatcher
    tile_slots: int

    def roots(self) -> DataFrame:
        buckets = materialize(self._shared_buckets())
        roots = connected_components(self._links(self._around_leaders(buckets)))
        grouped = materialize(_with_component(buckets.drop("leader"), roots))
        new_edges = materialize(self._links(self._around_largest_groups(grouped)))
        return (
            roots
            if new_edges.isEmpty()
            else connected_components(roots.union(new_edges))
        )

    def _shared_buckets(self) -> DataFrame:
        width = self.likeness.band_registers()
        n_bands = N_BUCKETS // width
        n_bytes = width * REGISTER.itemsize
        bands = self.texts.selectExpr(
            "*", f"explode(sequence(0, {n_bands - 1})) AS band"
        )
        bucket = f"xxhash64(band, substring(registers, 1 + band * {n_bytes}, {n_bytes})) AS bucket"
        aggregates = F.min("node").alias("leader"), count("*").alias("n")
        entries = bands.selectExpr(bucket, "node", "slots")
        return with_group_aggregates(
            entries, ["bucket"], *aggregates, having="n > 1"
        ).drop("n")

    @staticmethod
    def _around_leaders(buckets: DataFrame) -> DataFrame:
        """Build one comparison cell per leader, with the leader as its only probe (``asks``)."""
        leaders_expr = f"slice(sort_array(collect_set(leader)), 1, {_MAX_LEADER_ATTEMPTS}) AS leaders"
        pair_expr = "array(struct(node, slots), struct(cell AS node, 1 AS slots))"
        return (
            buckets.filter("node != leader")
            .groupBy("node", "slots")
            .agg(expr(leaders_expr))
            .withColumn("cell", explode("leaders"))
            .selectExpr("cell", f"inline({pair_expr})")
            .distinct()
            .selectExpr("*", "node AS group", "node = cell AS asks")
        )

    @staticmethod
    def _around_largest_groups(grouped: DataFrame) -> DataFrame:
        """Merge buckets with the same largest group into a cell; texts in other groups are probes."""
        mixed_buckets = (
            grouped.groupBy("bucket", "group")
            .count()
            .groupBy("bucket")
            .agg(
                expr("min_by(group, struct(-count, group)) AS cell"),
                count("*").alias("n"),
            )
            .filter("n > 1")
        )
        members = salted_join(grouped, mixed_buckets, ["bucket"]).select(
            "cell", "node", "slots", "group"
        )
        return members.distinct().withColumn("asks", expr("group != cell"))

    def _links(self, cells: DataFrame) -> DataFrame:
        """Find edges by comparing each probe (``asks``) with texts from other groups in its cell."""
        tiles = self._in_tiles(materialize(cells))
        candidates = materialize(
            map_groups(tiles, _TILE_COLUMNS, self.likeness.suspects, _CANDIDATES_SCHEMA)
        )
        keyed = self.docs.select(_text_hash(), sanitize_text("text").alias("text"))
        candidate_texts = sift(keyed, col("key"), candidates)[0].dropDuplicates(["key"])
        with_texts = candidates.join(candidate_texts.hint("merge"), "key").drop("key")
        return map_groups(
            with_texts, _TILE_COLUMNS, self.likeness.verify, "a bigint, b bigint"
        )

    def _in_tiles(self, cells: DataFrame) -> DataFrame:
        """Tile each cell, replicating each probe across one row and every text down one column."""
        sized = with_group_aggregates(
            cells,
            ["cell"],
            expr(f"ceil(sum(if(asks, slots, 0)) / {self.tile_slots}) AS n_rows"),
            expr(f"ceil(sum(slots) / {self.tile_slots}) AS n_columns"),
        )
        row = "pmod(xxhash64(node), n_rows)"
        column = "pmod(xxhash64(node), n_columns)"
        row_tiles = f"transform(sequence(0L, n_columns - 1), c -> struct({row} AS row, c AS column))"
        column_tiles = f"transform(sequence(0L, n_rows - 1), r -> struct(r AS row, {column} AS column))"
        return (
            sized.join(self.texts.drop("slots").hint("merge"), "node")
            .selectExpr(
                "*",
                f"inline(if(asks, array_union({row_tiles}, {column_tiles}), {column_tiles}))",
            )
            .selectExpr(
                "* EXCEPT (slots, n_rows, n_columns)",
                f"asks AND row = {row} AS asks_here",
                f"column = {column} AS answers_here",
            )
        )


@dataclass(frozen=True)
class _SimilarityMatcher:
    """Near-duplicate criteria and the executor-side sketching, filtering and verification steps."""

    shingle_words: int
    percent: int

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 5 <= self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must lie between 5 and 100"
            )

    def band_registers(self) -> int:
        """Return the largest band width meeting ``FALSE_NEGATIVE_RATE``, to limit false positives."""
        return max(
            width
            for width in range(1, N_BUCKETS + 1)
            if (1 - (self.percent / 100) ** width) ** (N_BUCKETS // width)
            <= FALSE_NEGATIVE_RATE
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        shingles = self._shingles(texts)
        registers = sketch(shingles.rows, shingles.hashes(), len(texts))
        fields = shingles.sets()[0], pa.array(
            [row.tobytes() for row in registers], pa.binary()
        )
        return pa.StructArray.from_arrays(fields, ["n_shingles", "registers"])

    def suspects(self, tile: pa.RecordBatch) -> Batches:
        """Yield a tile's candidate texts, listing each probe's possible matches in ``partners``."""
        roles = tile.select(["node", "group", "asks", "asks_here", "answers_here"])
        nodes, groups, is_probe, is_tile_probe, is_tile_target = map(
            np.asarray, roles.columns
        )
        sketches = Sketches.from_arrow(tile["registers"], tile["n_shingles"])
        threshold = self.percent / 100
        sizes = sketches.sizes
        margin = _ERROR_TOLERANCE * math.sqrt(threshold * (1 - threshold))
        partners = [nodes[:0]] * len(tile)
        is_candidate = np.zeros(len(tile), bool)
        for probe in np.flatnonzero(is_tile_probe):
            should_compare = (
                is_tile_target
                & (groups != groups[probe])
                & (~is_probe | (nodes > nodes[probe]))
            )
            passes_size_filter = self._is_link(
                np.minimum(sizes, sizes[probe]), sizes + sizes[probe]
            )
            targets = np.flatnonzero(should_compare & passes_size_filter)
            estimates, n_buckets = sketches.jaccard(probe, targets)
            targets = targets[
                estimates + margin / np.sqrt(n_buckets) + 1 / n_buckets >= threshold
            ]
            if len(targets):
                partners[probe], is_candidate[probe], is_candidate[targets] = (
                    nodes[targets],
                    True,
                    True,
                )
        if is_candidate.any():
            id_columns = tile.select([*_TILE_COLUMNS, "node", "key"])
            yield id_columns.append_column("partners", pa.array(partners)).filter(
                is_candidate
            )

    def verify(self, tile: pa.RecordBatch) -> Batches:
        """Check candidates by exact Jaccard similarity and yield a minimal set of connecting edges."""
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        sizes, codes = self._shingles(tile["text"]).sets()
        sets = np.split(codes, sizes.cumsum()[:-1])
        in_probe = np.zeros(codes.max() + 1, bool)
        edges = []
        for probe in np.flatnonzero(tile["partners"].value_lengths()):
            targets = nodes.searchsorted(tile["partners"][probe].values)
            in_probe[sets[probe]] = True
            is_shared = in_probe[np.concatenate([sets[target] for target in targets])]
            in_probe[sets[probe]] = False
            intersection_sizes = np.add.reduceat(
                is_shared, sizes[targets].cumsum() - sizes[targets], dtype=int
            )
            matches = nodes[
                targets[
                    self._is_link(intersection_sizes, sizes[targets] + sizes[probe])
                ]
            ]
            edges.append([np.full_like(matches, nodes[probe]), matches])
        yield pa.record_batch([*build_star_edges(*np.hstack(edges))], ["a", "b"])

    def _shingles(self, texts: pa.Array) -> Shingles:
        return Shingles.of(pc.ascii_lower(texts)).in_runs(self.shingle_words)

    def _is_link(
        self, intersection_sizes: np.ndarray, sum_of_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_sizes >= self.percent * (
            sum_of_sizes - intersection_sizes
        )
