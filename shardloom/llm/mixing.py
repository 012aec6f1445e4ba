"""Weighted sampling of a training mixture from a hierarchy such as domain, language and source.

The token budget is allocated top-down, with siblings splitting their parent's quota by weight. A
node's shortfall is redistributed to its siblings first, and only their combined shortfall is
covered at a higher level. Each leaf then samples its documents in seeded order, epoch by epoch,
until its quota is met. Only native Spark operators are used, and only counts are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    desc,
    explode,
    floor,
    from_json,
    get,
    greatest,
    lag,
    least,
    lit,
    sequence,
    shiftright,
    to_json,
    when,
    xxhash64,
)

from shardloom.llm.joins import unique_column_name, with_lookup_column
from shardloom.operators.ordering import with_running_totals
from shardloom.operators.skew import lookup
from shardloom.runtime.workspace import materialize, stored

ANY = "*"


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration for a training mixture.

    ``levels`` lists the hierarchy columns from root to leaf; null is treated as a regular value.
    ``weights`` maps a node's path to its weight relative to its siblings. ``ANY`` is a wildcard,
    the matching path with the fewest wildcards takes precedence, and the default weight is 1.
    No leaf is sampled for more than ``max_epochs``.

    The budget is ``tokens`` if set, otherwise ``corpus_share`` times the input's token count.
    """

    levels: tuple[str, ...] = ("domain", "lang", "source")
    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        amounts = [
            *self.weights.values(),
            self.tokens or 0,
            self.corpus_share,
            self.max_epochs,
        ]
        if not all(0 <= amount < math.inf for amount in amounts):
            raise ValueError(
                "weights, the budget and max_epochs must be finite and not negative"
            )
        if not self.levels or not all(
            0 < len(path) <= len(self.levels) for path in self.weights
        ):
            raise ValueError("every weighted path must lead to a node of the tree")

    def weight_at(self, depth: int) -> Column:
        """Return the weight of the node identified by the first ``depth`` values of column ``path``."""
        weight = when(lit(False), 0.0)
        paths = (path for path in self.weights if len(path) == depth)
        for path in sorted(paths, key=lambda path: path.count(ANY)):
            is_match = lit(True)
            for level, value in enumerate(path):
                if value != ANY:
                    is_match &= get("path", level).eqNullSafe(value)
            weight = weight.when(is_match, float(self.weights[path]))
        return weight.otherwise(1.0)


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each sampled row once for every zero-based ``epoch`` in which it is sampled.

    Requires doc_id, n_tokens and the level columns. Each leaf stops at the first document that
    reaches its quota, so it overshoots by less than that document's size. If the corpus is too
    small for the budget, all of it is sampled up to ``max_epochs``.

    Null or negative n_tokens counts as zero, and leaves without tokens produce no rows. Within a
    leaf, rows sharing a doc_id (including null) are sampled as one document. Texts are never read.
    An existing ``epoch`` column is replaced, others pass through, and empty input returns no rows.
    """
    leaf = to_json(array(*(col(level).cast("string") for level in mixture.levels)))
    n_tokens = greatest(col("n_tokens").cast("bigint"), lit(0))
    token_counts = docs.groupBy(leaf.alias("leaf"), "doc_id").agg(
        F.sum(n_tokens).alias("n_tokens")
    )
    with stored(token_counts) as doc_sizes:
        leaves = doc_sizes.groupBy("leaf").agg(F.sum("n_tokens").alias("supply"))
        paths = leaves.select(
            from_json("leaf", "array<string>").alias("path"), "supply"
        )
        quotas = materialize(
            allocate_quotas(materialize(paths), mixture).selectExpr(
                "to_json(path) AS leaf",
                "int(quota div supply) AS whole_epochs",
                "quota % supply AS rest",
            )
        )
        cutoffs = materialize(
            quotas.join(
                _find_partial_epoch_cutoffs(doc_sizes, quotas, mixture.seed),
                "leaf",
                "left",
            ).selectExpr("leaf AS key", "struct(whole_epochs, last_draw) AS value")
        )

    cutoff_col = unique_column_name(docs, "stop")
    whole_epochs = col(cutoff_col)["whole_epochs"]
    in_partial_epoch = _draw(mixture.seed, whole_epochs) <= col(cutoff_col)["last_draw"]
    n_epochs = whole_epochs + when(in_partial_epoch, 1).otherwise(0)
    epochs = when(n_epochs > 0, sequence(lit(0), n_epochs - 1))
    return (
        with_lookup_column(docs, cutoff_col, leaf, cutoffs)
        .withColumn("epoch", explode(epochs))
        .drop(cutoff_col)
    )


def allocate_quotas(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the eligible rows of materialized ``leaves`` (path, supply) with a token ``quota``."""
    depths = range(1, len(mixture.levels) + 1)
    budget = mixture.tokens
    if budget is None:
        budget = round(
            mixture.corpus_share * (leaves.agg(F.sum("supply")).first()[0] or 0)
        )
    weighted_leaves = leaves.filter(
        array_min(array(*map(mixture.weight_at, depths))) > 0
    )
    eligible = weighted_leaves.withColumn(
        "capacity", floor(col("supply") * mixture.max_epochs)
    )
    eligible = eligible.filter("capacity > 0")

    quotas = None
    for depth in depths:
        nodes = (
            eligible.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(F.sum("capacity").alias("capacity"), F.sum("supply").alias("supply"))
            .withColumn("parent", F.slice("path", 1, depth - 1))
            .withColumn("weight", mixture.weight_at(depth))
        )
        if quotas is None:
            nodes = nodes.withColumn("budget", lit(budget))
        else:
            nodes = nodes.join(
                quotas.selectExpr("path AS parent", "quota AS budget"), "parent"
            )
        quotas = _allocate_sibling_quotas(nodes)
    return quotas.select("path", "supply", "quota")


def _allocate_sibling_quotas(nodes: DataFrame) -> DataFrame:
    """Allocate min(capacity, rate * weight) per node, at the rate that exhausts the parent's budget.

    Siblings saturate in ascending order of capacity / weight. Assuming a prefix is saturated
    gives a candidate rate for the remaining siblings; the correct rate is the maximum of these.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_rate = col("capacity") / col("weight")
    asc_window = sibling_window.orderBy(saturation_rate, "path")
    desc_window = sibling_window.orderBy(saturation_rate.desc(), desc("path"))
    preceding_capacity = F.sum("capacity").over(asc_window) - col("capacity")
    rate = (col("budget") - preceding_capacity) / F.sum("weight").over(desc_window)
    share = least("capacity", F.max("rate").over(sibling_window) * col("weight"))
    # Rounding the running total rather than each share keeps the sum exact.
    running_total = F.round(F.sum("share").over(asc_window)).cast("bigint")
    quota = least("capacity", col("so_far") - lag("so_far", default=0).over(asc_window))
    with_shares = nodes.withColumn("rate", rate).withColumn("share", share)
    return with_shares.withColumn("so_far", running_total).withColumn("quota", quota)


def _draw(seed: int, epoch: Column) -> Column:
    """Return a document's pseudorandom sort key for the given seed and epoch."""
    return xxhash64(lit(seed), epoch, "doc_id")


def _find_partial_epoch_cutoffs(
    doc_sizes: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Find the last sort key in each leaf's partial epoch. Large leaves are summed in buckets."""
    n_partitions = int(doc_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = (
        lookup(doc_sizes, quotas.filter("rest > 0"), ["leaf"])
        .withColumn("draw", _draw(seed, col("whole_epochs")))
        .withColumn("piece", shiftright("draw", 64 - max(n_partitions.bit_length(), 8)))
    )
    running_totals = with_running_totals(
        bucketed, ["leaf"], ["piece"], ["draw"], {"so_far": "n_tokens"}
    )
    sampled = running_totals.filter("so_far - n_tokens < rest")
    return sampled.groupBy("leaf").agg(F.max("draw").alias("last_draw"))
