"""Connected components by iterative graph contraction, fully distributed at every graph size.

In each iteration, every task finds the local components of its edges and labels each with one of
its nodes, chosen by hash. A node with several labels creates edges between those labels, which
form the next iteration's graph. Nodes that are not labels drop out, so each iteration removes a
fraction of the nodes regardless of how they are numbered. The roots are then propagated back
through the iterations.

A task emits each node only once per batch of edges, so high-degree nodes cause no partition skew.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, least, lit, xxhash64

from shardloom.operators.skew import lookup
from shardloom.runtime.batches import Batches, coalesce_batches, map_batches
from shardloom.runtime.workspace import TASK_BYTES, materialize


def connected_components(
    edge_list: DataFrame, links_at_once: int = 1 << 19
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, its component's smallest node.

    Roots have no row of their own. Edges are undirected; those with a null endpoint are ignored.
    A task merges at most ``links_at_once`` edges per batch. Each iteration is materialized, so
    losing an executor costs at most one iteration.
    """
    valid_edges = materialize(edge_list.toDF("a", "b").filter("a != b"))
    edges = valid_edges.withColumn("root", least("a", "b"))
    iterations = []
    while not edges.isEmpty():
        iterations.append(materialize(_contract(edges, len(iterations), links_at_once)))
        edges = _build_label_edges(iterations[-1])
    if not iterations:
        return valid_edges.toDF("node", "root")

    roots = iterations.pop().select("node", "root")
    for nodes in reversed(iterations):
        labelled = nodes.selectExpr("node", "root", "labels[0] AS label")
        joined = lookup(labelled, roots.toDF("label", "later_root"), ["label"], "left")
        roots = materialize(
            joined.selectExpr("node", "coalesce(later_root, root) AS root")
        )
    return roots.filter("node != root")


def _contract(edges: DataFrame, seed: int, links_at_once: int) -> DataFrame:
    """Return each node's local component labels, their minimum root and whether the roots differ."""
    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.withColumns(
        {f"{name}_draw": xxhash64(name, lit(seed)) for name in "ab"}
    )
    merge = partial(_merge_edge_batches, links_at_once=links_at_once)
    return (
        map_batches(
            hashed_edges,
            merge,
            f"node {node_type}, label {node_type}, root {node_type}",
        )
        .groupBy("node")
        .agg(
            collect_set("label").alias("labels"),
            F.min("root").alias("root"),
            expr("min(root) != max(root) AS disputed"),
        )
    )


def _build_label_edges(nodes: DataFrame) -> DataFrame:
    """Build edges between labels that share a node.

    A label whose local components have different roots gets a self-loop to propagate the minimum.
    """
    pairs = nodes.selectExpr("*", "labels[0] AS a", "explode(labels) AS b")
    return pairs.filter("a != b OR (disputed AND b = node)").select("a", "b", "root")


def _merge_edge_batches(batches: Batches, links_at_once: int) -> Batches:
    for edges in coalesce_batches(batches, links_at_once, TASK_BYTES):
        for start in range(0, len(edges), links_at_once):
            yield _find_local_components(edges.slice(start, links_at_once))


def _find_local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per node in the batch, with its local component's label and minimum root."""
    edges = edges.sort_by("root")
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[endpoints.indices] = np.concatenate([edges["a_draw"], edges["b_draw"]])
    hash_order = np.argsort(hashes, kind="stable")
    left, right = np.argsort(hash_order)[endpoints.indices].reshape(2, -1)

    labels = np.arange(len(hashes))
    leaves, centres = build_star_edges(left, right)
    labels[leaves] = centres
    first_edge = np.full(len(labels), len(edges))
    np.minimum.at(first_edge, labels[left], np.arange(len(edges)))
    nodes = endpoints.dictionary.take(hash_order)
    roots = edges["root"].take(first_edge[labels])
    return pa.record_batch({"node": nodes, "label": nodes.take(labels), "root": roots})


def build_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce task-local edges to a minimal set of (node, root) edges with the same connectivity."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes != nodes[roots]
    return nodes[is_leaf], nodes[roots][is_leaf]
