"""Connected components of a graph, computed by iterative contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenmeans.functions.draws import draw_uniform
from evenmeans.llm.joins import lookup_join
from evenmeans.sources.folders import checkpoint

LINKS_PER_TASK = 1_000_000


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge new edges into `roots` in memory and return each node's smallest connected node."""
    while True:
        left, right = roots[left], roots[right]
        unmerged = left != right
        if not unmerged.any():
            return roots
        left = left[unmerged]
        right = right[unmerged]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents := roots[roots], roots):
            roots = parents


def with_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `least_id` in each node's connected component.

    `nodes` has one row per `node`, a 64-bit id. `links` is an edge list of node ids `a` and `b`.
    """
    roots = _find_roots(_deduplicate_edges(links), round_no=0)
    if roots is None:
        return nodes.withColumn("component_id", F.col("least_id"))
    node_roots = checkpoint(nodes.join(roots, "node", "left"))
    linked = node_roots.where(F.col("root").isNotNull())
    min_ids = checkpoint(
        linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    )
    return (
        lookup_join(
            node_roots.withColumn("root", F.coalesce("root", "node")), min_ids, "root"
        )
        .withColumn("component_id", F.coalesce("component_id", "least_id"))
        .drop("root")
    )


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    return links.where("a != b").select("a", "b").distinct()


def _find_roots(links: DataFrame, round_no: int) -> DataFrame | None:
    """Map each linked `node` to the `root` of its component, or return None if there are no edges.

    Each task merges a bounded partition of the edges into local components. Their roots become the
    nodes of the next, smaller graph, with edges where local components overlap. Each round picks
    its roots in a new random order, so that long chains also shrink geometrically.
    """
    links = checkpoint(links)
    num_tasks = math.ceil(2 * links.count() / LINKS_PER_TASK)
    if not num_tasks:
        return None
    # Emit each edge in both directions. Range partitioning then colocates a node's neighbors, but
    # still splits a node whose degree is too high for one task.
    edges = links.selectExpr("stack(2, a, b, b, a) AS (a, b)").repartitionByRange(
        num_tasks, "a", "b"
    )
    local_roots = edges.mapInArrow(
        partial(_find_local_roots, round_no), "node bigint, root bigint"
    )
    # A node gets at most one root per task. No result is larger than the edge list it comes from,
    # so none is written to more files than that list has partitions.
    merged = local_roots.groupBy("node").agg(F.collect_set("root").alias("roots"))
    merged = checkpoint(merged.coalesce(num_tasks))
    root = F.array_min("roots")
    roots = merged.select("node", root.alias("root"))
    overlaps = _deduplicate_edges(
        merged.select(F.explode("roots").alias("a"), root.alias("b"))
    )
    parent_roots = _find_roots(overlaps.coalesce(num_tasks), round_no + 1)
    if parent_roots is None:
        return roots
    roots = lookup_join(roots, parent_roots.toDF("root", "above"), "root")
    return checkpoint(roots.select("node", F.coalesce("above", "root").alias("root")))


def _find_local_roots(
    round_no: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edges:
        nodes, inverse = np.unique(np.hstack(edges), return_inverse=True)
        order = np.argsort(draw_uniform(nodes, round_no), kind="stable")
        roots = merge_components(
            np.arange(len(nodes)), *np.argsort(order)[inverse.reshape(2, -1)]
        )
        yield pa.record_batch({"node": nodes[order], "root": nodes[order][roots]})
