"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration labels every node with the lowest-hash node it is known to be connected to, and the edges between
different labels form a smaller graph. The graph is expected to shrink by a constant factor per iteration, regardless of
its diameter. Each task first runs union-find on its local edges, which eliminates most iterations.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, min_by

from wardflow.functions.draws import seeded_hash
from wardflow.operators.joins import lookup_join
from wardflow.sources.scratch import Stage

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, stage: Stage, links_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each `node` of an undirected graph with its `component` (lowest node ID) and the component's `size`.

    `edges` must have two non-null bigint columns. Represent isolated nodes as self-loops.
    """
    edges = stage(edges.toDF("a", "b").distinct())
    nodes = edges.select(explode(array("a", "b")).alias("node")).distinct()
    labelled_nodes = nodes.join(
        label_components(edges, stage, links_in_memory), "node", "left"
    )
    labelled_nodes = stage(labelled_nodes.withColumn("name", coalesce("name", "node")))
    components = labelled_nodes.groupBy("name").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(labelled_nodes, components, "name").drop("name")


def label_components(
    edges: DataFrame, stage: Stage, links_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Map each non-isolated `node` to its component label (`name`), which is the ID of a node in that component.

    `edges` must have two non-null bigint columns. It is read several times, so it should be staged.
    """
    active_edges = edges.toDF("a", "b").filter("a != b")
    label_maps = []
    while n_edges := active_edges.count():
        # Larger partitions merge more edges locally. Once all edges fit in one task, the graph contracts completely.
        n_tasks = ceil(n_edges / links_in_memory)
        label_map = stage(
            _compute_new_labels(
                active_edges.coalesce(n_tasks), len(label_maps), links_in_memory
            )
        )
        label_maps.append(label_map)
        if n_tasks == 1:
            break
        relabelled = _relabel_nodes(
            _relabel_nodes(active_edges, "a", label_map, active_edges),
            "b",
            label_map,
            active_edges,
        )
        active_edges = stage(
            relabelled.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    # Compose the mappings in reverse order so that each join's inputs are no larger than that iteration's graph.
    while len(label_maps) > 1:
        last_map = label_maps.pop()
        previous_map = label_maps.pop()
        label_maps.append(
            stage(_relabel_nodes(previous_map, "name", last_map, previous_map))
        )
    return label_maps[0] if label_maps else active_edges.toDF("node", "name")


def union_edges(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges into a union-find forest in place. `root` maps each node to the lowest node in its component."""
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root[:] = root[root]


def _relabel_nodes(
    df: DataFrame, column: str, label_map: DataFrame, sample_from: DataFrame
) -> DataFrame:
    """Replace the node IDs in `column` with their new labels, leaving unmapped nodes unchanged."""
    labels = label_map.select(col("node").alias(column), col("name").alias("_new"))
    relabelled = lookup_join(df, labels, column, sample_from=sample_from).withColumn(
        column, coalesce("_new", column)
    )
    return relabelled.select(df.columns)


def _compute_new_labels(
    edges: DataFrame, iteration: int, links_in_memory: int
) -> DataFrame:
    """Map each `node` to a new label (`name`): the lowest-hash node that any task finds it connected to."""

    def label_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        endpoints, hashes = (
            np.concatenate([table[x], table[y]])
            for x, y in (("a", "b"), ("lot_a", "lot_b"))
        )
        nodes, first_idx, inverse_idx = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        hash_order = np.argsort(hashes[first_idx], kind="stable")
        nodes = nodes[hash_order]
        hashes = hashes[first_idx][hash_order]
        root = np.arange(len(nodes))
        union_edges(root, *np.split(np.argsort(hash_order)[inverse_idx], 2))
        return pa.record_batch(
            {"node": nodes, "name": nodes[root], "lot": hashes[root]}
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= links_in_memory:
                yield label_chunk(chunk)
                chunk = []
        if chunk:
            yield label_chunk(chunk)

    hashed_edges = edges.withColumns(
        {
            f"lot_{endpoint}": seeded_hash(f"contraction.{iteration}", [endpoint])
            for endpoint in "ab"
        }
    )
    candidates = hashed_edges.mapInArrow(
        label_partition, "node bigint, name bigint, lot bigint"
    )
    return candidates.groupBy("node").agg(min_by("name", "lot").alias("name"))
