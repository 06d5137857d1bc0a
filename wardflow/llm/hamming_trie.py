"""A self-join of a binary trie that finds all 64-bit values within a few differing bits of each other.

The walk starts with the root paired with itself and replaces pairs of nodes by pairs of their children. The bits in
which two prefixes differ only add up on the way down, so a pair is dropped as soon as they exceed the budget.

The top of the trie is walked by joins, down to subtries small enough for one task, so a crowded prefix just goes
deeper. Each pair of subtries that survives is walked on by a task, with many node pairs per numpy step.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    collect_list,
    least,
    lit,
    struct,
    when,
)

from wardflow.operators.graph import union_edges
from wardflow.operators.joins import lookup_join, union_all
from wardflow.operators.skew import get_task_count
from wardflow.sources.scratch import Stage

HASH_BITS = 64
MAX_SUBTRIE_SIZE = 1 << 16
BITS_PER_JOIN = 4
PAIR_BATCH_SIZE = 1 << 16


def link_near_values(
    values: DataFrame, max_distance: int, stage: Stage, capacity: int = MAX_SUBTRIE_SIZE
) -> DataFrame:
    """Links `a`, `b` that connect all values within `max_distance` bits of each other, directly or through others.

    `values` is one column of different bigints, and should be staged. A subtrie has at most `capacity` of them. Each
    task reports a spanning forest of the pairs that it finds, so a dense neighbourhood makes no more rows than values.
    """
    subtries = stage(_partition_into_subtries(values.toDF("value"), capacity, stage))
    sides = [
        subtries.select(col("node").alias(side), col("values").alias(f"{side}_values"))
        for side in "ab"
    ]
    pairs = _find_near_subtrie_pairs(subtries.select("node"), max_distance).join(
        sides[0], "a"
    )
    # A row is much more work than its bytes suggest, so the number of tasks is not left to adaptive execution.
    pairs = pairs.repartition(get_task_count(values.sparkSession), "b").join(
        sides[1], "b"
    )

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a_values, b_values in zip(*batch.columns):
                trie = Trie(
                    np.union1d(
                        *(
                            side.values.to_numpy().view(np.uint64)
                            for side in (a_values, b_values)
                        )
                    )
                )
                root = np.arange(len(trie.values))
                for a, b in trie.near_pairs(
                    max_distance, across_root=len(trie.values) > len(a_values)
                ):
                    union_edges(root, a, b)
                signed = trie.values.view(np.int64)
                linked = np.flatnonzero(root != np.arange(len(root)))
                yield pa.record_batch({"a": signed[linked], "b": signed[root[linked]]})

    return pairs.select("a_values", "b_values").mapInArrow(walk, "a bigint, b bigint")


class Trie:
    """A binary trie over sorted, different unsigned values, without the nodes that have only one child.

    Node `i` is the leaf of value `i`, and node `n + i` is where the paths of the values `i` and `i + 1` part.
    """

    def __init__(self, values: np.ndarray):
        n, self.values = len(values), values
        open_bits = values[:-1] ^ values[1:]
        for shift in (1, 2, 4, 8, 16, 32):
            open_bits |= open_bits >> np.uint64(shift)
        self._sample = np.concatenate([values, values[:-1]])
        self._prefix_mask = ~np.concatenate([np.zeros(n, np.uint64), open_bits])

        # A node's parent is the deeper of the two partings that bound its run of values.
        first = np.searchsorted(values, self._sample & self._prefix_mask)
        last = (
            np.searchsorted(values, self._sample | ~self._prefix_mask, side="right") - 1
        )
        depths = np.concatenate([[-1], np.bitwise_count(~open_bits), [-1]])
        is_left = depths[last + 1] > depths[first]
        is_right = depths[first] > depths[last + 1]
        self._left, self._right = np.zeros((2, 2 * n - 1), np.intp)
        self._left[n + last[is_left]] = np.flatnonzero(is_left)
        self._right[n + first[is_right] - 1] = np.flatnonzero(is_right)
        self._root = np.flatnonzero(~is_left & ~is_right)

    def near_pairs(
        self, max_distance: int, across_root: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The indices of each pair of values within `max_distance`, once and in batches.

        With `across_root`, only the pairs with one value under each child of the root are looked for.
        """
        n = len(self.values)
        left = self._left
        right = self._right
        masks = self._prefix_mask
        pending = [
            (
                (left[self._root], right[self._root])
                if across_root
                else (self._root, self._root)
            )
        ]
        while pending:
            a, b = pending.pop()
            within = (
                np.bitwise_count(
                    (self._sample[a] ^ self._sample[b]) & masks[a] & masks[b]
                )
                <= max_distance
            )
            twins = a[(a == b) & (a >= n)]
            a, b = a[within & (a != b)], b[within & (a != b)]
            upper = np.where(masks[a] <= masks[b], a, b)
            lower, are_leaves = a + b - upper, upper < n
            yield upper[are_leaves], lower[are_leaves]

            upper = upper[~are_leaves]
            lower = lower[~are_leaves]
            a = np.concatenate(
                [left[upper], right[upper], left[twins], left[twins], right[twins]]
            )
            b = np.concatenate([lower, lower, left[twins], right[twins], right[twins]])
            for at in range(0, len(a), PAIR_BATCH_SIZE):
                pending.append(
                    (a[at : at + PAIR_BATCH_SIZE], b[at : at + PAIR_BATCH_SIZE])
                )


def _mask_to_prefix(value: Column, depth: Column) -> Column:
    """`value` with all but its first `depth` bits cleared."""
    mask = call_function("shiftleft", lit(-1).cast("bigint"), HASH_BITS - depth)
    return when(depth > 0, value.bitwiseAND(mask)).otherwise(0)


def _make_node(value: Column, depth: Column) -> Column:
    return struct(depth.alias("depth"), _mask_to_prefix(value, depth).alias("prefix"))


def _partition_into_subtries(
    values: DataFrame, capacity: int, stage: Stage
) -> DataFrame:
    """Cut the trie into subtries: each `node` with the `values` under it, of which there are at most `capacity`."""
    depth = (2 * values.count() // capacity).bit_length()
    placed = []
    while True:
        under = values.select(
            _make_node(col("value"), lit(depth)).alias("node"), "value"
        )
        crowded = stage(
            under.groupBy("node").count().filter(col("count") > capacity).select("node")
        )
        if crowded.isEmpty():
            return (
                union_all([*placed, under])
                .groupBy("node")
                .agg(collect_list("value").alias("values"))
            )
        marked = stage(
            lookup_join(under, crowded.withColumn("crowded", lit(True)), "node")
        )
        placed.append(marked.filter("crowded IS NULL").drop("crowded"))
        values = marked.filter("crowded")
        depth = min(depth + BITS_PER_JOIN, HASH_BITS)


def _find_near_subtrie_pairs(nodes: DataFrame, max_distance: int) -> DataFrame:
    """The pairs `a` <= `b` of subtries whose prefixes are within `max_distance`, by a walk down from the root."""

    def ancestor(depth: int) -> Column:
        return _make_node(col("node.prefix"), least("node.depth", lit(depth)))

    differing = _mask_to_prefix(
        col("a.prefix").bitwiseXOR(col("b.prefix")), least("a.depth", "b.depth")
    )
    pairs = nodes.select(ancestor(0).alias("a"), ancestor(0).alias("b")).limit(1)
    for depth in range(
        0, nodes.agg(F.max("node.depth")).first()[0] or 0, BITS_PER_JOIN
    ):
        children = nodes.select(
            ancestor(depth), ancestor(depth + BITS_PER_JOIN)
        ).distinct()
        for side in "ab":
            pairs = (
                pairs.join(children.toDF(side, "child"), side)
                .drop(side)
                .withColumnRenamed("child", side)
            )
        pairs = pairs.filter(
            (col("a.prefix") <= col("b.prefix"))
            & (bit_count(differing) <= max_distance)
        )
    return pairs
