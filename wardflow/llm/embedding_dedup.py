"""Embedding near-duplicate detection by an exact range join on pivot cells (after Das Sarma, He and Chaudhuri, 2014).

Unit vectors with cosine similarity of at least `t` are within distance `sqrt(2 - 2t)` of each other. Each vector is
assigned to the cell of its nearest pivot (its home cell) and replicated, as a guest, to other cells that the triangle
inequality cannot rule out. Each cell is then joined independently. Pivots affect only performance, never which links
are found: pruning is effective on clustered vectors and weak on vectors spread uniformly across all dimensions.

Identical vectors are deduplicated before the join, large cells are split into tiles, and each tile emits link counts
and a spanning forest instead of pairs. Neither task size nor output size is quadratic in the number of duplicates.
"""

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from wardflow.functions.draws import seeded_hash
from wardflow.llm.clusters import with_component_leaders
from wardflow.operators.graph import union_edges
from wardflow.operators.joins import lookup_join
from wardflow.sources.scratch import Stage, Staging, materialize

MIN_PIVOTS = 32
MATMUL_BATCH_ROWS = 256
# Added to the distance bounds so that floating-point error never excludes a vector from a cell that needs it.
DISTANCE_TOLERANCE = 1e-6


def link_embeddings(
    df: DataFrame,
    threshold: float = 0.98,
    group_col: str | None = None,
    cell_size: int = 2048,
    tile_size: int = 4096,
    max_pivots: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link all vectors in the same group whose cosine similarity, in double precision, is at least `threshold`.

    Returns one row per input row with its id, `n_links` (the number of other rows linked to it), `component_id` (the
    lowest id in its connected component) and `kept` (whether it has that id). Pivots are a deterministic sample of one
    per `cell_size` distinct vectors, capped at `max_pivots`. Each task compares two blocks of at most `tile_size`
    vectors, subject to hash skew.

    Vectors that are null, empty or all zero, contain a null or non-finite element, or have a null group are never
    linked, nor are vectors of different lengths. Duplicate rows link to each other and get identical results. A row
    with a null id never represents a component and is not kept. Empty input gives empty output. Other columns are
    ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie between -1 and 1")
    vector = col(vector_col)
    group = col(group_col) if group_col else lit(0)
    space = struct(group.alias("group"), size(vector).alias("length"))
    digest = struct(
        *[xxhash64(lit(half), space, vector).alias(half) for half in ("high", "low")]
    )
    digest = when(group.isNotNull() & _is_finite_nonzero(vector), digest)
    vectors = df.select(col(id_col), digest, space, vector).toDF(
        "id", "digest", "space", "vector"
    )

    with Staging(df.sparkSession) as stage:
        id_digests = stage(vectors.select("id", "digest"))
        distinct_df = vectors.filter("digest IS NOT NULL").groupBy(
            "digest", "space", "vector"
        )
        distinct_df = distinct_df.agg(
            F.min("id").alias("first"), count("*").alias("copies")
        )
        distinct_df = stage(
            distinct_df.withColumn("node", monotonically_increasing_id())
        )

        n_pivots = min(max(distinct_df.count() // cell_size, MIN_PIVOTS), max_pivots)
        assigned_df = stage(
            _with_cells(distinct_df, n_pivots, radius=sqrt(2 - 2 * threshold))
        )
        links_df = stage(
            _link_within_tiles(
                _replicate_to_tiles(assigned_df, tile_size, stage), threshold
            )
        )

        leaders_df = with_component_leaders(
            distinct_df.drop("space", "vector"), links_df.select("node", "root"), stage
        )
        counts_df = leaders_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        results = stage(
            counts_df.selectExpr(
                "digest", "leader", "coalesce(links, 0) + copies - 1 AS n_links"
            )
        )
        component_id = coalesce("leader", "id")
        return materialize(
            lookup_join(id_digests, results.filter("n_links > 0"), "digest").select(
                col("id").alias(id_col),
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                coalesce(col("id") == component_id, lit(False)).alias("kept"),
            )
        )


def assign_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Return each unit vector's home cell, followed by the cells it is replicated to.

    A neighbour assigned to pivot `p` is closer to `p` than to this vector's pivot `h`, so by the triangle inequality
    `d(p) - d(h) <= 2 * radius`. It also lies across the hyperplane bisecting the two pivots, so that hyperplane must
    be within the radius too. Replication between two cells goes in one direction only, so each pair is compared once.
    """
    cosines = unit_vectors @ pivots.T
    homes = cosines.argmax(axis=1, keepdims=True)
    home_cos = np.take_along_axis(cosines, homes, axis=1)
    triangle_ok = (
        _cosine_to_euclidean(cosines) - _cosine_to_euclidean(home_cos)
        <= 2 * radius + DISTANCE_TOLERANCE
    )
    plane_ok = (
        home_cos - cosines
        <= radius * _cosine_to_euclidean(pivots[homes[:, 0]] @ pivots.T)
        + DISTANCE_TOLERANCE
    )
    cells = np.arange(len(pivots))
    direction_ok = np.where((homes + cells) % 2 == 0, cells < homes, cells > homes)
    return [
        np.append(home, cells[mask])
        for home, mask in zip(homes, triangle_ok & plane_ok & direction_ok)
    ]


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return is_finite & exists(vector, lambda x: x != 0)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a matrix of L2-normalized rows, rescaling first so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_cells(distinct_df: DataFrame, n_pivots: int, radius: float) -> DataFrame:
    """Add each vector's `cells`, home cell first. A space too small to have a sampled pivot uses only cell 0."""
    vectors = distinct_df.select(
        "node", "copies", "space", xxhash64("space").alias("space_no"), "vector"
    )
    sample = (
        distinct_df.orderBy("digest")
        .limit(n_pivots)
        .select(xxhash64("space"), "vector")
        .toArrow()
    )
    pivot_spaces = sample[0].to_numpy()
    pivot_vectors = sample[1].combine_chunks()
    by_space = {
        space: _normalize_vectors(pivot_vectors.filter(pivot_spaces == space))
        for space in set(pivot_spaces.tolist())
    }
    pivots = distinct_df.sparkSession.sparkContext.broadcast(by_space)

    def append_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces = batch["space_no"].to_numpy()
            cells = [[0]] * len(batch)
            for space in pivots.value.keys() & set(spaces.tolist()):
                indices = np.flatnonzero(spaces == space)
                for chunk in np.split(
                    indices, range(MATMUL_BATCH_ROWS, len(indices), MATMUL_BATCH_ROWS)
                ):
                    unit_vectors = _normalize_vectors(batch["vector"].take(chunk))
                    for idx, cell_ids in zip(
                        chunk, assign_cells(unit_vectors, pivots.value[space], radius)
                    ):
                        cells[idx] = cell_ids.astype(np.int32)
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int32())))

    return vectors.mapInArrow(
        append_cells,
        StructType([*vectors.schema]).add("cells", ArrayType(IntegerType())),
    )


def _replicate_to_tiles(
    assigned_df: DataFrame, tile_size: int, stage: Stage
) -> DataFrame:
    """Replicate each vector to the tiles of its cells, where a tile pairs a `left` block with a `right` block.

    Home vectors are hashed into a cell's first blocks and guest vectors into the remaining ones. Guests need not be
    compared with each other, so the left block is always a home block.
    """
    exploded = assigned_df.select(
        "node", "copies", "space", "vector", posexplode("cells").alias("visit", "cell")
    )
    is_home = col("visit") == 0
    n_home = col("home_blocks")
    n_guest = col("guest_blocks")
    block_counts = exploded.groupBy("space", "cell").agg(
        ceil(count_if(is_home) / tile_size).alias("home_blocks"),
        ceil(count_if(~is_home) / tile_size).alias("guest_blocks"),
    )
    node_hash = seeded_hash("tile", ["node"])
    blocks = lookup_join(
        exploded, stage(block_counts.filter(n_home > 0)), ["space", "cell"], "inner"
    )
    blocks = blocks.withColumn(
        "block",
        when(is_home, node_hash % n_home).otherwise(n_home + node_hash % n_guest),
    )
    paired = blocks.withColumn(
        "other", explode(sequence(lit(0), n_home - 1 + is_home.cast("int") * n_guest))
    )
    tile_keys = least("block", "other").alias("left"), greatest("block", "other").alias(
        "right"
    )
    return paired.select(
        "space", "cell", *tile_keys, "block", "node", "copies", "vector"
    )


def _link_within_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return, per tile, each linked `node` with its count of linked rows (`links`) and its union-find `root`."""

    def link_tile(tile: pa.Table) -> pa.Table:
        nodes, copies, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        left, right = (
            np.flatnonzero(blocks == tile[side][0].as_py())
            for side in ("left", "right")
        )
        unit_vectors = _normalize_vectors(tile["vector"].combine_chunks())
        right_vectors = unit_vectors[right].T
        is_self_join = tile["left"][0] == tile["right"][0]
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for chunk in np.split(
            left, range(MATMUL_BATCH_ROWS, len(left), MATMUL_BATCH_ROWS)
        ):
            rows, columns = np.nonzero(unit_vectors[chunk] @ right_vectors >= threshold)
            a, b = chunk[rows], right[columns]
            if is_self_join:
                a, b = a[a < b], b[a < b]
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            union_edges(roots, a, b)
        return pa.table(
            {"node": nodes, "links": link_counts, "root": nodes[roots]}
        ).filter(link_counts > 0)

    return tiles.groupBy("space", "cell", "left", "right").applyInArrow(
        link_tile, "node bigint, links bigint, root bigint"
    )
