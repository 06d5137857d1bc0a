"""Tests for the embedding range join, using a brute-force all-pairs comparison as the reference."""

import numpy as np
import pytest

from tests.llm.support import (
    reference_components,
    sample_table,
    with_conflicting_columns,
)
from tests.support import in_order, collect_sorted_rows, sample_dir
from wardflow.llm.embedding_dedup import assign_cells, link_embeddings
from wardflow.llm.jobs import link_near_embeddings

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_components(rows: list[tuple], threshold: float) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    component_ids = reference_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (vec_id, degree, component_ids[vec_id], vec_id == component_ids[vec_id])
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1))
    )


def test_sample_embeddings_match_brute_force(spark):
    rows = [tuple(row.values()) for row in sample_table("embeddings")]
    assert collect_sorted_rows(
        link_near_embeddings(spark, sample_dir("sf0.01"))
    ) == brute_force_components(rows, 0.98)


@pytest.mark.parametrize(("dimensions", "threshold"), [(4, 0.98), (16, 0.7)])
def test_no_missing_or_duplicate_edges_across_cells_and_tiles(
    spark, without_broadcast, dimensions, threshold
):
    rng = np.random.default_rng(dimensions)
    base_vectors = rng.normal(size=(900, dimensions))
    near_duplicates = base_vectors[0] + rng.normal(scale=0.15, size=(300, dimensions))
    vectors = np.vstack(
        [
            base_vectors,
            near_duplicates,
            np.tile(base_vectors[1], (300, 1)),
            3 * base_vectors[:20],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 5 == 0))
        for vec_id, vector in zip(ids, vectors)
    ]
    result_df = link_embeddings(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA),
        threshold,
        "label",
        cell_size=30,
        tile_size=64,
    )
    assert collect_sorted_rows(result_df) == brute_force_components(rows, threshold)


def test_replicates_only_vectors_near_cell_boundary():
    vectors = np.array([[1, 0.05], [1, 0.95], [0.95, 1], [0.05, 1]])
    assignments = assign_cells(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.eye(2), radius=0.2
    )
    assert [cell_ids.tolist() for cell_ids in assignments] == [[0], [0, 1], [1], [1]]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    unmatched_rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    unmatched_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
        (23, [1.0, 1.0], 2),
    ]
    matched_rows = [
        (30, [1e200, 1e200], 1),
        (31, [1e-200, 1e-200], 1),
        (31, [1e-200, 1e-200], 1),
        (None, [1.0, 1.0], 1),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(
            [*unmatched_rows, *matched_rows, (None, [-1.0, 1.0], 1)], EMBEDDINGS_SCHEMA
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in unmatched_rows] + [
        (vec_id, 3, 30, vec_id == 30) for vec_id, *_ in matched_rows
    ]
    assert collect_sorted_rows(link_embeddings(df, group_col="label")) == in_order(
        [*expected, (None, 0, None, False)]
    )


def test_handles_empty_input(spark):
    assert link_embeddings(spark.createDataFrame([], EMBEDDINGS_SCHEMA)).collect() == []
