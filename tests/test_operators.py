"""Test the join, numbering, selection, counting, matching, constraint and graph operators against plain Python."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit, spark_partition_id, when

from tests.support import as_if_large, day, in_order, collect_sorted_rows
from wardflow.operators import constraints, counting, matching, selection
from wardflow.operators.graph import connected_components
from wardflow.operators.joins import lookup_join, join_nearest_event
from wardflow.operators.matching import assign_random_candidate, sample_candidates
from wardflow.operators.numbering import add_row_number, assign_shuffled_ids
from wardflow.operators.regression import fit_logistic
from wardflow.operators.skew import HotKeySlicer
from wardflow.sources.schema import PRESCRIPTIONS, ROOMS
from wardflow.sources.scratch import Staging


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 30,000 rows: a third have key 0 and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, without_broadcast, how):
    dimension_df = spark.range(500).selectExpr("int(id) AS key", "id * 2 AS detail")
    assert collect_sorted_rows(
        lookup_join(skewed, dimension_df, "key", how)
    ) == collect_sorted_rows(skewed.join(dimension_df, "key", how))


def test_lookup_join_distributes_hot_keys_across_partitions(
    spark, skewed, without_broadcast, configure
):
    configure("spark.sql.adaptive.enabled", False)
    joined_df = lookup_join(
        skewed, spark.range(500).selectExpr("id AS key", "id AS detail"), "key"
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in joined_df.select(
            spark_partition_id(), "detail"
        ).collect()
    )
    assert max(partition_sizes.values()) < 30_000 / 3 * 0.8


def test_join_nearest_event_in_both_directions(spark):
    events = [
        (1, day(5), 12),
        (1, day(5), 11),
        (1, day(9), 13),
        (1, None, 14),
        (None, day(1), 15),
    ]
    events = spark.createDataFrame(
        events, "p_id bigint, event_day date, event_id bigint"
    )
    rows = [(1, day(4)), (1, day(5)), (1, day(9)), (2, day(9)), (None, day(9))]
    rows = spark.createDataFrame(rows, "p_id bigint, d date")

    def get_matched_event_ids(direction: str) -> list:
        return [
            row[-1]
            for row in collect_sorted_rows(
                join_nearest_event(rows, events, "p_id", "d", direction)
            )
        ]

    assert get_matched_event_ids("on_or_before") == [None, None, 11, 13, None]
    assert get_matched_event_ids("after") == [None, 11, 13, None, None]


def test_hot_keys_are_split_into_small_slices(skewed):
    sliced_df = HotKeySlicer(skewed, ["key"], ["id"]).with_slices(skewed)
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 30_000 / 8
    )


def test_add_row_number_propagates_numbering_and_null_lag_values_across_slices(skewed):
    df = skewed.withColumn("value", when(col("id") % 2 == 0, col("id")))
    expected = []
    key_counts = Counter()
    previous_values = {}
    for row in sorted(df.collect(), key=lambda row: (row.id % 7, row.id)):
        key_counts[row.key] += 1
        expected.append((*row, key_counts[row.key], previous_values.get(row.key)))
        previous_values[row.key] = row.value
    assert collect_sorted_rows(
        add_row_number(df, [col("id") % 7, "id"], "n", "key", {"before": "value"})
    ) == in_order(expected)


@pytest.mark.parametrize("copies", [1, 20_000])
def test_add_row_number_deduplicates_when_distinct(spark, copies):
    df = spark.range(-copies, 30_000).selectExpr("greatest(id, 0) * 1000003 AS id")
    numbered_df = add_row_number(df, ["id"], "n", distinct=True)
    assert collect_sorted_rows(numbered_df) == [
        (n * 1000003, n + 1) for n in range(30_000)
    ]


@pytest.mark.parametrize(
    ("key", "copies", "distinct"),
    [
        ("id div 10", 0, True),
        ("id div 10", 0, False),
        ("id div 10", 600_000, True),
        ("id div 2000000", 0, True),
    ],
)
def test_add_row_number_scales_partitions_with_row_count(
    spark, configure, key, copies, distinct
):
    configure("spark.sql.shuffle.partitions", 1)
    df = (
        spark.range(-copies, 1_100_000)
        .selectExpr("greatest(id, 0) AS id")
        .selectExpr("id", f"{key} AS key")
    )
    numbered_df = add_row_number(df, ["id"], "n", "key", distinct=distinct)
    is_correct = col("n") == col("id") - col("key") * 10 + 1
    partition_stats = (
        numbered_df.groupBy(spark_partition_id())
        .agg(F.count("*"), count_if(is_correct))
        .collect()
    )
    assert (
        sum(n for _, n, _ in partition_stats)
        == sum(n_correct for _, _, n_correct in partition_stats)
        == 1_100_000
    )
    assert max(n for _, n, _ in partition_stats) < 750_000


def test_shuffled_ids_are_dense_and_deterministic_per_seed(skewed, configure):
    df = skewed.dropna()
    numbered_rows = collect_sorted_rows(assign_shuffled_ids(df, "id", "n", group="key"))
    group_sizes = Counter(key for _, key, _ in numbered_rows)
    assert {(key, n) for _, key, n in numbered_rows} == {
        (key, n + 1) for key, size in group_sizes.items() for n in range(size)
    }
    assert (
        collect_sorted_rows(assign_shuffled_ids(df, "id", "n", seed=1, group="key"))
        != numbered_rows
    )
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        collect_sorted_rows(
            assign_shuffled_ids(df.repartition(5), "id", "n", group="key")
        )
        == numbered_rows
    )


@pytest.mark.parametrize("copies", [0, 900_000])
def test_deduplicate_rows_scales_partitions_with_row_count(
    spark, configure, without_broadcast, copies
):
    configure("spark.sql.shuffle.partitions", 1)
    ids_df = spark.range(-copies, 1_200_000).selectExpr(
        "greatest(id, 0) % 1100000 AS id"
    )
    deduplicated_df = selection.deduplicate_rows(
        ids_df.selectExpr("id", "nullif(id div 2, 0) AS key"), "key"
    )
    partition_stats = (
        deduplicated_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.sum("id"))
        .collect()
    )
    assert sum(n for _, n, _ in partition_stats) == 1_100_000
    assert sum(id_sum for _, _, id_sum in partition_stats) == sum(range(1_100_000))
    assert max(n for _, n, _ in partition_stats) < 750_000


def test_pagination_is_contiguous_and_empty_past_last_page(spark):
    df = spark.range(7).repartition(3)
    pages_df = selection.pages(df, ["id"], 3, first_page=2, n_pages=5)
    assert collect_sorted_rows(pages_df) == [(2, 1, 3), (2, 2, 4), (2, 3, 5), (3, 1, 6)]
    assert collect_sorted_rows(selection.pages(df, ["id"], 3, first_page=4)) == []


@pytest.mark.parametrize("copies", [2, 50])
def test_duplicates_do_not_count_toward_page_size(spark, copies):
    df = spark.range(-copies, 20).selectExpr("greatest(id, 0) AS id")
    assert collect_sorted_rows(selection.pages(df, ["id"], 3)) == [
        (1, 1, 0),
        (1, 2, 1),
        (1, 3, 2),
    ]


def test_get_latest_distinct_rows_deduplicates_and_orders_null_dates_last(spark):
    df = spark.createDataFrame(
        [(5, day(9))] * 4 + [(3, day(2)), (2, day(2)), (1, None), (0, None)],
        "id int, d date",
    )
    assert [
        row.id
        for row in selection.get_latest_distinct_rows(df, "d", "id", 2)
        .orderBy("place")
        .collect()
    ] == [5, 2]
    assert [
        row.id
        for row in selection.get_latest_distinct_rows(df, "d", "id", 4)
        .orderBy("place")
        .collect()
    ] == [5, 2, 3, 0]


def test_sample_one_per_key_is_not_biased_by_duplicates(spark):
    df = spark.range(40_000).selectExpr(
        "id div 10 AS patient", "id div 10 * 2 + int(id % 10 = 0) AS test"
    )
    sampled_rows = selection.sample_one_per_key(df, "patient", "test", "tag").collect()
    assert len(sampled_rows) == 4000
    assert sum(row.test % 2 for row in sampled_rows) == pytest.approx(2000, abs=130)


def test_value_counts_and_percentages(spark):
    left_df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "x string")
    right_df = spark.createDataFrame([("c",)], "x string")
    counts_df = counting.value_counts(left_df, "x")
    assert collect_sorted_rows(
        counting.with_percent_of_total(counts_df, "n", "pct")
    ) == [("a", 2, 66), ("b", 1, 33)]
    assert collect_sorted_rows(counting.count_having(left_df, "x", 2)) == [("a", 2)]
    assert collect_sorted_rows(
        counting.join_counts({"l": left_df, "r": right_df}, "x")
    ) == [("a", 2, 0), ("b", 1, 0), ("c", 0, 1)]


def test_assign_random_candidate_is_uniform_within_group(spark):
    patients_df = spark.range(9000).selectExpr(
        "id AS p_id", "CASE id % 3 WHEN 0 THEN 'a' WHEN 1 THEN 'b' END AS ward"
    )
    doctors_df = spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, "a"), (4, "c"), (5, None)], "d_id bigint, ward string"
    )
    assignment_counts = Counter(
        (row.ward, row.d_id)
        for row in assign_random_candidate(
            patients_df, doctors_df, "ward", "p_id", "d_id"
        ).collect()
    )
    expected_count = pytest.approx(1000, abs=110)
    assert assignment_counts == {
        ("a", 1): expected_count,
        ("a", 2): expected_count,
        ("a", 3): expected_count,
        ("b", None): 3000,
        (None, None): 3000,
    }


def test_sample_candidates_is_uniform_over_permutations(spark):
    ward_expr = "CASE id WHEN 0 THEN 'few' WHEN 1 THEN 'none' ELSE 'a' END AS w"
    nurses_df = spark.range(12_002).selectExpr("id AS n_id", ward_expr)
    patients_df = spark.createDataFrame(
        [(n, "a") for n in range(5)] + [(8, "few"), (9, "few")], "p_id bigint, w string"
    )
    samples_by_nurse = defaultdict(tuple)
    for row in (
        sample_candidates(nurses_df, patients_df, "w", "n_id", "p_id", k=3)
        .orderBy("slot")
        .collect()
    ):
        samples_by_nurse[row.n_id] += (row.p_id,)
    assert sorted(samples_by_nurse.pop(0)) == [8, 9] and 1 not in samples_by_nurse
    counts = Counter(samples_by_nurse.values())
    assert counts.keys() == set(permutations(range(5), 3))
    assert all(abs(count - 200) < 4 * math.sqrt(200) for count in counts.values())


def test_replicating_hot_candidates_does_not_change_assignments(spark, monkeypatch):
    monkeypatch.setattr(matching, "ROWS_PER_COPY", 100)
    patients_df = spark.range(3000).selectExpr(
        "id AS p_id", "nullif(id % 4, 3) AS ward"
    )
    doctors_df = spark.range(40).selectExpr("id AS d_id", "least(id, 1) AS ward")
    broadcast_result = collect_sorted_rows(
        assign_random_candidate(patients_df, doctors_df, "ward", "p_id", "d_id").select(
            "p_id", "d_id"
        )
    )
    with as_if_large(spark):
        assert (
            collect_sorted_rows(
                assign_random_candidate(
                    patients_df, doctors_df, "ward", "p_id", "d_id"
                ).select("p_id", "d_id")
            )
            == broadcast_result
        )


def test_fit_logistic_handles_many_distinct_rows(spark):
    df = spark.range(250_000).selectExpr("id / 125000 - 1 AS x", "sin(id) AS shift")
    successes = F.round(10_000 / (1 + exp(-(0.5 - 2 * col("x") + col("shift"))))).cast(
        "bigint"
    )
    model = fit_logistic(df, ["x"], successes, lit(10_000), offset="shift")
    assert model.coefficients == pytest.approx({"intercept": 0.5, "x": -2}, abs=1e-4)


def test_key_checks_detect_primary_and_foreign_key_violations(spark):
    keys = [(1, 1, 1), (2, None, 1), (2, None, 1), (3, 9, 9), (3, 1, 9), (None, 1, 1)]
    prescriptions = [(*key, 1, 70) for key in keys]
    prescriptions = spark.createDataFrame(prescriptions, PRESCRIPTIONS.ddl)
    parent_tables = {
        "patients": spark.range(2).toDF("p_id"),
        "doctors": spark.range(2).toDF("d_id"),
    }
    assert collect_sorted_rows(
        constraints.check_primary_key(prescriptions, "r_id")
    ) == [(None, 1, 1), (2, 2, 1), (3, 2, 2)]
    assert [
        row.r_id
        for row in constraints.check_foreign_key(
            prescriptions, parent_tables["patients"], "p_id"
        ).collect()
    ] == [3]
    violation_counts = constraints.count_key_violations(
        prescriptions, PRESCRIPTIONS, parent_tables
    )
    assert violation_counts == {"n_rows": 6, "key_faults": 5, "orphan_rows": 2}
    with pytest.raises(constraints.ConstraintViolation, match="prescriptions: 5 rows"):
        constraints.enforce_key_constraints(prescriptions, PRESCRIPTIONS, parent_tables)


def test_check_types_counts_code_points_and_allows_nulls(spark):
    df = spark.createDataFrame(
        [("1", "x", None, "😀" * 100), ("2", "3", "4", "d" * 101)], ROOMS.columns
    )
    expected = [
        ("1", "floor_number", "not_an_integer", 1),
        ("2", "department", "too_long", 101),
    ]
    assert collect_sorted_rows(constraints.check_types(df, ROOMS)) == expected


def test_connected_components_of_chain_and_star_with_low_in_memory_edge_limit(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 60)
    chain_edges = [(n + 1, n) for n in range(-300, 300)]
    star_edges = [(2**62, n) for n in range(1000, 1300)]
    edges = random.Random(0).sample([*chain_edges, *star_edges, (5000, 5000)], 901)
    with Staging(spark) as stage:
        components_df = connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint"),
            stage,
            links_in_memory=60,
        )
        assert Counter(row[1:] for row in components_df.collect()) == {
            (-300, 601): 601,
            (1000, 301): 301,
            (5000, 1): 1,
        }
