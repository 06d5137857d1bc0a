"""Tests for source mixing and the underlying hypergeometric quota-splitting tree."""

from collections import Counter, defaultdict
from math import comb, sqrt
from statistics import mean, variance

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    sample_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_dir
from wardflow.llm.hypergeometric import hypergeometric, split_quotas
from wardflow.llm.jobs import mix_documents, plan_training_mix
from wardflow.llm.mixing import mix_sources


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, repeatedly capping sources at their epoch limit and redistributing the excess."""
    limits, capped = {source: max_epochs * size for source, size in sizes.items()}, {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_limit = {
            source: limits[source]
            for source in uncapped
            if scale * weights[source] > limits[source]
        }
        if not over_limit:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= over_limit
    return capped


def assert_matches_production_mix(report: list, rows: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in rows
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in report) == Counter(
        doc_sizes
    )
    sources = sorted(
        {source for _, source, _ in doc_sizes},
        key=lambda source: (source is None, source),
    )
    rows_by_source = defaultdict(list)
    for row in report:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows_by_source[source]) for source in sources
    }
    targets = reference_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, 1.5, 2
    )
    for source, source_rows in rows_by_source.items():
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_sample_mix_meets_targets(spark):
    rows = [
        (row["doc_id"], row["text"], row["source"]) for row in sample_table("documents")
    ]
    assert_matches_production_mix(
        mix_documents(spark, sample_dir("sf0.01")).collect(), rows
    )


def test_mixes_edge_case_rows_and_preserves_columns(spark, without_broadcast):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    mix = plan_training_mix(docs)
    report = mix.report().collect()
    mixed_df = mix.documents(shard_col=None)
    assert_matches_production_mix(report, edge_case_rows())
    assert mixed_df.columns == docs.columns
    expected_counts = Counter(
        (row.doc_id, row.size) for row in report for _ in row.shards
    )
    assert (
        Counter(
            (row.doc_id, len(row.text.encode().split())) for row in mixed_df.collect()
        )
        == expected_counts
    )


def test_meets_targets_with_thousands_of_sources(spark):
    sources = [*(f"host {i}" for i in range(3000)), None]
    rows = [
        (
            i,
            generate_text(1 + i * i % 17, i),
            "hot" if i % 3 == 0 else sources[i % len(sources)],
        )
        for i in range(9000)
    ]
    assert_matches_production_mix(
        plan_training_mix(documents(spark, rows)).report().collect(), rows
    )


def test_empty_input_yields_empty_mix(spark):
    mix = plan_training_mix(documents(spark))
    assert mix.report().count() == mix.documents().count() == 0


def test_shards_are_weighted_shuffled_and_independent_of_partitioning(spark, configure):
    sources = ["hot", "hot", "hot", "cold", None, "unweighted"]
    docs = documents(
        spark, [(i, generate_text(10, i), sources[i % 6]) for i in range(2400)]
    )
    options = {
        "weights": {"hot": 1, "cold": 2, None: 1},
        "max_epochs": 3,
        "block_words": 20,
        "n_shards": 5,
    }
    mixed_rows = mix_sources(docs, **options).documents().collect()
    assert Counter(row.source for row in mixed_rows) == {
        "hot": 600,
        "cold": 1200,
        None: 600,
    }
    assert (
        max(Counter(row.doc_id for row in mixed_rows if row.source == "hot").values())
        == 1
    )
    shards = [[row for row in mixed_rows if row.shard == shard] for shard in range(5)]
    for shard in shards:
        assert len(shard) == 480
        assert 0.35 < mean(row.source == "cold" for row in shard[:240]) < 0.65

    configure("spark.sql.shuffle.partitions", 3)
    repartitioned_rows = (
        mix_sources(docs.repartition(5), **options).documents().collect()
    )
    assert [
        [row for row in repartitioned_rows if row.shard == shard] for shard in range(5)
    ] == shards


@pytest.mark.parametrize(
    ("marked", "total", "drawn"),
    [(3, 10, 5), (9, 12, 7), (0, 4, 2), (5, 5, 2), (0, 0, 0)],
)
def test_small_draws_follow_hypergeometric_distribution(spark, marked, total, drawn):
    param_cols = [lit(value).cast("bigint") for value in (marked, total, drawn)]
    counts = dict(
        collect_sorted_rows(
            spark.range(20_000).groupBy(hypergeometric(*param_cols, col("id"))).count()
        )
    )
    for successes in range(drawn + 1):
        probability = (
            comb(marked, successes)
            * comb(total - marked, drawn - successes)
            / comb(total, drawn)
        )
        assert abs(counts.get(successes, 0) - 20_000 * probability) <= 4.5 * sqrt(
            20_000 * probability * (1 - probability)
        )


def test_splits_large_quotas_exactly_with_random_shuffle_variance(spark):
    quotas = [3_000_000_000, 0, 7, 1_000_000_001]
    n_shards = 100
    total = sum(quotas)
    ranges_df = split_quotas(
        spark.createDataFrame(enumerate(quotas), "source_no int, quota bigint"),
        total,
        n_shards,
        1,
    )
    counts_by_source = defaultdict(list)
    shard_sizes = Counter()
    for shard, source, start, count in collect_sorted_rows(ranges_df):
        assert start == sum(counts_by_source[source])
        counts_by_source[source].append(count)
        shard_sizes[shard] += count
    assert [sum(counts_by_source[source]) for source in range(4)] == quotas
    assert set(shard_sizes.values()) == {total // n_shards, total // n_shards + 1}
    assert 0.6 < variance(counts_by_source[0]) / (total / n_shards * 0.75 * 0.25) < 1.5


def test_independent_source_bundles_produce_consistent_splits(spark):
    quotas = [40_000, 0, 7, 10_001, 0, 0, 25_000, 1, 5_000, 90, 20_000]
    n_shards = 200
    total = sum(quotas)
    quotas_df = spark.createDataFrame(enumerate(quotas), "source_no int, quota bigint")
    counts_by_source = defaultdict(list)
    shard_sizes = Counter()
    for shard, source, start, count in collect_sorted_rows(
        split_quotas(quotas_df, total, n_shards, 1, bundle_size=2)
    ):
        assert start == sum(counts_by_source[source])
        counts_by_source[source].append(count)
        shard_sizes[shard] += count
    assert [sum(counts_by_source[source]) for source in range(len(quotas))] == quotas
    assert set(shard_sizes.values()) == {total // n_shards, total // n_shards + 1}
    for source in (0, 3, 6, 10):
        fraction = quotas[source] / total
        assert (
            0.6
            < variance(counts_by_source[source])
            / (total / n_shards * fraction * (1 - fraction))
            < 1.5
        )


@pytest.mark.parametrize(
    "options", [{"weights": []}, {"weights": [-1]}, {"weights": [1], "n_shards": 0}]
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        mix_sources(documents(spark), **options)
