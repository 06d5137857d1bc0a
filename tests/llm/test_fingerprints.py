"""Tests for bottom-k sketches, using exact shingle sets as the reference."""

import re
from statistics import mean, stdev

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    documents,
    documents_from_texts,
    edge_case_rows,
    get_physical_plan,
    generate_text,
    sample_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_dir
from wardflow.llm.fingerprints import BottomKSketcher, from_hex, to_hex
from wardflow.llm.jobs import fingerprint_documents

SKETCHER = BottomKSketcher(k=256)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def compute_sketch_estimates(spark, pairs: list[tuple]) -> list[tuple]:
    sketches_df = (
        spark.createDataFrame(pairs, "a string, b string")
        .select(*map(SKETCHER.sketch, "ab"))
        .toDF("a", "b")
    )
    metrics = (
        SKETCHER.resemblance("a", "b"),
        SKETCHER.containment("a", "b"),
        SKETCHER.distinct_shingles("a"),
    )
    return list(map(tuple, sketches_df.select(*metrics).collect()))


@pytest.mark.parametrize(
    ("unit", "error"), [(20, 0), (1500, 0.15)], ids=["exact", "estimated"]
)
def test_estimates_resemblance_containment_and_cardinality(spark, unit, error):
    words = generate_text(10 * unit, unit).split()
    slice_bounds = [
        (0, 10, 0, 10),
        (0, 9, 1, 10),
        (0, 6, 3, 10),
        (0, 5, 5, 10),
        (2, 6, 0, 10),
        (0, 10, 2, 6),
    ]
    pairs = [
        (" ".join(words[a * unit : b * unit]), "\n".join(words[c * unit : d * unit]))
        for a, b, c, d in slice_bounds
    ]
    for (resemblance, containment, n_shingles), (a, b) in zip(
        compute_sketch_estimates(spark, pairs), (map(shingles, pair) for pair in pairs)
    ):
        assert resemblance == pytest.approx(len(a & b) / len(a | b), abs=error)
        assert containment == pytest.approx(len(a & b) / len(a), abs=error)
        assert n_shingles == len(a) or len(a) >= SKETCHER.k


def test_cardinality_estimates_are_unbiased_with_expected_standard_error(spark):
    docs = documents_from_texts(spark, [generate_text(3004, i) for i in range(400)])
    ratios = [
        estimate / 3000
        for (estimate,) in docs.select(
            SKETCHER.distinct_shingles(SKETCHER.sketch("text"))
        ).collect()
    ]
    assert mean(ratios) == pytest.approx(1, abs=0.01)
    assert stdev(ratios) == pytest.approx((SKETCHER.k - 2) ** -0.5, rel=0.15)


def test_handles_empty_short_and_size_imbalanced_texts(spark):
    pairs = [
        (None, " "),
        ("", "word"),
        ("word", None),
        ("Two WORDS", "two\twords"),
        ("ab c", "a bc"),
    ]
    pairs.append(("a", generate_text(50_000, 0)))
    assert compute_sketch_estimates(spark, pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (1, 1, 1),
        (0, 0, 1),
        (0, None, 1),
    ]


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = generate_text(6000, 0).split()
    chunk_rows = [
        (start, " ".join(words[start : start + 304]), None)
        for start in range(0, 6000, 300)
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *chunk_rows,
                *chunk_rows,
                (1, " ".join(words), "whole"),
                (2, None, "none"),
            ],
        )
    )
    merged = dict(
        SKETCHER.merge_by(
            docs.withColumn("sketch", SKETCHER.sketch("text")), "source"
        ).collect()
    )
    assert (
        merged[None] == merged["whole"]
        and len(merged[None]) == 256
        and merged["none"] == []
    )
    half_sketches = [
        SKETCHER.sketch(lit(" ".join(half))) for half in (words[:3004], words[3000:])
    ]
    assert (
        spark.range(1).select(SKETCHER.merge(*half_sketches)).first()[0]
        == merged["whole"]
    )


def test_edge_case_sketches_round_trip_through_hex(spark):
    sketches_df = documents(spark, edge_case_rows()).withColumn(
        "sketch", SKETCHER.sketch("text")
    )
    for text, sketch, decoded in sketches_df.select(
        "text", "sketch", from_hex(to_hex("sketch"))
    ).collect():
        assert sketch == decoded == sorted(set(sketch)) and len(sketch) == min(
            len(shingles(text)), 256
        )
    assert SKETCHER.merge_by(sketches_df.limit(0), "source").collect() == []


def test_null_sketch_yields_null_metrics(spark):
    df = (
        documents_from_texts(spark, ["text"])
        .select(SKETCHER.sketch("text"), lit(None).cast("array<bigint>"))
        .toDF("a", "b")
    )
    metrics = [
        metric(*pair)
        for metric in (SKETCHER.resemblance, SKETCHER.containment)
        for pair in ("ab", "ba")
    ]
    assert collect_sorted_rows(
        df.select(*metrics, SKETCHER.distinct_shingles("b"))
    ) == [(None,) * 5]


def test_fingerprints_sample_without_python_udf_or_shuffle(spark):
    result_df = fingerprint_documents(spark, sample_dir("sf0.01"))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    exact_counts = {
        row["doc_id"]: len(shingles(row["text"])) for row in sample_table("documents")
    }
    assert all(
        row.n_shingles == pytest.approx(exact_counts[row.doc_id], rel=0.4)
        for row in result_df.collect()
    )
