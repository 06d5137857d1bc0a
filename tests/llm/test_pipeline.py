"""End-to-end tests for the five-stage pipeline from raw documents to token ids."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    sample_table,
    with_conflicting_columns,
)
from tests.support import sample_dir
from wardflow.llm.bpe import BytePairTokenizer
from wardflow.llm.corpus import read_table
from wardflow.llm.jobs import VOCABULARY_FILE
from wardflow.sources.scratch import materialize


def test_each_stage_produces_expected_output(spark):
    data_dir = sample_dir("sf0.01")
    quality_by_id = {row["doc_id"]: row["quality"] for row in sample_table("labels")}
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, near_deduped, substring_deduped, mixed = (
        df.collect() for df in stage_dfs[:-1]
    )

    assert set(near_deduped) < set(filtered) < set(raw)
    retained_counts = Counter(quality_by_id.get(row.doc_id) for row in filtered)
    label_counts = Counter(quality_by_id.values())
    assert (
        retained_counts[1] >= 0.98 * label_counts[1]
        and retained_counts[0] <= 0.05 * label_counts[0]
    )
    assert len({row.text for row in near_deduped}) == len(near_deduped)
    assert {row.doc_id for row in substring_deduped} == {
        row.doc_id for row in near_deduped
    }
    assert 0.5 * len(substring_deduped) < len(
        set(substring_deduped) & set(near_deduped)
    ) < len(substring_deduped) and all(
        row.n_chars == len(row.text) for row in substring_deduped
    )
    assert set(mixed) <= set(substring_deduped) and max(Counter(mixed).values()) == 2
    n_mixed_words, n_deduped_words = (
        sum(len(row.text.split()) for row in rows)
        for rows in (mixed, substring_deduped)
    )
    assert n_mixed_words == pytest.approx(1.5 * n_deduped_words, rel=0.01)
    decoded_df = stage_dfs[-1].select(
        "doc_id",
        BytePairTokenizer.from_file(VOCABULARY_FILE).decode("ids").cast("string"),
    )
    assert sorted(map(tuple, decoded_df.collect())) == sorted(
        (row.doc_id, row.text) for row in mixed
    )


@pytest.mark.parametrize(
    "rows",
    [[*edge_case_rows(), (10, generate_text(80, 1), "web")], []],
    ids=["odd", "empty"],
)
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, rows):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == ["doc_id", "source", "ids", "n_tokens"]
    non_blank_ids = {doc_id for doc_id, text, _ in rows if (text or "").strip()}
    assert {
        row.doc_id for row in result_df.select("doc_id").collect()
    } == non_blank_ids - {10}
