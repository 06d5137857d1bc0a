"""Tests for the subword quality classifier, evaluated on held-out documents."""

from statistics import mean
from zlib import crc32

from pyspark.sql.functions import expr

from tests.llm.support import (
    documents,
    documents_from_texts,
    edge_case_rows,
    generate_text,
    sample_table,
    with_conflicting_columns,
)
from tests.support import sample_dir
from wardflow.llm.corpus import read_table
from wardflow.llm.jobs import train_quality_classifier, score_quality
from wardflow.llm.quality import ClassifierConfig, features, train_classifier

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_classifies_held_out_documents(spark):
    labels = {row["doc_id"]: row["quality"] for row in sample_table("labels")}
    scored_rows = score_quality(spark, sample_dir("sf0.01")).collect()
    assert len(scored_rows) == len(sample_table("documents"))
    for row in scored_rows:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for label in (0, 1):
        assert (
            mean(
                row.predicted == label
                for row in scored_rows
                if row.held_out and labels.get(row.doc_id) == label
            )
            >= 0.9
        )


def test_model_is_independent_of_held_out_labels_and_partitioning(spark):
    docs, labels = (
        read_table(spark, sample_dir("sf0.001"), name)
        for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "quality", expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    )
    assert (
        train_quality_classifier(docs, labels).embeddings
        == train_quality_classifier(docs.repartition(5), flipped_labels).embeddings
    ).all()


def test_averaged_shard_models_learn_three_classes_from_word_suffixes(spark):
    texts = [
        generate_text(25, i).replace(" ", ("xq ", "zw ", "ky ")[i % 3])
        for i in range(600)
    ]
    docs = documents_from_texts(spark, texts)
    labels = spark.createDataFrame([(i, i % 3) for i in range(450)], LABELS_SCHEMA)
    config = ClassifierConfig(
        n_classes=3, max_examples=400, shard_examples=100, steps=1500
    )
    classifier = train_classifier(docs, labels, "quality", config)
    assert classifier.n_examples == 400
    filtered_df = classifier.keep(docs.filter("doc_id >= 450"), 0.7, label=2)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(452, 600, 3)
    )


def test_char_ngrams_respect_character_and_word_boundaries():
    n_trigrams = len(["_éa", "éa_", "_b_"])
    n_word_features = len(["éa", "b", "éa b", "end"])
    assert (
        sum(map(len, features("éa \n b".encode(), ClassifierConfig(char_grams=(3,)))))
        == n_trigrams + n_word_features
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    labels = spark.createDataFrame(
        [(1, 1), (1, 1), (2, 0), (5, None), (6, 7), (8, 1), (None, 0), (99, 0)],
        LABELS_SCHEMA,
    )
    classifier = train_classifier(
        docs, with_conflicting_columns(labels), "quality", ClassifierConfig(steps=300)
    )
    assert classifier.n_examples == 3
    scores = docs.select("doc_id", classifier.probability("text")).collect()
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    score_by_id = dict(scores)
    assert (
        score_by_id[2] == score_by_id[3] == score_by_id[4] < 0.3
        and score_by_id[8] > 0.7
    )


def test_keeps_all_documents_without_training_examples(spark):
    docs = documents_from_texts(spark, ["a text", None])
    for train_df in (docs, documents(spark)):
        classifier = train_classifier(
            train_df, spark.createDataFrame([], LABELS_SCHEMA), "quality"
        )
        assert [
            score for (score,) in docs.select(classifier.probability("text")).collect()
        ] == [0.5, 0.5]
        assert classifier.keep(docs, 0.7).count() == 2


def test_detects_repetition_of_unseen_words(spark):
    texts = [
        " ".join(
            word
            for word in generate_text(20, i).split()
            for _ in range(1 if i % 2 else 9)
        )
        for i in range(200)
    ]
    docs = documents_from_texts(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], LABELS_SCHEMA)
    filtered_df = train_classifier(
        docs, labels, "quality", ClassifierConfig(steps=500)
    ).keep(docs, 0.7)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(1, 200, 2))
