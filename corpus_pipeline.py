"""Five-stage pipeline that turns raw documents into shuffled token ids.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes the full output of
the previous stage. Every stage except the last preserves its input columns, regardless of their names. Empty input
produces empty output at every stage; other edge cases are described in each stage's docstring.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from wardflow.llm.bpe import BytePairTokenizer
from wardflow.llm.corpus import read_table
from wardflow.llm.jobs import (
    QUALITY_THRESHOLD,
    VOCABULARY_FILE,
    train_quality_classifier,
    plan_training_mix,
)
from wardflow.llm.simhash import drop_near_duplicates
from wardflow.llm.substring_dedup import remove_repeated_passages
from wardflow.sources.scratch import Staging, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the `labels` table in `sf_dir`.

    Null text is scored as empty text, and identical texts get the same score. If no document is labeled, all are kept.
    """
    return train_quality_classifier(docs, read_table(spark, sf_dir, "labels")).keep(
        docs, QUALITY_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each SimHash cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen passages and recompute `n_chars`. No rows are dropped, and null text stays null."""
    deduped_df = remove_repeated_passages(docs, spans_col=None)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights, then shuffle. Texts with no words are dropped."""
    return plan_training_mix(docs).documents(shard_col=None)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `source`, `ids` and `n_tokens` for each row, in mix order. Null text yields no token ids."""
    token_ids = BytePairTokenizer.from_file(VOCABULARY_FILE).encode("text")
    return docs.select("doc_id", "source", token_ids.alias("ids")).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("mix_sources", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet.

    Outputs are written under `spark.checkpoint.dir`. Intermediate outputs are deleted when the run ends.
    """
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Staging(spark) as staging:
        for _, stage in intermediate_stages:
            docs = staging(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
