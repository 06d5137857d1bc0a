"""Jobs that run each corpus operator on a full table from an input directory, using production settings.

The directory contains the Parquet tables `documents` (doc_id, text, source), `labels` (doc_id, quality), `pages`
(page_id, url, html) and `embeddings` (vec_id, embedding, label). Each operator documents its own edge-case handling.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    length,
    lit,
    sha2,
    size,
)

from wardflow.llm.bpe import BytePairTokenizer
from wardflow.llm.corpus import assign_fold, read_table
from wardflow.llm.embedding_dedup import link_embeddings
from wardflow.llm.fingerprints import BottomKSketcher, to_hex
from wardflow.llm.html_text import extract_main_text
from wardflow.llm.language_model import train_language_model
from wardflow.llm.mixing import DataMix, mix_sources
from wardflow.llm.quality import Classifier, train_classifier
from wardflow.llm.simhash import find_near_duplicates
from wardflow.llm.substring_dedup import remove_repeated_passages
from wardflow.llm.warc import PAGE_ID_FIELD, payload_digest, read_warc, write_warc
from wardflow.operators.joins import lookup_join
from wardflow.sources.scratch import Staging, materialize

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
QUALITY_THRESHOLD = 0.7
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def plan_training_mix(docs: DataFrame) -> DataMix:
    """Plan a mix of 150% of the corpus words over at most two epochs, cycling weights 5, 2, 1 by source name."""
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_EPOCHS)


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Train a classifier on `labels.quality`, holding out a quarter of the ids as a test set."""
    return train_classifier(docs, labels.filter(~_is_quality_holdout()), "quality")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix samples from each document, and which shards they are assigned to."""
    return plan_training_mix(read_table(spark, data_dir, "documents")).report()


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files and read them back into an index with one row per page.

    Revisit records are resolved to their original response, so `payload_bytes` and `payload_digest` describe the bytes
    actually stored. Without `output_dir`, this is a dry run that writes temporary archives and deletes them afterwards.
    """
    with Staging(spark) as stage:
        path = output_dir or stage.new_folder("archives").path
        write_warc(read_table(spark, data_dir, "pages"), path)
        records = read_warc(spark, path).select(
            col("fields")[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
            length("payload").cast("bigint").alias("payload_bytes"),
            payload_digest("payload").alias("payload_digest"),
            "record_type",
            coalesce("refers_to", "record_id").alias("stored_in"),
        )
        records = stage(records)
        responses = records.filter("record_type = 'response'")
        originals = (
            responses.drop("record_type")
            .withColumnRenamed("page_id", "refers_to")
            .distinct()
        )
        revisits = records.filter("record_type = 'revisit'").select(
            "page_id", "record_type", "stored_in"
        )
        index = responses.unionByName(
            lookup_join(revisits, originals, "stored_in"), allowMissingColumns=True
        )
        return materialize(index.drop("stored_in"))


def link_near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at cosine similarity >= 0.98, and flag one per cluster to keep."""
    return link_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, group_col="label"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHashes over three-word shingles are within a Hamming distance of two."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without previously seen passages, along with the removed byte count and ranges."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id", "text", n_bytes.alias("removed_bytes"), "removed"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, and predict positive for scores of at least 0.7."""
    docs = read_table(spark, data_dir, "documents")
    score = train_quality_classifier(
        docs, read_table(spark, data_dir, "labels")
    ).probability("text")
    scored = docs.select(
        "doc_id", _is_quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained with a tenth of the ids held out."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select(
        "doc_id", "text", assign_fold("doc_id", 10).eqNullSafe(0).alias("held_out")
    )
    with Staging(spark) as stage:
        model = train_language_model(docs.filter("NOT held_out"), stage=stage)
        scored = model.score(docs, keep=["doc_id", "held_out"])
    train_tokens = lit(model.unigrams.n_tokens).cast("bigint").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def verify_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of its token ids and decoded bytes."""
    tokenizer = BytePairTokenizer.from_file(VOCABULARY_FILE, tokenizer_dir)
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", tokenizer.round_trip("text").alias("coded")
    )
    return encoded.select(
        "doc_id",
        size("coded.ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("coded.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded bottom-k fingerprint and its estimated number of distinct shingles."""
    sketcher = BottomKSketcher()
    sketched = read_table(spark, data_dir, "documents").select(
        "doc_id", sketcher.sketch("text").alias("sketch")
    )
    n_shingles = sketcher.distinct_shingles("sketch").alias("n_shingles")
    return sketched.select("doc_id", to_hex("sketch").alias("fingerprint"), n_shingles)


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, with blocks joined by a space, and its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    articles = pages.select(
        "page_id", "url", extract_main_text("html", separator=" ").alias("text")
    )
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def _is_quality_holdout() -> Column:
    return assign_fold("doc_id", 4).eqNullSafe(2)
