"""Small test corpora and helpers. All text defined here is synthetic."""

import random
from collections.abc import Hashable, Iterable
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import sample_dir

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = """key row id node size count copy shard first start end digest vector space score label n_chars ids ranges
    taken target origin payload held_out n_tokens _place _salt a.b""".split()


def generate_text(n_words: int, seed: Hashable) -> str:
    """Generate `n_words` random words. Each seed produces a distinct, reproducible text."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, blank, tiny and very long texts, a duplicate id and a duplicate row."""
    return [
        (1, generate_text(80, 1), "web"),
        (2, None, "web"),
        (3, "", None),
        (4, " \t\r\n\x0b\x0c", "books"),
        (5, "ONE", "books"),
        (6, "Zwei WÖRTER 😀\x00x", "Zines"),
        (None, generate_text(60, "no id"), "web"),
        (None, None, None),
        (7, generate_text(150_000, 7), "books"),
        (8, generate_text(70, 8), None),
        (8, generate_text(70, 8), None),
        (9, generate_text(40, 9), "web"),
        (9, generate_text(45, "same id"), "web"),
        (-(2**62), "x" * 50_000, "web"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    return spark.createDataFrame(list(rows), DOCUMENTS_SCHEMA)


def documents_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


@cache
def sample_table(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{name}.parquet").to_pylist()


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_ids, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
