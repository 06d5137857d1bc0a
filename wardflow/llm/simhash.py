"""Near-duplicate detection with SimHash (Charikar, 2002): texts that share most shingles differ in few bits.

Texts are scanned once. Documents with equal fingerprints are collapsed into one node, and `hamming_trie` links the
distinct fingerprints with an exact Hamming distance search.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lower, lpad
from xxhash import xxh64_intdigest

from wardflow.functions.columns import ColumnOrName
from wardflow.llm.clusters import with_component_leaders
from wardflow.llm.corpus import to_keyed_rows, row_key, text_or_empty
from wardflow.llm.hamming_trie import HASH_BITS, link_near_values
from wardflow.operators.joins import lookup_join
from wardflow.operators.selection import first_per_key
from wardflow.sources.scratch import Stage, Staging, materialize

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Return the text's fingerprint as a bigint. A bit is 1 if it is set in the XXH64 of more than half the shingles.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by a space. Duplicate shingles count
    each time. A text with fewer words forms a single shingle. Null or blank text has fingerprint 0.
    """

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_fingerprint(text.as_py(), shingle_words) for text in texts),
            pa.int64(),
        )

    return fingerprints(text_or_empty(text).cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, hex `fingerprint` and `component_id`, the lowest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Null and blank texts are linked like
    any other. Duplicate rows get identical results. Null ids sort last, so `component_id` is null only if every id in
    the component is null. Empty input returns no rows. Other columns are ignored.
    """
    with Staging(docs.sparkSession) as stage:
        fingerprints = stage(
            docs.select(col(id_col), simhash(text_col, shingle_words)).toDF(
                "key", "node"
            )
        )
        result = lookup_join(
            fingerprints,
            stage(_find_component_leaders(fingerprints, max_distance, stage)),
            "node",
        ).select(
            col("key").alias(id_col),
            lower(lpad(F.hex("node"), HASH_BITS // 4, "0")).alias("fingerprint"),
            col("leader").alias("component_id"),
        )
        return materialize(result)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the lowest id in each `find_near_duplicates` component, preserving all columns.

    Exactly one row is kept per component, even with null ids, tied ids or duplicate rows.
    """
    with Staging(docs.sparkSession) as stage:
        fingerprints = docs.select(
            row_key(docs, id_col), simhash(text_col, shingle_words)
        ).toDF("key", "node")
        leaders = materialize(
            _find_component_leaders(fingerprints, max_distance, stage)
            .filter("first = leader")
            .selectExpr("leader AS key")
        )
    leader_rows = to_keyed_rows(docs, id_col).join(leaders, "key", "left_semi")
    return first_per_key(leader_rows, "key", ["key"]).select("row.*")


def _find_component_leaders(
    fingerprints: DataFrame, max_distance: int, stage: Stage
) -> DataFrame:
    """Return each distinct fingerprint (`node`) with its lowest key (`first`) and its component's `leader`."""
    nodes = stage(fingerprints.groupBy("node").agg(F.min("key").alias("first")))
    return with_component_leaders(
        nodes, stage(link_near_values(nodes.select("node"), max_distance, stage)), stage
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    n_shingles = 0
    bit_counts = np.zeros(HASH_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        n_shingles += len(batch)
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, HASH_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )
