"""Document fingerprints as bottom-k sketches of shingle hashes (Broder, 1997). Only built-in functions are used.

A sketch is the sorted array of the `k` lowest different hashes of a text's shingles. It is a uniform sample of them
that any two texts draw alike, so sketches can be compared and merged without the texts. A text with fewer than `k`
different shingles is held whole, and its estimates are exact. Otherwise they err by about `1 / sqrt(k)`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wardflow.functions.columns import (
    ColumnOrName,
    ColumnNames,
    as_column,
    as_name_list,
    let,
)
from wardflow.llm.corpus import WORD_PATTERN, text_or_empty

HEX_DIGITS_PER_HASH = 16
MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomKSketcher:
    """Makes, merges and compares sketches of `k` hashes over shingles of `shingle_words` words in lower case.

    All but `merge_by` are column functions, so ties, repeated rows, empty tables and other columns make no difference
    to them. A null or blank text has the empty sketch. What is computed from a null sketch is null.
    """

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self):
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError("k must be at least 2 and shingle_words at least 1")

    def sketch(self, text: ColumnOrName) -> Column:
        """The sketch of a whole text. Fewer words than a shingle has are one shingle."""

        def shingle_hashes(words: Column) -> Column:
            starts = F.slice(
                words, 1, greatest(size(words) - self.shingle_words + 1, lit(1))
            )
            return transform(
                starts,
                lambda _, at: xxhash64(F.slice(words, at + 1, self.shingle_words)),
            )

        return self._lowest(
            let(
                regexp_extract_all(lower(text_or_empty(text)), lit(WORD_PATTERN), 0),
                shingle_hashes,
            )
        )

    def merge(self, *sketches: ColumnOrName) -> Column:
        """The sketch of all their shingles. Parts that overlap by a shingle less a word give that of the whole."""
        return self._lowest(concat(*sketches))

    def merge_by(
        self, rows: DataFrame, group: ColumnNames, sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge the sketches of each group, such as the parts of a document or the documents of a source.

        Null is a group like any other, and a null sketch counts as empty. A large group is spread by hash and then
        sends at most `k` rows from each task.
        """
        hashes = (
            rows.select(struct(*as_name_list(group)), explode_outer(sketch_col))
            .toDF("group", "hash")
            .distinct()
        )
        place = row_number().over(
            Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
        )
        lowest = hashes.withColumn("place", place).filter(col("place") <= self.k)
        merged = lowest.groupBy("group").agg(
            sort_array(collect_list("hash")).alias("merged")
        )
        return merged.select("group.*", col("merged").alias(sketch_col))

    def resemblance(self, a: ColumnOrName, b: ColumnOrName) -> Column:
        """The share of both texts' shingles that they have in common, or 1 if neither has any."""
        shared = array_intersect(a, b)
        return let(self.merge(a, b), lambda sample: _containment_ratio(sample, shared))

    def containment(self, a: ColumnOrName, b: ColumnOrName) -> Column:
        """The share of `a`'s shingles that `b` has too, or 1 if `a` has none.

        Only hashes up to the highest of a full `b` can be looked up in it. If `a` has none of those, because its text
        is far shorter, the sketches do not tell and the result is null.
        """
        reach = coalesce(get(b, self.k - 1), lit(MAX_HASH))
        return let(
            F.filter(a, lambda own: own <= reach),
            lambda sample: when(
                (size(sample) > 0) | (size(a) == 0),
                _containment_ratio(sample, as_column(b)),
            ),
        )

    def distinct_shingles(self, sketch: ColumnOrName) -> Column:
        """The number of different shingles, estimated from how low the `k`-th hash lies (Beyer et al., 2007)."""
        share_below = get(sketch, self.k - 1) / 2.0**64 + 0.5
        return coalesce(
            try_divide(lit(self.k - 1), share_below), array_size(sketch).cast("double")
        )

    def _lowest(self, hashes: Column) -> Column:
        return F.slice(sort_array(array_distinct(hashes)), 1, self.k)


def to_hex(sketch: ColumnOrName) -> Column:
    """A sketch as text, with 16 hex digits per hash."""
    return lower(
        array_join(
            transform(sketch, lambda own: lpad(F.hex(own), HEX_DIGITS_PER_HASH, "0")),
            "",
        )
    )


def from_hex(text: ColumnOrName) -> Column:
    """The sketch that `to_hex` wrote."""
    hashes = regexp_extract_all(text, lit(f".{{{HEX_DIGITS_PER_HASH}}}"), 0)
    return transform(hashes, lambda digits: conv(digits, 16, -10).cast("bigint"))


def _containment_ratio(sample: Column, hashes: Column) -> Column:
    n_found = array_size(array_intersect(sample, hashes))
    return when(n_found == array_size(sample), 1.0).otherwise(
        n_found / array_size(sample)
    )
