"""A splitting tree that allocates exact block quotas to shards, equivalent to a uniform shuffle of all blocks.

The root holds every source's quota. Each node assigns a multivariate hypergeometric sample of its blocks to the left
half of its shards and the remainder to the right half (Sanders et al., 2018). Only counts are needed above the leaves,
and the nodes of a level are independent rows, so the tree takes a few DataFrame transformations of built-in functions.

Large numbers of sources are bisected in the same way into bundles, with one row per node and bundle. Each row prefixes
its own counts with the total of the sibling half at every bisection. All rows under a bisection repeat the same seeded
draw for it, so their allocations are consistent without exchanging data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wardflow.functions.columns import with_pushdown_barrier, let
from wardflow.functions.draws import SEEDED_HASH_BITS, seeded_hash
from wardflow.operators.skew import get_task_count

# By Hoeffding's bound, a count deviates from its mean by this factor times sqrt(draws) with probability below 1e-17.
TAIL_CUTOFF_FACTOR = 4.5
LEVELS_PER_SHUFFLE = 6
SOURCES_PER_BUNDLE = 64


def hypergeometric(
    successes: Column, total: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample how many of the `successes` among `total` items appear in `n_draws` draws without replacement.

    Uses single-pass weighted reservoir sampling, seeded by `seed`: each candidate count replaces the current sample
    with probability equal to its share of the cumulative probability mass.
    """
    failures = total - successes
    mean = successes * (n_draws / greatest(total, lit(1)))
    max_deviation = TAIL_CUTOFF_FACTOR * sqrt(
        least(successes, failures, n_draws, total - n_draws)
    )
    low = greatest(lit(0), n_draws - failures, floor(mean - max_deviation))
    high = least(successes, n_draws, ceil(mean + max_deviation))

    def update_sample(acc: Column, k: Column) -> Column:
        odds = (
            acc["share"]
            * (successes - k + 1)
            / k
            * (n_draws - k + 1)
            / (failures - n_draws + k)
        )
        uniform = seeded_hash("hypergeometric", [seed, k]) / 2.0**SEEDED_HASH_BITS
        prob = odds / (1 + odds)
        return struct(
            prob.alias("share"),
            when(uniform < prob, k).otherwise(acc["pick"]).alias("pick"),
        )

    initial = struct(lit(1.0).alias("share"), low.alias("pick"))
    return when(
        high > low, aggregate(sequence(low + 1, high), initial, update_sample)["pick"]
    ).otherwise(low)


def multivariate_hypergeometric(
    counts: Column,
    total: Column,
    n_draws: Column,
    seed: Column,
    bundle: Column,
    n_bisections: int,
) -> Column:
    """Sample the number of items per category in `n_draws` draws without replacement.

    `counts` are bigints that sum to `total`. The first `n_bisections` categories are the sibling halves of `bundle`.
    Each of those draws is computed for the lower half, and the upper half takes the complement.
    """

    def make_state(
        remaining_total: Column, remaining_draws: Column, samples: Column
    ) -> Column:
        return struct(
            remaining_total.alias("total"),
            remaining_draws.alias("drawn"),
            samples.alias("picks"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        index = size(acc["picks"])
        remaining_bisections = greatest(n_bisections - index, lit(0))
        shared_seed = xxhash64(
            seed.bitwiseXOR(call_function("shiftright", bundle, remaining_bisections)),
            index,
        )
        is_upper = when(
            remaining_bisections > 0, getbit(bundle, remaining_bisections - 1) == 0
        ).otherwise(False)
        successes = when(is_upper, acc["total"] - count).otherwise(count)
        sampled = let(
            struct(successes.alias("marked"), shared_seed.alias("lot")),
            lambda params: hypergeometric(
                params["marked"], acc["total"], acc["drawn"], params["lot"]
            ),
        )
        return let(
            when(is_upper, acc["drawn"]).otherwise(0)
            + when(is_upper, -1).otherwise(1) * sampled,
            lambda k: make_state(
                acc["total"] - count, acc["drawn"] - k, concat(acc["picks"], array(k))
            ),
        )

    initial = make_state(
        total.cast("bigint"), n_draws.cast("bigint"), array().cast("array<bigint>")
    )
    return aggregate(counts, initial, sample_category)["picks"]


def split_quotas(
    quotas: DataFrame,
    n_blocks: int,
    n_shards: int,
    seed: int,
    bundle_size: int = SOURCES_PER_BUNDLE,
) -> DataFrame:
    """Return the range of positions (`start`, `count`) that each `shard` receives from the quota of each `source_no`.

    `quotas` has a bigint `quota` per zero-based `source_no`, and these sum to `n_blocks`. A source's ranges are
    disjoint and cover its quota, and shard sizes differ by at most one block. Empty ranges are omitted.
    """
    bundle = col("bundle")
    first = col("first")
    width = col("width")
    half = shiftright(width, 1)
    n_bisections = (max(quotas.count() - 1, 0) // bundle_size).bit_length()

    def count_blocks(n: Column) -> Column:
        """Return the number of blocks in the first `n` shards of a node."""
        offsets = [
            call_function("div", shard * n_blocks, lit(n_shards))
            for shard in (first, first + n)
        ]
        return offsets[1] - offsets[0]

    def make_node(*values: Column) -> Column:
        return struct(
            *[
                value.alias(name)
                for value, name in zip(values, ("first", "width", "starts", "counts"))
            ]
        )

    zeros = transform("counts", lambda count: count * 0)
    root = make_node(lit(0).cast("bigint"), lit(n_shards), zeros, col("counts"))
    nodes = _bundle_quotas(quotas, bundle_size, n_bisections).select(
        bundle, inline(array(root))
    )

    node_seed = seeded_hash("split", [first, width], seed)
    left_counts = multivariate_hypergeometric(
        col("counts"),
        count_blocks(width),
        count_blocks(half),
        node_seed,
        bundle,
        n_bisections,
    )
    left = make_node(first, half, col("starts"), col("left"))
    right = make_node(
        first + half,
        width - half,
        zip_with("starts", "left", lambda start, left_count: start + left_count),
        zip_with("counts", "left", lambda count, left_count: count - left_count),
    )
    has_blocks = array_max(F.slice("counts", n_bisections + 1, bundle_size)) > 0
    for level in range((n_shards - 1).bit_length()):
        if (
            level % LEVELS_PER_SHUFFLE == 0
            and (n_rows := 2 ** (level + n_bisections)) > 1
        ):
            nodes = nodes.repartition(
                min(n_rows, get_task_count(quotas.sparkSession)), bundle, first
            )
        nodes = nodes.withColumn("left", with_pushdown_barrier(left_counts))
        nodes = nodes.select(bundle, inline(array(left, right))).filter(has_blocks)

    ranges = nodes.select(
        bundle,
        first.alias("shard"),
        "starts",
        posexplode("counts").alias("at", "count"),
    )
    return ranges.filter((col("at") >= n_bisections) & (col("count") > 0)).select(
        "shard",
        (bundle * bundle_size + col("at") - n_bisections).alias("source_no"),
        get("starts", "at").alias("start"),
        "count",
    )


def _bundle_quotas(quotas: DataFrame, bundle_size: int, n_bisections: int) -> DataFrame:
    """Return each `bundle` with its `counts`: its sibling halves' totals from the root down, then its own quotas."""
    entries = quotas.select(
        floor(col("source_no") / bundle_size), "source_no", "quota"
    ).toDF("bundle", "at", "quota")
    if n_bisections:
        paths = entries.groupBy("bundle").agg(F.sum("quota").alias("quota"))
        paths = paths.withColumn("height", explode(lit(list(range(n_bisections)))))
        half = expr("shiftright(bundle, height)")
        totals = paths.groupBy("height", half.alias("half")).agg(
            F.sum("quota").alias("total")
        )
        siblings = paths.withColumn("half", half.bitwiseXOR(1)).join(
            totals, ["height", "half"], "left"
        )
        entries = entries.union(
            siblings.selectExpr("bundle", "-1 - height", "coalesce(total, 0)")
        )
    return entries.groupBy("bundle").agg(
        sort_array(collect_list(struct("at", "quota")))["quota"].alias("counts")
    )
