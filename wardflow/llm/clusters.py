"""Group equivalence classes of exact duplicates into near-duplicate clusters using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from wardflow.operators.graph import label_components
from wardflow.operators.joins import lookup_join
from wardflow.sources.scratch import Stage


def with_component_leaders(
    classes_df: DataFrame, edges_df: DataFrame, stage: Stage
) -> DataFrame:
    """Add a `leader` column with the minimum `first` in each class's connected component, including the class itself.

    `classes_df` has one row per bigint `node`, and `edges_df` has two node columns. Both should already be staged.
    """
    components_df = stage(
        label_components(edges_df, stage).join(
            classes_df.select("node", "first"), "node"
        )
    )
    leaders_df = stage(
        components_df.groupBy("name").agg(F.min("first").alias("leader"))
    )
    node_leaders_df = lookup_join(
        components_df.select("node", "name"), leaders_df, "name"
    ).drop("name")
    return classes_df.join(node_leaders_df, "node", "left").withColumn(
        "leader", coalesce("leader", "first")
    )
