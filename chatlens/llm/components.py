"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.draws import shuffled
from chatlens.workspace import Scratch


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` of the materialised edges (``a``, ``b``) with the minimum node id of its ``component``.

    Each round relabels every node with the first node in sort order among itself and its neighbours, then drops
    self-loops. The first round orders by id, which immediately contracts stars centred on their minimum node.
    Each later round uses a new random order, so even a long chain shrinks by a constant factor per round.
    """
    round_labels = []
    while not round_labels or not edges_df.isEmpty():
        sort_key = (
            partial(shuffled, purpose="components", seed=len(round_labels))
            if round_labels
            else F.col
        )
        min_endpoint = F.when(sort_key("a") < sort_key("b"), F.col("a")).otherwise(
            F.col("b")
        )
        endpoints_df = edges_df.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
        )
        labels_df = scratch.store(
            endpoints_df.groupBy("node").agg(
                F.min_by("first", sort_key("first")).alias("name")
            )
        )
        relabelled_df = (
            edges_df.join(labels_df.toDF("a", "x"), "a")
            .join(labels_df.toDF("b", "y"), "b")
            .filter("x <> y")
        )
        edges_df = scratch.store(
            relabelled_df.select(
                F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
            ).distinct()
        )
        round_labels.append(labels_df)

    final_labels_df = round_labels.pop()
    for labels_df in reversed(round_labels):
        relabelled_df = labels_df.join(
            final_labels_df.toDF("name", "later"), "name", "left"
        )
        final_labels_df = relabelled_df.select(
            "node", F.coalesce("later", "name").alias("name")
        )
    component_ids_df = scratch.store(
        final_labels_df.groupBy("name").agg(F.min("node").alias("component"))
    )
    return scratch.store(
        final_labels_df.join(component_ids_df, "name").select("node", "component")
    )
