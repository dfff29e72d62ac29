"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep.llm.common import saved


def smallest_reachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """For every node, the smallest ``label`` among the nodes it is linked to.

    ``nodes`` has ``node`` (once each) and ``label``; ``links`` has ``a`` and
    ``b``, both of them nodes; direction and repeats don't matter. Links may
    lead over any number of steps. Returns ``node`` and ``label``.

    Each round gives every node the smallest label next to it, then lets it
    follow that label to the node that had it first, so the distance covered
    doubles. Links within one label are dropped, and the rest are moved to the
    labels' own nodes, so the table of links shrinks from round to round.
    """
    state = saved(nodes.select("node", "label"))
    both = links.select("a", "b").where("a <> b")
    both = saved(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    while not both.isEmpty():
        # every root keeps the smallest label it can see, its own included
        near = both.join(state.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("near"))
        own = state.withColumnRenamed("node", "a")
        moved = near.join(own, "a").where("near < label").select("a", F.col("label").alias("old"), "near")
        heads = saved(moved.groupBy("old").agg(F.min("near").alias("new")))
        heads = _followed(heads)
        state = saved(_relabelled(state, heads, "label"))
        labels_a = state.select(F.col("node").alias("a"), F.col("label").alias("la"))
        labels_b = state.select(F.col("node").alias("b"), F.col("label").alias("lb"))
        both = saved(both.join(labels_a, "a").join(labels_b, "b").where("la <> lb").select("a", "b"))
    return state


def _followed(heads: DataFrame) -> DataFrame:
    """Replace each new label by the one that it was itself replaced with, to the end."""
    while True:
        after = heads.select(F.col("old").alias("new"), F.col("new").alias("next"))
        further = saved(heads.join(after, "new", "left").select("old", "new", "next"))
        if further.where("next is not null").isEmpty():
            return heads
        heads = further.select("old", F.coalesce("next", "new").alias("new"))


def _relabelled(rows: DataFrame, heads: DataFrame, column: str) -> DataFrame:
    new = heads.withColumnRenamed("old", column)
    return rows.join(new, column, "left").select(
        *[F.coalesce("new", column).alias(column) if c == column else c for c in rows.columns]
    )
