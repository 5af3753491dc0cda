"""Connected components of an undirected graph held as DataFrames.

Labels start as the node itself and shrink to the smallest label among
neighbours until nothing changes (min-label propagation).  After each
round every node also takes its label's own label (pointer jumping): labels
are nodes of the same component, so this stays exact and shortens long
chains geometrically.  Each round is two joins and a partial aggregate; the
labels are checkpointed every round so the lineage stays one round long and
a lost executor costs at most a round.
Node keys are any orderable type (here structs), and a component's label is
its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.session import checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node -> label`` for every node; ``edges`` has columns ``src`` and ``dst``.

    Runs until no label changes; the number of rounds follows the graph's
    diameter.
    """
    checkpoint_dir(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.checkpoint(eager=True)
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint(eager=True)
    while True:
        offered = both.join(labels, both["src"] == labels["node"]).select(F.col("dst").alias("node"), "label")
        spread = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        spread = spread.checkpoint(eager=True)
        hop = spread.select(F.col("node").alias("_via"), F.col("label").alias("_hop"))
        new = (
            spread.join(hop, spread["label"] == hop["_via"], "left")
            .select("node", F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label"))
            .checkpoint(eager=True)
        )
        changed = (
            new.alias("n")
            .join(labels.alias("o"), "node")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            return labels
