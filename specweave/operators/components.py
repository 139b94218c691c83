"""Connected components of a link table, with no node's links gathered in one task.

Each pass hooks the smaller label of a link's two ends onto the other end and onto that
end's own label, then follows every label to its label's label, which halves the
distance to the root.  The number of passes therefore grows with the logarithm of the
longest chain.  Joins read checkpointed tables only, so adaptive execution can split a
label that most nodes share, and minima are combined before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specweave.storage import checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): every node with a link to another one and the smallest node
    it can reach.  Links work both ways; repeated links, links of a node to itself and
    links with a NULL end change nothing.  Nodes may be of any type with an order."""
    checkpoint_dir(links.sparkSession)
    edges = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") < F.col("b"))
    ).distinct().checkpoint()
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    if edges.isEmpty():
        return labels
    labels = labels.checkpoint()
    while True:
        at_a = labels.select(F.col("node").alias("a"), F.col("component").alias("la"))
        at_b = labels.select(F.col("node").alias("b"), F.col("component").alias("lb"))
        apart = edges.join(at_a, "a").join(at_b, "b").filter(F.col("la") != F.col("lb"))
        low = F.least("la", "lb")
        hooks = apart.select(F.explode(F.array("a", "b", "la", "lb")).alias("node"), low.alias("component"))
        hooked = labels.unionByName(hooks).groupBy("node").agg(F.min("component").alias("component")).checkpoint()
        above = hooked.select(F.col("node").alias("component"), F.col("component").alias("_up"))
        new = hooked.join(above, "component").select("node", F.col("_up").alias("component")).checkpoint()
        settled = new.join(labels.withColumnRenamed("component", "_old"), "node").filter(
            F.col("component") != F.col("_old")
        ).isEmpty()
        labels = new
        if settled:
            return labels
