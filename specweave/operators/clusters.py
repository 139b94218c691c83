"""Spelling clusters of model names: connected components of names one edit apart.

Candidate pairs come from deletion neighbourhoods instead of comparing all pairs: two
strings are at Levenshtein distance <= 1 exactly when one equals the other with one
character deleted, or both give the same string when the character at the same position
is deleted.  Every string therefore emits itself and its one-character deletions tagged
with the position, and strings sharing a tag are linked.  Each shared tag links its
members to one representative (a star), so a popular tag costs one edge per member,
never one per pair.  The clusters are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specweave.operators.components import connected_components
from specweave.storage import checkpoint_dir


def deletion_keys(nodes: DataFrame, group: str, text: str) -> DataFrame:
    """(group, node, key, pos): the node itself (pos -1) and each one-character deletion."""
    n = F.col(text)
    positions = F.when(F.char_length(n) > 0, F.sequence(F.lit(0), F.char_length(n) - 1)).otherwise(
        F.array().cast("array<int>")
    )
    deletions = nodes.select(group, n.alias("node"), F.explode(positions).alias("pos")).select(
        group, "node",
        F.concat(F.substring("node", 1, F.col("pos")), F.expr("substring(node, pos + 2)")).alias("key"),
        "pos",
    )
    itself = nodes.select(group, n.alias("node"), n.alias("key"), F.lit(-1).alias("pos"))
    return itself.unionByName(deletions)


def one_edit_links(nodes: DataFrame, group: str, text: str) -> DataFrame:
    """Undirected edges (group, a, b) connecting every pair at distance 1 (as stars)."""
    keys = deletion_keys(nodes, group, text)
    dels = keys.filter(F.col("pos") >= 0)
    # Same deletion position: all members are one substitution apart; link to the smallest.
    reps = dels.groupBy(group, "key", "pos").agg(F.min("node").alias("rep"))
    subst = dels.join(reps, [group, "key", "pos"]).select(group, F.col("node").alias("a"), F.col("rep").alias("b"))
    # A deletion that equals another node: the two are one insertion apart.
    whole = keys.filter(F.col("pos") == -1).select(group, F.col("key"), F.col("node").alias("b"))
    indel = dels.join(whole, [group, "key"]).select(group, F.col("node").alias("a"), "b")
    edges = subst.unionByName(indel).filter(F.col("a") != F.col("b"))
    return edges.unionByName(edges.select(group, F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def name_labels(nodes: DataFrame, edges: DataFrame, group: str, text: str) -> DataFrame:
    """(group, node, label): label is the smallest node of the node's component."""
    end = lambda c: F.struct(group, F.col(c).alias("node")).alias(c)
    found = connected_components(edges.select(end("a"), end("b"))).select("node.*", F.col("component.node").alias("label"))
    named = nodes.select(group, F.col(text).alias("node"))
    return named.join(found, [group, "node"], "left").select(group, "node", F.coalesce("label", "node").alias("label"))


def model_clusters(records: DataFrame) -> DataFrame:
    """Per normalised make and exact model: its cluster (smallest exact model of the
    component, binary order) and the component's number of distinct exact models."""
    from specweave.functions.parse import normal_text

    checkpoint_dir(records.sparkSession)
    pairs = records.filter(F.col("make").isNotNull() & F.col("model").isNotNull()).select(
        F.lower(F.trim("make")).alias("make"), "model"
    ).distinct()
    exact = pairs.withColumn("norm", normal_text("model")).checkpoint()
    nodes = exact.select("make", "norm").distinct().checkpoint()
    edges = one_edit_links(nodes, "make", "norm")
    labels = name_labels(nodes, edges, "make", "norm")
    tagged = exact.join(labels.withColumnRenamed("node", "norm"), ["make", "norm"])
    comps = tagged.groupBy("make", "label").agg(
        F.min("model").alias("cluster"), F.count_distinct("model").alias("size")
    )
    return tagged.join(comps, ["make", "label"]).select("make", "model", "cluster", "size")
