"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filingframe.llm.tables import settled


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (``a``, ``b``) with its component's smallest node.

    Each edge points from its larger node to the smaller one, its parent. While
    a node has several parents, it keeps the smallest and the others are tied
    to that one, so edges never grow in number. What is left are trees, whose
    nodes then skip to their parent's parent until all point to the root.
    Nodes should be hashes: their random order keeps the trees flat. Returns
    ``node`` and ``label``; nodes without an edge do not appear. No edges give
    no rows.

    Equal edges are merged before each shuffle by node, so a node that many
    others are tied to does not load one task. Joins are sort-merge joins: each
    broadcast would stay in the driver's memory until all of them are done.
    """
    parents = Window.partitionBy("node").orderBy("parent")
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
    moved = True
    while moved:
        ranked = links.distinct().select("node", "parent", F.first("parent").over(parents).alias("least"))
        several = F.col("parent") != F.col("least")
        links = settled(ranked.select(F.when(several, F.col("parent")).otherwise(F.col("node")).alias("node"),
                                      F.col("least").alias("parent"), several.alias("moved")))
        moved = links.where("moved").count() > 0
        links = links.select("node", "parent")
    labels, moved = links.withColumnRenamed("parent", "label"), True
    while moved:
        above = labels.select(F.col("node").alias("label"), F.col("label").alias("above"))
        labels = settled(labels.join(above.hint("merge"), "label", "left")
                         .select("node", F.coalesce("above", "label").alias("label"), F.col("above").isNotNull().alias("moved")))
        moved = labels.where("moved").count() > 0
        labels = labels.select("node", "label")
    # The roots point to nothing yet.
    roots = labels.select(F.col("label").alias("node"), "label").distinct()
    return labels.unionByName(roots)


def add_edges(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """The components after ``edges`` (``a``, ``b``) join those that ``labels`` describes.

    Only edges between different components are followed, so the work grows with
    what is new. Takes and returns what :func:`connected_components` returns.
    """
    of_a = labels.select(F.col("node").alias("a"), F.col("label").alias("a_label"))
    of_b = labels.select(F.col("node").alias("b"), F.col("label").alias("b_label"))
    between = edges.join(of_a.hint("merge"), "a", "left").join(of_b.hint("merge"), "b", "left").select(
        F.coalesce("a_label", "a").alias("a"), F.coalesce("b_label", "b").alias("b"))
    joined = connected_components(between)
    step = joined.select(F.col("node").alias("label"), F.col("label").alias("next"))
    moved = labels.join(step.hint("merge"), "label", "left").select("node", F.coalesce("next", "label").alias("label"))
    new = joined.join(labels.select("node").hint("merge"), "node", "left_anti")
    return settled(moved.unionByName(new))
