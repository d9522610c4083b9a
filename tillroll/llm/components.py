"""Connected components of a large graph, as rounds of DataFrame joins."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.store import discard, keep, scratch_folder, write_table


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to a new table in the shared folder, so that lost executors cost no recomputation.

    A table starts a fresh plan.  ``DataFrame.checkpoint`` would carry over what
    the optimizer knows of the old one, which piles up from round to round.
    """
    return keep(df)


def _point_to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node itself.

    Edges run from ``a`` to a smaller ``b``.  With ``both_ways`` a node sees all
    its neighbours and links the larger ones; else it sees and links the
    smaller ones and itself.  The two in turn shrink every component to a star.
    """
    seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
    smallest = seen.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = seen.join(smallest, "a")
    if both_ways:
        new = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        new = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            smallest.select("a", F.col("least").alias("b")))
    return new.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node it can reach (``component``), for every node with an edge.

    ``edges`` has two columns of numbers, in either direction, repeats allowed.
    Each round groups by node with a combinable minimum, so a node with very
    many neighbours is never gathered in one place.
    """
    first, second = edges.columns
    spark, folder = edges.sparkSession, scratch_folder(edges.sparkSession, "components")
    edges = write_table(edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
                        .where("a != b").distinct(), f"{folder}/0")
    state = None
    for number in count(1):
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if row == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = row
        edges = write_table(_point_to_smallest(_point_to_smallest(edges, True), False), f"{folder}/{number}")
        discard(spark, f"{folder}/{number - 1}")
