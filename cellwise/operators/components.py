"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.plans.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) for every id in ``links`` (columns ``a``, ``b``).

    Links are turned into stars around the smallest ids: each step first
    hangs a node's larger neighbours, then its smaller ones, on the smallest
    neighbour it knows. The number of steps grows with the logarithm of the
    longest chain. Each step is stored, so a lost executor costs one step.
    """
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "stars")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .distinct())
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = (larger.join(lowest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                   .unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())
        edges = stored(smaller, "stars")
    centres = edges.select("v").distinct()
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
            .unionByName(centres.select(F.col("v").alias("id"), F.col("v").alias("component"))))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one centre and no centre hangs on another."""
    hung = edges.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
    faults = hung.filter("n > 1").select("u").unionByName(
        hung.select("u").join(edges.select(F.col("v").alias("u")).distinct(), "u", "left_semi"))
    return faults.isEmpty()
