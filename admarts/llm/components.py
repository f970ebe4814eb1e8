"""Connected components of a graph given as pairs of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from admarts.session import fresh_location


def stored(df: DataFrame, job: str) -> DataFrame:
    """The rows written to the shared folder and read again, so that nothing before them is ever recomputed."""
    path = fresh_location(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """node, component for every node of ``edges`` (a, b); component is the smallest node it can reach.

    Each round ties the greater neighbours of a node, then its lesser ones, to
    the smallest of them. That keeps the components and ends, after about a
    logarithmic number of rounds, with every node tied to its smallest alone.
    Minima are pre-aggregated before the shuffle, and a node with very many
    neighbours is split by the adaptive join.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "components"), None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = mark
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        tied = large.join(least, "a")
        small = tied.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        edges = stored(small.distinct(), "components")
