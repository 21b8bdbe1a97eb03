"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import shared_root


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that appears in ``links`` (columns a, b).

    ``component`` is the smallest id that can be reached.  Links are rewired in
    turns: first every larger neighbour of an id is tied to the smallest id
    around it, then every smaller one.  Each turn keeps the components as they
    are and halves the distance to the smallest id, until all that is left are
    stars around it.  Only counts reach the driver, and each turn's links are
    written to the shared checkpoint folder, so that a lost executor costs no
    more than one turn.  Links with a null end and links to itself are ignored.
    """
    shared_root(links.sparkSession)
    # The larger end first.
    edges = (links.dropna(subset=["a", "b"])
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter("a > b").distinct().checkpoint())
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        edges = (both.join(smallest, "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(smallest, "a")
        edges = (joined.filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionAll(smallest.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
