"""Connected components of a link table by alternating star contractions.

Each step hangs nodes below the smallest neighbour they know (Kiveris et al., "Connected
Components in MapReduce and Beyond").  Minima are aggregated before rows move, so a node with
very many links costs each task one row, and no neighbour list is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .storage import stored

FEW = 100_000  # links that one task contracts faster than many tasks can exchange them


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its least node.

    Links may repeat, point either way or be loops; null ends are ignored.  An empty table
    gives an empty result.
    """
    links = (
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    links, before = stored(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = now
        tasks = 1 if now[0] <= FEW else None
        links = stored(_small_star(_large_star(links, tasks), tasks), "links")


def _within(df: DataFrame, tasks: int | None) -> DataFrame:
    """In so many tasks; joins and aggregates of a single one need no exchange."""
    return df.coalesce(tasks) if tasks else df


def _large_star(links: DataFrame, tasks: int | None) -> DataFrame:
    """Links every larger neighbour of a node to the least node around it."""
    both = _within(links.union(links.select("b", "a")), tasks)
    least = both.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least")).select(
        "hub", F.least("hub", "least").alias("least")
    )
    return both.where("b > a").join(least, F.col("a") == F.col("hub")).select(
        F.col("b").alias("a"), F.col("least").alias("b")
    ).distinct()


def _small_star(links: DataFrame, tasks: int | None) -> DataFrame:
    """Links a node and its smaller neighbours to the least of them."""
    least = links.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))
    moved = links.join(least, F.col("a") == F.col("hub")).where("b <> least").select(
        F.col("b").alias("a"), F.col("least").alias("b")
    )
    return _within(moved.union(least.select("hub", "least")), tasks).distinct()
