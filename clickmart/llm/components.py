"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.config import stored


def _pull_to_smallest(links: DataFrame) -> DataFrame:
    """Attach each node's larger neighbours to its smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (
        both.filter(F.col("b") > F.col("a"))
        .join(smallest, "a")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .distinct()
    )


def _pull_smaller(links: DataFrame) -> DataFrame:
    """Attach each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    others = (
        links.join(smallest, "a")
        .filter(F.col("b") != F.col("low"))
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
    )
    return others.unionByName(smallest.withColumnRenamed("low", "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; the root is the
    component's smallest node and appears with itself.

    Alternates two star contractions until nothing changes, which takes about
    the logarithm of the longest path.  Nodes only ever meet their smallest
    neighbour, so a node with very many links is pre-aggregated rather than
    gathered, and each step's links are stored in the shared folder.
    """
    higher, lower = F.greatest("a", "b"), F.least("a", "b")
    links = stored(
        links.filter(F.col("a") != F.col("b")).select(higher.alias("a"), lower.alias("b")).distinct(), "links"
    )
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        links = stored(_pull_smaller(_pull_to_smallest(links)), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
