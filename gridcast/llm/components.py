"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.tables import stored


def _with_lowest(links: DataFrame) -> DataFrame:
    """Each link (a, b) with `low`, the smallest b of its a."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("low")), "a")


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    `links` has two columns of one orderable type, each row an undirected link.
    Returns (node, root) for every node with a link to another one, the roots
    included. Self-links and links with a null end are ignored.

    Large and small stars alternate: each node passes its smallest neighbour on
    to its larger, then to its smaller neighbours, until every component is one
    star. The smallest neighbour is an aggregate that combines before the
    shuffle, and the joins leave a hub with many links splittable.
    """
    first, second = links.columns
    current = stored(
        links.where(F.col(first) != F.col(second))
        .select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .distinct(),
        "links",
    )
    before = _signature(current)
    while before[0]:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            _with_lowest(both)
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        lowest = _with_lowest(large)
        small = (
            lowest.where("b > low")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", F.col("low").alias("b")))
            .distinct()
        )
        current = stored(small, "links")
        after = _signature(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        current.select("b", "b").distinct()
    )
