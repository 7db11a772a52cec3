"""Connected components of a link table, entirely as Spark joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmarket.llm.texts import checkpointed


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that has a smaller one in its component.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest neighbour, then each node hands its smaller
    neighbours to the smallest of them. Both keep components intact and turn
    each into a star around its smallest node in a logarithmic number of
    rounds. A node's neighbours are only ever reduced to a minimum, never
    gathered.
    """
    links = checkpointed(_directed(links))
    state = _state(links)
    while state[0]:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        wide = _directed(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = wide.groupBy("a").agg(F.min("b").alias("low"))
        narrow = wide.join(lowest, "a")
        links = checkpointed(_directed(lowest.select("a", F.col("low").alias("b")).unionAll(
            narrow.select(F.col("b").alias("a"), F.col("low").alias("b")))))
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return (links.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
