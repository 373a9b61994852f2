"""Connected components of a link table, in rounds of shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.storage import save


def _nearest_roots(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with the smallest b, or a itself if smaller, of each a as ``root``."""
    roots = save(links.groupBy("a").agg(F.least("a", F.min("b")).alias("root")), "roots")
    return links.join(roots, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (a, b).

    Each round links every node's larger neighbours to its smallest one, then
    every node's smaller neighbours, until nothing changes; the number of rounds
    grows with the logarithm of the longest path.  A node with very many links is
    no hot spot: minima are partly aggregated before the shuffle, and joins of
    written tables can be split.  Null nodes and links to oneself count as none.
    """
    links = save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = save(_nearest_roots(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct(), "links")
        rooted = _nearest_roots(larger)
        links = save(
            rooted.select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("link"))
            .select("link.*")
            .where("a > b")
            .distinct(),
            "links",
        )
        # A link set is known by its size and the sum of its hashes.
        found = tuple(links.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if found == state:
            break
        state = found
    # Now every link leads to a root.
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def smallest_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``component_id``, the smallest ``first`` of all nodes that ``links`` (a, b) reach.

    ``nodes`` has each ``node`` once, with the smallest id (``first``) of its rows.
    """
    components = connected_components(links)
    grouped = save(
        nodes.join(components, "node", "left").select("node", "first", F.coalesce("component", "node").alias("component")),
        "components",
    )
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return save(grouped.join(smallest, "component").select("node", "component_id"), "component-ids")
