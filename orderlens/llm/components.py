"""Connected components of a graph that is given as links between 64-bit nodes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.small_tables import stored

LINKS = "a long, b long"


def local_roots(a: list[int], b: list[int]) -> dict[int, int]:
    """The smallest node that each node of a few links reaches through them."""
    above: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while (up := above.setdefault(top, top)) != top:
            top = up
        while above[node] != top:
            above[node], node = top, above[node]
        return top

    for x, y in zip(a, b, strict=True):
        x, y = root(x), root(y)
        if x != y:
            above[max(x, y)] = min(x, y)
    return {node: root(node) for node in list(above)}


def _contract(links: DataFrame) -> DataFrame:
    """Replace the links of each Arrow batch by one from every node to the smallest that it reaches there."""

    def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = local_roots(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            joined = [(node, root) for node, root in roots.items() if node != root]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x for x, _ in joined], pa.int64()), pa.array([y for _, y in joined], pa.int64())], names=["a", "b"])

    return links.select("a", "b").mapInArrow(contract, LINKS)


def _star(links: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node itself, to the smallest of them.

    The smallest neighbour is found by an aggregation and joined back, so a node with very many links is
    never gathered in one place.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return (both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))).where("a > b").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node with a link to another; the component is its smallest node.

    Every round links all neighbours of a node to the smallest of them, until each node's only link is to
    the root of its component; the number of rounds grows with the logarithm of the longest chain.
    """
    now = stored(_contract(links.where("a <> b")))
    while True:
        # done when no node has two links up and none is both above and below another
        up = now.select(F.col("a").alias("node"), F.lit(1).alias("ups"), F.lit(0).alias("downs"))
        down = now.select(F.col("b").alias("node"), F.lit(0).alias("ups"), F.lit(1).alias("downs"))
        ends = up.union(down).groupBy("node").agg(F.sum("ups").alias("ups"), F.max("downs").alias("downs"))
        if not ends.where("ups > 1 or (ups > 0 and downs > 0)").take(1):
            break
        now = stored(_contract(_star(now)))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())


def joined_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The result of :func:`components` once further links are added to the graph it was found for.

    Links are followed between whole components, so those found before aren't searched again.
    """
    between = (links.join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left")
               .select(F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b")).where("a <> b").distinct())
    above = stored(components(between))
    moved = (groups.join(above.toDF("component", "top"), "component", "left")
             .select("node", F.coalesce("top", "component").alias("component")))
    return moved.union(above.join(groups, "node", "left_anti").select("node", "component"))
