"""Connected components of a graph whose edges are rows, without collecting any of it.

Alternating large-star and small-star steps (Kiveris et al., "Connected components in
MapReduce and beyond", 2014) turn every component into a star around its smallest node
within a few rounds. Each step aggregates before it shuffles, and its joins are plain
equi-joins, which adaptive execution splits where a node has very many links.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.common import cut


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node in its neighbourhood."""
    ends = links.select(F.col("parent").alias("node"), F.col("parent").alias("near")).union(
        links.select(F.col("child").alias("node"), F.col("parent").alias("near")))
    lowest = ends.groupBy("node").agg(F.min("near").alias("low"))
    return (links.join(lowest, links["parent"] == lowest["node"])
            .select("child", F.col("low").alias("parent")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("child").agg(F.min("parent").alias("low"))
    moved = (links.join(lowest, "child").where("parent > low")
             .select(F.col("parent").alias("child"), F.col("low").alias("parent")))
    return moved.union(lowest.select("child", F.col("low").alias("parent"))).distinct()


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("child", "parent")),
                           F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a``, ``b``).

    ``component`` is the smallest node that can be reached, the node itself included.
    Nodes may be numbers or strings. Edges with a null end are ignored; a node that only
    links to itself is its own component. No edges give an empty table.
    """
    edges = cut(edges.select("a", "b").dropna().distinct())
    links = edges.where("a != b").select(F.greatest("a", "b").alias("child"),
                                         F.least("a", "b").alias("parent")).distinct()
    before = None
    while True:
        links = cut(_small_star(_large_star(links)))
        now = _signature(links)
        if now == before or now[0] == 0:
            break
        before = now
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    return (nodes.join(links, nodes["node"] == links["child"], "left")
            .select("node", F.coalesce("parent", "node").alias("component")))


def contracted(edges: DataFrame, held: int = 1_000_000) -> DataFrame:
    """Edges (a, b) between whole numbers that join the same nodes as ``edges``, in fewer steps.

    Each task ties the nodes it sees to the smallest one they reach within its own rows, so
    long chains become short before rows are shuffled. Up to ``held`` nodes are held at once.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def top(node: int) -> int:
            while (parent := above.setdefault(node, node)) != node:
                above[node] = node = above[parent]
            return node

        def stars() -> pa.RecordBatch:
            return pa.record_batch({"a": pa.array(above, pa.int64()), "b": pa.array(map(top, list(above)), pa.int64())})

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                a, b = sorted((top(a), top(b)))
                above[b] = a
            if len(above) > held:
                yield stars()
                above.clear()
        yield stars()

    return edges.select("a", "b").dropna().mapInArrow(each, "a long, b long")


def whole_number_components(edges: DataFrame, held: int = 1_000_000) -> DataFrame:
    """:func:`connected_components` of a graph whose nodes are whole numbers, in fewer steps.

    Tasks contract the edges they see. Their results are put together in fewer tasks, of about
    ``held`` edges each, and contracted again. A graph that then fits one task is done; only
    larger ones take the steps over all links.
    """
    links = cut(contracted(edges, held))
    while True:
        count, parts = links.count(), links.rdd.getNumPartitions()
        fewer = max(1, -(-count // held))
        if fewer >= parts:
            break
        links = cut(contracted(links.coalesce(fewer), held))
    if parts <= 1 and count <= held:  # more rows would mean that the task let go of nodes on its way
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return connected_components(links)
