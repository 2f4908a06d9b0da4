"""Connected components by contraction within partitions and alternating stars.

Each round first contracts the links of every partition in memory to stars around their
smallest nodes. Links that fill only one partition are then done. Otherwise every node's
larger neighbours are pointed at the smallest node it sees (large star), then its smaller
neighbours at the smallest of them (small star). The number of rounds grows with the
logarithm of the graph, not with the length of its chains. Partitions hold a fixed number of
links, and minima are found by grouped aggregates, so a node with very many links is never
gathered into one task. Each round is checkpointed to the shared checkpoint folder, so a lost
executor costs one round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.session import checkpoint_root

#: Links that one task contracts in memory.
LINKS_TOGETHER = 1 << 20


def contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One link from each node to the smallest node that the partition's links connect it with."""
    batches = list(batches)
    if not batches:
        return
    links = pa.Table.from_batches(batches)
    ends = np.concatenate([links[name].to_numpy() for name in ("a", "b")])
    nodes, ends = np.unique(ends, return_inverse=True)
    a, b = ends.reshape(2, -1)
    least = np.arange(len(nodes))
    while (differ := least[a] != least[b]).any():
        a, b = a[differ], b[differ]
        np.minimum.at(least, np.maximum(least[a], least[b]), np.minimum(least[a], least[b]))
        while (further := least[least] != least).any():
            least[further] = least[least[further]]
    linked = np.flatnonzero(least != np.arange(len(nodes)))
    kind = links.schema.field("a").type
    yield from pa.table({"a": pa.array(nodes[linked], kind), "b": pa.array(nodes[least[linked]], kind)}).to_batches(1 << 16)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Expects every edge's ``a`` to be larger than its ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b"))


def linked_components(links: DataFrame, together: int = LINKS_TOGETHER) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` holds pairs in its first two columns, of one orderable type; pairs with a null
    and links of a node with itself are ignored. Returns (node, component), one row per node
    that has a link to another node; an empty input gives an empty result. A task contracts
    about ``together`` links in memory.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull())
             .where("a <> b").checkpoint(eager=True))
    mark = None
    while True:
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if row == mark or row[0] == 0:
            break
        mark = row
        parts = row[0] // together + 1
        # all links of the last contraction must meet in one task, however Spark deals exchanges
        edges = edges.coalesce(1) if parts == 1 else edges.repartition(parts, "a", "b")
        edges = edges.mapInArrow(contracted, edges.schema)
        if parts == 1:
            edges = edges.checkpoint(eager=True)
            break
        edges = _small_star(_large_star(edges.checkpoint(eager=True))).distinct().checkpoint(eager=True)
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every ``left`` node with the smallest ``left`` value of its component.

    ``edges`` holds (left, right) pairs; two left nodes are connected when they share a right
    node. Returns (left, component), one row per distinct left node.
    """
    edges = edges.select(left, right).where(F.col(left).isNotNull()).distinct()
    hubs = edges.groupBy(right).agg(F.min(left).alias("_hub"))
    labels = linked_components(edges.join(hubs, right).select(left, "_hub"))
    return (edges.select(left).distinct().join(labels.withColumnRenamed("node", left), left, "left")
            .select(left, F.coalesce("component", left).alias("component")))
