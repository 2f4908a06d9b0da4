"""The tree of conversation beginnings, with totals rolled up by centroid decomposition.

Conversations that begin with the same turns share the nodes of these turns. A node's totals
cover its whole subtree, and a conversation can be so long that summing level by level never
ends. The edges from nodes to their parents, without the root, form a forest, which is
decomposed instead: in each component the centroid is the deepest node whose subtree weighs
more than half of it. The subtree's total is added to the nodes on the path from the centroid
to the component's top. Then the centroid goes, and the pieces, each at most half as heavy,
are treated in the same way. A node's weight is the number of its conversations, so weights
of subtrees are known from the turns alone, and the path to the centroid consists of just the
nodes that weigh more than half.

Spark splits components that are too large for one task; a task takes many of the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import checkpoint_root

#: Nodes of the largest component that one task takes, and of the components taken together.
LARGEST, TOGETHER = 1 << 20, 1 << 17
#: Conversation ids of one range, which are listed in one row.
RANGE = 1024

_PREFIXES = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("top", pa.binary()),
                       ("size", pa.int64()), ("left", pa.int64())])


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Turns as (conv_id, position, said, size): a digest of role and text, and the text's bytes.

    Positions count from 1 by ascending ``turn``, null first; turns with equal numbers follow
    each other by role and text. A null role or text counts as empty. Rows without ``conv_id``
    belong to no conversation and are left out; columns other than ``conv_id``, ``turn``,
    ``role`` and ``text`` are ignored.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    said = F.unhex(F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(" "), "role", "text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return rows.select("conv_id", F.row_number().over(order).cast("long").alias("position"), said.alias("said"), F.octet_length("text").cast("long").alias("size"))


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes on each conversation's path; its rows come in order, the one without a turn first."""
    node, top, depth = b"", None, 0
    for batch in batches:
        rows = []
        for conversation, said, size, turns in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "said", "size", "turns"))):
            if said is None:
                node, parent, top, depth = b"", None, None, 0
            else:
                node, parent, depth = xxhash.xxh3_128_digest(node + said), node, depth + 1
                top = top or node
            rows.append((conversation, depth, node, parent, top, size, turns - depth))
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _PREFIXES)] if rows else
                                         [pa.array([], field.type) for field in _PREFIXES], schema=_PREFIXES)


def _preorder(parent: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A forest's nodes in preorder, and where each one's subtree ends there. Tops have parent -1."""
    order = np.argsort(parent, kind="stable")
    after = np.cumsum(weight[order])
    ends = after[np.searchsorted(parent[order], parent[order], "right") - 1]
    place = np.empty_like(weight)
    # behind a parent's own weight, its children's subtrees follow each other
    place[order] = np.where(parent[order] < 0, 0, weight[parent[order]] - ends) + after - weight[order]
    up = parent.copy()
    while (higher := up >= 0).any():  # each step doubles the length of the path that is summed
        place, up = place + np.where(higher, place[up], 0), np.where(higher, up[up], -1)
    order = np.argsort(place)
    return order, np.searchsorted(place[order], (place + weight)[order])


def subtree_totals(parent: np.ndarray, weight: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``own`` over each node's subtree, by centroid decomposition.

    ``parent`` has each node's parent (-1 for tops) and ``weight`` the weight of its subtree,
    where every node adds at least 1.
    """
    order, end = _preorder(parent, weight)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    parent, weight, own = np.where(parent[order] < 0, -1, place[parent[order]]), weight[order], own[order]
    totals = np.zeros_like(own)
    nodes = np.arange(len(order))
    component = np.maximum.accumulate(np.where(parent < 0, nodes, 0))  # named after its top
    while len(nodes):
        nodes = nodes[np.argsort(component[nodes], kind="stable")]
        at = np.arange(len(nodes))
        starts = np.flatnonzero(np.diff(component[nodes], prepend=-1))
        which = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(nodes)))
        heavy = 2 * weight[nodes] > weight[nodes[starts]][which]
        deepest = np.maximum.reduceat(np.where(heavy, at, -1), starts)
        centroid = nodes[deepest]
        below = (at >= deepest[which]) & (nodes < end[centroid][which])
        found = np.add.reduceat(np.where(below[:, None], own[nodes], 0), starts)
        path, gone = nodes[heavy], weight[centroid][which[heavy]]
        totals[path] += found[which[heavy]]
        weight[path] -= gone
        branches = np.maximum.accumulate(np.where(below & (parent[nodes] == centroid[which]), at, 0))
        component[nodes[below]] = nodes[branches[below]]
        nodes = np.delete(nodes, deepest)
    result = np.empty_like(totals)
    result[order] = totals
    return result


def _roll_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the totals within their components to nodes that come component by component."""

    def rolled(table: pa.Table) -> pa.Table:
        conv, above, depth, weight = (table[name].to_numpy() for name in ("conv_id", "parent_conv_id", "depth", "weight"))
        # a node is known by its smallest conversation and its depth
        names, stride = np.unique(np.concatenate((conv, above))), int(depth.max()) + 1
        key = np.searchsorted(names, conv) * stride + depth
        order = np.argsort(key)
        parent = order[np.searchsorted(key[order], np.searchsorted(names, above) * stride + depth - 1) % len(order)]
        parent[table["is_top"].to_numpy()] = -1
        own = np.stack([table[name].to_numpy() for name in ("leaf", "saved")], axis=1)
        totals = subtree_totals(parent, weight.copy(), own)
        for i, name in enumerate(("n_leaves", "saved_bytes")):
            table = table.set_column(table.schema.get_field_index(name), name, pa.array(table[name].to_numpy() + totals[:, i]))
        return table

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= TOGETHER:
            table = pa.Table.from_batches(held)
            last = table["component"][-1]
            whole = pa.compute.index(table["component"], last).as_py()
            if whole:
                yield from rolled(table.slice(0, whole)).to_batches()
            held = table.slice(whole).to_batches()
    if sum(b.num_rows for b in held):
        yield from rolled(pa.Table.from_batches(held)).to_batches()


def _split(tree: DataFrame, paths: DataFrame, largest: int) -> DataFrame | None:
    """Take the centroid out of every component with more than ``largest`` nodes; None if there is none."""
    large = tree.where("component is not null").groupBy("component").agg(F.count("*").alias("n"), F.max("weight").alias("whole")).where(F.col("n") > largest).drop("n")
    if large.isEmpty():
        return None
    rows = tree.join(large, "component")
    centroids = rows.where("2 * weight > whole").groupBy("component").agg(F.max_by(F.struct("node", "depth", "weight"), "depth").alias("centroid"))
    rows = rows.join(centroids, "component").withColumn("at", F.when(F.col("depth") > F.col("centroid.depth"), F.col("centroid.depth") + 1))
    # a node's ancestor just below the centroid's depth lies on the path of its smallest conversation
    asked = rows.where("at is not null").select("conv_id", "at").distinct()
    branches = paths.select("conv_id", F.col("depth").alias("at"), F.col("node").alias("branch"), F.col("parent").alias("over")).join(asked, ["conv_id", "at"])
    rows = rows.join(branches, ["conv_id", "at"], "left").withColumn("branch", F.when(F.col("over") == F.col("centroid.node"), F.col("branch")))
    is_centroid = F.col("node") == F.col("centroid.node")
    totals = rows.where(F.col("branch").isNotNull() | is_centroid).groupBy("component").agg(F.sum("leaf").alias("leaves_below"), F.sum("saved").alias("saved_below"))
    heavy = F.col("2weight") > F.col("whole")
    rows = rows.join(totals, "component").withColumn("2weight", 2 * F.col("weight"))
    changed = {"component": F.when(is_centroid, F.lit(None)).otherwise(F.coalesce("branch", "component")),
               "weight": F.when(heavy, F.col("weight") - F.col("centroid.weight")).otherwise(F.col("weight")),
               "n_leaves": F.when(heavy, F.col("n_leaves") + F.col("leaves_below")).otherwise(F.col("n_leaves")),
               "saved_bytes": F.when(heavy, F.col("saved_bytes") + F.col("saved_below")).otherwise(F.col("saved_bytes"))}
    split = rows.select(*[changed.get(name, F.col(name)).alias(name) for name in tree.columns])
    small = tree.join(large, "component", "left_anti")
    return split.unionByName(small).checkpoint(eager=True)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for all consecutive rows of a node."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if name != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], kind) for i, kind in enumerate((pa.binary(), pa.string()))], ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def conversation_tree(turns: DataFrame, largest: int = LARGEST) -> DataFrame:
    """One row per distinct beginning of the conversations, from the root without turns on.

    ``turns`` holds (conv_id, position, said, size), as :func:`numbered_turns` returns them;
    positions may have gaps. A row without position only names a conversation, which may have
    no turns at all. Returns per node: conv_id (the smallest of its conversations), depth,
    parent_conv_id (the parent's conv_id; null for the root), n_convs (conversations that
    begin so), n_children, n_leaves (nodes without children in its subtree, itself included),
    saved_bytes (text bytes that the subtree spares by storing shared turns once) and
    ends_sha256 (of the ascending ids, joined by commas, of the conversations that end
    there). No conversations give no rows.

    No task holds more than about ``largest`` nodes. The digest of a node's conversations is
    made in one pass over their ids, in rows of up to 1024 ids.
    """
    checkpoint_root(turns.sparkSession)
    names = turns.select("conv_id").distinct().select("conv_id", F.lit(None).cast("long").alias("position"), F.lit(None).cast("binary").alias("said"), F.lit(0).cast("long").alias("size"))
    rows = turns.where("position is not null").select(names.columns).unionByName(names)
    counted = rows.withColumn("turns", F.count("position").over(Window.partitionBy("conv_id")))
    paths = (counted.sortWithinPartitions("conv_id", "position").select("conv_id", "said", "size", "turns")
             .mapInArrow(_prefixes, "conv_id long, depth long, node binary, parent binary, top binary, size long, left long").checkpoint(eager=True))

    nodes = (paths.groupBy("node", "parent", "top", "depth", "size")
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum(F.col("left") + 1).alias("weight")).checkpoint(eager=True))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    zero = F.lit(0).cast("long")
    tree = (nodes.join(children, "node", "left").join(parents, "parent", "left")
            .select("node", F.col("top").alias("component"), "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "weight",
                    F.col("n_children").isNull().cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
                    zero.alias("n_leaves"), zero.alias("saved_bytes")).checkpoint(eager=True))
    own = [F.max(F.when(F.col("depth") == 0, F.col(name))).alias(name) for name in tree.columns if name not in ("n_leaves", "saved_bytes")]
    root = tree.agg(*own, F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_bytes")).where("conv_id is not null")
    forest = tree.where("depth > 0")
    while (split := _split(forest, paths, largest)) is not None:
        forest = split
    settled = forest.where("component is null")
    open_ = forest.where("component is not null").withColumn("is_top", F.col("node") == F.col("component"))
    rolled = open_.repartition("component").sortWithinPartitions("component").mapInArrow(_roll_up, open_.schema).drop("is_top")
    totals = rolled.unionByName(settled).unionByName(root)

    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    ends = paths.where("left = 0").groupBy("node", F.floor(F.col("conv_id") / RANGE).alias("range")).agg(ids.alias("ids"))
    digests = ends.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(_digests, "node binary, ends_sha256 string")
    return (totals.join(digests, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
