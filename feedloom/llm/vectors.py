"""Links between vectors of high cosine, and exact top-k search by inner product.

**Links** use the epsilon grid order. Unit vectors with a cosine of c or more lie within
sqrt(2 - 2c) of each other. Vectors are turned onto their principal directions, sorted by the
grid cells of that width along the leading ones, and cut into blocks of neighbours in that
order. Intervals of the sequence of blocks are joined recursively, from the whole sequence
down to single blocks; two intervals whose bounding boxes are further apart than the width
are skipped with all that they hold. Only the block pairs left are compared in full.

**Search** keeps, for each block of vectors, the postings of every component. A block of
queries works through one component at a time and adds its weighted postings to dense score
arrays; a partition of each array selects its best, and the blocks' selections are merged.
Blocks are dealt over groups, and every group gets a copy of all queries by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.graph import linked_components
from feedloom.session import checkpoint_root, task_slots

#: Vectors in one block of the sorted sequence, and blocks or intervals in one interval.
BLOCK, FANOUT = 1024, 8
#: At most so many groups of vectors are searched side by side: each needs a copy of the queries.
GROUPS = 256
#: Principal directions that order the vectors, and those that bound blocks and intervals.
LEADING, BOUNDING = 6, 16


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vector, the principal directions of all unit vectors, leading first."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths):
                rows = _matrix(batch.column("embedding").filter(pa.array(lengths == length)))
                rows /= np.linalg.norm(rows, axis=1, keepdims=True)
                sums[length] = sums.get(length, 0) + rows.T @ rows
        for length, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([length] * length, pa.int32()), pa.array(range(length), pa.int32()), pa.array(list(total))], ["length", "i", "row"])

    cells = (vectors.select("length", "embedding").mapInArrow(products, "length int, i int, row array<double>")
             .select("length", "i", F.posexplode("row").alias("j", "x")).groupBy("length", "i", "j").agg(F.sum("x").alias("x")))
    found: dict[int, np.ndarray] = {}
    for length, i, j, x in cells.toLocalIterator():  # one number per pair of components, however many vectors
        found.setdefault(length, np.zeros((length, length)))[i, j] = x
    return {length: np.linalg.eigh(total)[1][:, ::-1].copy() for length, total in found.items()}


def _placed(directions: dict[int, np.ndarray], width: float):
    """The grid cell of each vector along the leading directions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            cells: list = [None] * len(lengths)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                rows = _matrix(batch.column("embedding").take(pa.array(at)))
                rows /= np.linalg.norm(rows, axis=1, keepdims=True)
                for i, cell in zip(at, np.floor(rows @ directions[length][:, :LEADING] / width).astype(np.int32)):
                    cells[i] = cell
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

    return run


def _blocks(directions: dict[int, np.ndarray]):
    """Cut a sorted partition into blocks of one label, with the box that bounds each."""

    def block(rows: pa.Table) -> dict:
        vectors = _matrix(rows["embedding"].combine_chunks())
        turned = np.zeros((len(vectors), BOUNDING))
        along = directions[vectors.shape[1]][:, :BOUNDING]
        turned[:, : along.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ along
        return {"label": rows["label"][0].as_py(), "length": vectors.shape[1], "cells": rows["cells"][0].as_py(), "block": rows["node"][0].as_py(),
                "nodes": rows["node"].to_numpy(), "copies": rows["copies"].to_numpy(), "vectors": vectors.tobytes(),
                "low": turned.min(axis=0), "high": turned.max(axis=0)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            while held.num_rows:
                labels, lengths = held["label"].to_numpy(), held["length"].to_numpy()
                same = (labels == labels[0]) & (lengths == lengths[0])
                size = min(BLOCK, held.num_rows if same.all() else int(same.argmin()))
                if size < BLOCK and size == held.num_rows:
                    break  # more of it may follow
                yield pa.RecordBatch.from_pylist([block(held.slice(0, size))], schema=_BLOCKS)
                held = held.slice(size)
        if held is not None and held.num_rows:
            yield pa.RecordBatch.from_pylist([block(held)], schema=_BLOCKS)

    return run


_BLOCKS = pa.schema([("label", pa.int64()), ("length", pa.int32()), ("cells", pa.list_(pa.int32())), ("block", pa.int64()), ("nodes", pa.list_(pa.int64())),
                     ("copies", pa.list_(pa.int64())), ("vectors", pa.binary()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))])


def _near_blocks(blocks: DataFrame, width: float) -> DataFrame:
    """Pairs (x, y) of blocks whose boxes come within ``width``, by recursion over intervals."""
    group = ["label", "length"]
    order = Window.partitionBy(*group).orderBy("cells", "block")  # one small row per block
    levels = [blocks.select(*group, "block", "low", "high", (F.row_number().over(order) - 1).cast("long").alias("at")).checkpoint(eager=True)]
    while levels[-1].agg(F.max("at")).first()[0]:
        low, high = ([least(F.col(side)[i]) for i in range(BOUNDING)] for side, least in (("low", F.min), ("high", F.max)))
        levels.append(levels[-1].groupBy(*group, F.floor(F.col("at") / FANOUT).alias("at")).agg(F.array(*low).alias("low"), F.array(*high).alias("high")))
    gap = sum(F.pow(F.greatest(F.col("low_x")[i] - F.col("high_y")[i], F.col("low_y")[i] - F.col("high_x")[i], F.lit(0.0)), 2) for i in range(BOUNDING))
    pairs = levels[-1].select(*group, F.lit(0).alias("x"), F.lit(0).alias("y"))  # the whole sequence with itself
    for nodes in reversed(levels):
        for side in "xy":
            parent = F.lit(0) if nodes is levels[-1] else F.floor(F.col("at") / FANOUT)
            inner = nodes.select(*group, parent.alias(side), *[F.col(c).alias(f"{c}_{side}") for c in nodes.columns if c not in group])
            pairs = pairs.join(inner, [*group, side])
        pairs = pairs.where("at_x <= at_y").where(gap <= width * width * (1 + 1e-9))
        pairs = pairs.select(*group, F.col("at_x").alias("x"), F.col("at_y").alias("y"), *[c for c in pairs.columns if c.startswith("block_")])
    return pairs.select("block_x", "block_y")


def _stars(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows and columns of a matrix of links, the smallest row of their component."""
    rows, none = np.arange(near.shape[0]), near.shape[0]
    while True:
        columns = np.where(near, rows[:, None], none).min(axis=0)
        least = np.minimum(rows, np.where(near, columns[None, :], none).min(axis=1))
        if (least == rows).all():
            return rows, columns
        rows = least


def _linked(cosine: float):
    """Per block pair: how many vectors each one is linked with, and a link that leads to the
    smallest of its component there. Rows grow with the blocks, not with their links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                length = pair["length"]
                x, y = (np.frombuffer(pair[f"vectors_{side}"]).reshape(-1, length) for side in "xy")
                near = x @ y.T / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)) >= cosine
                nodes_x, nodes_y, copies_x, copies_y = (np.array(pair[k]) for k in ("nodes_x", "nodes_y", "copies_x", "copies_y"))
                if pair["block_x"] == pair["block_y"]:
                    np.fill_diagonal(near, True)  # rows and columns are the same vectors
                    hubs = nodes_x[_stars(near)[0]]
                    np.fill_diagonal(near, False)
                    nodes, links = nodes_x, near @ copies_x
                else:
                    rows, columns = _stars(near)
                    hubs = np.concatenate((nodes_x[rows], nodes_x[np.minimum(columns, len(x) - 1)]))
                    nodes, links = np.concatenate((nodes_x, nodes_y)), np.concatenate((near @ copies_y, copies_x @ near))
                keep = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(v[keep], pa.int64()) for v in (nodes, hubs, links)], ["node", "hub", "links"])

    return run


def near_vectors(table: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Count each vector's links and name its component.

    ``table`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Two
    vectors are linked when their labels are equal and not null and their cosine, in double
    precision, is ``cosine`` or more. Returns one row per input row: vec_id, n_links (other
    rows linked directly), component_id (smallest vec_id reachable, itself included) and kept
    (vec_id = component_id). Vectors that are null, empty, zero or hold null or non-finite
    components, and those without label, are linked with nothing, as are vectors of different
    lengths. Equal vectors are compared once, however many there are. An empty table gives an
    empty result.
    """
    checkpoint_root(table.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    sound = F.col("label").isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(sound, F.xxhash64("label", "embedding")).alias("node"),
                        F.col("label").cast("long").alias("label"), vector.alias("embedding"))
    distinct = (rows.where("node is not null").groupBy("node").agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"))
                .withColumn("length", F.size("embedding")))
    directions, width = _directions(distinct), float(np.sqrt(2 - 2 * cosine))
    names = ["node", "label", "embedding", "copies", "length"]
    placed = distinct.select(*names).mapInArrow(
        _placed(directions, width), "node long, label long, embedding array<double>, copies long, length int, cells array<int>")
    keys = ["label", "length", "cells", "node"]
    blocks = (placed.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .mapInArrow(_blocks(directions), "label long, length int, cells array<int>, block long, nodes array<long>, copies array<long>, "
                                               "vectors binary, low array<double>, high array<double>").checkpoint(eager=True))
    pairs = _near_blocks(blocks, width)
    for side in "xy":
        pairs = pairs.join(blocks.select("length" if side == "x" else F.lit(0).alias("_"), *[F.col(c).alias(f"{c}_{side}") for c in ("block", "nodes", "copies", "vectors")]), f"block_{side}")
    found = pairs.drop("_").mapInArrow(_linked(cosine), "node long, hub long, links long").checkpoint(eager=True)
    labels = linked_components(found.select("node", "hub"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (rows.select("vec_id", "node").join(distinct.select("node", "copies"), "node", "left").join(links, "node", "left").join(labels, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    names = named.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    return (named.join(names, "component", "left")
            .select("vec_id", F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("least")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _gathered(size: int):
    """Pack whole-number vectors of equal length into blocks of up to ``size``, by ascending id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pa.compute.list_value_length(batch.column("weights")).to_numpy()
            for length in np.unique(lengths):
                part = pa.Table.from_batches([batch.filter(pa.array(lengths == length))]).sort_by("vec_id")
                for start in range(0, part.num_rows, size):
                    rows = part.slice(start, size).combine_chunks()
                    weights = rows["weights"].combine_chunks().flatten().to_numpy()
                    if len(weights) and -(1 << 15) <= weights.min() and weights.max() < 1 << 15:
                        weights = weights.astype(np.int16)
                    yield pa.RecordBatch.from_arrays([pa.array([length], pa.int32()), pa.array([rows["vec_id"].to_numpy().tobytes()]), pa.array([weights.tobytes()])],
                                                     ["length", "ids", "weights"])

    return run


def _unpacked(ids: bytes, weights: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a block and, for each component, the weights of all its vectors."""
    ids = np.frombuffer(ids, np.int64)
    small = len(weights) == 2 * len(ids) * length
    return ids, np.ascontiguousarray(np.frombuffer(weights, np.int16 if small else np.int64).reshape(len(ids), length).T, np.int64)


def _scores(terms: np.ndarray, postings: np.ndarray) -> np.ndarray:
    """Dense scores of some queries, one component's postings after the other."""
    scores = np.zeros((terms.shape[1], postings.shape[1]), np.int64)
    for weights, posting in zip(terms, postings):
        asking, held = np.flatnonzero(weights), np.flatnonzero(posting)
        if len(asking) == len(weights) and len(held) == len(posting):
            scores += weights[:, None] * posting
        else:
            scores[np.ix_(asking, held)] += weights[asking, None] * posting[held]
    return scores


def _best(k: int, at_once: int = 32):
    """The ``k`` best vectors of a block for each query of a block, ``at_once`` queries at a time."""

    def select(queries: np.ndarray, terms: np.ndarray, ids: np.ndarray, postings: np.ndarray) -> pa.RecordBatch:
        scores, take = _scores(terms, postings), min(k, len(ids))
        own = queries[:, None] == ids
        scores[own] = np.iinfo(np.int64).min
        least = np.partition(scores, len(ids) - take, axis=1)[:, len(ids) - take]
        picked = []
        for row, floor in zip(scores, least):
            above = np.flatnonzero(row > floor)
            ties = np.flatnonzero(row == floor)[: take - len(above)]  # ids ascend, so the smallest come first
            picked.append(np.concatenate((above, ties)))
        query, at = np.repeat(np.arange(len(queries)), take), np.concatenate(picked)
        keep = ~own[query, at]
        query, at = query[keep], at[keep]
        return pa.RecordBatch.from_arrays([pa.array(v) for v in (queries[query], ids[at], scores[query, at])], ["query_id", "vec_id", "score"])

    def merged(found: list[pa.RecordBatch]) -> pa.RecordBatch:
        query, vector, score = (np.concatenate([part.column(i).to_numpy() for part in found]) for i in range(3))
        order = np.lexsort((vector, -score, query))
        first = np.flatnonzero(np.diff(query[order], prepend=~query[order[:1]]))
        rank = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
        keep = order[rank < k]
        return pa.RecordBatch.from_arrays([pa.array(v[keep]) for v in (query, vector, score)], found[0].schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for pair in batch.to_pylist():
                queries, terms = _unpacked(pair["query_ids"], pair["query_weights"], pair["length"])
                ids, postings = _unpacked(pair["ids"], pair["weights"], pair["length"])
                found += [select(queries[i : i + at_once], terms[:, i : i + at_once], ids, postings) for i in range(0, len(queries), at_once)]
            if found:
                yield merged(found)

    return run


def top_inner_products(queries: DataFrame, table: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors of ``table`` with the highest inner product for each query.

    Both frames need ``vec_id`` and ``embedding``. Each component x counts as the whole number
    floor(``scale`` * x), with x as a double, and scores are sums of 64-bit whole numbers.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id, and a
    query with fewer than ``k`` other vectors gets them all. Vectors that are null, have no
    vec_id, or hold null or non-finite components take no part; only vectors of equal length
    are compared. Rows with the query's vec_id are never its results. A repeated row is a
    result of its own; a query id that repeats is asked once, with its smallest vector.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.col("vec_id").isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    weights = F.transform(vector, lambda x: F.floor(x * scale).cast("long")).alias("weights")
    asked = queries.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), weights).groupBy("vec_id").agg(F.min("weights").alias("weights"))
    packed = "length int, ids binary, weights binary"
    asked = asked.mapInArrow(_gathered(256), packed).select("length", F.col("ids").alias("query_ids"), F.col("weights").alias("query_weights"))
    blocks = table.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), weights).mapInArrow(_gathered(4096), packed)
    groups = min(2 * task_slots(table.sparkSession), GROUPS)  # every group of blocks meets all queries
    blocks = blocks.withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)))
    asked = asked.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))
    # merge: Spark's size estimate does not count the copies, so it would broadcast them all. A
    # block of queries meets its group's blocks one after the other, and their selections merge
    scored = asked.join(blocks.hint("merge"), ["group", "length"]).drop("group").mapInArrow(_best(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
