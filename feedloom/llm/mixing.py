"""Mixing of sources to target weights, in whole documents.

A source's documents are dealt into blocks. Its target is a number of whole passes over the
blocks and a part of one more, which ends inside one block. The blocks to take are then
divided among output shards by a splitting tree: each node gives its left half a
multivariate hypergeometric draw from the sources' block counts and the rest to its right
half, so every source's quota is met exactly and each shard is a random sample of the mix.
A node's draw depends on its place in the tree alone: every task finds the shard of its own
blocks, and no list of blocks or shards passes through one place. Blocks are taken in a
permuted order for each pass, without overlap, and shuffled within their shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block, and blocks in an output shard, about.
BLOCK_WORDS, SHARD_BLOCKS = 1 << 15, 1 << 6


def target_sizes(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight; no share exceeds ``most`` times its size.

    What a share would have above its limit is shared again among the others by weight.
    """
    targets, open_ = [0.0] * len(sizes), list(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
            left -= targets[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def _shards(quotas: list[int], seed: int):
    """The shard of each block to take, from its source and its number among the source's."""
    total = sum(quotas)
    shards = -(-total // SHARD_BLOCKS)

    def descend(low: int, high: int, held: np.ndarray, source: np.ndarray, number: np.ndarray, at: np.ndarray, out: np.ndarray) -> None:
        if high - low == 1 or not len(at):
            out[at] = low
            return
        middle = (low + high) // 2
        share = int(held.sum()) * (middle - low) // (high - low)
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(held, share, method="marginals")
        inner = number < left[source]
        descend(low, middle, left, source[inner], number[inner], at[inner], out)
        descend(middle, high, held - left, source[~inner], number[~inner] - left[source[~inner]], at[~inner], out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, number = batch.column("s").to_numpy(), batch.column("number").to_numpy()
            out = np.zeros(len(source), np.int64)
            descend(0, shards, np.array(quotas, np.int64), source, number, np.arange(len(source)), out)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], [*batch.schema.names, "shard"])

    return run


def _filled(block: pd.DataFrame) -> pd.DataFrame:
    """Take the documents of a block that still fit its budget, the longest first, and the
    smallest of the rest if that comes nearer to it."""
    block = block.sort_values(["size", "order", "row"], ascending=[False, True, True], kind="stable").reset_index(drop=True)
    left, chosen = int(block["budget"][0]), np.zeros(len(block), bool)
    for i, size in enumerate(block["size"]):
        if size <= left:
            chosen[i], left = True, left - size
    if not chosen.all():
        rest = block["size"][~chosen]
        if rest.min() < 2 * left and rest.min() - left <= max(block["spare"][0], 0):
            chosen[rest.idxmin()] = True
    block["takes"] = [[*takes, shard] if take else list(takes) for takes, shard, take in zip(block["takes"], block["shard"], chosen)]
    return block[["row", "doc_id", "size", "source_size", "target", "takes"]]


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3, seed: int = 0) -> DataFrame:
    """Decide how often, and where in the mix, each document is taken.

    A document's size is its number of words; null and blank texts have 0. Sources in the order
    of their names' code points, null last, have the ``weights``, repeated in turn, and share
    the size of all documents; no source is taken more than ``most`` times over. ``docs`` needs
    ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns one row per input
    row: row (a hash of doc_id and text), doc_id, size, source_size, target, takes (the shard
    for each time it is taken) and taken (its words over all takes). Documents are taken whole:
    where a source's target is reached, only those that still fit are taken, the longest first, and at last the
    smallest of the others if that comes nearer to the target. A rerun with one ``seed`` agrees. An empty table gives an empty result. One row per
    source passes through the driver.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "source",
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint(eager=True)
    found = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(found))], most)
    words = [int(round(t)) for t in targets]
    plan = [(r["source"], i, size, target, max(1, size // BLOCK_WORDS), word // size if size else 0, word % size if size else 0, int(most * size) - word)
            for i, (r, size, target, word) in enumerate(zip(found, sizes, targets, words))]
    sources = docs.sparkSession.createDataFrame(plan, "name string, s int, source_size long, target double, blocks long, passes long, rest long, spare long")
    placed = (rows.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")
              .withColumn("block", F.pmod(F.xxhash64("row", F.lit(seed)), F.col("blocks"))))

    blocks = placed.groupBy("s", "block").agg(F.sum("size").alias("words"), F.first("passes").alias("passes"), F.first("rest").alias("rest"))
    passes = blocks.withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("passes"))))
    order = Window.partitionBy("s", "pass").orderBy(F.xxhash64("block", "pass", F.lit(seed)), "block")  # small rows: one per block
    ordered = (passes.withColumn("before", F.sum("words").over(order) - F.col("words")).withColumn("place", F.row_number().over(order) - 1)
               .withColumn("budget", F.when(F.col("pass") < F.col("passes"), F.col("words")).otherwise(F.least("words", F.col("rest") - F.col("before"))))
               .where("budget > 0").withColumn("number", F.row_number().over(Window.partitionBy("s").orderBy("pass", "place")).cast("long") - 1)
               .select("s", "block", "pass", "words", "budget", "number").checkpoint(eager=True))
    quotas = {r["s"]: r["n"] for r in ordered.groupBy("s").agg(F.count("*").alias("n")).collect()}
    taken = (ordered.mapInArrow(_shards([quotas.get(i, 0) for i in range(len(plan))], seed), "s int, block long, pass long, words long, budget long, number long, shard long")
             .groupBy("s", "block").agg(F.collect_list(F.when(F.col("budget") == F.col("words"), F.col("shard"))).alias("whole"),
                                        F.max(F.when(F.col("budget") < F.col("words"), F.struct("budget", "shard"))).alias("cut")))
    chosen = placed.join(taken, ["s", "block"], "left")
    none = F.array().cast("array<long>")
    takes = F.when(F.col("size") > 0, F.coalesce("whole", none)).otherwise(none)
    names = ["row", "doc_id", "size", "source_size", "target"]
    # one block of each source at most, and as many documents with words as its words allow
    is_cut = F.col("cut").isNotNull() & (F.col("size") > 0)
    cut = chosen.where(is_cut).select("s", *names, takes.alias("takes"), "cut.*", "spare", F.xxhash64("row", F.lit(seed + 1)).alias("order"))
    every = (chosen.where(~is_cut).select(*names, takes.alias("takes"))
             .unionByName(cut.groupBy("s").applyInPandas(_filled, chosen.select(*names, takes.alias("takes")).schema)))
    return every.withColumn("taken", F.size("takes") * F.col("size"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as :func:`mix_sources` takes it, in shards.

    Keeps the columns of ``docs``, and texts as they are. Rows of one shard lie together, in
    random order. Documents without words have nothing to take.
    """
    plan = mix_sources(docs, **options).where("taken > 0").dropDuplicates(["row"]).select("row", F.explode("takes").alias("shard"))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row")).join(plan, "row")  # other columns can have any name
    shuffled = F.xxhash64("row", F.monotonically_increasing_id())
    return rows.withColumn("order", shuffled).repartition("shard").sortWithinPartitions("shard", "order").select("doc.*")
