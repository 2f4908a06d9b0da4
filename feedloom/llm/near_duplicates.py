"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its distinct word shingles. Its sketch divides the shingles' hashes
over 160 buckets and keeps, of the smallest hash in each, only the count of leading zeros
and the next ten bits: 16 bits a register. A bucket without a shingle borrows the register
of another bucket, in an order fixed for all documents. Bands of five registers are hashed;
documents that share a band are candidates. A pair with a similarity of 0.8 shares at least
one of the 32 bands with a probability of 0.999997, and more similar pairs more often.

Documents with equal sets are one node from the start. In each band's bucket every node is
first paired with one centre, the node that shares most buckets with others, never with all.
The similarity estimated from the registers, corrected for registers that agree by chance,
drops clearly different pairs; the full sets decide the rest. In most buckets this settles
which nodes belong together.

The other buckets still hold nodes outside their largest component, and each of those may be
similar to any node. Such a bucket's nodes are dealt over blocks of bounded size, and the
outsiders' blocks meet all others. A task compares two blocks at once with array operations:
estimates from the sketches first, then exact counts of shared shingles where an estimate
allows a link. It returns at most one link per node, so what leaves a bucket grows with its
nodes and not with its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.text import in_slices, mixed, window_hashes, word_hashes
from feedloom.operators.graph import contracted, linked_components
from feedloom.session import checkpoint_root

REGISTERS, ROWS, MANTISSA = 160, 5, 10
BANDS = REGISTERS // ROWS
#: A block of nodes weighs about so much: each node its shingles and NODE_WEIGHT.
BLOCK_WEIGHT, NODE_WEIGHT = 1 << 20, 1000
#: The compared part of a block's nodes and shingles has at most so many cells (16 MB).
CELLS = 1 << 22
#: At most so many rows of one or two numbers (16 MB) are broadcast.
FEW_ROWS = 1 << 20

_random = np.random.default_rng(20240229)
#: For each bucket, the order in which it tries others when it is empty, and their ranks.
_TRIES = np.argsort(_random.random((REGISTERS, REGISTERS)), axis=1)
_RANKS = np.argsort(_TRIES, axis=1).astype(np.uint8)
_TRIES = np.ascontiguousarray(_TRIES.T)
_FACTORS = _random.integers(1 << 62, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_BAND = np.arange(BANDS, dtype=np.uint64) << np.uint64(48)
_NO_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())]).empty_table()


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles, A-Z lower-cased.

    A text with fewer than ``size`` words has its whole sequence as one shingle; one without
    words has none.
    """
    words = word_hashes((text or b"").lower())
    shingles = np.sort(window_hashes(words, min(size, len(words)) or 1))
    return shingles[np.diff(shingles, prepend=~shingles[:1]) != 0]


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set that isn't empty: per bucket, leading zeros and mantissa."""
    bucket = ((shingles >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.intp)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))  # the set is sorted, so the least of a bucket comes first
    held = bucket[first]
    fraction, exponent = np.frexp((shingles[first] * np.uint64(REGISTERS)).astype(np.float64) + 1)
    mantissa = np.minimum((fraction * 2 - 1) * (1 << MANTISSA), (1 << MANTISSA) - 1).astype(np.int32)
    sketch = np.full(REGISTERS, -1, np.int32)
    sketch[held] = (np.clip(65 - exponent, 0, 63) << MANTISSA) | mantissa
    own = sketch.copy()
    empty = np.flatnonzero(own < 0)
    if len(held) > 24:
        for tries in _TRIES[:6]:  # most find a bucket soon
            sketch[empty] = own[tries[empty]]
            empty = empty[sketch[empty] < 0]
    if len(empty):
        sketch[empty] = own[held[_RANKS[np.ix_(empty, held)].argmin(axis=1)]]
    return sketch.astype(np.uint16)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of registers."""
    rows = (sketch[: BANDS * ROWS].astype(np.uint64) + np.uint64(1)) * _FACTORS
    return mixed(rows.reshape(BANDS, ROWS).sum(axis=1) ^ _BAND)


def chance_agreement(sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """How often registers of disjoint sets of these sizes agree: a row for each of ``sizes_a``."""
    scale = 2.0 ** -np.arange(0, 64)
    at = [np.exp(-sizes[:, None] / REGISTERS * scale / 2) - np.exp(-sizes[:, None] / REGISTERS * scale) for sizes in (sizes_a, sizes_b)]
    return at[0] @ at[1].T / (1 << MANTISSA)


def estimated_similarity(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """Jaccard similarities of all sketches ``a`` with all ``b``, corrected for agreement by chance."""
    agree = np.zeros((len(a), len(b)), np.uint8)
    for left, right in zip(a.T, np.ascontiguousarray(b.T)):
        agree += left[:, None] == right
    chance = chance_agreement(sizes_a, sizes_b)
    return (agree / REGISTERS - chance) / (1 - chance)


def shared_shingles(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles the sets at ``left`` share with other ones at ``right``, by
    products of matrices that say which set holds which shingle.

    Shingles that only one set holds are left out, so a set's count with itself means nothing.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    holder = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    column = np.cumsum(np.diff(shingles[order], prepend=~shingles[order[:1]]) != 0) - 1
    repeated = np.bincount(column) > 1
    holder, column = holder[repeated[column]], (np.cumsum(repeated) - 1)[column[repeated[column]]]
    counts = np.zeros((len(left), len(right)), np.int64)
    width = max(1, CELLS // len(sets))
    for start in range(0, int(repeated.sum()), width):
        part = slice(*np.searchsorted(column, (start, start + width)))
        held = np.zeros((len(sets), width), np.float32)
        held[holder[part], column[part] - start] = 1
        counts += (held[left] @ held[right].T).astype(np.int64)
    return counts


def _node(shingles: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def _sketched(size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            counts, nodes, bands = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), size)
                counts.append(len(shingles))
                nodes.append(_node(shingles))
                bands.append(band_keys(registers(shingles)).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))], schema=schema)

    return run


def _sets(size: int):
    """Each node's sketch and set; rows that only share the doc_id of a node's text are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [shingle_set(text.as_py(), size) for text in batch.column(1)]
            same = [_node(shingles) == node.as_py() for shingles, node in zip(found, batch.column(0))]
            sets = pa.array([registers(s).tobytes() + s.tobytes() if len(s) else b"" for s in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["node", "shingles"]).filter(pa.array(same, pa.bool_()))

    return run


def _parts(value: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """A node's sketch and set."""
    data = value.as_buffer()
    return np.frombuffer(data, np.uint16, REGISTERS), np.frombuffer(data, np.uint64, offset=2 * REGISTERS)


def _similar(percent: int):
    def linked(left: pa.Scalar, right: pa.Scalar) -> bool:
        (sketch_a, a), (sketch_b, b) = _parts(left), _parts(right)
        if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
            return False
        if estimated_similarity(sketch_a[None], sketch_b[None], np.array([len(a)]), np.array([len(b)]))[0, 0] < 0.0075 * percent:
            return False
        both = np.sort(np.concatenate((a, b)))
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * shared >= percent * (len(both) - shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [linked(a, b) for a, b in zip(batch.column("left"), batch.column("right"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _linked_blocks(percent: int):
    """Links between the nodes of two blocks, or within one, that lie in different components."""
    def run(rows: pa.Table) -> pa.Table:
        sketches, sets = zip(*map(_parts, rows.column("shingles").combine_chunks()))
        sketches, sizes = np.stack(sketches), np.array([len(s) for s in sets])
        node, component, block = (rows.column(name).to_numpy() for name in ("node", "component", "block"))
        left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        if rows.column("i")[0] != rows.column("j")[0] and block.min() == block.max():
            return _NO_LINKS  # the other block got no node
        a, b = sizes[left, None], sizes[right]
        possible = (component[left, None] != component[right]) & (100 * np.minimum(a, b) >= percent * np.maximum(a, b))
        possible &= estimated_similarity(sketches[left], sketches[right], sizes[left], sizes[right]) >= 0.0075 * percent
        rows_left, rows_right = possible.any(axis=1), possible.any(axis=0)
        if not rows_left.any():
            return _NO_LINKS
        left, right, possible = left[rows_left], right[rows_right], possible[rows_left][:, rows_right]
        used, at = np.unique(np.concatenate((left, right)), return_inverse=True)
        shared = shared_shingles([sets[i] for i in used], at[: len(left)], at[len(left) :])
        x, y = np.nonzero(possible & (100 * shared >= percent * (sizes[left, None] + sizes[right] - shared)))
        links = pa.record_batch({"a": node[left[x]], "b": node[right[y]]})
        return pa.Table.from_batches(contracted(iter([links])), _NO_LINKS.schema)

    return run


def _checked(rows: DataFrame) -> DataFrame:
    """Short checkpointed rows, sent to every executor if they are few; else joined by a shuffle."""
    return F.broadcast(rows) if rows.count() <= FEW_ROWS else rows


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough; only sets that are needed move."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.join(_checked(pairs.select(F.col("b").alias("node")).distinct().checkpoint(eager=True)), "node", "left_semi")
    right = right.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return left.join(_checked(pairs), "a").join(right, "b").mapInArrow(_similar(percent), "a long, b long").checkpoint(eager=True)


def _starred(rows: DataFrame) -> DataFrame:
    """Rows (key, node) of keys that several nodes share, with the key's centre: the node that
    meets most others over all keys, as the original of many copies does."""
    shared = rows.join(rows.groupBy("key").agg(F.count("*").alias("nodes")).where("nodes > 1"), "key").checkpoint(eager=True)
    met = shared.join(shared.groupBy("node").agg(F.sum("nodes").alias("met")), "node")
    centres = met.groupBy("key").agg(F.max(F.struct("met", "node")).alias("most")).select("key", F.col("most.node").alias("centre"))
    return shared.select("key", "node").join(centres, "key").checkpoint(eager=True)


def _with_centres(rows: DataFrame) -> DataFrame:
    """Each node with the centres of its keys, as ordered pairs."""
    return rows.where("node <> centre").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))


def _unsettled(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Rows of keys whose nodes still lie in several components, with the key's largest, ``main``."""
    labels = linked_components(links)
    placed = rows.join(labels, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    keys = (placed.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key")
            .agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("components"), F.sum("n").alias("nodes"))
            .where("components > 1 and nodes > 2").select("key", "main"))
    return placed.join(keys, "key").checkpoint(eager=True)


def _compared_in_blocks(left: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different components of the same key, at most one per node and pair of blocks.

    A key whose nodes fit one block is compared in one task. Otherwise its main component and
    its outsiders have blocks of their own, and only blocks of outsiders meet others.
    """
    placed = left.join(nodes.select("node", (F.col("size") + NODE_WEIGHT).alias("weight")), "node").withColumn("outside", F.expr("component <> main"))
    blocks = lambda weight: F.ceil(F.sum(weight) / BLOCK_WEIGHT)
    keys = placed.groupBy("key").agg(blocks(F.col("weight")).alias("all"), blocks(F.when(F.col("outside"), 0).otherwise(F.col("weight"))).alias("inner"),
                                     blocks(F.when(F.col("outside"), F.col("weight")).otherwise(0)).alias("outer"))
    own = lambda count: F.pmod(F.xxhash64("node", "key"), count)
    dealt = placed.join(keys, "key").select(
        "key", "node", "component", F.when(F.col("all") == 1, 0).when(F.col("outside"), F.col("inner") + own(F.col("outer"))).otherwise(own(F.col("inner"))).alias("block"),
        F.when((F.col("all") == 1) | F.col("outside"), 0).otherwise(F.col("inner")).alias("first"),
        F.when(F.col("all") == 1, 0).otherwise(F.col("inner") + F.col("outer") - 1).alias("last"))
    met = dealt.join(sets, "node").withColumn("other", F.explode(F.sequence("first", "last")))
    return (met.select("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "component", "node", "shingles")
            .groupBy("key", "i", "j").applyInArrow(_linked_blocks(percent), "a long, b long").checkpoint(eager=True))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: doc_id, n_shingles (size of its set), component_id (smallest doc_id reachable
    over links, itself included) and kept (doc_id = component_id). A null, empty or blank
    text has an empty set and is linked with nothing. Repeated rows are equal documents. A
    null doc_id never names a component that holds another id, and is kept only when its
    component has no id at all. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sketches = (texts.mapInArrow(_sketched(shingle_words), "doc_id long, n_shingles long, node long, bands array<long>")
                .persist(StorageLevel.DISK_ONLY))
    # equal sets have equal sketches, so any one of a node's bands will do
    nodes = sketches.where("node is not null").groupBy("node").agg(F.first("bands").alias("bands"), F.first("n_shingles").alias("size"))
    rows = _starred(nodes.select("node", F.explode("bands").alias("key")))

    # one text for each node that shares a band; texts are read again rather than kept as sets
    wanted = (sketches.join(_checked(rows.select("node").distinct().checkpoint(eager=True)), "node").groupBy("node")
              .agg(F.min("doc_id").alias("doc_id")).checkpoint(eager=True))
    sets = (texts.join(_checked(wanted), "doc_id").select("node", "text").mapInArrow(_sets(shingle_words), "node long, shingles binary")
            .persist(StorageLevel.DISK_ONLY))
    links = _links(_with_centres(rows).distinct().checkpoint(eager=True), sets, percent)
    left = _unsettled(rows, links)
    labels = linked_components(links.unionByName(_compared_in_blocks(left, nodes, sets, percent))).checkpoint(eager=True)

    named = sketches.select("doc_id", "n_shingles", "node").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    result = (named.join(names, "component", "left")
              .select("doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
              .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))).checkpoint(eager=True))
    sets.unpersist()
    sketches.unpersist()
    return result
