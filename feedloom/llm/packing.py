"""Packing of documents into sequences of fixed length by the best-two-fit rule.

A sequence is filled greedily with the longest piece that fits, until none does. If room is
left, its smallest piece is replaced by the two unpacked pieces that fill the wider gap best,
when they fill it better. Only lengths matter, so a sequence costs a few operations on the
set of lengths still there, whatever the number of pieces.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.tokens import token_ids

#: Documents whose pieces are packed together in one task.
DOCUMENTS_TOGETHER = 50_000


class _Lengths:
    """How many pieces of each length are left, with a bit per length that has any."""

    def __init__(self, lengths: np.ndarray, room: int):
        self.room, self.counts = room, np.bincount(lengths, minlength=room + 1).tolist()
        self.there = sum(1 << n for n, count in enumerate(self.counts) if count)
        self.mirror = sum(1 << (room - n) for n, count in enumerate(self.counts) if count)

    def change(self, length: int, by: int) -> None:
        self.counts[length] += by
        if self.counts[length] == max(by, 0):  # the first that came, or the last that went
            self.there ^= 1 << length
            self.mirror ^= 1 << (self.room - length)

    def longest(self, gap: int) -> int:
        """The longest length left that fits a gap; 0 for none."""
        return max((self.there & ((1 << (gap + 1)) - 1)).bit_length() - 1, 0)

    def two(self, least: int, most: int) -> tuple[int, int] | None:
        """Two lengths left with the highest sum from ``least`` to ``most``."""
        for total in range(most, least - 1, -1):
            pairs = self.there & (self.mirror >> (self.room - total))
            while pairs:
                a = pairs.bit_length() - 1
                if 2 * a < total:
                    break
                if 2 * a > total or self.counts[a] > 1:
                    return a, total - a
                pairs ^= 1 << a
        return None


def best_two_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's bin and its place there, for lengths from 1 to ``room``."""
    left = _Lengths(lengths, room)
    filled: list[int] = []
    bins: list[int] = []
    number = 0
    while left.there:
        held, gap = [], room
        while gap and (length := left.longest(gap)):
            left.change(length, -1)
            held.append(length)
            gap -= length
        if gap and left.there and (better := left.two(held[-1] + 1, held[-1] + gap)):
            left.change(held.pop(), 1)
            for length in better:
                left.change(length, -1)
            held.extend(better)
        filled += held
        bins += [number] * len(held)
        number += 1
    filled_, bins_ = np.array(filled, np.int64), np.array(bins, np.int64)
    starts = np.cumsum(filled_) - filled_
    first = np.flatnonzero(np.diff(bins_, prepend=-1))
    offsets = starts - starts[first][bins_]
    # pieces of one length are alike: the n-th of them takes the n-th place made for it
    piece, place = np.argsort(lengths, kind="stable"), np.argsort(filled_, kind="stable")
    found = np.empty((2, len(lengths)), np.int64)
    found[:, piece] = bins_[place], offsets[place]
    return found[0], found[1]


def _cut(tokenizer: str, end: int, room: int):
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, last = token_ids(tokenizer), struct.pack("<I", end)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = memoryview(encoder.encode(text.as_py()) + last)
                total = len(ids) // 4
                cuts = [0, *range(total % room or room, total, room), total]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5, names)

    return run


def _packed(room: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        bins, offsets = best_two_fit(table["length"].to_numpy(), room)
        sequences = bins + (TaskContext.get().partitionId() << 40)
        yield from table.append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(offsets)).to_batches(10_000)

    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, room: int = 1024) -> DataFrame:
    """Pack all documents into sequences of at most ``room`` token ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document is the ids of
    its whole text and ``end_id``, so a null or empty text has one id. Only documents longer
    than ``room`` are cut, into a first piece of what is left over and full pieces. Returns
    one row per piece: doc_id, piece (from 0), start, length, ids_crc32, sequence_id and
    offset. Repeated rows and rows without doc_id are packed like others. An empty table gives
    an empty result.
    """
    pieces = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
              .mapInArrow(_cut(tokenizer, end_id, room), "doc_id long, piece long, start long, length long, ids_crc32 long"))
    together = pieces.repartition(docs.count() // DOCUMENTS_TOGETHER + 1, F.xxhash64("doc_id", "piece"))
    return together.mapInArrow(
        _packed(room), "doc_id long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long"
    ).withColumn("piece", F.col("piece").cast("int"))
