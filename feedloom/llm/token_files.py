"""Token ids in seekable zstandard files.

A file holds one independent zstandard frame per document: its ids as little-endian unsigned
32-bit integers. Behind them, a skippable frame lists the documents' ids, and the seek table
of the zstandard seekable format ends the file: each frame's sizes and the low half of the
XXH64 of its content. A reader needs the table and the frames it asks for, nothing else;
other zstandard tools can decompress the whole file.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.tokens import token_ids
from feedloom.session import task_slots
from feedloom.sources.storage import NewFile, matching, open_store, qualified

SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
#: With the flag for checksums set.
_FOOTER = "<IBI"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


class TokenFile:
    """Random access to one file."""

    def __init__(self, address: str):
        store, path = open_store(address)
        self.stream = store.open_input_file(path)
        end = self.stream.size()
        count, flags, magic = struct.unpack(_FOOTER, self.stream.read_at(struct.calcsize(_FOOTER), end - struct.calcsize(_FOOTER)))
        if magic != SEEKABLE or flags != 0x80:
            raise ValueError(f"{address} has no seek table with checksums")
        table = end - struct.calcsize(_FOOTER) - count * _ENTRY.itemsize
        entries = np.frombuffer(self.stream.read_at(count * _ENTRY.itemsize, table), _ENTRY)
        self.frames, names = entries[:-1], entries[-1]
        self.offsets = np.concatenate(([0], np.cumsum(self.frames["stored"], dtype=np.int64)))
        listed = self.stream.read_at(int(names["stored"]) - 8, int(self.offsets[-1]) + 8)
        with pa.ipc.open_stream(listed) as reader:
            self.doc_ids = reader.read_all()["doc_id"]
        self.lengths = self.frames["size"].astype(np.int64) // 4
        self.unpack = zstandard.ZstdDecompressor().decompress

    def __enter__(self):
        return self

    def __exit__(self, *_):
        self.stream.close()

    def ids(self, i: int) -> np.ndarray:
        """The token ids of the file's i-th document, checked against their checksum."""
        frame = self.frames[i]
        content = self.unpack(self.stream.read_at(int(frame["stored"]), int(self.offsets[i])))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != frame["checksum"]:
            raise ValueError(f"frame {i} is damaged")
        return np.frombuffer(content, "<u4")


def _write(folder: str, tokenizer: str, end: int, level: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        address = f"{folder}/part-{TaskContext.get().partitionId():06d}.tokens.zst"
        encoder, pack, last = token_ids(tokenizer), zstandard.ZstdCompressor(level=level).compress, struct.pack("<I", end)
        entries, names = [], []
        with NewFile(address) as out:
            for batch in batches:
                names.append(batch.select(["doc_id"]))
                for text in batch.column("text"):
                    content = encoder.encode(text.as_py()) + last
                    frame = pack(content)
                    out.write(frame)
                    entries.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, pa.schema([("doc_id", pa.int64())])) as writer:
                for name in names:
                    writer.write_batch(name)
            listed = sink.getvalue().to_pybytes()
            out.write(struct.pack("<II", SKIPPABLE, len(listed)) + listed)
            entries.append((len(listed) + 8, 0, 0))
            table = np.array(entries, _ENTRY).tobytes() + struct.pack(_FOOTER, len(entries), 0x80, SEEKABLE)
            out.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)
        yield pa.RecordBatch.from_arrays([pa.array([address]), pa.array([len(entries) - 1], pa.int64())], ["path", "documents"])

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, level: int = 3) -> int:
    """Encode whole texts and write their ids in ascending doc_id order; returns the files' number.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each document ends with
    ``end_id``, so a null or empty text has that id alone. Rows without doc_id come first;
    rows of one doc_id follow each other in an order fixed by their texts. ``folder`` must be
    new and in a store that all executors share. An empty table gives at most one file,
    without documents.
    """
    folder = qualified(docs.sparkSession, folder)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    # rows of one doc_id meet in one part, so only there their texts settle the order
    parts = rows.repartitionByRange(4 * task_slots(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    written = parts.select("doc_id", "text").mapInArrow(_write(folder, tokenizer, end_id, level), "path string, documents long")
    return written.count()


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            with TokenFile(path) as file:
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([int(file.lengths.sum())], pa.int64())], ["path", "tokens"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
            with TokenFile(path) as file:
                sums = [zlib.crc32(file.ids(i)) for i in range(len(file.frames))]
                starts = before + np.concatenate(([0], np.cumsum(file.lengths)))[:-1]
                yield pa.RecordBatch.from_arrays([file.doc_ids.combine_chunks() if len(sums) else pa.array([], pa.int64()), pa.array(starts, pa.int64()),
                                                  pa.array(file.lengths, pa.int64()), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """What the files of a folder hold, per document: doc_id, start (ids of all documents
    before it), n_tokens and ids_crc32 (of its ids as little-endian unsigned 32-bit integers)."""
    if not matching(spark, f"{folder}/*.tokens.zst"):  # an empty table may leave no file
        return spark.createDataFrame([], _DOCUMENTS)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens.zst").load(qualified(spark, folder)).select("path")
    sized = files.repartition(task_slots(spark)).mapInArrow(_lengths, "path string, tokens long")
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))  # one row per file
    placed = sized.select("path", before.alias("before"))
    return placed.repartition(4 * task_slots(spark)).mapInArrow(_documents, _DOCUMENTS)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
