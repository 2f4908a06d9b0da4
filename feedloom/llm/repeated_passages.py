"""Removal of passages that repeat across documents, found by difference-cover anchors.

Positions in a text count modulo 31. Only those at the six residues of a difference cover
are anchors: every difference between two residues occurs within the cover, so two equal
runs of 50 words, wherever they start in their texts, hold an anchor at the same place in
both, with 20 words after it inside the run. One hash per anchor finds the runs, at a fifth
of a hash per word. Each shared anchor then extends to the windows around it, whose hashes
tell exactly which windows an earlier document holds too.

An anchor's smallest and largest doc_id say what a document needs it for: one with an earlier
holder looks its windows up, one with a later holder offers them. The first of two documents
only offers and the last only looks up, so most windows travel once. A last anchor stands for
all words of a text: one that an earlier document shares extends to the whole text at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.text import in_slices, window_hashes, word_hashes
from feedloom.session import checkpoint_root

PERIOD = 31
#: A perfect difference set modulo 31.
COVER = (1, 5, 11, 24, 25, 27)
_AT_COVER = np.isin(np.arange(PERIOD), COVER)
#: An anchor's last bits say that an earlier or a later document has it, and that it stands for a whole text.
EARLIER, LATER, WHOLE = 1, 2, 4
_HASH = ~(EARLIER | LATER | WHOLE)


def _anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a text's anchors and the hash of the words that follow each, its last three bits 0."""
    hashes = window_hashes(words, window - PERIOD + 1) if len(words) >= window else np.empty(0, np.uint64)
    at = np.flatnonzero(np.resize(_AT_COVER, len(hashes))) if len(hashes) else np.empty(0, np.intp)
    return at, hashes[at] & np.uint64(_HASH % (1 << 64))


def _distinct_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """A text's different anchors, that of all its words included; none for a text without a window."""
    _, anchors = _anchors(words, window)
    whole = [xxhash.xxh3_64_intdigest(words.tobytes()) & _HASH | WHOLE] if len(words) >= window else []
    return np.concatenate((np.unique(anchors), np.array(whole, np.uint64))).view(np.int64)


def _rows(row_ids, values: list[np.ndarray], *more: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """One output row per element of ``values``, with the id of the row it came from."""
    counts = [len(v) for v in values]
    columns = [pa.array(np.repeat(np.asarray(ids), counts)) for ids in row_ids]
    columns += [pa.array(np.concatenate(v) if v else np.empty(0, np.int64), pa.int64()) for v in (values, *more)]
    return pa.RecordBatch.from_arrays(columns, names)


def _emit_anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [_distinct_anchors(word_hashes(text.as_py()), window) for text in batch.column("words")]
            yield _rows([batch.column("row"), batch.column("doc_id")], found, names=["row", "doc_id", "anchor"])

    return run


def _emit_windows(window: int, use: int):
    """Hashes of the windows around those anchors of each text that have the bit ``use``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found, starts = [], []
            for text, shared in zip(batch.column("words"), batch.column("anchors")):
                words = word_hashes(text.as_py())
                at, anchors = _anchors(words, window)
                shared = shared.values.to_numpy()
                at = at[np.isin(anchors.view(np.int64), shared[shared & use > 0] & _HASH)]
                ends = np.zeros(len(words) + 2, np.int64)
                np.add.at(ends, np.maximum(at - PERIOD + 1, 0), 1)
                np.add.at(ends, at + 1, -1)
                start = np.flatnonzero(np.cumsum(ends)[: max(0, len(words) - window + 1)] > 0)
                starts.append(start)
                found.append(window_hashes(words, window)[start].view(np.int64))
            yield _rows([batch.column("row"), batch.column("doc_id")], found, starts, names=["row", "doc_id", "hash", "start"])

    return run


def _clean(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            counts, removed, kept = [], [], []
            for text, starts in zip(batch.column("words"), batch.column("starts")):
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                if starts.is_valid and not len(starts):  # no starts stand for all
                    words = []
                elif starts.is_valid:
                    covered = np.zeros(len(words) + 1, np.int64)
                    at = starts.values.to_numpy()
                    np.add.at(covered, at, 1)
                    np.add.at(covered, at + window, -1)
                    words = [word for word, cover in zip(words, np.cumsum(covered)) if not cover]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            digests = [hashlib.sha256(text).hexdigest() for text in kept]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string()), pa.array(digests)],
                ["row", "doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    return run


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also occur in a document
    with a smaller doc_id.

    Windows are judged on the texts as given, not on what is left of them. ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: row (a
    hash of doc_id and text that joins back to them), doc_id, n_words, n_removed, kept_text
    (the words left, joined by one space) and kept_sha256. A null text has no words; texts
    with fewer than ``window`` words lose none. Rows of one doc_id never remove each other's
    words. A row without doc_id is not compared. An empty table gives an empty result.
    """
    if window < PERIOD + 1:
        raise ValueError(f"a window needs more than {PERIOD} words")
    checkpoint_root(docs.sparkSession)
    key = F.xxhash64("doc_id", "text").alias("row")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").select(key, "doc_id", F.col("text").cast("binary").alias("words"))
    compared = texts.where("doc_id is not null and words is not null")
    anchors = compared.mapInArrow(_emit_anchors(window), "row long, doc_id long, anchor long")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    use = F.when(F.col("first") < F.col("doc_id"), EARLIER).otherwise(0) + F.when(F.col("last") > F.col("doc_id"), LATER).otherwise(0)
    # the anchors of one row: at most a fifth of its words
    marked = (anchors.join(shared, "anchor").select("row", F.col("anchor").bitwiseOR(use).alias("anchor"))
              .groupBy("row").agg(F.collect_set("anchor").alias("anchors")).checkpoint(eager=True))
    copied = F.exists("anchors", lambda anchor: anchor.bitwiseAND(F.lit(WHOLE | EARLIER)) == WHOLE | EARLIER)
    around = texts.join(marked.where(~copied), "row")
    schema = "row long, doc_id long, hash long, start long"
    first = around.mapInArrow(_emit_windows(window, LATER), schema).groupBy("hash").agg(F.min("doc_id").alias("first"))
    repeated = (around.mapInArrow(_emit_windows(window, EARLIER), schema).join(first, "hash").where("doc_id > first")
                .groupBy("row").agg(F.collect_set("start").alias("starts"))
                .unionByName(marked.where(copied).select("row", F.array().cast("array<long>").alias("starts"))))
    return texts.join(repeated, "row", "left").mapInArrow(
        _clean(window), "row long, doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
