"""Token counts of whole texts by byte-pair merging in arrays.

The pieces that a byte-level pre-tokenizer cuts are merged together, not one after the
other. All new pieces of a batch lie behind each other in one array of symbols. In each round
every piece finds the pair of neighbours that was learned first and merges it wherever it
occurs; pieces without a known pair are done. The symbols left are a piece's tokens. Words
and pieces keep their counts, so each is merged once per worker.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.tokens import BYTE_LEVEL, VISIBLE, WIDE_SPACE, WORDS

#: Rank of a pair that no merge knows.
_NONE = np.iinfo(np.int64).max


class PairMerges:
    """The merges of a byte-level tokenizer as arrays that many pieces are looked up in at once."""

    def __init__(self, merges: list, vocabulary: dict[str, int]):
        pairs = [tuple(merge.split(" ")) if isinstance(merge, str) else tuple(merge) for merge in merges]
        left, right, made = (np.array([vocabulary[text] for text in texts], np.int64) for texts in (*zip(*pairs), [a + b for a, b in pairs]))
        self.width = max(vocabulary.values()) + 1
        keys = left * self.width + right
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order, made
        self.bytes = np.array([vocabulary[chr(VISIBLE.get(byte, byte))] for byte in range(256)], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NONE)

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """How many tokens each piece, none of them empty, has."""
        counts = np.array([len(piece) for piece in pieces], np.int64)
        symbols = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), counts)
        ranks = np.full(len(symbols), _NONE)  # of each symbol with its right neighbour
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inside] = self._rank(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(owner))
            first = np.minimum.reduceat(ranks, starts)
            going = first < _NONE
            if not going.all():  # the others are done
                counts[owner[starts[~going]]] = sizes[~going]
                keep = np.repeat(going, sizes)
                symbols, owner, ranks, first, sizes = symbols[keep], owner[keep], ranks[keep], first[going], sizes[going]
                if not len(symbols):
                    break
            hit = ranks == np.repeat(first, sizes)
            # in a run of equal symbols, every other pair is merged
            at = np.flatnonzero(hit)
            runs = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(runs, append=len(at)))) % 2 == 0]
            symbols[at] = self.made[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))  # where the merged symbols are without those that they took in
            symbols, owner = symbols[keep], owner[keep]
            ranks = ranks[keep]
            changed = np.unique(np.concatenate((at, at[at > 0] - 1)))
            inner = changed[changed < len(symbols) - 1]
            ranks[changed] = _NONE
            inner = inner[owner[inner] == owner[inner + 1]]
            ranks[inner] = self._rank(symbols[inner], symbols[inner + 1])
        return counts


class TokenCounts(dict):
    """Counts the tokens of texts; at most about ``limit`` words and pieces keep their counts."""

    def __init__(self, path: str, limit: int = 1 << 20):
        with open(path, encoding="utf-8") as file:
            plan = json.load(file)
        steps, model = plan["pre_tokenizer"] or {}, plan["model"]
        if (steps.get("type"), steps.get("add_prefix_space"), steps.get("use_regex", True), plan["normalizer"], model["type"]) != ("ByteLevel", False, True, None, "BPE"):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self.merges, self.limit, self.pieces = PairMerges(model["merges"], model["vocab"]), limit, {}
        added = [re.escape(token["content"].encode()) for token in plan["added_tokens"]]
        self.added = re.compile(b"|".join(added)) if added else None
        self.wide, self.words, self.split = re.compile(WIDE_SPACE).search, re.compile(WORDS).findall, regex.compile(BYTE_LEVEL).findall

    def _learn(self, words: set[bytes]) -> None:
        cut = [(word, [piece.encode() for piece in self.split(word.decode())]) for word in words]
        new = list({piece for _, pieces in cut for piece in pieces} - self.pieces.keys())
        self.pieces.update(zip(new, self.merges.count(new).tolist()) if new else ())
        self.update((word, sum(map(self.pieces.__getitem__, pieces))) for word, pieces in cut)

    def count(self, texts: list[bytes]) -> list[int]:
        """The number of tokens of each text. An added token, such as an end marker, counts as one."""
        if len(self) + len(self.pieces) > self.limit:
            self.clear()
            self.pieces.clear()
        counts, parts = [], []
        for text in texts:
            between = self.added.split(text) if self.added else [text]
            counts.append(len(between) - 1)
            # white space beyond ASCII can join with that of the next word, so such a text is one word
            parts.append([word for part in between for word in ([part] if self.wide(part) else self.words(part))])
        self._learn({word for words in parts for word in words} - self.keys())
        return [count + sum(map(self.__getitem__, words)) for count, words in zip(counts, parts)]


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounts:
    """The counter of a tokenizer file, which a Python worker keeps for later tasks."""
    return TokenCounts(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, together: int = 1 << 22) -> DataFrame:
    """Count the tokens of whole texts as the tokenizer's own library does.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the
    file of a byte-level BPE tokenizer. Returns one row per input row: doc_id, n_bytes (in
    UTF-8), n_tokens and over_limit (more than ``limit`` tokens). No tokens are added, and
    nothing is cut. A null or empty text has none. Texts are merged together until they hold
    about ``together`` bytes; a longer one is merged alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            texts = [text or b"" for text in batch.column("text").to_pylist()]
            sizes = np.array([len(text) for text in texts], np.int64)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // together)) + 1
            tokens = [n for start, end in zip([0, *cuts], [*cuts, len(texts)]) for n in counter.count(texts[start:end])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
