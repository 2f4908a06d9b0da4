"""URL rules by a cascade of Bloom filters.

The first filter holds the listed keys. Some keys of the corpus that aren't listed pass it by
chance; the second filter holds those. Listed keys that pass the second by chance are held by
the third, and so on, until a level lets nothing pass wrongly. A key of the corpus is listed
exactly if the first filter that it fails is an even one, so the filters answer for every key
of the corpus without error, and pages are judged where they lie, without a join.

The first filter's error rate falls as the corpus grows, so that about as many other keys
pass it as are listed. All levels together take a few bits per listed key and doubling of the
corpus; they are what is sent to the executors, never keys of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.text import mixed
from feedloom.session import checkpoint_root

_UPPER = "".join(map(chr, range(65, 91)))


class BloomFilter:
    """A set of 64-bit hashes; ``words`` are its bits."""

    def __init__(self, hashes: DataFrame, count: int, rate: float, level: int):
        self.size = 64 * max(1, math.ceil(-count * math.log(rate) / math.log(2) ** 2 / 64))
        self.seeds = mixed(np.arange(1, max(1, round(-math.log2(rate))) + 1, dtype=np.uint64) + np.uint64(level << 32))
        size, seeds = self.size, self.seeds

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch.column(0).to_numpy().view(np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array((mixed(values[:, None] ^ seeds) % np.uint64(size)).ravel().astype(np.int64))], ["bit"])

        words = (hashes.mapInArrow(places, "bit long").groupBy(F.shiftright("bit", 6).alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")))
        self.words = np.zeros(self.size // 64, np.int64)
        for row in words.toLocalIterator():  # the filter itself: its size follows from the count
            self.words[row["word"]] = row["bits"]

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for seed in self.seeds:
            bit = (mixed(hashes.view(np.uint64) ^ seed) % np.uint64(self.size)).astype(np.int64)
            found &= (self.words[bit >> 6] >> (bit & 63) & 1).astype(bool)
        return found


class FilterCascade:
    """Exact membership of ``listed`` hashes among those of a ``universe`` that holds them.

    ``keys`` is the universe's size at most; only the first filter's size depends on it.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame, keys: int):
        self.levels: list[BloomFilter] = []
        inside, outside = listed.distinct().checkpoint(eager=True), universe
        listed, count = inside, inside.count()
        while count:
            level = BloomFilter(inside, count, 0.5 if self.levels else min(0.5, count / (keys + 1)), len(self.levels))
            wrong = outside.where(_udf(level.holds)("hash")).distinct()
            if not self.levels:
                wrong = wrong.join(listed, "hash", "left_anti")  # about as many rows as are listed
            self.levels.append(level)
            inside, outside = wrong.checkpoint(eager=True), inside
            count = inside.count()

    def listed(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash is listed: the number of filters it passes in a row is odd."""
        passed, still = np.zeros(len(hashes), np.int64), np.ones(len(hashes), bool)
        for level in self.levels:
            still[still] = level.holds(hashes[still])
            passed += still
        return passed % 2 == 1


def _udf(test):
    @F.pandas_udf("boolean")
    def run(hashes: pd.Series) -> pd.Series:
        return pd.Series(test(hashes.to_numpy()))

    return run


def _first_listed(rules: FilterCascade, blocked: FilterCascade):
    """Place (from 1) of the first listed key of each row, negative if it blocks; 0 for none."""

    @F.pandas_udf("int")
    def run(keys: pd.Series) -> pd.Series:
        counts = keys.map(len).to_numpy(np.int64)
        hashes = np.concatenate([*keys, np.empty(0, np.int64)]).astype(np.int64)
        row, place = np.repeat(np.arange(len(keys)), counts), np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts) + 1
        hit = np.flatnonzero(rules.listed(hashes))
        hit = hit[np.unique(row[hit], return_index=True)[1]]
        found = np.zeros(len(keys), np.int32)
        found[row[hit]] = np.where(blocked.listed(hashes[hit]), -place[hit], place[hit])
        return pd.Series(found)

    return run


def _keys(host: Column, path: Column, labels: list[int], lengths: list[int]) -> Column:
    """Every key that could be a rule for a URL, longest first; of equal ones, the longer host."""
    parts = F.split(host, r"\.")
    domains = F.transform(F.filter(F.array(*map(F.lit, labels)), lambda n: n <= F.size(parts)), lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."))
    starts = F.transform(F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path)), lambda n: F.substr(path, F.lit(1), n))
    keys = F.flatten(F.transform(domains, lambda domain: F.transform(starts, lambda start: F.concat(domain, start))))
    return F.array_sort(keys, lambda a, b: F.length(b) - F.length(a))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Allow or block each page by the longest rule that fits its URL.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. ``rules`` has ``host``,
    ``path`` and ``verdict`` (allow or block); a rule fits its host and all subdomains, where
    the URL's path starts with the rule's. The host lies between the first ``://`` and the
    next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; the path follows up to ``?``,
    ``#`` or the end. Both are empty for a null URL and one without ``://``. Returns page_id,
    host, path, rule (host and path of the rule; null for none) and verdict (``otherwise`` for
    a page without rule). A rule that is listed both ways blocks. Repeated rows are judged
    alike; empty tables are allowed on both sides.
    """
    checkpoint_root(pages.sparkSession)
    part = lambda pattern: F.coalesce(F.regexp_extract("url", pattern, 1), F.lit(""))
    rows = pages.select("page_id", F.translate(part("://([^/?#]*)"), _UPPER, _UPPER.lower()).alias("host"), part("://[^/?#]*([^?#]*)").alias("path"))
    rules = rules.select("host", "path", "verdict").where("host is not null and path is not null")
    # the numbers of labels and the path lengths that occur among the rules: a few short numbers
    labels, lengths = ([r[0] for r in rules.select(c).distinct().orderBy(F.desc("n")).collect()] for c in (F.size(F.split("host", r"\.")).alias("n"), F.length("path").alias("n")))
    if not labels:
        return rows.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    rows = rows.withColumn("keys", _keys(F.col("host"), F.col("path"), labels, lengths))
    key = F.xxhash64(F.concat("host", "path")).alias("hash")
    universe = rows.select(F.explode("keys").alias("key")).select(F.xxhash64("key").alias("hash"))
    listed = rules.select(key)
    known = FilterCascade(listed, universe, pages.count() * len(labels) * len(lengths))
    blocked = FilterCascade(rules.where("verdict = 'block'").select(key), listed, rules.count())
    found = rows.withColumn("found", _first_listed(known, blocked)(F.transform("keys", lambda k: F.xxhash64(k))))
    return found.select("page_id", "host", "path", F.when(F.col("found") != 0, F.get("keys", F.abs("found") - 1)).alias("rule"),
                        F.when(F.col("found") < 0, "block").when(F.col("found") > 0, "allow").otherwise(otherwise).alias("verdict"))
