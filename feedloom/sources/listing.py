"""The landing listing: which feed files exist, for which feed and day.

The listing is one row per object (``path``, ``size_bytes``, ``modified_at`` and the
file's first line, ``header``). It grows with the number of files, not with lines, so the
few facts that shape a plan (the feed names and the report days) are gathered from it in
one small action.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.config import DEFAULT_LAYOUT, FeedLayout
from feedloom.functions.paths import day_of, feed_of, file_name_of, folder_of, is_valid_path

log = logging.getLogger(__name__)


def feed_manifest(listing: DataFrame, layout: FeedLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Valid feed files with feed, day, folder and file name; stray keys left out."""
    p = F.col("path")
    return listing.where(is_valid_path(p, layout)).select(
        "path",
        feed_of(p, layout).alias("feed"),
        day_of(p, layout).alias("dt"),
        folder_of(p).alias("folder"),
        file_name_of(p).alias("source_name"),
        "size_bytes",
        *[c for c in ("modified_at", "header") if c in listing.columns],
    )


def stray_paths(listing: DataFrame, layout: FeedLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Objects that do not fit the layout: folder markers, bad dates, odd folder names."""
    return listing.where(~is_valid_path(F.col("path"), layout)).select("path", "size_bytes", "modified_at")


def log_stray_count(listing: DataFrame, layout: FeedLayout = DEFAULT_LAYOUT) -> int:
    """Count and log the keys left out of the manifest."""
    n = stray_paths(listing, layout).count()
    log.warning("%d listed paths do not fit the feed layout and are left out", n)
    return n


def list_landing(spark: SparkSession, root: str, glob: str = "*.csv.gz", prefix: str | None = None) -> DataFrame:
    """List feed files under a root on any Hadoop file system, as a listing DataFrame.

    Only file metadata is read (``binaryFile`` prunes the content column). ``path`` is the
    key relative to the root's parent, so that it starts with the bucket folder. With
    ``prefix`` (a folder below the root) only that part of the tree is listed. The header
    is filled in later by :func:`feedloom.sources.csv_feeds.probe_files`.
    """
    base = root.rstrip("/")
    parent = base.rsplit("/", 1)[0] + "/"
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
          .option("pathGlobFilter", glob).load(prefix or base)
          .select("path", "length", "modificationTime"))
    key = F.regexp_replace(F.col("path"), "^file:(//)?", "")
    parent_plain = parent.replace("file://", "").replace("file:", "")
    return df.select(
        F.when(key.startswith(parent_plain), key.substr(len(parent_plain) + 1, 1 << 20)).otherwise(key).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("path").alias("uri"),
    )


@dataclass
class ListingFacts:
    """Plan-shaping facts of a listing: the feeds present, the report days and its size."""

    feeds: list[str]
    report_days: list[date]
    paths: int = 0

    def report_days_df(self, spark: SparkSession) -> DataFrame:
        """The report days as a one-column local DataFrame (one row per calendar day)."""
        return spark.createDataFrame([(d,) for d in self.report_days], "dt date")


def listing_facts(manifest: DataFrame, layout: FeedLayout = DEFAULT_LAYOUT,
                  anchor_files: DataFrame | None = None, listing: DataFrame | None = None) -> ListingFacts:
    """Feeds present, report days (days with a non-empty anchor file) and, when ``listing``
    is given, its number of paths, in one action.

    ``anchor_files`` narrows the anchor files that make a day (for first-file runs).
    The result has one row per feed, so it stays small however many files there are.
    """
    anchors = (anchor_files if anchor_files is not None else manifest.where(F.col("feed") == layout.anchor))
    days = anchors.where(F.col("size_bytes") > 0).select(F.lit(layout.anchor).alias("feed"), "dt",
                                                         F.lit(0).alias("n"))
    parts = manifest.select("feed", F.lit(None).cast("date").alias("dt"), F.lit(0).alias("n")).unionByName(days)
    if listing is not None:
        parts = parts.unionByName(listing.select(F.lit(None).cast("string").alias("feed"),
                                                 F.lit(None).cast("date").alias("dt"), F.lit(1).alias("n")))
    rows = (parts.groupBy("feed")
            .agg(F.array_sort(F.collect_set("dt")).alias("days"), F.sum("n").alias("n"))
            .collect())
    feeds = sorted(r["feed"] for r in rows if r["feed"] is not None)
    report_days = next((list(r["days"]) for r in rows if r["feed"] == layout.anchor), [])
    paths = sum(int(r["n"] or 0) for r in rows)
    return ListingFacts(feeds=feeds, report_days=report_days, paths=paths)
