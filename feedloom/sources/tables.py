"""The feed line tables, one row per line of a feed file.

``sends`` holds the lines of ``sent`` files, ``engagements`` those of every event feed,
``launch_states`` and ``content_rules`` the two dimension feeds, and ``feed_files`` the
listing of the landing area. Every line table carries ``source_file``, the key of the file
that held the line; :func:`feedloom.sources.csv_feeds.read_feed_lines` builds the same
tables straight from gzip CSV files.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.config import DEFAULT_LAYOUT, FeedLayout
from feedloom.functions.paths import day_of, file_day_map, tag_by_map
from feedloom.sources.storage import matching
from feedloom.sources.store import PartitionStore

TABLE_NAMES = ("sends", "engagements", "launch_states", "content_rules", "feed_files")


def _if_present(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if matching(spark, path) else None


@dataclass
class FeedTables:
    """The five inputs of the reports, as lazily read DataFrames, and the platform's own record
    of its exports (``export_control``), where there is one.

    A table may be given as a loader (a ``functools.partial`` returning a DataFrame); it is
    opened the first time a report touches it, so a report reading two tables does not
    list and open the other three.
    """

    sends: DataFrame
    engagements: DataFrame
    launch_states: DataFrame
    content_rules: DataFrame
    feed_files: DataFrame
    layout: FeedLayout = DEFAULT_LAYOUT
    day_range: tuple[date, date] | None = None
    days: tuple[date, ...] | None = None
    full_listing: DataFrame | None = field(default=None, repr=False)
    export_control: DataFrame | None = field(default=None, repr=False)
    _file_map: list = field(default_factory=list, repr=False)
    _facts: list = field(default_factory=list, repr=False)

    def __getattribute__(self, name: str):
        value = object.__getattribute__(self, name)
        if isinstance(value, partial):
            value = value()
            object.__setattr__(self, name, value)
        return value

    @classmethod
    def parquet(cls, spark: SparkSession, folder: str, layout: FeedLayout = DEFAULT_LAYOUT) -> "FeedTables":
        """Read ``<folder>/<table>.parquet`` for the tables, each when first used. Of ingested
        tables, the partitions that count now are read."""
        folder = folder.rstrip("/")
        store = PartitionStore(spark, folder)
        if store.exists():
            return cls(layout=layout, **{name: partial(store.read, name) for name in TABLE_NAMES})
        loaders = {name: partial(spark.read.parquet, f"{folder}/{name}.parquet") for name in TABLE_NAMES}
        return cls(layout=layout, export_control=partial(_if_present, spark, f"{folder}/export_control.parquet"), **loaders)

    def between(self, start: date, end: date) -> "FeedTables":
        """The same tables restricted to file days from ``start`` to ``end`` (inclusive).

        Only listed files of those days are considered, and lines are kept by the day of
        their file, so a run over a range equals the union of single-day runs.
        """
        listing = self.feed_files.where(day_of(F.col("path"), self.layout).between(F.lit(start), F.lit(end)))
        return replace(self, feed_files=listing, day_range=(start, end), _file_map=[], _facts=[],
                       full_listing=self.full_listing if self.full_listing is not None else self.feed_files,
                       **self._pruned(F.col("file_day").between(F.lit(start), F.lit(end))))

    def _pruned(self, days: Column) -> dict[str, DataFrame]:
        """Line tables whose ``file_day`` partitions, where ingestion made them, are filtered."""
        tables = {name: getattr(self, name) for name in TABLE_NAMES if name != "feed_files"}
        return {name: t.where(days) if "file_day" in t.columns else t for name, t in tables.items()}

    def for_days(self, days: list[date]) -> "FeedTables":
        """The same tables restricted to the listed files of the given days.

        Ingested tables are pruned to those days' partitions. Other tables are filtered by the
        day of each line's file before anything is grouped or shuffled.
        """
        every = self.full_listing if self.full_listing is not None else self.feed_files
        listing = self.feed_files.where(day_of(F.col("path"), self.layout).isin(list(days)))
        return replace(self, feed_files=listing, days=tuple(days), _file_map=[], _facts=[], full_listing=every,
                       **self._pruned(F.col("file_day").isin(list(days))))

    @property
    def spark(self) -> SparkSession:
        return self.feed_files.sparkSession

    def facts(self):
        """Feeds (from the whole listing), report days (within the day range) and the number
        of listed paths, gathered once in one small action."""
        if not self._facts:
            from feedloom.sources.listing import feed_manifest, listing_facts

            every = self.full_listing if self.full_listing is not None else self.feed_files
            anchors = feed_manifest(self.feed_files, self.layout).where(F.col("feed") == self.layout.anchor)
            self._facts.append(listing_facts(feed_manifest(every, self.layout), self.layout,
                                             anchor_files=anchors, listing=every))
        return self._facts[0]

    def report_days(self) -> DataFrame:
        """Report days as a broadcast local relation (bounded by calendar days)."""
        return F.broadcast(self.facts().report_days_df(self.spark))

    def file_map(self) -> DataFrame:
        """Feed and day of every listed file key, parsed once per file.

        The listing has one row per file (about a dozen per day), not per line; Spark
        broadcasts it when its size allows and joins it by a shuffle otherwise.
        """
        if not self._file_map:
            every = self.full_listing if self.full_listing is not None else self.feed_files
            self._file_map.append(file_day_map(every, self.layout))
        return self._file_map[0]

    def tag(self, df: DataFrame) -> DataFrame:
        """Add ``feed`` and ``dt`` from ``source_file``: a hash lookup in the broadcast file map,
        with the path parsed on the line only for keys missing from the listing."""
        out = tag_by_map(df, self.file_map(), self.layout)
        if self.days is not None:
            out = out.where(F.col("dt").isin(list(self.days)))
        if self.day_range is not None:
            out = out.where(F.col("dt").between(F.lit(self.day_range[0]), F.lit(self.day_range[1])))
        return out

    def line_tables(self) -> list[DataFrame]:
        """The four line tables (listing excluded)."""
        return [self.sends, self.engagements, self.launch_states, self.content_rules]

    def lines(self, *columns: str, tables: list[DataFrame] | None = None) -> DataFrame:
        """Union of line tables projected to ``source_file`` and ``columns``, plus feed and dt.

        A table without one of the columns contributes NULL for it, as a CSV file whose
        header lacks a column does. Projection happens before the union, so each scan
        reads only the columns it needs.
        """
        parts = []
        for t in tables if tables is not None else self.line_tables():
            have = set(t.columns)
            parts.append(t.select(
                "source_file",
                *[F.col(c) if c in have else F.lit(None).cast("string").alias(c) for c in columns],
            ))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return self.tag(out)

    def sent_lines(self, *columns: str) -> DataFrame:
        """Lines of the anchor feed with feed and dt (stray keys left out)."""
        df = self.tag(self.sends.select("source_file", *columns))
        return df.where(F.col("feed") == self.layout.anchor)

    def event_lines(self, *columns: str, feeds: list[str] | None = None) -> DataFrame:
        """Lines of the event feeds with feed and dt; optionally only the given feeds."""
        df = self.tag(self.engagements.select("source_file", *columns))
        df = df.where(F.col("feed").isNotNull())
        if feeds is not None:
            df = df.where(F.col("feed").isin(feeds))
        return df
