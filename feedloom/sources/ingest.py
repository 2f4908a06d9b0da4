"""Ingest the landing area's gzip CSV files into parquet line tables, one partition per day.

The reports read the same five tables from parquet as from the raw files, but parquet is
read column by column and the ``file_day`` partition column lets day-restricted runs
(:meth:`feedloom.sources.tables.FeedTables.for_days`, incremental reports) skip every other
day's files. Each run replaces only the days it ingests, in all tables at once, so days can be
ingested as they land, re-ingested after a late delivery or a withdrawal, or backfilled in any
order.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.config import DEFAULT_LAYOUT, FeedLayout
from feedloom.functions.paths import day_of
from feedloom.plans.files import has_column
from feedloom.sources.csv_feeds import read_feed_tables
from feedloom.sources.listing import list_landing
from feedloom.sources.store import PartitionStore
from feedloom.sources.tables import FeedTables

LINE_TABLES = ("sends", "engagements", "launch_states", "content_rules")

#: Columns of all line tables together.
LINE_COLUMNS = {
    "source_file": "string", "line_no": "bigint", "feed": "string", "dt": "date", "RIID": "bigint", "CAMPAIGN_ID": "string",
    "LAUNCH_ID": "string", "DYNAMIC_CONTENT_SIGNATURE_ID": "string", "EVENT_CAPTURED_DT": "timestamp_ntz", "LINK_URL": "string",
    "CAMPAIGN_NAME": "string", "LAUNCH_STATUS": "string", "LAUNCH_STARTED_DT": "timestamp_ntz", "SIGNATURE_ID": "string",
    "REGION_NAME": "string", "RULE_NAME": "string",
}


def landed_days(spark: SparkSession, root: str, start: date | None = None, end: date | None = None, layout: FeedLayout = DEFAULT_LAYOUT) -> list[date]:
    """The file days from ``start`` to ``end`` that the landing area has files for."""
    days = list_landing(spark, root).select(day_of(F.col("path"), layout).alias("dt")).distinct()
    return sorted(row["dt"] for row in days.where("dt is not null").collect() if (start or date.min) <= row["dt"] <= (end or date.max))


def ingest_landing(spark: SparkSession, root: str, out: str, days: list | None = None, verify: bool = True,
                   layout: FeedLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Read the files of ``days`` (all days when None) under ``root`` and write
    ``out/<table>.parquet`` partitioned by ``file_day``, replacing those days only.

    All tables change together when the run commits; until then, and after a stop, readers see
    the earlier lines. A day whose files were withdrawn is empty afterwards. An unreadable
    file of the anchor feed fails the run before anything is written.

    Returns one row per ingested file: path, feed, dt, lines and status ('ok', 'empty',
    'missing_column' without a CAMPAIGN_ID column, or 'corrupt'). A line's ``file_day`` is the
    day of its file's key, so it equals the ``dt`` every report derives.
    """
    tables, probe = read_feed_tables(spark, root, layout=layout, days=days, verify=verify, line_numbers=True)
    listing = tables.feed_files.withColumn("status", F.when(F.col("status") == "missing", "empty")
                                           .when((F.col("status") == "ok") & ~has_column(F.col("header"), "CAMPAIGN_ID"), "missing_column").otherwise(F.col("status")))
    # one row per file, parsed there and not on every line; their paths pass through the driver anyway
    file_days = F.broadcast(listing.select(F.col("path").alias("source_file"), day_of(F.col("path"), layout).alias("file_day")))
    frames = {name: getattr(tables, name).join(file_days, "source_file", "left") for name in LINE_TABLES}
    frames["feed_files"] = listing.withColumn("file_day", day_of(F.col("path"), layout))
    stale = None if days is None else {f"file_day={day}" for day in days}
    PartitionStore(spark, out).replace(frames, ["file_day"], lambda part: stale is None or part in stale)
    done = frames["feed_files"].where("file_day is not null").join(probe.select("path", "lines"), "path")
    feed = F.regexp_extract("path", layout.path_regex, 2)
    return done.select("path", feed.alias("feed"), F.col("file_day").alias("dt"), "lines", "status")


def all_lines(t: FeedTables) -> DataFrame:
    """The lines of all feeds in one table; columns that a feed lacks are NULL."""
    tables = [t.tag(table) for table in t.line_tables()]
    rows = [table.select(*[(F.col(c) if c in table.columns else F.lit(None)).cast(kind).alias(c) for c, kind in LINE_COLUMNS.items()]) for table in tables]
    return reduce(DataFrame.unionByName, rows)
