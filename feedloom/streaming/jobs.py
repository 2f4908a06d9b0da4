"""Streaming jobs over the feed line tables and the landing listing."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.config import DEFAULT_LAYOUT, FeedLayout
from feedloom.functions.ids import clean, is_present
from feedloom.functions.paths import day_of, feed_of, file_day_map, tag_by_map
from feedloom.plans import engagement
from feedloom.plans import sql_parts as S
from feedloom.plans.quality import DEDUP_EVENTS_SQL, EVENT_COLUMNS
from feedloom.session import checkpoint_root
from feedloom.sources.storage import matching
from feedloom.streaming.io import partition_upsert, run_available, stream_table, table_exists

TS = "EVENT_CAPTURED_DT"
#: Feeds that show that a mailing needs no reminder.
ANSWERS = ("open", "click", "convert", "bounce")
#: The table of mailings is partitioned by a hash of the launch into so many parts.
LAUNCH_PARTS = 64


def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _instant(wall: F.Column) -> F.Column:
    """A zone-less capture time as a TIMESTAMP instant read as UTC, for watermarks, so that
    hour windows follow the wall clock whatever the session time zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), wall))


def _wall(instant: F.Column) -> F.Column:
    """Back from :func:`_instant` to a zone-less time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _listing_map(spark: SparkSession, folder: str, layout: FeedLayout) -> DataFrame | None:
    """File map from the landing listing already in ``folder`` (None when there is none);
    files listed later are parsed per line."""
    try:
        listing = spark.read.parquet(f"{folder.rstrip('/')}/feed_files*.parquet")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return file_day_map(listing, layout)


def _lines(spark: SparkSession, folder: str, tables: list[str], columns: list[str], layout: FeedLayout,
           max_files: int | None = None) -> DataFrame:
    parts = []
    for name in tables:
        s = stream_table(spark, folder, name, max_files)
        parts.append(s.select("source_file", *[F.col(c) if c in s.columns else F.lit(None).cast("string").alias(c)
                                               for c in columns]))
    return tag_by_map(_union(parts), _listing_map(spark, folder, layout), layout)


def campaign_counts(spark: SparkSession, folder: str, out: str, layout: FeedLayout = DEFAULT_LAYOUT,
                    max_files: int | None = None) -> DataFrame:
    """Keep (dt, feed, campaign) line counts current as lines of sends, engagements and
    launch_states stream in; returns the results table after all available lines.

    No line is dropped for arriving late: the stream keeps one state row per (dt, feed,
    campaign), the size of its results table, and each micro-batch upserts the new totals.
    """
    checkpoint_root(spark)
    lines = _lines(spark, folder, ["sends", "engagements", "launch_states"], ["CAMPAIGN_ID"], layout, max_files)
    counted = lines.where(F.col("feed").isNotNull() & ~F.col("feed").isin(list(layout.skipped))
                          & is_present("CAMPAIGN_ID"))
    agg = counted.groupBy("dt", "feed", "CAMPAIGN_ID").agg(F.count(F.lit(1)).alias("lines"))
    run_available(agg.writeStream.outputMode("update").foreachBatch(partition_upsert(f"{out}/table", "dt", ["dt", "feed", "CAMPAIGN_ID"])),
                  f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table").select("dt", "feed", "CAMPAIGN_ID", "lines")


def hourly_feed_counts(spark: SparkSession, folder: str, out: str, late: str | None = None,
                       layout: FeedLayout = DEFAULT_LAYOUT, max_files: int | None = None) -> DataFrame:
    """Per feed and hour of capture time: lines and distinct launches.

    By default no line is ever dropped as late, however long after its capture it arrives
    and in whatever order files are replayed; the stream's state then holds one row per
    (feed, hour, launch), the same size as its results table. With ``late`` (for example
    '7 days') hours further behind the newest capture time seen are closed and their state
    dropped, which bounds the state but drops lines arriving later than that.

    Streaming aggregations cannot count distinct values, so the stream keeps (feed, hour,
    launch) counts and the final figures are summed from that table.
    """
    checkpoint_root(spark)
    lines = _lines(spark, folder, ["sends", "engagements"], ["LAUNCH_ID", TS], layout, max_files)
    ev = lines.where(F.col("feed").isNotNull() & F.col(TS).isNotNull()).withColumn("_t", _instant(F.col(TS)))
    if late is not None:
        ev = ev.withWatermark("_t", late)
    agg = ev.groupBy("feed", F.window("_t", "1 hour").alias("w"), clean("LAUNCH_ID").alias("LAUNCH_ID")).agg(
        F.count(F.lit(1)).alias("lines"))
    start = _wall(F.col("w.start"))
    rows = agg.select("feed", start.alias("window_start"), "LAUNCH_ID", "lines", F.to_date(start).alias("day"))
    run_available(rows.writeStream.outputMode("update").foreachBatch(
        partition_upsert(f"{out}/table", "day", ["feed", "window_start", "LAUNCH_ID"])), f"{out}/checkpoint")
    t = spark.read.parquet(f"{out}/table")
    return t.groupBy("feed", "window_start").agg(F.sum("lines").cast("bigint").alias("lines"),
                                                  F.count("LAUNCH_ID").alias("launches"))


def feed_arrivals(spark: SparkSession, folder: str, out: str, layout: FeedLayout = DEFAULT_LAYOUT,
                  max_files: int | None = None) -> DataFrame:
    """Per feed and day, files, bytes, non-empty files and latest arrival, as listing entries
    stream in. Stray paths are counted under a NULL key and left out of the result."""
    checkpoint_root(spark)
    listing = stream_table(spark, folder, "feed_files", max_files)
    p = F.col("path")
    tagged = listing.select(feed_of(p, layout).alias("feed"), day_of(p, layout).alias("dt"), "size_bytes", "modified_at")
    agg = tagged.groupBy("feed", "dt").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.count(F.when(F.col("size_bytes") > 0, 1)).alias("nonempty_files"), F.max("modified_at").alias("last_arrival"))
    run_available(agg.writeStream.outputMode("update").foreachBatch(partition_upsert(f"{out}/table", "dt", ["feed", "dt"])),
                  f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table").where(F.col("feed").isNotNull()).select(
        "feed", "dt", "files", "bytes", "nonempty_files", "last_arrival")


def stray_paths_skipped(spark: SparkSession, out: str) -> int:
    """Stray listing entries skipped so far by :func:`feed_arrivals`."""
    rows = spark.read.parquet(f"{out}/table").where(F.col("feed").isNull()).agg(F.sum("files")).collect()
    return int(rows[0][0] or 0)


def suppression_upsert(spark: SparkSession, folder: str, out: str, layout: FeedLayout = DEFAULT_LAYOUT,
                       max_files: int | None = None) -> DataFrame:
    """Keep the bounce suppression list current as bounce lines stream in.

    The table is kept per recipient and file day, with absolute totals from the stream's
    state (one row per bouncing recipient and day), so arrival order, batch boundaries and
    replays do not change it.
    """
    checkpoint_root(spark)
    ev = _lines(spark, folder, ["engagements"], ["RIID", TS], layout, max_files).where(F.col("feed") == "bounce")
    agg = ev.groupBy("RIID", "dt").agg(F.count(F.lit(1)).alias("bounces"), F.min(TS).alias("first_bounce_at"),
                                       F.max(TS).alias("last_bounce_at"))
    run_available(agg.writeStream.outputMode("update").foreachBatch(partition_upsert(f"{out}/table", "dt", ["RIID", "dt"])),
                  f"{out}/checkpoint")
    table = spark.read.parquet(f"{out}/table") if table_exists(spark, f"{out}/table") else spark.createDataFrame([], agg.schema)
    return engagement.suppression_list(table)


def _batches(spark: SparkSession, table: str) -> dict[int, str]:
    """The folder of each micro-batch whose rows are complete in an append-only table."""
    done = [re.search(r"/batch=(\d+)/run=(\w+)/_SUCCESS$", path) for path in matching(spark, f"{table}/batch=*/run=*/_SUCCESS")]
    return {int(found[1]): f"{table}/batch={found[1]}/run={found[2]}" for found in done}


def event_dedup(spark: SparkSession, folder: str, out: str, within: str = "6 days",
                layout: FeedLayout = DEFAULT_LAYOUT, max_files: int | None = None) -> DataFrame:
    """Pass each distinct send or event line on once, to an append-only parquet table.

    Copies are equal in feed and every event column (NULL equal to NULL). A micro-batch is
    compared with the events that were passed on ``within`` this time before it arrived, so
    copies arriving up to that far apart are dropped, while a first copy is never dropped as
    late however old its capture time. Each micro-batch has a folder that counts once it is
    complete, so a restart emits nothing twice. No state is kept besides the table.
    """
    checkpoint_root(spark)
    table, columns = f"{out}/table", ["feed", *EVENT_COLUMNS]
    lines = _lines(spark, folder, ["sends", "engagements"], EVENT_COLUMNS, layout, max_files)
    arriving = (lines.where(F.col("feed").isNotNull()).withColumn("RIID", F.col("RIID").cast("bigint"))
                .select(*columns, F.current_timestamp().alias("arrived")))

    def append(batch: DataFrame, number: int) -> None:
        session, done = batch.sparkSession, _batches(batch.sparkSession, table)
        first = None if number in done else batch.select("arrived").first()
        if first is None:
            return
        rows = batch.withColumn("known", F.lit(False))
        if done:
            recent = F.col("arrived") >= F.lit(first["arrived"]) - F.expr(f"INTERVAL {within}")
            rows = rows.unionByName(session.read.parquet(*done.values()).where(recent).withColumn("known", F.lit(True)))
        new = rows.groupBy(*columns).agg(F.max("arrived").alias("arrived"), F.max("known").alias("known")).where("not known")
        new.drop("known").write.parquet(f"{table}/batch={number}/run={uuid.uuid4().hex}")

    run_available(arriving.writeStream.foreachBatch(append), f"{out}/checkpoint")
    done = _batches(spark, table)
    return spark.read.parquet(*done.values()).select(*columns) if done else spark.createDataFrame([], arriving.schema).select(*columns)


def followup_audience(spark: SparkSession, folder: str, out: str, layout: FeedLayout = DEFAULT_LAYOUT,
                      max_files: int | None = None) -> DataFrame:
    """Keep every mailing (a recipient and launch) with whether it was answered, as lines
    stream in; returns :func:`unanswered_mailings` after all available lines.

    No line is dropped for arriving late, so the state has one row per mailing, like the table.
    A micro-batch rewrites only the parts of the table that hold the launches it mentions.
    Lines without a launch count for the stream's time alone, under a NULL key.
    """
    checkpoint_root(spark)
    lines = _lines(spark, folder, ["sends", "engagements"], ["RIID", "LAUNCH_ID", TS], layout, max_files)
    launch, feed = clean("LAUNCH_ID"), F.col("feed")
    keyed = lines.select(F.when(launch.isNotNull(), F.col("RIID").cast("bigint")).alias("RIID"), launch.alias("LAUNCH_ID"), TS,
                         (feed == layout.anchor).alias("sent"), F.coalesce(feed.isin(list(ANSWERS)), F.lit(False)).alias("answer"))
    agg = keyed.groupBy("RIID", "LAUNCH_ID").agg(F.min(F.when(F.col("sent"), F.col(TS))).alias("sent_at"), F.max("answer").alias("answered"),
                                                 F.max(TS).alias("latest"))
    rows = agg.withColumn("part", F.coalesce(F.crc32("LAUNCH_ID") % LAUNCH_PARTS, F.lit(-1)).cast("int"))
    run_available(rows.writeStream.outputMode("update").foreachBatch(partition_upsert(f"{out}/table", "part", ["RIID", "LAUNCH_ID"])),
                  f"{out}/checkpoint")
    return unanswered_mailings(spark, out)


def unanswered_mailings(spark: SparkSession, out: str, hours: int = 48) -> DataFrame:
    """The recipients to remind, as of the newest capture time that the stream has seen.

    Reads the table that :func:`followup_audience` keeps under ``out``, so it can be called
    between any two micro-batches: a mailing is listed once ``hours`` have passed since it was
    first sent, and leaves the list when an answer arrives, however late.
    """
    if not table_exists(spark, f"{out}/table"):
        return spark.createDataFrame([], "RIID bigint, LAUNCH_ID string, sent_at timestamp_ntz")
    mailings = spark.read.parquet(f"{out}/table")
    now = mailings.agg(F.max("latest")).first()[0]
    due = F.col("sent_at") + F.expr(f"INTERVAL {int(hours)} HOURS") <= F.lit(now).cast("timestamp_ntz")
    return mailings.where(F.col("LAUNCH_ID").isNotNull() & ~F.col("answered") & due).select("RIID", "LAUNCH_ID", "sent_at")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# What each stream's results table holds once every line has arrived, as a batch query.

STREAMING_CAMPAIGN_COUNTS_SQL = f"""WITH {S.lines_cte('l', ['CAMPAIGN_ID'], tables=('sends', 'engagements', 'launch_states'))}
SELECT dt, feed, CAMPAIGN_ID, count(*) AS lines FROM l
WHERE feed IS NOT NULL AND feed NOT IN ('customer', 'program', 'program_state') AND {S.present('CAMPAIGN_ID')} GROUP BY ALL"""

STREAMING_HOURLY_FEED_COUNTS_SQL = f"""WITH {S.lines_cte('l', ['LAUNCH_ID', TS], tables=('sends', 'engagements'))}
SELECT feed, date_trunc('hour', {TS}) AS window_start, count(*) AS lines, count(DISTINCT {S.clean('LAUNCH_ID')}) AS launches
FROM l WHERE feed IS NOT NULL AND {TS} IS NOT NULL GROUP BY ALL"""

STREAMING_FEED_ARRIVALS_SQL = f"""WITH {S.MANIFEST_CTE}
SELECT feed, dt, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes, count(*) FILTER (WHERE size_bytes > 0) AS nonempty_files,
  max(modified_at) AS last_arrival FROM manifest GROUP BY ALL"""

STREAMING_SUPPRESSION_UPSERT_SQL = engagement.BOUNCE_SUPPRESSION_LIST_SQL

STREAMING_EVENT_DEDUP_SQL = f"""SELECT feed, {", ".join(EVENT_COLUMNS)} FROM ({DEDUP_EVENTS_SQL})"""

STREAMING_FOLLOWUP_AUDIENCE_SQL = f"""WITH {S.lines_cte('l', ['RIID', 'LAUNCH_ID', TS], tables=('sends', 'engagements'))},
m AS (SELECT RIID, LAUNCH_ID, min({TS}) FILTER (WHERE feed = 'sent') AS sent_at, count(*) FILTER (WHERE feed IN {ANSWERS}) AS answers
  FROM l WHERE {S.present('LAUNCH_ID')} GROUP BY ALL)
SELECT RIID, LAUNCH_ID, sent_at FROM m WHERE answers = 0 AND sent_at + INTERVAL 48 HOURS <= (SELECT max({TS}) FROM l)"""
