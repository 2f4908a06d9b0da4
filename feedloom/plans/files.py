"""Reports on the landing listing and on feed files: manifest, catalog, status, summaries."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.ids import is_present, strict_integer
from feedloom.functions.paths import day_of, feed_of
from feedloom.plans import sql_parts as S
from feedloom.sources.listing import feed_manifest, stray_paths
from feedloom.sources.storage import qualified
from feedloom.sources.tables import FeedTables


def lines_per_file(t: FeedTables) -> DataFrame:
    """Number of lines per source file over all line tables (a tiny aggregate)."""
    parts = [x.select("source_file") for x in t.line_tables()]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("lines"))


def manifest_report(t: FeedTables) -> DataFrame:
    return feed_manifest(t.feed_files, t.layout).select("path", "feed", "dt", "folder", "source_name", "size_bytes")


def stray_path_report(t: FeedTables) -> DataFrame:
    return stray_paths(t.feed_files, t.layout)


def anchor_days(t: FeedTables) -> DataFrame:
    """Report days: days with a non-empty sent file, with counts of non-empty and empty files."""
    m = feed_manifest(t.feed_files, t.layout).where(F.col("feed") == t.layout.anchor)
    return (m.groupBy("dt").agg(F.count(F.when(F.col("size_bytes") > 0, 1)).alias("files"),
                                F.count(F.when(F.col("size_bytes") == 0, 1)).alias("empty_files"))
            .where(F.col("files") > 0))


def feed_catalog(t: FeedTables) -> DataFrame:
    """Feeds present in the listing with their role, span of days and number of files."""
    lay = t.layout
    role = (F.when(F.col("feed") == lay.anchor, "anchor")
            .when(F.col("feed") == lay.launch_dimension, "launch_dimension")
            .when(F.col("feed") == lay.content_dimension, "content_dimension")
            .when(F.col("feed").isin(list(lay.skipped)), "skipped")
            .otherwise("event"))
    m = feed_manifest(t.feed_files, lay)
    return m.groupBy("feed").agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
                                 F.count(F.lit(1)).alias("files"), F.count_distinct("dt").alias("days")
                                 ).select("feed", role.alias("role"), "first_dt", "last_dt", "files", "days")


def has_column(header: F.Column, name: str) -> F.Column:
    """Whether a header line names the column exactly; a missing header names none."""
    return F.coalesce(F.array_contains(F.split(header, ","), name), F.lit(False))


def feed_day_status(t: FeedTables, key: str = "CAMPAIGN_ID", probe: DataFrame | None = None) -> DataFrame:
    """Per report day and reported feed: ok, missing, missing_column, empty or corrupt,
    with files and lines.

    Whether a file is readable comes from the file probe of
    :func:`feedloom.sources.csv_feeds.read_feed_tables`, from the status that ingestion keeps in
    the listing, or else from the platform's export record; files that none of them names
    count as readable. One unreadable file makes its feed-day corrupt, whatever else landed.
    """
    lay = t.layout
    m = feed_manifest(t.feed_files, lay)
    facts = t.facts()
    feeds = [f for f in facts.feeds if lay.role(f) != "skipped"]
    grid = t.spark.createDataFrame([(d, f) for d in facts.report_days for f in feeds], "dt date, feed string")
    per_file = m.join(lines_per_file(t), "path", "left").withColumn("lines", F.coalesce("lines", F.lit(0)))
    if probe is None and "status" in t.feed_files.columns:
        probe = t.feed_files
    bad = None
    if probe is not None:
        bad = probe.select("path", (F.col("status") == "corrupt").alias("_bad"))
    elif t.export_control is not None:
        bad = t.export_control.select("path", (~F.col("readable")).alias("_bad"))
    if bad is not None:
        per_file = per_file.join(bad, "path", "left")
    else:
        per_file = per_file.withColumn("_bad", F.lit(False))
    nonempty = F.col("size_bytes") > 0
    with_key = nonempty & has_column(F.col("header"), key)
    stats = per_file.groupBy("dt", "feed").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(nonempty, 1)).alias("nonempty"),
        F.count(F.when(with_key, 1)).alias("with_key"),
        F.sum(F.when(with_key, F.col("lines")).otherwise(0)).alias("key_lines"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.max(nonempty & F.coalesce("_bad", F.lit(False))).alias("corrupt"))
    g = grid.join(stats, ["dt", "feed"], "left")
    status = (F.when(F.coalesce("nonempty", F.lit(0)) == 0, "missing")
              .when(F.col("corrupt"), "corrupt")
              .when(F.col("with_key") == 0, "missing_column")
              .when(F.col("key_lines") == 0, "empty")
              .otherwise("ok"))
    return g.select("dt", "feed", status.alias("status"),
                    F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def feed_file_status(t: FeedTables, key: str = "CAMPAIGN_ID") -> DataFrame:
    """Per valid listed file: its feed, day, size, whether its header has the key column,
    its lines in the feed tables and its status (missing, missing_column, empty or ok)."""
    m = feed_manifest(t.feed_files, t.layout).join(lines_per_file(t), "path", "left")
    has_key = has_column(F.col("header"), key)
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("size_bytes") == 0, "missing").when(~has_key, "missing_column")
              .when(lines == 0, "empty").otherwise("ok"))
    return m.select("path", "feed", "dt", "size_bytes", has_key.alias("has_campaign_id"), lines.alias("lines"),
                    status.alias("status"))


def delivery_reconciliation(t: FeedTables) -> DataFrame:
    """Per file that was exported or landed: the lines it should hold, those that were loaded,
    and what became of it. Feeds that no report counts are left out."""
    lay = t.layout
    landed = t.feed_files.select("path", F.lit(True).alias("landed"))
    declared = t.export_control.select("path", "records", "readable", F.lit(True).alias("declared"))
    both = landed.join(declared, "path", "full").withColumn("feed", feed_of("path", lay)).withColumn("dt", day_of("path", lay))
    files = both.where(F.col("feed").isNotNull() & ~F.col("feed").isin(list(lay.skipped))).join(lines_per_file(t), "path", "left").withColumn("lines", F.coalesce("lines", F.lit(0)))
    status = (F.when(F.col("landed").isNull(), "not_landed").when(F.col("declared").isNull(), "not_declared").when(~F.col("readable"), "unreadable")
              .when(F.col("records").isNull(), "uncounted").when(F.col("lines") < F.col("records"), "short").when(F.col("lines") > F.col("records"), "surplus").otherwise("ok"))
    return files.select("path", "feed", "dt", "records", "lines", status.alias("status"))


def campaign_daily_report_with_status(t: FeedTables) -> DataFrame:
    """The campaign report with, for each of its feeds, that day's feed status beside the
    counts (``<feed>_status``), so a NULL count is explained in place.

    The statuses are pivoted to one row per report day before the join, so the join adds
    a few columns from a table of calendar days to the report rows.
    """
    from feedloom.plans.campaign import campaign_daily_report

    report = campaign_daily_report(t)
    feeds = report.columns[2:]
    status = feed_day_status(t)
    per_day = status.groupBy("dt").agg(*[F.max(F.when(F.col("feed") == f, F.col("status"))).alias(f"{f}_status")
                                         for f in feeds])
    return report.join(per_day, "dt", "left").select(*report.columns, *[f"{f}_status" for f in feeds])


def feed_schema_drift(t: FeedTables, key: str = "CAMPAIGN_ID") -> DataFrame:
    """Each distinct header layout per feed, with its columns and span of days."""
    m = feed_manifest(t.feed_files, t.layout).where(F.col("header").isNotNull())
    return m.groupBy("feed", "header").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"), F.count(F.lit(1)).alias("files")
    ).select("feed", "header", F.split("header", ",").alias("columns"),
             has_column(F.col("header"), key).alias("has_campaign_id"), "first_dt", "last_dt", "files")


def feed_arrival_delay(t: FeedTables) -> DataFrame:
    """Per feed and day: first and last arrival, and hours from the day's end to the last one."""
    m = feed_manifest(t.feed_files, t.layout)
    g = m.groupBy("feed", "dt").agg(F.count(F.lit(1)).alias("files"), F.min("modified_at").alias("first_arrival"),
                                    F.max("modified_at").alias("last_arrival"))
    day_end = F.date_add("dt", 1).cast("timestamp_ntz")
    delay = F.timestamp_diff("MICROSECOND", day_end, F.col("last_arrival")) / F.lit(3_600_000_000.0)
    return g.select("feed", "dt", "files", "first_arrival", "last_arrival", delay.cast("double").alias("delay_hours"))


def feed_daily_volume(t: FeedTables) -> DataFrame:
    """Per feed and day: files, bytes and lines that arrived."""
    m = feed_manifest(t.feed_files, t.layout).join(lines_per_file(t), "path", "left")
    return m.groupBy("feed", "dt").agg(F.count(F.lit(1)).alias("files"),
                                       F.sum("size_bytes").cast("bigint").alias("bytes"),
                                       F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"))


def sent_file_summary(t: FeedTables, numeric_ids: bool = False) -> DataFrame:
    """Per sent file and campaign, the e-mails sent; every file, re-deliveries on their own.

    With ``numeric_ids`` the campaign id is read as an integer (spaces and leading zeros
    ignored), so '007' and '7' merge; a non-integer id fails the job.
    """
    s = t.sent_lines("CAMPAIGN_ID").where(is_present("CAMPAIGN_ID"))
    cid = strict_integer("CAMPAIGN_ID", "CAMPAIGN_ID", "bigint") if numeric_ids else F.col("CAMPAIGN_ID")
    return s.groupBy("source_file", cid.alias("CAMPAIGN_ID")).agg(F.count(F.lit(1)).alias("emails_sent"))


def write_sent_file_summaries(t: FeedTables, summary: DataFrame, out: str) -> DataFrame:
    """Write one gzip CSV per sent file at ``out/<input key>``; header 'CAMPAIGN_ID,emails sent'.

    A listed file without counted lines gets a file with the header alone.
    """
    from feedloom.sinks.csv import write_named_csv

    target = F.concat(F.lit(qualified(t.spark, out).rstrip("/") + "/"), F.col("source_file")).alias("_target")
    inputs = feed_manifest(t.feed_files, t.layout).where(F.col("feed") == t.layout.anchor).select(F.col("path").alias("source_file"))
    return write_named_csv(summary.select(target, "CAMPAIGN_ID", "emails_sent"), "_target", ["CAMPAIGN_ID", "emails_sent"],
                           header=["CAMPAIGN_ID", "emails sent"], targets=inputs.select(target))


def landed_file_summary(t: FeedTables, prefix: str = "") -> DataFrame:
    """Per file and campaign, the lines of every file whose key starts with ``prefix``, whatever
    its feed and whether or not its key fits the layout."""
    tables = [x.where(F.col("source_file").startswith(prefix)).select("source_file", "CAMPAIGN_ID") for x in t.line_tables() if "CAMPAIGN_ID" in x.columns]
    return reduce(DataFrame.unionByName, tables).where(is_present("CAMPAIGN_ID")).groupBy("source_file", "CAMPAIGN_ID").agg(F.count("*").alias("lines"))


def write_landed_file_summaries(t: FeedTables, summary: DataFrame, out: str, prefix: str = "") -> DataFrame:
    """Write one gzip CSV per listed file that isn't empty, under its own key below ``out``; a
    file without a counted line gets the header alone. Returns (path, rows) per file written."""
    from feedloom.sinks.csv import write_named_csv

    target = F.concat(F.lit(qualified(t.spark, out).rstrip("/") + "/"), F.col("source_file")).alias("_target")
    listed = t.feed_files.where((F.col("size_bytes") > 0) & F.col("path").startswith(prefix)).select(F.col("path").alias("source_file"))
    return write_named_csv(summary.join(listed, "source_file", "left_semi").select(target, "CAMPAIGN_ID", "lines"), "_target", ["CAMPAIGN_ID", "lines"], targets=listed.select(target))


def restatement_days(t: FeedTables, since: str) -> DataFrame:
    """Report days with a file of a reported feed modified after ``since``."""
    lay = t.layout
    m = feed_manifest(t.feed_files, lay).where(~F.col("feed").isin(list(lay.skipped)))
    changed = m.where(F.col("modified_at") > F.lit(since).cast("timestamp_ntz"))
    days = anchor_days(t).select("dt")
    return (changed.join(days, "dt", "left_semi").groupBy("dt")
            .agg(F.count(F.lit(1)).alias("changed_files"), F.array_sort(F.collect_set("feed")).alias("feeds")))


def listed_days(t: FeedTables, start: date, end: date) -> list[date]:
    """The file days from ``start`` to ``end`` in the listing, on the driver."""
    return [day for day in day_list(feed_manifest(t.feed_files, t.layout).select("dt").distinct()) if start <= day <= end]


def day_list(df: DataFrame) -> list[date]:
    """The days of a small per-day DataFrame, on the driver (one row per calendar day)."""
    return sorted(r["dt"] for r in df.select("dt").collect())


# ---------------------------------------------------------------- reference SQL (DuckDB)

FEED_MANIFEST_SQL = f"""SELECT path, {S.feed_of('path')} AS feed, {S.dt_of('path')} AS dt,
  regexp_extract(path, '^(.*/)', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS source_name, size_bytes
FROM feed_files WHERE {S.dt_of('path')} IS NOT NULL"""

STRAY_PATH_REPORT_SQL = f"""SELECT path, size_bytes, modified_at FROM feed_files WHERE {S.dt_of('path')} IS NULL"""

ANCHOR_DAYS_SQL = f"""WITH {S.MANIFEST_CTE}
SELECT dt, count(*) FILTER (WHERE size_bytes > 0) AS files, count(*) FILTER (WHERE size_bytes = 0) AS empty_files
FROM manifest WHERE feed = 'sent' GROUP BY dt HAVING count(*) FILTER (WHERE size_bytes > 0) > 0"""

FEED_CATALOG_SQL = f"""WITH {S.MANIFEST_CTE}
SELECT feed, CASE WHEN feed = 'sent' THEN 'anchor' WHEN feed = 'launch_state' THEN 'launch_dimension'
  WHEN feed = 'dynamic_content' THEN 'content_dimension' WHEN feed IN ('customer', 'program', 'program_state') THEN 'skipped'
  ELSE 'event' END AS role, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS files, count(DISTINCT dt) AS days
FROM manifest GROUP BY feed"""

_LINES_PER_FILE = """lpf AS (SELECT source_file AS path, count(*) AS lines FROM (
  SELECT source_file FROM sends UNION ALL SELECT source_file FROM engagements
  UNION ALL SELECT source_file FROM launch_states UNION ALL SELECT source_file FROM content_rules) GROUP BY 1)"""

FEED_DAY_STATUS_SQL = f"""WITH {S.MANIFEST_CTE}, {_LINES_PER_FILE},
feeds AS (SELECT DISTINCT feed FROM manifest WHERE feed NOT IN ('customer', 'program', 'program_state')),
grid AS (SELECT d.dt, f.feed FROM report_days d, feeds f),
pf AS (SELECT m.dt, m.feed, m.size_bytes, list_contains(string_split(m.header, ','), 'CAMPAIGN_ID') AS has_key,
       coalesce(l.lines, 0) AS lines FROM manifest m LEFT JOIN lpf l ON l.path = m.path)
SELECT g.dt, g.feed,
  CASE WHEN NOT EXISTS (SELECT 1 FROM pf WHERE pf.dt = g.dt AND pf.feed = g.feed AND size_bytes > 0) THEN 'missing'
       WHEN EXISTS (SELECT 1 FROM manifest m JOIN export_control c ON c.path = m.path
                    WHERE m.dt = g.dt AND m.feed = g.feed AND size_bytes > 0 AND NOT readable) THEN 'corrupt'
       WHEN NOT EXISTS (SELECT 1 FROM pf WHERE pf.dt = g.dt AND pf.feed = g.feed AND size_bytes > 0 AND has_key) THEN 'missing_column'
       WHEN (SELECT sum(lines) FROM pf WHERE pf.dt = g.dt AND pf.feed = g.feed AND size_bytes > 0 AND has_key) = 0 THEN 'empty'
       ELSE 'ok' END AS status,
  (SELECT count(*) FROM pf WHERE pf.dt = g.dt AND pf.feed = g.feed) AS files,
  CAST(coalesce((SELECT sum(lines) FROM pf WHERE pf.dt = g.dt AND pf.feed = g.feed), 0) AS BIGINT) AS lines
FROM grid g"""

FEED_FILE_STATUS_SQL = f"""WITH {S.MANIFEST_CTE}, {_LINES_PER_FILE},
f AS (SELECT m.path, m.feed, m.dt, m.size_bytes,
        coalesce(list_contains(string_split(m.header, ','), 'CAMPAIGN_ID'), false) AS has_campaign_id,
        CAST(coalesce(l.lines, 0) AS BIGINT) AS lines
      FROM manifest m LEFT JOIN lpf l ON l.path = m.path)
SELECT *, CASE WHEN size_bytes = 0 THEN 'missing' WHEN NOT has_campaign_id THEN 'missing_column'
  WHEN lines = 0 THEN 'empty' ELSE 'ok' END AS status FROM f"""

DELIVERY_RECONCILIATION_SQL = f"""WITH {_LINES_PER_FILE},
f AS (SELECT coalesce(l.path, c.path) AS path, l.path IS NOT NULL AS landed, c.path IS NOT NULL AS declared, records, readable
      FROM feed_files l FULL JOIN export_control c ON c.path = l.path)
SELECT f.path, {S.feed_of('f.path')} AS feed, {S.dt_of('f.path')} AS dt, records, CAST(coalesce(lines, 0) AS BIGINT) AS lines,
  CASE WHEN NOT landed THEN 'not_landed' WHEN NOT declared THEN 'not_declared' WHEN NOT readable THEN 'unreadable' WHEN records IS NULL THEN 'uncounted'
       WHEN coalesce(lines, 0) < records THEN 'short' WHEN coalesce(lines, 0) > records THEN 'surplus' ELSE 'ok' END AS status
FROM f LEFT JOIN lpf ON lpf.path = f.path WHERE {S.feed_of('f.path')} NOT IN ('customer', 'program', 'program_state')"""


LANDED_FILE_SUMMARY_SQL = f"""SELECT source_file, CAMPAIGN_ID, count(*) AS lines
FROM (SELECT source_file, CAMPAIGN_ID FROM sends UNION ALL SELECT source_file, CAMPAIGN_ID FROM engagements UNION ALL SELECT source_file, CAMPAIGN_ID FROM launch_states)
WHERE {S.present('CAMPAIGN_ID')} GROUP BY ALL"""


def _report_with_status_sql() -> str:
    from feedloom.plans.campaign import CAMPAIGN_DAILY_REPORT_SQL

    feeds = ("sent",) + S.COUNTED_FEEDS
    pivot = ", ".join(f"max(CASE WHEN feed = '{f}' THEN status END) AS {S.q(f + '_status')}" for f in feeds)
    return f"""WITH r AS ({CAMPAIGN_DAILY_REPORT_SQL}), st AS ({FEED_DAY_STATUS_SQL}),
p AS (SELECT dt, {pivot} FROM st GROUP BY dt)
SELECT r.*, {", ".join("p." + S.q(f + "_status") for f in feeds)} FROM r LEFT JOIN p ON p.dt = r.dt"""


FEED_SCHEMA_DRIFT_SQL = f"""WITH {S.MANIFEST_CTE}
SELECT feed, header, string_split(header, ',') AS columns, list_contains(string_split(header, ','), 'CAMPAIGN_ID') AS has_campaign_id,
  min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS files
FROM manifest WHERE header IS NOT NULL GROUP BY feed, header"""

FEED_ARRIVAL_DELAY_SQL = f"""WITH {S.MANIFEST_CTE}
SELECT feed, dt, count(*) AS files, min(modified_at) AS first_arrival, max(modified_at) AS last_arrival,
  (epoch_us(max(modified_at)) - epoch_us(CAST(dt + 1 AS TIMESTAMP))) / 3600000000.0 AS delay_hours
FROM manifest GROUP BY feed, dt"""

FEED_DAILY_VOLUME_SQL = f"""WITH {S.MANIFEST_CTE}, {_LINES_PER_FILE}
SELECT m.feed, m.dt, count(*) AS files, CAST(sum(m.size_bytes) AS BIGINT) AS bytes, CAST(coalesce(sum(l.lines), 0) AS BIGINT) AS lines
FROM manifest m LEFT JOIN lpf l ON l.path = m.path GROUP BY m.feed, m.dt"""

SENT_FILE_SUMMARY_SQL = f"""SELECT source_file, CAMPAIGN_ID, count(*) AS emails_sent FROM sends
WHERE {S.feed_of('source_file')} = 'sent' AND {S.present('CAMPAIGN_ID')} GROUP BY ALL"""

SENT_FILE_SUMMARY_NUMERIC_IDS_SQL = f"""SELECT source_file, CAST(trim(CAMPAIGN_ID) AS BIGINT) AS CAMPAIGN_ID, count(*) AS emails_sent FROM sends
WHERE {S.feed_of('source_file')} = 'sent' AND {S.present('CAMPAIGN_ID')} GROUP BY ALL"""


def report_restatement_sql(since: str) -> str:
    return f"""WITH {S.MANIFEST_CTE}
SELECT dt, count(*) AS changed_files, list_sort(list_distinct(list(feed))) AS feeds FROM manifest
WHERE feed NOT IN ('customer', 'program', 'program_state') AND modified_at > TIMESTAMP '{since}'
  AND dt IN (SELECT dt FROM report_days)
GROUP BY dt"""


CAMPAIGN_DAILY_REPORT_WITH_STATUS_SQL = _report_with_status_sql()
