"""How the campaign report changes as files land, and when landed files are taken back."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.ids import is_present
from feedloom.plans import sql_parts as S
from feedloom.plans.campaign import campaign_daily_report
from feedloom.plans.files import day_list
from feedloom.sources.listing import feed_manifest
from feedloom.sources.store import PartitionStore
from feedloom.sources.tables import TABLE_NAMES, FeedTables

REPORT = "report"


def report_revision_history(t: FeedTables) -> DataFrame:
    """Every value that each count of the campaign report has had, with the time it held.

    A file's lines count from the moment it landed, those of files that aren't listed from the
    start, and none before the day's first sent file that isn't empty. Lines are counted per
    file first; the running totals are over landings, not lines.
    """
    lay = t.layout
    feeds = [lay.anchor] + lay.counted_feeds(t.facts().feeds)
    landed = t.feed_files.groupBy(F.col("path").alias("source_file")).agg(F.min("modified_at").alias("landed"))
    per_file = (t.lines("CAMPAIGN_ID").where(is_present("CAMPAIGN_ID") & F.col("feed").isin(feeds))
                .groupBy("dt", "CAMPAIGN_ID", "feed", "source_file").agg(F.count("*").alias("lines")))
    opened = feed_manifest(t.feed_files, lay).where((F.col("feed") == lay.anchor) & (F.col("size_bytes") > 0)).groupBy("dt").agg(F.min("modified_at").alias("opened"))
    added = (per_file.join(landed, "source_file", "left").join(opened, "dt").withColumn("valid_from", F.greatest("landed", "opened"))
             .groupBy("dt", "CAMPAIGN_ID", "feed", "valid_from").agg(F.sum("lines").alias("added")))
    order = Window.partitionBy("dt", "CAMPAIGN_ID", "feed").orderBy("valid_from")
    return added.select("dt", "CAMPAIGN_ID", "feed", F.sum("added").over(order).alias("lines"), "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def store_report(t: FeedTables, store: PartitionStore) -> None:
    """Store the whole campaign report by day."""
    store.replace({REPORT: campaign_daily_report(t)}, ["dt"], lambda part: True)


def _daily_totals(store: PartitionStore, days: list, when: str) -> DataFrame:
    """Rows and sends of some days of the stored report, as they are now."""
    names = {f"dt={day}" for day in days}
    totals = store.read(REPORT, names.__contains__).groupBy("dt").agg(F.count("*").alias(f"rows_{when}"), F.coalesce(F.sum("sent"), F.lit(0)).alias(f"sent_{when}"))
    return totals.checkpoint(eager=True)  # the partitions may be replaced next


def recall_deliveries(t: FeedTables, store: PartitionStore, recalled: DataFrame) -> DataFrame:
    """Restate the stored report as if the ``recalled`` files (path) had never landed.

    Only days with a recalled file are computed and replaced, in one commit; a day that loses
    all its sent files has no rows afterwards. Returns those days with their recalled files and
    the rows and sends before and after. The same recall again changes nothing.
    """
    paths = recalled.select(F.col("path")).distinct()
    gone = feed_manifest(t.feed_files, t.layout).join(paths, "path", "left_semi").where(~F.col("feed").isin(list(t.layout.skipped)))
    per_day = gone.join(t.report_days(), "dt", "left_semi").groupBy("dt").agg(F.count("*").alias("recalled_files")).checkpoint(eager=True)
    days = day_list(per_day)
    before = _daily_totals(store, days, "before")
    columns = store.read(REPORT).columns
    if days:
        files = {"feed_files": t.feed_files.join(paths, "path", "left_anti")}
        lines = {name: getattr(t, name).join(paths.withColumnRenamed("path", "source_file"), "source_file", "left_anti") for name in TABLE_NAMES if name != "feed_files"}
        report = campaign_daily_report(replace(t, _facts=[], _file_map=[], **files, **lines).for_days(days))
        missing = [F.lit(None).cast("bigint").alias(c) for c in columns if c not in report.columns]  # feeds without any file left
        store.replace({REPORT: report.select("*", *missing).select(columns)}, ["dt"], {f"dt={day}" for day in days}.__contains__)
    after = _daily_totals(store, days, "after")
    store.superseded()
    counts = ["rows_before", "rows_after", "sent_before", "sent_after"]
    return per_day.join(before, "dt", "left").join(after, "dt", "left").fillna(0, counts).select("dt", "recalled_files", *counts)


# ---------------------------------------------------------------- reference SQL (DuckDB)

REPORT_REVISION_HISTORY_SQL = f"""WITH {S.MANIFEST_CTE}, {S.lines_cte('l', ['CAMPAIGN_ID'])},
o AS (SELECT dt, min(modified_at) AS opened FROM manifest WHERE feed = 'sent' AND size_bytes > 0 GROUP BY dt),
e AS (SELECT l.dt, CAMPAIGN_ID, l.feed, greatest(coalesce(f.modified_at, opened), opened) AS moment
      FROM l JOIN o ON o.dt = l.dt LEFT JOIN feed_files f ON f.path = l.source_file
      WHERE {S.present('CAMPAIGN_ID')} AND l.feed NOT IN ('customer', 'program', 'program_state')),
m AS (SELECT DISTINCT * FROM e)
SELECT dt, CAMPAIGN_ID, feed, (SELECT count(*) FROM e WHERE e.dt = m.dt AND e.CAMPAIGN_ID = m.CAMPAIGN_ID AND e.feed = m.feed AND e.moment <= m.moment) AS lines,
  moment AS valid_from, lead(moment) OVER (PARTITION BY dt, CAMPAIGN_ID, feed ORDER BY moment) AS valid_to FROM m"""
