"""The campaign daily report and the reports built on its rows.

One row per report day and campaign, with one line count per feed side by side. A report
day is a day with a non-empty ``sent`` file in the listing; the feeds are discovered from
the listing, so a new feed folder becomes a new column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.ids import clean, is_present
from feedloom.operators.counting import null_sum, wide_counts
from feedloom.plans import sql_parts as S
from feedloom.sources.listing import ListingFacts, feed_manifest
from feedloom.sources.tables import FeedTables

KEYS = ["dt", "CAMPAIGN_ID"]


def _ensure(df: DataFrame, cols: list[str]) -> DataFrame:
    """Add any missing count column as all-NULL, so fixed-schema reports stay fixed."""
    for c in cols:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("bigint"))
    return df


def campaign_daily_report(t: FeedTables, first_file_only: bool = False) -> DataFrame:
    """Per report day and campaign: sent, then one count per counted feed, alphabetically.

    Counts are raw line counts (duplicates and re-delivered files included) and NULL when
    zero. Campaign ids are exact text; NULL and null tokens are not counted. With
    ``first_file_only`` only the smallest key of each feed and day is read, and a day
    whose first sent file is empty has no rows.
    """
    layout = t.layout
    lines = t.lines("CAMPAIGN_ID").where(is_present("CAMPAIGN_ID"))
    facts = t.facts()
    if first_file_only:
        first = first_files(t)
        days = [r["dt"] for r in first if r["feed"] == layout.anchor and r["size_bytes"] > 0]
        facts = ListingFacts(feeds=facts.feeds, report_days=sorted(days), paths=facts.paths)
        first_paths = t.spark.createDataFrame([(r["path"],) for r in first], "source_file string")
        lines = lines.join(F.broadcast(first_paths), "source_file", "left_semi")
    feeds = [layout.anchor] + layout.counted_feeds(facts.feeds)
    days = F.broadcast(facts.report_days_df(t.spark))
    lines = lines.join(days, "dt", "left_semi")
    return wide_counts(lines, KEYS, feeds)


def first_files(t: FeedTables) -> list:
    """The smallest valid key of each feed and day, with its size (one row per feed-day)."""
    m = feed_manifest(t.feed_files, t.layout)
    return (m.groupBy("feed", "dt").agg(F.min(F.struct("path", "size_bytes")).alias("f"))
            .select("feed", "dt", "f.path", "f.size_bytes").collect())


def campaign_daily_rates(report: DataFrame) -> DataFrame:
    """Same-day open, click, convert and bounce lines as shares of the day's sends."""
    r = _ensure(report, ["open", "click", "convert", "bounce"]).where(F.col("sent").isNotNull())

    def rate(f: str) -> F.Column:
        return (F.coalesce(F.col(f), F.lit(0)) / F.col("sent")).cast("double").alias(f"{f}_rate")

    return r.select(*KEYS, "sent", rate("open"), rate("click"), rate("convert"), rate("bounce"))


LIFETIME_COUNTS = ["sent", "bounce", "click", "consent", "convert", "launch_state", "open"]


def campaign_lifetime_totals(report: DataFrame) -> DataFrame:
    """Per campaign: first and last report day, number of report rows and summed counts."""
    r = _ensure(report, LIFETIME_COUNTS)
    return r.groupBy("CAMPAIGN_ID").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"), F.count(F.lit(1)).alias("days"),
        *[null_sum(c) for c in LIFETIME_COUNTS])


ROLLUP_COUNTS = ["sent", "open", "click", "convert", "bounce"]


def campaign_report_rollup(report: DataFrame) -> DataFrame:
    """Counts per day and campaign, per day, and over everything, in one grouping-set pass."""
    r = _ensure(report, ROLLUP_COUNTS)
    g = r.rollup("dt", "CAMPAIGN_ID").agg(F.grouping_id().alias("_g"), *[null_sum(c) for c in ROLLUP_COUNTS])
    level = F.when(F.col("_g") == 0, "campaign").when(F.col("_g") == 1, "day").otherwise("total")
    return g.select(level.alias("level"), "dt", "CAMPAIGN_ID", *ROLLUP_COUNTS)


def campaign_weekly_report(report: DataFrame) -> DataFrame:
    """Counts per ISO week (starting Monday) and campaign."""
    r = _ensure(report, ROLLUP_COUNTS).withColumn("week_start", F.trunc("dt", "week"))
    return r.groupBy("week_start", "CAMPAIGN_ID").agg(
        F.count(F.lit(1)).alias("report_days"), *[null_sum(c) for c in ROLLUP_COUNTS])


def campaign_running_totals(report: DataFrame) -> DataFrame:
    """Per campaign and day, cumulative sends and opens up to and including the day."""
    r = _ensure(report, ["sent", "open"])
    w = Window.partitionBy("CAMPAIGN_ID").orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return r.select(*KEYS, "sent", "open",
                    F.sum(F.coalesce("sent", F.lit(0))).over(w).cast("bigint").alias("cum_sent"),
                    F.sum(F.coalesce("open", F.lit(0))).over(w).cast("bigint").alias("cum_open"))


def campaign_day_over_day(report: DataFrame) -> DataFrame:
    """Per campaign and day with sends: the previous day with sends and the change."""
    r = report.where(F.col("sent").isNotNull()).select(*KEYS, "sent")
    w = Window.partitionBy("CAMPAIGN_ID").orderBy("dt")
    r = r.withColumn("prev_dt", F.lag("dt").over(w)).withColumn("prev_sent", F.lag("sent").over(w))
    return r.select(*KEYS, "sent", "prev_dt", "prev_sent", (F.col("sent") - F.col("prev_sent")).alias("sent_change"))


def top_campaigns_per_day(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` campaigns with most sends per day; ties broken by campaign id."""
    w = Window.partitionBy("dt").orderBy(F.col("sent").desc(), F.col("CAMPAIGN_ID").asc())
    return (report.where(F.col("sent").isNotNull()).select(*KEYS, "sent")
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("dt", "rank", "CAMPAIGN_ID", "sent"))


def campaign_name_lookup(t: FeedTables) -> DataFrame:
    """Per campaign id: the name on its latest launch_state line, all names and launches."""
    ls = t.tag(t.launch_states.select("source_file", "line_no", "LAUNCH_ID", "CAMPAIGN_ID", "CAMPAIGN_NAME"))
    lines = ls.where(is_present("CAMPAIGN_ID") & is_present("CAMPAIGN_NAME")).select(
        "CAMPAIGN_ID", "CAMPAIGN_NAME", clean("LAUNCH_ID").alias("LAUNCH_ID"),
        F.struct("dt", "source_file", "line_no").alias("_ord"))
    return lines.groupBy("CAMPAIGN_ID").agg(
        F.max_by("CAMPAIGN_NAME", "_ord").alias("latest_name"),
        F.array_sort(F.collect_set("CAMPAIGN_NAME")).alias("names"),
        F.count_distinct("LAUNCH_ID").alias("launches"))


def campaign_daily_report_named(report: DataFrame, names: DataFrame) -> DataFrame:
    """The report's main counts with each campaign's latest name."""
    r = _ensure(report, ROLLUP_COUNTS)
    n = names.select("CAMPAIGN_ID", F.col("latest_name").alias("CAMPAIGN_NAME"))
    return r.join(n, "CAMPAIGN_ID", "left").select(*KEYS, "CAMPAIGN_NAME", *ROLLUP_COUNTS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _campaign_report_sql(first_file_only: bool = False) -> str:
    feeds = ("sent",) + S.COUNTED_FEEDS
    counts = ",\n".join(
        f"c_{f} AS (SELECT dt, CAMPAIGN_ID, COUNT(*) AS n FROM lines WHERE feed = '{f}' GROUP BY dt, CAMPAIGN_ID)"
        for f in feeds)
    joins = "\n".join(f"LEFT JOIN c_{f} ON c_{f}.dt = k.dt AND c_{f}.CAMPAIGN_ID = k.CAMPAIGN_ID" for f in feeds)
    cols = ", ".join(f"CAST(c_{f}.n AS BIGINT) AS {S.q(f)}" for f in feeds)
    if first_file_only:
        pick = """first_files AS (SELECT feed, dt, min(path) AS path FROM manifest GROUP BY feed, dt),
days AS (SELECT f.dt FROM first_files f JOIN manifest m ON m.path = f.path WHERE f.feed = 'sent' AND m.size_bytes > 0),"""
        keep = "AND source_file IN (SELECT path FROM first_files)"
    else:
        pick = "days AS (SELECT dt FROM report_days),"
        keep = ""
    return f"""WITH {S.MANIFEST_CTE},
{pick}
{S.lines_cte('raw_lines', ['CAMPAIGN_ID'])},
lines AS (SELECT * FROM raw_lines WHERE {S.present('CAMPAIGN_ID')} AND dt IN (SELECT dt FROM days) {keep}),
{counts},
k AS (SELECT DISTINCT dt, CAMPAIGN_ID FROM lines WHERE feed IN ({", ".join("'" + f + "'" for f in feeds)}))
SELECT k.dt, k.CAMPAIGN_ID, {cols}
FROM k
{joins}"""


CAMPAIGN_DAILY_REPORT_SQL = _campaign_report_sql()
CAMPAIGN_DAILY_REPORT_FIRST_FILE_SQL = _campaign_report_sql(first_file_only=True)

CAMPAIGN_DAILY_RATES_SQL = f"""WITH r AS ({CAMPAIGN_DAILY_REPORT_SQL})
SELECT dt, CAMPAIGN_ID, sent,
  CAST(coalesce("open", 0) AS DOUBLE) / sent AS open_rate,
  CAST(coalesce(click, 0) AS DOUBLE) / sent AS click_rate,
  CAST(coalesce("convert", 0) AS DOUBLE) / sent AS convert_rate,
  CAST(coalesce(bounce, 0) AS DOUBLE) / sent AS bounce_rate
FROM r WHERE sent IS NOT NULL"""

CAMPAIGN_LIFETIME_TOTALS_SQL = f"""WITH r AS ({CAMPAIGN_DAILY_REPORT_SQL})
SELECT CAMPAIGN_ID, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS days,
  {", ".join(f"CAST(sum({S.q(c)}) AS BIGINT) AS {S.q(c)}" for c in LIFETIME_COUNTS)}
FROM r GROUP BY CAMPAIGN_ID"""

_ROLL = ", ".join(f"CAST(sum({S.q(c)}) AS BIGINT) AS {S.q(c)}" for c in ROLLUP_COUNTS)

CAMPAIGN_REPORT_ROLLUP_SQL = f"""WITH r AS ({CAMPAIGN_DAILY_REPORT_SQL})
SELECT 'campaign' AS level, dt, CAMPAIGN_ID, {_ROLL} FROM r GROUP BY dt, CAMPAIGN_ID
UNION ALL SELECT 'day', dt, NULL, {_ROLL} FROM r GROUP BY dt
UNION ALL SELECT 'total', NULL, NULL, {_ROLL} FROM r"""

CAMPAIGN_WEEKLY_REPORT_SQL = f"""WITH r AS ({CAMPAIGN_DAILY_REPORT_SQL})
SELECT CAST(date_trunc('week', dt) AS DATE) AS week_start, CAMPAIGN_ID, count(*) AS report_days, {_ROLL}
FROM r GROUP BY 1, 2"""

CAMPAIGN_RUNNING_TOTALS_SQL = f"""WITH r AS ({CAMPAIGN_DAILY_REPORT_SQL})
SELECT dt, CAMPAIGN_ID, sent, "open",
  CAST((SELECT sum(coalesce(r2.sent, 0)) FROM r r2 WHERE r2.CAMPAIGN_ID = r.CAMPAIGN_ID AND r2.dt <= r.dt) AS BIGINT) AS cum_sent,
  CAST((SELECT sum(coalesce(r2."open", 0)) FROM r r2 WHERE r2.CAMPAIGN_ID = r.CAMPAIGN_ID AND r2.dt <= r.dt) AS BIGINT) AS cum_open
FROM r"""

CAMPAIGN_DAY_OVER_DAY_SQL = f"""WITH r AS (SELECT dt, CAMPAIGN_ID, sent FROM ({CAMPAIGN_DAILY_REPORT_SQL}) WHERE sent IS NOT NULL),
p AS (SELECT a.dt, a.CAMPAIGN_ID, max(b.dt) AS prev_dt FROM r a LEFT JOIN r b ON a.CAMPAIGN_ID = b.CAMPAIGN_ID AND b.dt < a.dt GROUP BY a.dt, a.CAMPAIGN_ID)
SELECT a.dt, a.CAMPAIGN_ID, a.sent, p.prev_dt, b.sent AS prev_sent, a.sent - b.sent AS sent_change
FROM r a JOIN p ON a.dt = p.dt AND a.CAMPAIGN_ID = p.CAMPAIGN_ID
LEFT JOIN r b ON b.CAMPAIGN_ID = a.CAMPAIGN_ID AND b.dt = p.prev_dt"""

TOP_CAMPAIGNS_PER_DAY_SQL = f"""WITH r AS (SELECT dt, CAMPAIGN_ID, sent FROM ({CAMPAIGN_DAILY_REPORT_SQL}) WHERE sent IS NOT NULL),
ranked AS (SELECT a.dt, a.CAMPAIGN_ID, a.sent,
  CAST(1 + (SELECT count(*) FROM r b WHERE b.dt = a.dt AND (b.sent > a.sent OR (b.sent = a.sent AND b.CAMPAIGN_ID < a.CAMPAIGN_ID))) AS INTEGER) AS rank
  FROM r a)
SELECT dt, rank, CAMPAIGN_ID, sent FROM ranked WHERE rank <= 10"""

CAMPAIGN_NAME_LOOKUP_SQL = f"""WITH l AS (
  SELECT CAMPAIGN_ID, CAMPAIGN_NAME, {S.clean('LAUNCH_ID')} AS LAUNCH_ID, {S.dt_of('source_file')} AS dt, source_file, line_no
  FROM launch_states WHERE {S.present('CAMPAIGN_ID')} AND {S.present('CAMPAIGN_NAME')}),
last AS (SELECT CAMPAIGN_ID, CAMPAIGN_NAME, row_number() OVER (PARTITION BY CAMPAIGN_ID ORDER BY dt DESC, source_file DESC, line_no DESC) AS rn FROM l)
SELECT l.CAMPAIGN_ID, any_value(last.CAMPAIGN_NAME) AS latest_name,
  list_sort(list_distinct(list(l.CAMPAIGN_NAME))) AS names, count(DISTINCT l.LAUNCH_ID) AS launches
FROM l JOIN last ON last.CAMPAIGN_ID = l.CAMPAIGN_ID AND last.rn = 1
GROUP BY l.CAMPAIGN_ID"""

CAMPAIGN_DAILY_REPORT_NAMED_SQL = f"""WITH r AS ({CAMPAIGN_DAILY_REPORT_SQL}), n AS ({CAMPAIGN_NAME_LOOKUP_SQL})
SELECT r.dt, r.CAMPAIGN_ID, n.latest_name AS CAMPAIGN_NAME, r.sent, r."open", r.click, r."convert", r.bounce
FROM r LEFT JOIN n ON n.CAMPAIGN_ID = r.CAMPAIGN_ID"""
