"""Campaign ids for lines that lack them, and one form for ids typed in several ways.

Some feed files have no usable campaign column, and some ids carry spaces or leading zeros. A
line without an id takes the campaign that most lines of its launch name. The repaired lines
are stored like ingested ones, so every report runs on them, and each keeps the id it came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.ids import plain_id
from feedloom.functions.paths import day_of
from feedloom.plans import sql_parts as S
from feedloom.sources.store import PartitionStore
from feedloom.sources.tables import FeedTables

TABLES = ("sends", "engagements", "launch_states")
ORIGINAL = "ORIGINAL_CAMPAIGN_ID"
#: Feeds whose lines belong to no mailing; they are stored as they are and not counted.
APART = ("customer",)


def _counted() -> F.Column:
    return ~F.coalesce(F.col("feed").isin(list(APART)), F.lit(False))


def launch_campaigns(t: FeedTables) -> DataFrame:
    """Each launch with the campaign that most of its lines name, of any feed and day; of
    equally frequent ones the first in byte order. Ids are in their plain form."""
    lines = t.lines("LAUNCH_ID", "CAMPAIGN_ID", tables=[getattr(t, name) for name in TABLES]).where(_counted())
    named = lines.select(plain_id("LAUNCH_ID").alias("launch"), plain_id("CAMPAIGN_ID").alias("campaign")).dropna()
    counts = named.groupBy("launch", "campaign").agg(F.count("*").alias("n"))
    return counts.groupBy("launch").agg(F.min_by("campaign", F.struct(-F.col("n"), "campaign")).alias("launch_campaign"))


def store_repaired_lines(t: FeedTables, store: PartitionStore) -> None:
    """Store all tables by file day, lines with a repaired ``CAMPAIGN_ID`` beside the original.

    ``CAMPAIGN_ID`` is the line's own id in plain form, else that of its launch, else NULL.
    """
    campaigns = launch_campaigns(t).checkpoint(eager=True)  # one row per launch, used by three tables
    frames = {}
    for name in TABLES:
        table = getattr(t, name)
        joined = t.tag(table).withColumn("launch", plain_id("LAUNCH_ID")).join(campaigns, "launch", "left")
        repaired = F.when(_counted(), F.coalesce(plain_id("CAMPAIGN_ID"), "launch_campaign")).otherwise(F.col("CAMPAIGN_ID"))
        columns = [c for c in table.columns if c not in ("CAMPAIGN_ID", "file_day")]
        frames[name] = joined.select(*columns, repaired.alias("CAMPAIGN_ID"), F.col("CAMPAIGN_ID").alias(ORIGINAL), F.col("dt").alias("file_day"))
    frames["content_rules"] = t.content_rules.withColumn("file_day", day_of("source_file", t.layout))
    frames["feed_files"] = t.feed_files.withColumn("file_day", day_of("path", t.layout))
    store.replace(frames, ["file_day"], lambda part: True)


def recovered_lines(t: FeedTables) -> DataFrame:
    """Of stored repaired lines: per day, feed and campaign, the lines and how many of them got
    their campaign from their launch. Lines left without a campaign are counted under NULL."""
    lines = t.lines("CAMPAIGN_ID", ORIGINAL, tables=[getattr(t, name) for name in TABLES]).where(_counted())
    recovered = F.count(F.when(plain_id(ORIGINAL).isNull() & F.col("CAMPAIGN_ID").isNotNull(), 1))
    return lines.groupBy("dt", "feed", "CAMPAIGN_ID").agg(F.count("*").alias("lines"), recovered.alias("recovered"))


def _plain(c: str) -> str:
    trimmed = f"trim({c}, ' ')"
    digits = f"CASE WHEN regexp_full_match({trimmed}, '[0-9]+') THEN coalesce(nullif(ltrim({trimmed}, '0'), ''), '0') ELSE {trimmed} END"
    return f"nullif({S.clean(f'({digits})')}, '')"


CAMPAIGN_ID_RECOVERY_SQL = f"""WITH {S.lines_cte('every', ['LAUNCH_ID', 'CAMPAIGN_ID'], tables=TABLES)},
l AS (SELECT dt, feed, {_plain('LAUNCH_ID')} AS launch, {_plain('CAMPAIGN_ID')} AS own FROM every WHERE feed IS DISTINCT FROM 'customer'),
named AS (SELECT launch, own AS campaign, row_number() OVER (PARTITION BY launch ORDER BY count(*) DESC, own) AS place
  FROM l WHERE launch IS NOT NULL AND own IS NOT NULL GROUP BY launch, own)
SELECT dt, feed, coalesce(own, campaign) AS CAMPAIGN_ID, count(*) AS lines, count(*) FILTER (WHERE own IS NULL AND campaign IS NOT NULL) AS recovered
FROM l LEFT JOIN named ON named.launch = l.launch AND place = 1 GROUP BY ALL"""
