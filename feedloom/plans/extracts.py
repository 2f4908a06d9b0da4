"""Single-feed extracts: one aggregate per feed kind, run over every day at once.

* launch names concatenated in file order (``launch_state``),
* numeric signature ids summed per region and rule (``dynamic_content``),
* sends per launch and content variant, missing keys under '-1' (``sent``),
* event lines per launch (every event feed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.ids import clean, is_present, or_sentinel, strict_integer
from feedloom.plans import sql_parts as S
from feedloom.sources.tables import FeedTables

SIG = "DYNAMIC_CONTENT_SIGNATURE_ID"


def launch_name_extract(t: FeedTables) -> DataFrame:
    """Per day and launch: its campaign names concatenated in file order, repeats kept.

    File order is (source file key, line number). Missing names are skipped; a launch
    whose names are all missing gets NULL. The group is one launch's lines of one day.
    """
    ls = t.tag(t.launch_states.select("source_file", "line_no", "LAUNCH_ID", "CAMPAIGN_NAME"))
    ls = ls.where(F.col("dt").isNotNull() & is_present("LAUNCH_ID"))
    item = F.when(is_present("CAMPAIGN_NAME"), F.struct("source_file", "line_no", "CAMPAIGN_NAME"))
    g = ls.groupBy("dt", "LAUNCH_ID").agg(F.array_sort(F.collect_list(item)).alias("_items"))
    joined = F.array_join(F.transform("_items", lambda x: x["CAMPAIGN_NAME"]), "")
    return g.select("dt", "LAUNCH_ID", F.when(F.size("_items") > 0, joined).alias("CAMPAIGN_NAME"))


def content_signature_sums(t: FeedTables) -> DataFrame:
    """Per day, launch, region and rule: the sum of the integer signature ids, repeats included."""
    cr = t.tag(t.content_rules.select("source_file", "LAUNCH_ID", "SIGNATURE_ID", "REGION_NAME", "RULE_NAME"))
    cr = cr.where(F.col("dt").isNotNull() & is_present("LAUNCH_ID") & is_present("REGION_NAME") & is_present("RULE_NAME"))
    sig = strict_integer(clean("SIGNATURE_ID"), "SIGNATURE_ID")
    return cr.groupBy("dt", "LAUNCH_ID", "REGION_NAME", "RULE_NAME").agg(F.sum(sig).cast("decimal(38,0)").alias("SIGNATURE_ID"))


def sent_variant_extract(t: FeedTables) -> DataFrame:
    """Per day, launch and signature: send lines; a missing launch or signature becomes '-1'."""
    s = t.sent_lines("LAUNCH_ID", SIG)
    return (s.groupBy("dt", or_sentinel("LAUNCH_ID").alias("LAUNCH_ID"), or_sentinel(SIG).alias(SIG))
            .agg(F.count(F.lit(1)).alias("sent")))


def launch_event_extract(t: FeedTables) -> DataFrame:
    """Per day, event feed and present launch id: the number of event lines."""
    e = t.event_lines("LAUNCH_ID").where(is_present("LAUNCH_ID"))
    return e.groupBy("dt", "feed", "LAUNCH_ID").agg(F.count(F.lit(1)).alias("events"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LAUNCH_NAME_EXTRACT_SQL = f"""WITH l AS (SELECT {S.dt_of('source_file')} AS dt, LAUNCH_ID, source_file, line_no, CAMPAIGN_NAME
  FROM launch_states WHERE {S.dt_of('source_file')} IS NOT NULL AND {S.present('LAUNCH_ID')})
SELECT dt, LAUNCH_ID,
  CASE WHEN count({S.clean('CAMPAIGN_NAME')}) > 0
       THEN string_agg({S.clean('CAMPAIGN_NAME')}, '' ORDER BY source_file, line_no) END AS CAMPAIGN_NAME
FROM l GROUP BY dt, LAUNCH_ID"""

CONTENT_SIGNATURE_SUMS_SQL = f"""SELECT {S.dt_of('source_file')} AS dt, LAUNCH_ID, REGION_NAME, RULE_NAME,
  CAST(sum(CAST(trim({S.clean('SIGNATURE_ID')}) AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS SIGNATURE_ID
FROM content_rules WHERE {S.dt_of('source_file')} IS NOT NULL AND {S.present('LAUNCH_ID')} AND {S.present('REGION_NAME')}
  AND {S.present('RULE_NAME')}
GROUP BY ALL"""

SENT_VARIANT_EXTRACT_SQL = f"""SELECT {S.dt_of('source_file')} AS dt, coalesce({S.clean('LAUNCH_ID')}, '-1') AS LAUNCH_ID,
  coalesce({S.clean('DYNAMIC_CONTENT_SIGNATURE_ID')}, '-1') AS DYNAMIC_CONTENT_SIGNATURE_ID, count(*) AS sent
FROM sends WHERE {S.feed_of('source_file')} = 'sent' GROUP BY ALL"""

LAUNCH_EVENT_EXTRACT_SQL = f"""SELECT {S.dt_of('source_file')} AS dt, {S.feed_of('source_file')} AS feed, LAUNCH_ID, count(*) AS events
FROM engagements WHERE {S.dt_of('source_file')} IS NOT NULL AND {S.present('LAUNCH_ID')} GROUP BY ALL"""
