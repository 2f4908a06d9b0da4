"""Launch-grain reports: the daily launch and content report and its building blocks.

A *launch* is one mailing of a campaign; a *signature* is one content variant of a launch,
and a variant applies a *rule* to each content *region*. ``launch_state`` (launch names) and
``dynamic_content`` (content rules) are same-day dimensions here, not counted feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.ids import clean, is_present, or_sentinel
from feedloom.operators.counting import wide_counts
from feedloom.plans import sql_parts as S
from feedloom.sources.tables import FeedTables

SIG = "DYNAMIC_CONTENT_SIGNATURE_ID"


def _facts_and_days(t: FeedTables):
    return t.facts(), t.report_days()


def distinct_launch_names(t: FeedTables) -> DataFrame:
    """Per day, the distinct (launch, campaign name) pairs; null tokens read as NULL."""
    ls = t.tag(t.launch_states.select("source_file", "LAUNCH_ID", "CAMPAIGN_NAME"))
    return (ls.where(F.col("dt").isNotNull())
            .select("dt", clean("LAUNCH_ID").alias("LAUNCH_ID"), clean("CAMPAIGN_NAME").alias("CAMPAIGN_NAME"))
            .distinct())


def distinct_content_rules(t: FeedTables) -> DataFrame:
    """Per day, the distinct content rule lines; null tokens (RULE_NAME 'NULL' too) read as NULL."""
    cr = t.tag(t.content_rules.select("source_file", "LAUNCH_ID", "SIGNATURE_ID", "REGION_NAME", "RULE_NAME"))
    cols = ["LAUNCH_ID", "SIGNATURE_ID", "REGION_NAME", "RULE_NAME"]
    return cr.where(F.col("dt").isNotNull()).select("dt", *[clean(c).alias(c) for c in cols]).distinct()


def variant_sends(t: FeedTables, days: DataFrame | None = None) -> DataFrame:
    """Sent lines per day, launch and signature; a missing launch or signature counts as '-1'."""
    s = t.sent_lines("LAUNCH_ID", SIG)
    if days is not None:
        s = s.join(days, "dt", "left_semi")
    return (s.groupBy("dt", or_sentinel("LAUNCH_ID").alias("LAUNCH_ID"), or_sentinel(SIG).alias(SIG))
            .agg(F.count(F.lit(1)).alias("sent")))


def launch_event_counts(t: FeedTables, feeds: list[str], days: DataFrame | None = None) -> DataFrame:
    """Per day and present launch id, one line count per event feed (NULL when zero)."""
    e = t.event_lines("LAUNCH_ID", feeds=feeds).where(is_present("LAUNCH_ID"))
    if days is not None:
        e = e.join(days, "dt", "left_semi")
    return wide_counts(e, ["dt", "LAUNCH_ID"], feeds)


def launch_content_report(t: FeedTables, keep_unnamed: bool = False) -> DataFrame:
    """Per day, launch and variant: sends, launch event counts, content rules and campaign name.

    Variant sends are full-outer joined to launch-level event counts, so a launch's event
    counts repeat on each of its variant rows and must not be summed. The content rules
    are left-joined on launch and signature ('-1' and NULL match nothing), then the
    launch names are inner-joined (left-joined with ``keep_unnamed``), so a launch with
    two names that day gives two rows.
    """
    facts, days = _facts_and_days(t)
    feeds = t.layout.event_feeds(facts.feeds)
    sends = variant_sends(t, days)
    events = launch_event_counts(t, feeds, days)
    both = sends.join(events, ["dt", "LAUNCH_ID"], "full")
    # '-1' stands for a missing id in the sends, so it never matches a rule or a name
    content = (distinct_content_rules(t).where((F.col("SIGNATURE_ID") != "-1") & (F.col("LAUNCH_ID") != "-1"))
               .withColumnRenamed("SIGNATURE_ID", SIG))
    with_rules = both.join(content, ["dt", "LAUNCH_ID", SIG], "left")
    names = distinct_launch_names(t).where(F.col("LAUNCH_ID") != "-1")
    named = with_rules.join(names, ["dt", "LAUNCH_ID"], "left" if keep_unnamed else "inner")
    return named.select("dt", "LAUNCH_ID", SIG, "sent", *feeds, "REGION_NAME", "RULE_NAME", "CAMPAIGN_NAME")


def launch_daily_report(t: FeedTables) -> DataFrame:
    """Per report day and launch: lines of sent and of each event feed, side by side."""
    facts, days = _facts_and_days(t)
    feeds = [t.layout.anchor] + t.layout.event_feeds(facts.feeds)
    lines = t.lines("LAUNCH_ID", tables=[t.sends, t.engagements]).where(is_present("LAUNCH_ID"))
    return wide_counts(lines.join(days, "dt", "left_semi"), ["dt", "LAUNCH_ID"], feeds)


def unnamed_launch_report(t: FeedTables) -> DataFrame:
    """Launches whose sends the launch report drops: no launch_state line that day."""
    _, days = _facts_and_days(t)
    sent = (t.sent_lines("LAUNCH_ID").where(is_present("LAUNCH_ID")).join(days, "dt", "left_semi")
            .groupBy("dt", "LAUNCH_ID").agg(F.count(F.lit(1)).alias("sent")))
    named_days = distinct_launch_names(t).where(F.col("LAUNCH_ID").isNotNull()).select("dt", "LAUNCH_ID").distinct()
    named_any = named_days.select("LAUNCH_ID").distinct().withColumn("named_other_day", F.lit(True))
    return (sent.join(named_days, ["dt", "LAUNCH_ID"], "left_anti")
            .join(named_any, "LAUNCH_ID", "left")
            .select("dt", "LAUNCH_ID", "sent", F.coalesce("named_other_day", F.lit(False)).alias("named_other_day")))


def _named_lines(t: FeedTables) -> DataFrame:
    ls = t.tag(t.launch_states.select("source_file", "LAUNCH_ID", "CAMPAIGN_NAME"))
    return ls.where(F.col("dt").isNotNull() & is_present("CAMPAIGN_NAME")).select("dt", "LAUNCH_ID", "CAMPAIGN_NAME")


def launch_name_conflicts(t: FeedTables) -> DataFrame:
    """Launches that carry two or more distinct campaign names over all days."""
    per_day = _named_lines(t).groupBy("LAUNCH_ID", "dt").agg(
        F.collect_set("CAMPAIGN_NAME").alias("day_names"))
    per_launch = per_day.groupBy("LAUNCH_ID").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("day_names")))).alias("names"),
        (F.max(F.size("day_names")) >= 2).alias("same_day"),
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    return (per_launch.withColumn("name_count", F.size("names").cast("bigint"))
            .where(F.col("name_count") >= 2)
            .select("LAUNCH_ID", "names", "name_count", "same_day", "first_dt", "last_dt"))


def launch_name_history(t: FeedTables) -> DataFrame:
    """Per launch and name: first and last day, days seen, and whether it is current."""
    h = _named_lines(t).groupBy("LAUNCH_ID", "CAMPAIGN_NAME").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"), F.count_distinct("dt").alias("days"))
    latest = F.max("last_dt").over(Window.partitionBy("LAUNCH_ID"))
    return h.withColumn("is_current", F.col("last_dt") == latest)


def signature_rule_coverage(t: FeedTables) -> DataFrame:
    """Per day and launch: sends, sends with a signature, and sends whose signature has rules."""
    s = (t.sent_lines("LAUNCH_ID", SIG).where(is_present("LAUNCH_ID"))
         .groupBy("dt", "LAUNCH_ID", clean(SIG).alias("sig")).agg(F.count(F.lit(1)).alias("n")))
    rules = (distinct_content_rules(t).where(F.col("LAUNCH_ID").isNotNull() & F.col("SIGNATURE_ID").isNotNull())
             .select("dt", "LAUNCH_ID", F.col("SIGNATURE_ID").alias("sig")).distinct()
             .withColumn("has_rule", F.lit(True)))
    j = s.join(rules, ["dt", "LAUNCH_ID", "sig"], "left")
    hr = F.col("has_rule").isNotNull()
    return j.groupBy("dt", "LAUNCH_ID").agg(
        F.sum("n").cast("bigint").alias("sent"),
        F.coalesce(F.sum(F.when(F.col("sig").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("sent_with_signature"),
        F.coalesce(F.sum(F.when(hr, F.col("n"))), F.lit(0)).cast("bigint").alias("sent_with_rules"),
        F.count("sig").alias("signatures"),
        F.count(F.when(hr, F.col("sig"))).alias("signatures_with_rules"))


def region_rule_sends(t: FeedTables) -> DataFrame:
    """Per day, region and rule: sends whose variant applied that rule, and launches."""
    s = (t.sent_lines("LAUNCH_ID", SIG).where(is_present("LAUNCH_ID") & is_present(SIG))
         .groupBy("dt", "LAUNCH_ID", F.col(SIG).alias("SIGNATURE_ID")).agg(F.count(F.lit(1)).alias("n")))
    rules = (distinct_content_rules(t).dropna(subset=["LAUNCH_ID", "SIGNATURE_ID", "REGION_NAME", "RULE_NAME"])
             .select("dt", "LAUNCH_ID", "SIGNATURE_ID", "REGION_NAME", "RULE_NAME").distinct())
    return (s.join(rules, ["dt", "LAUNCH_ID", "SIGNATURE_ID"])
            .groupBy("dt", "REGION_NAME", "RULE_NAME")
            .agg(F.sum("n").cast("bigint").alias("sends"), F.count_distinct("LAUNCH_ID").alias("launches")))


def region_rule_catalog(t: FeedTables) -> DataFrame:
    """Per region and rule in use: launches, signatures and the span of days."""
    cr = t.tag(t.content_rules.select("source_file", "LAUNCH_ID", "SIGNATURE_ID", "REGION_NAME", "RULE_NAME"))
    cr = cr.where(F.col("dt").isNotNull() & is_present("REGION_NAME") & is_present("RULE_NAME"))
    return cr.groupBy("REGION_NAME", "RULE_NAME").agg(
        F.count_distinct(clean("LAUNCH_ID")).alias("launches"),
        F.count_distinct(clean("SIGNATURE_ID")).alias("signatures"),
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))


def launch_variant_split(t: FeedTables) -> DataFrame:
    """Per day and launch, each variant's share of the launch's sends that day."""
    v = (t.sent_lines("LAUNCH_ID", SIG).where(is_present("LAUNCH_ID"))
         .groupBy("dt", "LAUNCH_ID", or_sentinel(SIG).alias(SIG)).agg(F.count(F.lit(1)).alias("sent")))
    total = F.sum("sent").over(Window.partitionBy("dt", "LAUNCH_ID"))
    return v.withColumn("share", (F.col("sent") / total).cast("double"))


def campaign_launch_map(t: FeedTables) -> DataFrame:
    """Each (campaign, launch) pair of the sent feed with its span, lines and recipients."""
    s = t.sent_lines("RIID", "CAMPAIGN_ID", "LAUNCH_ID").where(is_present("CAMPAIGN_ID") & is_present("LAUNCH_ID"))
    return s.groupBy("CAMPAIGN_ID", "LAUNCH_ID").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.count(F.lit(1)).alias("sent"), F.count_distinct("RIID").alias("recipients"))


def launch_campaign_conflicts(t: FeedTables) -> DataFrame:
    """Launches whose sent lines name two or more distinct campaign ids (exact text)."""
    s = t.sent_lines("CAMPAIGN_ID", "LAUNCH_ID").where(is_present("CAMPAIGN_ID") & is_present("LAUNCH_ID"))
    per_pair = s.groupBy("LAUNCH_ID", "CAMPAIGN_ID").agg(F.count(F.lit(1)).alias("n"))
    return (per_pair.groupBy("LAUNCH_ID").agg(F.array_sort(F.collect_list("CAMPAIGN_ID")).alias("campaign_ids"),
                                              F.sum("n").cast("bigint").alias("lines"))
            .where(F.size("campaign_ids") >= 2))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _launch_content_sql(keep_unnamed: bool) -> str:
    feeds = S.EVENT_FEEDS
    e_counts = ",\n".join(
        f"e_{f} AS (SELECT dt, {S.clean('LAUNCH_ID')} AS LAUNCH_ID, COUNT(*) AS n FROM ev WHERE feed = '{f}' GROUP BY ALL)"
        for f in feeds)
    e_joins = "\n".join(f"LEFT JOIN e_{f} ON e_{f}.dt = ek.dt AND e_{f}.LAUNCH_ID = ek.LAUNCH_ID" for f in feeds)
    e_cols = ", ".join(f"CAST(e_{f}.n AS BIGINT) AS {S.q(f)}" for f in feeds)
    join = "LEFT JOIN" if keep_unnamed else "JOIN"
    return f"""WITH {S.MANIFEST_CTE},
{S.lines_cte('all_lines', ['LAUNCH_ID', 'DYNAMIC_CONTENT_SIGNATURE_ID', 'SIGNATURE_ID', 'REGION_NAME', 'RULE_NAME', 'CAMPAIGN_NAME'])},
sl AS (SELECT * FROM all_lines WHERE feed = 'sent' AND dt IN (SELECT dt FROM report_days)),
s AS (SELECT dt, coalesce({S.clean('LAUNCH_ID')}, '-1') AS LAUNCH_ID, coalesce({S.clean('DYNAMIC_CONTENT_SIGNATURE_ID')}, '-1') AS sig,
      COUNT(*) AS sent FROM sl GROUP BY ALL),
ev AS (SELECT * FROM all_lines WHERE feed IN ({", ".join("'" + f + "'" for f in feeds)}) AND {S.present('LAUNCH_ID')}
       AND dt IN (SELECT dt FROM report_days)),
{e_counts},
ek AS (SELECT DISTINCT dt, LAUNCH_ID FROM ev),
e AS (SELECT ek.dt, ek.LAUNCH_ID, {e_cols} FROM ek {e_joins}),
j2 AS (SELECT coalesce(s.dt, e.dt) AS dt, coalesce(s.LAUNCH_ID, e.LAUNCH_ID) AS LAUNCH_ID, s.sig, CAST(s.sent AS BIGINT) AS sent,
       {", ".join(f"e.{S.q(f)}" for f in feeds)}
       FROM s FULL OUTER JOIN e ON s.dt = e.dt AND s.LAUNCH_ID = e.LAUNCH_ID),
c AS (SELECT DISTINCT dt, {S.clean('LAUNCH_ID')} AS LAUNCH_ID, {S.clean('SIGNATURE_ID')} AS SIGNATURE_ID,
      {S.clean('REGION_NAME')} AS REGION_NAME, {S.clean('RULE_NAME')} AS RULE_NAME FROM all_lines WHERE feed = 'dynamic_content'),
n AS (SELECT DISTINCT dt, {S.clean('LAUNCH_ID')} AS LAUNCH_ID, {S.clean('CAMPAIGN_NAME')} AS CAMPAIGN_NAME
      FROM all_lines WHERE feed = 'launch_state')
SELECT j2.dt, j2.LAUNCH_ID, j2.sig AS DYNAMIC_CONTENT_SIGNATURE_ID, j2.sent, {", ".join(f"j2.{S.q(f)}" for f in feeds)},
  c.REGION_NAME, c.RULE_NAME, n.CAMPAIGN_NAME
FROM j2
LEFT JOIN c ON c.dt = j2.dt AND c.LAUNCH_ID = j2.LAUNCH_ID AND c.SIGNATURE_ID = j2.sig AND j2.sig <> '-1'
  AND j2.LAUNCH_ID <> '-1'
{join} n ON n.dt = j2.dt AND n.LAUNCH_ID = j2.LAUNCH_ID AND j2.LAUNCH_ID <> '-1'"""


LAUNCH_CONTENT_REPORT_SQL = _launch_content_sql(keep_unnamed=False)
LAUNCH_CONTENT_REPORT_KEEP_UNNAMED_SQL = _launch_content_sql(keep_unnamed=True)

DISTINCT_LAUNCH_NAMES_SQL = f"""SELECT DISTINCT {S.dt_of('source_file')} AS dt, {S.clean('LAUNCH_ID')} AS LAUNCH_ID,
  {S.clean('CAMPAIGN_NAME')} AS CAMPAIGN_NAME FROM launch_states WHERE {S.dt_of('source_file')} IS NOT NULL"""

DISTINCT_CONTENT_RULES_SQL = f"""SELECT DISTINCT {S.dt_of('source_file')} AS dt, {S.clean('LAUNCH_ID')} AS LAUNCH_ID,
  {S.clean('SIGNATURE_ID')} AS SIGNATURE_ID, {S.clean('REGION_NAME')} AS REGION_NAME, {S.clean('RULE_NAME')} AS RULE_NAME
FROM content_rules WHERE {S.dt_of('source_file')} IS NOT NULL"""

LAUNCH_DAILY_REPORT_SQL = f"""WITH {S.MANIFEST_CTE},
{S.lines_cte('l', ['LAUNCH_ID'], tables=('sends', 'engagements'))}
SELECT dt, LAUNCH_ID, {", ".join(f"CAST(sum(CASE WHEN feed = '{f}' THEN 1 END) AS BIGINT) AS {S.q(f)}" for f in ("sent",) + S.EVENT_FEEDS)}
FROM l WHERE {S.present('LAUNCH_ID')} AND dt IN (SELECT dt FROM report_days)
  AND feed IN ('sent', {", ".join("'" + f + "'" for f in S.EVENT_FEEDS)})
GROUP BY dt, LAUNCH_ID"""

UNNAMED_LAUNCH_REPORT_SQL = f"""WITH {S.MANIFEST_CTE},
s AS (SELECT {S.dt_of('source_file')} AS dt, LAUNCH_ID, count(*) AS sent FROM sends
      WHERE {S.feed_of('source_file')} = 'sent' AND {S.present('LAUNCH_ID')} GROUP BY ALL),
n AS (SELECT DISTINCT {S.dt_of('source_file')} AS dt, LAUNCH_ID FROM launch_states
      WHERE {S.present('LAUNCH_ID')} AND {S.dt_of('source_file')} IS NOT NULL)
SELECT s.dt, s.LAUNCH_ID, s.sent, EXISTS (SELECT 1 FROM n WHERE n.LAUNCH_ID = s.LAUNCH_ID AND n.dt <> s.dt) AS named_other_day
FROM s WHERE s.dt IN (SELECT dt FROM report_days)
  AND NOT EXISTS (SELECT 1 FROM n WHERE n.LAUNCH_ID = s.LAUNCH_ID AND n.dt = s.dt)"""

_NAMED = f"""named AS (SELECT {S.dt_of('source_file')} AS dt, LAUNCH_ID, CAMPAIGN_NAME FROM launch_states
  WHERE {S.dt_of('source_file')} IS NOT NULL AND {S.present('CAMPAIGN_NAME')})"""

LAUNCH_NAME_CONFLICTS_SQL = f"""WITH {_NAMED},
d AS (SELECT LAUNCH_ID, dt, count(DISTINCT CAMPAIGN_NAME) AS k FROM named GROUP BY ALL)
SELECT LAUNCH_ID, list_sort(list_distinct(list(CAMPAIGN_NAME))) AS names, count(DISTINCT CAMPAIGN_NAME) AS name_count,
  (SELECT max(k) FROM d WHERE d.LAUNCH_ID = named.LAUNCH_ID) >= 2 AS same_day, min(dt) AS first_dt, max(dt) AS last_dt
FROM named GROUP BY LAUNCH_ID HAVING count(DISTINCT CAMPAIGN_NAME) >= 2"""

LAUNCH_NAME_HISTORY_SQL = f"""WITH {_NAMED},
h AS (SELECT LAUNCH_ID, CAMPAIGN_NAME, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS days FROM named GROUP BY ALL),
m AS (SELECT LAUNCH_ID, max(dt) AS top FROM named GROUP BY ALL)
SELECT h.LAUNCH_ID, h.CAMPAIGN_NAME, h.first_dt, h.last_dt, h.days,
  EXISTS (SELECT 1 FROM named x JOIN m ON m.LAUNCH_ID = x.LAUNCH_ID AND x.dt = m.top
          WHERE x.LAUNCH_ID = h.LAUNCH_ID AND x.CAMPAIGN_NAME = h.CAMPAIGN_NAME) AS is_current
FROM h"""

_SENT = f"""sl AS (SELECT {S.dt_of('source_file')} AS dt, * FROM sends WHERE {S.feed_of('source_file')} = 'sent')"""
_RULES = f"""cr AS (SELECT DISTINCT {S.dt_of('source_file')} AS dt, {S.clean('LAUNCH_ID')} AS LAUNCH_ID, {S.clean('SIGNATURE_ID')} AS SIGNATURE_ID,
  {S.clean('REGION_NAME')} AS REGION_NAME, {S.clean('RULE_NAME')} AS RULE_NAME FROM content_rules WHERE {S.dt_of('source_file')} IS NOT NULL)"""

SIGNATURE_RULE_COVERAGE_SQL = f"""WITH {_SENT}, {_RULES},
x AS (SELECT sl.dt, sl.LAUNCH_ID, {S.clean('DYNAMIC_CONTENT_SIGNATURE_ID')} AS sig,
  EXISTS (SELECT 1 FROM cr WHERE cr.dt = sl.dt AND cr.LAUNCH_ID = sl.LAUNCH_ID AND cr.SIGNATURE_ID = {S.clean('sl.DYNAMIC_CONTENT_SIGNATURE_ID')}) AS hr
  FROM sl WHERE {S.present('LAUNCH_ID')})
SELECT dt, LAUNCH_ID, count(*) AS sent, count(sig) AS sent_with_signature, count(*) FILTER (WHERE hr) AS sent_with_rules,
  count(DISTINCT sig) AS signatures, count(DISTINCT sig) FILTER (WHERE hr) AS signatures_with_rules
FROM x GROUP BY dt, LAUNCH_ID"""

REGION_RULE_SENDS_SQL = f"""WITH {_SENT}, {_RULES},
r AS (SELECT * FROM cr WHERE LAUNCH_ID IS NOT NULL AND SIGNATURE_ID IS NOT NULL AND REGION_NAME IS NOT NULL AND RULE_NAME IS NOT NULL)
SELECT sl.dt, r.REGION_NAME, r.RULE_NAME, count(*) AS sends, count(DISTINCT sl.LAUNCH_ID) AS launches
FROM sl JOIN r ON r.dt = sl.dt AND r.LAUNCH_ID = sl.LAUNCH_ID AND r.SIGNATURE_ID = sl.DYNAMIC_CONTENT_SIGNATURE_ID
WHERE {S.present('sl.LAUNCH_ID')} AND {S.present('sl.DYNAMIC_CONTENT_SIGNATURE_ID')}
GROUP BY ALL"""

REGION_RULE_CATALOG_SQL = f"""SELECT REGION_NAME, RULE_NAME, count(DISTINCT {S.clean('LAUNCH_ID')}) AS launches,
  count(DISTINCT {S.clean('SIGNATURE_ID')}) AS signatures, min({S.dt_of('source_file')}) AS first_dt, max({S.dt_of('source_file')}) AS last_dt
FROM content_rules WHERE {S.dt_of('source_file')} IS NOT NULL AND {S.present('REGION_NAME')} AND {S.present('RULE_NAME')}
GROUP BY ALL"""

LAUNCH_VARIANT_SPLIT_SQL = f"""WITH {_SENT},
v AS (SELECT dt, LAUNCH_ID, coalesce({S.clean('DYNAMIC_CONTENT_SIGNATURE_ID')}, '-1') AS DYNAMIC_CONTENT_SIGNATURE_ID, count(*) AS sent
      FROM sl WHERE {S.present('LAUNCH_ID')} GROUP BY ALL)
SELECT *, CAST(sent AS DOUBLE) / sum(sent) OVER (PARTITION BY dt, LAUNCH_ID) AS share FROM v"""

CAMPAIGN_LAUNCH_MAP_SQL = f"""WITH {_SENT}
SELECT CAMPAIGN_ID, LAUNCH_ID, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS sent, count(DISTINCT RIID) AS recipients
FROM sl WHERE {S.present('CAMPAIGN_ID')} AND {S.present('LAUNCH_ID')} GROUP BY ALL"""

LAUNCH_CAMPAIGN_CONFLICTS_SQL = f"""WITH {_SENT}
SELECT LAUNCH_ID, list_sort(list_distinct(list(CAMPAIGN_ID))) AS campaign_ids, count(*) AS lines
FROM sl WHERE {S.present('CAMPAIGN_ID')} AND {S.present('LAUNCH_ID')} GROUP BY LAUNCH_ID HAVING count(DISTINCT CAMPAIGN_ID) >= 2"""
