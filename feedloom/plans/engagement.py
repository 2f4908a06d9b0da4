"""Recipient and launch engagement reports: funnels, clicks, conversions and send timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.ids import is_present, or_sentinel
from feedloom.operators.matching import latest_earlier
from feedloom.plans import sql_parts as S
from feedloom.sources.tables import FeedTables

TS = "EVENT_CAPTURED_DT"


def recipient_send_frequency(t: FeedTables) -> DataFrame:
    """Per day, how many recipients received 1, 2, 3, ... distinct launches."""
    s = t.sent_lines("RIID", "LAUNCH_ID").where(is_present("LAUNCH_ID"))
    per_recipient = s.select("dt", "RIID", "LAUNCH_ID").distinct().groupBy("dt", "RIID").agg(
        F.count(F.lit(1)).cast("int").alias("launches_received"))
    return per_recipient.groupBy("dt", "launches_received").agg(F.count(F.lit(1)).alias("recipients"))


def recipient_engagement_summary(t: FeedTables) -> DataFrame:
    """Per recipient: sends and engagement lines, and the latest send, open and click times."""
    lines = t.lines("RIID", TS, tables=[t.sends, t.engagements]).where(
        F.col("feed").isin("sent", "open", "click", "convert", "bounce"))

    def n(feed: str, name: str) -> F.Column:
        return F.count(F.when(F.col("feed") == feed, 1)).alias(name)

    def last(feed: str, name: str) -> F.Column:
        return F.max(F.when(F.col("feed") == feed, F.col(TS))).alias(name)

    return lines.groupBy(F.col("RIID").cast("bigint").alias("RIID")).agg(
        n("sent", "sent"), n("open", "opens"), n("click", "clicks"), n("convert", "converts"), n("bounce", "bounces"),
        last("sent", "last_sent_at"), last("open", "last_open_at"), last("click", "last_click_at"))


def bounce_days(t: FeedTables) -> DataFrame:
    """Per recipient and file day: bounce lines and first and last capture times.

    This is the persistent grain of the suppression list: merging a day replaces that day's
    rows, so a day merged twice changes nothing and days may arrive in any order.
    """
    b = t.event_lines("RIID", TS, feeds=["bounce"])
    return b.groupBy("RIID", "dt").agg(F.count(F.lit(1)).alias("bounces"), F.min(TS).alias("first_bounce_at"),
                                       F.max(TS).alias("last_bounce_at"))


def suppression_list(days: DataFrame) -> DataFrame:
    """The suppression list from per-day bounce rows."""
    return days.groupBy("RIID").agg(
        F.sum("bounces").cast("bigint").alias("bounces"), F.count_distinct("dt").alias("bounce_days"),
        F.min("first_bounce_at").alias("first_bounce_at"), F.max("last_bounce_at").alias("last_bounce_at"),
        F.max("dt").alias("last_dt"))


def bounce_suppression_list(t: FeedTables) -> DataFrame:
    return suppression_list(bounce_days(t))


def click_url_report(t: FeedTables) -> DataFrame:
    """Per launch and clicked link (trimmed, case kept): clicks, clickers and first click."""
    c = t.event_lines("RIID", "LAUNCH_ID", TS, "LINK_URL", feeds=["click"]).where(
        is_present("LAUNCH_ID") & F.col("LINK_URL").isNotNull())
    url = F.regexp_replace("LINK_URL", r"^\s+|\s+$", "")
    return c.groupBy("LAUNCH_ID", url.alias("url")).agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("RIID").alias("clickers"), F.min(TS).alias("first_click_at"))


def matched_conversions(t: FeedTables) -> DataFrame:
    """Convert lines with present launch and time, with the time of their send: the same
    recipient's latest send of that launch not after the conversion, on any day.

    One row per distinct (recipient, launch, time) with ``n`` lines: copies are collapsed
    before the per-key ordering, so duplicated lines never pile up in one window.
    """
    conv = (t.event_lines("RIID", "LAUNCH_ID", TS, feeds=["convert"]).where(is_present("LAUNCH_ID") & F.col(TS).isNotNull())
            .groupBy("RIID", "LAUNCH_ID", TS).agg(F.count(F.lit(1)).alias("n")))
    sends = (t.sent_lines("RIID", "LAUNCH_ID", TS).where(is_present("LAUNCH_ID") & F.col(TS).isNotNull())
             .select("RIID", "LAUNCH_ID", TS).distinct())
    m = latest_earlier(conv, sends, ["RIID", "LAUNCH_ID"], TS, carry=("n",))
    lag = F.timestamp_diff("MICROSECOND", F.col("matched_at"), F.col(TS)) / F.lit(1_000_000.0)
    return m.withColumn("lag_seconds", lag)


def conversion_lag(t: FeedTables) -> DataFrame:
    """Per launch: conversions, those matched to a send, and mean and largest lag in seconds."""
    m = matched_conversions(t)
    matched_n = F.when(F.col("matched_at").isNotNull(), F.col("n"))
    return m.groupBy("LAUNCH_ID").agg(
        F.sum("n").cast("bigint").alias("converts"),
        F.coalesce(F.sum(matched_n), F.lit(0)).cast("bigint").alias("matched"),
        (F.sum(F.col("lag_seconds") * F.col("n")) / F.sum(matched_n)).alias("avg_lag_seconds"),
        F.floor(F.max("lag_seconds")).cast("bigint").alias("max_lag_seconds"))


def approx_conversion_lag_quantiles(t: FeedTables, accuracy: int = 10_000) -> DataFrame:
    """Per launch: matched conversions and approximate median and 90th percentile lag.

    ``percentile_approx`` keeps a bounded summary per launch (partially aggregated before
    the shuffle); its rank error is at most ``matched / accuracy``. Collapsed copies are
    expanded back to lines only after the matching window.
    """
    m = (matched_conversions(t).where(F.col("matched_at").isNotNull())
         .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))))
    q = F.percentile_approx("lag_seconds", [0.5, 0.9], accuracy)
    return m.groupBy("LAUNCH_ID").agg(F.count(F.lit(1)).alias("matched"), q.alias("_q")).select(
        "LAUNCH_ID", "matched", F.col("_q")[0].cast("double").alias("p50_lag_seconds"),
        F.col("_q")[1].cast("double").alias("p90_lag_seconds"))


def top_launches_by_clicks(t: FeedTables, k: int = 20) -> DataFrame:
    """Launches ranked by click lines (rank = 1 + launches with more clicks), ties at the
    boundary kept. The rank filter lets Spark keep only the top rows of each partition
    before the single global ordering."""
    c = t.event_lines("RIID", "LAUNCH_ID", feeds=["click"]).where(is_present("LAUNCH_ID"))
    per = c.groupBy("LAUNCH_ID").agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("RIID").alias("clickers"))
    ranked = per.withColumn("rank", F.rank().over(Window.orderBy(F.col("clicks").desc())).cast("int"))
    return ranked.where(F.col("rank") <= k).select("rank", "LAUNCH_ID", "clicks", "clickers")


FUNNEL_FEEDS = ["sent", "open", "click", "convert", "bounce"]


def launch_lifetime_funnel(t: FeedTables) -> DataFrame:
    """Per launch over all days: lines and distinct recipients of sends, opens and clicks,
    and lines of conversions and bounces (0 when none).

    Lines are first reduced to (launch, feed, recipient) with their counts, so the distinct
    counts need no expansion and a hot launch spreads over recipients in the first shuffle.
    """
    lines = t.lines("RIID", "LAUNCH_ID", tables=[t.sends, t.engagements]).where(
        F.col("feed").isin(FUNNEL_FEEDS) & is_present("LAUNCH_ID"))
    per = lines.groupBy("LAUNCH_ID", "feed", "RIID").agg(F.count(F.lit(1)).alias("n"))

    def total(feed: str, name: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("feed") == feed, F.col("n"))), F.lit(0)).cast("bigint").alias(name)

    def people(feed: str, name: str) -> F.Column:
        return F.count(F.when(F.col("feed") == feed, 1)).alias(name)

    return per.groupBy("LAUNCH_ID").agg(
        total("sent", "sent"), people("sent", "sent_recipients"), total("open", "opens"), people("open", "openers"),
        total("click", "clicks"), people("click", "clickers"), total("convert", "converts"), total("bounce", "bounces"))


def launch_response_curve(t: FeedTables) -> DataFrame:
    """Per launch and day offset from its first send day: open lines and their running total."""
    sends = t.sent_lines("LAUNCH_ID", TS).where(is_present("LAUNCH_ID") & F.col(TS).isNotNull())
    send_day = sends.groupBy("LAUNCH_ID").agg(F.min(F.to_date(TS)).alias("send_day"))
    opens = (t.event_lines("LAUNCH_ID", TS, feeds=["open"]).where(is_present("LAUNCH_ID") & F.col(TS).isNotNull())
             .groupBy("LAUNCH_ID", F.to_date(TS).alias("day")).agg(F.count(F.lit(1)).alias("n")))
    j = opens.join(send_day, "LAUNCH_ID").withColumn("days_since_send", F.datediff("day", "send_day").cast("int"))
    per = j.groupBy("LAUNCH_ID", "days_since_send").agg(F.sum("n").cast("bigint").alias("opens"))
    w = Window.partitionBy("LAUNCH_ID").orderBy("days_since_send").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("cum_opens", F.sum("opens").over(w).cast("bigint"))


def variant_engagement_report(t: FeedTables) -> DataFrame:
    """Per launch and content variant: recipients sent that variant, and how many of them
    opened, clicked or converted on the launch (any day), with the shares.

    Both sides are first reduced to one row per (launch, recipient), so they are joined
    co-partitioned on that key and a hot launch spreads over its recipients. A recipient
    sent two variants counts for both; a missing signature is reported as '-1'.
    """
    sent = (t.sent_lines("RIID", "LAUNCH_ID", "DYNAMIC_CONTENT_SIGNATURE_ID").where(is_present("LAUNCH_ID"))
            .groupBy("LAUNCH_ID", "RIID").agg(
                F.collect_set(or_sentinel("DYNAMIC_CONTENT_SIGNATURE_ID")).alias("variants")))
    acted = (t.event_lines("RIID", "LAUNCH_ID", feeds=["open", "click", "convert"]).where(is_present("LAUNCH_ID"))
             .groupBy("LAUNCH_ID", "RIID").agg(*[F.max(F.col("feed") == f).alias(f) for f in ("open", "click", "convert")]))
    per = (sent.join(acted, ["LAUNCH_ID", "RIID"], "left")
           .select("LAUNCH_ID", F.explode("variants").alias("DYNAMIC_CONTENT_SIGNATURE_ID"), "open", "click", "convert"))
    out = per.groupBy("LAUNCH_ID", "DYNAMIC_CONTENT_SIGNATURE_ID").agg(
        F.count(F.lit(1)).alias("recipients"), F.count_if(F.col("open")).alias("openers"),
        F.count_if(F.col("click")).alias("clickers"), F.count_if(F.col("convert")).alias("converters"))
    def share(c: str, name: str) -> F.Column:
        return (F.col(c) / F.col("recipients")).cast("double").alias(name)

    return out.select("*", share("openers", "open_rate"), share("clickers", "click_rate"),
                      share("converters", "convert_rate"))


def send_hour_profile(t: FeedTables) -> DataFrame:
    """Per campaign and hour of capture: send lines and their share of the campaign's sends."""
    s = t.sent_lines("CAMPAIGN_ID", TS).where(is_present("CAMPAIGN_ID") & F.col(TS).isNotNull())
    per = s.groupBy("CAMPAIGN_ID", F.hour(TS).cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("sent"))
    total = F.sum("sent").over(Window.partitionBy("CAMPAIGN_ID"))
    return per.withColumn("share", (F.col("sent") / total).cast("double"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_EV = S.lines_cte("ev", ["RIID", "CAMPAIGN_ID", "LAUNCH_ID", TS, "LINK_URL"], tables=("sends", "engagements"))

RECIPIENT_SEND_FREQUENCY_SQL = f"""WITH {_EV},
r AS (SELECT dt, RIID, count(DISTINCT LAUNCH_ID) AS k FROM ev WHERE feed = 'sent' AND {S.present('LAUNCH_ID')} GROUP BY ALL)
SELECT dt, CAST(k AS INTEGER) AS launches_received, count(*) AS recipients FROM r GROUP BY ALL"""

RECIPIENT_ENGAGEMENT_SUMMARY_SQL = f"""WITH {_EV}
SELECT RIID, count(*) FILTER (WHERE feed = 'sent') AS sent, count(*) FILTER (WHERE feed = 'open') AS opens,
  count(*) FILTER (WHERE feed = 'click') AS clicks, count(*) FILTER (WHERE feed = 'convert') AS converts,
  count(*) FILTER (WHERE feed = 'bounce') AS bounces, max({TS}) FILTER (WHERE feed = 'sent') AS last_sent_at,
  max({TS}) FILTER (WHERE feed = 'open') AS last_open_at, max({TS}) FILTER (WHERE feed = 'click') AS last_click_at
FROM ev WHERE feed IN ('sent', 'open', 'click', 'convert', 'bounce') GROUP BY RIID"""

BOUNCE_SUPPRESSION_LIST_SQL = f"""WITH {_EV}
SELECT RIID, count(*) AS bounces, count(DISTINCT dt) AS bounce_days, min({TS}) AS first_bounce_at, max({TS}) AS last_bounce_at,
  max(dt) AS last_dt FROM ev WHERE feed = 'bounce' GROUP BY RIID"""

CLICK_URL_REPORT_SQL = f"""WITH {_EV}
SELECT LAUNCH_ID, regexp_replace(LINK_URL, '^\\s+|\\s+$', '', 'g') AS url, count(*) AS clicks, count(DISTINCT RIID) AS clickers,
  min({TS}) AS first_click_at
FROM ev WHERE feed = 'click' AND {S.present('LAUNCH_ID')} AND LINK_URL IS NOT NULL GROUP BY ALL"""

_MATCHED = f"""{_EV},
conv AS (SELECT RIID, LAUNCH_ID, {TS} AS ts FROM ev WHERE feed = 'convert' AND {S.present('LAUNCH_ID')} AND {TS} IS NOT NULL),
snd AS (SELECT RIID, LAUNCH_ID, {TS} AS ts FROM ev WHERE feed = 'sent' AND {S.present('LAUNCH_ID')} AND {TS} IS NOT NULL),
m AS (SELECT conv.LAUNCH_ID, (epoch_us(conv.ts) - epoch_us(
        (SELECT max(snd.ts) FROM snd WHERE snd.RIID = conv.RIID AND snd.LAUNCH_ID = conv.LAUNCH_ID AND snd.ts <= conv.ts))) / 1000000.0 AS lag
      FROM conv)"""

CONVERSION_LAG_SQL = f"""WITH {_MATCHED}
SELECT LAUNCH_ID, count(*) AS converts, count(lag) AS matched, avg(lag) AS avg_lag_seconds, CAST(floor(max(lag)) AS BIGINT) AS max_lag_seconds
FROM m GROUP BY LAUNCH_ID"""

TOP_LAUNCHES_BY_CLICKS_SQL = f"""WITH {_EV},
p AS (SELECT LAUNCH_ID, count(*) AS clicks, count(DISTINCT RIID) AS clickers FROM ev
      WHERE feed = 'click' AND {S.present('LAUNCH_ID')} GROUP BY ALL),
r AS (SELECT CAST(1 + (SELECT count(*) FROM p b WHERE b.clicks > p.clicks) AS INTEGER) AS rank, * FROM p)
SELECT rank, LAUNCH_ID, clicks, clickers FROM r WHERE rank <= 20"""

LAUNCH_LIFETIME_FUNNEL_SQL = f"""WITH {_EV}
SELECT LAUNCH_ID, count(*) FILTER (WHERE feed = 'sent') AS sent, count(DISTINCT RIID) FILTER (WHERE feed = 'sent') AS sent_recipients,
  count(*) FILTER (WHERE feed = 'open') AS opens, count(DISTINCT RIID) FILTER (WHERE feed = 'open') AS openers,
  count(*) FILTER (WHERE feed = 'click') AS clicks, count(DISTINCT RIID) FILTER (WHERE feed = 'click') AS clickers,
  count(*) FILTER (WHERE feed = 'convert') AS converts, count(*) FILTER (WHERE feed = 'bounce') AS bounces
FROM ev WHERE feed IN ('sent', 'open', 'click', 'convert', 'bounce') AND {S.present('LAUNCH_ID')} GROUP BY LAUNCH_ID"""

LAUNCH_RESPONSE_CURVE_SQL = f"""WITH {_EV},
sd AS (SELECT LAUNCH_ID, min(CAST({TS} AS DATE)) AS send_day FROM ev WHERE feed = 'sent' AND {S.present('LAUNCH_ID')} AND {TS} IS NOT NULL GROUP BY ALL),
o AS (SELECT ev.LAUNCH_ID, CAST(CAST(ev.{TS} AS DATE) - sd.send_day AS INTEGER) AS days_since_send, count(*) AS opens
      FROM ev JOIN sd ON sd.LAUNCH_ID = ev.LAUNCH_ID
      WHERE feed = 'open' AND {S.present('ev.LAUNCH_ID')} AND {TS} IS NOT NULL GROUP BY ALL)
SELECT LAUNCH_ID, days_since_send, opens,
  CAST(sum(opens) OVER (PARTITION BY LAUNCH_ID ORDER BY days_since_send ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_opens
FROM o"""

SEND_HOUR_PROFILE_SQL = f"""WITH {_EV},
p AS (SELECT CAMPAIGN_ID, CAST(hour({TS}) AS INTEGER) AS hour, count(*) AS sent FROM ev
      WHERE feed = 'sent' AND {S.present('CAMPAIGN_ID')} AND {TS} IS NOT NULL GROUP BY ALL)
SELECT *, CAST(sent AS DOUBLE) / sum(sent) OVER (PARTITION BY CAMPAIGN_ID) AS share FROM p"""

VARIANT_ENGAGEMENT_REPORT_SQL = f"""WITH {_EV},
sl AS (SELECT {S.feed_of('source_file')} AS feed, RIID, LAUNCH_ID, DYNAMIC_CONTENT_SIGNATURE_ID FROM sends),
sv AS (SELECT DISTINCT LAUNCH_ID, RIID, coalesce({S.clean('DYNAMIC_CONTENT_SIGNATURE_ID')}, '-1') AS sig
       FROM sl WHERE feed = 'sent' AND {S.present('LAUNCH_ID')}),
a AS (SELECT LAUNCH_ID, RIID, bool_or(feed = 'open') AS o, bool_or(feed = 'click') AS c, bool_or(feed = 'convert') AS v
      FROM ev WHERE feed IN ('open', 'click', 'convert') AND {S.present('LAUNCH_ID')} GROUP BY ALL)
SELECT sv.LAUNCH_ID, sv.sig AS DYNAMIC_CONTENT_SIGNATURE_ID, count(*) AS recipients,
  count(*) FILTER (WHERE a.o) AS openers, count(*) FILTER (WHERE a.c) AS clickers, count(*) FILTER (WHERE a.v) AS converters,
  CAST(count(*) FILTER (WHERE a.o) AS DOUBLE) / count(*) AS open_rate,
  CAST(count(*) FILTER (WHERE a.c) AS DOUBLE) / count(*) AS click_rate,
  CAST(count(*) FILTER (WHERE a.v) AS DOUBLE) / count(*) AS convert_rate
FROM sv LEFT JOIN a ON a.LAUNCH_ID = sv.LAUNCH_ID AND a.RIID = sv.RIID
GROUP BY sv.LAUNCH_ID, sv.sig"""
