"""How recipients respond over time and across mailings.

A mailing is one launch sent to one recipient. Lines are first reduced to one row per mailing
or recipient, so repeated lines and re-delivered files change nothing, and a recipient or
launch with very many lines is collapsed before it is shuffled.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.ids import clean, is_present
from feedloom.operators.matching import latest_earlier
from feedloom.plans import sql_parts as S
from feedloom.sources.tables import FeedTables

TS = "EVENT_CAPTURED_DT"
_EPOCH = "1970-01-01 00:00:00"
_FIRST_MONDAY = "1970-01-05"


def _activity(t: FeedTables, *columns: str, feeds: list[str]) -> DataFrame:
    """Lines of the anchor feed and of event feeds in one table, told apart by ``feed``."""
    sent = t.sent_lines(*columns).select("feed", "dt", *columns)
    have = [c for c in columns if c in t.engagements.columns]
    return sent.unionByName(t.event_lines(*have, feeds=feeds).select("feed", "dt", *have), allowMissingColumns=True)


def _with(feed: str) -> F.Column:
    """1 for a group with a line of the feed, else 0."""
    return F.max((F.col("feed") == feed).cast("int"))


def _mailings(t: FeedTables) -> DataFrame:
    """Each mailing's first send, in microseconds, and whether it was opened (0 or 1)."""
    lines = _activity(t, "RIID", "LAUNCH_ID", TS, feeds=["open"]).where(is_present("LAUNCH_ID"))
    sent_at = F.min(F.when(F.col("feed") == t.layout.anchor, F.col(TS)))
    mailings = lines.groupBy("RIID", "LAUNCH_ID").agg(sent_at.alias("at"), _with("open").alias("opened")).where("at is not null")
    return mailings.withColumn("at", F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col("at")))


def mailing_pressure_response(t: FeedTables, days: int = 7) -> DataFrame:
    """Open share of mailings by the number of other mailings that reached the same recipient
    in the ``days`` days before, those at the same instant left out."""
    before = Window.partitionBy("RIID").orderBy("at").rangeBetween(-days * 86_400_000_000, -1)
    return (_mailings(t).withColumn("recent_mailings", F.count("*").over(before)).groupBy("recent_mailings")
            .agg(F.count("*").alias("mailings"), F.sum("opened").alias("opened")).withColumn("open_share", F.col("opened") / F.col("mailings")))


def recipient_cohort_retention(t: FeedTables) -> DataFrame:
    """Per week of first mailing and later week, the recipients who opened or clicked.

    Each recipient's active weeks become the bits of a number per 64 weeks. Recipients with
    equal numbers are counted together before the bits are read.
    """
    week = F.floor(F.datediff(F.to_date(TS), F.lit(_FIRST_MONDAY).cast("date")) / 7)
    lines = _activity(t, "RIID", TS, feeds=["open", "click"]).where(F.col(TS).isNotNull()).select("RIID", "feed", week.alias("week"))
    is_sent = F.col("feed") == t.layout.anchor
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("week", F.lit(64)).cast("int"))
    spans = lines.groupBy("RIID", F.floor(F.col("week") / 64).alias("span")).agg(F.min(F.when(is_sent, F.col("week"))).alias("first"), F.bit_or(F.when(~is_sent, bit)).alias("bits"))
    people = spans.groupBy("RIID").agg(F.min("first").alias("cohort"), F.collect_list(F.struct("span", "bits")).alias("spans")).where("cohort is not null")
    alike = people.groupBy("cohort", "spans").agg(F.count("*").alias("n"))
    sizes = alike.groupBy("cohort").agg(F.sum("n").alias("recipients"))
    weeks = (alike.select("cohort", "n", F.inline("spans")).select("cohort", "n", "span", "bits", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("i"))
             .where(F.getbit("bits", "i") == 1).withColumn("since", F.col("span") * 64 + F.col("i") - F.col("cohort")).where("since >= 0"))
    active = weeks.groupBy("cohort", "since").agg(F.sum("n").alias("active")).join(sizes, "cohort")
    return active.select(F.date_add(F.lit(_FIRST_MONDAY).cast("date"), (7 * F.col("cohort")).cast("int")).alias("cohort_week"), F.col("since").cast("int").alias("weeks_since"),
                         "recipients", "active", (F.col("active") / F.col("recipients")).alias("active_share"))


def last_click_attribution(t: FeedTables) -> DataFrame:
    """Conversions by the launch they name and by the launch whose link the recipient clicked last."""
    events = t.event_lines("RIID", "LAUNCH_ID", TS, feeds=["click", "convert"]).where(F.col(TS).isNotNull()).withColumn("LAUNCH_ID", clean("LAUNCH_ID"))
    clicks = events.where("feed = 'click' and LAUNCH_ID is not null").groupBy("RIID", TS).agg(F.min("LAUNCH_ID").alias("launch"))
    conversions = events.where("feed = 'convert'").groupBy("RIID", TS, F.col("LAUNCH_ID").alias("names")).agg(F.count("*").alias("n"))
    matched = latest_earlier(conversions, clicks, ["RIID"], TS, carry=("names", "n"), value="launch").withColumnRenamed("matched_at", "credits")
    counted = matched.groupBy("names", "credits").agg(F.sum("n").alias("n"))
    sides = counted.withColumn("LAUNCH_ID", F.explode(F.array_distinct(F.array("names", "credits"))))
    total = lambda *columns: F.sum(F.when(F.expr(" and ".join(f"LAUNCH_ID <=> {c}" for c in columns)), F.col("n")).otherwise(0))
    return sides.groupBy("LAUNCH_ID").agg(total("names").alias("named"), total("credits").alias("credited"), total("names", "credits").alias("both"))


def content_rule_response(t: FeedTables) -> DataFrame:
    """Per content region and rule, the mailings that applied it and those with a response.

    Mailings are counted per launch and set of variants first, so that rules are matched to a
    few sets instead of to recipients, and a mailing counts once under each of its rules.
    """
    sig = "DYNAMIC_CONTENT_SIGNATURE_ID"
    lines = _activity(t, "RIID", "LAUNCH_ID", sig, feeds=["open", "click", "convert"]).where(is_present("LAUNCH_ID"))
    variant = F.when((F.col("feed") == t.layout.anchor) & is_present(sig), F.struct("dt", F.col(sig).alias("SIGNATURE_ID")))
    mailings = lines.groupBy("RIID", "LAUNCH_ID").agg(F.array_sort(F.collect_set(variant)).alias("variants"), *[_with(feed).alias(feed) for feed in ("open", "click", "convert")])
    counts = [F.count("*").alias("mailings"), F.sum("open").alias("opened"), F.sum("click").alias("clicked"), F.sum("convert").alias("converted")]
    sets = mailings.where(F.size("variants") > 0).groupBy("LAUNCH_ID", "variants").agg(*counts)
    columns = ["LAUNCH_ID", "SIGNATURE_ID", "REGION_NAME", "RULE_NAME"]
    rules = t.tag(t.content_rules.select("source_file", *columns)).where(F.col("feed") == t.layout.content_dimension)
    for column in columns:
        rules = rules.where(is_present(column))
    applied = sets.withColumn("variant", F.explode("variants")).select("*", "variant.*").join(rules.select("dt", *columns).distinct(), ["dt", "LAUNCH_ID", "SIGNATURE_ID"])
    names = ["mailings", "opened", "clicked", "converted"]
    once = applied.select("LAUNCH_ID", "variants", "REGION_NAME", "RULE_NAME", *names).distinct()
    return once.groupBy("REGION_NAME", "RULE_NAME").agg(*[F.sum(name).alias(name) for name in names])


def launch_open_forecast(t: FeedTables, cutoff: str, early_hours: int = 24, total_hours: int = 168) -> DataFrame:
    """Forecast the opens that a launch gets within ``total_hours`` from those of its first
    ``early_hours``, for launches that start at or after ``cutoff``.

    The ratio between the two is learned from the launches that had finished by ``cutoff``.
    ``actual_opens`` is NULL for launches that the open lines do not cover to the end yet.
    """
    cut = F.lit(cutoff).cast("timestamp_ntz")
    after = lambda hours: F.timestamp_add("HOUR", F.lit(hours), F.col("start"))
    starts = t.sent_lines("LAUNCH_ID", TS).where(is_present("LAUNCH_ID")).groupBy("LAUNCH_ID").agg(F.min(TS).alias("start")).where("start is not null")
    opens = t.event_lines("LAUNCH_ID", TS, feeds=["open"]).where(is_present("LAUNCH_ID") & F.col(TS).isNotNull())
    counted = opens.join(starts, "LAUNCH_ID").where((F.col(TS) >= F.col("start")) & (F.col(TS) < after(total_hours)))
    launches = counted.groupBy("LAUNCH_ID", "start").agg(F.count(F.when(F.col(TS) < after(early_hours), 1)).alias("early_opens"), F.count("*").alias("opens"))
    finished = launches.where(after(total_hours) <= cut).agg((F.sum("opens") / F.sum("early_opens")).alias("growth"))
    growth, latest = finished.first()["growth"], opens.agg(F.max(TS)).first()[0]
    actual = F.when(after(total_hours) <= F.lit(latest).cast("timestamp_ntz"), F.col("opens"))
    return (launches.where((F.col("start") >= cut) & (F.col("early_opens") > 0))
            .select("LAUNCH_ID", "start", "early_opens", (F.col("early_opens") * F.lit(growth).cast("double")).alias("predicted_opens"), actual.alias("actual_opens")))


def campaign_audience_overlap(t: FeedTables) -> DataFrame:
    """For every two campaigns with common recipients, how many they share and have.

    Recipients with the same set of campaigns are counted together first, so pairs are made
    once per set, not per recipient.
    """
    lines = t.sent_lines("RIID", "CAMPAIGN_ID").where(is_present("CAMPAIGN_ID"))
    people = lines.groupBy("RIID").agg(F.array_sort(F.collect_set("CAMPAIGN_ID")).alias("campaigns"))
    alike = people.groupBy("campaigns").agg(F.count("*").alias("n"))
    sizes = alike.select("n", F.explode("campaigns").alias("campaign")).groupBy("campaign").agg(F.sum("n").alias("recipients"))
    first = alike.select("n", "campaigns", F.posexplode("campaigns").alias("i", "campaign_a"))
    later = F.explode(F.slice("campaigns", F.col("i") + 2, F.size("campaigns")))
    shared = first.select("n", "campaign_a", later.alias("campaign_b")).groupBy("campaign_a", "campaign_b").agg(F.sum("n").alias("shared"))
    for side in "ab":
        shared = shared.join(sizes.select(F.col("campaign").alias(f"campaign_{side}"), F.col("recipients").alias(f"recipients_{side}")), f"campaign_{side}")
    return shared.select("campaign_a", "campaign_b", "shared", "recipients_a", "recipients_b")


def _capped(limit: int, span: int):
    """Decide each recipient's mailings in order; only the last ``limit`` that went out are remembered."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recipient, out = None, deque(maxlen=limit)
        for batch in batches:
            held = []
            for who, at in zip(batch.column("RIID").to_pylist(), batch.column("at").to_pylist()):
                if who != recipient:
                    recipient = who
                    out.clear()
                held.append(len(out) == limit and at - out[0] < span)
                if not held[-1]:
                    out.append(at)
            yield pa.RecordBatch.from_arrays([batch.column("LAUNCH_ID"), batch.column("opened"), pa.array(held, pa.bool_())], ["LAUNCH_ID", "opened", "held"])

    return run


def frequency_cap_simulation(t: FeedTables, limit: int = 2, days: int = 7) -> DataFrame:
    """Per launch, the mailings and opens it would lose if no recipient got more than ``limit``
    mailings in ``days`` days. Mailings held back don't count towards the limit."""
    mailings = _mailings(t).repartition("RIID").sortWithinPartitions("RIID", "at", "LAUNCH_ID")
    decided = mailings.select("RIID", "LAUNCH_ID", "at", "opened").mapInArrow(_capped(limit, days * 86_400_000_000), "LAUNCH_ID string, opened int, held boolean")
    return decided.groupBy("LAUNCH_ID").agg(F.count("*").alias("mailings"), F.sum("opened").alias("opened"), F.count_if("held").alias("held_back"),
                                            F.count_if(F.col("held") & (F.col("opened") == 1)).alias("opens_lost"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LINES = S.lines_cte("l", ["RIID", "LAUNCH_ID", "DYNAMIC_CONTENT_SIGNATURE_ID", TS], tables=("sends", "engagements"))
_RESPONSES = f"""r AS (SELECT RIID, LAUNCH_ID, max(feed = 'open') AS opened, max(feed = 'click') AS clicked, max(feed = 'convert') AS converted
  FROM l WHERE feed IN ('open', 'click', 'convert') AND {S.present('LAUNCH_ID')} GROUP BY ALL)"""

MAILING_PRESSURE_RESPONSE_SQL = f"""WITH {_LINES}, {_RESPONSES},
m AS (SELECT RIID, LAUNCH_ID, min({TS}) AS at FROM l WHERE feed = 'sent' AND {S.present('LAUNCH_ID')} GROUP BY ALL HAVING min({TS}) IS NOT NULL),
p AS (SELECT a.RIID, a.LAUNCH_ID, count(b.RIID) AS recent_mailings
      FROM m a LEFT JOIN m b ON b.RIID = a.RIID AND b.at < a.at AND b.at >= a.at - INTERVAL 168 HOUR GROUP BY ALL)
SELECT recent_mailings, count(*) AS mailings, CAST(count(*) FILTER (WHERE opened) AS BIGINT) AS opened, count(*) FILTER (WHERE opened) / count(*) AS open_share
FROM p LEFT JOIN r USING (RIID, LAUNCH_ID) GROUP BY 1"""

RECIPIENT_COHORT_RETENTION_SQL = f"""WITH {_LINES},
c AS (SELECT RIID, min(date_trunc('week', {TS})) AS w FROM l WHERE feed = 'sent' AND {TS} IS NOT NULL GROUP BY 1),
n AS (SELECT w, count(*) AS recipients FROM c GROUP BY 1),
a AS (SELECT DISTINCT c.RIID, c.w, date_diff('day', c.w, date_trunc('week', l.{TS})) // 7 AS since FROM l JOIN c USING (RIID) WHERE feed IN ('open', 'click') AND {TS} IS NOT NULL)
SELECT CAST(w AS DATE) AS cohort_week, CAST(since AS INTEGER) AS weeks_since, any_value(recipients) AS recipients, count(*) AS active, count(*) / any_value(recipients) AS active_share
FROM a JOIN n USING (w) WHERE since >= 0 GROUP BY w, since"""

LAST_CLICK_ATTRIBUTION_SQL = f"""WITH {_LINES},
c AS (SELECT row_number() OVER () AS i, RIID, {TS} AS at, {S.clean('LAUNCH_ID')} AS named FROM l WHERE feed = 'convert' AND {TS} IS NOT NULL),
k AS (SELECT RIID, {TS} AS at, LAUNCH_ID FROM l WHERE feed = 'click' AND {TS} IS NOT NULL AND {S.present('LAUNCH_ID')}),
m AS (SELECT i, named, (SELECT LAUNCH_ID FROM k WHERE k.RIID = c.RIID AND k.at <= c.at ORDER BY k.at DESC, LAUNCH_ID LIMIT 1) AS credited FROM c),
ids AS (SELECT named AS id FROM m UNION SELECT credited FROM m)
SELECT id AS LAUNCH_ID, count(*) FILTER (WHERE named IS NOT DISTINCT FROM id) AS named, count(*) FILTER (WHERE credited IS NOT DISTINCT FROM id) AS credited,
  count(*) FILTER (WHERE named IS NOT DISTINCT FROM id AND credited IS NOT DISTINCT FROM id) AS "both"
FROM ids JOIN m ON named IS NOT DISTINCT FROM id OR credited IS NOT DISTINCT FROM id GROUP BY id"""

CONTENT_RULE_RESPONSE_SQL = f"""WITH {_LINES}, {_RESPONSES},
rules AS (SELECT DISTINCT {S.dt_of('source_file')} AS dt, LAUNCH_ID, SIGNATURE_ID, REGION_NAME, RULE_NAME FROM content_rules
          WHERE {S.feed_of('source_file')} = 'dynamic_content' AND {' AND '.join(S.present(c) for c in ('LAUNCH_ID', 'SIGNATURE_ID', 'REGION_NAME', 'RULE_NAME'))}),
m AS (SELECT DISTINCT REGION_NAME, RULE_NAME, l.RIID, l.LAUNCH_ID FROM l JOIN rules ON l.feed = 'sent' AND l.dt = rules.dt AND l.LAUNCH_ID = rules.LAUNCH_ID
      AND l.DYNAMIC_CONTENT_SIGNATURE_ID = rules.SIGNATURE_ID)
SELECT REGION_NAME, RULE_NAME, count(*) AS mailings, count(*) FILTER (WHERE opened) AS opened, count(*) FILTER (WHERE clicked) AS clicked, count(*) FILTER (WHERE converted) AS converted
FROM m LEFT JOIN r USING (RIID, LAUNCH_ID) GROUP BY 1, 2"""

CAMPAIGN_AUDIENCE_OVERLAP_SQL = f"""WITH s AS (SELECT DISTINCT RIID, CAMPAIGN_ID AS c FROM sends WHERE {S.feed_of('source_file')} = 'sent' AND {S.present('CAMPAIGN_ID')}),
n AS (SELECT c, count(*) AS n FROM s GROUP BY c)
SELECT a.c AS campaign_a, b.c AS campaign_b, count(*) AS shared, any_value(na.n) AS recipients_a, any_value(nb.n) AS recipients_b
FROM s a JOIN s b ON a.RIID IS NOT DISTINCT FROM b.RIID AND a.c < b.c JOIN n na ON na.c = a.c JOIN n nb ON nb.c = b.c GROUP BY a.c, b.c"""
