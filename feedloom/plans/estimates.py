"""Approximate and statistical reports: sketches, heavy hitters, sampling, components and
volume anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.ids import is_present
from feedloom.operators.graph import components
from feedloom.operators.sketches import heavy_hitters, hll_estimate
from feedloom.plans import files
from feedloom.sources.listing import feed_manifest
from feedloom.sources.tables import FeedTables


def launch_recipient_sketches(t: FeedTables, lg_k: int = 14) -> DataFrame:
    """Per day and launch, an HLL sketch of the recipients sent to.

    Sketches are small and mergeable (``hll_union_agg``), so they can be stored per day and
    combined for any range of days without rereading lines. With ``lg_k`` 14 the relative
    error is about 0.8%; small sets are counted exactly.
    """
    s = t.sent_lines("RIID", "LAUNCH_ID").where(is_present("LAUNCH_ID"))
    return s.groupBy("dt", "LAUNCH_ID").agg(F.hll_sketch_agg("RIID", lg_k).alias("sketch"))


def approx_distinct_recipients_by_launch(t: FeedTables) -> DataFrame:
    return launch_recipient_sketches(t).select("dt", "LAUNCH_ID", hll_estimate("sketch").alias("recipients_estimate"))


def approx_launch_reach(t: FeedTables, sketches: DataFrame | None = None) -> DataFrame:
    """Per launch over all its days: days with sends and the estimated number of distinct
    recipients, merged from per-day sketches (``hll_union_agg``).

    ``sketches`` may be stored per-day sketches (as from :func:`launch_recipient_sketches`),
    so reach over any range of days is answered without rereading lines.
    """
    s = sketches if sketches is not None else launch_recipient_sketches(t)
    return s.groupBy("LAUNCH_ID").agg(
        F.count(F.lit(1)).alias("days"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("recipients_estimate"))


def approx_top_campaigns(t: FeedTables, share: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Campaigns with at least ``share`` of all send lines, found in one bounded-memory pass.

    Estimates are off by less than ``error`` times the number of lines.
    """
    s = t.sent_lines("CAMPAIGN_ID").where(is_present("CAMPAIGN_ID"))
    k = int(1 / error)
    hh = heavy_hitters(s, "CAMPAIGN_ID", share, k)
    return hh.select("CAMPAIGN_ID", F.col("estimate").alias("sent_estimate"))


def approx_campaign_daily_report(t: FeedTables, fraction: float = 1.0, seed: int = 17) -> DataFrame:
    """Sent and open lines per report day and campaign, reading only those two feeds.

    With ``fraction`` below 1 each line is kept with that probability and counts
    1 / ``fraction``: a cell of n lines then has a relative standard error of
    sqrt((1 - fraction) / (fraction * n)). Sampling only suits reports whose every cell is
    large; a row with a large sent count can still hold a small open count, which a
    sample cannot estimate within a tight relative bound, so the default reads every line.
    """
    lay = t.layout
    days = t.report_days()
    lines = (t.lines("CAMPAIGN_ID", tables=[t.sends, t.engagements])
             .where(F.col("feed").isin(lay.anchor, "open") & is_present("CAMPAIGN_ID"))
             .join(days, "dt", "left_semi"))
    if fraction < 1.0:
        lines = lines.sample(fraction=fraction, seed=seed)
    scale = 1.0 / fraction

    def est(feed: str, name: str) -> F.Column:
        return (F.count(F.when(F.col("feed") == feed, 1)) * F.lit(scale)).cast("double").alias(name)

    return lines.groupBy("dt", "CAMPAIGN_ID").agg(est(lay.anchor, "sent_estimate"), est("open", "open_estimate"))


def campaign_identity_components(t: FeedTables) -> DataFrame:
    """Campaign ids connected through shared launches in the sent feed, with component size."""
    s = t.sent_lines("CAMPAIGN_ID", "LAUNCH_ID").where(is_present("CAMPAIGN_ID") & is_present("LAUNCH_ID"))
    labels = components(s.select("CAMPAIGN_ID", "LAUNCH_ID"), "CAMPAIGN_ID", "LAUNCH_ID")
    labels = labels.checkpoint(eager=True)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("CAMPAIGN_ID", "component", "size")


def feed_volume_anomalies(t: FeedTables, history: int = 7, min_history: int = 3,
                          low: float = 0.5, high: float = 2.0, z: float = 3.0) -> DataFrame:
    """Flag feed-days whose line volume departs from the feed's recent history.

    Expected volume is the mean of the feed's previous ``history`` file days with files.
    A day is flagged 'low' below ``low`` times that (truncated or partial delivery),
    'high' above ``high`` times it, or 'outlier' beyond ``z`` standard deviations;
    days with fewer than ``min_history`` earlier days are not judged. A day on which a feed
    that has delivered before has no file at all is 'missing', up to the last day listed.
    """
    last = feed_manifest(t.feed_files, t.layout).agg(F.max("dt")).first()[0]
    vol = files.feed_daily_volume(t)
    span = F.sequence(F.min("dt"), F.lit(last).cast("date"))
    days = vol.groupBy("feed").agg(span.alias("days")).select("feed", F.explode("days").alias("dt")).join(vol, ["feed", "dt"], "left")
    # days with files have even places and gaps odd ones, so a range of places is a number of days with files
    place = 2 * F.count("files").over(Window.partitionBy("feed").orderBy("dt")) + F.when(F.col("files").isNull(), 1).otherwise(0)
    w = Window.partitionBy("feed").orderBy("place").rangeBetween(-2 * history, -1)
    v = (days.withColumn("place", place).withColumn("history_days", F.count("files").over(w))
         .withColumn("expected_lines", F.avg("lines").over(w))
         .withColumn("stddev_lines", F.stddev_samp("lines").over(w))
         .withColumn("missing", F.col("files").isNull()).fillna(0, ["files", "lines"]))
    ratio = F.when(F.col("expected_lines") > 0, F.col("lines") / F.col("expected_lines"))
    zscore = F.when(F.col("stddev_lines") > 0, (F.col("lines") - F.col("expected_lines")) / F.col("stddev_lines"))
    v = v.withColumn("ratio", ratio).withColumn("zscore", zscore)
    judged = F.col("history_days") >= min_history
    reason = (F.when(~judged, None)
              .when(F.col("missing"), "missing")
              .when(F.col("ratio") < low, "low")
              .when(F.col("ratio") > high, "high")
              .when(F.abs(F.col("zscore")) > z, "outlier"))
    return v.select("feed", "dt", "files", "lines", "expected_lines", "ratio", "zscore",
                    reason.alias("reason"), reason.isNotNull().alias("is_anomaly"))
