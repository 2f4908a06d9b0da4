"""Invariants of the reports on the smallest scale."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedloom.functions.ids import is_present
from feedloom.plans import campaign, extracts, launch
from feedloom.sources.tables import FeedTables
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def t(spark, sf0001):
    return FeedTables.parquet(spark, sf0001)


def test_columns_sum_to_feed_lines_on_report_days(t):
    report = campaign.campaign_daily_report(t)
    sums = report.agg(*[F.sum(c).alias(c) for c in report.columns[2:]]).first().asDict()
    days = t.report_days()
    lines = (t.lines("CAMPAIGN_ID").where(is_present("CAMPAIGN_ID")).join(days, "dt", "left_semi")
             .groupBy("feed").count().collect())
    per_feed = {r["feed"]: r["count"] for r in lines}
    for feed, total in sums.items():
        assert (total or 0) == per_feed.get(feed, 0), feed


def test_range_runs_equal_single_days(t):
    days = sorted(t.facts().report_days)[:3]
    whole = campaign.campaign_daily_report(t.between(days[0], days[-1]))
    parts = Counter()
    for d in days:
        parts.update(rows_of_spark(campaign.campaign_daily_report(t.between(d, d))))
    assert Counter(rows_of_spark(whole)) == parts


def test_variant_sends_sum_to_sent_lines(t):
    total = extracts.sent_variant_extract(t).agg(F.sum("sent")).first()[0]
    assert total == t.sent_lines().count()


def test_launch_report_rows_are_the_named_rows_of_the_left_join(t):
    inner = Counter(rows_of_spark(launch.launch_content_report(t)))
    left = launch.launch_content_report(t, keep_unnamed=True)
    named_days = launch.distinct_launch_names(t).select("dt", "LAUNCH_ID").distinct()
    kept = Counter(rows_of_spark(left.join(named_days, ["dt", "LAUNCH_ID"], "left_semi")))
    assert inner == kept


def test_rerun_gives_same_rows(t):
    a = Counter(rows_of_spark(campaign.campaign_daily_report(t)))
    b = Counter(rows_of_spark(campaign.campaign_daily_report(t)))
    assert a == b
