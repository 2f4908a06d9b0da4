"""The physical plans keep the properties the reports rely on at scale."""

import datetime as dt
import re

import pytest

from feedloom.plans import campaign, engagement
from feedloom.sources.tables import FeedTables


@pytest.fixture(scope="module")
def t(spark, sf0001):
    return FeedTables.parquet(spark, sf0001)


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_campaign_report_plan(t, capsys):
    plan = _plan(campaign.campaign_daily_report(t), capsys)
    # the line tables are read for two columns only, with the null-token filter in the scan
    scans = re.findall(r"FileScan parquet \[([^\]]*)\].*?ReadSchema: (struct<[^>]*>)", plan)
    line_scans = [s for s in scans if "CAMPAIGN_ID" in s[0]]
    assert line_scans and all(schema == "struct<source_file:string,CAMPAIGN_ID:string>" for _, schema in line_scans)
    assert "PushedFilters: [IsNotNull(CAMPAIGN_ID)" in plan
    # feed/day lookup and report days are broadcast; lines cross one exchange, pre-aggregated
    assert plan.count("BroadcastHashJoin") >= 2
    line_exchanges = [e for e in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan) if "CAMPAIGN_ID" in e]
    assert len(line_exchanges) == 1
    assert "partial_sum" in plan
    assert "SortMergeJoin" not in plan


def test_day_restriction_reaches_the_scan(t, capsys):
    """Lines of other days are dropped before anything is shuffled."""
    plan = _plan(campaign.campaign_daily_report(t.for_days([dt.date(2025, 5, 3)])), capsys)
    exchange = plan.index("Exchange hashpartitioning(dt")
    assert "2025-05-03" in plan[exchange:] and "2025-05-03" not in plan[:exchange]


def test_top_launches_limits_before_the_global_ordering(t, capsys):
    plan = _plan(engagement.top_launches_by_clicks(t), capsys)
    assert plan.count("WindowGroupLimit") >= 2


def test_funnel_counts_distinct_without_expanding_rows(t, capsys):
    plan = _plan(engagement.launch_lifetime_funnel(t), capsys)
    assert "Expand" not in plan
    assert "partial_count" in plan
