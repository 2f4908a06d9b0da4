"""The hand-worked day: campaign report, launch report and the single-feed extracts."""

from feedloom.plans import campaign, extracts, launch
from tests.golden import golden_tables, rows


def test_campaign_report_golden(spark):
    df = campaign.campaign_daily_report(golden_tables(spark))
    assert df.columns == ["dt", "CAMPAIGN_ID", "sent", "bounce", "convert", "dynamic_content", "launch_state", "open"]
    assert rows(df) == [
        ("2019-10-14", "10", "4", None, "1", None, None, "2"),
        ("2019-10-14", "20", "1", None, None, None, None, None),
        ("2019-10-14", "30", None, None, None, None, None, "1"),
    ]


def test_launch_report_golden(spark):
    df = launch.launch_content_report(golden_tables(spark))
    assert df.columns == ["dt", "LAUNCH_ID", "DYNAMIC_CONTENT_SIGNATURE_ID", "sent", "bounce", "convert", "open",
                          "REGION_NAME", "RULE_NAME", "CAMPAIGN_NAME"]
    assert rows(df) == sorted([
        ("2019-10-14", "100", "-1", "1", None, "1", "2", None, None, "Autumn"),
        ("2019-10-14", "100", "1", "2", None, "1", "2", "footer", "default", "Autumn"),
        ("2019-10-14", "100", "1", "2", None, "1", "2", "header", "gold", "Autumn"),
        ("2019-10-14", "100", "2", "1", None, "1", "2", None, None, "Autumn"),
        ("2019-10-14", "300", None, None, None, None, "1", None, None, "Winter"),
    ], key=lambda t: tuple("" if v is None else v for v in t))


def test_launch_report_keep_unnamed_golden(spark):
    df = launch.launch_content_report(golden_tables(spark), keep_unnamed=True)
    r = rows(df)
    assert len(r) == 7
    assert ("2019-10-14", "200", "1", "1", None, None, None, None, None, None) in r
    assert ("2019-10-14", "-1", "1", "1", None, None, None, None, None, None) in r


def test_launch_name_extract_golden(spark):
    df = extracts.launch_name_extract(golden_tables(spark))
    assert rows(df) == [("2019-10-14", "100", "AutumnAutumn"), ("2019-10-14", "300", "Winter")]


def test_content_signature_sums_golden(spark):
    df = extracts.content_signature_sums(golden_tables(spark))
    assert rows(df) == [("2019-10-14", "100", "footer", "default", "1"), ("2019-10-14", "100", "header", "fallback", None),
                        ("2019-10-14", "100", "header", "gold", "2")]


def test_sent_variant_extract_counts_every_line(spark):
    t = golden_tables(spark)
    df = extracts.sent_variant_extract(t)
    assert sum(int(r[3]) for r in rows(df)) == t.sends.count()


def test_sentinel_launch_gets_no_name(spark):
    from dataclasses import replace

    from tests.golden import TS, key

    t = golden_tables(spark)
    # made up for the test: a launch_state line whose launch id is literally '-1'
    ghost = spark.createDataFrame([(key("launch_state"), 9, "-1", None, "Ghost", "RUNNING", TS)], t.launch_states.schema)
    t = replace(t, launch_states=t.launch_states.unionByName(ghost))
    left = rows(launch.launch_content_report(t, keep_unnamed=True))
    assert ("2019-10-14", "-1", "1", "1", None, None, None, None, None, None) in left
    assert all(r[-1] != "Ghost" for r in left)
