"""Reading the landing area's gzip CSV files: headers by name, file status, edge cases.

All file contents here are made up for the tests.
"""

import csv
import gzip
import io
import os

import pytest

from feedloom.plans import campaign, files, launch
from feedloom.sources.csv_feeds import read_feed_tables, scan_prefix
from tests.golden import BOUNCE, CONVERT, CUSTOMER, DYNAMIC_CONTENT, OPEN, SENT

ODD_NAME = 'Autumn, "big"\nsale '


def _write(root, key, header, rows, raw=None):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if raw is not None:
        with open(path, "wb") as f:
            f.write(raw)
        return
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    if header is not None:
        w.writerow(header)
    w.writerows([["" if v is None else v for v in r] for r in rows])
    with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
        f.write(buf.getvalue())


def _key(feed, day="2019/10/14", tag=""):
    return f"lake/group/v1/{feed}/{day}/{day.replace('/', '')}_export_{feed}_v1{tag}.csv.gz"


@pytest.fixture()
def landing(tmp_path):
    root = str(tmp_path / "lake")
    base = str(tmp_path)
    _write(base, _key("sent"), ["CAMPAIGN_ID", "LAUNCH_ID", "DYNAMIC_CONTENT_SIGNATURE_ID"], SENT[:4])
    # the same feed and day in a second file with reordered and added columns
    _write(base, _key("sent", tag="_2"), ["DYNAMIC_CONTENT_SIGNATURE_ID", "RIID", "CAMPAIGN_ID", "LAUNCH_ID"],
           [(s, "1", c, l) for c, l, s in SENT[4:]])
    _write(base, _key("open"), ["CAMPAIGN_ID", "LAUNCH_ID"], OPEN)
    _write(base, _key("convert"), ["CAMPAIGN_ID", "LAUNCH_ID"], CONVERT)
    _write(base, _key("convert", tag="_2"), ["LAUNCH_ID"], [("100",)])            # no CAMPAIGN_ID column
    _write(base, _key("customer"), ["CAMPAIGN_ID", "LAUNCH_ID"], CUSTOMER)
    _write(base, _key("bounce", "2019/10/15"), ["CAMPAIGN_ID", "LAUNCH_ID"], BOUNCE)
    _write(base, _key("launch_state"), ["LAUNCH_ID", "CAMPAIGN_NAME"], [("100", "Autumn"), ("100", "Autumn"), ("300", ODD_NAME)])
    _write(base, _key("dynamic_content"), ["LAUNCH_ID", "SIGNATURE_ID", "REGION_NAME", "RULE_NAME"], DYNAMIC_CONTENT)
    _write(base, _key("click"), None, [], raw=b"this is not gzip at all")            # corrupt
    _write(base, _key("consent"), ["CAMPAIGN_ID", "LAUNCH_ID"], [])                   # header only
    _write(base, "lake/group/v1/sent/2019/13/01/20191301_export_sent_v1.csv.gz", ["CAMPAIGN_ID"], [("99",)])  # stray
    return root


def test_probe_statuses(spark, landing):
    _, probe = read_feed_tables(spark, landing)
    by_feed = {}
    for r in probe.collect():
        by_feed.setdefault(r["path"].split("/")[3], set()).add(r["status"])
    assert by_feed["click"] == {"corrupt"}
    assert by_feed["consent"] == {"empty"}
    assert by_feed["sent"] == {"ok"}


def test_campaign_report_from_files(spark, landing):
    t, _ = read_feed_tables(spark, landing)
    df = campaign.campaign_daily_report(t)
    assert df.columns == ["dt", "CAMPAIGN_ID", "sent", "bounce", "click", "consent", "convert", "dynamic_content",
                          "launch_state", "open"]
    got = sorted((r["CAMPAIGN_ID"], r["sent"], r["convert"], r["open"], r["click"], r["consent"]) for r in df.collect())
    assert got == [("10", 4, 1, 2, None, None), ("20", 1, None, None, None, None), ("30", None, None, 1, None, None)]


def test_launch_report_from_files_keeps_odd_names(spark, landing):
    t, _ = read_feed_tables(spark, landing)
    names = {r["LAUNCH_ID"]: r["CAMPAIGN_NAME"] for r in launch.launch_content_report(t).collect()}
    assert names["300"] == ODD_NAME
    assert names["100"] == "Autumn"


def test_status_report_from_files(spark, landing):
    t, probe = read_feed_tables(spark, landing)
    st = {r["feed"]: r["status"] for r in files.feed_day_status(t, probe=probe).collect()}
    assert st["sent"] == "ok" and st["open"] == "ok"
    assert st["click"] == "corrupt"
    assert st["consent"] == "empty"
    assert st["bounce"] == "missing"


def test_corrupt_sent_fails_before_reading(spark, tmp_path):
    base = str(tmp_path)
    _write(base, _key("sent"), None, [], raw=b"\x1f\x8b\x08\x00broken")
    _write(base, _key("open"), ["CAMPAIGN_ID", "LAUNCH_ID"], OPEN)
    with pytest.raises(RuntimeError, match="unreadable sent"):
        read_feed_tables(spark, str(tmp_path / "lake"))


def test_scan_prefix_summarises_every_file(spark, landing):
    from pyspark.sql import functions as F

    lines = scan_prefix(spark, landing, landing + "/group/v1/sent/2019/10/14/", ["CAMPAIGN_ID"])
    per_file = {(r["source_file"].rsplit("/", 1)[1], r["CAMPAIGN_ID"]): r["n"]
                for r in lines.where(F.col("CAMPAIGN_ID").isNotNull()).groupBy("source_file", "CAMPAIGN_ID")
                .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_file == {("20191014_export_sent_v1.csv.gz", "10"): 4, ("20191014_export_sent_v1_2.csv.gz", "20"): 1}
    assert all(r["source_file"].startswith("lake/group/v1/sent/") for r in lines.collect())


def test_date_range_equals_single_days(spark, landing):
    import datetime as dt

    t, _ = read_feed_tables(spark, landing)
    whole = sorted(tuple(r) for r in campaign.campaign_daily_report(t).collect())
    day = dt.date(2019, 10, 14)
    one = sorted(tuple(r) for r in campaign.campaign_daily_report(t.between(day, day)).collect())
    assert one == whole
    none = t.between(dt.date(2019, 10, 15), dt.date(2019, 10, 15))
    assert campaign.campaign_daily_report(none).count() == 0


def test_reading_only_some_days_keeps_every_feed_column(spark, landing):
    import datetime as dt

    whole_t, _ = read_feed_tables(spark, landing)
    some_t, probe = read_feed_tables(spark, landing, days=[dt.date(2019, 10, 14)])
    whole = campaign.campaign_daily_report(whole_t)
    some = campaign.campaign_daily_report(some_t)
    assert some.columns == whole.columns
    assert sorted(tuple(r) for r in some.collect()) == sorted(tuple(r) for r in whole.collect())
    assert all("/2019/10/14/" in r["path"] for r in probe.collect())


def test_header_only_probe_reads_the_same_report(spark, tmp_path):
    base = str(tmp_path)
    _write(base, _key("sent"), ["CAMPAIGN_ID", "LAUNCH_ID", "DYNAMIC_CONTENT_SIGNATURE_ID"], SENT)
    _write(base, _key("open"), ["LAUNCH_ID", "CAMPAIGN_ID"], [(l, c) for c, l in OPEN])
    quick, probe = read_feed_tables(spark, str(tmp_path / "lake"), verify=False)
    full, _ = read_feed_tables(spark, str(tmp_path / "lake"))
    assert {r["status"] for r in probe.collect()} == {"ok"}
    assert sorted(tuple(r) for r in campaign.campaign_daily_report(quick).collect()) == \
        sorted(tuple(r) for r in campaign.campaign_daily_report(full).collect())


def test_ingested_tables_give_the_same_reports_and_prune_days(spark, landing, tmp_path, capsys):
    import datetime as dt

    from feedloom.sources.ingest import ingest_landing
    from feedloom.sources.tables import FeedTables

    out = str(tmp_path / "tables")
    ingest_landing(spark, landing, out, days=[dt.date(2019, 10, 15)])
    ingest_landing(spark, landing, out, days=[dt.date(2019, 10, 14)])      # days in any order
    ingest_landing(spark, landing, out, days=[dt.date(2019, 10, 14)])      # a rerun replaces the day
    raw, _ = read_feed_tables(spark, landing)
    ingested = FeedTables.parquet(spark, out)
    for plan in (campaign.campaign_daily_report, launch.launch_content_report):
        assert sorted(map(tuple, plan(ingested).collect())) == sorted(map(tuple, plan(raw).collect()))
    day = ingested.for_days([dt.date(2019, 10, 14)])
    capsys.readouterr()
    day.sends.explain()
    plan_text = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(file_day" in plan_text or "file_day IN" in plan_text
    assert sorted(map(tuple, campaign.campaign_daily_report(day).collect())) == \
        sorted(map(tuple, campaign.campaign_daily_report(raw).collect()))


def test_inferred_read_turns_ids_into_numbers(spark, landing):
    import glob

    from feedloom.sources.csv_feeds import read_csv_inferred

    paths = glob.glob(landing + "/group/v1/sent/2019/10/14/*.csv.gz")
    df = read_csv_inferred(spark, sorted(paths)[:1])
    assert dict(df.dtypes)["CAMPAIGN_ID"] in ("int", "bigint")


def test_ingested_files_feed_extracts_streams_and_status(spark, landing, tmp_path):
    import datetime as dt

    from feedloom import jobs
    from feedloom.sources.ingest import ingest_landing

    base = str(tmp_path)
    _write(base, _key("bounce"), ["RIID", "CAMPAIGN_ID", "LAUNCH_ID", "EVENT_CAPTURED_DT"],
           [("7", "10", "100", "2019-10-14 08:30:00"), ("8", "10", "100", "soon")])
    _write(base, _key("launch_state"), ["LAUNCH_ID", "CAMPAIGN_ID", "CAMPAIGN_NAME", "LAUNCH_STARTED_DT"],
           [("100", "10", "Autumn", "2019-10-14 07:00:00")] * 2 + [("300", "30", ODD_NAME, "2019-10-14 09:00:00")])
    tables = str(tmp_path / "tables")
    ingest_landing(spark, landing, tables)
    states = spark.read.parquet(tables + "/launch_states.parquet")
    assert [(r.line_no, r.CAMPAIGN_NAME) for r in states.orderBy("line_no").collect()] == [(1, "Autumn"), (2, "Autumn"), (3, ODD_NAME)]
    times = {r.RIID: r.EVENT_CAPTURED_DT for r in spark.read.parquet(tables + "/engagements.parquet").where("RIID > 1").collect()}
    assert times == {7: dt.datetime(2019, 10, 14, 8, 30), 8: None}
    status = {r.feed: r.status for r in jobs.feed_day_status(spark, tables).collect()}
    assert (status["click"], status["consent"], status["sent"]) == ("corrupt", "empty", "ok")
    for job in (jobs.launch_name_extract, jobs.campaign_name_lookup, jobs.campaign_daily_report_named, jobs.launch_dimension_upsert,
                jobs.bounce_suppression_list, jobs.streaming_campaign_counts, jobs.streaming_hourly_feed_counts,
                jobs.streaming_suppression_upsert):
        assert job(spark, tables).count() > 0, job.__name__


def test_file_keys_are_not_matched_with_a_pattern_on_every_line(spark, landing):
    t, _ = read_feed_tables(spark, landing, line_numbers=True)
    for table in t.line_tables():
        assert "regexp" not in table._jdf.queryExecution().optimizedPlan().toString()
    assert {r[0] for r in t.sends.select("source_file").distinct().collect()} == {_key("sent"), _key("sent", tag="_2")}
