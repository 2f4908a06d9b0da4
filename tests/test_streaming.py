"""Streaming jobs: results equal the batch reports, and a restart recounts nothing."""

import os
import shutil
from collections import Counter

from feedloom.plans import engagement
from feedloom.sources.tables import FeedTables
from feedloom.streaming import jobs as streaming
from tests.compare import assert_same, duck, rows_of_spark


def _copy_tables(src, dst, names):
    os.makedirs(dst, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(src, f"{n}.parquet"), os.path.join(dst, f"{n}.parquet"))


def test_campaign_counts_restart(spark, sf0001, tmp_path):
    landing = str(tmp_path / "in")
    _copy_tables(sf0001, landing, ["sends", "engagements", "launch_states"])
    out = str(tmp_path / "out")
    first = streaming.campaign_counts(spark, landing, out)
    assert_same(first, duck(sf0001), streaming.STREAMING_CAMPAIGN_COUNTS_SQL)
    again = streaming.campaign_counts(spark, landing, out)          # restart: nothing new arrives
    assert Counter(rows_of_spark(again)) == Counter(rows_of_spark(first))


def test_suppression_stream_equals_batch(spark, sf0001, tmp_path):
    landing = str(tmp_path / "in")
    _copy_tables(sf0001, landing, ["engagements"])
    got = streaming.suppression_upsert(spark, landing, str(tmp_path / "out"))
    want = engagement.bounce_suppression_list(FeedTables.parquet(spark, sf0001))
    assert Counter(rows_of_spark(got)) == Counter(rows_of_spark(want))


def test_event_dedup_stream_restart(spark, sf0001, tmp_path):
    landing = str(tmp_path / "in")
    _copy_tables(sf0001, landing, ["sends", "engagements"])
    out = str(tmp_path / "out")
    first = streaming.event_dedup(spark, landing, out)
    assert_same(first, duck(sf0001), streaming.STREAMING_EVENT_DEDUP_SQL)
    again = streaming.event_dedup(spark, landing, out)
    assert again.count() == first.count()


def test_event_dedup_compares_with_its_table_and_keeps_no_state(spark, sf0001, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    _copy_tables(sf0001, landing, ["sends", "engagements"])
    first = streaming.event_dedup(spark, landing, out)
    assert not os.path.exists(os.path.join(out, "checkpoint", "state"))
    before = Counter(rows_of_spark(first))
    shutil.copytree(os.path.join(out, "table", "batch=0"), os.path.join(out, "table", "batch=1"))   # a run that was stopped while it wrote
    for path in (tmp_path / "out" / "table" / "batch=1").glob("run=*/_SUCCESS"):
        path.unlink()
    shutil.copy(os.path.join(landing, "sends.parquet"), os.path.join(landing, "sends-again.parquet"))
    again = streaming.event_dedup(spark, landing, out)
    assert os.path.exists(os.path.join(out, "checkpoint", "commits", "1")) and Counter(rows_of_spark(again)) == before


def test_hourly_and_arrivals(spark, sf0001, tmp_path):
    landing = str(tmp_path / "in")
    _copy_tables(sf0001, landing, ["sends", "engagements", "feed_files"])
    con = duck(sf0001)
    assert_same(streaming.hourly_feed_counts(spark, landing, str(tmp_path / "h")), con,
                streaming.STREAMING_HOURLY_FEED_COUNTS_SQL)
    out = str(tmp_path / "a")
    assert_same(streaming.feed_arrivals(spark, landing, out), con, streaming.STREAMING_FEED_ARRIVALS_SQL)
    assert streaming.stray_paths_skipped(spark, out) > 0


def test_hourly_windows_follow_wall_clock_in_any_session_zone(spark, sf0001, tmp_path):
    landing = str(tmp_path / "in")
    _copy_tables(sf0001, landing, ["sends", "engagements"])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = streaming.hourly_feed_counts(spark, landing, str(tmp_path / "h"))
        assert_same(got, duck(sf0001), streaming.STREAMING_HOURLY_FEED_COUNTS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _split(spark, src, dst, name, parts):
    """Write table ``name`` as several parquet files ``<name>-NN.parquet``, in file-day order
    (files arrive by name, one per micro-batch, as daily files land day after day)."""
    import glob

    from pyspark.sql import functions as F

    df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
    tmp = os.path.join(dst, f"_{name}")
    day = F.regexp_extract("source_file", r"/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    df.repartitionByRange(parts, day).sortWithinPartitions(day).write.parquet(tmp)
    os.makedirs(dst, exist_ok=True)
    for i, f in enumerate(sorted(glob.glob(os.path.join(tmp, "part-*.parquet")))):
        target = os.path.join(dst, f"{name}-{i:02d}.parquet")
        shutil.copy(f, target)
        os.utime(target, (1_700_000_000 + 3600 * i, 1_700_000_000 + 3600 * i))   # arrival order


def test_streams_over_many_micro_batches(spark, sf0001, tmp_path):
    landing = str(tmp_path / "in")
    for name, parts in (("sends", 3), ("engagements", 3), ("launch_states", 2)):
        _split(spark, sf0001, landing, name, parts)
    con = duck(sf0001)
    counts = streaming.campaign_counts(spark, landing, str(tmp_path / "c"), max_files=1)
    assert_same(counts, con, streaming.STREAMING_CAMPAIGN_COUNTS_SQL)
    supp = streaming.suppression_upsert(spark, landing, str(tmp_path / "s"), max_files=1)
    want = engagement.bounce_suppression_list(FeedTables.parquet(spark, sf0001))
    assert Counter(rows_of_spark(supp)) == Counter(rows_of_spark(want))
    dedup = streaming.event_dedup(spark, landing, str(tmp_path / "d"), max_files=1)
    assert_same(dedup, con, streaming.STREAMING_EVENT_DEDUP_SQL)
    hourly = streaming.hourly_feed_counts(spark, landing, str(tmp_path / "h"), max_files=1)
    assert_same(hourly, con, streaming.STREAMING_HOURLY_FEED_COUNTS_SQL)
    bounded = streaming.hourly_feed_counts(spark, landing, str(tmp_path / "hb"), late="7 days", max_files=1)
    assert_same(bounded, con, streaming.STREAMING_HOURLY_FEED_COUNTS_SQL)


def test_hourly_counts_never_drop_lines_replayed_out_of_order(spark, sf0001, tmp_path):
    landing = str(tmp_path / "in")
    for name, parts in (("sends", 3), ("engagements", 3)):
        _split(spark, sf0001, landing, name, parts)
    for name in ("sends", "engagements"):        # the newest days arrive first
        for i in range(3):
            path = os.path.join(landing, f"{name}-{i:02d}.parquet")
            os.utime(path, (1_700_000_000 - 3600 * i, 1_700_000_000 - 3600 * i))
    hourly = streaming.hourly_feed_counts(spark, landing, str(tmp_path / "h"), max_files=1)
    assert_same(hourly, duck(sf0001), streaming.STREAMING_HOURLY_FEED_COUNTS_SQL)


def test_suppression_stream_restart_changes_nothing(spark, sf0001, tmp_path):
    landing = str(tmp_path / "in")
    _split(spark, sf0001, landing, "engagements", 2)
    out = str(tmp_path / "out")
    first = Counter(rows_of_spark(streaming.suppression_upsert(spark, landing, out, max_files=1)))
    again = Counter(rows_of_spark(streaming.suppression_upsert(spark, landing, out, max_files=1)))
    assert first == again


def test_followup_audience_over_time(spark, tmp_path):
    """All lines are made up. Day 2 lists what day 1 sent; late answers and sends change the list."""
    import datetime as dt

    from pyarrow import parquet

    landing, out, start = str(tmp_path / "in"), str(tmp_path / "out"), dt.datetime(2025, 5, 1, 12)
    os.makedirs(landing)

    def land(table, number, rows):
        lines = [(f"lake/group/v1/{feed}/2025/05/01/20250501_x_{feed}_v1.csv.gz", who, launch, None if hour is None else start + dt.timedelta(hours=hour))
                 for feed, who, launch, hour in rows]
        df = spark.createDataFrame(lines, "source_file string, RIID long, LAUNCH_ID string, EVENT_CAPTURED_DT timestamp_ntz")
        parquet.write_table(df.toArrow(), os.path.join(landing, f"{table}-{number}.parquet"))

    def listed():
        rows = streaming.followup_audience(spark, landing, out).collect()
        return {(r["RIID"], r["LAUNCH_ID"]): (r["sent_at"] - start).total_seconds() / 3600 for r in rows}

    land("sends", 0, [("sent", 1, "07", 0), ("sent", 2, "07", 0), ("sent", 2, "07", 0), ("sent", 3, "7", 1), ("sent", 4, "7", None), ("sent", 5, "NA", 0)])
    land("engagements", 0, [("open", 1, "7", 2), ("consent", 2, "07", 3)])
    assert listed() == {}                                              # 48 hours have not passed yet
    land("engagements", 1, [("open", None, None, 48)])                 # a line without a launch moves the time on
    assert listed() == {(1, "07"): 0, (2, "07"): 0}
    land("engagements", 2, [("click", 2, "07", None)])                 # an answer without a time, days late
    land("sends", 1, [("sent", 3, "7", -1)])                           # an earlier send of a known mailing
    assert listed() == {(1, "07"): 0, (3, "7"): -1}
    assert listed() == {(1, "07"): 0, (3, "7"): -1}                    # a restart changes nothing
