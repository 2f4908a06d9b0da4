"""Stored tables whose partitions are replaced: reruns, emptied days, stops, erased recipients.

All lines are made up for the tests.
"""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedloom.plans import campaign, disclosure, erasure, event_table, recipients, recovery, revisions
from feedloom.sources.store import PartitionStore
from feedloom.sources.tables import FeedTables

SENDS = "source_file string, RIID long, CAMPAIGN_ID string, LAUNCH_ID string, DYNAMIC_CONTENT_SIGNATURE_ID string, EVENT_CAPTURED_DT timestamp_ntz"
EVENTS = "source_file string, RIID long, CAMPAIGN_ID string, LAUNCH_ID string, EVENT_CAPTURED_DT timestamp_ntz, LINK_URL string"
FILES = "path string, size_bytes long, modified_at timestamp_ntz, header string"
NOON = dt.datetime(2025, 5, 1, 12)
HEADER = "RIID,CAMPAIGN_ID,LAUNCH_ID,EVENT_CAPTURED_DT"


def _file(feed, day):
    return f"lake/group/v1/{feed}/2025/05/{day:02d}/202505{day:02d}_export_{feed}_v1.csv.gz"


def _tables(spark, sends, events):
    """Lines as (day, recipient, launch, hours after noon of the first day), events with their feed before."""
    sent = [(_file("sent", day), who, "c", launch, None, NOON + dt.timedelta(hours=hours)) for day, who, launch, hours in sends]
    done = [(_file(feed, day), who, "c", launch, hours if hours is None else NOON + dt.timedelta(hours=hours), None) for feed, day, who, launch, hours in events]
    paths = sorted({row[0] for row in sent + done})
    nothing = spark.createDataFrame([], "source_file string, LAUNCH_ID string, CAMPAIGN_ID string, SIGNATURE_ID string, REGION_NAME string, RULE_NAME string")
    return FeedTables(sends=spark.createDataFrame(sent, SENDS), engagements=spark.createDataFrame(done, EVENTS), launch_states=nothing, content_rules=nothing,
                      feed_files=spark.createDataFrame([(path, 9, NOON, HEADER) for path in paths], FILES))


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_partitions_are_replaced_and_emptied_together(spark, tmp_path):
    store = PartitionStore(spark, str(tmp_path / "s"))
    frame = lambda rows: spark.createDataFrame(rows, "day int, v string")
    store.replace({"a": frame([(1, "x"), (2, "y")]), "b": frame([(1, "z")])}, ["day"], lambda part: True)
    store.replace({"a": frame([(3, "w")]), "b": frame([])}, ["day"], {"day=1", "day=3"}.__contains__)
    assert _rows(store.read("a")) == Counter([("y", 2), ("w", 3)])
    assert _rows(store.read("b")) == Counter() and store.read("b").columns == ["v", "day"]
    # a run that stopped before its commit has left a folder behind
    frame([(2, "half")]).write.partitionBy("day").parquet(str(tmp_path / "s" / "a.parquet" / "run=0"))
    again = PartitionStore(spark, str(tmp_path / "s"))
    assert _rows(again.read("a")) == Counter([("y", 2), ("w", 3)])
    assert any(folder.endswith("run=0/day=2") for folder in again.superseded())


@pytest.fixture(scope="module")
def events(spark):
    """Copies within a day, on a later day and on an earlier one."""
    sends = [(1, 7, "x", 0), (1, 7, "x", 0), (2, 7, "x", 0), (2, 8, "x", 1), (3, 8, "x", 1), (3, 9, None, 2)]
    return _tables(spark, sends, [("open", 2, 7, "x", 3), ("open", 3, 7, "x", 3), ("open", 3, 7, "y", None)])


def test_merged_lines_are_shuffled_once(spark, events, tmp_path, monkeypatch):
    plans, write = [], PartitionStore._write

    def look(self, rows, folder, keys, bucketed):
        if bucketed:
            plans.append(rows.repartition(*bucketed)._jdf.queryExecution().executedPlan().toString())
        write(self, rows, folder, keys, bucketed)

    monkeypatch.setattr(PartitionStore, "_write", look)
    event_table.merge_event_days(events, PartitionStore(spark, str(tmp_path / "e")), buckets=3)
    assert [plan.count("Exchange hashpartitioning(event") for plan in plans] == [1] and "hashpartitioning(feed" not in plans[0]


def test_erasure_rewrites_only_days_with_requested_recipients(spark, events, tmp_path):
    store = PartitionStore(spark, str(tmp_path / "l"))
    erasure.store_lines(events, store)
    before = {name: store.parts(name) for name in erasure.TABLES}
    requests = spark.createDataFrame([(8,), (8,), (None,), (12345,)], "RIID long")
    report = {(r.feed, r.dt.day): (r.erased, r.recipients, r.kept) for r in erasure.erase_recipients(store, requests).collect()}
    assert report == {("sent", 1): (0, 0, 2), ("sent", 2): (1, 1, 1), ("sent", 3): (1, 1, 1), ("open", 2): (0, 0, 1), ("open", 3): (0, 0, 2)}
    assert store.read("sends").where("RIID = 8").count() == 0 and store.read("sends").count() == 4
    after = {name: store.parts(name) for name in erasure.TABLES}
    assert after["engagements"] == before["engagements"] and after["sends"]["feed=sent/dt=2025-05-01"] == before["sends"]["feed=sent/dt=2025-05-01"]
    assert all(row.erased == 0 for row in erasure.erase_recipients(store, requests).collect())


def test_mailings_at_the_limits_of_a_week(spark):
    """Mailings at one instant don't count each other; one exactly seven days before counts."""
    t = _tables(spark, [(1, 1, "a", 0), (1, 1, "b", 0), (1, 1, "b", 5), (8, 1, "c", 168), (8, 1, "d", 169)], [("open", 1, 1, "c", None)])
    assert _rows(recipients.mailing_pressure_response(t)) == Counter([(0, 2, 0, 0.0), (2, 1, 1, 1.0), (1, 1, 0, 0.0)])


def test_forecast_uses_no_later_line(spark):
    """Adding lines after the cut-off, or after a launch's first day, changes no forecast."""
    sends = [(1, 1, f"old{i}", i) for i in range(5)] + [(20, 1, "new", 480)]
    opens = [("open", 2, n, f"old{i}", i + n * 10) for i in range(5) for n in range(12)] + [("open", 20, n, "new", 480 + n) for n in range(9)]
    late = [("open", 22, 1, "new", 510), ("open", 22, 1, "old1", 400), ("open", 28, 1, "new", 700)]
    found = [{r.LAUNCH_ID: (r.early_opens, round(r.predicted_opens, 9)) for r in recipients.launch_open_forecast(_tables(spark, sends, opens + more), "2025-05-15 00:00:00").collect()}
             for more in ([], late)]
    assert found[0] == found[1] == {"new": (9, 36.0)}


def test_capped_mailings_match_a_replay(spark):
    draw = random.Random(6)
    sends = [(1, draw.randint(1, 6), f"l{draw.randint(0, 30):02d}", 24 * draw.randint(0, 40)) for _ in range(400)]
    opens = [("open", 1, draw.randint(1, 6), f"l{draw.randint(0, 30):02d}", 1) for _ in range(60)]
    first, expected, sent = {}, {}, {}
    for _, who, launch, hours in sends:
        first[who, launch] = min(hours, first.get((who, launch), hours))
    opened = {(who, launch) for _, _, who, launch, _ in opens}
    for (who, launch), hours in sorted(first.items(), key=lambda item: (item[1], item[0][1])):
        held = sum(hours - before < 168 for before in sent.setdefault(who, [])) >= 2
        if not held:
            sent[who].append(hours)
        counts = expected.setdefault(launch, [0, 0, 0, 0])
        for i, one in enumerate((True, (who, launch) in opened, held, held and (who, launch) in opened)):
            counts[i] += one
    assert {row[0]: list(row[1:]) for row in recipients.frequency_cap_simulation(_tables(spark, sends, opens)).collect()} == expected


def test_recalled_files_leave_the_stored_report(spark, events, tmp_path):
    store = PartitionStore(spark, str(tmp_path / "r"))
    revisions.store_report(events, store)
    untouched = store.parts("report")["dt=2025-05-03"]
    recalled = spark.createDataFrame([(_file("sent", 1),), (_file("open", 2),), ("lake/unknown",)], "path string")
    for before in ((1, 2), (0, 0)):  # the second time, nothing is left to take back
        found = {row.dt.day: tuple(row[1:]) for row in revisions.recall_deliveries(events, store, recalled).collect()}
        assert found == {1: (1, before[0], 0, before[1], 0), 2: (1, 1, 1, 2, 2)}
    assert store.parts("report").keys() == {"dt=2025-05-02", "dt=2025-05-03"} and store.parts("report")["dt=2025-05-03"] == untouched
    assert {row["open"] for row in store.read("report").where("dt = date'2025-05-02'").collect()} == {None}
    third, report = "dt = date'2025-05-03'", campaign.campaign_daily_report(events)
    assert _rows(report.where(third)) == _rows(store.read("report").where(third).select(report.columns))


def test_disclosure_writes_one_file_per_recipient(spark, tmp_path):
    t = _tables(spark, [(1, 1, "a", 0), (1, 1, "a", 0), (2, 2, "NA", 1), (2, 3, "a", 1)], [("open", 2, 1, "a", None), ("customer", 2, 2, None, 5)])
    names = spark.createDataFrame([("a", "Zeta"), ("a", "Alpha"), ("a", None), ("a", "Zeta"), (None, "no launch")], "LAUNCH_ID string, CAMPAIGN_NAME string")
    t.launch_states = names
    asked = spark.createDataFrame([(1,), (1,), (2,), (99,), (None,)], "RIID long")
    out = str(tmp_path / "d")
    got = disclosure.write_disclosures(disclosure.stored_events(t, asked), out)
    assert _rows(got.select("RIID", "feed", "LAUNCH_ID", F.concat_ws("|", "campaign_names"))) == Counter(
        [(1, "sent", "a", "Alpha|Zeta"), (1, "open", "a", "Alpha|Zeta"), (2, "sent", "NA", ""), (2, "customer", None, "")])
    files = spark.read.text(f"{out}/recipient=*").select(F.input_file_name().alias("file"), F.get_json_object("value", "$.RIID").alias("RIID"))
    per_file = files.groupBy("file").agg(F.collect_set("RIID").alias("who")).collect()
    assert sorted(row["who"] for row in per_file) == [["1"], ["2"]]


def test_reports_run_on_repaired_lines(spark, tmp_path):
    t = _tables(spark, [(1, 1, "5", 0), (1, 2, "05", 0), (1, 3, " 5", 0), (1, 4, "6", 0), (1, 5, None, 0)], [("open", 1, 1, "5", 1)])
    ids = {1: "007", 2: "7 ", 3: "NA", 4: "", 5: " "}                   # one campaign typed in two ways, and ids that say nothing
    t.sends = t.sends.withColumn("CAMPAIGN_ID", F.create_map(*[F.lit(x) for pair in ids.items() for x in pair])[F.col("RIID")])
    t.engagements = t.engagements.withColumn("CAMPAIGN_ID", F.lit(None).cast("string"))
    store = PartitionStore(spark, str(tmp_path / "s"))
    recovery.store_repaired_lines(t, store)
    repaired = FeedTables.parquet(spark, store.root)
    assert _rows(recovery.recovered_lines(repaired).select("feed", "CAMPAIGN_ID", "lines", "recovered")) == Counter(
        [("sent", "7", 3, 1), ("sent", None, 2, 0), ("open", "7", 1, 1)])
    assert _rows(repaired.sends.select("RIID", recovery.ORIGINAL)) == Counter(ids.items())
    assert _rows(campaign.campaign_daily_report(repaired).select("CAMPAIGN_ID", "sent", "open")) == Counter([("7", 3, 1)])
