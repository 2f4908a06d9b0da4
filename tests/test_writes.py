"""Writers, incremental runs and merges: file layout, reruns, restarts and merge order."""

import gzip
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from feedloom.operators.upsert import VersionedTable
from feedloom.plans import dimensions, engagement, files
from feedloom.sources.tables import FeedTables
from tests.compare import rows_of_spark


def _same(a, b):
    from collections import Counter
    return Counter(rows_of_spark(a)) == Counter(rows_of_spark(b))


def test_sent_file_summaries_are_named_like_their_inputs(spark, sf0001, tmp_path):
    t = FeedTables.parquet(spark, sf0001)
    summary = files.sent_file_summary(t)
    out = str(tmp_path / "summaries")
    written = files.write_sent_file_summaries(t, summary, out).collect()
    sources = {r["source_file"] for r in summary.select("source_file").distinct().collect()}
    names = {w["path"].split(out + "/")[1]: w["rows"] for w in written}
    assert {name for name, rows in names.items() if rows} == sources
    assert set(names) - sources <= {r["path"] for r in t.feed_files.select("path").collect()}
    one = sorted(sources)[0]
    with gzip.open(os.path.join(out, one), "rt") as f:
        lines = f.read().splitlines()
    assert lines[0] == "CAMPAIGN_ID,emails sent"
    expected = summary.where(F.col("source_file") == one).count()
    assert len(lines) - 1 == expected


def test_launch_dimension_merge_order_and_repeats(spark, sf001, tmp_path):
    t = FeedTables.parquet(spark, sf001)
    one_run = dimensions.launch_dimension(t)
    days = sorted(r["dt"] for r in t.tag(t.launch_states.select("source_file")).select("dt").distinct().collect())
    random.Random(3).shuffle(days)
    table = VersionedTable(spark, str(tmp_path / "launches"))
    for chunk in (days[:10], days[10:20], days[20:], days[:5]):     # any order; a repeated day changes nothing
        merged = dimensions.merge_launch_days(table, t, chunk)
    assert _same(merged, one_run)


def test_content_rule_merge_order_and_repeats(spark, sf001, tmp_path):
    t = FeedTables.parquet(spark, sf001)
    one_run = dimensions.content_rule_table(t)
    days = sorted(r["as_of_dt"] for r in dimensions.content_rule_rows(t).select("as_of_dt").distinct().collect())
    table = VersionedTable(spark, str(tmp_path / "rules"))
    for chunk in (days[1:], days[:1], days[:2]):
        merged = dimensions.merge_content_days(table, t, chunk)
    assert _same(merged, one_run)


def test_bounce_merge_is_idempotent(spark, sf001, tmp_path):
    t = FeedTables.parquet(spark, sf001)
    out = str(tmp_path / "bounces")
    days = sorted(r["dt"] for r in engagement.bounce_days(t).select("dt").distinct().collect())
    dimensions.merge_bounce_days(t, out, days[5:])
    dimensions.merge_bounce_days(t, out, days[:5])
    merged = dimensions.merge_bounce_days(t, out, days[:3])
    assert _same(merged, engagement.bounce_suppression_list(t))


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    rows = spark.createDataFrame([("a", 1)], "k string, v long")
    table.merge(rows, lambda cur, new: new)
    # a merge stopped before its commit leaves a folder without _SUCCESS
    stopped = tmp_path / "t" / "v=000000002"
    stopped.mkdir()
    (stopped / "part-00000.parquet").write_bytes(b"partial")
    assert table.versions() == [1]
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]
    merged = table.merge(spark.createDataFrame([("b", 2)], "k string, v long"),
                         lambda cur, new: cur.unionByName(new))
    assert table.versions() == [1, 3]
    assert sorted(tuple(r) for r in merged.collect()) == [("a", 1), ("b", 2)]


def test_dedup_table_rerun_is_identical(spark, sf0001, tmp_path):
    from feedloom import jobs

    out = str(tmp_path / "d")
    first = Counter(rows_of_spark(jobs.dedup_events(spark, sf0001, out=out)))
    second = Counter(rows_of_spark(jobs.dedup_events(spark, sf0001, out=out)))
    assert first == second
    assert sum(r[-1] * n for r, n in first.items()) == (FeedTables.parquet(spark, sf0001).sends.count()
                                                        + FeedTables.parquet(spark, sf0001).engagements.count())
