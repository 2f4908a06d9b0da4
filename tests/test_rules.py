"""Behaviour required of specific reports: logging left-out paths and failing on bad ids."""

import logging
from dataclasses import replace

import pytest

from feedloom.plans import extracts, files
from feedloom.sources.listing import log_stray_count
from tests.golden import TS, golden_tables, key


def test_manifest_logs_paths_left_out(spark, caplog):
    t = golden_tables(spark)
    with caplog.at_level(logging.WARNING, logger="feedloom.sources.listing"):
        n = log_stray_count(t.feed_files, t.layout)
    assert n == 2
    assert "2 listed paths do not fit the feed layout" in caplog.text
    assert files.manifest_report(t).count() + files.stray_path_report(t).count() == t.feed_files.count()


def test_numeric_campaign_ids_merge_and_reject_text(spark):
    t = golden_tables(spark)
    # made up for the test: the same campaign written with a leading zero and a space
    extra = spark.createDataFrame([(key("sent"), 7, "010", "100", "1", TS), (key("sent"), 8, " 10", "100", "1", TS)],
                                  t.sends.schema)
    t2 = replace(t, sends=t.sends.unionByName(extra))
    got = {r["CAMPAIGN_ID"]: r["emails_sent"] for r in files.sent_file_summary(t2, numeric_ids=True).collect()}
    assert got == {10: 6, 20: 1}
    bad = spark.createDataFrame([(key("sent"), 9, "ten", "100", "1", TS)], t.sends.schema)
    with pytest.raises(Exception, match="not an integer"):
        files.sent_file_summary(replace(t, sends=t.sends.unionByName(bad)), numeric_ids=True).collect()


def test_signature_sums_reject_text(spark):
    t = golden_tables(spark)
    bad = spark.createDataFrame([(key("dynamic_content"), 99, "100", "x1", "header", "gold")], t.content_rules.schema)
    with pytest.raises(Exception, match="not an integer"):
        extracts.content_signature_sums(replace(t, content_rules=t.content_rules.unionByName(bad))).collect()
