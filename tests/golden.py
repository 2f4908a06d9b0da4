"""A hand-worked day of feed lines (made up for the tests), as in-memory feed tables.

2019-10-14 has sent, open, convert, customer, launch_state and dynamic_content files;
2019-10-15 has only a bounce file, so it is no report day but makes bounce a column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from feedloom.sources.tables import FeedTables

DAY = "2019/10/14"
NEXT = "2019/10/15"


def key(feed: str, day: str = DAY, tag: str = "") -> str:
    return f"lake/group/v1/{feed}/{day}/{day.replace('/', '')}_export_{feed}_v1{tag}.csv.gz"


SENT = [("10", "100", "1"), ("10", "100", "1"), ("10", "100", "2"), ("10", "100", None), ("20", "200", "1"), (None, None, "1")]
OPEN = [("10", "100"), ("10", "100"), ("30", "300"), (None, None)]
CONVERT = [("10", "100")]
CUSTOMER = [("40", "400")]
BOUNCE = [("10", "100")]
LAUNCH_STATE = [("100", "Autumn"), ("100", "Autumn"), ("300", "Winter")]
DYNAMIC_CONTENT = [("100", "1", "header", "gold"), ("100", "1", "header", "gold"), ("100", "1", "footer", "default"),
                   ("100", None, "header", "fallback")]

TS = dt.datetime(2019, 10, 14, 8, 0, 0)


def golden_tables(spark: SparkSession) -> FeedTables:
    sends = spark.createDataFrame(
        [(key("sent"), 1000 + i, c, l, s, TS) for i, (c, l, s) in enumerate(SENT)],
        "source_file string, RIID bigint, CAMPAIGN_ID string, LAUNCH_ID string, DYNAMIC_CONTENT_SIGNATURE_ID string, "
        "EVENT_CAPTURED_DT timestamp_ntz")
    ev_rows = []
    for feed, rows, day in (("open", OPEN, DAY), ("convert", CONVERT, DAY), ("customer", CUSTOMER, DAY), ("bounce", BOUNCE, NEXT)):
        ev_rows += [(key(feed, day), 2000 + i, c, l, TS, None) for i, (c, l) in enumerate(rows)]
    engagements = spark.createDataFrame(
        ev_rows, "source_file string, RIID bigint, CAMPAIGN_ID string, LAUNCH_ID string, EVENT_CAPTURED_DT timestamp_ntz, "
                 "LINK_URL string")
    launch_states = spark.createDataFrame(
        [(key("launch_state"), i + 1, l, None, n, "RUNNING", TS) for i, (l, n) in enumerate(LAUNCH_STATE)],
        "source_file string, line_no bigint, LAUNCH_ID string, CAMPAIGN_ID string, CAMPAIGN_NAME string, "
        "LAUNCH_STATUS string, LAUNCH_STARTED_DT timestamp_ntz")
    content_rules = spark.createDataFrame(
        [(key("dynamic_content"), i + 1, *r) for i, r in enumerate(DYNAMIC_CONTENT)],
        "source_file string, line_no bigint, LAUNCH_ID string, SIGNATURE_ID string, REGION_NAME string, RULE_NAME string")
    headers = {"sent": "CAMPAIGN_ID,LAUNCH_ID,DYNAMIC_CONTENT_SIGNATURE_ID", "open": "CAMPAIGN_ID,LAUNCH_ID",
               "convert": "CAMPAIGN_ID,LAUNCH_ID", "customer": "CAMPAIGN_ID,LAUNCH_ID", "bounce": "CAMPAIGN_ID,LAUNCH_ID",
               "launch_state": "LAUNCH_ID,CAMPAIGN_NAME", "dynamic_content": "LAUNCH_ID,SIGNATURE_ID,REGION_NAME,RULE_NAME"}
    listing = [(key(f, NEXT if f == "bounce" else DAY), 100, TS, h) for f, h in headers.items()]
    listing.append(("lake/group/v1/sent/2019/13/01/20191301_export_sent_v1.csv.gz", 100, TS, headers["sent"]))
    listing.append(("lake/group/v1/sent/2019/10/14/", 0, TS, None))
    feed_files = spark.createDataFrame(listing, "path string, size_bytes bigint, modified_at timestamp_ntz, header string")
    return FeedTables(sends=sends, engagements=engagements, launch_states=launch_states, content_rules=content_rules,
                      feed_files=feed_files)


def rows(df) -> list[tuple]:
    """Rows as tuples of text (None for NULL), sorted, for comparing with written-out rows."""
    out = []
    for r in df.collect():
        out.append(tuple(None if v is None else (v.isoformat() if hasattr(v, "isoformat") else str(v)) for v in r))
    return sorted(out, key=lambda t: tuple("" if v is None else v for v in t))
