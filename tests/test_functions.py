"""Path parsing and id cleaning expressions."""

import pytest
from pyspark.sql import functions as F

from feedloom.config import DEFAULT_LAYOUT, NULL_TOKENS
from feedloom.functions import ids, paths


def test_layout_paths(spark):
    cases = [
        ("lake/group/v1/sent/2025/05/01/a.csv.gz", "sent", "2025-05-01"),
        ("lake/group/v1/sent/2025/13/01/a.csv.gz", None, None),      # month 13
        ("lake/group/v1/sent/2025/02/30/a.csv.gz", None, None),      # February 30
        ("lake/group/v1/sent/2025/5/01/a.csv.gz", None, None),       # one-digit month
        ("lake/group/v1/Sent-Archive/2025/05/01/a.csv.gz", None, None),
        ("lake/group/v1/sent/2025/05/01/", None, None),              # folder marker
        ("Lake/group/v1/sent/2025/05/01/a.csv.gz", None, None),      # upper-case bucket
        ("lake/group/v1/launch_state/2024/02/29/b", "launch_state", "2024-02-29"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "p string")
    got = df.select(paths.feed_of("p"), paths.day_of("p"), paths.is_valid_path("p")).collect()
    for (path, feed, day), (f, d, ok) in zip(cases, got):
        assert f == feed, path
        assert (d.isoformat() if d else None) == day, path
        assert ok == (feed is not None)


def test_folder_and_name(spark):
    df = spark.createDataFrame([("lake/group/v1/sent/2025/05/01/x_1.csv.gz",)], "p string")
    r = df.select(paths.folder_of("p"), paths.file_name_of("p"),
                  paths.sibling_feed_path("p", "open"), paths.day_path("root", F.lit("open"), F.to_date(F.lit("2025-05-01")))).first()
    assert r[0] == "lake/group/v1/sent/2025/05/01/"
    assert r[1] == "x_1.csv.gz"
    assert r[2] == "lake/group/v1/open/2025/05/01/x_1.csv.gz"
    assert r[3] == "root/group/v1/open/2025/05/01/"


def test_null_tokens(spark):
    values = list(NULL_TOKENS) + [None, "None", " NA", "007", " 7", "0"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(ids.is_present("v"), ids.clean("v"), ids.or_sentinel("v")).collect()
    for v, (present, cleaned, sentinel) in zip(values, got):
        missing = v is None or v in NULL_TOKENS
        assert present == (not missing)
        assert cleaned == (None if missing else v)
        assert sentinel == ("-1" if missing else v)


def test_strict_integer(spark):
    df = spark.createDataFrame([("007",), (" 12 ",), (None,), ("-3",)], "v string")
    assert [r[0] for r in df.select(ids.strict_integer("v", "v", "bigint")).collect()] == [7, 12, None, -3]
    bad = spark.createDataFrame([("1.5",)], "v string")
    with pytest.raises(Exception, match="not an integer"):
        bad.select(ids.strict_integer("v", "v")).collect()


def test_roles():
    lay = DEFAULT_LAYOUT
    assert lay.role("sent") == "anchor"
    assert lay.role("consent") == "event"
    assert lay.role("customer") == "skipped"
    assert lay.counted_feeds(["sent", "open", "customer", "launch_state", "bounce"]) == ["bounce", "launch_state", "open"]
    assert lay.event_feeds(["sent", "open", "customer", "launch_state", "dynamic_content", "consent"]) == ["consent", "open"]
