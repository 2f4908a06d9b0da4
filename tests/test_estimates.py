"""Approximate and statistical reports against brute-force answers."""

import bisect
import random
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedloom.operators.graph import components
from feedloom.operators.sketches import heavy_hitters
from feedloom.plans import campaign, engagement, estimates, files
from feedloom.plans import sql_parts as S
from feedloom.sources.tables import FeedTables
from tests.compare import duck


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return FeedTables.parquet(spark, sf001)


def test_distinct_recipients_estimate(spark, sf001, tables):
    got = estimates.approx_distinct_recipients_by_launch(tables).toPandas()
    exact = duck(sf001).execute(
        f"SELECT {S.dt_of('source_file')} AS dt, LAUNCH_ID, count(DISTINCT RIID) AS n FROM sends "
        f"WHERE {S.feed_of('source_file')} = 'sent' AND {S.present('LAUNCH_ID')} GROUP BY ALL").df()
    got["dt"] = got["dt"].astype(str)
    exact["dt"] = exact["dt"].astype(str).str[:10]
    m = exact.merge(got, on=["dt", "LAUNCH_ID"], how="outer")
    assert m["recipients_estimate"].notna().all() and m["n"].notna().all()
    small = m[m["n"] < 100]
    assert (small["n"] == small["recipients_estimate"]).all()
    assert ((m["recipients_estimate"] - m["n"]).abs() <= 0.05 * m["n"]).all()


def test_top_campaigns(spark, sf001, tables):
    got = estimates.approx_top_campaigns(tables).toPandas()
    exact = duck(sf001).execute(
        f"SELECT CAMPAIGN_ID, count(*) AS n FROM sends WHERE {S.feed_of('source_file')} = 'sent' "
        f"AND {S.present('CAMPAIGN_ID')} GROUP BY ALL").df()
    n = exact["n"].sum()
    m = exact.merge(got, on="CAMPAIGN_ID", how="left")
    assert m[m["n"] >= 0.01 * n]["sent_estimate"].notna().all()
    assert m[m["n"] < 0.005 * n]["sent_estimate"].isna().all()
    hit = m[m["sent_estimate"].notna()]
    assert ((hit["sent_estimate"] - hit["n"]).abs() <= 0.001 * n).all()


def test_heavy_hitters_with_pruning(spark):
    # made-up stream: one value holds a third of the rows, the rest are spread thin
    rng = random.Random(7)
    values = ["hot"] * 3000 + [f"v{rng.randrange(4000)}" for _ in range(6000)] + ["warm"] * 400
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "c string").repartition(4)
    k = 50
    got = {r["c"]: r["estimate"] for r in heavy_hitters(df, "c", 0.04, k).collect()}
    true = pd.Series(values).value_counts()
    total = len(values)
    assert "hot" in got and "warm" in got
    for item, est in got.items():
        assert true[item] - total / (k + 1) <= est <= true[item]
    assert all(true[i] >= 0.04 * total - total / (k + 1) for i in got)


def test_identity_components_against_union_find(spark, tables):
    got = {r["CAMPAIGN_ID"]: (r["component"], r["size"]) for r in estimates.campaign_identity_components(tables).collect()}
    pairs = (tables.sent_lines("CAMPAIGN_ID", "LAUNCH_ID").where("CAMPAIGN_ID IS NOT NULL")
             .select("CAMPAIGN_ID", "LAUNCH_ID").distinct().toPandas())
    from feedloom.config import NULL_TOKENS
    pairs = pairs[~pairs["CAMPAIGN_ID"].isin(NULL_TOKENS) & pairs["LAUNCH_ID"].notna() & ~pairs["LAUNCH_ID"].isin(NULL_TOKENS)]
    parent = {c: c for c in pairs["CAMPAIGN_ID"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, grp in pairs.groupby("LAUNCH_ID"):
        cs = list(grp["CAMPAIGN_ID"])
        for c in cs[1:]:
            a, b = find(cs[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {c: find(c) for c in parent}
    members = pd.Series(comp).value_counts()
    want = {c: (min(k for k, v in comp.items() if v == r), int(members[r])) for c, r in comp.items()}
    assert got == want


def test_volume_anomalies_against_pandas(spark, tables):
    got = estimates.feed_volume_anomalies(tables).toPandas().sort_values(["feed", "dt"]).reset_index(drop=True)
    gaps, got = got[got["files"] == 0], got[got["files"] > 0]
    assert set(gaps["reason"].dropna()) <= {"missing"} and not gaps["lines"].any()
    vol = files.feed_daily_volume(tables).toPandas().sort_values(["feed", "dt"]).reset_index(drop=True)
    exp = []
    for feed, g in vol.groupby("feed", sort=True):
        ls = list(g["lines"])
        for i in range(len(ls)):
            hist = ls[max(0, i - 7):i]
            mean = sum(hist) / len(hist) if hist else None
            sd = pd.Series(hist).std() if len(hist) > 1 else None
            reason = None
            if len(hist) >= 3:
                ratio = ls[i] / mean if mean else None
                zs = (ls[i] - mean) / sd if sd else None
                if ratio is not None and ratio < 0.5:
                    reason = "low"
                elif ratio is not None and ratio > 2.0:
                    reason = "high"
                elif zs is not None and abs(zs) > 3.0:
                    reason = "outlier"
            exp.append(reason)
    assert [None if (r is None or r != r) else r for r in got["reason"]] == exp


def test_days_without_a_delivery_are_flagged(spark, tables):
    """Two of a feed's days are taken out of the listing, the last one included."""
    days = sorted(r["dt"] for r in files.feed_daily_volume(tables).where("feed = 'open'").collect())
    gone = [days[5], days[-1]]
    kept = [~F.col("path").contains(f"/open/{day:%Y/%m/%d}/") for day in gone]
    left = replace(tables, feed_files=tables.feed_files.where(kept[0] & kept[1]), _file_map=[], _facts=[])
    found = {r["dt"]: r["reason"] for r in estimates.feed_volume_anomalies(left).where("feed = 'open' and files = 0").collect()}
    assert found == {day: "missing" for day in gone}


def test_conversion_lag_quantile_ranks(spark, tables):
    m = engagement.matched_conversions(tables).where("matched_at IS NOT NULL").toPandas()
    m = m.loc[m.index.repeat(m["n"])]
    got = engagement.approx_conversion_lag_quantiles(tables).toPandas().set_index("LAUNCH_ID")
    for launch, g in m.groupby("LAUNCH_ID"):
        lags = sorted(g["lag_seconds"])
        n = len(lags)
        row = got.loc[launch]
        assert row["matched"] == n
        for q, col in ((0.5, "p50_lag_seconds"), (0.9, "p90_lag_seconds")):
            lo = bisect.bisect_left(lags, row[col] - 1e-6)
            hi = bisect.bisect_right(lags, row[col] + 1e-6) - 1
            tol = max(1, 0.01 * n)
            assert lo - tol <= q * n <= hi + tol + 1, (launch, q, lo, hi, n)


def test_exact_estimate_report_matches_campaign_report(spark, tables):
    est = estimates.approx_campaign_daily_report(tables)
    rep = campaign.campaign_daily_report(tables).select("dt", "CAMPAIGN_ID", "sent", "open")
    j = rep.join(est, ["dt", "CAMPAIGN_ID"], "left").toPandas()
    assert ((j["sent"].fillna(0) - j["sent_estimate"].fillna(0)).abs() < 1e-9).all()
    assert ((j["open"].fillna(0) - j["open_estimate"].fillna(0)).abs() < 1e-9).all()


def test_launch_reach_merges_day_sketches(spark, sf001, tables):
    got = estimates.approx_launch_reach(tables).toPandas()
    exact = duck(sf001).execute(
        f"SELECT LAUNCH_ID, count(DISTINCT {S.dt_of('source_file')}) AS d, count(DISTINCT RIID) AS n FROM sends "
        f"WHERE {S.feed_of('source_file')} = 'sent' AND {S.present('LAUNCH_ID')} GROUP BY ALL").df()
    m = exact.merge(got, on="LAUNCH_ID", how="outer")
    assert m["recipients_estimate"].notna().all() and m["n"].notna().all()
    assert (m["d"] == m["days"]).all()
    assert (m[m["n"] < 100]["n"] == m[m["n"] < 100]["recipients_estimate"]).all()
    assert ((m["recipients_estimate"] - m["n"]).abs() <= 0.05 * m["n"]).all()


def test_sampled_estimate_is_close_on_large_cells(spark, data_root):
    import os

    big = FeedTables.parquet(spark, os.path.join(data_root, "sf0.1"))
    est = estimates.approx_campaign_daily_report(big, fraction=0.5).toPandas()
    exact = campaign.campaign_daily_report(big).select("dt", "CAMPAIGN_ID", "sent").toPandas()
    m = exact.merge(est, on=["dt", "CAMPAIGN_ID"])
    large = m[m["sent"] >= 1000]
    assert len(large) > 0
    # a cell of n >= 1000 lines sampled at one half has a relative standard error under 3.2%
    assert ((large["sent_estimate"] - large["sent"]).abs() <= 0.16 * large["sent"]).all()


def test_components_of_a_long_chain(spark):
    """A chain of 300 ids, each sharing one launch with the next."""
    links = [(f"c{i:03d}", f"l{j}") for i in range(300) for j in (i, i + 1)]
    got = components(spark.createDataFrame(links, "c string, l string"), "c", "l").collect()
    assert len(got) == 300 and {r["component"] for r in got} == {"c000"}
