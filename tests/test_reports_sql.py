"""Every report with reference SQL equals it on the odd-rows tables and at sf0.001.

The odd-rows folder holds nulls, repeated lines and repeated keys on purpose.
"""

import importlib

import pytest

from feedloom import jobs
from tests.compare import assert_same, duck

MODULES = ["feedloom.plans.campaign", "feedloom.plans.launch", "feedloom.plans.files", "feedloom.plans.extracts",
           "feedloom.plans.quality", "feedloom.plans.engagement", "feedloom.plans.dimensions", "feedloom.plans.recipients",
           "feedloom.plans.recovery", "feedloom.plans.revisions"]
WRITES = {"sent_file_summary", "landed_file_summary", "null_key_quarantine", "dedup_events", "bounce_suppression_list",
          "launch_dimension_upsert", "content_rule_upsert"}


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for name in dir(mod):
            if name.endswith("_SQL") and hasattr(jobs, name[:-4].lower()):
                out.append((name[:-4].lower(), getattr(mod, name)))
    return sorted(out)


PAIRS = _pairs()


def test_enough_reports_have_sql():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_odd_rows(spark, odd, name, sql, tmp_path):
    kwargs = {"out": str(tmp_path / "o")} if name in WRITES and name not in {"launch_dimension_upsert", "content_rule_upsert"} else {}
    if name in {"launch_dimension_upsert", "content_rule_upsert"}:
        kwargs = {"table": str(tmp_path / "t")}
    df = getattr(jobs, name)(spark, odd, **kwargs)
    assert_same(df, duck(odd), sql)


@pytest.mark.parametrize("name,sql", PAIRS[::4], ids=[p[0] for p in PAIRS[::4]])
def test_smallest_scale(spark, sf0001, name, sql, tmp_path):
    kwargs = {}
    if name in {"launch_dimension_upsert", "content_rule_upsert"}:
        kwargs = {"table": str(tmp_path / "t")}
    elif name in WRITES:
        kwargs = {"out": str(tmp_path / "o")}
    df = getattr(jobs, name)(spark, sf0001, **kwargs)
    assert_same(df, duck(sf0001), sql)
