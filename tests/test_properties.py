"""Property tests of the counting operator on small random inputs (made up for the tests)."""

from functools import reduce

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.operators.counting import wide_counts

FEEDS = ["sent", "open", "click"]
lines_strategy = st.lists(
    st.tuples(st.sampled_from(["2025-05-01", "2025-05-02"]), st.sampled_from(["1", "01", " 1", "2", "3"]),
              st.sampled_from(FEEDS + ["customer"])),
    min_size=0, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines_strategy)
def test_conditional_aggregate_equals_full_outer_join_chain(spark, rows):
    df = spark.createDataFrame(rows, "dt string, CAMPAIGN_ID string, feed string")
    got = {tuple(r) for r in wide_counts(df, ["dt", "CAMPAIGN_ID"], FEEDS).collect()}
    per_feed = [df.where(F.col("feed") == f).groupBy("dt", "CAMPAIGN_ID").agg(F.count(F.lit(1)).alias(f))
                for f in FEEDS]
    chain = reduce(lambda a, b: a.join(b, ["dt", "CAMPAIGN_ID"], "full"), per_feed)
    want = {tuple(r) for r in chain.select("dt", "CAMPAIGN_ID", *FEEDS).collect()}
    assert got == want
    for r in got:
        assert all(v is None or v > 0 for v in r[2:])
