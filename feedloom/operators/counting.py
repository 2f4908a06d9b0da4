"""Counting lines per key, one count column per feed, in a single aggregate.

A chain of full outer joins of per-feed counts equals one conditional aggregate over the
long table of lines, because each per-feed count is unique on the key. The aggregate needs
one exchange however many feeds there are, and its partial (map-side) step means a hot key
ships one row per task rather than all of its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feed_count(feed: str, feed_col: str = "feed") -> F.Column:
    """Lines of one feed in the group; NULL (never 0) when there are none."""
    return F.sum(F.when(F.col(feed_col) == feed, F.lit(1))).cast("bigint").alias(feed)


def wide_counts(lines: DataFrame, keys: list[str], feeds: list[str], feed_col: str = "feed") -> DataFrame:
    """One row per key present in any of ``feeds``; one nullable count column per feed."""
    if not feeds:
        return lines.where(F.lit(False)).select(*keys)
    return (lines.where(F.col(feed_col).isin(feeds))
            .groupBy(*keys)
            .agg(*[feed_count(f, feed_col) for f in feeds])
            .select(*keys, *feeds))


def null_sum(c: str) -> F.Column:
    """Sum that skips NULLs and stays NULL when every value is NULL."""
    return F.sum(c).cast("bigint").alias(c)
