"""Bounded-memory summaries: heavy hitters and distinct counts, by Spark's built-in sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, share: float, k: int) -> DataFrame:
    """Items holding at least ``share`` of the rows, with estimated counts.

    One aggregate builds a frequent-items sketch of ``4 * k`` counters or more, whose
    estimates are off by less than n / ``k``; items up to that much below ``share`` may
    appear too.
    """
    top = F.expr(f"approx_top_k(`{column}`, {int(1 / share) + 1}, {max(4 * k, 10_000)})")
    summary = df.select(F.col(column).cast("string").alias(column)).agg(top.alias("top"), F.count("*").alias("total"))
    return (summary.select(F.explode("top").alias("found"), "total")
            .select(F.col("found.item").alias(column), F.col("found.count").cast("double").alias("estimate"), "total")
            .where((F.col("estimate") >= (share - 1 / k) * F.col("total")) & F.col(column).isNotNull()))


def hll_estimate(sketch: str) -> F.Column:
    """Distinct-count estimate of an HLL sketch column, as a double."""
    return F.hll_sketch_estimate(sketch).cast("double")
