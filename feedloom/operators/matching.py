"""Match each event to the latest earlier event of another kind with the same keys.

Spark has no as-of join. Both kinds are put in one table, ordered per key by time with
the earlier kind (for example sends) first at equal times, and a running
``last(..., ignorenulls)`` carries its latest time forward to each later event (for
example a conversion). One shuffle on the keys; no pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_earlier(events: DataFrame, refs: DataFrame, keys: list[str], time_col: str,
                   carry: tuple[str, ...] = (), value: str | None = None) -> DataFrame:
    """For each row of ``events``: ``matched_at``, the latest ``time_col`` among ``refs`` rows
    with the same keys and a time not after the event's (NULL when none), plus the event's
    ``carry`` columns. Event rows keep duplicates. With ``value``, ``matched_at`` holds that
    column of the matched row instead of its time; it must not be NULL, and ``refs`` must have
    one row per key and time.

    Callers should collapse copies first (distinct reference times, events counted per
    time), so that a key's window holds one row per distinct time, not per copy.
    """
    value = value or time_col
    ts_type = refs.schema[value].dataType
    e = events.select(*keys, time_col, *carry, F.lit(1).alias("_kind"), F.lit(None).cast(ts_type).alias("_ref"))
    r = refs.select(*keys, time_col, *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in carry],
                    F.lit(0).alias("_kind"), F.col(value).alias("_ref"))
    w = (Window.partitionBy(*keys).orderBy(time_col, "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = e.unionByName(r).withColumn("matched_at", F.last("_ref", ignorenulls=True).over(w))
    return both.where(F.col("_kind") == 1).select(*keys, time_col, *carry, "matched_at")
