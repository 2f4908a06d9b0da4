"""The table of distinct events, kept current by merging one or more days at a time.

Two tables live side by side in a :class:`~feedloom.sources.store.PartitionStore`. ``daily``
holds the distinct events of each file day, bucketed by a hash of all their columns, so copies
of an event lie in one bucket whatever day they came in. ``events`` holds each event once, in
the partition of its feed and first day. Merging a day shuffles that day's lines alone; history
is read bucket by bucket, and only those partitions of ``events`` are written again whose events
have a copy on the merged days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.plans.quality import EVENT_COLUMNS, event_lines
from feedloom.session import task_slots
from feedloom.sources.store import PartitionStore
from feedloom.sources.tables import FeedTables


def distinct_events(store: PartitionStore) -> DataFrame:
    """Each event of ``daily`` once, with its first day and its copies; no shuffle."""
    daily = store.read_bucketed("daily")
    return daily.groupBy("event", "feed", *EVENT_COLUMNS).agg(F.min("dt").alias("first"), F.sum("copies").alias("copies"))


def _concerned(store: PartitionStore, days: list[date]) -> DataFrame:
    """Feeds and first days, with and without ``days``, of the events with a copy on them."""
    merged = F.col("dt").isin(days)
    events = store.read_bucketed("daily").groupBy("event", "feed", *EVENT_COLUMNS).agg(F.max(merged).alias("merged"), F.min("dt").alias("with"), F.min(F.when(~merged, F.col("dt"))).alias("without"))
    return events.where("merged").select("feed", F.explode(F.array("with", "without")).alias("dt")).where("dt is not null").distinct()


def merge_event_days(t: FeedTables, store: PartitionStore, days: list[date] | None = None, buckets: int | None = None) -> DataFrame:
    """Replace what ``store`` knows of ``days`` (all days when None) by the lines of ``t``.

    Returns the table of events: feed, dt (first file day), the event's columns and copies.
    Merging a day again gives the same table. A run that stops midway is completed by the next
    one, whatever days that merges: the partitions still to be written are committed together
    with the day's events. ``buckets`` counts for a new store only; without it, there is one per
    task slot.
    """
    lines = event_lines(t if days is None else t.for_days(days)).where("dt is not null")
    bucketed = {"daily": store.buckets("daily") or (buckets or task_slots(t.spark), "event")}
    # dealt as the buckets are, so lines are shuffled once for counting and writing
    dealt = lines.withColumn("event", F.xxhash64("feed", *EVENT_COLUMNS)).repartition(*bucketed["daily"])
    daily = dealt.groupBy("feed", "dt", *EVENT_COLUMNS, "event").agg(F.count("*").alias("copies"))
    if days is None:
        store.replace({"daily": daily}, ["dt"], lambda part: True, bucketed)
        parts = None
    else:
        waiting = t.spark.createDataFrame([], "feed string, dt date")
        if store.exists():
            waiting = store.read("waiting").unionByName(_concerned(store, days)).distinct().checkpoint(eager=True)
        merged = {f"dt={day}" for day in days}
        store.replace({"daily": daily}, ["dt"], merged.__contains__, bucketed, also={"waiting": waiting})
        parts = {(row["feed"], row["dt"]) for row in waiting.unionByName(_concerned(store, days)).distinct().collect()}  # one per feed and day
    events = distinct_events(store)
    if parts is not None:
        events = events.join(F.broadcast(t.spark.createDataFrame(sorted(parts), "feed string, first date")), ["feed", "first"])
    stale = None if parts is None else {f"feed={feed}/dt={day}" for feed, day in parts}
    nothing = t.spark.createDataFrame([], "feed string, dt date")
    store.replace({"events": events.select("feed", F.col("first").alias("dt"), *EVENT_COLUMNS, "copies")}, ["feed", "dt"],
                  lambda part: stale is None or part in stale, also={"waiting": nothing})
    return store.read("events").select("feed", "dt", *EVENT_COLUMNS, "copies")
