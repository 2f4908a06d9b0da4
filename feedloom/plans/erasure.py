"""Erasing recipients from the stored send and event lines.

Lines are stored by feed and file day. An erasure rewrites only the partitions that hold a line
of a requested recipient, and all of them change in one commit: a stop before it loses nothing,
and a new run starts again from the same lines. Files of rewritten partitions no longer count
from then on; those that the same run wrote are deleted at once, the others are logged, so that
whoever runs the store can delete them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.sources.store import PartitionStore
from feedloom.sources.tables import FeedTables

log = logging.getLogger(__name__)
TABLES = ("sends", "engagements")
KEYS = ["feed", "dt"]


def store_lines(t: FeedTables, store: PartitionStore) -> None:
    """Store every send and event line, repeats included, by the feed and day of its file."""
    store.replace({name: t.tag(getattr(t, name)) for name in TABLES}, KEYS, lambda part: True)


def _part(feed: str | None, dt) -> str:
    return "/".join(f"{key}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}" for key, value in zip(KEYS, (feed, dt)))


def erase_recipients(store: PartitionStore, requests: DataFrame) -> DataFrame:
    """Remove every stored line of the recipients in ``requests`` (RIID; repeats and NULL do no harm).

    Returns per feed and day with lines before the run: erased (lines removed), recipients
    (distinct ones among them) and kept. Running it again removes nothing more.
    """
    asked = requests.select("RIID").where("RIID is not null").distinct().withColumn("asked", F.lit(True))
    lines = {name: store.read(name) for name in TABLES}
    every = lines["sends"].select(*KEYS, "RIID").unionByName(lines["engagements"].select(*KEYS, "RIID"))
    people = every.groupBy(*KEYS, "RIID").agg(F.count("*").alias("n")).join(asked, "RIID", "left")
    erased = F.when(F.col("asked"), F.col("n")).otherwise(0)
    report = (people.groupBy(*KEYS).agg(F.sum(erased).alias("erased"), F.count("asked").alias("recipients"), (F.sum("n") - F.sum(erased)).alias("kept"))
              .checkpoint(eager=True))  # the partitions it was made from are replaced next
    touched = {_part(row["feed"], row["dt"]) for row in report.where("erased > 0").collect()}  # one per feed and day
    if touched:
        left = {name: store.read(name, touched.__contains__).join(asked, "RIID", "left_anti").select(lines[name].columns) for name in TABLES}
        store.replace(left, KEYS, touched.__contains__)
    for folder in store.superseded():
        log.warning("%s still holds lines that no longer count", folder)
    return report.select("feed", "dt", "erased", "recipients", "kept")
