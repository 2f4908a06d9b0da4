"""Everything stored about the recipients who ask for it, in one file for each of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.plans.quality import EVENT_COLUMNS, event_lines
from feedloom.sources.tables import FeedTables

#: NULL fields are written too, and times to the microsecond.
_JSON = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def stored_events(t: FeedTables, requests: DataFrame) -> DataFrame:
    """The distinct events of the recipients in ``requests`` (RIID; repeats and NULL do no harm).

    Events of every feed count, with their values exactly as stored. ``campaign_names`` has all
    names that the launch has carried on any day, in byte order, and is empty if there are none.
    """
    asked = requests.select(F.col("RIID").cast("bigint")).where("RIID is not null").distinct()
    events = event_lines(t).join(asked, "RIID", "left_semi").select("RIID", "feed", *EVENT_COLUMNS[1:]).distinct()
    names = t.launch_states.groupBy("LAUNCH_ID").agg(F.array_sort(F.collect_set("CAMPAIGN_NAME")).alias("campaign_names"))
    found = events.join(names.where("LAUNCH_ID is not null"), "LAUNCH_ID", "left")
    none = F.array().cast("array<string>")
    return found.select("RIID", "feed", *EVENT_COLUMNS[1:], F.coalesce("campaign_names", none).alias("campaign_names"))


def write_disclosures(events: DataFrame, out: str) -> DataFrame:
    """Write one file of JSON lines per recipient, ``out/recipient=<RIID>/``; return them read back.

    A task sorts its recipients on disk and writes one file after the other, so one with very
    many events needs no more memory. Recipients with nothing stored get no file.
    """
    named = events.withColumn("recipient", F.col("RIID")).repartition("recipient").sortWithinPartitions("recipient", "EVENT_CAPTURED_DT")
    named.write.options(**_JSON).partitionBy("recipient").json(out)
    return events.sparkSession.read.schema(events.schema).options(**_JSON).json(f"{out}/recipient=*")
