"""Current-state dimension tables maintained by merging daily feed lines.

* the launch table: one row per launch with its latest named line's campaign and status;
* the content rules: per launch and signature, the rule set of its latest day;
* the bounce suppression list: kept per recipient and day, so a day is replaced whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.ids import clean, is_present
from feedloom.operators.upsert import VersionedTable
from feedloom.plans import engagement
from feedloom.plans import sql_parts as S
from feedloom.sources.tables import FeedTables

_LAUNCH_STATE = ["LAUNCH_ID", "named_ord", "named_val", "any_ord", "any_val", "first_dt", "last_dt"]


def launch_state_rows(t: FeedTables) -> DataFrame:
    """launch_state lines in the merge shape: ordering keys and values per line."""
    ls = t.tag(t.launch_states.select("source_file", "line_no", "LAUNCH_ID", "CAMPAIGN_ID", "CAMPAIGN_NAME",
                                              "LAUNCH_STATUS"))
    ls = ls.where(F.col("dt").isNotNull() & is_present("LAUNCH_ID"))
    ordkey = F.struct("dt", "source_file", "line_no")
    val = F.struct(clean("CAMPAIGN_ID").alias("CAMPAIGN_ID"), clean("CAMPAIGN_NAME").alias("CAMPAIGN_NAME"),
                   clean("LAUNCH_STATUS").alias("LAUNCH_STATUS"))
    named = is_present("CAMPAIGN_NAME")
    return ls.select("LAUNCH_ID", F.when(named, ordkey).alias("named_ord"), F.when(named, val).alias("named_val"),
                     ordkey.alias("any_ord"), val.alias("any_val"), F.col("dt").alias("first_dt"), F.col("dt").alias("last_dt"))


def combine_launch_state(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Associative, idempotent merge of launch rows: latest named line, latest line, span."""
    both = rows if current is None else current.select(*_LAUNCH_STATE).unionByName(rows.select(*_LAUNCH_STATE))
    return both.groupBy("LAUNCH_ID").agg(
        F.max_by("named_val", "named_ord").alias("named_val"), F.max("named_ord").alias("named_ord"),
        F.max_by("any_val", "any_ord").alias("any_val"), F.max("any_ord").alias("any_ord"),
        F.min("first_dt").alias("first_dt"), F.max("last_dt").alias("last_dt")).select(*_LAUNCH_STATE)


def launch_table(state: DataFrame) -> DataFrame:
    """The readable launch table from the merge state."""
    v = F.when(F.col("named_ord").isNotNull(), F.col("named_val")).otherwise(F.col("any_val"))
    return state.select("LAUNCH_ID", v["CAMPAIGN_ID"].alias("CAMPAIGN_ID"), v["CAMPAIGN_NAME"].alias("CAMPAIGN_NAME"),
                        v["LAUNCH_STATUS"].alias("LAUNCH_STATUS"), "first_dt", "last_dt")


def launch_dimension(t: FeedTables) -> DataFrame:
    """The launch table from all days in one merge."""
    return launch_table(combine_launch_state(None, launch_state_rows(t)))


def merge_launch_days(table: VersionedTable, t: FeedTables, days: list | None = None) -> DataFrame:
    """Merge the given days (all when None) of launch_state lines into ``table``."""
    rows = launch_state_rows(t)
    if days is not None:
        rows = rows.where(F.col("first_dt").isin(days))
    return launch_table(table.merge(rows, combine_launch_state))


_RULE_COLS = ["LAUNCH_ID", "SIGNATURE_ID", "REGION_NAME", "RULE_NAME"]


def content_rule_rows(t: FeedTables) -> DataFrame:
    """Distinct cleaned content rule lines per day, as ``as_of_dt`` rows."""
    cr = t.tag(t.content_rules.select("source_file", *_RULE_COLS)).where(F.col("dt").isNotNull())
    return cr.select(*[clean(c).alias(c) for c in _RULE_COLS], F.col("dt").alias("as_of_dt")).distinct()


def combine_content_rules(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Per (launch, signature) keep only the rule set of its latest day (NULL signature is a group)."""
    both = rows if current is None else current.select(*_RULE_COLS, "as_of_dt").unionByName(rows.select(*_RULE_COLS, "as_of_dt"))
    latest = F.max("as_of_dt").over(Window.partitionBy("LAUNCH_ID", "SIGNATURE_ID"))
    return both.withColumn("_latest", latest).where(F.col("as_of_dt") == F.col("_latest")).select(
        *_RULE_COLS, "as_of_dt").distinct()


def content_rule_table(t: FeedTables) -> DataFrame:
    return combine_content_rules(None, content_rule_rows(t))


def merge_content_days(table: VersionedTable, t: FeedTables, days: list | None = None) -> DataFrame:
    rows = content_rule_rows(t)
    if days is not None:
        rows = rows.where(F.col("as_of_dt").isin(days))
    return table.merge(rows, combine_content_rules)


def merge_bounce_days(t: FeedTables, out: str, days: list | None = None) -> DataFrame:
    """Replace the given days (all when None) of the per-recipient, per-day bounce table
    under ``out`` (partitioned by dt) and return the suppression list over all days."""
    rows = engagement.bounce_days(t)
    if days is not None:
        rows = rows.where(F.col("dt").isin(days))
    (rows.hint("rebalance", "dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt").parquet(out))
    return engagement.suppression_list(t.spark.read.schema(rows.schema).parquet(out))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LAUNCH_DIMENSION_UPSERT_SQL = f"""WITH l AS (
  SELECT {S.dt_of('source_file')} AS dt, source_file, line_no, LAUNCH_ID, {S.clean('CAMPAIGN_ID')} AS CAMPAIGN_ID,
    {S.clean('CAMPAIGN_NAME')} AS CAMPAIGN_NAME, {S.clean('LAUNCH_STATUS')} AS LAUNCH_STATUS
  FROM launch_states WHERE {S.dt_of('source_file')} IS NOT NULL AND {S.present('LAUNCH_ID')}),
r AS (SELECT *, row_number() OVER (PARTITION BY LAUNCH_ID ORDER BY (CAMPAIGN_NAME IS NOT NULL) DESC, dt DESC, source_file DESC, line_no DESC) AS rn,
  min(dt) OVER (PARTITION BY LAUNCH_ID) AS first_dt, max(dt) OVER (PARTITION BY LAUNCH_ID) AS last_dt FROM l)
SELECT LAUNCH_ID, CAMPAIGN_ID, CAMPAIGN_NAME, LAUNCH_STATUS, first_dt, last_dt FROM r WHERE rn = 1"""

CONTENT_RULE_UPSERT_SQL = f"""WITH c AS (
  SELECT DISTINCT {S.clean('LAUNCH_ID')} AS LAUNCH_ID, {S.clean('SIGNATURE_ID')} AS SIGNATURE_ID, {S.clean('REGION_NAME')} AS REGION_NAME,
    {S.clean('RULE_NAME')} AS RULE_NAME, {S.dt_of('source_file')} AS as_of_dt
  FROM content_rules WHERE {S.dt_of('source_file')} IS NOT NULL)
SELECT * FROM c WHERE as_of_dt = (SELECT max(as_of_dt) FROM c c2 WHERE c2.LAUNCH_ID IS NOT DISTINCT FROM c.LAUNCH_ID
  AND c2.SIGNATURE_ID IS NOT DISTINCT FROM c.SIGNATURE_ID)"""
