"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

These are the entry points a scheduler calls. Each reads the five input tables from
``<folder>/<table>.parquet`` and returns the report as a DataFrame (lazily; writing
jobs run their writes first and return what was written).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.upsert import VersionedTable
from feedloom.plans import campaign, dimensions, disclosure, engagement, erasure, estimates, event_table, extracts, files, incremental, launch, quality, recipients, recovery, revisions
from feedloom.session import work_folder
from feedloom.sources.ingest import all_lines, ingest_landing, landed_days
from feedloom.sources.listing import log_stray_count
from feedloom.sources.store import PartitionStore
from feedloom.sources.tables import FeedTables


# ---------------- Campaign report and reports on its rows

def _tables(spark: SparkSession, folder: str, start: date | None = None, end: date | None = None) -> FeedTables:
    """The folder's tables; with ``start`` or ``end``, only the files of those days."""
    t = FeedTables.parquet(spark, folder)
    return t if start is None and end is None else t.between(start or date.min, end or date.max)


def campaign_daily_report(spark: SparkSession, folder: str, start: date | None = None, end: date | None = None) -> DataFrame:
    return campaign.campaign_daily_report(_tables(spark, folder, start, end))


def campaign_daily_report_first_file(spark: SparkSession, folder: str) -> DataFrame:
    return campaign.campaign_daily_report(_tables(spark, folder), first_file_only=True)


def campaign_daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    return campaign.campaign_daily_rates(campaign_daily_report(spark, folder))


def campaign_lifetime_totals(spark: SparkSession, folder: str) -> DataFrame:
    return campaign.campaign_lifetime_totals(campaign_daily_report(spark, folder))


def campaign_report_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return campaign.campaign_report_rollup(campaign_daily_report(spark, folder))


def campaign_weekly_report(spark: SparkSession, folder: str) -> DataFrame:
    return campaign.campaign_weekly_report(campaign_daily_report(spark, folder))


def campaign_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    return campaign.campaign_running_totals(campaign_daily_report(spark, folder))


def campaign_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    return campaign.campaign_day_over_day(campaign_daily_report(spark, folder))


def top_campaigns_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return campaign.top_campaigns_per_day(campaign_daily_report(spark, folder))


def campaign_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return campaign.campaign_name_lookup(_tables(spark, folder))


def campaign_daily_report_named(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return campaign.campaign_daily_report_named(campaign.campaign_daily_report(t), campaign.campaign_name_lookup(t))


def write_campaign_daily_report(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the campaign report as one gzip CSV per day under ``out``, replacing those days,
    and record each day's feed status as parquet under ``out/_status`` (hidden from readers
    of the report). The status is computed first and returned."""
    from feedloom.sinks.csv import write_daily_csv

    t = _tables(spark, folder)
    status = files.feed_day_status(t).cache()
    (status.repartition("dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt").parquet(f"{out.rstrip('/')}/_status"))
    write_daily_csv(campaign.campaign_daily_report(t), out, sort_cols=["CAMPAIGN_ID"], days=t.facts().report_days)
    return status


def campaign_daily_report_written(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the campaign report and its feeds' status by day (see
    :func:`write_campaign_daily_report`); return the report as written."""
    out = out or work_folder(spark, "campaign-report")
    write_campaign_daily_report(spark, folder, out)
    return _written(spark, out, campaign_daily_report(spark, folder))


def _written(spark: SparkSession, out: str, report: DataFrame) -> DataFrame:
    from feedloom.sinks.csv import read_daily_csv

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in report.schema)
    return read_daily_csv(spark, out, schema).select(*report.columns)


# ---------------- Launch and content report, launch-grain reports

def launch_content_report(spark: SparkSession, folder: str, start: date | None = None, end: date | None = None) -> DataFrame:
    return launch.launch_content_report(_tables(spark, folder, start, end))


def launch_content_report_keep_unnamed(spark: SparkSession, folder: str) -> DataFrame:
    return launch.launch_content_report(_tables(spark, folder), keep_unnamed=True)


def write_launch_content_report(spark: SparkSession, folder: str, out: str) -> None:
    """Write the launch report as plain CSV with header, one folder per day under ``out``;
    rerunning replaces the days it writes."""
    from feedloom.sinks.csv import write_daily_csv

    t = _tables(spark, folder)
    write_daily_csv(launch.launch_content_report(t), out, compression="none", days=t.facts().report_days,
                    sort_cols=["LAUNCH_ID", "DYNAMIC_CONTENT_SIGNATURE_ID", "REGION_NAME", "RULE_NAME", "CAMPAIGN_NAME"])


def launch_content_report_written(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the launch report by day; return it as written."""
    out = out or work_folder(spark, "launch-report")
    write_launch_content_report(spark, folder, out)
    return _written(spark, out, launch_content_report(spark, folder))


def distinct_launch_names(spark: SparkSession, folder: str) -> DataFrame:
    return launch.distinct_launch_names(_tables(spark, folder))


def distinct_content_rules(spark: SparkSession, folder: str) -> DataFrame:
    return launch.distinct_content_rules(_tables(spark, folder))


def distinct_launch_names_written(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write each day's launch dimension as CSV with header under ``out``; return it."""
    from feedloom.sinks.csv import write_daily_csv

    dim = launch.distinct_launch_names(_tables(spark, folder))
    write_daily_csv(dim, out or work_folder(spark, "launch-dimension"), sort_cols=["LAUNCH_ID", "CAMPAIGN_NAME"],
                    compression="none")
    return dim


def distinct_content_rules_written(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write each day's content dimension as CSV with header under ``out``; return it."""
    from feedloom.sinks.csv import write_daily_csv

    dim = launch.distinct_content_rules(_tables(spark, folder))
    write_daily_csv(dim, out or work_folder(spark, "content-dimension"),
                    sort_cols=["LAUNCH_ID", "SIGNATURE_ID", "REGION_NAME", "RULE_NAME"], compression="none")
    return dim


def launch_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    return launch.launch_daily_report(_tables(spark, folder))


def unnamed_launch_report(spark: SparkSession, folder: str) -> DataFrame:
    return launch.unnamed_launch_report(_tables(spark, folder))


def launch_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return launch.launch_name_conflicts(_tables(spark, folder))


def launch_name_history(spark: SparkSession, folder: str) -> DataFrame:
    return launch.launch_name_history(_tables(spark, folder))


def signature_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return launch.signature_rule_coverage(_tables(spark, folder))


def region_rule_sends(spark: SparkSession, folder: str) -> DataFrame:
    return launch.region_rule_sends(_tables(spark, folder))


def region_rule_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return launch.region_rule_catalog(_tables(spark, folder))


def launch_variant_split(spark: SparkSession, folder: str) -> DataFrame:
    return launch.launch_variant_split(_tables(spark, folder))


def campaign_launch_map(spark: SparkSession, folder: str) -> DataFrame:
    return launch.campaign_launch_map(_tables(spark, folder))


def launch_campaign_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return launch.launch_campaign_conflicts(_tables(spark, folder))


# ---------------- Listing, feed files and per-file summaries

def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    log_stray_count(t.feed_files, t.layout)
    return files.manifest_report(t)


def feed_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return _manifest(spark, folder)


def stray_path_report(spark: SparkSession, folder: str) -> DataFrame:
    return files.stray_path_report(_tables(spark, folder))


def anchor_days(spark: SparkSession, folder: str) -> DataFrame:
    return files.anchor_days(_tables(spark, folder))


def feed_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return files.feed_catalog(_tables(spark, folder))


def feed_day_status(spark: SparkSession, folder: str) -> DataFrame:
    return files.feed_day_status(_tables(spark, folder))


def feed_file_status(spark: SparkSession, folder: str) -> DataFrame:
    return files.feed_file_status(_tables(spark, folder))


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return files.delivery_reconciliation(_tables(spark, folder))


def campaign_daily_report_with_status(spark: SparkSession, folder: str) -> DataFrame:
    return files.campaign_daily_report_with_status(_tables(spark, folder))


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    return files.feed_schema_drift(_tables(spark, folder))


def feed_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    return files.feed_arrival_delay(_tables(spark, folder))


def feed_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return files.feed_daily_volume(_tables(spark, folder))


def sent_file_summary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Summarise every sent file and write one gzip CSV per input file under ``out``.

    ``out`` defaults to a new folder under the shared checkpoint root.
    """
    t = _tables(spark, folder)
    summary = files.sent_file_summary(t)
    # counting the written files runs the write without a row per file on the driver
    files.write_sent_file_summaries(t, summary, out or work_folder(spark, "sent-file-summary")).agg(F.sum("rows")).collect()
    return summary


def sent_file_summary_numeric_ids(spark: SparkSession, folder: str) -> DataFrame:
    return files.sent_file_summary(_tables(spark, folder), numeric_ids=True)


def report_restatement(spark: SparkSession, folder: str, since: str, out: str | None = None) -> DataFrame:
    """List report days whose input changed after ``since`` and rewrite those days of the
    campaign report under ``out`` (a fresh computation of each day replaces its output)."""
    from feedloom.sinks.csv import write_daily_csv

    t = _tables(spark, folder)
    changed = files.restatement_days(t, since).cache()
    days = files.day_list(changed)
    if days:
        write_daily_csv(campaign.campaign_daily_report(t.for_days(days)), out or work_folder(spark, "campaign-report"),
                        sort_cols=["CAMPAIGN_ID"], days=days)
    return changed


def report_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.report_revision_history(_tables(spark, folder))


def delivery_recall(spark: SparkSession, folder: str, recalled: DataFrame, table: str | None = None) -> DataFrame:
    """Store the campaign report by day at ``table``, unless it is there already, and restate it
    without the ``recalled`` files (path); return the restated days."""
    t, store = _tables(spark, folder), PartitionStore(spark, table or work_folder(spark, "stored-report"))
    if not store.exists():
        revisions.store_report(t, store)
    return revisions.recall_deliveries(t, store, recalled)


def landed_file_summary(spark: SparkSession, folder: str, out: str | None = None, prefix: str = "") -> DataFrame:
    """Summarise every file whose key starts with ``prefix``, whatever its feed, and write one
    gzip CSV per file under ``out``."""
    t = _tables(spark, folder)
    summary = files.landed_file_summary(t, prefix)
    files.write_landed_file_summaries(t, summary, out or work_folder(spark, "file-summaries"), prefix).agg(F.sum("rows")).collect()
    return summary


def landed_lines(spark: SparkSession, root: str, out: str | None = None, start: date | None = None, end: date | None = None) -> DataFrame:
    """Ingest the landing area's gzip CSV files under ``root`` into the feed tables at ``out``,
    with ``start`` or ``end`` only those of some file days; return all lines of the tables."""
    out = out or work_folder(spark, "feeds")
    ingest_landing(spark, root, out, days=None if start is None and end is None else landed_days(spark, root, start, end))
    return all_lines(FeedTables.parquet(spark, out))


# ---------------- Single-feed extracts

def launch_name_extract(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.launch_name_extract(_tables(spark, folder))


def content_signature_sums(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.content_signature_sums(_tables(spark, folder))


def sent_variant_extract(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.sent_variant_extract(_tables(spark, folder))


def launch_event_extract(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.launch_event_extract(_tables(spark, folder))


# ---------------- Data quality

def null_token_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_token_audit(_tables(spark, folder))


def key_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_format_audit(_tables(spark, folder))


def null_key_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write clean and quarantined lines under ``out`` in one pass; return the quarantine."""
    out = out or work_folder(spark, "quarantine")
    quality.write_quarantine(_tables(spark, folder), out)
    return spark.read.parquet(out).where("table = 'quarantine'").drop("table")


def dedup_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the de-duplicated event table partitioned by feed and dt; return it read back."""
    out = out or work_folder(spark, "events-dedup")
    events = quality.dedup_events(_tables(spark, folder))
    # rebalance: AQE sizes the write tasks, splitting a hot feed-day and merging small ones
    events.hint("rebalance", "feed", "dt").write.mode("overwrite").partitionBy("feed", "dt").parquet(out)
    back = spark.read.parquet(out)
    return back.select(*events.columns)


def event_table_merge(spark: SparkSession, folder: str, table: str | None = None, start: date | None = None, end: date | None = None) -> DataFrame:
    """Merge the lines of all file days, or of those from ``start`` to ``end``, into the stored
    table of distinct events at ``table``; return the whole table."""
    t = _tables(spark, folder)
    days = None if start is None and end is None else files.listed_days(t, start or date.min, end or date.max)
    return event_table.merge_event_days(t, PartitionStore(spark, table or work_folder(spark, "event-table")), days)


def recipient_erasure(spark: SparkSession, folder: str, requests: DataFrame, table: str | None = None) -> DataFrame:
    """Store all send and event lines by feed and day at ``table``, unless they are there
    already, and erase the recipients that ``requests`` names (RIID); return what was erased."""
    store = PartitionStore(spark, table or work_folder(spark, "lines"))
    if not store.exists():
        erasure.store_lines(_tables(spark, folder), store)
    return erasure.erase_recipients(store, requests)


def recipient_disclosure(spark: SparkSession, folder: str, requests: DataFrame, out: str | None = None) -> DataFrame:
    """Write all stored events of each recipient that ``requests`` names (RIID) to a file of
    their own under ``out``; return them read back."""
    events = disclosure.stored_events(_tables(spark, folder), requests)
    return disclosure.write_disclosures(events, out or work_folder(spark, "disclosures"))


def campaign_id_recovery(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Store all tables at ``table`` with repaired campaign ids, ready for every report; return
    the lines per day, feed and campaign with how many took their launch's campaign."""
    store = PartitionStore(spark, table or work_folder(spark, "repaired"))
    recovery.store_repaired_lines(_tables(spark, folder), store)
    return recovery.recovered_lines(FeedTables.parquet(spark, store.root))


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_event_report(_tables(spark, folder))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_event_report(_tables(spark, folder))


def orphan_events(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_events(_tables(spark, folder))


def engagement_without_send(spark: SparkSession, folder: str) -> DataFrame:
    return quality.engagement_without_send(_tables(spark, folder))


def campaign_daily_report_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    return quality.campaign_daily_report_deduplicated(_tables(spark, folder))


# ---------------- Recipients and engagement

def recipient_send_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.recipient_send_frequency(_tables(spark, folder))


def recipient_engagement_summary(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.recipient_engagement_summary(_tables(spark, folder))


def bounce_suppression_list(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge every day's bounces into the per-recipient, per-day table at ``out`` (a day is
    replaced whole, so merging it twice changes nothing); return the suppression list."""
    return dimensions.merge_bounce_days(_tables(spark, folder), out or work_folder(spark, "bounces"))


def click_url_report(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.click_url_report(_tables(spark, folder))


def conversion_lag(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.conversion_lag(_tables(spark, folder))


def approx_conversion_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.approx_conversion_lag_quantiles(_tables(spark, folder))


def mailing_pressure_response(spark: SparkSession, folder: str) -> DataFrame:
    return recipients.mailing_pressure_response(_tables(spark, folder))


def recipient_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return recipients.recipient_cohort_retention(_tables(spark, folder))


def last_click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return recipients.last_click_attribution(_tables(spark, folder))


def content_rule_response(spark: SparkSession, folder: str) -> DataFrame:
    return recipients.content_rule_response(_tables(spark, folder))


def launch_open_forecast(spark: SparkSession, folder: str, cutoff: str) -> DataFrame:
    return recipients.launch_open_forecast(_tables(spark, folder), cutoff)


def campaign_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return recipients.campaign_audience_overlap(_tables(spark, folder))


def frequency_cap_simulation(spark: SparkSession, folder: str) -> DataFrame:
    return recipients.frequency_cap_simulation(_tables(spark, folder))


def top_launches_by_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.top_launches_by_clicks(_tables(spark, folder))


def launch_lifetime_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.launch_lifetime_funnel(_tables(spark, folder))


def launch_response_curve(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.launch_response_curve(_tables(spark, folder))


def send_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.send_hour_profile(_tables(spark, folder))


def variant_engagement_report(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.variant_engagement_report(_tables(spark, folder))


# ---------------- Incremental runs, publishing and merged tables

def campaign_daily_report_incremental(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the campaign report's unfinished days under ``out``; return the whole output."""
    return incremental.campaign_daily_report_incremental(_tables(spark, folder), out or work_folder(spark, "campaign-report"))


def launch_content_report_incremental(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the launch report's unfinished days under ``out``; return the whole output."""
    return incremental.launch_content_report_incremental(_tables(spark, folder), out or work_folder(spark, "launch-report"))


def publish_daily_reports(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Publish each day's campaign report under ``dest/YYYY/MM/DD/``; return what was published."""
    return incremental.publish_daily_reports(_tables(spark, folder), dest or work_folder(spark, "published"))


def launch_dimension_upsert(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge all launch_state days into the launch table at ``table``; return the table."""
    t = _tables(spark, folder)
    return dimensions.merge_launch_days(VersionedTable(spark, table or work_folder(spark, "launches")), t)


def content_rule_upsert(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge all dynamic_content days into the current rules table at ``table``; return it."""
    t = _tables(spark, folder)
    return dimensions.merge_content_days(VersionedTable(spark, table or work_folder(spark, "content-rules")), t)


# ---------------- Streams

def streaming_campaign_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from feedloom.streaming import jobs as streaming

    return streaming.campaign_counts(spark, folder, out or work_folder(spark, "stream-campaign-counts"))


def streaming_hourly_feed_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from feedloom.streaming import jobs as streaming

    return streaming.hourly_feed_counts(spark, folder, out or work_folder(spark, "stream-hourly-counts"))


def streaming_feed_arrivals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from feedloom.streaming import jobs as streaming

    return streaming.feed_arrivals(spark, folder, out or work_folder(spark, "stream-arrivals"))


def streaming_suppression_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from feedloom.streaming import jobs as streaming

    return streaming.suppression_upsert(spark, folder, out or work_folder(spark, "stream-suppression"))


def streaming_event_dedup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from feedloom.streaming import jobs as streaming

    return streaming.event_dedup(spark, folder, out or work_folder(spark, "stream-dedup"))


def streaming_followup_audience(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from feedloom.streaming import jobs as streaming

    return streaming.followup_audience(spark, folder, out or work_folder(spark, "stream-followup"))


# ---------------- Estimates, components and anomalies

def approx_distinct_recipients_by_launch(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_recipients_by_launch(_tables(spark, folder))


def approx_launch_reach(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_launch_reach(_tables(spark, folder))


def approx_top_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_top_campaigns(_tables(spark, folder))


def approx_campaign_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_campaign_daily_report(_tables(spark, folder))


def campaign_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.campaign_identity_components(_tables(spark, folder))


def feed_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.feed_volume_anomalies(_tables(spark, folder))
