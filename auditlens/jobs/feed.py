"""Jobs over the landing feed, table loads, exports and stored rollups.

Jobs that write tables write them into a fresh folder under the session's
checkpoint folder (``spark.checkpoint.dir``), which on a cluster is shared
storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.jobs.params import EXAMPLE, JobParams, audit, catalog, feed, table
from auditlens.plans import reports as R
from auditlens.plans.ingest import EventStore, Rollup, daily_key
from auditlens.session import new_work_dir
from auditlens.sources import feed as FD
from auditlens.sources.audit import distinct_events, load_audit_exports


def audit_export_load(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Load the audit export into a clean table partitioned by UTC date; returns the table."""
    audit(spark, data_dir)
    target = new_work_dir(spark, "audit-table")
    return load_audit_exports(spark, table(data_dir, "audit_log"), target)


def feed_parse(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Valid feed messages, typed."""
    return FD.parse_feed(feed(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Invalid feed messages with the first reason each fails."""
    return FD.quarantine(feed(spark, data_dir))


def feed_lateness(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """How late valid messages land, per UTC day of arrival."""
    return FD.feed_lateness(feed(spark, data_dir))


def _store_with_feed(spark: SparkSession, data_dir: str) -> EventStore:
    store = EventStore(spark, new_work_dir(spark, "event-store"))
    store.write_base(audit(spark, data_dir))
    store.add_feed_batch(feed(spark, data_dir), 0)
    return store


def feed_merge_upsert(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """The event table after upserting the feed.

    Base ids keep their values; other ids take their latest message.
    """
    return _store_with_feed(spark, data_dir).events()


def incremental_daily_rollup(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Daily counts stored from the audit log, then updated from the feed (affected dates only)."""
    root = new_work_dir(spark, "daily-rollup")
    store = EventStore(spark, f"{root}/store")
    store.write_base(audit(spark, data_dir))
    base = store.base()
    rollup = Rollup(spark, f"{root}/rollup", daily_key)
    rollup.build(base)
    messages = store.add_feed_batch(feed(spark, data_dir), 0)
    rollup.update(store, messages, 0)
    return rollup.read().select("date", "dataset", "count")


def report_json_export(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Write the usage, dashboard and history reports as JSON; returns the files written."""
    target = new_work_dir(spark, "reports")
    paths = R.export_reports(
        audit(spark, data_dir), catalog(spark, data_dir), target, p.start, p.end, p.as_of,
        p.report_group, p.report_without,
        settings=p.settings,
    )
    written = None
    for name, path in paths.items():
        part = spark.read.text(path).select(
            F.lit(name).alias("report"), F.col("value").alias("document")
        )
        written = part if written is None else written.unionByName(part)
    return written


def merged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged event table computed directly (no store): for checks and small runs."""
    base = distinct_events(audit(spark, data_dir))
    return FD.merge_events(base, FD.parse_feed(feed(spark, data_dir)))
