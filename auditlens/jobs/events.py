"""Jobs that return filtered audit events (one row per id, null group elements removed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlens.jobs.params import EXAMPLE, JobParams, audit
from auditlens.operators import counts as C
from auditlens.operators import filters as FL
from auditlens.session import new_work_dir
from auditlens.sources.audit import append_audit, distinct_events, read_event_table


def time_range(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Events with ``lo <= date_time < hi`` (UTC bounds)."""
    return distinct_events(FL.time_range(audit(spark, data_dir), p.lo, p.hi))


def local_date_window(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Events between London midnights of the start and end dates."""
    return distinct_events(FL.in_window(audit(spark, data_dir), p.window()))


def month_to_date(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Events since the London month of ``as_of`` began, no upper bound."""
    return distinct_events(FL.month_to_date(audit(spark, data_dir), p.as_of, p.settings))


def group_match(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Events whose group text contains the example pattern."""
    return distinct_events(FL.group_match(audit(spark, data_dir), p.group))


def group_exclude_pattern(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Events whose group text does not contain the example exclusion pattern."""
    log = audit(spark, data_dir)
    return distinct_events(FL.group_exclude_pattern(log, p.without_group), rows=log.count())


def group_exclude_any(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Events holding none of the example group names exactly."""
    log = audit(spark, data_dir)
    return distinct_events(FL.group_exclude_any(log, p.without_groups), rows=log.count())


def ungrouped_events(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Events of accounts without any group."""
    return distinct_events(FL.ungrouped_events(audit(spark, data_dir)))


def web_traffic(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Events made through the web client."""
    return distinct_events(FL.web_traffic(audit(spark, data_dir), p.settings))


def combined_filter(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Events in the window, matching the include pattern and not the exclusion."""
    return distinct_events(
        FL.combined_filter(
            audit(spark, data_dir), p.window(), p.combined_group, p.combined_without
        )
    )


def groups_text(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Each event's group list as searchable text."""
    return C.groups_text(audit(spark, data_dir))


def audit_scan(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """The audit log as stored, with its declared schema (copies included)."""
    return audit(spark, data_dir)


def audit_append(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Append the log's events to a fresh event table and read the table back."""
    target = new_work_dir(spark, "appended")
    log = audit(spark, data_dir)
    append_audit(distinct_events(log), target, log.count())
    return read_event_table(spark, target)
