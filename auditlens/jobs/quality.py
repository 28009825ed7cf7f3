"""Jobs for data quality, request validation and request replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlens.jobs.params import EXAMPLE, JobParams, audit, catalog, requests
from auditlens.operators import quality as Q
from auditlens.plans import audience
from auditlens.plans import requests as RQ
from auditlens.session import new_work_dir


def audit_quality_report(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Counts of each data quality issue in the audit log."""
    return Q.audit_quality_report(audit(spark, data_dir), catalog(spark, data_dir), p.as_of)


def duplicate_audit_ids(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Ids on more than one row, with copy counts."""
    return Q.duplicate_audit_ids(audit(spark, data_dir))


def request_validation(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Usage-report requests resolved to UTC windows, or flagged."""
    return RQ.validate_requests(requests(spark, data_dir), p.settings).select(
        "request_id", "is_valid", "window_start", "window_end", "problem"
    )


def request_totals(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Filtered search count for each valid logged request."""
    return RQ.request_totals(audit(spark, data_dir), requests(spark, data_dir), p.settings)


def window_users(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Estimated accounts behind each valid logged request, from summaries stored first."""
    summaries = new_work_dir(spark, "account-sketches")
    audience.account_sketches(audit(spark, data_dir), p.settings).write.parquet(summaries)
    return audience.window_users(spark.read.parquet(summaries), requests(spark, data_dir), p.settings)
