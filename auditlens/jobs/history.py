"""Jobs for the monthly history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlens.jobs.params import EXAMPLE, JobParams, audit
from auditlens.operators import history as H


def month_assignment(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Each search before the current month, labelled with the next month start."""
    return H.month_assignment(audit(spark, data_dir), p.as_of)


def monthly_counts(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Searches per month label."""
    return H.monthly_counts(audit(spark, data_dir), p.as_of)


def month_axis(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Month starts from the first search's month to the current month."""
    return H.month_axis(audit(spark, data_dir), p.as_of)


def cumulative_usage(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Running total of searches at each month start."""
    return H.cumulative_usage(audit(spark, data_dir), p.as_of)


def cumulative_usage_filled(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Running total at every month start, gap months included."""
    return H.cumulative_usage_filled(audit(spark, data_dir), p.as_of)


def history(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """The history report: months as epoch seconds."""
    return H.history(audit(spark, data_dir), p.as_of)
