"""Jobs for hourly usage profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlens.jobs.params import EXAMPLE, JobParams, audit
from auditlens.operators import hourly as HR


def _hourly(spark: SparkSession, data_dir: str, p: JobParams) -> DataFrame:
    return HR.hourly_counts(audit(spark, data_dir), p.window(), None, p.settings)


def hourly_counts(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Web-client searches per London hour and weekend flag in the window."""
    return _hourly(spark, data_dir, p).select("weekend", "hour", "count")


def hour_grid_fill(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Hourly counts on a full 24-hour grid per day type."""
    return HR.hour_grid_fill(_hourly(spark, data_dir, p), *p.day_types())


def hourly_average_by_day_type(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Average searches per hour for weekdays and weekend days."""
    return HR.hourly_average_by_day_type(_hourly(spark, data_dir, p), *p.day_types())


def hourly_average_overall(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Average searches per hour over all days of the window."""
    return HR.hourly_average_overall(_hourly(spark, data_dir, p), *p.day_types())


def hourly_profile(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Weekday, weekend and average traces of 24 points."""
    return HR.hourly_profile(_hourly(spark, data_dir, p), *p.day_types())


def group_hourly_profiles(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """The hourly profile under each group name's text filter."""
    return HR.group_hourly_profiles(audit(spark, data_dir), p.window(), *p.day_types(), p.settings)
