"""Jobs that count searches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from auditlens.functions.timezones import as_instant
from auditlens.jobs.params import EXAMPLE, JobParams, audit, catalog
from auditlens.operators import changes as CH
from auditlens.operators import counts as C
from auditlens.operators import forecast as FC
from auditlens.operators.ordering import with_position
from auditlens.plans import reports as R


def daily_usage(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Searches per UTC day and dataset in the window."""
    return C.daily_usage(audit(spark, data_dir), p.window())


def date_order(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Daily usage rows numbered in date order."""
    usage = C.daily_usage(audit(spark, data_dir), p.window())
    return with_position(usage, ["date", "dataset"]).select("position", "date", "dataset", "count")


def usage_by_dataset(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Searches per dataset in the window."""
    return C.usage_by_dataset(audit(spark, data_dir), p.window())


def dataset_totals(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Searches per dataset in the window plus a grand-total row."""
    return C.dataset_totals(audit(spark, data_dir), p.window())


def usage_by_group(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Searches per group name and dataset in the window."""
    return C.usage_by_group(audit(spark, data_dir), p.window(), p.settings)


def group_union(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Grouped and ungrouped searches combined per name and dataset."""
    return C.group_union(audit(spark, data_dir), p.window(), p.settings)


def group_daily_usage(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Searches per UTC day, group name and dataset in the window."""
    return C.group_daily_usage(audit(spark, data_dir), p.window(), p.settings)


def usage_by_user(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Searches per UTC day, dataset and username in the window."""
    return C.usage_by_user(audit(spark, data_dir), p.window())


def client_dataset_mix(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Searches per client and dataset in the window."""
    return C.client_dataset_mix(audit(spark, data_dir), p.window())


def monthly_usage_by_dataset(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Searches per UTC month and dataset over the whole log."""
    return C.monthly_usage_by_dataset(audit(spark, data_dir))


def all_time_count(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Every search ever logged."""
    return C.all_time_count(audit(spark, data_dir))


def today_count(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Searches since London midnight of ``as_of``'s day."""
    return C.today_count(audit(spark, data_dir), p.as_of, p.settings)


def filtered_count(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Searches in the window matching the pattern and holding none of the listed names."""
    return R.filtered_count(audit(spark, data_dir), p.window(), p.group, p.filtered_without)


def usage_hour_cube(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Searches per UTC hour, dataset, client and group list over the whole log."""
    return C.usage_hour_cube(audit(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Distinct accounts and searches per UTC day."""
    return C.daily_active_users(audit(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Estimated distinct accounts per UTC day (exact for small days)."""
    return C.approx_daily_active_users(audit(spark, data_dir))


def approx_group_users(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Estimated distinct accounts per group name (exact for small groups)."""
    return C.approx_group_users(audit(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Per account: searches, first and last search, active days, datasets."""
    return C.user_activity_summary(audit(spark, data_dir))


def cost_saving(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Searches and estimated postage saved over the whole log."""
    return R.cost_saving_report(audit(spark, data_dir), p.settings)


def dashboard(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """All-time searches, today's searches and the postage saved."""
    return R.dashboard(audit(spark, data_dir), p.as_of, p.settings)


def daily_series(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """One daily series per report dataset, in catalog order."""
    usage = C.daily_usage(audit(spark, data_dir), p.window())
    return R.daily_series(usage, catalog(spark, data_dir))


def usage_report(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """The full usage report for the window, as one JSON document per report element."""
    return R.usage_report(
        audit(spark, data_dir), catalog(spark, data_dir), p.start, p.end, p.as_of,
        p.report_group, p.report_without, p.settings,
    )


def top_accounts(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """The ten busiest accounts per dataset in the window."""
    return C.top_accounts(audit(spark, data_dir), p.window(), 10)


def usage_forecast(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Expected searches on each of the 28 days from ``forecast_from`` on."""
    return FC.usage_forecast(audit(spark, data_dir), datetime.fromisoformat(p.forecast_from))


def log_gaps(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Dates before ``as_of``'s with far fewer searches than usual."""
    return CH.log_gaps(audit(spark, data_dir), as_instant(p.as_of).date())


def usage_change_points(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """The weeks before ``as_of`` in which a group's use moved to a new level."""
    return CH.usage_change_points(audit(spark, data_dir), p.as_of, p.settings)


def usage_drivers(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Which combinations of dataset, client, group and hour gained or lost searches at ``middle``."""
    return CH.usage_drivers(audit(spark, data_dir), p.first_date(), p.middle, p.end, settings=p.settings)
