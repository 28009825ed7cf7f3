"""Parameters of the bundled jobs."""

from __future__ import annotations

from dataclasses import dataclass, field
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from auditlens.functions import timezones as TZ
from auditlens.session import use_utc
from auditlens.settings import DEFAULT_SETTINGS, ReportSettings
from auditlens.sources.audit import read_audit
from auditlens.sources.catalog import read_catalog
from auditlens.sources.feed import FEED_SCHEMA
from auditlens.sources.requests import read_requests


@dataclass(frozen=True)
class JobParams:
    """A report configuration: window, clock, filters and settings."""

    # Report window as local dates; the end date is exclusive.  Without a start it
    # begins with the local month of ``as_of``, without an end it is open.
    start: str | None = "2024-03-01"
    end: str | None = "2024-05-01"
    # The clock: "today" and "this month" are read at this instant.
    as_of: str = "2024-12-20T12:00:00Z"
    # UTC bounds for the plain time-range filter.
    lo: str | None = "2024-03-01T00:00:00Z"
    hi: str | None = "2024-05-01T00:00:00Z"
    # The forecast learns from events before this UTC midnight.
    forecast_from: str = "2024-12-01T00:00:00Z"
    # Events before this instant lose their personal data.
    pseudonyms_before: str = "2023-12-20T00:00:00Z"
    # The date that divides the window when two periods are compared.
    middle: str = "2024-04-01"
    # Group filters of the example reports.
    group: str | None = "revenue"
    without_group: str | None = "monitoring"
    without_groups: tuple[str, ...] = ("/Team Revenue", "/Monitoring/Uptime")
    combined_group: str | None = "pensions"
    combined_without: str | tuple[str, ...] | None = "appeals"
    filtered_without: str | tuple[str, ...] | None = ("/Monitoring/Uptime",)
    # Filters of the usage report: text to find, and text or exact names to leave out.
    report_group: str | None = None
    report_without: str | tuple[str, ...] | None = None
    settings: ReportSettings = field(default_factory=lambda: DEFAULT_SETTINGS)

    def window(self) -> TZ.Window:
        return TZ.report_window(self.start, self.end, self.settings.local_tz, self.as_of)

    def first_date(self) -> str:
        return self.start or TZ.month_start(self.as_of, self.settings.local_tz).astimezone(ZoneInfo(self.settings.local_tz)).date().isoformat()

    def day_types(self) -> tuple[int, int]:
        return TZ.day_type_counts(self.first_date(), self.end, self.settings.local_tz, self.as_of)


EXAMPLE = JobParams()


def table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def audit(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_audit(spark, table(data_dir, "audit_log"))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(FEED_SCHEMA).parquet(table(data_dir, "audit_feed"))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_catalog(spark, table(data_dir, "dataset_catalog"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_requests(spark, table(data_dir, "report_requests"))
