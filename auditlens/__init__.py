"""auditlens: usage analytics over a service's audit log, as Spark DataFrame operators.

The audit log holds one row per request ("search") made to a record lookup
service.  The package turns it into the numbers a usage dashboard shows:
counts by day, dataset, group and user; a group hierarchy inferred from group
names; time-zone-aware weekday and weekend hourly profiles; cumulative monthly
growth; dashboard totals with an estimated postage saving; and ingestion of the
raw landing feed, in batch and as a stream.

Every operator takes and returns DataFrames and is built from Spark's own
column expressions, joins, aggregations and windows, so Catalyst can push
filters into the scan and prune columns.
"""

from auditlens.settings import ReportSettings, DEFAULT_SETTINGS

__all__ = ["ReportSettings", "DEFAULT_SETTINGS"]
